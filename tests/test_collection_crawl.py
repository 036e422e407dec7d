import os

import pytest

from bibliospark.plans import collection as col
from bibliospark.plans import crawl
from tests.conftest import assert_same_rows, data_root, duck_for

CASES = [
    (col.normalize_articles_job, col.NORMALIZE_ARTICLES_SQL),
    (col.normalize_rankings_job, col.NORMALIZE_RANKINGS_SQL),
    (col.quarantine_invalid_articles_job, col.QUARANTINE_INVALID_ARTICLES_SQL),
    (col.validate_rankings_job, col.VALIDATE_RANKINGS_SQL),
    (col.duplicate_documents_job, col.DUPLICATE_DOCUMENTS_SQL),
    (crawl.latest_page_per_url_job, crawl.LATEST_PAGE_PER_URL_SQL),
    (crawl.pending_urls_job, crawl.PENDING_URLS_SQL),
    (crawl.page_fetch_summary_job, crawl.PAGE_FETCH_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, d), duck_for(d), sql)


def test_duplicates_leave_one_document_per_group(spark, odd_dir):
    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), "dedup-test")
    groups = col.duplicate_documents_job(spark, odd_dir, out_dir=out)
    dropped = groups.selectExpr("sum(n_copies - 1)").first()[0] or 0
    kept = spark.read.parquet(out).count()
    total = spark.read.parquet(os.path.join(odd_dir, "articles.parquet")).count()
    assert kept == total - dropped


def test_article_reasons_edge_rows(spark):
    # Made-up rows: blank title, odd year texts, empty author lists.
    rows = [
        ("a", "T", "2020", "X"), ("b", " ", "2020", "X"), ("c", "T", "2019.0", "X"),
        ("d", "T", "1850", "X"), ("e", "T", " ", "X"), ("f", "T", None, " ; "), ("g", None, "n/a", None),
    ]
    df = spark.createDataFrame(rows, "doc_id string, title string, year string, authors string")
    got = {r.doc_id: r.reasons for r in col.article_reasons(df).collect()}
    assert got == {
        "a": [], "b": ["no_title"], "c": ["bad_year"], "d": ["bad_year"], "e": ["no_year"],
        "f": ["no_authors", "no_year"], "g": ["bad_year", "no_authors", "no_title"],
    }


def test_fetch_recoveries(spark):
    """Attempts made up for the test: two recoveries, a single failure, and failures without a success."""
    rows = [("a", 0, 500), ("a", 10, None), ("a", 40, 200), ("a", 50, 404), ("a", 60, 200), ("a", 70, 503), ("a", 71, 503),
            ("a", 71, 500), ("a", 90, 200), ("b", 0, 500), ("b", 1, 200), ("c", 0, 500), ("c", 1, 500)]
    attempts = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "attempt_id long, url string, s long, status int")
    got = crawl.fetch_recoveries(attempts.selectExpr("*", "timestamp_seconds(s) AS attempted_at"))
    assert [tuple(r) for r in got.collect()] == [("a", 2, 3, 40.0)]

import pytest

from bibliospark.plans import article_reports as ar
from bibliospark.plans import ranking_reports as rr
from tests.conftest import assert_same_rows, duck_for

CASES = [
    (ar.articles_per_year_job, ar.ARTICLES_PER_YEAR_SQL, True),
    (ar.articles_per_country_job, ar.ARTICLES_PER_COUNTRY_SQL, True),
    (ar.articles_per_country_year_job, ar.ARTICLES_PER_COUNTRY_YEAR_SQL, False),
    (ar.articles_per_publisher_year_job, ar.ARTICLES_PER_PUBLISHER_YEAR_SQL, False),
    (ar.articles_per_type_job, ar.ARTICLES_PER_TYPE_SQL, True),
    (ar.open_access_share_by_year_job, ar.OPEN_ACCESS_SHARE_BY_YEAR_SQL, False),
    (ar.author_article_counts_job, ar.AUTHOR_ARTICLE_COUNTS_SQL, False),
    (ar.university_article_counts_job, ar.UNIVERSITY_ARTICLE_COUNTS_SQL, True),
    (ar.country_collaboration_pairs_job, ar.COUNTRY_COLLABORATION_PAIRS_SQL, False),
    (rr.rankings_per_year_job, rr.RANKINGS_PER_YEAR_SQL, True),
    (rr.quartile_counts_job, rr.QUARTILE_COUNTS_SQL, True),
    (rr.quartile_share_job, rr.QUARTILE_SHARE_SQL, True),
    (rr.sjr_stats_by_quartile_job, rr.SJR_STATS_BY_QUARTILE_SQL, False),
    (rr.distinct_categories_job, rr.DISTINCT_CATEGORIES_SQL, False),
    (rr.selected_category_counts_job, rr.SELECTED_CATEGORY_COUNTS_SQL, True),
    (rr.category_trend_job, rr.CATEGORY_TREND_SQL, True),
    (rr.category_year_counts_job, rr.CATEGORY_YEAR_COUNTS_SQL, True),
    (rr.category_quartile_mix_job, rr.CATEGORY_QUARTILE_MIX_SQL, False),
    (rr.journal_rank_history_job, rr.JOURNAL_RANK_HISTORY_SQL, False),
    (rr.top_journals_per_category_year_job, rr.TOP_JOURNALS_PER_CATEGORY_YEAR_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_sql(spark, job, sql, ordered, folder):
    import os
    from tests.conftest import data_root

    d = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, d), duck_for(d), sql, ordered=ordered)


def test_articles_per_year_small_edge_rows(spark):
    # Made-up rows covering blank titles and dirty year text.
    rows = [
        ("a", "T", " 2020"), ("b", "", "2020"), ("c", None, "2020"), ("d", " ", "2020"),
        ("e", "T", "2019.0"), ("f", "T", "n/a"), ("g", "T", None), ("h", "T", "+2021"),
    ]
    df = spark.createDataFrame(rows, "doc_id string, title string, year string")
    got = [tuple(r) for r in ar.articles_per_year(df).collect()]
    assert got == [(2020, 2), (2021, 1)]


def test_country_pairs_are_within_rows(spark):
    rows = [("T", "Peru; Chile;Peru"), ("T", "Chile"), ("T", " Peru ; Chile ; Aruba")]
    df = spark.createDataFrame(rows, "title string, countries string")
    got = sorted(tuple(r) for r in ar.country_collaboration_pairs(df).collect())
    assert got == [("Aruba", "Chile", 1), ("Aruba", "Peru", 1), ("Chile", "Peru", 2)]


def test_category_year_pivot_cells_sum_to_counts(spark, sf_dir):
    from pyspark.sql import functions as F

    piv = rr.category_year_pivot_job(spark, sf_dir)
    cells = [c for c in piv.columns if c != "year"]
    sums = piv.agg(*[F.sum(F.col(f"`{c}`")) for c in cells]).first()
    total = sum(v or 0 for v in sums)
    counts = rr.category_year_counts_job(spark, sf_dir).agg(F.sum("n_articles")).first()[0]
    assert total == counts


def test_quartile_changes(spark, sf_dir, odd_dir):
    for folder in (sf_dir, odd_dir):
        assert_same_rows(rr.journal_quartile_changes_job(spark, folder), duck_for(folder), rr.JOURNAL_QUARTILE_CHANGES_SQL)
    rows = [(1, "Q1", "2018"), (1, "Q2", "2019"), (1, "Q2", "2020"), (1, "-", "2021"), (1, "Q1", "2022"), (None, "Q1", "2018")]
    few = spark.createDataFrame([(*r, "", "") for r in rows], "source_id long, quartile string, year string, title string, sjr string")
    assert [tuple(r) for r in rr.journal_quartile_changes(few).collect()] == [(1, 2019, "Q1", "Q2")]

"""Bridges, journal ranks of articles, crawl losses and the load from raw records to the star."""

import os
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from bibliospark.plans import article_ranks, bridges, crawl_losses, geo, raw_to_warehouse
from bibliospark.plans import warehouse as w
from bibliospark.sources.tables import TABLE_SCHEMAS
from tests.conftest import assert_same_rows, duck_for


@pytest.mark.parametrize("job,sql", [
    (geo.publisher_country_matrix_job, geo.PUBLISHER_COUNTRY_MATRIX_SQL),
    (article_ranks.articles_with_journal_rank_job, article_ranks.ARTICLES_WITH_JOURNAL_RANK_SQL),
    (bridges.load_star_bridges_job, bridges.LOAD_STAR_BRIDGES_SQL)], ids=["matrix", "ranks", "bridges"])
def test_jobs_match_sql(spark, sf_dir, odd_dir, job, sql):
    for folder in (sf_dir, odd_dir):
        assert_same_rows(job(spark, folder), duck_for(folder), sql)


def _articles(spark, rows, columns):
    """Articles with the given columns; the others are NULL."""
    given = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns))
    empty = spark.createDataFrame([], TABLE_SCHEMAS["articles"])
    return empty.unionByName(given, allowMissingColumns=True)


def test_publisher_reach(spark):
    codes = spark.createDataFrame([("USA", "United States", ["US"]), ("PER", "Peru", None)], TABLE_SCHEMAS["country_codes"])
    rows = [("1", "t", "P", "USA; United States"), ("2", "t", "P", "USA; United States"), ("3", "t", "P", "us;Peru;Atlantis"),
            ("4", "", "P", "Peru"), ("5", "t", "", "Peru"), ("6", "t", None, "Peru"), ("7", "t", "p", "Peru"), ("8", "t", "P", None)]
    got = geo.publisher_country_matrix(_articles(spark, rows, ["doc_id", "title", "publisher", "countries"]), codes)
    assert sorted(map(tuple, got.collect())) == [("P", "PER", 1), ("P", "USA", 3), ("p", "PER", 1)]


def test_rank_of_the_year(spark):
    ranks = spark.createDataFrame([
        ("a", 1, "Big  Journal", "", "1,5", "Q2", "2020", ""), ("b", 2, "big journal ", "", "0,5", "Q1", " 2020", ""),
        ("c", 1, "Big Journal", "", "x", "-", "2021", ""), ("d", 3, "", "", "9", "Q1", "2020", ""), ("e", 3, None, "", "9", "Q1", "2020", "")],
        TABLE_SCHEMAS["rankings"])
    rows = [("1", "BIG Journal", "2020"), ("2", "Big Journal", "2021"), ("3", "Big Journal", "2022"), ("4", "", "2020"),
            ("5", None, "2020"), ("6", "Big Journal", "n/a")]
    got = article_ranks.articles_with_journal_rank(_articles(spark, rows, ["doc_id", "publisher", "year"]), ranks)
    assert sorted(map(tuple, got.collect())) == [
        ("1", 2020, "Q1", Decimal("1.5")), ("2", 2021, None, None), ("3", 2022, None, None), ("4", 2020, None, None),
        ("5", 2020, None, None), ("6", None, None, None)]


def test_second_load_of_bridges(spark):
    """Made-up authors; the second batch is loaded twice and shares one author with the first."""
    folder = os.path.join(spark.conf.get("spark.checkpoint.dir"), "wh-bridges")
    load = lambda rows: bridges.load_bridges(
        spark, spark.createDataFrame(rows, "authors string, universities string"), folder, bridges.ARTICLE_BRIDGES)
    assert load([(None, ""), ("", " ; ")]) == 0
    assert bridges.bridge_rows(spark, folder, bridges.ARTICLE_BRIDGES).count() == 0
    assert load([("Bo; al", "U"), ("al;Bo", None), ("", " ; ")]) == 3
    assert load([("Al;Bo", "U")]) == 2 and load([("Al;Bo", "U")]) == 0
    got = sorted(map(tuple, bridges.bridge_rows(spark, folder, bridges.ARTICLE_BRIDGES).collect()))
    assert got == [("authors", 1, 1, "al"), ("authors", 1, 2, "Bo"), ("authors", 2, 2, "Bo"), ("authors", 2, 3, "Al"), ("universities", 1, 1, "U")]


def test_stages_of_listed_urls(spark):
    """Made-up pages: one article in the collection, one stored without a DOI, one IEEE page, failures."""
    at, page = datetime(2024, 1, 1), '<a class="{}" href="{}">doi</a>'
    pages = spark.createDataFrame([
        (1, "a", "acm", "article", at, 200, page.format("issue-item__doi", "https://doi.org/10.1/X ")), (2, "a", "acm", "article", at, 500, None),
        (3, "s", "sd", "article", at, 200, page.format("doi", "other")), (4, "i", "ieee", "article", at, 200, "<p>"),
        (5, "e", "sd", "article", at, 200, None), (6, "n", "sd", "article", at, 200, "<p>")], TABLE_SCHEMAS["web_pages"])
    attempts = spark.createDataFrame([("f",), ("a",), ("f",)], "url string")
    lists = spark.createDataFrame(
        [("l", i, u) for i, u in enumerate(["a", " a", "s", "i ", "e", "f", "n", "never"])] + [("m", 0, "never"), ("m", 1, "a")],
        TABLE_SCHEMAS["url_lists"])
    articles = _articles(spark, [("1", " HTTPS://doi.org/10.1/x"), ("2", "I"), ("3", ""), ("4", None), ("5", "I")], ["doc_id", "doi"])
    got = sorted(map(tuple, crawl_losses.crawl_losses(lists, attempts, pages, articles).collect()))
    assert got == [("l", 7, 2, 2, 2, 1), ("m", 2, 1, 0, 0, 1)]


def test_raw_records_to_star(spark, tmp_path):
    """Made-up records: a repeated one, three that are rejected, and a source without any."""
    row = lambda title, date, authors: (title, "", "Article", None, date, "d", "P", authors, None)
    acm = spark.createDataFrame([row("T", "2020", ["Bo"]), row("T", "2020", ["Bo"]), row("U", "2020", ["Bo"]), row(" ", "1066", [])], TABLE_SCHEMAS["acm_raw"])
    sd = spark.createDataFrame([row("T", "Volume 7, 2 May 2020, 1", ["Bo"]), row("T", "", ["Bo"]), row(None, "", None)], TABLE_SCHEMAS["sd_raw"])
    ieee = spark.createDataFrame([], TABLE_SCHEMAS["ieee_raw"])
    for _ in range(2):
        report = raw_to_warehouse.load_raw_to_warehouse(spark, acm, sd, ieee, "b", str(tmp_path))
        assert sorted(map(tuple, report.collect())) == [("acm", 4, 1, 3, 2), ("ieee", 0, 0, 0, 0), ("sd", 3, 2, 1, 1)]
        assert spark.read.parquet(str(tmp_path / "collection")).count() == 4
        rejected = spark.read.parquet(str(tmp_path / "quarantine")).select(F.array_join("reasons", " ")).collect()
        assert sorted(r[0] for r in rejected) == ["bad_year no_authors no_title", "no_authors no_title no_year", "no_year"]
        assert w.read_facts(spark, str(tmp_path / "warehouse"), "articles").count() == 2


def test_stored_raw_records_to_star(spark, sf_dir, tmp_path):
    report = {r.source: r for r in raw_to_warehouse.load_raw_to_warehouse_job(spark, sf_dir, str(tmp_path)).collect()}
    con = duck_for(sf_dir)
    for source, r in report.items():
        assert r.n_raw == con.execute(f"SELECT count(*) FROM {source}_raw").fetchone()[0] == r.n_rejected + r.n_loaded
        assert 0 < r.n_facts <= r.n_loaded
    facts = w.read_facts(spark, str(tmp_path / "warehouse"), "articles").count()
    assert max(r.n_facts for r in report.values()) <= facts <= sum(r.n_facts for r in report.values())

"""Reports over a few made-up rows, with results worked out by hand."""

from datetime import datetime
from decimal import Decimal

from bibliospark.plans import cleaning, crawl
from bibliospark.plans import ranking_reports as rr
from bibliospark.sources.tables import TABLE_SCHEMAS


def _rankings(spark, rows):
    """Rank records of (title, quartile, year, categories)."""
    return spark.createDataFrame(
        [(str(i), i, title, "", "1,0", quartile, year, categories) for i, (title, quartile, year, categories) in enumerate(rows)],
        TABLE_SCHEMAS["rankings"])


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_quartile_share(spark):
    rows = [("a", "Q1", "2020", "")] * 5 + [("a", "Q2", "2020", "")] * 2 + [("a", "", "2020", ""), ("", "Q3", "2020", ""), (None, "Q1", "2020", "")]
    assert _rows(rr.quartile_share(_rankings(spark, rows))) == [(None, 1, 12.5), ("Q1", 5, 62.5), ("Q2", 2, 25.0)]
    thirds = [("a", "Q1", None, None)] + [("a", "Q2", None, None)] * 15  # 6.25 and 93.75 percent
    assert _rows(rr.quartile_share(_rankings(spark, thirds))) == [("Q1", 1, 6.3), ("Q2", 15, 93.8)]


def test_category_trend_by_text_and_by_whole_category(spark):
    records = _rankings(spark, [
        ("a", "Q1", "2020", "Software (Q1); Art (Q2)"), ("b", "Q1", "2020", "Art (Q2);Software (Q1);"),
        ("c", "Q1", "2021", "Modern Software (Q1)"), ("d", "Q1", "n/a", "Software (Q1); Software (Q1)"),
        ("", "Q1", "2020", "Software (Q1)"), ("e", "Q1", "2020", None)])
    assert _rows(rr.category_trend(records, "Software (Q1)")) == [(None, 1), (2020, 2), (2021, 1)]
    assert _rows(rr.category_trend(records, "Software (Q1)", exact=True)) == [(None, 1), (2020, 2)]


def test_category_year_pivot(spark):
    records = _rankings(spark, [
        ("a", "Q1", "2020", "B; A"), ("b", "Q1", "2020", "A"), ("c", "Q1", "", "C.c"), ("", "Q1", "2020", "D")])
    table = rr.category_year_pivot(records)
    assert table.columns == ["year", "A", "B", "C.c"]
    assert _rows(table) == [(None, None, None, 1), (2020, 2, 1, None)]


def test_latest_and_pending_pages(spark):
    def at(hour):
        return datetime(2024, 1, 1, hour)

    pages = spark.createDataFrame([
        (1, "u", "acm", "search", at(1), 200, "first"), (2, "u", "acm", "search", at(3), 503, "error"),
        (3, "u", "acm", "search", at(3), 404, None), (4, "v", "sd", "article", at(2), 200, None),
        (5, "w", "sd", "article", at(2), 200, "page")], TABLE_SCHEMAS["web_pages"])
    latest = crawl.latest_page_per_url(pages).select("url", "page_id", "status", "html", "n_fetches")
    assert sorted(_rows(latest)) == [("u", 3, 404, None, 3), ("v", 4, 200, None, 1), ("w", 5, 200, "page", 1)]
    lists = spark.createDataFrame([
        ("b", 0, "v"), ("a", 7, "v "), ("a", 9, "v"), ("a", 1, "u"), ("a", 2, "w"), ("c", 3, "x")], "list_name string, pos int, url string")
    pending = crawl.pending_urls(lists, pages).select("url", "n_listed", "first_list", "first_pos")
    assert sorted(_rows(pending)) == [("v", 3, "a", 7), ("x", 1, "c", 3)]


def test_journal_rank_history_and_top_journals(spark):
    schema = TABLE_SCHEMAS["rankings"]
    records = spark.createDataFrame([
        ("a", 1, "Zeta", "", "1.234,5", "Q2", " 2020", "Art (Q1); Music"), ("b", 1, "Eta", "", "0,7", "Q1", "2020", "Art (Q2)"),
        ("c", 1, "", "", "", "-", "2021", "Art"), ("d", 2, None, "", "1.234,5", "Q5", "2020", "Art;;Art (Q3)"),
        ("e", 3, "Nu", "", "2000", "Q1", "2020", "Art (Q9)"), ("f", None, "No id", "", "9", "Q1", "2020", "Art"),
        ("g", 4, "No year", "", "9", "Q1", "n/a", "Art"), ("h", 5, "Xi", "", "1", None, "2020", "Art")], schema)
    history = sorted(_rows(rr.journal_rank_history(records)))
    assert history == [
        (1, 2020, 2, "Q1", Decimal("1234.5"), "Eta"), (1, 2021, 1, None, None, None), (2, 2020, 1, None, Decimal("1234.5"), None),
        (3, 2020, 1, "Q1", Decimal("2000"), "Nu"), (5, 2020, 1, None, Decimal("1"), "Xi")]
    top = sorted(_rows(rr.top_journals_per_category_year(records, k=2)))
    assert top == [
        ("Art", 2020, 1, 1, Decimal("1234.5")), ("Art", 2020, 2, 2, Decimal("1234.5")),
        ("Art (Q9)", 2020, 1, 3, Decimal("2000")), ("Music", 2020, 1, 1, Decimal("1234.5"))]


def test_cleaned_sd_rows(spark):
    """Made-up raw records: a full one, repeated, and one with nothing usable."""
    full = ("T", "", "Article", "Open", "Volume 7, 15 March 2021, 100123", "d", "J", ["Bo B", " Al A ", "", "Bo B"],
            ["View ProfileLab, Univ A, Lima, Peru\nmore", " ", "Univ B, Chile"])
    bare = ("", None, None, "", "no date", None, "", None, None)
    got = _rows(cleaning.clean_sd(spark.createDataFrame([full, bare, full], TABLE_SCHEMAS["sd_raw"])))
    cleaned = ("T", None, "Article", "Open", "15 March 2021", 2021, 3, "March", 15, "d", "J", ["Al A", "Bo B"],
               ["Lab, Univ A, Lima, Peru", "Univ B, Chile"], ["Chile", "Lab", "Univ A", "Univ B"], ["Chile", "Peru"])
    assert got == [cleaned, (None,) * 11 + ([], [], [], []), cleaned]

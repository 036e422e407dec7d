from bibliospark.plans import graphs
from bibliospark.sources.tables import TABLE_SCHEMAS, read_table


def test_fields_come_from_the_first_document_that_has_them(spark):
    """Made-up documents: three of one article, linked by DOI and title, and one alone."""
    title = "A title that is long enough"
    rows = [("b", " ", "", "Article", "", "May 2020", "2020", "5", "May", "", "X/1", "", "Z;A", [], "", "it"),
            ("a", title, None, "", "", "2019?", "n/a", "", "", "", "x/1 ", " ", "A", None, "U", ""),
            ("c", title.upper(), "text", "Note", "open", "2018", "2018", "", "", "", "", "P", "é", ["L", "L"], "V;U", "fr"),
            ("d", " ", "", None, "", "", "", "", "", "", "", "", None, None, None, None)]
    got = graphs.merge_article_records(spark.createDataFrame(rows, TABLE_SCHEMAS["articles"])).collect()
    assert [tuple(r) for r in sorted(got)] == [
        ("a", 3, title, "text", "Article", "open", "May 2020", 2020, 5, "May", None, "x/1 ", "P", ["A", "Z", "é"], ["L", "L"], ["U", "V"], ["fr", "it"]),
        ("d", 1, None, None, None, None, None, None, None, None, None, None, None, [], [], [], [])]


def test_every_document_counts_once(spark, odd_dir):
    articles = read_table(spark, odd_dir, "articles")
    merged = graphs.merge_article_records_job(spark, odd_dir)
    assert merged.agg({"n_documents": "sum"}).first()[0] == articles.count()
    assert merged.select("article_id").distinct().count() == merged.count()

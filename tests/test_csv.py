import os

from bibliospark.plans import exports
from bibliospark.sources import csv as csvio
from tests.conftest import assert_same_rows, data_root, duck_for


def test_export_round_trip_matches_sql(spark):
    for folder in ("sf0.01", "odd"):
        d = os.path.join(data_root(), folder)
        assert_same_rows(exports.export_articles_csv_job(spark, d), duck_for(d), exports.EXPORT_ARTICLES_CSV_SQL)


def test_csv_keeps_quotes_commas_and_spaces(spark):
    # Made-up values with quotes, commas, line breaks and edge spaces.
    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), "csv-edge")
    rows = [("1", ' a "x", y ', "line\nbreak", " nbsp "), ("2", "", None, "Ünïcödé")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    csvio.write_csv(df, out)
    back = sorted(tuple(r) for r in csvio.read_csv_strings(spark, out, ["a", "b", "c", "d"]).collect())
    # '' and NULL both come back as NULL, as every reader of these files expects
    assert back == [("1", ' a "x", y ', "line\nbreak", " nbsp "), ("2", None, None, "Ünïcödé")]


def test_wide_reader_takes_columns_by_position(spark):
    out = os.path.join(spark.conf.get("spark.checkpoint.dir"), "wide-edge")
    names = [f"c{i}" for i in range(len(csvio.WIDE_ARTICLE_COLUMNS))]
    values = [str(i) for i in range(len(names))]
    values[csvio.WIDE_ARTICLE_COLUMNS.index("impact_factor")] = "1.234,5"
    csvio.write_csv(spark.createDataFrame([tuple(values)], ", ".join(f"{n} string" for n in names)), out)
    r = csvio.read_wide_article_csv(spark, out).first()
    assert r.title == "1" and r.title_1 == str(csvio.WIDE_ARTICLE_COLUMNS.index("title_1"))
    assert float(r.impact_factor) == 1234.5 and r.year == csvio.WIDE_ARTICLE_COLUMNS.index("year")

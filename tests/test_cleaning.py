from pyspark.sql import functions as F

from bibliospark.functions import affiliations as aff
from bibliospark.functions.text import locale_decimal
from bibliospark.plans import cleaning


def _one(spark, col, value, ddl="x string"):
    return spark.createDataFrame([(value,)], ddl).select(col.alias("r")).first().r


def test_locale_decimal(spark):
    from decimal import Decimal

    for text, want in {"1.234,5": Decimal("1234.5"), "0,75": Decimal("0.75"), "": None, "n/a": None}.items():
        got = _one(spark, locale_decimal(F.col("x")), text)
        assert (got is None and want is None) or got == want, text


def test_universities_and_countries(spark):
    cases = [
        (["Lab, Univ A, Lima, Peru"], ["Lab", "Univ A"], ["Peru"]),
        (["Univ A, Peru"], ["Peru", "Univ A"], ["Peru"]),
        (["Univ A"], ["Univ A"], []),
        (["Univ A", "Lab, Univ B, Peru"], ["Lab", "Univ A", "Univ B"], ["Peru", "Univ A"]),
        (["Singapore, Singapore"], ["Singapore"], ["Singapore"]),
        ([], [], []),
    ]
    for locs, unis, countries in cases:
        df = spark.createDataFrame([(locs,)], "l array<string>")
        r = df.select(
            aff.affiliation_universities(F.col("l")).alias("u"), aff.affiliation_countries(F.col("l")).alias("c")
        ).first()
        assert (r.u, r.c) == (unis, countries), locs


def test_clean_acm_edge_rows(spark):
    # Made-up raw record with placeholder author entries and profile links.
    raw = spark.createDataFrame(
        [("T", "", "x", "Free", "March 2021", "d", "p",
          ["Bo", "Al\nView Profile", "Search about this author", "Bo", " "],
          ["View ProfileLab, Univ A, Peru\nmore", "", "Univ B"])],
        "title string, abstract string, type string, access string, date string, doi string, "
        "publisher string, authors array<string>, locations array<string>",
    )
    r = cleaning.clean_acm(raw).first()
    assert r.abstract is None and (r.year, r.month, r.month_name, r.day) == (2021, 3, "March", None)
    assert r.authors == ["Al", "Bo"]
    assert r.locations == ["Lab, Univ A, Peru", "Univ B"]
    assert r.universities == ["Lab", "Univ A", "Univ B"]
    assert r.countries == ["Peru", "Univ B"]


def test_clean_ieee_rebuilds_date_text(spark):
    raw = spark.createDataFrame(
        [("T", None, None, None, "2019", None, "", "", "l", "v", None, ["Al\nUniv A, Peru"], None)],
        "title string, abstract string, type string, date array<string>, year string, month int, "
        "month_name string, day string, doi string, publisher string, authors array<string>, "
        "locations array<string>, countries array<string>",
    )
    r = cleaning.clean_ieee(raw).first()
    assert r.date_text == "2019" and r.authors == [] and r.locations == ["Al"]


def test_stable_ids_repeat_and_differ_by_batch(spark):
    from bibliospark.operators.stable_ids import with_stable_ids

    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "x string")
    one = sorted(r.id for r in with_stable_ids(df, "b1").collect())
    again = sorted(r.id for r in with_stable_ids(df.repartition(3), "b1").collect())
    other = sorted(r.id for r in with_stable_ids(df, "b2").collect())
    assert one == again and len(set(one)) == 4 and not set(one) & set(other)
    assert all(len(i) == 24 and int(i, 16) >= 0 for i in one)


def test_ingest_rerun_adds_nothing(spark, sf_dir):
    import os

    target = os.path.join(spark.conf.get("spark.checkpoint.dir"), "ingest-test", "articles")
    batch = cleaning.clean_all_sources(
        *[spark.read.parquet(os.path.join(sf_dir, f"{t}.parquet")) for t in ("acm_raw", "sd_raw", "ieee_raw")]
    )
    from bibliospark.operators.stable_ids import with_stable_ids

    rows = with_stable_ids(batch, "b")
    part = rows.where(F.col("source") == "acm")
    assert cleaning.append_to_collection(spark, part, target) == part.count()
    added = cleaning.append_to_collection(spark, rows, target)
    assert added == rows.count() - part.count()
    assert cleaning.append_to_collection(spark, rows, target) == 0
    stored = spark.read.parquet(target)
    assert stored.count() == batch.count() == stored.select("id").distinct().count()

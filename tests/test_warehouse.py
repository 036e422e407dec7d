import os

import pytest
from pyspark.sql import functions as F

from bibliospark.plans import warehouse as w
from tests.conftest import assert_same_rows, data_root, duck_for

CASES = [
    (w.load_article_dimensions_job, w.LOAD_ARTICLE_DIMENSIONS_SQL),
    (w.load_ranking_dimensions_job, w.LOAD_RANKING_DIMENSIONS_SQL),
    (w.load_sourceid_dimension_job, w.LOAD_SOURCEID_DIMENSION_SQL),
    (w.load_article_facts_job, w.LOAD_ARTICLE_FACTS_SQL),
    (w.load_ranking_facts_job, w.LOAD_RANKING_FACTS_SQL),
    (w.reload_article_warehouse_job, w.RELOAD_ARTICLE_WAREHOUSE_SQL),
    (w.reload_ranking_warehouse_job, w.RELOAD_RANKING_WAREHOUSE_SQL),
    (w.star_articles_per_year_job, w.STAR_ARTICLES_PER_YEAR_SQL),
    (w.star_rankings_per_quartile_job, w.STAR_RANKINGS_PER_QUARTILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_warehouse_matches_sql(spark, job, sql, folder):
    d = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, d), duck_for(d), sql)


def test_dimension_order_and_reload(spark):
    # Made-up members: case variants, a repeat and a NULL.
    wh = os.path.join(spark.conf.get("spark.checkpoint.dir"), "wh-edge")
    dims = [w.Dimension("x", "string", lambda: F.nullif(F.col("x"), F.lit("")))]
    first = spark.createDataFrame([("b",), ("A",), ("a",), ("b",), (None,), ("",)], "x string")
    w.load_dimensions(spark, first, wh, dims)
    w.load_dimensions(spark, spark.createDataFrame([("a",), ("c",)], "x string"), wh, dims)
    got = sorted((r.member, r.id) for r in w.dimension_rows(spark, wh, dims).collect())
    assert got == [("A", 1), ("a", 2), ("b", 3), ("c", 4)]


def test_fact_reload_adds_nothing(spark, small_dir):
    wh = os.path.join(spark.conf.get("spark.checkpoint.dir"), "wh-facts")
    src = spark.read.parquet(os.path.join(small_dir, "articles.parquet")).select(*w.ARTICLE_INPUT)
    w.load_star(spark, src, wh, w.ARTICLE_DIMENSIONS, "articles")
    n = w.read_facts(spark, wh, "articles").count()
    assert w.load_facts(spark, src, wh, w.ARTICLE_DIMENSIONS, "articles") == 0
    assert w.load_dimensions(spark, src, wh, w.ARTICLE_DIMENSIONS) == 0
    assert w.read_facts(spark, wh, "articles").count() == n


def test_facts_of_two_batches(spark):
    # Made-up members: a copy, missing ones, a number and two loads of the second batch.
    wh = os.path.join(spark.conf.get("spark.checkpoint.dir"), "wh-batches")
    dims = [w.Dimension("x", "string", lambda: F.nullif(F.col("x"), F.lit(""))),
            w.Dimension("n", "int", lambda: F.col("n"), numeric=True)]
    schema = "doc_id string, x string, n bigint"
    first = spark.createDataFrame([("1", "b", 10), ("2", "b", 10), ("3", "", None), ("4", None, 9)], schema)
    second = spark.createDataFrame([("5", None, None), ("6", "b", 9), ("7", "a", 10), ("8", "a", None)], schema)
    for batch in (first, second, second):
        w.load_star(spark, batch, wh, dims, "test")
    members = {(r.dimension, r.member): r.id for r in w.dimension_rows(spark, wh, dims).collect()}
    assert members == {("x", "b"): 1, ("x", "a"): 2, ("n", "9"): 1, ("n", "10"): 2}
    facts = sorted(tuple(r) for r in w.read_facts(spark, wh, "test").select("id_fact", "id_x", "id_n").collect())
    assert facts == [(1, None, None), (2, None, 1), (3, 1, 2), (4, 1, 1), (5, 2, None), (6, 2, 2)]


def test_repeated_load_moves_no_members(spark, monkeypatch):
    wh = os.path.join(spark.conf.get("spark.checkpoint.dir"), "wh-again")
    dims = [w.Dimension("x", "string", lambda: F.nullif(F.col("x"), F.lit("")))]
    rows = spark.createDataFrame([("b",), ("a",), (None,), ("",)], "x string")
    assert w.load_dimensions(spark, rows, wh, dims) == 2
    monkeypatch.setattr(w, "number_in_order", None)  # not needed again
    assert w.load_dimensions(spark, rows, wh, dims) == 0

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from bibliospark.llm.sharding import assign_shards


def check(rows, got, limit):
    assert Counter((r.k, r.n_bytes) for r in got) == Counter((k, n or 0) for k, n in rows)
    shards = defaultdict(list)
    for r in got:
        shards[r.shard].append(r.n_bytes)
    for sizes in shards.values():
        assert sum(sizes) <= limit or len(sizes) == 1
    for a in shards:  # no shard's bits begin another's
        assert not any(b != a and b.startswith(a) and "." not in b[len(a):len(a) + 1] for b in shards)
    return shards


def test_shards_keep_their_limit(spark):
    rows = [(i, 10 + i % 7) for i in range(3000)] + [(5000, 900), (5001, 901), (None, None), (None, 3), (7, 17)]
    df = spark.createDataFrame(rows, "k long, size long").withColumn("shard", F.lit("clash"))
    shards = check(rows, assign_shards(df, "k", F.col("size"), 500).collect(), 500)
    assert len(shards) < 4 * sum(n or 0 for _, n in rows) / 500


def test_one_key_with_a_third_of_the_rows(spark):
    rows = [(1, 10)] * 1000 + [(i, 10) for i in range(2000, 4000)]
    check(rows, assign_shards(spark.createDataFrame(rows, "k long, size long"), "k", F.col("size"), 300).collect(), 300)


def test_small_and_empty_tables(spark):
    one = spark.createDataFrame([("a", 5), ("b", 6)], "k string, size long")
    assert {r.shard for r in assign_shards(one, "k", F.col("size"), 100).collect()} == {""}
    assert assign_shards(one.limit(0), "k", F.col("size"), 100).count() == 0


def test_each_row_of_a_divided_key_has_its_shard(spark):
    rows = [(1, 10, f"text {i}") for i in range(100)]
    got = assign_shards(spark.createDataFrame(rows, "k long, size long, text string"), "k", F.col("size"), 300).collect()
    assert sorted(tuple(r.row) for r in got) == sorted(rows) and len({r.shard for r in got}) > 1

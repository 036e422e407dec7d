import math

import numpy as np
import pytest

from bibliospark.llm import vector_search as vs


def by_hand(rows, queries, k):
    usable = lambda v: v is not None and all(x is not None and math.isfinite(x) for x in v)
    whole = lambda v: [math.floor(1024 * float(np.float32(x))) for x in v]
    out = []
    for q, v in queries:
        if not usable(v):
            continue
        scores = [(-sum(a * b for a, b in zip(whole(v), whole(w))), i) for i, w in rows if usable(w) and i != q]
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores, key=lambda x: (x[0], x[1] is not None, x[1] or 0))[:k])]
    return sorted(out)


@pytest.mark.parametrize("shard, first", [(vs.SHARD, vs.FIRST), (40, 20)])
def test_best_vectors_match_all_scores(spark, monkeypatch, shard, first):
    monkeypatch.setattr(vs, "SHARD", shard)
    monkeypatch.setattr(vs, "FIRST", first)
    monkeypatch.setattr(vs, "QUERIES", 3)
    r = np.random.default_rng(1)
    rows = [(i, (r.normal(size=12) * r.choice([0.01, 0.3, 2], size=12)).tolist()) for i in range(300)]
    rows += [(400 + i, rows[7][1]) for i in range(40)] + [(7, rows[8][1]), (None, rows[7][1])]  # copies, and ids that aren't unique
    rows += [(600, None), (700, [math.nan] * 12), (800, [None] + [1.0] * 11), (900, [math.inf] * 12), (1000, [0.0] * 12),
             (1100, [5.0, 5.0]), (1200, [])]
    df = spark.createDataFrame([(*x, i, i) for i, x in enumerate(rows)], "vec_id long, embedding array<float>, rank int, score int").repartition(5)
    queries = [x for x in rows if x[0] is not None and (x[0] % 20 == 0 or x[0] == 401)]
    got = vs.highest_products(df, df.where("vec_id % 20 = 0 OR vec_id = 401"), k=7)
    assert sorted(map(tuple, got.collect())) == by_hand(rows, queries, 7)


def test_fewer_vectors_than_asked_for_and_none(spark):
    df = spark.createDataFrame([(1, [1.0]), (2, [0.5]), (3, [-1.0])], "vec_id long, embedding array<float>")
    got = vs.highest_products(df, df.where("vec_id = 1")).collect()
    assert [tuple(x) for x in sorted(got, key=lambda x: x.rank)] == [(1, 1, 2, 1024 * 512), (1, 2, 3, -1024 * 1024)]
    assert vs.highest_products(df.where("false"), df).count() == vs.highest_products(df, df.where("false")).count() == 0

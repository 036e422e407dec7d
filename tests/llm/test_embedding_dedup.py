import math

import numpy as np
import pytest

from bibliospark.llm import embedding_dedup as ed


def by_hand(rows, least):
    def usable(v, label):
        return (label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)
                and any(x != 0 for x in v))
    unit = [np.float32(v).astype(float) / np.linalg.norm(np.float32(v).astype(float)) if usable(v, l) else None for _, v, l in rows]
    root = list(range(len(rows)))
    find = lambda i: i if root[i] == i else find(root[i])
    links = [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            if unit[i] is None or unit[j] is None or rows[i][2] != rows[j][2] or len(unit[i]) != len(unit[j]):
                continue
            if unit[i] @ unit[j] >= least:
                links[i] += 1
                links[j] += 1
                root[find(i)] = find(j)
    first = {}
    for i, (v, _, _) in enumerate(rows):
        first[find(i)] = min(v, first.get(find(i), v))
    return sorted((v, links[i], first[find(i)]) for i, (v, _, _) in enumerate(rows))


@pytest.mark.parametrize("block", [ed.BLOCK, 7])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ed, "BLOCK", block)
    r = np.random.default_rng(3)
    centres = r.normal(size=(15, 12))
    rows = [(i, (centres[r.integers(15)] + r.normal(size=12) * r.choice([0.05, 0.12, 0.5])).tolist(), int(r.integers(3)))
            for i in range(300)]
    rows += [(400 + i, [1.0] * 12, 1) for i in range(40)] + [(500, [2.0] * 12, 1), (501, [1.0] * 12, None)]
    rows += [(600, None, 1), (601, [0.0] * 12, 1), (602, [float("nan")] + [1.0] * 11, 1), (603, [None] + [1.0] * 11, 1),
             (604, [float("inf")] + [1.0] * 11, 1), (605, [1.0, 1.0], 1), (606, [1.0, 1.0], 1), (607, [], 1)]
    df = spark.createDataFrame([(*x, 0) for x in rows], "vec_id long, embedding array<float>, label int, n int").repartition(5)
    got = ed.similar_vectors(df).collect()
    assert sorted((x.vec_id, x.n_links, x.component_id) for x in got) == by_hand(rows, 0.98)
    assert all(x.kept == (x.vec_id == x.component_id) for x in got)


def test_empty_table(spark):
    assert ed.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0

import math
import random
import re
from collections import Counter

import pytest

from bibliospark.llm import ranked_search as rs

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
A_TO_Z = {i: i + 32 for i in range(65, 91)}


def terms(text):
    return Counter(WORD.findall((text or "").translate(A_TO_Z)))


def by_hand(docs, items, k):
    found = [(i, terms(text)) for i, text in docs]
    documents, total = sum(1 for _, t in found if t), sum(t.total() for _, t in found)
    holding = Counter(w for _, t in found for w in t)
    out = []
    for item, text in items:
        scores = []
        for i, t in found:
            m = 50 + 50 * t.total() * documents // max(1, total)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[w] + 1))) * (10**9 * t[w] // (1000 * t[w] + 20 * m))
                        for w in terms(text) if t[w])
            if score > 0:
                scores.append((-score, i is not None, i or 0))
        out += [(item or 0, n + 1, i, -s) for n, (s, _, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


@pytest.mark.parametrize("sketch, item_bytes", [(rs.SKETCH, rs.ITEM_BYTES), (4, 200)])
def test_best_documents_match_all_scores(spark, monkeypatch, sketch, item_bytes):
    monkeypatch.setattr(rs, "SKETCH", sketch)  # in the second case most words share a place,
    monkeypatch.setattr(rs, "ITEM_BYTES", item_bytes)  # and items are searched for group by group
    r = random.Random(2)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "é", "42"]
    some = lambda n: " ".join(r.choice([str.upper, str.lower])(r.choice(vocabulary[:r.randint(1, 63)])) for _ in range(n))
    docs = [(i, some(r.randint(0, 50))) for i in range(1, 300)] + [(300 + i, "w1 w2, w3 w3") for i in range(30)]
    docs += [(400, None), (401, ""), (402, "?!"), (403, some(20000)), (None, "w5 w6"), (5, "w5 w6 w7")]
    items = [(i, some(r.randint(1, 12))) for i in range(12)] + [(20, "w3"), (21, "w3 W3"), (22, None), (23, ""), (24, "nowhere"), (None, "w5")]
    table = spark.createDataFrame([(*x, "a", 1) for x in docs], "doc_id long, text string, item string, score int").repartition(4)
    got = rs.best_documents(table, spark.createDataFrame([(*x, 1) for x in items], "item_id long, text string, rank int"), k=8)
    assert sorted((x.item_id or 0, x.rank, x.doc_id or 0, x.score) for x in got.collect()) == by_hand(docs, items, 8)


def test_empty_tables(spark):
    docs, items = (spark.createDataFrame([(1, "a b")], f"{c} long, text string") for c in ("doc_id", "item_id"))
    for d, i in ((docs.where("false"), items), (docs, items.where("false"))):
        got = rs.best_documents(d, i)
        assert got.columns == ["item_id", "rank", "doc_id", "score"] and got.count() == 0

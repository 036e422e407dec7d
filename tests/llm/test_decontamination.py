import random
import re

import numpy as np
import pytest

from bibliospark.llm import decontamination as dc
from bibliospark.llm.fm_index import FMIndex, suffix_array

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
A_TO_Z = {i: i + 32 for i in range(65, 91)}


@pytest.mark.parametrize("seed", range(10))
def test_index_finds_every_occurrence(seed):
    r = np.random.default_rng(seed)
    text = r.integers(1, r.integers(2, 9), r.integers(1, 300))
    assert suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())
    patterns = r.integers(1, 9, (50, r.integers(1, 5)))
    k = patterns.shape[1]
    want = {(p, i) for p in range(50) for i in range(len(text) - k + 1) if (text[i:i + k] == patterns[p]).all()}
    assert set(zip(*(x.tolist() for x in FMIndex(text).occurrences(patterns)))) == want


def by_hand(text, items, window):
    words = WORD.findall((text or "").translate(A_TO_Z))
    hit, found = set(), set()
    for item, phrase in items:
        own = WORD.findall((phrase or "").translate(A_TO_Z))
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            for j in range(len(words) - size + 1):
                if words[j:j + size] == own[i:i + size]:
                    hit.update(range(j, j + size))
                    found.add(str(item))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("item_bytes", [dc.ITEM_BYTES, 60])
def test_found_words_and_items(spark, monkeypatch, item_bytes):
    monkeypatch.setattr(dc, "ITEM_BYTES", item_bytes)  # the second one searches group by group
    r = random.Random(5)
    some = lambda n: " ".join(r.choice(["a", "B", "cé", "d1", "E"]) for _ in range(n))
    items = [(i, some(r.randint(3, 9))) for i in range(12)] + [(100, "Zz"), (101, None), (102, "?!"), (11, some(6))]
    texts = [None, "", "zz, ZZ-zz", *(some(r.randint(0, 60)) for _ in range(60)), "x " * 3000 + items[0][1]]
    docs = spark.createDataFrame([(i // 2, x, 1) for i, x in enumerate(texts)], "doc_id long, text string, found int")
    table = spark.createDataFrame(items, "item_id long, text string")
    got = dc.find_passages(docs, table, window=4).collect()
    assert len(got) == len(texts)
    for row in got:
        f = row.found
        assert (f.n_words, f.n_hit, f.item_ids) == by_hand(row.text, items, 4), row.text
        inside = " ".join((row.text or "").encode()[s.start:s.end].decode() for s in f.spans)
        assert len(WORD.findall(inside.translate(A_TO_Z))) == f.n_hit


def test_cut_texts_are_clean_and_others_untouched(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([("x", 1, f"Before, {item.upper()}!  After"), ("y", 2, "one two\tthree  "), ("z", 3, None),
                                  ("x", 1, item)], "found string, doc_id long, text string")
    table = spark.createDataFrame([(7, item)], "item_id long, text string")
    cut = dc.cut_passages(docs, table)
    assert cut.columns == docs.columns
    assert sorted((r.text or "") for r in cut.collect()) == sorted(["Before,  … !  After", "one two\tthree  ", "", " … "])
    assert dc.find_passages(cut, table).where("found.n_hit > 0").count() == 0
    assert dc.cut_passages(docs.limit(0), table).count() == 0
    assert dc.cut_passages(docs, table.limit(0)).exceptAll(docs).count() == 0

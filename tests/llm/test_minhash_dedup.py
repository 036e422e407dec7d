import random
import re

import pytest

from bibliospark.llm import minhash_dedup as md

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, k):
    words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + k]) for i in range(max(1, len(words) - k + 1)))


def by_hand(rows, k, percent):
    sets = [shingles(t, k) for _, t in rows]
    root = list(range(len(rows)))
    find = lambda i: i if root[i] == i else find(root[i])
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(doc, least.get(find(i), doc))
    return sorted((doc, len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(rows))


def made_up_rows():
    """Invented texts: copies with a few changed words, chains of them, and texts of their own."""
    r = random.Random(7)
    word = lambda: "w" + str(r.randint(0, 400))
    rows = [None, "", " \t\n", "one", "ONE", "one two", "  x", "word " * 500, "Word " * 700]
    for _ in range(12):
        base = [word() for _ in range(r.randint(20, 200))]
        for _ in range(r.randint(1, 12)):
            if r.random() < 0.6:
                rows.append(" ".join(base))
            copy = base[:]
            for _ in range(r.randint(0, max(1, len(base) // 40))):
                copy[r.randrange(len(copy))] = word()
            rows.append("  ".join(copy))
            base = copy if r.random() < 0.5 else base
    r.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("k,percent,block", [(3, 85, md.BLOCK_SHINGLES), (5, 80, 1500)])
def test_components_match_all_pairs(spark, monkeypatch, k, percent, block):
    monkeypatch.setattr(md, "BLOCK_SHINGLES", block)  # the second one divides groups of copies among blocks
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, id int")
    got = md.near_duplicates(docs, k, percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == by_hand(rows, k, percent)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_large_group_of_copies_that_are_unlike_its_centre(spark, monkeypatch):
    """Invented texts: all share most of their words with one text, few are similar to it, some only to each other."""
    monkeypatch.setattr(md, "BLOCK_SHINGLES", 3000)
    r = random.Random(4)
    base, rows = [f"w{i}" for i in range(120)], []
    for i in range(40):
        copy = base[:]
        for j in r.sample(range(120), r.choice([1, 6, 8, 10])):
            copy[j] = f"x{r.random()}"
        rows.append(" ".join(copy))
        if i % 4 == 0:
            copy[r.randrange(120)] = "y"
            rows.append(" ".join(copy))
    rows = list(enumerate(rows))
    got = md.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), 3, 85).collect()
    want = by_hand(rows, 3, 85)
    assert 3 < len({x[2] for x in want}) < len(rows)
    assert sorted((x.doc_id, x.n_shingles, x.component_id) for x in got) == want


def test_dropping_keeps_one_of_each_group(spark):
    docs = spark.createDataFrame([("x", 3, "a b c d e f"), ("y", 2, "A b c d e  f"), ("z", 4, None), ("z", 5, None), ("q", 6, "else")],
                                 "key string, doc_id long, text string")
    left = md.drop_near_duplicates(docs)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == {2, 4, 5, 6}
    assert md.near_duplicates(docs.limit(0)).count() == 0


def test_rows_with_equal_or_no_ids_are_dropped_one_by_one(spark):
    """Invented texts: a copy shares its id with a text of its own, and copies have one id or none."""
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "its own words are these"), (3, "g h i j k l"), (3, "g h i j k l"),
            (None, "m n o p q r"), (None, "m n o p q r"), (None, "s t u v w x"), (None, None)]
    left = md.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, left))) == sorted(map(str, [rows[i] for i in (0, 2, 3, 5, 7, 8)]))

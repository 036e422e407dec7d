import hashlib
import random

from pyspark.sql import functions as F

import corpus_pipeline
from bibliospark.llm import suffix_dedup as sd
from bibliospark.llm.suffix_array import suffix_array


def test_suffix_array_matches_sorting():
    r = random.Random(1)
    for _ in range(2000):
        text = [r.randrange(r.randint(1, 4)) for _ in range(r.randint(0, 40))]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def by_hand(rows):
    first = {}
    for doc, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - sd.LENGTH + 1):
            first[data[i:i + sd.LENGTH]] = min(doc, first.get(data[i:i + sd.LENGTH], doc))
    out = []
    for doc, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - sd.LENGTH + 1):
            if first[data[i:i + sd.LENGTH]] < doc:
                gone[i:i + sd.LENGTH] = b"\1" * sd.LENGTH
        kept = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def made_up_rows():
    """Invented texts that share pieces, some of just under and over the length, some periodic."""
    r = random.Random(9)
    some = lambda n: "".join(r.choice("abcdeé 漢") for _ in range(n))
    pieces = [some(n) for n in (30, 45, 50, 51, 60, 90, 300)] + ["ab" * 60, "a" * 200, "x" * 49]
    texts = [None, "", "a" * 49, "a" * 50, "a" * 51, "ab" * 40, some(5000)]
    texts += ["".join(r.choice([some(r.randint(0, 40)), r.choice(pieces), r.choice(pieces)[r.randint(0, 9):]])
                      for _ in range(r.randint(1, 8))) for _ in range(120)]
    texts += [texts[i] for i in r.choices(range(len(texts)), k=30)]
    ids = list(range(len(texts)))
    r.shuffle(ids)
    return list(zip(ids, texts)) + [(5, "q" * 70), (6, "q" * 70), (6, "q" * 80), (6, "q" * 80)]


def test_removed_bytes_match_all_strings(spark, monkeypatch):
    monkeypatch.setattr(sd, "BUCKET_BYTES", 5000)
    monkeypatch.setattr(sd, "ARRAY_BYTES", 300)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, row int")
    assert sorted(map(tuple, sd.repeated_text(docs).collect())) == by_hand(rows)


def test_cut_texts_keep_whole_characters_and_columns(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").select(F.lit(1).alias("part"), "text", "doc_id")
    cut = sd.cut_repeated_text(docs)
    sizes = {r[0]: r[1] - r[2] for r in by_hand(rows) if r[0] != 6}
    assert cut.columns == docs.columns and cut.count() == len(rows)
    for r in cut.where("doc_id != 6").collect():
        assert sizes[r.doc_id] <= len((r.text or "").encode()) and (r.text is None) == (dict(rows)[r.doc_id] is None)
    assert sd.cut_repeated_text(docs.limit(0)).count() == 0
    assert sd.repeated_text(docs.limit(0)).count() == 0


def test_null_ids_stay_as_they_are(spark):
    docs = spark.createDataFrame([(None, "z" * 60), (1, "z" * 60), (None, None)], "doc_id long, text string")
    assert [r.n_removed for r in sd.repeated_text(docs).collect()] == [0, 0, 0]


def test_ids_that_are_texts(spark):
    docs = spark.createDataFrame([("b", "z" * 60), ("a", "z" * 70), ("10", "-"), (None, "z" * 60)], "doc_id string, text string")
    assert sorted((str(r.doc_id), r.n_removed) for r in sd.repeated_text(docs).collect()) == [("10", 0), ("None", 0), ("a", 0), ("b", 60)]


def test_a_common_line_fills_no_group(spark, monkeypatch):
    """One invented line in all documents, between other neighbours in each."""
    monkeypatch.setattr(sd, "BUCKET_BYTES", 4000)
    monkeypatch.setattr(sd, "ARRAY_BYTES", 300)
    r = random.Random(3)
    some = lambda: "".join(r.choice("abcdefgh ") for _ in range(60))
    line = "this made-up line stands in every one of the documents of the table, in all"
    rows = [(i, some() + line + some()) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8).persist()
    sent, compare = spark.sparkContext.accumulator(0), sd._compare_parts
    largest = 8 * sd.ARRAY_BYTES

    def watched(table):
        sizes = table.group_by("mark").aggregate([("doc", "count")]).to_pylist() if table.num_rows else []
        sent.add(sum(s["mark"] is not None and s["doc_count"] * sd.LENGTH > largest for s in sizes))
        return compare(table)

    monkeypatch.setattr(sd, "_compare_parts", watched)
    assert sorted(map(tuple, sd.repeated_text(docs).collect())) == by_hand(rows)
    assert sent.value == 0


def test_only_long_passages_go_and_only_whole_words(spark):
    """Invented texts that share a phrase of 12 words and a passage of 60, after equal ends of words."""
    phrase, passage = (" ".join(f"{c}{i}word" for i in range(n)) for c, n in (("p", 12), ("q", 60)))
    rows = [(1, f"one xxend {phrase} other {passage} lastly"), (2, f"two yyend {phrase} more zzother {passage} lasting so"),
            (3, "漢字" * 10 + "".join(map(chr, range(0x4E00, 0x4E50)))), (4, "".join(map(chr, range(0x4E00, 0x4E50))) + " end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = {r.doc_id: r.text for r in corpus_pipeline.cut_repeated_text(spark, docs, "").collect()}
    assert left == {1: rows[0][1], 2: f"two yyend {phrase} more zzother lasting so", 3: rows[2][1], 4: " end"}


def test_texts_are_shuffled_once_after_the_comparison(spark):
    docs = spark.createDataFrame([(i, f"{i} " + "z" * 60) for i in range(9)], "doc_id long, text string")
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = sd.repeated_text(docs)
        assert sum(r.n_removed for r in found.collect()) == 8 * 61
        final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "ReusedExchange" in final

import random

import corpus_pipeline


def test_all_stages_on_one_table(spark, tmp_path):
    """Invented texts: plain ones, copies with a changed word, a benchmark passage, toxic and poor ones, and nulls."""
    r = random.Random(6)
    plain = lambda n: " ".join(r.choice(["river", "stone", "garden", "letter", "winter", "music"]) + str(r.randint(0, 99)) for _ in range(n))
    item, rows, ratings = plain(20), [], []
    for i in range(60):
        text = plain(80)
        rows += [(3 * i, text), (3 * i + 1, text.replace("river", "brook", 1)), (3 * i + 2, "hateful vile " * 40 + str(i))]
        ratings += [(3 * i, 1, 0), (3 * i + 2, 0, 1)]
    rows += [(900, f"{plain(40)} {item} {plain(40)}"), (901, None), (902, ""), (None, plain(30))]
    write = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    write([(i, text, "en", "web", len(text or ""), "x") for i, text in rows],
          "doc_id long, text string, lang string, source string, n_chars long, found string", "documents")
    write(ratings, "doc_id long, quality int, toxic int", "labels")
    write([("b1", item)], "item_id string, text string", "benchmark")
    seen, docs = {}, spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).cache()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "found"]
        seen[name] = {x.doc_id: x.text for x in docs.collect()}
    ids = [set(x) for x in seen.values()]
    assert not any(i is not None and i < 180 and i % 3 == 2 for i in ids[0]) and 900 in ids[0]
    assert {i for i in ids[1] if i is not None and i < 180} == {i for i in ids[0] if i is not None and i < 180 and i % 3 == 0}
    assert ids[1] == ids[2] == ids[3]
    assert item in seen["suffix-array dedup"][900] and item not in seen["benchmark decontamination"][900]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(str(i) for x in packed for i in set(x.doc_ids)) == sorted(map(str, ids[3]))
    assert all(len(x.ids) == x.n_tokens <= 2048 for x in packed)

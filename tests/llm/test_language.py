import random
import zlib

import numpy as np
import pyarrow as pa

from bibliospark.llm import language


def made_up_rows(n=600):
    """Random words from the letters and endings of three invented languages."""
    r, rows = random.Random(3), []
    parts = {"aa": ["ka", "lo", "mi", "tun"], "bb": ["sch", "öt", "ein", "ka"], "cc": ["ña", "ción", "lo", "que"]}
    for i in range(n):
        lang = r.choice(list(parts))
        text = " ".join("".join(r.choices(parts[lang], k=r.randint(1, 4))) for _ in range(r.randint(5, 60)))
        rows.append((i, text, lang if r.random() < 0.9 else None, lang))
    return rows


def test_held_out_accuracy_and_calibration(spark):
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string, lang string, truth string")
    model = language.fit_language(docs.where(~language.held_out()))
    assert np.mean(model.weights == 0) > 0.5
    truth = {i: t for i, _, _, t in made_up_rows()}
    got = [r for r in language.predict_language(docs, model).collect() if zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    right = np.mean([r.lang_pred == truth[r.doc_id] for r in got])
    assert right > 0.97 and abs(np.mean([r.score for r in got]) - right) < 0.05


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "aa"), (2, "", "aa"), (3, "12 % ½", None), (4, "漢", "aa"), (None, "ka", "bb"),
                                  (5, "ka ka", "bb"), (5, "ka ka", "bb")], "doc_id long, text string, lang string")
    got = language.predict_language(docs, language.fit_language(docs)).collect()
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {1, 2, 3} and len(got) == 7
    assert all(0 <= r.score <= 1 for r in got)
    assert language.fit_language(docs.limit(0)) is None
    assert {r.lang_pred for r in language.predict_language(docs, None).collect()} == {"und"}


def test_runs_stay_within_a_text():
    alone = [next(language.gram_counts(pa.array([x])))[0] for x in ("ab", "Cd", "é")]
    together = [c for c, _ in language.gram_counts(pa.array(["ab", "Cd", "é"]))]
    assert all((a == b).all() for a, b in zip(alone, together)) and alone[0].sum() == 3

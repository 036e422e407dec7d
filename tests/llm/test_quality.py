import random

import numpy as np
import pyarrow as pa

from bibliospark.llm import quality


def made_up_rows(n=3000, seed=1):
    """Texts invented for the test: harsh words lower a text's grade most, symbols less."""
    r = random.Random(seed)
    rows = []
    for i in range(n):
        grade = r.choice([0, 1, 2, 2])
        words = [r.choice("red green blue stone river light wind house").strip() + str(r.randint(0, 30)) if r.random() < 0.3
                 else r.choice("the of and to in".split()) for _ in range(r.randint(20, 80))]
        if grade == 0:
            words[r.randrange(len(words))] = "wretch"
        if grade == 1:
            words = [w + r.choice(["%%", "##"]) for w in words]
        rows.append((i, " ".join(words), grade))
    return rows


def test_held_out_accuracy_and_order(spark):
    docs = spark.createDataFrame(made_up_rows(), "doc_id long, text string, grade int")
    model = quality.fit_quality(docs.where("doc_id % 3 > 0").drop("grade"), docs.select("doc_id", "grade"))
    assert (np.diff(model.thresholds) > 0).all()
    truth = {i: g for i, _, g in made_up_rows()}
    got = quality.grade_documents(docs.drop("grade"), model).where("doc_id % 3 = 0").collect()
    assert np.mean([r.kept == (truth[r.doc_id] == 2) for r in got]) > 0.95
    mean = [np.mean([r.expected_grade for r in got if truth[r.doc_id] == g]) for g in range(3)]
    assert mean[0] < mean[1] < mean[2]
    kept = {r.doc_id for r in quality.grade_documents(docs, model).where("kept").collect()}
    filtered = quality.keep_good_documents(docs, model)
    assert filtered.columns == docs.columns and {r.doc_id for r in filtered.collect()} == kept


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (2, "", 5), (None, "x " * 50_000, 5), (4, "...", 5)],
                                 "doc_id long, text string, chance int")
    model = quality.fit_quality(docs, spark.createDataFrame([(1, 0), (2, 2), (4, None), (None, 1)], "doc_id long, grade int"))
    assert quality.grade_documents(docs, model).count() == 5
    assert quality.grade_documents(docs.limit(0), model).count() == 0
    unrated = quality.fit_quality(docs, spark.createDataFrame([], "doc_id long, grade int"))
    assert unrated is None and quality.grade_documents(docs, None).where("kept").count() == 5


def test_features_are_present_once_a_text():
    (features, counts), = quality.present_features(pa.array(["b b a", None, "a"]))
    assert counts.tolist() == [4, 2, 3] and len(features) == 9

import random
import re

from bibliospark.llm.license_scan import scan_licenses
from bibliospark.llm.license_templates import BASE_PHRASES, NOTICES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def by_hand(text):
    words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
    found = [(i, label) for label, phrase in BASE_PHRASES for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({x for _, x in found})))


def test_base_phrases(spark):
    r = random.Random(2)
    pool = "gnu GNU general public license License apache cc CC-BY by mit MIT é of the".split()
    texts = [" ".join(r.choices(pool, k=r.randint(0, 40))) for _ in range(300)]
    texts += [None, "", "mit", "MIT-License", "cc by cc by", "gnu general public", "mit", "license", "cc by " * 3000]
    docs = spark.createDataFrame([(i // 2, x, "x") for i, x in enumerate(texts)], "doc_id long, text string, gram string")
    got = sorted((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels)
                 for r in scan_licenses(docs).na.fill(-1, ["first_word", "last_word"]).collect())
    want = sorted((i // 2, *(-1 if x is None else x for x in by_hand(t))) for i, t in enumerate(texts))
    assert got == want
    assert scan_licenses(docs.limit(0)).count() == 0


def test_notices_with_changes(spark):
    r = random.Random(4)
    rows, want = [], {}
    for i, (label, notice) in enumerate(NOTICES):
        words = notice.split()
        if len(words) > 15:
            words[7] = "changed"
            words.insert(12, "added")
        noise = [str(r.random()) for _ in range(50)]
        rows.append((i, " ".join([*noise, *words, *noise])))
        want[i] = label
    rows.append((99, "the terms of this software and the License are in no way quoted"))
    got = {x.doc_id: x for x in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, label in want.items():
        assert label in got[i].labels.split(","), (label, got[i])
        span = next(s for s in got[i].spans if s.label == label)
        assert span.first_word >= 100 and 0.75 <= got[i].score <= 1
    assert got[99].labels == "" and got[99].score == 0

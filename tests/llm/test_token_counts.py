import os
from collections import Counter

import pytest

from bibliospark.llm import token_counts as tc

TEXTS = [None, "", "plain words here", "one\ntwo\n\n\nthree", "naïve 漢字 😀 end\n", "\n", "a" * 3000, "x \n y"]


def by_hand(text, starts, crossing):
    """Counts token by token, finding each one's place in the text by decoding."""
    encoding, _ = tc._encoding(os.path.join(os.environ["TOKENIZER_DIR"], tc.RANKS_FILE))
    counts, at = Counter(), 0
    data = text.encode()
    for token in encoding.encode_ordinary(text):
        size = len(encoding.decode_single_token_bytes(token))
        first = sum((b & 0xC0) != 0x80 for b in data[:at + 1]) - 1
        last = sum((b & 0xC0) != 0x80 for b in data[:at + size]) - 1
        counts[max(i for i, s in enumerate(starts) if s <= (first if crossing == "first" else last))] += 1
        at += size
    return counts


@pytest.mark.parametrize("crossing", ["first", "last"])
def test_line_counts(spark, crossing):
    docs = spark.createDataFrame([(i, x, 5) for i, x in enumerate(TEXTS)], "doc_id long, text string, section int")
    rows = tc.section_token_counts(docs, crossing=crossing).collect()
    for i, text in enumerate(TEXTS):
        text = text or ""
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.section)
        lines = text.split("\n")
        assert len(own) == len(lines)
        assert [text[r.start:r.end].rstrip("\n") for r in own] == [x for x in lines]
        want = by_hand(text, [r.start for r in own], crossing)
        assert [r.n_tokens for r in own] == [want[k] for k in range(len(own))]


def test_given_sections_and_crossing_tokens(spark):
    docs = spark.createDataFrame([(1, "hello world", [3, 99]), (2, "a\nb", None)],
                                 "doc_id long, text string, cuts array<int>")
    first = {(r.doc_id, r.section): (r.start, r.end, r.n_tokens, r.n_crossing)
             for r in tc.section_token_counts(docs, sections="cuts").collect()}
    assert first[1, 0] == (0, 3, 1, 1) and first[1, 1] == (3, 11, 1, 0) and first[1, 2] == (11, 11, 0, 0)
    assert (2, 1) in first
    last = tc.section_token_counts(docs, sections="cuts", crossing="last").where("doc_id = 1 and section < 2").collect()
    assert sorted((r.section, r.n_tokens) for r in last) == [(0, 0), (1, 2)]


def test_empty_table(spark):
    assert tc.section_token_counts(spark.createDataFrame([], "doc_id long, text string")).count() == 0

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from bibliospark.llm import packing


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def test_ids_are_those_of_the_whole_text(tokenizer_file):
    whole = Tokenizer.from_file(tokenizer_file)
    texts = ["", " ", "Don't STOP now", "áe\x1cb\tc\x85d", "İstanbul ΣΑΣ 12345 !!?", "<|endoftext|> x<|endoftext|>y",
             "x" * 300, "\n\n a\r\nb ", "naïve café 漢字 ́b",
             "Words, with%%% symbols*** (here) it's| DON'T. x's, K", "".join(map(chr, range(1, 0x250)))]
    encoder = packing.Encoder(tokenizer_file)
    for text in texts:
        assert encoder.ids(text).tolist() == whole.encode(text, add_special_tokens=False).ids, text


def filled(places):
    """The lengths in each sequence; checks that they leave no gap and don't overlap."""
    sequences, numbers = defaultdict(list), defaultdict(set)
    for length, first, n, each, sequence, offset in places:
        for j in range(n):
            sequences[sequence + j // each].append((offset + j % each * length, length))
            assert first + j not in numbers[length]
            numbers[length].add(first + j)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
    return sequences, {x: len(n) for x, n in numbers.items()}


@pytest.mark.parametrize("seed", range(20))
def test_plan_places_every_piece_once_and_wastes_little(seed):
    r = random.Random(seed)
    capacity = r.choice([7, 64, 2048])
    counts = Counter(min(capacity, 1 + int(r.expovariate(4 / capacity))) for _ in range(r.choice([1, 50, 5000])))
    places, n = packing.plan_sequences(counts, capacity)
    sequences, placed = filled(places)
    assert placed == counts and len(sequences) == n
    assert all(sum(x for _, x in parts) <= capacity for parts in sequences.values())
    assert all(sum(3 * x > capacity for _, x in parts) <= 2 for parts in sequences.values())
    assert n <= 1.25 * sum(x * k for x, k in counts.items()) / capacity + 1


def test_packed_table(spark, tokenizer_file):
    texts = [None, "", "one two three", "one two three", "word " * 50, "a b c d e f g"]
    rows = [(i if i != 3 else 2, x, "other") for i, x in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length string")
    packed = packing.pack_documents(docs, tokenizer_file, capacity=16).collect()
    whole = Tokenizer.from_file(tokenizer_file)
    want = Counter()
    for i, x, _ in rows:
        ids = whole.encode(x or "", add_special_tokens=False).ids + [packing.END_ID]
        for k in range(0, len(ids), 16):
            part = ids[k:k + 16]
            want[i, k // 16, k, len(part), zlib.crc32(np.array(part, "<u4").tobytes()), tuple(part)] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32, tuple(r.ids)) for r in packed) == want
    places = defaultdict(list)
    for r in packed:
        places[r.sequence_id].append((r.offset, r.length, r.ids))
    for parts in places.values():
        assert [o for o, _, _ in sorted(parts)] == list(np.cumsum([0] + [n for _, n, _ in sorted(parts)])[:-1])
    made = packing.training_sequences(packing.pack_documents(docs, tokenizer_file, capacity=16)).collect()
    assert sum(len(r.ids) for r in made) == sum(k[3] * n for k, n in want.items())
    assert all(r.n_tokens == len(r.ids) <= 16 for r in made)


def test_empty_table(spark, tokenizer_file):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file).count() == 0


def test_ids_of_stored_texts(spark, tokenizer_file):
    whole = Tokenizer.from_file(tokenizer_file)
    for folder in ("odd", "sf0.001"):
        docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "documents.parquet"))
        texts = [r.text for r in docs.where("text IS NOT NULL").collect()]
        encoder = packing.Encoder(tokenizer_file)
        for text in texts:
            assert encoder.ids(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_strings_are_remembered_between_tasks(spark, tokenizer_file):
    docs = spark.createDataFrame([(i, f"word{i} and more words") for i in range(64)], "doc_id long, text string").repartition(16)
    packing.token_pieces(docs, tokenizer_file).collect()

    def remembered(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(packing.shared_encoder(tokenizer_file))] * batch.num_rows, pa.int64())], ["n"])

    assert max(r.n for r in docs.mapInArrow(remembered, "n long").collect()) > 0

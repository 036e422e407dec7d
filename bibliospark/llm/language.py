"""Tell the language of a text with a sparse linear model of its characters.

A text is described by how often each run of one to three characters occurs
in it, weighted by how few documents have that run (TF-IDF). Multinomial
logistic regression is trained online by following the regularised leader,
whose L1 penalty leaves most weights at zero; a temperature, fitted on
documents set aside, makes its scores honest chances.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.llm.text_arrays import Block, blocks
from bibliospark.sources.tables import read_table

#: Hash values of character runs.
BITS = 13
GRAMS = 1 << BITS
#: About so many documents at most are learned from, as many of each language where it has them.
TRAINING_DOCUMENTS = 4_000
#: The language of a text without a letter.
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    rarity: np.ndarray
    weights: np.ndarray
    temperature: float


def _characters(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Code points in lower case (Latin letters) and where each text starts;
    ASCII characters that aren't letters are 0."""
    codes = np.frombuffer(block.data.tobytes().decode().encode("utf-32-le"), np.uint32).copy()
    leads = np.concatenate([[0], np.cumsum((block.data & 0xC0) != 0x80)])
    upper = (codes >= 65) & (codes <= 90) | (codes >= 0xC0) & (codes <= 0xDE) & (codes != 0xD7)
    codes[upper] += 32
    codes[(codes < 97) | (codes > 122) & (codes < 128)] = 0
    return codes, leads[block.starts]


def gram_counts(texts: pa.Array) -> Iterator[tuple[np.ndarray, bool]]:
    """For each text: the count of each hashed run of characters, and whether it has a letter."""
    for block in blocks(texts):
        codes, starts = _characters(block)
        padded = np.concatenate([codes, np.zeros(2, np.uint32)])
        one, two, three = padded[:-2], padded[1:-1], padded[2:]
        hashes, gram = [], np.zeros(len(one), np.uint32)
        for size, c in enumerate((one, two, three)):
            gram = (gram + c + np.uint32(1)) * np.uint32(0x9E3779B1)
            gram ^= gram >> np.uint32(15)
            hashes.append((gram * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BITS))
        blank = (one == 0) & (two == 0)
        for a, b in zip(starts[:-1], starts[1:]):
            counts = np.zeros(GRAMS, np.int64)
            for more, h in enumerate(hashes):  # a run of 1 + more characters starts before b - more
                end = max(a, b - more)
                counts += np.bincount(h[a:end][~blank[a:end]], minlength=GRAMS)
            letters = codes[a:b][codes[a:b] > 0]
            yield counts, bool(len(letters)) and (bool((letters < 128).any()) or any(chr(c).isalpha() for c in letters))


def _tf_idf(counts: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs that a text has and their weights, of length 1 together."""
    present = np.flatnonzero(counts)
    weights = np.log1p(counts[present]) * rarity[present]
    return present, weights / max(1e-9, np.sqrt((weights**2).sum()))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit_ftrl(rows: list[tuple[np.ndarray, np.ndarray]], classes: np.ndarray, n_classes: int, passes: int = 3,
             rate: float = 0.5, l1: float = 0.05, l2: float = 0.01) -> np.ndarray:
    """Weights (runs x classes) by follow-the-regularised-leader, with a step
    size for each weight and both penalties solved for exactly."""
    z, n = np.zeros((GRAMS, n_classes)), np.zeros((GRAMS, n_classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, -(z - np.sign(z) * l1) / ((1 + np.sqrt(n)) / rate + l2), 0)

    for _ in range(passes):
        for (present, x), y in zip(rows, classes):
            zi, ni = z[present], n[present]
            w = weights(zi, ni)
            slope = x[:, None] * (_softmax(x @ w) - (np.arange(n_classes) == y))
            more = ni + slope**2
            z[present] = zi + slope - (np.sqrt(more) - np.sqrt(ni)) / rate * w
            n[present] = more
    return weights(z, n)


def fit_temperature(logits: np.ndarray, classes: np.ndarray) -> float:
    """The divisor of the logits under which the right classes are likeliest."""
    tried = np.geomspace(0.02, 5, 60)
    if not len(classes):
        return 1.0
    loss = [-np.log(_softmax(logits / t)[np.arange(len(classes)), classes] + 1e-12).mean() for t in tried]
    return float(tried[int(np.argmin(loss))])


def fit_language(docs: DataFrame, most: int = TRAINING_DOCUMENTS) -> LanguageModel | None:
    """Learn from the text and lang of `docs`; rows without a lang are left
    out. How rare each run is counts over all of them, the weights are learned
    from about `most`. None if no row has a lang."""
    docs = docs.select("doc_id", "text", "lang").where("lang IS NOT NULL")
    sizes = {r.lang: r["count"] for r in docs.groupBy("lang").count().collect()}  # one row a language
    if not sizes:
        return None
    languages = sorted(sizes)

    def document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(GRAMS, np.int64)
        for batch in batches:
            for counts, _ in gram_counts(batch.column("text")):
                total += counts > 0
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(GRAMS)), pa.array(total)], ["gram", "n"])

    frequency = np.zeros(GRAMS)
    per_gram = docs.select("text").mapInArrow(document_counts, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    for r in per_gram.collect():  # GRAMS rows
        frequency[r.gram] = r.n
    rarity = np.log((1 + sum(sizes.values())) / (1 + frequency)) + 1

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_tf_idf(counts, rarity) for counts, _ in gram_counts(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), pa.array([p.astype(np.int32) for p, _ in rows], pa.list_(pa.int32())),
                 pa.array([x.astype(np.float32) for _, x in rows], pa.list_(pa.float32()))], ["lang", "grams", "x"])

    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, most / len(sizes) / n))])
    order = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(1_000_000))
    sample = docs.where(order < 1_000_000 * share[F.col("lang")]).select("lang", "text").mapInArrow(
        features, "lang string, grams array<int>, x array<float>").toArrow()
    rows = [(g.values.to_numpy(), x.values.to_numpy().astype(float)) for g, x in zip(sample["grams"], sample["x"])]
    classes = np.array([languages.index(x) for x in sample["lang"].to_pylist()], np.int64)
    mixed = np.random.default_rng(0).permutation(len(rows))
    aside, learned = mixed[:len(mixed) // 5], mixed[len(mixed) // 5:]
    weights = fit_ftrl([rows[i] for i in learned], classes[learned], len(languages))
    logits = np.array([rows[i][1] @ weights[rows[i][0]] for i in aside]).reshape(len(aside), len(languages))
    return LanguageModel(languages, rarity, weights, fit_temperature(logits, classes[aside]))


def predict_language(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred and score, the chance of that language, from the whole
    text. A text that is null or has no letter is UNKNOWN with score 1, as is
    every text, with score 0, if there is no model."""
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for counts, has_letter in gram_counts(batch.column("text")):
                if model is None or not has_letter:
                    found.append((UNKNOWN, 0.0 if has_letter else 1.0))
                    continue
                present, x = _tf_idf(counts, model.rarity)
                chances = _softmax(x @ model.weights[present] / model.temperature)
                found.append((model.languages[int(chances.argmax())], float(chances.max())))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {doc_type}, lang_pred string, score double")


def held_out() -> Column:
    """True for the fifth of the documents that no model may learn from; a null id counts as an empty one."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def predict_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from four fifths of the documents and predict the language of all."""
    docs = read_table(spark, data_dir, "documents")
    predicted = predict_language(docs, fit_language(docs.where(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")

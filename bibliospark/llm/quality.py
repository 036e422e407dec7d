"""Grade documents by quality with an ordinal regression on hashed text.

Each document gets one latent score, the sum of the weights of the words and
symbols in it. Ordered thresholds cut the scores into grades, so a rating of
2 says more than "not 0", and all grades share their weights: the cumulative
link model, log-odds P(grade <= k) = threshold_k - score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.llm.staging import frees_memory
from bibliospark.llm.text_arrays import ALNUM, LOWER, NOT_SPACE, blocks, words
from bibliospark.sources.tables import read_table

#: Hash values of words and symbols.
FEATURES = 1 << 18
#: One weight for each of them and for the 11 values of each shape feature.
WEIGHTS = FEATURES + 22
#: About so many rated documents are learned from, chosen by their ids' hash.
TRAINING_DOCUMENTS = 10_000
#: A feature in fewer of them gets no weight.
LEAST_DOCUMENTS = 5
#: Documents are kept from this chance on of having at least the wanted grade.
LEAST_CHANCE = 0.5
#: 1 for letters and digits, 2 for symbols, 0 for white space.
WORDS_AND_SYMBOLS = np.where(ALNUM == 1, 1, 2 * NOT_SPACE).astype(np.uint8)


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def present_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, in order, what is in it: the features of a block of
    texts, each once a text, and how many each text has.

    Besides words and symbols, a text has two shape features, the tenths of
    its words and symbols that are symbols and that repeat the one of their
    kind before them.
    """
    for block in blocks(texts):
        found, n = words(block, WORDS_AND_SYMBOLS), len(block.starts) - 1
        feature = (found.hash >> np.uint64(64 - 18)).astype(np.int64)
        total = np.maximum(np.bincount(found.text, minlength=n), 1)
        symbol = ALNUM[LOWER[block.data[found.start]]] == 0
        again = np.zeros(len(feature), bool)
        again[1:] = (feature[1:] == feature[:-1]) & (found.text[1:] == found.text[:-1])
        shapes = [10 * np.bincount(found.text, x, n) // total + 11 * i for i, x in enumerate((symbol, again))]
        text = np.concatenate([found.text, np.tile(np.arange(n), 2)])
        feature = np.concatenate([feature, *(FEATURES + x.astype(np.int64) for x in shapes)])
        pairs = np.unique(text * WEIGHTS + feature)
        yield pairs % WEIGHTS, np.bincount(pairs // WEIGHTS, minlength=n)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The sum of each text's values; 0 for a text without any."""
    total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def fit_ordinal(features: np.ndarray, counts: np.ndarray, grades: np.ndarray, n_grades: int,
                steps: int = 150, rate: float = 0.2, penalty: float = 2e-4) -> OrdinalModel:
    """Maximum likelihood with a quadratic penalty on the weights, by Adam.

    The thresholds are the first one and the logs of the steps up from it,
    which keeps them in order whatever the data.
    """
    used = np.flatnonzero(np.bincount(features) >= LEAST_DOCUMENTS)
    kept = np.isin(features, used)
    counts = _sums(kept, counts).astype(np.int64)
    at = np.searchsorted(used, features[kept])
    w, n = np.zeros(len(used) + n_grades - 1), len(grades)
    share = np.cumsum(np.bincount(grades, minlength=n_grades) + 1.0)[:-1] / (n + n_grades)
    start = np.log(share / (1 - share))
    w[len(used)] = start[0]
    w[len(used) + 1:] = np.log(np.maximum(np.diff(start), 1e-3))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    rows = np.arange(n)
    for step in range(1, steps + 1):
        gaps = np.exp(w[len(used) + 1:])
        cuts = np.concatenate([[-np.inf], w[len(used)] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        score = _sums(w[at], counts)
        high, low = (_sigmoid(cuts[grades + i] - score) for i in (1, 0))
        chance = np.maximum(high - low, 1e-9)
        up, down = high * (1 - high) / chance, low * (1 - low) / chance
        slope = np.zeros_like(w)
        slope[:len(used)] = np.bincount(at, np.repeat((up - down) / n, counts), len(used)) + penalty * w[:len(used)]
        by_cut = np.zeros((n, n_grades + 1))
        by_cut[rows, grades + 1] -= up / n
        by_cut[rows, grades] += down / n
        by_cut = by_cut.sum(0)[1:-1]
        slope[len(used)] = by_cut.sum()
        slope[len(used) + 1:] = gaps * np.cumsum(by_cut[::-1])[::-1][1:]
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        now = rate * (1 - step / (steps + 1))
        w -= now * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(WEIGHTS, np.float32)
    weights[used] = w[:len(used)]
    return OrdinalModel(weights, w[len(used)] + np.concatenate([[0], np.cumsum(np.exp(w[len(used) + 1:]))]))


def grade_chances(model: OrdinalModel, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """P(grade >= k) of each text for k = 1, 2, ..."""
    return _sigmoid(_sums(model.weights[features], counts)[:, None] - model.thresholds[None, :])


def grade_of_labels() -> Column:
    """Grades from the labels table: 0 for toxic documents, 1 for poor and 2 for good ones."""
    return F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)


def fit_quality(docs: DataFrame, ratings: DataFrame, n_grades: int = 3,
                most: int = TRAINING_DOCUMENTS) -> OrdinalModel | None:
    """Learn grades 0..n_grades-1 from ratings (doc_id, grade) of about `most`
    documents at most; null grades and ids are left out. None if no document
    has a rating."""
    ratings = ratings.select("doc_id", F.col("grade").cast("int").alias("grade")).where("doc_id IS NOT NULL AND grade >= 0")
    n = ratings.count()
    chosen = ratings.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(1e6 * min(1, most / max(1, n))))

    @frees_memory
    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for found, counts in present_features(batch.column("text")):
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("grade").slice(row, len(counts)), pa.ListArray.from_arrays(ends, found.astype(np.int32))],
                    ["grade", "features"])
                row += len(counts)

    rated = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # `most` bounds its size
             .select("grade", "text").mapInArrow(features, "grade int, features array<int>").toArrow())
    if not rated.num_rows:
        return None
    lists = pa.concat_arrays(rated["features"].chunks)
    return fit_ordinal(lists.flatten().to_numpy().astype(np.int64), np.diff(lists.offsets.to_numpy()).astype(np.int64),
                       rated["grade"].to_numpy(), n_grades)


def _chances(model: OrdinalModel, texts: pa.Array) -> np.ndarray:
    return np.concatenate([np.zeros((0, len(model.thresholds)))]
                          + [grade_chances(model, f, n) for f, n in present_features(texts)])


def grade_documents(docs: DataFrame, model: OrdinalModel | None, least: float = LEAST_CHANCE) -> DataFrame:
    """doc_id, expected_grade, chance (of the highest grade) and kept, whether
    that is at least `least`. A null text is graded as an empty one. Without a
    model nothing is known: grade and chance are null and all is kept."""
    if model is None:
        return docs.select("doc_id", F.lit(None).cast("double").alias("expected_grade"),
                           F.lit(None).cast("double").alias("chance"), F.lit(True).alias("kept"))

    @frees_memory
    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            p = _chances(model, batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(p.sum(1)), pa.array(p[:, -1]), pa.array(p[:, -1] >= least)],
                ["doc_id", "expected_grade", "chance", "kept"])

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        grade, f"doc_id {doc_type}, expected_grade double, chance double, kept boolean")


def keep_good_documents(docs: DataFrame, model: OrdinalModel | None, least: float = LEAST_CHANCE) -> DataFrame:
    """The documents that grade_documents() keeps, with all their columns."""
    if model is None:
        return docs

    @frees_memory
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_chances(model, batch.column("text"))[:, -1] >= least))

    return docs.mapInArrow(keep, docs.schema)


def grade_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from the labels table and grade every document."""
    docs = read_table(spark, data_dir, "documents")
    ratings = read_table(spark, data_dir, "labels").select("doc_id", grade_of_labels().alias("grade"))
    return grade_documents(docs, fit_quality(docs, ratings))

"""Find licence notices in documents by voting on diagonals.

All pairs of neighbouring words of the documents are joined by hash to the
places where the templates have them. A template quoted in a text gives many
matches at one offset between text and template, a diagonal of the matrix of
both. Words that were put in or left out move the rest to a diagonal close by,
so neighbouring diagonals are merged into one span before it is judged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibliospark.llm.license_templates import BASE_PHRASES, NOTICES
from bibliospark.llm.text_arrays import ALNUM, blocks, gram_hashes, words
from bibliospark.sources.tables import read_table

#: Words in a gram.
GRAM = 2
#: So many words may be put in or left out between parts of a span.
DRIFT = 3
#: The share of a notice's grams that a span needs.
LEAST_SHARE = 0.75


def word_grams(docs: DataFrame) -> DataFrame:
    """row, doc_id, n_words and grams: for each word of the whole text the hash
    of the GRAM words from there on, 0 for the last ones. `row` tells rows
    apart that have the same doc_id."""
    names = ["row", "doc_id", "n_words", "grams"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                found, n = words(block, ALNUM), len(block.starts) - 1
                counts = np.bincount(found.text, minlength=n)
                ends = np.concatenate([[0], np.cumsum(counts)])
                grams = np.zeros(len(found.hash), np.uint64)
                grams[:max(0, len(grams) - GRAM + 1)] = gram_hashes(found.hash, GRAM)
                grams[np.arange(len(grams)) + GRAM > ends[found.text + 1]] = 0  # they would reach into the next text
                lists = pa.ListArray.from_arrays(ends.astype(np.int32), grams.view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(name).slice(block.first, n) for name in ("row", "doc_id")]
                    + [pa.array(counts.astype(np.int64)), lists], names)

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").mapInArrow(
        cut, f"row bigint, doc_id {doc_type}, n_words bigint, grams array<bigint>")


def template_grams(spark: SparkSession, base: list[tuple[str, str]], notices: list[tuple[str, str]]) -> DataFrame:
    """gram, template, label, exact, at and n_grams: where each template has each gram."""
    rows, texts = [], [*base, *notices]
    for block in blocks(pa.array([text for _, text in texts], pa.string())):
        found = words(block, ALNUM)
        for i in range(len(block.starts) - 1):
            own = gram_hashes(found.hash[found.text == i], GRAM).view(np.int64).tolist()
            template = block.first + i
            rows += [(g, template, texts[template][0], template < len(base), at, len(own)) for at, g in enumerate(own)]
    return spark.createDataFrame(rows, "gram bigint, template int, label string, exact boolean, at int, n_grams int")


def _diagonals(grams: DataFrame, templates: DataFrame) -> DataFrame:
    """The votes of each diagonal of each text and template, and one row
    without a template for each text, which counts the grams that match none;
    the last one never does."""
    places = grams.select("row", "doc_id", "n_words", F.posexplode_outer("grams").alias("pos", "gram"))
    matches = places.join(F.broadcast(templates.select("gram", "template", "at")), "gram", "left")  # part of the library
    return matches.groupBy("row", "template", (F.col("pos") - F.col("at")).alias("diagonal")).agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
        F.count(F.lit(1)).alias("votes"), F.min("pos").alias("first"), F.max("pos").alias("last"))


def license_spans(diagonals: DataFrame, templates: DataFrame) -> DataFrame:
    """The places where a template stands, as label, exact, first_word,
    last_word and share: the whole of a base phrase, or LEAST_SHARE of a
    notice in not many more words than it has. Texts keep their row without a
    template."""
    facts = F.broadcast(templates.select("template", "label", "exact", "n_grams").distinct())
    in_order = Window.partitionBy("row", "template").orderBy("diagonal")
    far = F.col("diagonal") - F.lag("diagonal").over(in_order) > F.when(F.col("exact"), 0).otherwise(DRIFT)
    spans = (
        diagonals.join(facts, "template", "left")
        .withColumn("span", F.sum(F.when(far, 1).otherwise(0)).over(in_order))
        .groupBy("row", "template", "label", "exact", "n_grams", "span")
        .agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.min("first").alias("first_word"),
             (F.max("last") + GRAM - 1).alias("last_word"), F.sum("votes").alias("votes"))
        .withColumn("share", F.when(F.col("n_grams").isNotNull(), F.least(F.lit(1.0), F.col("votes") / F.col("n_grams"))))
    )
    length = F.col("last_word") - F.col("first_word") + 1
    return spans.where(
        F.col("template").isNull() | F.col("exact") & (F.col("share") == 1)
        | ~F.col("exact") & (F.col("share") >= LEAST_SHARE) & (length < F.col("n_grams") + GRAM + 2 * DRIFT))


def scan_licenses(docs: DataFrame, base: list[tuple[str, str]] = BASE_PHRASES,
                  notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """One row per document: doc_id, n_words, n_base (places of base phrases),
    first_word and last_word (where the first and last of them start),
    base_labels and labels (distinct, sorted, joined by commas), score (the
    best share of a template found, else 0) and spans (label, share, first
    and last word).

    Words are runs of letters and digits, whatever the case of A-Z, numbered
    from 0. Null texts have none. Rows with equal doc_id stay apart. Templates
    need GRAM words at least.
    """
    templates = template_grams(docs.sparkSession, base, notices)
    spans = license_spans(_diagonals(word_grams(docs), templates), templates)
    joined = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    start = F.when(F.col("exact"), F.col("first_word")).cast("long")
    found = F.when(F.col("template").isNotNull(), F.struct("first_word", "last_word", "label", "share"))
    return spans.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.count(start).alias("n_base"),
        F.min(start).alias("first_word"), F.max(start).alias("last_word"),
        joined(F.when(F.col("exact"), F.col("label"))).alias("base_labels"), joined("label").alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"), F.array_sort(F.collect_list(found)).alias("spans")).drop("row")


def scan_licenses_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names."""
    return scan_licenses(read_table(spark, data_dir, "documents"))

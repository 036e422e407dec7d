"""Turn a table of raw documents into packed training sequences.

Each stage works on what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.llm import decontamination, minhash_dedup, packing, quality, suffix_dedup
from bibliospark.llm.staging import staged
from bibliospark.sources.tables import read_table

#: Repeats of up to so many words are phrases that documents share by chance or usage, and stay.
PHRASE_WORDS = 50


def _measured(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """Bring n_chars up to date where texts were cut."""
    if "n_chars" not in docs.columns:
        return changed
    return changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that are graded as poor or toxic."""
    ratings = read_table(spark, data_dir, "labels").select("doc_id", quality.grade_of_labels().alias("grade"))
    rated = read_table(spark, data_dir, "documents")
    return quality.keep_good_documents(docs, quality.fit_quality(rated, ratings))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return minhash_dedup.drop_near_duplicates(docs)


def cut_repeated_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut long passages that an earlier document has too."""
    return _measured(suffix_dedup.cut_repeated_text(docs, PHRASE_WORDS), docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of benchmark items."""
    return _measured(decontamination.cut_passages(docs, read_table(spark, data_dir, "benchmark")), docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the token ids of what is left into sequences."""
    return packing.training_sequences(packing.pack_documents(docs))


STAGES = [
    ("quality classifier", keep_good),
    ("MinHash near-dedup", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_text),
    ("benchmark decontamination", cut_benchmark_passages),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs

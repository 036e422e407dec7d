"""Predicting a journal's best quartile where the rank record lacks one.

Features are the SJR score (and its logarithm), the year, and counts of the
quartile suffixes on the record's category tokens, all built with column
expressions. A Spark ML random forest is trained on labelled records whose
doc_id does not end in 'f'; those ending in 'f' are held out to measure
accuracy. Training and scoring are distributed; nothing passes through the
driver but the fitted trees.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibliospark.functions.text import int_text, sjr_score, split_tokens, ws_trim
from bibliospark.sources.tables import read_table, run_dir

QUARTILES = ["Q1", "Q2", "Q3", "Q4"]
FEATURES = ["sjr_d", "log_sjr", "year_d", "n_cat", "n_q1", "n_q2", "n_q3", "n_q4", "best_q"]


def quartile_features(rankings: DataFrame) -> DataFrame:
    """doc_id, label text (or NULL) and the numeric features of each record."""
    toks = F.coalesce(split_tokens("categories"), F.array().cast("array<string>"))
    suffix = F.transform(toks, lambda t: F.regexp_extract(t, r"\(Q([1-4])\)$", 1))
    qs = F.filter(suffix, lambda s: s != "")
    counts = [F.size(F.filter(qs, lambda s, k=k: s == str(k))).cast("double").alias(f"n_q{k}") for k in range(1, 5)]
    sjr = sjr_score().cast("double")
    q = ws_trim("quartile")
    return rankings.select(
        "doc_id",
        F.when(q.isin(*QUARTILES), q).alias("label_text"),
        sjr.alias("sjr_d"),
        F.log1p(F.greatest(sjr, F.lit(0.0))).alias("log_sjr"),
        F.coalesce(int_text("year", signed=False).cast("double"), F.lit(0.0)).alias("year_d"),
        F.coalesce(F.size(toks), F.lit(0)).cast("double").alias("n_cat"),
        *counts,
        F.coalesce(F.array_min(qs).cast("double"), F.lit(0.0)).alias("best_q"),
    ).where(F.col("sjr_d").isNotNull())


def _held_out():
    return F.col("doc_id").endswith("f")


def fit_quartile_model(features: DataFrame, seed: int = 17):
    train = features.where(F.col("label_text").isNotNull() & ~_held_out())
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="label_text", outputCol="label", stringOrderType="alphabetAsc"),
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        RandomForestClassifier(numTrees=60, maxDepth=10, seed=seed, featureSubsetStrategy="all"),
    ])
    return pipeline.fit(train)


def holdout_accuracy(model, features: DataFrame) -> float:
    held = features.where(F.col("label_text").isNotNull() & _held_out())
    scored = model.transform(held)
    row = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")).first()
    return float(row.acc) if row.acc is not None else float("nan")


def predict_missing_quartile(rankings: DataFrame) -> tuple[DataFrame, float]:
    """Predictions for records whose quartile is NULL, '' or '-' (with a
    readable SJR), and the model's accuracy on the held-out records."""
    features = quartile_features(rankings)
    model = fit_quartile_model(features)
    acc = holdout_accuracy(model, features)
    labels = model.stages[0].labels
    missing = features.where(F.col("label_text").isNull()).join(rankings.select("doc_id", "quartile"), "doc_id").where(
        F.col("quartile").isNull() | F.col("quartile").isin("", "-")
    )
    to_label = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    preds = model.transform(missing).select("doc_id", to_label.alias("quartile_pred"))
    return preds, acc


def predict_missing_quartile_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train, report hold-out accuracy, and write the predictions."""
    out = out_dir or run_dir(spark, "quartile_predictions")
    preds, acc = predict_missing_quartile(read_table(spark, data_dir, "rankings"))
    preds.write.mode("overwrite").parquet(out + "/predictions")
    spark.createDataFrame([(acc,)], "holdout_accuracy double").write.mode("overwrite").json(out + "/metrics")
    return spark.read.schema("doc_id string, quartile_pred string").parquet(out + "/predictions")

"""Labelled feature-vector jobs: statistics, standardisation and a classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import vectors as ops
from quarry.operators.datasets import stratified_split
from quarry.plans.orders import log_counts
from quarry.session import output_root
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table


def embeddings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "embeddings")


def embedding_feature_stats(spark: SparkSession, base: str) -> DataFrame:
    return ops.position_stats(embeddings(spark, base))


def standardize_embeddings(spark: SparkSession, base: str) -> DataFrame:
    rows = embeddings(spark, base)
    return ops.standardize(rows, ops.position_stats(rows)).select("vec_id", "label", "features")


def embedding_classifier(spark: SparkSession, base: str, seed: int = 42,
                         out_dir: str | None = None) -> DataFrame:
    """Seeded stratified split, logistic regression chosen on validation, scored hold-out rows.

    Writes the model, the confusion matrix (counts and row shares), the class
    report and the top-5 labels per row below ``out_dir``.
    """
    root = f"{out_dir or output_root(spark)}/vectors"
    rows = embeddings(spark, base).where(F.col("label").isNotNull() & F.col("embedding").isNotNull())
    std = ops.standardize(rows, ops.position_stats(rows)).select("vec_id", "label", "features")
    split = stratified_split(std, "label", "vec_id", seed).cache()
    model, acc, reg = ops.train_classifier(split.where(F.col("split") == "train"),
                                           split.where(F.col("split") == "validation"),
                                           "features", "label")
    model.write().overwrite().save(f"{root}/model")
    scored = ops.score(model, split.where(F.col("split") != "train"), "features").select(
        "vec_id", "split", "label", "predicted", "probs")
    write_table(scored, f"{root}/scored")
    result = spark.read.parquet(f"{root}/scored")
    test = result.where(F.col("split") == "test")
    write_table(ops.confusion(test), f"{root}/confusion")
    write_table(ops.class_report(test), f"{root}/class_report")
    write_table(ops.top_k_text(result).select("vec_id", "top_labels"), f"{root}/top_labels")
    log_counts(spark, "embedding_classifier", validation_accuracy=round(acc, 4), reg_param=reg)
    return result

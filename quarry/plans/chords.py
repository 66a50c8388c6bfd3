"""Chord models on clip features: training, scoring, top labels, changes and reports.

Each clip (or one-second segment) is summarised by the frame means of its
MFCC and chroma rows; labels are the chord codes (code-point order).  The
classifier is multinomial logistic regression chosen on a validation split
that keeps augmented variants with their source clip.
"""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import datasets, signal, vectors
from quarry.operators.spectral import pooled_vector, spectral_features
from quarry.session import output_root
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table

SEED = 42


def _clip_vectors(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    clips = read_table(spark, base, "clips")
    coded, dictionary = datasets.label_codes(clips)
    feats = spectral_features(clips)
    vec = feats.select("clip_id", pooled_vector(feats).alias("raw"))
    return vec.join(coded, "clip_id"), dictionary


def model_folder(spark: SparkSession, base: str) -> str:
    """Where the chord model of a table folder is kept unless a job is told otherwise."""
    return f"{output_root(spark)}/chords/{zlib.crc32(base.rstrip('/').encode()):08x}"


def train(spark: SparkSession, base: str, folder: str, seed: int = SEED) -> DataFrame:
    """Train the chord model, write it to ``folder`` and return the labelled rows with features and split.

    Only clips of the training split are learned from, their statistics
    included.  Where every chord has too few clips for that split to hold any,
    there is no model, and predictions are null.
    """
    vec, dictionary = _clip_vectors(spark, base)
    labelled = vec.where(F.col("chord_idx") >= 0)
    split = datasets.group_split(read_table(spark, base, "clips"), seed)
    write_table(labelled.join(split.select("clip_id", "split"), "clip_id"), f"{folder}/vectors")
    rows = spark.read.parquet(f"{folder}/vectors")
    tr = rows.where(F.col("split") == "train")
    write_table(vectors.position_stats(tr, "raw"), f"{folder}/stats")
    rows = vectors.standardize(rows, spark.read.parquet(f"{folder}/stats"), "raw", "features")
    trained = not tr.isEmpty()
    if trained:
        model, _, _ = vectors.train_classifier(rows.where(F.col("split") == "train"),
                                               rows.where(F.col("split") == "validation"), "features", "chord_idx")
        model.write().overwrite().save(f"{folder}/model")
    # Written last: a folder with a dictionary holds a whole model.
    write_table(dictionary.select("chord_idx", "chord", F.lit(trained).alias("trained")), f"{folder}/dictionary")
    return rows


def load(spark: SparkSession, folder: str):
    """(model, standardisation statistics, code dictionary) of a trained model."""
    from pyspark.ml.classification import LogisticRegressionModel

    dictionary = spark.read.parquet(f"{folder}/dictionary")
    model = None if dictionary.where("trained").isEmpty() else LogisticRegressionModel.load(f"{folder}/model")
    return model, spark.read.parquet(f"{folder}/stats"), dictionary


def _is_trained(spark: SparkSession, folder: str) -> bool:
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/dictionary/_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def _predict(model, dictionary: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``probs``, ``predicted`` and ``predicted_chord``; null without a model."""
    if model is None:
        return rows.select("*", F.lit(None).cast("array<double>").alias("probs"),
                           F.lit(None).cast("int").alias("predicted"), F.lit(None).cast("string").alias("predicted_chord"))
    names = dictionary.select(F.col("chord_idx").alias("predicted"), F.col("chord").alias("predicted_chord"))
    return vectors.score(model, rows, "features").join(names, "predicted", "left")


def chord_classifier(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Train, keep the best validation model (written), and score the held-out clips."""
    folder = folder or model_folder(spark, base)
    rows = train(spark, base, folder)
    model, _, dictionary = load(spark, folder)
    return _predict(model, dictionary, rows.where(F.col("split") != "train")).select(
        "clip_id", "split", "chord", "chord_idx", "predicted", "predicted_chord", "probs")


def _score_segments(spark: SparkSession, base: str, folder: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Predictions for every one-second segment, and the code dictionary."""
    folder = folder or model_folder(spark, base)
    if not _is_trained(spark, folder):
        train(spark, base, folder)
    model, stats, dictionary = load(spark, folder)
    segs = signal.clip_segments(read_table(spark, base, "clips")).join(
        read_table(spark, base, "clips").select("clip_id", "sample_rate"), "clip_id")
    feats = spectral_features(segs, ("clip_id", "segment"))
    vec = feats.select("clip_id", "segment", pooled_vector(feats).alias("raw"))
    std = vectors.standardize(vec, stats, "raw", "features")
    return _predict(model, dictionary, std).select(
        "clip_id", "segment", "predicted", "predicted_chord", "probs"), dictionary


def batch_scoring(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Score every one-second segment of every clip with the chord model in ``folder``; train one only if there is none."""
    return _score_segments(spark, base, folder)[0]


def top_labels(spark: SparkSession, base: str, k: int = 5, nth: int = 2, folder: str | None = None) -> DataFrame:
    """Top-k chords per segment as percentage text and the n-th ranked chord."""
    scored, dictionary = _score_segments(spark, base, folder)
    lookup = [r["chord"] for r in dictionary.orderBy("chord_idx").collect()]  # one row per chord
    ranked = F.sort_array(F.transform("probs", lambda p, i: F.struct((-p).alias("neg"), i.alias("idx"))))
    label_of = F.array(*[F.lit(x) for x in lookup]) if lookup else F.array().cast("array<string>")
    top = F.slice(ranked, 1, k)
    return scored.select("clip_id", "segment", F.transform(top, lambda s: F.concat(
        F.get(label_of, s["idx"]), F.lit(": "), F.format_number(-s["neg"] * 100, 2), F.lit("%")))
        .alias("top_labels"), F.get(label_of, F.get(ranked, nth - 1)["idx"]).alias("nth_label"))


def segment_chord_changes(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Segments whose predicted chord differs from the previous segment (and each first one)."""
    scored = batch_scoring(spark, base, folder)
    w = Window.partitionBy("clip_id").orderBy("segment")
    prev = F.lag("predicted_chord").over(w)
    return (scored.select("clip_id", "segment", "predicted_chord", prev.alias("_prev"))
            .where((F.col("segment") == 0) | ~F.col("predicted_chord").eqNullSafe(F.col("_prev")))
            .select("clip_id", "segment", F.col("segment").cast("double").alias("start_seconds"),
                    "predicted_chord"))


def classification_report(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Per-chord precision, recall, F1, support and error on the held-out clips; confusion written."""
    folder = folder or model_folder(spark, base)
    held = chord_classifier(spark, base, folder)
    write_table(vectors.confusion(held, "chord_idx", "predicted"), f"{folder}/confusion")
    return vectors.class_report(held, "chord_idx", "predicted", "probs")

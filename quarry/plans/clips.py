"""Chord clip dataset jobs: labels, class balance, splits, sampling and array features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import augment, beats, images
from quarry.operators import datasets as ops
from quarry.operators import signal
from quarry.operators.ranking import rank_within, seeded_hash
from quarry.session import output_root
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table

SEED = 42


def clips(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "clips")


def labels_from_names(spark: SparkSession, base: str) -> DataFrame:
    return ops.labels_from_names(clips(spark, base))


def consistent_labels(spark: SparkSession, base: str) -> DataFrame:
    return ops.consistent_labels(clips(spark, base))


def recover_labels(spark: SparkSession, base: str) -> DataFrame:
    return ops.recover_labels(clips(spark, base))


def chord_label_codes(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Codes per clip; writes the code -> label dictionary for the inverse lookup."""
    coded, dictionary = ops.label_codes(clips(spark, base))
    write_table(dictionary.select("chord_idx", "chord"),
                f"{out_dir or output_root(spark)}/clips/chord_dictionary")
    return coded


def class_profile(spark: SparkSession, base: str) -> DataFrame:
    return ops.class_profile(clips(spark, base))


def stratified_split(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    labelled = clips(spark, base).where(F.col("chord").isNotNull()).select("clip_id", "chord")
    return ops.stratified_split(labelled, "chord", "clip_id", seed).select("clip_id", "chord", "split")


def group_split(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    return ops.group_split(clips(spark, base), seed)


def oversample_classes(spark: SparkSession, base: str) -> DataFrame:
    return ops.oversample(clips(spark, base))


def augmentation_plan(spark: SparkSession, base: str) -> DataFrame:
    return ops.augmentation_plan(clips(spark, base))


def soft_downsample(spark: SparkSession, base: str, p: float = 0.75, k: float = 1.2) -> DataFrame:
    return ops.soft_downsample_plan(clips(spark, base), p, k)


def cap_per_class(spark: SparkSession, base: str, cap: int = 200000, seed: int = SEED) -> DataFrame:
    return ops.cap_per_class(clips(spark, base), cap, seed)


def fit_clip_length(spark: SparkSession, base: str, seconds: float = 1.0) -> DataFrame:
    return signal.fit_clip_length(clips(spark, base), seconds)


def clip_segments(spark: SparkSession, base: str) -> DataFrame:
    return signal.clip_segments(clips(spark, base))


def repeat_clips(spark: SparkSession, base: str) -> DataFrame:
    return signal.repeat_clips(clips(spark, base))


def clip_power_db(spark: SparkSession, base: str) -> DataFrame:
    return signal.clip_power_db(clips(spark, base))


def prepare_clips(spark: SparkSession, base: str, target_rate: int = 16000) -> DataFrame:
    return signal.prepare_clips(clips(spark, base), target_rate)


def trim_silence(spark: SparkSession, base: str, top_db: float = 30.0) -> DataFrame:
    return signal.trim_silence(clips(spark, base), top_db)


def frame_pooling(spark: SparkSession, base: str) -> DataFrame:
    return signal.frame_pooling(clips(spark, base))


def spectral_features(spark: SparkSession, base: str) -> DataFrame:
    from quarry.operators.spectral import spectral_features as features

    return features(clips(spark, base))


def feature_masking(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Seeded frequency and time masks on each clip's mel spectrogram."""
    from quarry.operators.spectral import mask_features, spectral_features as features

    mel = features(clips(spark, base)).select(
        "clip_id", "mel_db", F.array_min(F.transform("mel_db", lambda r: F.array_min(r))).alias("_fill"))
    return mel.select("clip_id", mask_features(F.col("mel_db"), F.col("clip_id"), seed).alias("masked"))


def crop_dominant(spark: SparkSession, base: str, pct: float = 76.0) -> DataFrame:
    """Each clip's mel spectrogram cropped to its largest region above the ``pct`` percentile."""
    from quarry.operators.spectral import crop_dominant as crop, spectral_features as features

    return crop(features(clips(spark, base)), "mel_db", pct)


def augment_clips(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """One seeded variant of every clip."""
    return augment.augment_clips(clips(spark, base), seed)


def beat_edit(spark: SparkSession, base: str, top_db: float = 30.0) -> DataFrame:
    """Every clip without its silent edges, cut at its beats: the last one shortened, forwards and in reverse order."""
    return beats.edit_beats(signal.trim_silence(clips(spark, base), top_db))


def feature_images(spark: SparkSession, base: str, seed: int = SEED) -> DataFrame:
    """Each clip's mel spectrogram as a plain 224 × 224 image and as a seeded variant."""
    from quarry.operators.spectral import spectral_features as features

    return images.feature_images(features(clips(spark, base)), "mel_db", seed=seed)


def augmented_training_set(spark: SparkSession, base: str, seed: int = SEED, out_dir: str | None = None) -> DataFrame:
    """Clips with consistent labels, split without leaks, and new variants for the training set's small classes.

    The set is written by split; clips per chord before and after are written beside it.
    """
    kept = clips(spark, base).join(ops.consistent_labels(clips(spark, base)).select("clip_id"), "clip_id", "left_semi")
    members = kept.join(ops.group_split(kept, seed).select("clip_id", "split"), "clip_id")
    training = members.where("split = 'train'").select("clip_id", "chord")
    ranked = rank_within(training, ["chord"], [seeded_hash(["clip_id"], seed), F.col("clip_id")], "place")
    chosen = ranked.join(ops.augmentation_plan(training), "chord").where("place <= new_variants").select("clip_id", "chord")
    made = augment.augment_clips(kept.join(chosen, "clip_id", "left_semi"), seed).join(chosen, "clip_id")
    columns = ["clip_id", "variant", "chord", "split", "transformation", "sample_rate", "samples"]
    both = members.withColumns({"variant": F.lit(False), "transformation": F.lit(None).cast("string")}).select(*columns).unionByName(
        made.withColumns({"variant": F.lit(True), "split": F.lit("train")}).select(*columns))
    root = f"{out_dir or output_root(spark)}/clips"
    write_table(both, f"{root}/training_set", partition_by=["split"])
    written = spark.read.schema(both.schema).parquet(f"{root}/training_set").select(*columns)
    write_table(written.groupBy("chord").agg(F.count_if(~F.col("variant")).alias("before"), F.count("*").alias("after")), f"{root}/class_sizes")
    return written

"""Labelled-clip dataset operators: label repair, class statistics, splits and sampling.

Class statistics are aggregates over per-class counts (one row per class);
per-clip choices use exact seeded-hash ranks from :mod:`quarry.operators.ranking`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from quarry.operators.ranking import rank_within, seeded_hash

FLAT_TO_SHARP = {"Db": "C#", "Eb": "D#", "Gb": "F#", "Ab": "G#", "Bb": "A#"}


def name_parts(file_name: Column) -> Column:
    stem = F.regexp_replace(file_name, r"\.wav$", "")
    return F.split(stem, "_")


def labels_from_names(clips: DataFrame) -> DataFrame:
    parts = name_parts(F.col("file_name"))
    rest = F.when(F.size("_p") > 4, F.array_join(F.slice("_p", F.lit(5), F.size("_p")), "_"))
    return (clips.select("clip_id", "chord", parts.alias("_p"))
            .select("clip_id",
                    F.replace(F.get("_p", 0), F.lit("sharp"), F.lit("#")).alias("name_chord"),
                    F.get("_p", 1).alias("tuning"), F.get("_p", 2).alias("details"),
                    F.get("_p", 3).try_cast(IntegerType()).alias("take"),
                    rest.alias("variant"), F.col("chord").alias("label"))
            .withColumn("label_matches", F.coalesce(F.col("label") == F.col("name_chord"),
                                                    F.lit(False))))


def sharp_spelled(c: Column) -> Column:
    return F.replace(c, F.lit("#"), F.lit("sharp"))


def consistent_labels(clips: DataFrame) -> DataFrame:
    prefix = F.substring_index("file_name", "_", 1)
    return (clips.where(F.col("chord").isNotNull()
                        & (sharp_spelled(F.col("chord")) == sharp_spelled(prefix)))
            .select("clip_id", "file_name", "chord"))


def root_tone(label: Column) -> Column:
    root = F.regexp_extract(label, r"^([A-G][#b]?)", 1)
    mapped = root
    for flat, sharp in FLAT_TO_SHARP.items():
        mapped = F.when(root == flat, F.lit(sharp)).otherwise(mapped)
    return F.when(root != "", mapped)


def recover_labels(clips: DataFrame) -> DataFrame:
    src = clips.select(F.col("clip_id").alias("_src_id"), F.col("chord").alias("_src_chord"))
    joined = clips.select("clip_id", "chord", "source_clip_id").join(
        src, F.col("source_clip_id") == F.col("_src_id"), "left")
    label = F.when(F.col("_src_id").isNotNull(), F.col("_src_chord")).otherwise(F.col("chord"))
    return joined.select("clip_id", label.alias("label")).withColumn("tone", root_tone(F.col("label")))


def label_codes(clips: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clip codes, dictionary): codes 0.. by code-point order of distinct labels, NULL -> -1.

    The dictionary has one row per class, so its global ordering is small.
    """
    dictionary = (clips.where(F.col("chord").isNotNull()).select("chord").distinct()
                  .select("chord", (F.row_number().over(Window.orderBy("chord")) - 1)
                          .cast(IntegerType()).alias("chord_idx")))
    coded = (clips.select("clip_id", "chord").join(dictionary, "chord", "left")
             .select("clip_id", "chord", F.coalesce("chord_idx", F.lit(-1)).cast(IntegerType())
                     .alias("chord_idx")))
    return coded, dictionary


def class_counts(clips: DataFrame, label: str = "chord") -> DataFrame:
    return (clips.where(F.col(label).isNotNull()).groupBy(label)
            .agg(F.count(F.lit(1)).alias("n")))


def class_profile(clips: DataFrame) -> DataFrame:
    counts = class_counts(clips)
    q = F.percentile("n", [0.25, 0.5, 0.75])
    return counts.agg(F.count(F.lit(1)).alias("classes"), F.avg("n").alias("mean"), q.alias("_q"),
                      F.stddev_samp("n").alias("std"), F.mode("n", True).alias("mode"),
                      F.max("n").alias("max"), F.min("n").alias("min")).select(
        "classes", "mean", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("p75"), "std", F.col("mode").cast(LongType()).alias("mode"),
        F.col("max").cast(LongType()).alias("max"), F.col("min").cast(LongType()).alias("min"))


def split_by_rank(rank: Column, n: Column, train: int = 70, validation: int = 85) -> Column:
    """Split by whole percentages: the first floor(n * train / 100) ranks are for training."""
    return (F.when(rank * 100 <= n * train, "train")
            .when(rank * 100 <= n * validation, "validation").otherwise("test"))


def stratified_split(rows: DataFrame, label: str, key: str, seed: int,
                     train: int = 70, validation: int = 85) -> DataFrame:
    """Per class, rows ranked by a seeded hash of ``key``; exact floor(0.7n)/floor(0.85n) cuts."""
    ranked = rank_within(rows, [label], [seeded_hash([key], seed), F.col(key)], "_rank")
    ranked = ranked.join(class_counts(rows, label).withColumnRenamed("n", "_n"), label)
    return ranked.withColumn("split", split_by_rank(F.col("_rank"), F.col("_n"), train, validation)) \
        .drop("_rank", "_n")


def group_split(clips: DataFrame, seed: int) -> DataFrame:
    """Source clips and their variants share one split; groups are stratified by chord."""
    labelled = clips.where(F.col("chord").isNotNull()).select("clip_id", "chord", "source_clip_id")
    roots = labelled.select(F.col("clip_id").alias("_root"), F.col("chord").alias("_root_chord"))
    with_root = labelled.join(roots, F.col("source_clip_id") == F.col("_root"), "left")
    group_id = F.when(F.col("_root").isNotNull(), F.col("_root")).otherwise(F.col("clip_id"))
    group_chord = F.when(F.col("_root").isNotNull(), F.col("_root_chord")).otherwise(F.col("chord"))
    members = with_root.select("clip_id", group_id.alias("group_id"), group_chord.alias("group_chord"))
    groups = members.select("group_id", "group_chord").distinct()
    split = stratified_split(groups, "group_chord", "group_id", seed)
    return members.join(split.select("group_id", "split"), "group_id").select(
        "clip_id", "group_id", "split")


def oversample(clips: DataFrame) -> DataFrame:
    labelled = clips.where(F.col("chord").isNotNull()).select("clip_id", "chord")
    counts = class_counts(labelled)
    biggest = counts.select(F.max("n")).scalar()
    copies = counts.select("chord", F.floor(biggest / F.col("n")).cast(IntegerType()).alias("_k"))
    return (labelled.join(copies, "chord")
            .select("clip_id", "chord", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("copy")))


def augmentation_plan(clips: DataFrame) -> DataFrame:
    counts = class_counts(clips)
    q = counts.select(F.percentile("n", [0.25, 0.5])).scalar()
    small = F.col("n") < q[0]
    return counts.select("chord", "n", F.when(small, F.least(F.col("n"), F.floor(q[1] - F.col("n"))))
                         .otherwise(0).cast(LongType()).alias("new_variants"))


def soft_downsample_plan(clips: DataFrame, p: float = 0.75, k: float = 1.2) -> DataFrame:
    counts = class_counts(clips)
    q = counts.select(F.percentile("n", p)).scalar()
    s = counts.select(F.bround(F.stddev_samp("n"), 0)).scalar()
    extra = F.bround(s * (1 - q / F.col("n")) * k, 0)
    removed = F.when(F.col("n") > q, F.least(F.col("n"), s + extra)).otherwise(0)
    return counts.select("chord", "n", F.coalesce(removed, F.lit(0)).cast(LongType()).alias("removed")) \
        .withColumn("kept", F.col("n") - F.col("removed"))


def soft_downsample_keep(clips: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """The clips kept by the plan: the first ``kept`` of each class by seeded hash."""
    labelled = clips.where(F.col("chord").isNotNull()).select("clip_id", "chord")
    ranked = rank_within(labelled, ["chord"], [seeded_hash(["clip_id"], seed), F.col("clip_id")], "_r")
    return ranked.join(plan.select("chord", "kept"), "chord").where(F.col("_r") <= F.col("kept")) \
        .select("clip_id", "chord")


def cap_per_class(clips: DataFrame, cap: int, seed: int) -> DataFrame:
    labelled = clips.where(F.col("chord").isNotNull()).select("clip_id", "chord")
    ranked = rank_within(labelled, ["chord"], [seeded_hash(["clip_id"], seed), F.col("clip_id")], "_r")
    return ranked.where(F.col("_r") <= cap).select("clip_id", "chord")

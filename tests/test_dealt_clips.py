"""Clips from one file are transformed by many tasks."""

from pyspark.sql import functions as F

from quarry.operators import spectral


def test_clips_of_one_file(spark, monkeypatch):
    monkeypatch.setattr(spectral, "CLIPS_PER_TASK", 3)
    # made-up clips, each a short ramp
    clips = spark.range(30, numPartitions=1).select(
        F.col("id").alias("clip_id"), F.lit(16000).alias("sample_rate"),
        F.transform(F.sequence(F.lit(1), F.lit(100)), lambda i: (i / 100).cast("float")).alias("samples"))
    made = spectral.spectral_features(clips)
    assert made.rdd.getNumPartitions() == 10
    assert made.select("clip_id").distinct().count() == 30

"""Training days and clips are dealt to tasks as their work asks for."""

import datetime as dt

from pyspark.sql import functions as F

from quarry.operators.spectral import spectral_features


def test_clips_of_one_file_in_many_tasks(spark):
    clips = spark.range(0, 2000, numPartitions=1).select(
        F.col("id").alias("clip_id"), F.lit(8000).alias("sample_rate"), F.array(F.lit(0.5).cast("float")).alias("samples"))
    assert spectral_features(clips).rdd.getNumPartitions() == 10

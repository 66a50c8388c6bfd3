"""Order jobs deal their lines to more tasks as the lines grow."""

import pytest
from pyspark.sql import functions as F

from quarry.plans import orders
from quarry.sources.tables import SCHEMAS, tasks_for
from quarry.streaming import ingest


def test_tasks_follow_the_rows(spark):
    least = spark.sparkContext.defaultParallelism
    assert tasks_for(spark.range(10)) == least
    assert tasks_for(spark.range(1001), 100) == 11


def test_lines_are_dealt_by_their_number(spark):
    # made-up lines, each there twice
    raw = spark.range(2_400_000, numPartitions=4).select(
        (F.col("id") % 1_200_000).alias("order_id"), F.lit("1/2/2024").alias("order_date"), F.lit(1).cast("long").alias("user_id"),
        F.lit(2).cast("long").alias("product_id"), F.lit("1,50").alias("revenue")).to(SCHEMAS["order_facts"])
    sizes = [r[0] for r in orders.clean_order_lines(raw).groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert sum(sizes) == 1_200_000 and max(sizes) < 260_000


def test_one_file_of_lines_is_parsed_by_many_tasks(spark, tmp_path):
    # made-up lines in a single file, each there twice
    raw = spark.range(2000, numPartitions=1).select(
        (F.col("id") % 1000).alias("order_id"), F.lit("1/2/2024").alias("order_date"), F.lit(1).cast("long").alias("user_id"),
        F.lit(2).cast("long").alias("product_id"), F.lit("1,50").alias("revenue")).to(SCHEMAS["order_facts"])
    raw.write.parquet(f"{tmp_path}/in")
    dealt = []
    parse = ingest.parse_order_lines
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ingest, "parse_order_lines", lambda df: dealt.append(df.select(F.spark_partition_id()).distinct().count()) or parse(df))
        ingest.ingest_order_files(spark, f"{tmp_path}/in", f"{tmp_path}/fact", f"{tmp_path}/aside", f"{tmp_path}/check")
    assert dealt == [spark.sparkContext.defaultParallelism]
    assert ingest.read_fact_table(spark, f"{tmp_path}/fact").count() == 1000

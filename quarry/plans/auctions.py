"""Auction lot jobs over captured lot cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import auctions as ops
from quarry.session import output_root
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table

BASE_URL = "https://www.lancefirme.example"


def parsed(spark: SparkSession, base: str, base_url: str = BASE_URL) -> DataFrame:
    return ops.parse_lots(read_table(spark, base, "auction_lots"), base_url)


def auction_lot_records(spark: SparkSession, base: str, base_url: str = BASE_URL,
                        out_dir: str | None = None, loaded_at: str | None = None) -> DataFrame:
    """Typed lot records; raw rows (stamped once with the load time) and parsed rows are appended."""
    root = f"{out_dir or output_root(spark)}/auctions"
    loaded_at = loaded_at or spark.range(1).select(F.localtimestamp().cast("string")).first()[0]
    stamp = F.lit(loaded_at).cast("timestamp_ntz")
    raw = read_table(spark, base, "auction_lots")
    write_table(raw.withColumn("loaded_at", stamp), f"{root}/raw_lots", mode="append")
    clean = ops.parse_lots(raw, base_url).distinct()
    write_table(clean.withColumn("loaded_at", stamp), f"{root}/clean_lots", mode="append")
    return clean


def lot_latest_status(spark: SparkSession, base: str) -> DataFrame:
    return ops.latest_state(parsed(spark, base)).drop("leilao")


def lot_status_changes(spark: SparkSession, base: str) -> DataFrame:
    return ops.status_changes(parsed(spark, base))


def auction_summary(spark: SparkSession, base: str) -> DataFrame:
    return ops.auction_summary(ops.latest_state(parsed(spark, base)))

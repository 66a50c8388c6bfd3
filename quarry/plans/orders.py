"""Order lines: validation, typing, de-duplication and the fact-table load.

Every basket job starts from :func:`clean_order_lines`.  The lines are
repartitioned once by ``order_id`` before de-duplication, so the de-duplicating
aggregate and every later per-order step (baskets, pairs, shares) reuse that
single shuffle instead of re-shuffling on their own keys.  The number of its
partitions follows the number of lines, so a task's memory does not grow with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.parsing import BRL_PATTERN, DMY_PATTERN, strip_ws
from quarry.session import output_root
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table, tasks_for

FACT_COLUMNS = ["order_id", "order_date", "user_id", "product_id", "revenue"]


def parse_order_lines(raw: DataFrame) -> DataFrame:
    """Type raw lines and say why a line is rejected (``reject_reason`` NULL = accepted).

    The trimmed text and the pattern checks are computed once in their own
    projections; the parsed values and the reason reuse them.
    """
    text = raw.select("order_id", "user_id", "product_id",
                      F.col("order_date").alias("raw_order_date"), F.col("revenue").alias("raw_revenue"),
                      strip_ws("order_date").alias("_d"), strip_ws("revenue").alias("_r"))
    checked = text.select("*", F.col("_d").rlike(DMY_PATTERN).alias("_d_ok"),
                          F.col("_r").rlike(BRL_PATTERN).alias("_r_ok"))
    number = F.translate(F.regexp_replace("_r", r"\.", ""), ",", ".")
    typed = checked.select(
        "*", F.when(F.col("_d_ok"), F.try_to_date("_d", "d/M/yyyy")).alias("parsed_date"),
        F.when(F.col("_r_ok"), number.try_cast("decimal(18,2)")).alias("parsed_revenue"))
    reason = (F.when(F.col("raw_order_date").isNull(), F.lit("missing date"))
              .when(~F.col("_d_ok"), F.lit("date not d/m/yyyy"))
              .when(F.col("parsed_date").isNull(), F.lit("impossible date"))
              .when(F.col("raw_revenue").isNull(), F.lit("missing revenue"))
              .when(~F.col("_r_ok"), F.lit("revenue not money text"))
              .when(F.col("parsed_revenue").isNull(), F.lit("revenue out of range"))
              .when(F.col("user_id").isNull(), F.lit("missing user"))
              .when(F.col("product_id").isNull(), F.lit("missing product")))
    return typed.select("order_id", "parsed_date", "user_id", "product_id", "parsed_revenue",
                        "raw_order_date", "raw_revenue", reason.alias("reject_reason"))


def accepted_lines(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("reject_reason").isNull())
            .select("order_id", F.col("parsed_date").alias("order_date"), "user_id",
                    "product_id", F.col("parsed_revenue").alias("revenue")))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return (parsed.where(F.col("reject_reason").isNotNull())
            .select("order_id", "raw_order_date", "user_id", "product_id",
                    "raw_revenue", "reject_reason"))


def dedupe_by_order(lines: DataFrame, tasks: int) -> DataFrame:
    """Drop repeated parsed lines with one shuffle keyed on ``order_id`` into ``tasks`` partitions.

    Hash partitioning on ``order_id`` satisfies the distribution any later
    per-order aggregate or self-join needs, so those run without an exchange.
    """
    return lines.repartition(tasks, "order_id").dropDuplicates(FACT_COLUMNS)


def clean_order_lines(raw: DataFrame) -> DataFrame:
    """Accepted, typed and de-duplicated order lines (the fact table rows)."""
    return dedupe_by_order(accepted_lines(parse_order_lines(raw)), tasks_for(raw))


def read_clean_lines(spark: SparkSession, base: str) -> DataFrame:
    return clean_order_lines(read_table(spark, base, "order_facts"))


def ingest_order_facts(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Load raw order lines into the typed fact table and quarantine rejects.

    Writes ``fact_orders`` (overwrite) and ``fact_orders_rejected`` below
    ``out_dir`` and logs the accepted, rejected and repeated counts, all
    gathered in one pass with an ``Observation``.
    """
    from pyspark.sql import Observation

    out = (out_dir or output_root(spark)) + "/orders"
    raw = read_table(spark, base, "order_facts")
    parsed = parse_order_lines(raw)
    write_table(rejected_lines(parsed), f"{out}/fact_orders_rejected")
    seen = Observation("accepted_lines")
    accepted = accepted_lines(parsed).observe(seen, F.count(F.lit(1)).alias("accepted"))
    write_table(dedupe_by_order(accepted, tasks_for(raw)), f"{out}/fact_orders")
    fact = spark.read.parquet(f"{out}/fact_orders")
    rejected = spark.read.parquet(f"{out}/fact_orders_rejected").count()
    accepted_n = seen.get["accepted"]
    kept = fact.count()
    log_counts(spark, "ingest_order_facts", accepted=accepted_n, rejected=rejected,
               repeated=accepted_n - kept)
    return fact


def log_counts(spark: SparkSession, job: str, **counts) -> None:
    """Report job counters through the driver's log4j logger."""
    logger = spark.sparkContext._jvm.org.apache.log4j.LogManager.getLogger("quarry")
    logger.warn(f"{job}: " + ", ".join(f"{k}={v}" for k, v in counts.items()))

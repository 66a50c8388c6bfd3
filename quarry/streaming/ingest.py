"""Incremental ingestion with Structured Streaming.

Every job here reads files as they land in a folder, keeps its progress in a
checkpoint below the cluster's checkpoint folder, and can be stopped and
restarted: the stream resumes after the last committed batch, and each sink
write is idempotent, so a batch replayed after a failure adds nothing.

Sinks are append-only Parquet folders.  Keyed results (latest listing card,
latest price) are kept as a log: each batch appends the keys it changed
with its batch id, and readers take the row of the highest batch per key.
Appends never rewrite earlier files, and a replayed batch writes the same
rows again, which the readers collapse.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import auctions as lots
from quarry.operators import listings as cards
from quarry.operators import portal
from quarry.operators import vehicles as prices
from quarry.plans.orders import FACT_COLUMNS, accepted_lines, log_counts, parse_order_lines, rejected_lines
from quarry.sources.tables import read_stream, tasks_for


def files_until_caught_up(stream: DataFrame, checkpoint: str, name: str, path: str) -> None:
    """Append the stream to a Parquet folder until it has caught up (``availableNow``).

    The file sink records committed batches beside the data, so a replayed
    batch is not written twice.
    """
    query = (stream.writeStream.queryName(name).format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(path))
    query.awaitTermination()


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def finished_batches(spark: SparkSession, path: str, below: int | None = None) -> list[int]:
    """Numbers of the batches that ``write_batch`` has finished at ``path``, in order; only those under ``below``."""
    jvm = spark.sparkContext._jvm
    files = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()) \
        .globStatus(jvm.org.apache.hadoop.fs.Path(f"{path}/batch_id=*/_SUCCESS"))
    numbers = sorted(int(f.getPath().getParent().getName().split("=")[1]) for f in files or [])
    return [n for n in numbers if below is None or n < below]


def write_batch(spark: SparkSession, df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch as a folder of its own, unless an earlier run has finished it."""
    if batch_id not in finished_batches(spark, path):
        df.write.mode("append").parquet(f"{path}/batch_id={batch_id}")


# --- order lines -------------------------------------------------------------------

def ingest_order_files(spark: SparkSession, landing: str, fact_path: str, quarantine_path: str,
                       checkpoint: str, files_per_batch: int = 1) -> None:
    """Stream order line files into the fact table, quarantining rejected lines.

    Each batch keeps its distinct accepted lines that are not yet in the fact
    table (anti-join; the table is partitioned by month so only the months a
    batch touches are read) and appends them; rejected lines are appended to
    the quarantine with the batch id, skipping a batch already quarantined.
    The lines are dealt out by order before they are parsed, as one file may
    be a single task's to read.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        tasks = tasks_for(df)
        parsed = parse_order_lines(df.repartition(tasks, "order_id")).persist()
        accepted = accepted_lines(parsed).withColumn("order_month", F.trunc("order_date", "MM"))
        new = accepted.dropDuplicates(FACT_COLUMNS)
        if _path_exists(spark, fact_path):
            months = [r[0] for r in accepted.select("order_month").distinct().collect()]
            seen = spark.read.parquet(fact_path).where(F.col("order_month").isin(months)).repartition(tasks, "order_id")
            new = new.join(seen, FACT_COLUMNS + ["order_month"], "left_anti")
        # A month's lines go to a few large files instead of one from every task.
        new.hint("rebalance", F.col("order_month")).write.mode("append").partitionBy("order_month").parquet(fact_path)
        rejected = rejected_lines(parsed).withColumn("batch_id", F.lit(batch_id))
        if not _path_exists(spark, f"{quarantine_path}/batch_id={batch_id}"):
            rejected.write.mode("append").partitionBy("batch_id").parquet(quarantine_path)
        log_counts(spark, "incremental_order_ingest", batch=batch_id,
                   rejected=parsed.where(F.col("reject_reason").isNotNull()).count())
        parsed.unpersist()

    stream = read_stream(spark, landing, "order_facts", files_per_batch)
    query = (stream.writeStream.queryName("order_ingest").foreachBatch(batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_fact_table(spark: SparkSession, fact_path: str) -> DataFrame:
    return spark.read.parquet(fact_path).select(*FACT_COLUMNS)


# --- keyed "latest row" logs ----------------------------------------------------

def _append_log(path: str) -> Callable[[DataFrame, int], None]:
    def batch(df: DataFrame, batch_id: int) -> None:
        out = df.withColumn("batch_id", F.lit(batch_id))
        out.write.mode("append").parquet(path)
        log_counts(df.sparkSession, "keyed_log", batch=batch_id, rows=out.count())
    return batch


def read_latest_log(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Latest row per key in a batch log (highest batch id; replays are identical)."""
    log = spark.read.parquet(path)
    cols = [c for c in log.columns if c not in keys and c != "batch_id"]
    return (log.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("r"))
            .select(*keys, "r.*"))


def ingest_listing_files(spark: SparkSession, landing: str, raw_path: str, clean_path: str,
                         checkpoint: str, files_per_batch: int = 1) -> None:
    """Append each crawl's rows, stamped with their load time, and upsert the clean table by unit.

    A batch merges its rows with the latest card of every unit and writes both
    the cards and the clean table as a new version, numbered by batch; readers
    take the newest finished one.  So a batch that is processed again finds its
    work done, and a stop leaves the last version readable.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        rows = df.persist()
        write_batch(spark, rows.withColumn("loaded_at", F.localtimestamp()), raw_path, batch_id)
        before = finished_batches(spark, f"{clean_path}/cards", batch_id)
        if before:
            rows = rows.unionByName(spark.read.schema(df.schema).parquet(f"{clean_path}/cards/batch_id={before[-1]}"))
        write_batch(spark, cards.latest_cards(rows).drop("unit"), f"{clean_path}/cards", batch_id)
        latest = spark.read.schema(df.schema).parquet(f"{clean_path}/cards/batch_id={batch_id}")
        write_batch(spark, cards.clean_listings(latest), f"{clean_path}/clean", batch_id)
        log_counts(spark, "listing_ingest", batch=batch_id, rows_loaded=df.count())
        df.unpersist()

    stream = read_stream(spark, landing, "listing_snapshots", files_per_batch)
    query = (stream.writeStream.queryName("listing_ingest").foreachBatch(batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_clean_listings(spark: SparkSession, clean_path: str) -> DataFrame:
    """The newest finished version of the clean table."""
    return spark.read.parquet(f"{clean_path}/clean/batch_id={finished_batches(spark, f'{clean_path}/clean')[-1]}")


# --- portal pages -------------------------------------------------------------------

def ingest_portal_pages(spark: SparkSession, landing: str, root: str, checkpoint: str, files_per_batch: int = 1) -> None:
    """Turn stored pages into one record table per kind of page, each page once.

    ``pages`` tells what each page held, ``set_aside`` has missing and unknown
    pages with the reason, and ``records/<kind>`` the records.  A batch writes
    ``pages`` last: whatever a stop leaves out is written when it runs again.
    Reading a page takes long for its size, so pages are dealt out by number.
    """
    def batch(df: DataFrame, batch_id: int) -> None:
        new = df.repartition(tasks_for(df, 1000), "page_id").dropDuplicates(["page_id"])
        for earlier in finished_batches(spark, f"{root}/pages", batch_id)[:1]:
            seen = spark.read.parquet(f"{root}/pages").where(F.col("batch_id") < batch_id)
            new = new.join(seen, "page_id", "left_anti")
        new = new.persist()
        held = portal.page_contents(new).persist()
        for kind in portal.KINDS:
            write_batch(spark, portal.records(new, kind), f"{root}/records/{kind}", batch_id)
        aside = held.where(F.col("status").isin("missing", "unknown")).select("page_id", F.col("status").alias("reason"))
        write_batch(spark, new.join(aside, "page_id"), f"{root}/set_aside", batch_id)
        write_batch(spark, held, f"{root}/pages", batch_id)
        pages, records = held.agg(F.count("*"), F.coalesce(F.sum("records"), F.lit(0))).first()
        log_counts(spark, "portal_ingest", batch=batch_id, pages=pages, records=records)
        held.unpersist()
        new.unpersist()

    stream = read_stream(spark, landing, "portal_pages", files_per_batch)
    query = (stream.writeStream.queryName("portal_ingest").foreachBatch(batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def ingest_price_files(spark: SparkSession, landing: str, prices_log: str, rejected_path: str,
                       checkpoint: str, files_per_batch: int = 1) -> None:
    """Keep the latest price per request key; rejected payloads go to a quarantine sink."""
    classified = prices.classify_payloads(read_stream(spark, landing, "price_responses", files_per_batch))
    rejected = classified.where(F.col("kind") == "rejected").select(
        "request_id", "codigo_modelo", "codigo_ano", "codigo_tabela", "fetched_at", "payload")
    files_until_caught_up(rejected, f"{checkpoint}/rejected", "price_rejected", rejected_path)
    stream = prices.classify_payloads(read_stream(spark, landing, "price_responses", files_per_batch))
    latest = prices.latest_prices(stream)
    query = (latest.writeStream.queryName("price_latest").outputMode("update")
             .foreachBatch(_append_log(prices_log)).option("checkpointLocation", f"{checkpoint}/latest")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_price_history(spark: SparkSession, prices_log: str) -> DataFrame:
    return read_latest_log(spark, prices_log, ["codigo_modelo", "codigo_ano", "codigo_tabela"])


# --- lot snapshots ----------------------------------------------------------------

def dedup_lot_files(spark: SparkSession, landing: str, sink: str, checkpoint: str,
                    base_url: str, files_per_batch: int = 1, delay: str = "2 days") -> None:
    """Accumulate distinct lot snapshots, however late they arrive.

    Each batch is freed of its own repeats and anti-joined with the sink.
    Repeats have equal times, so the sink is partitioned by month and a
    batch reads only its own months.  The watermark on ``updated_at`` reports how far
    the stream has come; no row is dropped for being behind it, as the sink,
    not the stream's state, knows what has been seen.
    """
    parsed = lots.parse_lots(read_stream(spark, landing, "auction_lots", files_per_batch), base_url)
    snaps = parsed.select(*lots.SNAPSHOT).withColumn("event_time", F.col("updated_at").cast("timestamp")) \
        .withWatermark("event_time", delay)

    def batch(df: DataFrame, batch_id: int) -> None:
        new = df.select(*lots.SNAPSHOT, F.trunc("updated_at", "MM").alias("month")).dropDuplicates().persist()
        wanted = new
        if _path_exists(spark, sink):
            months = [r[0] for r in new.select("month").distinct().collect()]
            old = spark.read.parquet(sink).where(F.col("month").isin([m for m in months if m]) | (F.col("month").isNull() & F.lit(None in months)))
            wanted = new.join(old, [new[c].eqNullSafe(old[c]) for c in lots.SNAPSHOT], "left_anti")
        wanted.repartition("month").write.mode("append").partitionBy("month").parquet(sink)
        log_counts(spark, "lot_dedup", batch=batch_id, distinct_rows=new.count())
        new.unpersist()

    query = (snaps.writeStream.queryName("lot_dedup").foreachBatch(batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_lot_snapshots(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).select(*lots.SNAPSHOT)

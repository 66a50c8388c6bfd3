"""Streams that are stopped, restarted and made to run a batch again give the tables of one run over everything."""

import os

import pytest
from pyspark.sql import functions as F

from quarry.operators import portal
from quarry.operators.auctions import SNAPSHOT, parse_lots
from quarry.sources.tables import read_table
from quarry.streaming import ingest


def waves(spark, rows, landing, run):
    """Three files, a run, three more with some of the old rows, and a second run."""
    first, second = rows.randomSplit([0.5, 0.5], seed=3)
    for part in (first, second.unionByName(first.sample(0.3, seed=1))):
        part.repartition(3).write.mode("append").parquet(landing)
        run()


def forget_last_batch(checkpoint):
    """As after a crash between a batch's writes and its commit: it will run again."""
    commits = f"{checkpoint}/commits"
    last = max((int(f) for f in os.listdir(commits) if f.isdigit()))
    os.rename(f"{commits}/{last}", f"{checkpoint}/was-{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.rename(f"{commits}/.{last}.crc", f"{checkpoint}/was-{last}.crc")


def same(left, right):
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_portal_pages(spark, odd, tmp_path):
    rows = read_table(spark, odd, "portal_pages")
    more = spark.createDataFrame([(1, "forum", "u", "<p>x"), (2, None, "u", None), (3, "shop", "u", " \n"), (4, "chord", "u", "<p>x")], rows.schema)
    rows = rows.unionByName(more)
    run = lambda: ingest.ingest_portal_pages(spark, f"{tmp_path}/in", f"{tmp_path}", f"{tmp_path}/check")
    waves(spark, rows, f"{tmp_path}/in", run)
    forget_last_batch(f"{tmp_path}/check")
    run()
    held = spark.read.parquet(f"{tmp_path}/pages").drop("batch_id")
    assert same(held, portal.page_contents(rows.dropDuplicates(["page_id"])))
    assert {r[0]: tuple(r)[1:] for r in held.where("page_id < 5").collect()} == {
        1: ("forum", 0, "unknown"), 2: (None, 0, "unknown"), 3: ("shop", 0, "missing"), 4: ("chord", 0, "empty")}
    for kind in portal.KINDS:
        stored = spark.read.parquet(f"{tmp_path}/records/{kind}").drop("batch_id")
        assert same(stored, portal.records(rows.dropDuplicates(["page_id"]), kind))
    assert spark.read.parquet(f"{tmp_path}/set_aside").count() == held.where("status IN ('missing', 'unknown')").count()


def test_late_lots(spark, odd, tmp_path):
    rows = read_table(spark, odd, "auction_lots")
    run = lambda: ingest.dedup_lot_files(spark, f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/check", "https://x.example")
    waves(spark, rows, f"{tmp_path}/in", run)
    late = rows.limit(1).withColumn("data_hora_atualizacao", F.lit("01/02/1999 10:00:00"))
    for part in (late, late):
        part.write.mode("append").parquet(f"{tmp_path}/in")
        run()
    want = parse_lots(rows.unionByName(late), "https://x.example").select(*SNAPSHOT).distinct()
    assert same(ingest.read_lot_snapshots(spark, f"{tmp_path}/out"), want)

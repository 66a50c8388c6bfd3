"""Session helpers: a tuned SparkSession and the shared folders jobs write to."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (partition coalescing,
# skew-join splitting), Arrow for the few pandas kernels, no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[8]", app_name: str = "quarry",
                  shuffle_partitions: int = 8, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(DEFAULT_CONF)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``).

    Streaming checkpoints and lineage cuts live below it, so they survive the
    loss of any executor.  The folder must be set by whoever runs the session.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder that jobs write their tables to when no location is passed.

    ``quarry.output.dir`` wins; otherwise the session's warehouse folder.
    """
    path = spark.conf.get("quarry.output.dir", None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path.rstrip("/")


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Deletes, at the end, the tables that cutters made inside have written."""
    outer, LineageCutter.made = LineageCutter.made, []
    try:
        yield
    finally:
        for cutter in LineageCutter.made:
            cutter.forget()
        LineageCutter.made = outer


class LineageCutter:
    """Writes intermediate tables of one job below the checkpoint folder.

    Reading a written table back starts a fresh plan, so an iteration's plan
    does not grow with the number of rounds, and a lost executor only
    recomputes the current round.  Each cutter owns a folder unique to its run.
    """

    made: ClassVar[list[LineageCutter]] = []

    def __init__(self, spark: SparkSession, job: str) -> None:
        import uuid

        self.spark = spark
        self.root = f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
        self.step = 0
        self.written: list[str] = []
        LineageCutter.made.append(self)

    def cut(self, df):
        self.step += 1
        path = f"{self.root}/step-{self.step:05d}"
        df.write.mode("errorifexists").parquet(path)
        self.written.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def forget(self, keep: int = 0, tables: list[str] | None = None) -> None:
        """Delete tables this cutter wrote: all but the newest ``keep``, or those named."""
        gone = tables if tables is not None else self.written[:len(self.written) - keep]
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        for path in [p for p in self.written if p in gone]:
            folder = jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(conf).delete(folder, True)
            self.written.remove(path)

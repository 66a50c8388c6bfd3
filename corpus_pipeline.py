"""Prepare a training corpus: each stage works on the documents its predecessor kept.

``run(spark, folder)`` applies the stages to ``<folder>/documents.parquet``.
Between stages the documents are written to the cluster's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import decontaminate
from quarry.llm.line_dedup import dedup_lines
from quarry.llm.queries import toxicity_labels
from quarry.llm.simhash import drop_near_duplicates
from quarry.llm.source_mix import mix_sources
from quarry.llm.toxicity import toxicity_scores
from quarry.session import LineageCutter, temporary_tables
from quarry.sources.tables import table_path


def _free(name: str, docs: DataFrame) -> str:
    """``name``, with ``mix_`` before it if the documents have such a column."""
    return _free(f"mix_{name}", docs) if name.lower() in map(str.lower, docs.columns) else name


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject.

    Null and empty texts get the share of toxic labels as their score; repeated rows are judged alike.
    """
    scored = toxicity_scores(docs, docs, toxicity_labels(spark, sf_dir))
    return scored.where("predicted = 0").select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier document holds; those left without a word go.

    Null and empty texts have no line to lose and stay; rows that share a doc_id are one document.
    """
    others = [c for c in docs.columns if c != "text"]
    kept = dedup_lines(docs, keep=others).where(~((F.col("n_dropped") > 0) & ~F.col("kept").rlike(r"[^\x20\x09-\x0D]")))
    return kept.select("row.*", F.col("kept").alias("text")).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates.

    Repeated rows are copies like any others, and so are all null and blank texts.
    """
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item; null and empty texts hold none and stay."""
    return decontaminate(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the final mix, with the number of words to take from each.

    Documents without words go.  A result whose name the documents use already gets the prefix ``mix_``.
    """
    results = [F.col(c).alias(_free(c, docs)) for c in ("size", "source_size", "target", "taken")]
    return mix_sources(docs).where("taken > 0").select("row.*", *results)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mixed training corpus made from the documents in ``sf_dir``."""
    cutter = LineageCutter(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        with temporary_tables():
            docs = cutter.cut(stage(spark, docs, sf_dir))
        cutter.forget(keep=1)
    return docs

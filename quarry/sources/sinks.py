"""Writers: overwrite/append Parquet tables, clustered layouts and locale text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None,
                cluster_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``.

    ``cluster_by`` range-partitions and sorts rows on those columns so each
    file covers a narrow key range: readers filtering on the key skip files by
    their min/max statistics (the Parquet analogue of a clustered table).
    """
    out = df
    if cluster_by:
        out = out.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str, **kwargs) -> DataFrame:
    """Write ``df`` and return the written table, cutting the lineage there."""
    write_table(df, path, **kwargs)
    return spark.read.parquet(path)


def decimal_comma(col, scale: int = 2):
    """Format a number with ``scale`` places, ',' as decimal mark and no grouping."""
    return F.translate(F.regexp_replace(F.format_number(col, scale), ",", ""), ".", ",")

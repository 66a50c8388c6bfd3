"""Exact ranks within groups without gathering a group in one task.

Ranking rows of a class by a seeded hash is the core of every split and
sampling job.  A window ``row_number`` over the class would sort a class of
any size in one task; here rows are range-partitioned on (group, order) so a
large class spreads over many partitions, each partition is tagged with
``monotonically_increasing_id``, and small per-(partition, group) counts give
every row its exact rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_root


def seeded_hash(cols: list[str], seed: int) -> Column:
    """Deterministic 64-bit hash of ``cols`` and ``seed`` (same on every run and layout)."""
    return F.xxhash64(*[F.col(c) for c in cols], F.lit(seed))


def rank_within(df: DataFrame, group: list[str], order: list[Column | str],
                name: str = "rank") -> DataFrame:
    """Add ``name``: 1-based rank of each row within ``group`` by ``order``.

    ``order`` must be a total order inside each group (end it with a key).
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    sort_names = [f"_o{i}" for i in range(len(order_cols))]
    tagged = (df.select("*", *[c.alias(n) for c, n in zip(order_cols, sort_names)])
              .repartitionByRange(*group, *sort_names)
              .sortWithinPartitions(*group, *sort_names)
              .withColumn("_id", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_id", 33))
              .checkpoint())
    per_part = tagged.groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"),
                                                    F.min("_id").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", *group, "_first",
                              F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # (partition, group) pairs number at most partitions + groups, because
    # each partition holds a contiguous range of groups; AQE broadcasts them
    # when its runtime size allows.
    keyed = offsets.select(F.col("_part").alias("_part_o"),
                           *[F.col(g).alias(f"_g_{g}") for g in group], "_first", "_off")
    return (tagged.join(keyed, [F.col("_part") == F.col("_part_o")]
                        + [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in group])
            .withColumn(name, F.col("_off") + F.col("_id") - F.col("_first") + 1)
            .drop("_id", "_part", "_part_o", "_first", "_off", *sort_names,
                  *[f"_g_{g}" for g in group]))

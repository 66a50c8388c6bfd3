"""Graph operators on edge DataFrames (src, dst): connected components.

Components use the alternating large-star / small-star rounds of Kiveris et
al. (2014): every round is two joins and aggregates over the edge table, the
number of rounds grows with log² of the component size (not its diameter),
and each round is written below the cluster's checkpoint folder so lineage
stays short and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import LineageCutter

#: Gains in modularity below this are rounding noise, which could keep nodes moving for ever.
LEAST_GAIN = 1e-12


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"),
                                                         F.col("src").alias("dst")))


def _large_star(edges: DataFrame) -> DataFrame:
    both = _both_ways(edges)
    smallest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (both.where(F.col("dst") > F.col("src")).join(smallest, "src")
            .select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = _both_ways(edges).where(F.col("dst") < F.col("src")).distinct()
    smallest = down.groupBy("src").agg(F.min("dst").alias("m"))
    moved = (down.join(smallest, "src")
             .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
             .where(F.col("src") != F.col("dst")))
    own = smallest.select("src", F.col("m").alias("dst"))
    return moved.union(own).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and an order-free hash: equal for equal sets of edges."""
    mixed = F.xxhash64("src", "dst").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("*"), F.sum(mixed)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node id of the component.

    Self-loops are ignored; nodes are those on some edge.  Rounds go on until
    the edges no longer change.
    """
    cutter = LineageCutter(edges.sparkSession, "components")
    current = cutter.cut(edges.where(F.col("src") != F.col("dst"))
                         .select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
                         .distinct())
    before, now = None, _fingerprint(current)
    while now != before:
        current = cutter.cut(_small_star(_large_star(current)))
        before, now = now, _fingerprint(current)
        cutter.forget(keep=1)
    labels = _both_ways(current).groupBy("src").agg(F.min("dst").alias("m"))
    return labels.select(F.col("src").alias("node"),
                         F.least("src", "m").alias("component"))


def louvain_communities(edges: DataFrame, weight: str = "weight", resolution: float = 1.0,
                        seed: int = 7) -> DataFrame:
    """(node, community) of a weighted undirected graph by the Louvain method (Blondel et al. 2008).

    Nodes move to the neighbouring community that raises modularity most,
    until none wants to move.  Then each community becomes one node, and the
    moves start again, until a level moves nothing.  Communities are named
    by their smallest node.  A node without an edge of positive weight is a
    community of its own.  Every step is a join or aggregate over edges.
    """
    cutter = LineageCutter(edges.sparkSession, "louvain")
    edges = edges.select("src", "dst", F.col(weight).cast("double").alias("w"))
    member = cutter.cut(_both_ways(edges).select(F.col("src").alias("node"), F.col("src").alias("community"))
                        .where("node is not null").distinct())
    links = edges.where((F.col("src") != F.col("dst")) & (F.col("w") > 0))
    links = cutter.cut(links.union(links.select("dst", "src", "w")).groupBy("src", "dst").agg(F.sum("w").alias("w")))
    while (moved := _move_nodes(cutter, links, resolution, seed)) is not None:
        moved = moved.select(F.col("node").alias("old"), F.col("community").alias("new"))
        member = cutter.cut(member.join(moved, F.col("community") == F.col("old"), "left")
                            .select("node", F.coalesce("new", "community").alias("community")))
        ends = moved.select(F.col("old").alias("dst"), F.col("new").alias("new_dst"))
        links = cutter.cut(links.join(moved.withColumnRenamed("old", "src"), "src").join(ends, "dst")
                           .groupBy(F.col("new").alias("src"), F.col("new_dst").alias("dst")).agg(F.sum("w").alias("w")))
    names = member.groupBy("community").agg(F.min("node").alias("name"))
    return member.join(names, "community").select("node", F.col("name").alias("community"))


def _survey(links: DataFrame, labels: DataFrame, two_m: float, resolution: float) -> DataFrame:
    """Per node its ``community``, the ``new`` one that suits it better (else null) and the ``gain``.

    ``inside`` and ``share`` add up to the two terms of modularity.
    """
    tot = labels.groupBy("community").agg(F.sum("k").alias("tot"))
    me = labels.join(tot, "community").select(
        F.col("node").alias("src"), F.col("community").alias("old"), "k", (F.col("tot") - F.col("k")).alias("others"))
    loop = F.col("src") == F.col("dst")
    near = (links.join(labels.select(F.col("node").alias("dst"), "community"), "dst").groupBy("src", "community")
            .agg(F.sum("w").alias("all"), F.sum(F.when(loop, 0.0).otherwise(F.col("w"))).alias("inward")))
    own = F.col("community") == F.col("old")
    score = lambda inward, total: F.round((inward - resolution * F.col("k") * total / two_m) / two_m, 15)
    scored = near.join(me, "src").join(tot, "community").withColumn("score", score(F.col("inward"), F.col("tot")))
    found = scored.groupBy("src", "old", "k", "others").agg(
        F.min_by("community", F.when(~own, F.struct(-F.col("score"), F.col("community")))).alias("new"),
        F.max(F.when(~own, F.col("score"))).alias("best"),
        F.max(score(F.when(own, F.col("inward")).otherwise(0.0), F.col("others"))).alias("stay"),
        F.sum(F.when(own, F.col("all")).otherwise(0.0)).alias("inside"))
    return found.select(F.col("src").alias("node"), F.col("old").alias("community"), "k",
                        F.when(F.col("best") - F.col("stay") > LEAST_GAIN, F.col("new")).alias("new"),
                        (F.col("best") - F.col("stay")).alias("gain"),
                        "inside", (F.col("k") * (F.col("others") + F.col("k"))).alias("share"))


def _move_nodes(cutter: LineageCutter, links: DataFrame, resolution: float, seed: int) -> DataFrame | None:
    """(node, community) once no node wants to move, or None if none wanted to from the start.

    Three quarters of the willing nodes move at once.  If that doesn't raise
    modularity (neighbours may have swapped places), only moves that share no
    community with a better one are made: their gains add up exactly.  So
    modularity rises in every round, and the rounds come to an end.
    """
    degree = cutter.cut(links.groupBy("src").agg(F.sum("w").alias("k")).select(
        F.col("src").alias("node"), F.col("src").alias("community"), "k"))
    two_m = degree.agg(F.sum("k")).first()[0]
    if not two_m:
        return None

    def survey(labels: DataFrame) -> tuple[DataFrame, int, float]:
        table = cutter.cut(_survey(links, labels, two_m, resolution))
        row = table.agg(F.count("new"), F.sum("inside"), F.sum("share")).first()
        return table, row[0], row[1] / two_m - resolution * row[2] / two_m ** 2

    table, willing, quality = survey(degree)
    rounds = 0
    while willing:
        rounds += 1
        goes = F.col("new").isNotNull() & (F.pmod(F.xxhash64("node", F.lit(seed), F.lit(rounds)), F.lit(4)) > 0)
        moved = survey(table.select("node", F.when(goes, F.col("new")).otherwise(F.col("community")).alias("community"), "k"))
        if moved[2] <= quality + LEAST_GAIN:
            moved = survey(_moves_apart(table))
        table, willing, quality = moved
    return table.select("node", "community") if rounds else None


def _moves_apart(table: DataFrame) -> DataFrame:
    """Labels after the moves that are the best one for both communities they touch."""
    rank = F.struct("gain", "node").alias("rank")
    best = (table.where("new is not null").select(F.explode(F.array("community", "new")).alias("touched"), rank)
            .groupBy("touched").agg(F.max("rank").alias("rank")))
    alone = best.groupBy(F.col("rank.node").alias("node")).agg(F.count("*").alias("sides")).where("sides = 2")
    return table.join(alone, "node", "left").select(
        "node", F.when(F.col("sides").isNotNull(), F.col("new")).otherwise(F.col("community")).alias("community"), "k")

"""Mix the sources of a corpus to target weights, counted in words.

The words to take are cut into equal blocks.  The Sainte-Laguë method deals the
blocks to sources in proportion to their targets, then those of each source to
its shards in proportion to their sizes: the next block always goes to the
highest quotient size / (2 * blocks + 1).  A shard lays its documents out in a
seeded order and takes its quota from the front, going round again where the
quota exceeds the shard.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import LineageCutter

WORD = r"[^\x20\x09-\x0D]+"


def sainte_lague(weights, seats: int, limits=None) -> np.ndarray:
    """Whole seats in proportion to ``weights``, at most ``limits`` each; ties go to the first."""
    weights = np.asarray(weights, float)
    limits = np.full(len(weights), seats) if limits is None else np.asarray(limits)
    won, total = np.zeros(len(weights), np.int64), weights.sum()
    sure = seats - np.count_nonzero(weights) / 2
    if total > 0 and sure > 0:  # seats that each gets in any case
        won = np.minimum(np.floor(weights * sure / total + 0.5 - 1e-9).astype(np.int64).clip(0), limits)
    queue = [(-w / (2 * n + 1), i) for i, (w, n, most) in enumerate(zip(weights, won, limits)) if w > 0 and n < most]
    heapq.heapify(queue)
    for _ in range(seats - int(won.sum())):
        if not queue:
            break
        _, i = heapq.heappop(queue)
        won[i] += 1
        if won[i] < limits[i]:
            heapq.heappush(queue, (-weights[i] / (2 * won[i] + 1), i))
    return won


def targets(sizes: list[int], weights: list[float], most: float = 3.0) -> list[float]:
    """Shares of the total size by weight; none above ``most`` times its size, the excess goes to the rest."""
    out, free, left = [0.0] * len(sizes), {*range(len(sizes))}, float(sum(sizes))
    while free:
        whole = sum(weights[i] for i in free)
        over = {i for i in free if left * weights[i] / whole > most * sizes[i]}
        for i in over or free:
            out[i] = most * sizes[i] if over else left * weights[i] / whole
        if not over:
            break
        left -= sum(out[i] for i in over)
        free -= over
    return out


def settled(quotas, room, words: int) -> np.ndarray:
    """``quotas`` moved to a sum of ``words``, from the first on, none below 0 or above its ``room``."""
    quotas, room = np.minimum(quotas, room), np.asarray(room)
    apart = words - int(quotas.sum())
    free = room - quotas if apart > 0 else quotas
    moved = np.clip(abs(apart) - (np.cumsum(free) - free), 0, free)
    return quotas + (moved if apart > 0 else -moved)


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, block: int = 128,
                shard_docs: int = 4096, shards: int = 10_000, seed: int = 17, keep: list[str] | None = None) -> DataFrame:
    """Per document: ``row``, ``size`` in words, its source's ``source_size`` and ``target``, and ``taken``.

    ``weights`` repeat over the sources in code point order, a null source
    last.  ``taken`` is how many of its words the mix takes, up to ``most``
    times its size.  What whole blocks leave of a source's target is settled
    word by word, so small sources are mixed like large ones.  Null and blank
    texts have size 0 and give nothing; repeated rows count as often as they
    occur and give equally many words, rounded down; the result does not
    depend on the order or partitions of the input.

    Texts are not moved: documents are laid out by narrow rows, and each shard
    has one place where it is cut.  One row per source passes the driver, and
    one per shard is broadcast: ``shard_docs`` documents or more make a shard,
    so that there are about ``shards`` and one per source at most.
    """
    spark = docs.sparkSession
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)]).alias("row"),
        F.col("source").cast("string").alias("source"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    narrow = LineageCutter(spark, "mix").cut(sized.groupBy("source", "draw", "size").agg(F.count("*").alias("copies")))
    found = sorted(narrow.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")), F.count("*")).collect(),
                   key=lambda r: (r[0] is None, r[0] or ""))
    shard_docs = max(shard_docs, sum(r[2] for r in found) // shards)
    aims = targets([r[1] for r in found], [weights[i % len(weights)] for i in range(len(found))], most)
    blocks = sainte_lague(aims, round(sum(aims) / block))
    plan = spark.createDataFrame(
        [(r[0], r[1], float(aim), int(n), math.ceil(r[2] / shard_docs)) for r, aim, n in zip(found, aims, blocks)],
        "of string, source_size long, target double, blocks long, shards int")
    shard = F.pmod(F.xxhash64("draw"), F.col("shards")).cast("int").alias("shard")
    dealt = narrow.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of"))).select("*", shard)

    def share(shards):
        shards = shards.sort_values("shard")
        blocks = sainte_lague(shards["words"], int(shards["blocks"].iloc[0]), most * shards["words"] // block)
        shards["quota"] = settled(blocks * block, most * shards["words"], round(shards["target"].iloc[0]))
        return shards[["of", "of_shard", "words", "quota"]]

    quotas = dealt.groupBy("of", "shard", "blocks", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("words")) \
        .select("of", F.col("shard").alias("of_shard"), "shard", "blocks", "target", "words") \
        .groupBy("of").applyInPandas(share, "of string, of_shard int, words long, quota long")
    # whole rounds take every document; the last one ends within the copies of one document of the shard
    words = F.col("size") * F.col("copies")
    before = F.coalesce(F.sum(words).over(Window.partitionBy("source", "shard").orderBy("draw", "size")
                                          .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.col("quota") % F.col("words")
    cuts = dealt.drop("of").select("source", "shard", "draw", "size", "copies", before.alias("before")) \
        .join(F.broadcast(quotas), F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("of_shard"))) \
        .where((F.col("words") > 0) & (F.col("before") <= rest) & (rest < F.col("before") + F.col("size") * F.col("copies"))) \
        .select("of", "of_shard", F.floor(F.col("quota") / F.col("words")).alias("rounds"), F.col("draw").alias("cut"),
                F.floor((rest - F.col("before")) / F.col("copies")).alias("part"))
    at = F.when(F.col("draw") < F.col("cut"), F.col("size")).when(F.col("draw") == F.col("cut"), F.least("size", "part")).otherwise(0)
    return sized.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of"))).drop("of").select("*", shard) \
        .join(F.broadcast(cuts), F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("of_shard")), "left") \
        .select("row", "size", "source_size", "target",
                F.when(F.col("size") == 0, 0).otherwise(F.col("rounds") * F.col("size") + at).cast("long").alias("taken"))

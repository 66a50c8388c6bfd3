"""SimHash near-duplicates: fingerprints, a binary-trie self-join and its components.

Two fingerprints at most ``max_bits`` apart agree on at least two of six blocks
of bits when ``max_bits`` is 4.  So the distinct fingerprints are dealt by each
pair of blocks, and every group of equal blocks is joined with itself by walking
a binary trie of its members: pairs of nodes go down together, differing bits
add up, and a pair is dropped once it has too many.  A group with very many
members is split, and each pair of its parts is joined by a task of its own.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import map_texts
from quarry.operators.graph import connected_components
from quarry.session import LineageCutter

#: Members of a group that are compared in one piece.
PART = 2048


def fingerprints(docs: DataFrame, shingle: int = 4, keep: list[str] | None = None) -> DataFrame:
    """``row`` and the 64-bit SimHash ``fingerprint`` (as a signed long) of every text.

    Words are runs of non-blank characters with A-Z lower-cased.  A bit is set
    if more than half of the XXH64 values (seed 42) of the word shingles have
    it, repeated shingles included.  A text with fewer words is one shingle;
    null and blank texts get 0.
    """
    def start():
        from xxhash import xxh64_intdigest

        def fingerprint(text):
            words = text.lower().split() if text else []
            if not words:
                return 0
            joined = b" ".join(words)
            ends = np.flatnonzero(np.frombuffer(joined + b" ", np.uint8) == 32)
            starts = np.concatenate([[0], ends[:-1] + 1])[:max(1, len(words) - shingle + 1)].tolist()
            hashes = [xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[min(shingle, len(words)) - 1:].tolist())]
            bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
            return int.from_bytes(np.packbits(2 * bits.sum(axis=0) > len(hashes)).tobytes(), "big", signed=True)

        return lambda texts: [[*map(fingerprint, texts)]]

    return map_texts(docs, start, {"fingerprint": pa.int64()}, docs.columns if keep is None else keep)


def _blocks(max_bits: int) -> list[int]:
    """Bit masks of which any two fingerprints within ``max_bits`` agree on at least one."""
    edges = np.linspace(0, 64, max_bits + 3).round().astype(int)
    single = [((1 << int(b)) - 1) ^ ((1 << int(a)) - 1) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(single, 2)]


def _join_tries(codes: np.ndarray, first: np.ndarray, last: np.ndarray, label: np.ndarray,
                budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of codes that differ in ``budget`` bits at most, within each sorted run [first, last).

    A node of the trie is a run of codes with a common prefix.  Pairs of nodes
    whose members are all known to be linked (equal ``label``) are left out.
    """
    a0, a1, b0, b1 = first, last, first, last
    error = np.zeros(len(first), np.int8)
    changes = np.concatenate([[0], np.cumsum(label[1:] != label[:-1])])
    found = []
    for bit in range(63, -1, -1):
        if not len(a0):
            break
        ones = np.concatenate([[0], np.cumsum((codes >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)])
        a_mid, b_mid = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        both = a0 != b0  # else a node with itself: its two children make one pair
        a0, a1, b0, b1, error = (np.concatenate(x) for x in zip(
            (a0, a_mid, b0, b_mid, error), (a_mid, a1, b_mid, b1, error), (a0, a_mid, b_mid, b1, error + 1),
            (a_mid[both], a1[both], b0[both], b_mid[both], error[both] + 1)))
        open_ = (a1 > a0) & (b1 > b0) & (error <= budget)
        a0, a1, b0, b1, error = a0[open_], a1[open_], b0[open_], b1[open_], error[open_]
        known = (label[a0] == label[b0]) & (changes[a1 - 1] == changes[a0]) & (changes[b1 - 1] == changes[b0])
        leaf = (a1 - a0 == 1) & (b1 - b0 == 1)
        i, j = a0[leaf & ~known], b0[leaf & ~known]
        near = np.bitwise_count(codes[i] ^ codes[j]) <= budget
        found.append((i[near], j[near]))
        rest = ~(leaf | known)
        a0, a1, b0, b1, error = a0[rest], a1[rest], b0[rest], b1[rest], error[rest]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (first[:0], first[:0])


def _merge(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Give linked members the smallest label among them."""
    while len(i):
        low = np.minimum(label[i], label[j])
        np.minimum.at(label, label[i], low)
        np.minimum.at(label, label[j], low)
        while (label[label] != label).any():
            label = label[label]
        apart = label[i] != label[j]
        i, j = i[apart], j[apart]
    return label


def _spanning_links(codes: np.ndarray, first: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """One link from each code to the representative of its component in its group."""
    last = np.concatenate([first[1:], [len(codes)]])
    label = np.arange(len(codes))
    wide = last - first > 1
    first, last = first[wide], last[wide]
    for budget in range(1, max_bits + 1):  # close ones first: dense groups are known before the wide search
        label = _merge(label, *_join_tries(codes, first, last, label, budget))
    moved = np.flatnonzero(label != np.arange(len(codes)))
    return codes[moved], codes[label[moved]]


def near_links(codes: DataFrame, max_bits: int = 4, part: int = PART) -> DataFrame:
    """Links (src, dst) that connect all distinct ``fingerprint`` values at most ``max_bits`` apart.

    Dense groups get a spanning set of links instead of all their pairs.
    """
    masks = _blocks(max_bits)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    dealt = codes.select("fingerprint", F.posexplode(F.array(*[F.lit(m) for m in signed])).alias("mask", "bits")) \
        .select("fingerprint", "mask", F.col("fingerprint").bitwiseAND(F.col("bits")).alias("block"))
    parts = dealt.groupBy("mask", "block").count().where(F.col("count") > part) \
        .select("mask", "block", F.ceil(F.col("count") / part).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    split = dealt.join(parts, ["mask", "block"], "left").select(
        "mask", "block", "fingerprint", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(
            F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other)))).alias("pair"))
    group = ["mask", "block", "pair"]
    ordered = split.repartition(*group).sortWithinPartitions(*group)

    def run(batches):
        held, rows = [], 0

        def links(table):
            if not len(table):
                return pa.RecordBatch.from_pydict({"src": pa.array([], pa.int64()), "dst": pa.array([], pa.int64())})
            mask, block, pair, code = (table[c].to_numpy() for c in (*group, "fingerprint"))
            new = np.concatenate([[True], (mask[1:] != mask[:-1]) | (block[1:] != block[:-1]) | (pair[1:] != pair[:-1])])
            code = code.astype(np.int64).view(np.uint64)
            order = np.lexsort([code, np.cumsum(new)])
            src, dst = _spanning_links(code[order], np.flatnonzero(new), max_bits)
            return pa.RecordBatch.from_pydict({"src": src.view(np.int64), "dst": dst.view(np.int64)})

        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows < 16_384:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            mask, block, pair = (table[c].to_numpy() for c in group)
            same = (mask == mask[-1]) & (block == block[-1]) & (pair == pair[-1])
            whole = int(np.argmax(same))  # the last group may go on in the next batch
            yield links(table.slice(0, whole))
            held = table.slice(whole).to_batches()
            rows = len(table) - whole
        if held:
            yield links(pa.Table.from_batches(held))

    return ordered.mapInArrow(run, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in ``max_bits`` bits at most are
    linked; ``component_id`` is the smallest doc_id reachable over links.
    Equal fingerprints are joined first, so copies add no links.  Texts
    without words share the fingerprint 0.  Rows without a doc_id take part
    and get the component's id, which is null if nobody in it has one;
    repeated rows are returned as often as they occur.
    """
    return _components(fingerprints(docs, shingle, ["doc_id"]).select("row.doc_id", "fingerprint"), "doc_id", max_bits)


def _components(prints: DataFrame, name: str, max_bits: int) -> DataFrame:
    """(``name``, fingerprint, component_id), the last being the smallest ``name`` reachable over links."""
    cutter = LineageCutter(prints.sparkSession, "simhash")
    prints = cutter.cut(prints)
    codes = cutter.cut(prints.groupBy("fingerprint").agg(F.min(name).alias("first")))
    reached = connected_components(near_links(codes.select("fingerprint"), max_bits))
    group = F.coalesce("component", "fingerprint")
    owner = codes.join(reached.withColumnRenamed("node", "fingerprint"), "fingerprint", "left") \
        .select("fingerprint", group.alias("group"), "first")
    owner = cutter.cut(owner)
    smallest = owner.groupBy("group").agg(F.min("first").alias("component_id"))
    labels = owner.join(smallest, "group").select("fingerprint", "component_id")
    return prints.join(labels, "fingerprint").select(name, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with exactly one row left of each group of near-duplicates: one with the smallest doc_id.

    Rows are told apart by a key of their own, so repeated rows, rows without a
    doc_id and different texts under one doc_id are treated like any others.
    The key is written with the rows, as it may change when they are read again.
    """
    keyed = LineageCutter(docs.sparkSession, "survivors").cut(
        docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.monotonically_increasing_id().alias("key")))
    name = F.struct(F.col("row.doc_id").isNull().alias("unnamed"), "row.doc_id", "row.key").alias("name")
    prints = fingerprints(keyed.select("doc.doc_id", "doc.text", "key"), shingle, ["doc_id", "key"]).select(name, "fingerprint")
    copies = _components(prints, "name", max_bits).where("name <> component_id").select("name.key")
    return keyed.join(copies, "key", "left_anti").select("doc.*")

"""Cut passages that occur more than once in a corpus, down to the byte.

Any two equal passages of ``length`` bytes have the same anchor: the place where
a hash of ``ANCHOR`` bytes is smallest.  Anchors that occur once are dropped; the
surroundings of the others meet by anchor.  There the suffixes are put in order
of their first ``length`` bytes and, among equals, of their place in the corpus,
which is what a longest-previous-factor array needs: a neighbour with a smaller
place is an earlier match, one with a larger place a later match.

An anchor in a very common passage has too many surroundings for one task.  They
are dealt to several, and compared there in pieces; then the first place of each
passage in every piece meets those of the other pieces.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.texts import map_texts, pack, unpack
from quarry.session import LineageCutter

ANCHOR = 32
#: Bytes around one anchor that are compared in one piece.
PART = 1 << 20


def run_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the ``length`` bytes that start at each place."""
    out, size, factor = codes.astype(np.uint64) + np.uint64(1), 1, 0x9E3779B97F4A7C15
    while size < length:
        step = min(size, length - size)  # two overlapping halves at the end
        out = out[:-step] * np.uint64(factor) + out[step:]
        out ^= out >> np.uint64(29)
        size, factor = size + step, factor * 0xD6E8FEB86659FD93 % (1 << 64)
    return out


def _sliding(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` values in a row."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = np.minimum(values[:-step], values[step:])
        size += step
    return values


def anchors(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[bool]]:
    """(key, first, last, twice): the anchors of a text and the passage starts that belong to each.

    ``twice`` is set where those passages hold the anchor at more than one place.
    """
    hashes = run_hashes(np.frombuffer(text, np.uint8), ANCHOR)
    width = length - ANCHOR + 1
    lowest = _sliding(hashes, width)
    new = np.flatnonzero(np.concatenate([[True], lowest[1:] != lowest[:-1]])).astype(np.int32)
    last = np.concatenate([new[1:], [len(lowest)]]).astype(np.int32) - 1
    twice = []
    for a, b in zip(new.tolist(), last.tolist()):
        at = a + int(hashes[a:a + width].argmin())
        twice.append(text.find(text[at:at + ANCHOR], at + 1, b + length) >= 0)
    return lowest[new].view(np.int64), new, last, twice


def _matches(table: pa.Table, length: int) -> pa.RecordBatch:
    """Byte spans of the passages that another row or place of ``table`` has too.

    Other tables may hold more surroundings of the anchors with a ``part``.
    The first place of each of their passages comes with its ``key`` and
    ``hash``, even if it has no match here; ``later`` then says if it has one.
    """
    table = table.take(np.lexsort([table["first"].to_numpy(), table["doc_id"].to_numpy()]))
    parts = [p.as_py() for p in table["bytes"]]
    sizes = np.array([*map(len, parts)])
    hashes = run_hashes(np.frombuffer(b"".join(parts), np.uint8), length)
    owner = np.repeat(np.arange(len(parts)), sizes - length + 1)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(sizes - length + 1) - (sizes - length + 1), sizes - length + 1)
    suffix = hashes[(np.cumsum(sizes) - sizes)[owner] + offset]
    order = np.argsort(suffix, kind="stable")  # rows are in order of place
    equal = suffix[order][1:] == suffix[order][:-1]
    earlier, later = np.zeros(len(order), bool), np.zeros(len(order), bool)
    earlier[order[1:]], later[order[:-1]] = equal, equal
    split = table["part"].is_valid().to_numpy()[owner]
    first = np.flatnonzero(split & ~earlier)
    spans = [(owner[first], offset[first], offset[first] + length, later[first])]
    for found, is_later in ((earlier, True), (later & ~earlier & ~split, False)):
        edge = np.flatnonzero(found)
        if len(edge):
            cut = np.flatnonzero((np.diff(edge) > 1) | (np.diff(owner[edge]) > 0))
            start, end = edge[np.concatenate([[0], cut + 1])], edge[np.concatenate([cut, [len(edge) - 1]])]
            spans.append((owner[start], offset[start], offset[end] + length, np.full(len(start), is_later)))
    own, start, end, flag = (np.concatenate(x) for x in zip(*spans))
    base = table["first"].to_numpy()[own].astype(np.int64)
    known = np.arange(len(own)) >= len(first)
    codes = np.concatenate([suffix[first].view(np.int64), np.zeros(len(own) - len(first), np.int64)])
    return pa.RecordBatch.from_arrays(
        [pa.array(table["doc_id"].to_numpy()[own]), pa.array(base + start), pa.array(base + end), pa.array(flag),
         pa.array(table["key"].to_numpy()[own], mask=known), pa.array(codes, mask=known)],
        ["doc_id", "start", "end", "later", "key", "hash"])


def compare(batches: Iterable[pa.RecordBatch], length: int, limit: int = 4 * PART) -> Iterator[pa.RecordBatch]:
    """The matches of rows that come in order of ``key``, with little more than ``limit`` bytes held at a time."""
    held, size = [], 0
    for batch in batches:
        for at in range(0, len(batch), 256):
            held.append(batch.slice(at, 256))
            size += held[-1].nbytes
            if size > limit:
                table = pa.Table.from_batches(held).combine_chunks()
                keys, whole = table["key"].to_numpy(), len(table)
                if not table["part"][-1].is_valid:  # the last anchor may go on in the next rows
                    whole = int(np.searchsorted(keys, keys[-1]))
                if whole:
                    yield _matches(table.slice(0, whole), length)
                held = table.slice(whole).to_batches()
                size = table.slice(whole).nbytes
    if size:
        yield _matches(pa.Table.from_batches(held), length)


def repeated_spans(docs: DataFrame, length: int = 200, part: int = PART) -> DataFrame:
    """(doc_id, start, end, later): bytes of passages of ``length`` bytes or more that occur elsewhere too.

    ``later`` is true where an earlier place (by doc_id, then offset) has the
    passage, false for first copies.  Spans may overlap.  Texts with equal
    bytes are compared once, as the one with the smallest doc_id.  An anchor
    with more than ``part`` bytes around it is dealt to several tasks.
    """
    cutter = LineageCutter(docs.sparkSession, "passages")
    known = docs.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= length))

    def start():
        def kernel(texts):
            return [*zip(*[anchors(t, length) for t in texts])] or [[]] * 4
        return kernel

    digests = cutter.cut(known.select("doc_id", F.unhex(F.md5("text")).alias("digest"),
                                      F.octet_length("text").cast("long").alias("size")))
    copies = digests.groupBy("digest", "size").agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("n")) \
        .where("n > 1")
    whole = digests.join(copies, ["digest", "size"]) \
        .select("doc_id", F.lit(0).cast("long").alias("start"), F.col("size").alias("end"),
                (F.col("doc_id") > F.col("first_doc")).alias("later"))
    # read twice below: finding the anchors again costs less than storing them all
    places = map_texts(known, start, {"key": pa.list_(pa.int64()), "first": pa.list_(pa.int32()),
                                      "last": pa.list_(pa.int32()), "twice": pa.list_(pa.bool_())}, ["doc_id"]) \
        .select("row.doc_id", F.explode(F.arrays_zip("key", "first", "last", "twice")).alias("a")).select("doc_id", "a.*")
    again = places.groupBy("key").agg(F.sum(F.when(F.col("twice"), 2).otherwise(1)).alias("n"),
                                      F.sum(F.col("last") - F.col("first") + length).alias("size")) \
        .where("n > 1").select("key", F.when(F.col("size") > part, F.ceil(F.col("size") / part)).alias("parts"))
    own = F.pmod(F.xxhash64("doc_id", "first"), F.col("parts")).cast("int").alias("part")  # null if there is one only
    wanted = places.join(again, "key").groupBy("doc_id").agg(
        F.collect_list(F.struct("key", "first", "last", own)).alias("places")) \
        .join(whole.where("later").select("doc_id").distinct(), "doc_id", "left_anti")
    around = known.select("doc_id", "text").join(wanted, "doc_id").select(
        "doc_id", F.col("text").cast("binary").alias("text"), F.explode("places").alias("a")).select(
        "a.key", "a.part", "doc_id", "a.first", F.expr(f"substring(text, a.first + 1, a.last - a.first + {length})").alias("bytes"))
    ordered = around.repartition("key", "part").sortWithinPartitions("key")
    found = cutter.cut(ordered.mapInArrow(lambda batches: compare(batches, length),
                                          "doc_id long, start long, end long, later boolean, key long, hash long"))
    same = Window.partitionBy("key", "hash").orderBy("doc_id", "start")
    merged = found.where("key IS NOT NULL").select(
        "doc_id", "start", "end", (F.row_number().over(same) > 1).alias("is_later"),
        (F.col("later") | F.lead("doc_id").over(same).isNotNull()).alias("has_later")) \
        .where("is_later OR has_later").select("doc_id", "start", "end", F.col("is_later").alias("later"))
    return found.where("key IS NULL").select("doc_id", "start", "end", "later").unionByName(merged).unionByName(whole)


def cut_repeated_passages(docs: DataFrame, length: int = 200, keep_first: bool = True,
                          keep: list[str] | None = None) -> DataFrame:
    """Per document: ``row``, ``n_bytes``, removed spans ``starts`` and ``ends``, and the ``kept`` bytes.

    Every byte goes that lies in a passage of ``length`` bytes which an earlier
    place has too or, without ``keep_first``, any other place.  Matches stay
    within a document, but its own places count.  Null and short texts lose
    nothing; rows without a doc_id are left as they are, and rows that share a
    doc_id are copies of one document.
    """
    spans = repeated_spans(docs, length)
    spans = spans.where("later") if keep_first else spans
    gone = spans.groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    marked = pack(docs, docs.columns if keep is None else keep, "doc_id", "text") \
        .join(gone, F.col("doc_id") == F.col("of_doc"), "left")

    def start():
        def cut(text, spans):
            text, starts, ends, kept, at = text or b"", [], [], [], 0
            for a, b in sorted((s["start"], s["end"]) for s in spans or ()):
                if ends and a <= ends[-1]:
                    ends[-1] = max(b, ends[-1])
                else:
                    starts.append(a)
                    ends.append(b)
            for a, b in zip(starts, ends):
                kept.append(text[at:a])
                at = b
            return len(text), starts, ends, b"".join([*kept, text[at:]])

        return lambda texts, spans: [*zip(*map(cut, texts, spans))] or [[]] * 4

    results = {"n_bytes": pa.int64(), "starts": pa.list_(pa.int64()), "ends": pa.list_(pa.int64()), "kept": pa.binary()}
    return unpack(map_texts(marked, start, results, ["packed"], ["spans"]))

"""Drop lines that an earlier document already holds.

The keys of all lines seen so far lie in sorted runs on shared storage.  Each
batch of documents is merge-anti-joined with the runs; what is new becomes a run
of its own, and when a level has enough runs they are merged into one of the
next.  Batches come in order of doc_id, so a key's run names its first document.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import BLANKS, map_texts, pack, unpack
from quarry.session import LineageCutter

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class KeyRuns:
    """Levels of sorted runs of (key, first_doc); no key is in two runs."""

    def __init__(self, cutter: LineageCutter, fanout: int = 3) -> None:
        self.cutter, self.fanout = cutter, fanout
        self.levels: list[list[DataFrame]] = [[]]

    def _write(self, rows: DataFrame) -> DataFrame:
        return self.cutter.cut(rows.repartitionByRange("key").sortWithinPartitions("key"))

    def add(self, batch: DataFrame) -> None:
        """Add a batch of (key, first_doc), distinct by key, without the keys that the runs have."""
        for run in self.runs():
            batch = batch.join(run.hint("merge"), "key", "left_anti")
        self.levels[0].append(self._write(batch))
        level = 0
        while len(self.levels[level]) >= self.fanout:
            if level + 1 == len(self.levels):
                self.levels.append([])
            self.levels[level + 1].append(self._write(_union(self.levels[level])))
            self.levels[level] = []
            level += 1

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]


def _union(runs: list[DataFrame]) -> DataFrame:
    out = runs[0]
    for run in runs[1:]:
        out = out.unionByName(run)
    return out


def dedup_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4, fanout: int = 3,
                keep: list[str] | None = None) -> DataFrame:
    """Per document: ``row``, the ``kept`` text, ``n_lines`` and ``n_dropped``.

    Lines end at \\n.  A line's key is the line without blanks at its ends and
    with A-Z lower-cased.  A key of ``min_chars`` code points or more stays
    only in the document with the smallest doc_id that has it, there as often
    as it occurs; other lines stay.  A null or empty text is one empty line.
    Rows that share a doc_id are one document.  Rows without a doc_id come
    after all others and don't lose lines to each other.
    """
    cutter = LineageCutter(docs.sparkSession, "lines")
    key = F.translate(F.btrim("line", F.lit(BLANKS)), UPPER, LOWER)
    lines = cutter.cut(docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
                       .select("doc_id", key.alias("line")).where(F.char_length("line") >= min_chars)
                       .select("doc_id", F.unhex(F.md5("line")).alias("key")))
    cuts = lines.agg(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    edges = [None, *sorted(set(cuts)), None]
    runs = KeyRuns(cutter, fanout)
    for low, high in zip(edges, edges[1:]):
        batch = lines if low is None else lines.where((F.col("doc_id") > low) | F.col("doc_id").isNull())
        batch = batch if high is None else batch.where(F.col("doc_id") <= high)
        runs.add(batch.groupBy("key").agg(F.min("doc_id").alias("first_doc")))
    firsts = _union(runs.runs())
    later = F.col("first_doc").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") > F.col("first_doc")))
    gone = lines.join(firsts, "key").where(later).groupBy(F.col("doc_id").alias("of_doc")) \
        .agg(F.collect_set("key").alias("gone keys"))
    keep = docs.columns if keep is None else keep
    marked = pack(docs, keep, "doc_id", "text").join(gone, F.col("doc_id").eqNullSafe(F.col("of_doc")), "left")

    def start():
        from hashlib import md5

        def rebuild(text, gone):
            lines = (text or b"").split(b"\n")
            gone = set(map(bytes, gone or ()))
            kept = [x for x in lines if md5(x.strip().lower()).digest() not in gone] if gone else lines
            return b"\n".join(kept).decode("utf-8", "replace"), len(lines), len(lines) - len(kept)

        return lambda texts, gone: [*zip(*map(rebuild, texts, gone))] or [[]] * 3

    return unpack(map_texts(marked, start, {"kept": pa.string(), "n_lines": pa.int64(), "n_dropped": pa.int64()},
                            ["packed"], ["gone keys"]))

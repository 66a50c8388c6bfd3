"""Benchmark decontamination: find the windows of benchmark items inside documents.

An exact containment join with a prefix filter.  An item's windows are its
runs of ``window`` words.  A document can only contain a window if it holds
every shingle of it, so one necessary shingle is enough to find candidates:
the one that is rarest in the corpus.  Its position gives the only place where
the window can start; places that reach beyond the document fall away, and the
rest is compared word by word.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.texts import alnum_words, map_texts

SHINGLE = 3


def _shingles(words: list[bytes], size: int) -> Iterator[tuple]:
    return zip(*[words[i:] for i in range(size)])


def _item_blocks(items: DataFrame, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items, as (id, words), in blocks that fit in memory."""
    block, size = [], 0
    for item_id, text in items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")),
                                      F.col("text").cast("binary")).toLocalIterator():
        words = alnum_words(bytes(text)) if text is not None else []
        if words:
            block.append((item_id, words))
            size += len(words)
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def _windows(block: list, window: int) -> dict[tuple, list[str]]:
    """Each distinct window with the ids of the items that hold it."""
    found = defaultdict(set)
    for item_id, words in block:
        for w in _shingles(words, min(window, len(words))):
            found[w].add(item_id)
    return {w: sorted(ids) for w, ids in found.items()}


def _corpus_counts(docs: DataFrame, wanted: set[tuple]) -> dict[tuple, int]:
    """How often each wanted shingle occurs in the whole corpus."""
    spark = docs.sparkSession
    order = sorted(wanted)
    shared = spark.sparkContext.broadcast({s: i for i, s in enumerate(order)})
    sizes = sorted({len(s) for s in order})

    def count(batches):
        ids, seen = shared.value, Counter()
        for batch in batches:
            for text in batch.column("text").cast(pa.binary()).to_pylist():
                words = alnum_words(text)
                for size in sizes:
                    seen.update(filter(None.__ne__, map(ids.get, _shingles(words, size))))
        yield pa.RecordBatch.from_pydict({"shingle": pa.array(seen.keys(), pa.int64()),
                                          "n": pa.array(seen.values(), pa.int64())})

    counts = docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n"))
    return {order[i]: n for i, n in counts.collect()}


def _prefix_index(windows: dict, counts: dict) -> dict[tuple, list]:
    """Rarest shingle of each window -> (its offset, the window, its items)."""
    index = defaultdict(list)
    for words, ids in windows.items():
        options = list(_shingles(list(words), min(SHINGLE, len(words))))
        at = min(range(len(options)), key=lambda i: (counts.get(options[i], 0), options[i], i))
        if options[at] in counts:  # else no document holds the window
            index[options[at]].append((at, words, ids))
    return dict(index)


def _spans(hit: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(hit):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = 10,
                   block_words: int = 1_000_000, keep: list[str] | None = None) -> DataFrame:
    """Per document: ``row``, ``n_words``, ``starts`` and ``ends`` of hit word runs, ``items``.

    ``row`` holds the document's columns in ``keep`` (all by default).  Words
    are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased.  An item with fewer than ``window`` words is one window.
    Items are read in blocks of ``block_words`` words; each block is one more
    pass over the documents, so memory stays bounded for any benchmark.

    Null and empty texts have no words and no hits; an item without words is
    never found; an item without an id is reported as ``''``.  Rows that
    repeat are each judged by themselves, and an id that items share is
    reported once.  Without items or documents the counts are zero or the
    result is empty.
    """
    keep = docs.columns if keep is None else keep
    results = {"n_words": pa.int64(), "starts": pa.list_(pa.int64()), "ends": pa.list_(pa.int64()),
               "items": pa.list_(pa.string())}
    out, blocks = None, _item_blocks(items, block_words)
    block = next(blocks, [])
    while block is not None:
        following = next(blocks, None)
        carried = keep if following is None else [*dict.fromkeys([*keep, "text"])]
        kernel = _finder(docs, block, window)
        if out is None:
            out = map_texts(docs, kernel, results, carried)
        else:  # go on from what the earlier blocks found
            again = out.select(*[F.col(f"row.`{c}`") for c in carried if c != "text"], F.col("row.text"),
                               *[F.col(c).alias(f"before {c}") for c in ("starts", "ends", "items")])
            out = map_texts(again, kernel, results, carried, ["before starts", "before ends", "before items"])
        block = following
    return out


def _finder(docs: DataFrame, block: list, window: int):
    """Kernel that adds the places of one block's windows to those found before."""
    windows = _windows(block, window)
    shingles = {s for w in windows for s in _shingles(list(w), min(SHINGLE, len(w)))}
    index = _prefix_index(windows, _corpus_counts(docs, shingles) if shingles else {})
    shared = docs.sparkSession.sparkContext.broadcast(index)
    sizes = sorted({len(s) for s in index})

    def start():
        index = shared.value

        def find(text, starts, ends, items):
            words = alnum_words(text)
            hit, found = [*zip(starts, ends)], set(items)
            for size in sizes:
                for at, shingle in enumerate(_shingles(words, size)):
                    if shingle in index:
                        for offset, wanted, ids in index[shingle]:
                            first = at - offset
                            if first >= 0 and first + len(wanted) <= len(words) \
                                    and tuple(words[first:first + len(wanted)]) == wanted:
                                hit.append((first, first + len(wanted)))
                                found.update(ids)
            runs = _spans(hit)
            return len(words), [a for a, _ in runs], [b for _, b in runs], sorted(found)

        def kernel(texts, *before):
            before = before or ([[]] * len(texts),) * 3
            return [*zip(*map(find, texts, *before))] or [[]] * 4
        return kernel

    return start


def decontaminate(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that hold no window of any benchmark item, with their columns."""
    hits = benchmark_hits(docs, items, **options)
    return hits.where(F.size("items") == 0).select("row.*")

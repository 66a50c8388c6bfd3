"""Periodic runs of words: stretches in which a shorter sequence repeats at least twice.

Two places of a text are a maximal pair if the same words follow both, but the
words after that differ, and so do the words before.  A pair that lies no further
apart than its common words are long spans exactly one run, whose period is the
distance, so no run has to be extended or checked.  Maximal pairs are read off the
tree of longest-common-prefix intervals from the leaves up: the members of two
children meet at their parent's depth, and those next to each other pair up unless
their left words are of the same class.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.texts import map_texts

#: Texts are worked on together up to about this many bytes.
TOGETHER = 4_000_000


def _hashed(codes: np.ndarray) -> np.ndarray:
    x = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def with_repeats(codes: np.ndarray, owner: np.ndarray, window: int) -> np.ndarray:
    """Marks the places of all texts in which ``window`` words in a row occur twice."""
    words, keys = _hashed(codes), _hashed(owner + len(codes))[:max(0, len(codes) - window + 1)]
    for k in range(window):
        keys = keys * np.uint64(0xC2B2AE3D27D4EB4F) + words[k:len(keys) + k]
    ordered = np.sort(keys)
    again = np.isin(keys, ordered[1:][ordered[1:] == ordered[:-1]])
    return np.isin(owner, np.unique(owner[:len(keys)][again]))


def common_prefixes(codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All places in suffix order, text by text, and how many words each has in common with the next.

    Texts must be parted, and the last one closed, by codes that occur once.
    """
    rank, width = np.unique(owner << 32 | codes, return_inverse=True)[1], 1
    levels = [(width, rank.astype(np.int32))]
    while rank.max() + 1 < len(rank):  # ranks of the next 1, 2, 4, ... words
        after = np.append(rank[width:] + 1, np.zeros(min(width, len(rank)), np.int64))
        rank, width = np.unique(rank << 32 | after, return_inverse=True)[1], 2 * width
        levels.append((width, rank.astype(np.int32)))
    order = np.argsort(rank)
    a, b = order[:-1], order[1:]
    common = np.zeros(len(a), np.int64)
    for width, rank in reversed(levels):
        common += width * (rank[a + common] == rank[b + common])
    return order, np.append(common, 0)


def _meet(many: list[int], few: list[int], depth: int, least: int, left: list[int], found: dict) -> list[int]:
    """Join the sorted members of two children that share ``depth`` words; keep the maximal pairs that are runs."""
    if len(many) < len(few):
        many, few = few, many
    spots = [bisect(many, x) for x in few]
    for x, k in zip(few, spots):
        for y in many[max(0, k - 1):k + 1]:
            a, period = min(x, y), abs(x - y)
            if least - depth <= period <= depth and left[x] != left[y]:
                run = a, period + depth  # a multiple of the period gives the same stretch again
                found[run] = min(period, found.get(run, period))
    if 8 * len(few) > len(many):
        return sorted(many + few)
    for x, k in zip(reversed(few), reversed(spots)):
        many.insert(k, x)
    return many


def find_runs(codes: np.ndarray, owner: np.ndarray, least: int = 12) -> np.ndarray:
    """(start, length, period) of every run of ``least`` words or more, by start and period.

    Texts must be parted, preceded and followed by codes that occur once.
    """
    shared = (least + 1) // 2  # a run's maximal pair has at least so many words in common
    chosen = with_repeats(codes, owner, shared)
    chosen[-1] = True
    places = np.flatnonzero(chosen)
    order, common = common_prefixes(codes[places], owner[places])
    inner = common >= shared
    inner[1:] |= inner[:-1].copy()
    common[common < shared] = 0
    left, found, waiting = np.roll(codes, 1).tolist() if inner.any() else [], {}, []
    for place, depth in zip(places[order[inner]].tolist(), common[inner].tolist()):
        node = [place]
        while waiting and waiting[-1][1] > depth:
            sibling, below = waiting.pop()
            node = _meet(sibling, node, below, least, left, found)
        if depth:
            waiting.append((node, depth))
    rows = np.array([(a, length, period) for (a, length), period in found.items()], np.int64).reshape(-1, 3)
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _groups(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
    group, size = [], 0
    for text in texts:
        group.append((text or b"").split())
        size += len(text or b"")
        if size >= TOGETHER:
            yield group
            group, size = [], 0
    yield group


def _collapse(group: list[list[bytes]], least: int) -> Iterator[tuple]:
    """Number of words, starts, lengths and periods of the runs, and what is left, for each text of a group."""
    sizes = np.array([*map(len, group)], np.int64)
    codes = {w: i for i, w in enumerate(set().union(*group))}
    marks = np.concatenate([[0], np.cumsum(sizes + 1)])  # one before each text and one at the end
    places = np.full(marks[-1] + 1, -1, np.int64)
    places[marks] = len(codes) + np.arange(len(marks))
    places[places < 0] = np.fromiter(map(codes.__getitem__, chain(*group)), np.int64, sizes.sum())
    start, length, period = find_runs(places, np.repeat(np.arange(len(marks)), np.append(sizes + 1, 1)), least).T
    opened, closed = (np.bincount(x, minlength=len(places) + 1) for x in (start + period, start + length))
    kept = np.cumsum(opened - closed) == 0
    cuts = np.searchsorted(start, marks)
    for k, words in enumerate(group):
        own = slice(cuts[k], cuts[k + 1])
        left = words if cuts[k] == cuts[k + 1] else \
            [w for w, stays in zip(words, kept[marks[k] + 1:marks[k + 1]].tolist()) if stays]
        yield len(words), start[own] - marks[k] - 1, length[own], period[own], b" ".join(left).decode("utf-8", "replace")


def periodic_runs(docs: DataFrame, least: int = 12, keep: list[str] | None = None) -> DataFrame:
    """Per document: ``row``, ``n_words``, its runs as ``starts``, ``lengths`` and ``periods``, and the ``collapsed`` text.

    Words are runs of non-blank characters and are numbered from 0.  A run is a
    stretch of at least ``least`` words and two periods that no neighbouring
    word prolongs; its period is the smallest.  Runs come by start, then
    period.  The collapsed text has one blank between words and leaves out
    those that a run holds after its first period.  Null and blank texts have
    no words and collapse to an empty text; repeated rows are treated alike.
    A task's memory grows with its longest text, by some 200 bytes a word.
    """
    def kernel(texts):
        return [*zip(*(row for group in _groups(texts) for row in _collapse(group, least)))] or [[]] * 5

    longs = pa.list_(pa.int64())
    return map_texts(docs, lambda: kernel, {"n_words": pa.int64(), "starts": longs, "lengths": longs, "periods": longs,
                                            "collapsed": pa.string()}, docs.columns if keep is None else keep)

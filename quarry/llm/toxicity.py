"""Toxicity scores from averaged subword embeddings and a linear softmax.

A text is the bag of the character n-grams of its distinct words.  Each n-gram
has a vector, the text is their average, and a softmax over two classes reads
it.  Vectors and softmax are trained together, so a misspelt insult that was
never seen shares most vectors with the insult it comes from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.texts import alnum_words, labelled_sample, map_texts

BUCKETS = 1 << 20
#: Insults are a few hundredths of a text, so its average is scaled up before the softmax.
GAIN = 30.0


def subword_bags(texts: list[bytes | None], step: int = 64) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For ``step`` texts at a time: the first one's number, and the row and bucket of every n-gram.

    N-grams have 3 to 6 bytes of a word with a space at each end.
    """
    for first in range(0, len(texts), step):
        bags = [b" " + b" ".join(dict.fromkeys(alnum_words(t))) + b" " for t in texts[first:first + step]]
        codes = np.frombuffer(b"".join(bags) + bytes(6), np.uint8).astype(np.uint64)
        owner = np.repeat(np.arange(len(bags), dtype=np.int32), [*map(len, bags)])
        blanks = np.concatenate([[0], np.cumsum(codes == 32, dtype=np.int32)])
        at = np.arange(len(owner))
        gram = codes[at] << np.uint64(8) | codes[at + 1]
        rows, buckets = [], []
        for n in (3, 4, 5, 6):
            gram = gram << np.uint64(8) | codes[at + n - 1]
            inside = (blanks[at + n - 1] == blanks[at + 1]) & (codes[at + n - 1] > 0)
            rows.append(owner[inside])
            buckets.append((gram[inside] * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int32))
        yield first, np.concatenate(rows), np.concatenate(buckets)


def _trust(holders: np.ndarray, texts: np.ndarray, doubt: float) -> np.ndarray:
    """From 0 to 1: how far the classes differ in an n-gram's share of texts; one half at ``doubt`` standard errors."""
    common = holders.sum(axis=0) / texts.sum()
    error = np.sqrt(common * (1 - common) * (1 / texts).sum()) + 1e-9
    apart = ((holders[1] / texts[1] - holders[0] / texts[0]) / error / doubt) ** 4
    return apart / (1 + apart)


class SubwordClassifier:
    """Embeddings and softmax, trained together with Adam on batches of texts.

    Every n-gram that two training texts or more have gets a vector; the others
    say nothing about unseen texts and keep a zero vector.  An n-gram counts the
    less, the more its shares of the two classes may differ by chance, and
    vectors shrink a little at every step.
    """

    def __init__(self, size: int = 8, doubt: float = 5.0, seed: int = 3) -> None:
        self.size, self.doubt = size, doubt
        self.rng = np.random.default_rng(seed)
        self.scores = np.zeros(BUCKETS, np.float32)
        self.bias = 0.0

    def _bags(self, texts: list[bytes], truth: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """The different n-grams of each text and how often it has them, and how many texts of each class have an n-gram."""
        bags, holders = [], np.zeros((2, BUCKETS), np.int32)
        for first, rows, buckets in subword_bags(texts, 16):
            cells, n = np.unique(rows.astype(np.int64) << 20 | buckets, return_counts=True)
            held = (cells & BUCKETS - 1).astype(np.int32)
            for c in (0, 1):
                holders[c] += np.bincount(held[truth[first + (cells >> 20)] == c], minlength=BUCKETS)
            cuts = np.searchsorted(cells >> 20, np.arange(min(16, len(texts) - first) + 1))
            bags += [(held[a:b].copy(), np.minimum(n[a:b], 65535).astype(np.uint16)) for a, b in zip(cuts, cuts[1:])]
        return bags, holders

    def fit(self, texts: list[bytes], labels: list[int], epochs: int = 7, batch: int = 256, rate: float = 0.07,
            shrink: float = 1e-3):
        truth = np.array(labels)
        bags, holders = self._bags(texts, truth)
        chosen = np.flatnonzero(holders.sum(axis=0) > 1)
        trust = _trust(holders[:, chosen], np.bincount(truth, minlength=2)[:, None], self.doubt).astype(np.float32)
        column = np.full(BUCKETS, len(chosen), np.int32)  # the last column stays zero
        column[chosen] = np.arange(len(chosen))
        trust = np.append(trust, np.float32(0))
        gain = np.array([GAIN / max(1, n.sum(dtype=np.int64)) for _, n in bags], np.float32)
        for held, _ in bags:
            held[:] = column[held]
        weights = [np.zeros((len(chosen) + 1, self.size), np.float32),
                   self.rng.normal(0, 0.5, (self.size, 2)).astype(np.float32), np.zeros(2, np.float32)]
        mean, square = [0.0 * w for w in weights], [0.0 * w for w in weights]
        wanted, step = np.eye(2, dtype=np.float32)[truth], 0
        for _ in range(epochs):
            order = self.rng.permutation(len(texts))
            for own in np.split(order, range(batch, len(order), batch)):
                step += 1
                held, share = (np.concatenate([bags[i][k] for i in own]) for k in (0, 1))
                rows = np.repeat(np.arange(len(own), dtype=np.int32), [len(bags[i][0]) for i in own])
                share = share * trust[held] * gain[own][rows]
                average = np.stack([np.bincount(rows, share * v[held], len(own)) for v in weights[0].T], axis=1)
                odds = average @ weights[1] + weights[2]
                odds = np.exp(odds - odds.max(axis=1, keepdims=True))
                error = (odds / odds.sum(axis=1, keepdims=True) - wanted[own]) / len(own)
                # both columns of the error are one but for the sign, so one sum per n-gram gives its whole slope
                pull = np.bincount(held, share * error[rows, 1], len(chosen) + 1)
                pull[-1] = 0
                slopes = (np.outer(pull.astype(np.float32), weights[1][:, 1] - weights[1][:, 0]), average.T @ error, error.sum(axis=0))
                for w, m, v, slope in zip(weights, mean, square, slopes):
                    m += 0.1 * (slope - m)
                    v += 0.01 * (slope ** 2 - v)
                    w -= rate * ((m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6) + shrink * w)
        self.scores[chosen] = GAIN * trust[:-1] * (weights[0][:-1] @ (weights[1][:, 1] - weights[1][:, 0]))
        self.bias = float(weights[2][1] - weights[2][0])
        return self


def log_odds(texts: list[bytes | None], scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The average score of each text's n-grams, and how many it has."""
    total, n = np.zeros(len(texts)), np.zeros(len(texts), np.int64)
    for first, rows, buckets in subword_bags(texts):
        counts = np.bincount(rows, minlength=1)
        n[first:first + len(counts)] = counts
        total[first:first + len(counts)] = np.bincount(rows, scores[buckets], len(counts))
    return total / np.maximum(n, 1), n


def toxicity_scores(docs: DataFrame, texts: DataFrame, labels: DataFrame, threshold: float = 0.3,
                    per_class: int = 2500, keep: list[str] | None = None) -> DataFrame:
    """Per document: ``row``, ``score`` (0 to 1, higher for toxic) and ``predicted`` (1 from ``threshold`` on).

    The model learns from ``texts`` (doc_id, text) with a ``toxic`` of 0 or 1
    in ``labels`` by doc_id; it is fitted on the driver on about ``per_class``
    different texts of each.  Scores are corrected for the share of toxic rows
    among all labelled ones.  Null and empty texts get that share; with one
    label only, every text gets it.
    """
    rows, sizes = labelled_sample(texts, "toxic", per_class, labels)
    picked = {c: sum(label == c for _, label in rows) for c in (0, 1)}
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    if min(picked.values()):
        model = SubwordClassifier().fit([t for t, _ in rows], [int(c) for _, c in rows])
        grams = model.scores
        offset = model.bias + np.log(sizes[1] / picked[1]) - np.log(sizes[0] / picked[0])
        prior = np.log(share / (1 - share))
    else:
        grams = np.zeros(BUCKETS, np.float32)
        offset = prior = np.log(max(share, 1e-9) / max(1 - share, 1e-9))
    shared = docs.sparkSession.sparkContext.broadcast(grams)

    def start():
        def kernel(texts):
            odds, n = log_odds(texts, shared.value)
            scores = 1 / (1 + np.exp(-np.clip(np.where(n > 0, odds + offset, prior), -50, 50)))
            return scores, (scores >= threshold).astype(np.int32)
        return kernel

    return map_texts(docs, start, {"score": pa.float64(), "predicted": pa.int32()},
                     docs.columns if keep is None else keep)

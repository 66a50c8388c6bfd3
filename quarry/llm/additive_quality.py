"""Quality scores from a generalised additive model with pairwise interactions.

A text is reduced to a few measures, and each measure to a bin.  The model is one
table of log-odds per measure and one per chosen pair of measures.  Boosting goes
round the measures again and again and adds a small tree to one table at a time;
afterwards the pairs that explain most of what is left get tables in the same way.
A score adds up one cell of every table, so it can be read off as a chart.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.texts import labelled_sample, map_texts

MEASURES = ["log_words", "bytes_per_word", "symbols_per_word", "upper_share", "exclamations_per_word", "digits_per_word",
            "distinct_words", "words_like_last", "distinct_lines", "stops_per_word", "beyond_ascii"]
SYMBOLS = [*b"#*$%&|<>"]


def measure(texts: list[bytes | None]) -> np.ndarray:
    """One row of ``MEASURES`` per text; null and blank texts have zeros."""
    out = np.zeros((len(texts), len(MEASURES)))
    for row, text in zip(out, texts):
        words = (text or b"").split()
        if not words:
            continue
        n = len(words)
        codes = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        lines = [x for x in text.split(b"\n") if x.strip()]
        upper, lower = codes[65:91].sum(), codes[97:123].sum()
        row[:] = (np.log(n), (len(text) - codes[9:14].sum() - codes[32]) / n, codes[SYMBOLS].sum() / n,
                  upper / max(1, upper + lower), codes[33] / n, codes[48:58].sum() / n, len(set(words)) / n,
                  sum(a == b for a, b in zip(words, words[1:])) / n, len(set(lines)) / len(lines), codes[46] / n,
                  codes[128:].sum() / len(text))
    return out


def _best_cut(slope: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[float, int]:
    """The gain of the best cut of a row of bins, and the bin before it."""
    left, heavy = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    right, rest = slope.sum() - left, weight.sum() - heavy
    gain = left ** 2 / (heavy + ridge) + right ** 2 / (rest + ridge)
    gain[(heavy < ridge) | (rest < ridge)] = -np.inf
    best = int(np.argmax(gain)) if len(gain) else -1
    return (float(gain[best] - slope.sum() ** 2 / (weight.sum() + ridge)), best) if len(gain) else (-np.inf, -1)


class AdditiveModel:
    """Tables of log-odds over bins, fitted by cyclic boosting of shallow trees."""

    def __init__(self, bins: int = 32, rounds: int = 300, pairs: int = 10, rate: float = 0.1, ridge: float = 4.0) -> None:
        self.bins, self.rounds, self.pairs, self.rate, self.ridge = bins, rounds, pairs, rate, ridge

    def binned(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x) for c, x in zip(self.cuts, rows.T)], axis=1) if len(rows) \
            else np.zeros((0, len(self.cuts)), np.int64)

    def _tree(self, slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """Up to three leaves over the bins of one measure: one cut, then the better cut of a side."""
        gain, first = _best_cut(slope, weight, self.ridge)
        edges = [0, len(slope)]
        if gain > 0:
            edges = [0, first + 1, len(slope)]
            sides = [(*_best_cut(slope[a:b], weight[a:b], self.ridge), a) for a, b in zip(edges, edges[1:])]
            gain, cut, start = max(sides)
            if gain > 0:
                edges = sorted([*edges, start + cut + 1])
        step = np.zeros(len(slope))
        for a, b in zip(edges, edges[1:]):
            step[a:b] = slope[a:b].sum() / (weight[a:b].sum() + self.ridge)
        return step

    def _quarters(self, slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
        """The gain and the step of the best pair of crossing cuts through the table of a pair."""
        s, w = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (slope, weight))
        quarter = lambda t: np.stack([t[1:-1, 1:-1], t[1:-1, -1:] - t[1:-1, 1:-1], t[-1:, 1:-1] - t[1:-1, 1:-1],
                                      t[-1, -1] - t[1:-1, -1:] - t[-1:, 1:-1] + t[1:-1, 1:-1]])
        steps, weights = quarter(s), quarter(w)
        gains = (steps ** 2 / (weights + self.ridge)).sum(axis=0)
        if not gains.size:
            return 0.0, np.zeros_like(slope)
        i, j = np.unravel_index(np.argmax(gains), gains.shape)
        leaf = (steps / (weights + self.ridge))[:, i, j].reshape(2, 2)
        sides = [(np.arange(n) > cut).astype(int) for n, cut in zip(slope.shape, (i, j))]
        return float(gains[i, j]), leaf[np.ix_(*sides)]

    def fit(self, rows: np.ndarray, truth: np.ndarray) -> AdditiveModel:
        self.cuts = [np.unique(np.quantile(x, np.linspace(0, 1, self.bins + 1)[1:-1])) for x in rows.T]
        cells = self.binned(rows)
        sizes = [len(c) + 1 for c in self.cuts]
        self.tables = [np.zeros(n) for n in sizes]
        self.bias = float(np.log(truth.mean() / (1 - truth.mean())))
        odds = np.full(len(truth), self.bias)

        def totals(at, size):
            share = 1 / (1 + np.exp(-odds))
            return np.bincount(at, truth - share, size), np.bincount(at, share * (1 - share), size)

        for _ in range(self.rounds):
            for f, table in enumerate(self.tables):
                step = self.rate * self._tree(*totals(cells[:, f], sizes[f]))
                table += step
                odds += step[cells[:, f]]
        flat = {p: cells[:, p[0]] * sizes[p[1]] + cells[:, p[1]] for p in combinations(range(len(sizes)), 2)}
        quarters = lambda p: self._quarters(*(t.reshape(sizes[p[0]], -1) for t in totals(flat[p], sizes[p[0]] * sizes[p[1]])))
        chosen = sorted(flat, key=lambda p: (-quarters(p)[0], p))[:self.pairs]
        self.pair_tables = {p: np.zeros(sizes[p[0]] * sizes[p[1]]) for p in chosen}
        for _ in range(self.rounds // 4):
            for pair, table in self.pair_tables.items():
                step = self.rate * quarters(pair)[1].ravel()
                table += step
                odds += step[flat[pair]]
        return self

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        cells = self.binned(rows)
        out = np.full(len(rows), self.bias)
        for f, table in enumerate(self.tables):
            out += table[cells[:, f]]
        for (a, b), table in self.pair_tables.items():
            out += table[cells[:, a] * len(self.tables[b]) + cells[:, b]]
        return out


def quality_scores(docs: DataFrame, texts: DataFrame, labels: DataFrame, threshold: float = 0.7,
                   per_class: int = 2500, keep: list[str] | None = None) -> DataFrame:
    """Per document: ``row``, ``score`` (0 to 1, higher for good texts) and ``predicted`` (1 from ``threshold`` on).

    The model learns from ``texts`` (doc_id, text) with a ``quality`` of 0 or 1
    in ``labels`` by doc_id; it is fitted on the driver on about ``per_class``
    different texts of each.  Scores are corrected for the share of good rows
    among all labelled ones.  Null texts are scored like empty ones; repeated
    rows get equal scores.  With one label only, or none, every text gets the
    share of good rows.
    """
    rows, sizes = labelled_sample(texts, "quality", per_class, labels.where("quality in (0, 1)"))
    truth = np.array([int(label) for _, label in rows])
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    model, offset = None, 0.0
    if len(set(truth.tolist())) == 2:
        model = AdditiveModel().fit(measure([t for t, _ in rows]), truth)
        offset = float(np.log(sizes[1] / truth.sum()) - np.log(sizes[0] / (1 - truth).sum()))

    def start():
        def kernel(texts):
            scores = np.full(len(texts), share) if model is None \
                else 1 / (1 + np.exp(-np.clip(model.log_odds(measure(texts)) + offset, -50, 50)))
            return scores, (scores >= threshold).astype(np.int32)
        return kernel

    return map_texts(docs, start, {"score": pa.float64(), "predicted": pa.int32()},
                     docs.columns if keep is None else keep)

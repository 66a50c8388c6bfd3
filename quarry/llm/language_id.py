"""Language identification by the nearest of several centroids per language.

A text is the normalised TF-IDF vector of its hashed letter trigrams.  Each
language has a few centroids, found by clustering its training texts by cosine,
so that registers of one language need not share an average.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quarry.llm.texts import labelled_sample, map_texts

SIZE = 4096
#: Lower-cases A-Z and turns all other ASCII characters into a space: only letters count.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def trigram_counts(text: bytes) -> np.ndarray:
    """Counts of the byte trigrams of a text's words, in ``SIZE`` buckets."""
    codes = np.frombuffer(b" " + b" ".join(text.translate(LETTERS).split()) + b" ", np.uint8).astype(np.uint32)
    mixed = (codes[:-2] * 65536 + codes[1:-1] * 256 + codes[2:]) * np.uint32(2654435761)
    return np.bincount(mixed >> np.uint32(20), minlength=SIZE)


def has_letter(text: bytes | None) -> bool:
    if not text:
        return False
    return any(c.isalpha() for c in text.decode("utf-8", "replace")) if not text.translate(LETTERS).strip().isascii() \
        else bool(text.translate(LETTERS).strip())


def vectors(texts: list[bytes], idf: np.ndarray) -> np.ndarray:
    out = np.log1p(np.array([trigram_counts(t) for t in texts], np.float32).reshape(-1, SIZE)) * idf
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def cluster(rows: np.ndarray, k: int, seed: int = 1, rounds: int = 100) -> np.ndarray:
    """Spherical k-means: unit centroids of ``rows``, starting from rows far from each other."""
    rng = np.random.default_rng(seed)
    chosen = [int(rng.integers(len(rows)))]
    while len(chosen) < min(k, len(rows)):
        chosen.append(int(np.argmin((rows @ rows[chosen].T).max(axis=1))))
    centroids, near = rows[chosen], None
    for _ in range(rounds):
        now = (rows @ centroids.T).argmax(axis=1)
        if near is not None and (now == near).all():
            break
        near = now
        centroids = np.array([rows[near == i].sum(axis=0) if (near == i).any() else c for i, c in enumerate(centroids)])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-9)
    return centroids


def identify_languages(docs: DataFrame, labelled: DataFrame, per_language: int = 800, clusters: int = 3,
                       rejected_share: float = 0.001, keep: list[str] | None = None) -> DataFrame:
    """Per document: ``row``, ``lang_pred``, ``score`` (cosine to the nearest centroid) and ``rejected``.

    ``labelled`` has the columns text and lang; about ``per_language`` rows of
    each language fit the centroids on the driver.  ``rejected`` marks texts
    farther from every centroid than all but ``rejected_share`` of their
    language's training texts; ``lang_pred`` still names the nearest language.
    Null texts and texts without a letter are ``und`` with score 0 and
    rejected, and so is everything if no language could be learned.
    """
    rows, _ = labelled_sample(labelled, "lang", per_language)
    rows = [(t, lang) for t, lang in rows if has_letter(t)]
    names = sorted({lang for _, lang in rows})
    if rows:
        present = sum((trigram_counts(t) > 0).astype(int) for t, _ in rows)
        idf = (np.log((1 + len(rows)) / (1 + present)) + 1).astype(np.float32)
        points, truth = vectors([t for t, _ in rows], idf), np.array([lang for _, lang in rows])
        groups = [cluster(points[truth == lang], clusters) for lang in names]
        limits = np.array([np.quantile((points[truth == lang] @ g.T).max(axis=1), rejected_share)
                           for lang, g in zip(names, groups)])
        owner = np.repeat(np.arange(len(names)), [*map(len, groups)])
        shared = docs.sparkSession.sparkContext.broadcast((idf, np.concatenate(groups), owner, limits))

    def start():
        if not names:
            return lambda texts: [["und"] * len(texts), [0.0] * len(texts), [True] * len(texts)]
        idf, centroids, owner, limits = shared.value

        def kernel(texts):
            found, score, far = ["und"] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
            lettered = [i for i, t in enumerate(texts) if has_letter(t)]
            for at in range(0, len(lettered), 1000):
                rows = lettered[at:at + 1000]
                cosine = vectors([texts[i] for i in rows], idf) @ centroids.T
                near = cosine.argmax(axis=1)
                score[rows] = cosine.max(axis=1).clip(0, 1)
                far[rows] = score[rows] < limits[owner[near]]
                for i, lang in zip(rows, owner[near]):
                    found[i] = names[lang]
            return found, score, far
        return kernel

    return map_texts(docs, start, {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()},
                     docs.columns if keep is None else keep)

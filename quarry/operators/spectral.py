"""Per-clip spectral features with NumPy inside ``mapInPandas``.

The clips are dealt to tasks by their number, however few files they come
from, and shipped to Python in Arrow batches; each clip gets one short-time Fourier transform shared by all its
features.  The mel filter bank and the chroma map are built from their
formulas (HTK mel scale, equal-tempered pitch classes).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.tables import tasks_for

#: Clips that a task transforms at most, about; Python holds their samples and features at once.
CLIPS_PER_TASK = 200


def _hz_to_mel(f):
    return 2595.0 * np.log10(1.0 + np.asarray(f, dtype=float) / 700.0)


def _mel_to_hz(m):
    return 700.0 * (10.0 ** (np.asarray(m, dtype=float) / 2595.0) - 1.0)


@lru_cache(8)
def mel_filters(rate: int, n_fft: int, n_mels: int) -> np.ndarray:
    """Triangular filters (n_mels × n_fft//2+1) evenly spaced on the mel scale."""
    freqs = np.linspace(0, rate / 2, n_fft // 2 + 1)
    edges = _mel_to_hz(np.linspace(_hz_to_mel(0), _hz_to_mel(rate / 2), n_mels + 2))
    bank = np.zeros((n_mels, len(freqs)))
    for m in range(n_mels):
        lo, mid, hi = edges[m], edges[m + 1], edges[m + 2]
        up = (freqs - lo) / max(mid - lo, 1e-9)
        down = (hi - freqs) / max(hi - mid, 1e-9)
        bank[m] = np.maximum(0, np.minimum(up, down))
    return bank


def stft_power(x: np.ndarray, n_fft: int, hop: int) -> np.ndarray:
    """Power spectrogram (bins × frames), Hann window, zero-padded last frame."""
    if len(x) < n_fft:
        x = np.pad(x, (0, n_fft - len(x)))
    frames = 1 + (len(x) - n_fft + hop - 1) // hop
    x = np.pad(x, (0, (frames - 1) * hop + n_fft - len(x)))
    idx = np.arange(n_fft)[None, :] + hop * np.arange(frames)[:, None]
    spec = np.fft.rfft(x[idx] * np.hanning(n_fft)[None, :], axis=1)
    return (np.abs(spec) ** 2).T


def dct_ii(x: np.ndarray, n: int) -> np.ndarray:
    """Orthonormal DCT-II along axis 0, first ``n`` coefficients."""
    k = x.shape[0]
    basis = np.cos(np.pi / k * (np.arange(k)[None, :] + 0.5) * np.arange(n)[:, None])
    scale = np.full((n, 1), np.sqrt(2.0 / k))
    scale[0] = np.sqrt(1.0 / k)
    return (basis * scale) @ x


def spectral_contrast(power: np.ndarray, freqs: np.ndarray, lowest: float = 200.0, bands: int = 6, share: float = 0.02) -> np.ndarray:
    """Per octave band from ``lowest`` Hz on, and for all below: decibels between its loudest and quietest bins."""
    edges = [0.0, *(lowest * 2.0 ** np.arange(bands)), np.inf]
    out = np.zeros((bands + 1, power.shape[1]))
    for row, low, high in zip(out, edges, edges[1:]):
        band = np.sort(power[(freqs >= low) & (freqs < high)], axis=0)
        if len(band):
            n = max(1, round(share * len(band)))
            row[:] = 10 * np.log10(np.maximum(band[-n:].mean(axis=0), 1e-10) / np.maximum(band[:n].mean(axis=0), 1e-10))
    return out


def tonnetz(chroma: np.ndarray) -> np.ndarray:
    """Tonal centre of each frame on the circles of fifths, minor thirds and major thirds (sine and cosine each)."""
    turns = np.array([7 / 6, 7 / 6, 3 / 2, 3 / 2, 2 / 3, 2 / 3])[:, None] * np.pi * np.arange(12)
    circle = np.where(np.arange(6)[:, None] % 2 == 0, np.sin(turns), np.cos(turns)) * np.array([1, 1, 1, 1, 0.5, 0.5])[:, None]
    return circle @ (chroma / np.maximum(chroma.sum(axis=0, keepdims=True), 1e-10))


def clip_features(x: np.ndarray, rate: int, n_fft: int = 2048, hop: int = 512,
                  n_mels: int = 64, n_mfcc: int = 20) -> dict:
    power = stft_power(x.astype(float), n_fft, hop)
    freqs = np.linspace(0, rate / 2, power.shape[0])
    mel = mel_filters(rate, n_fft, n_mels) @ power
    log_mel = 10 * np.log10(np.maximum(mel, 1e-10))
    log_mel = np.maximum(log_mel, log_mel.max() - 80.0)
    mfcc = dct_ii(log_mel, n_mfcc)
    pitch = np.full(len(freqs), -1)
    audible = freqs > 27.5
    pitch[audible] = np.round(12 * np.log2(freqs[audible] / 440.0)).astype(int) % 12
    chroma = np.stack([power[pitch == (c + 3) % 12].sum(axis=0) for c in range(12)])
    chroma = chroma / np.maximum(chroma.max(axis=0, keepdims=True), 1e-10)
    centroid = (freqs[:, None] * power).sum(axis=0) / np.maximum(power.sum(axis=0), 1e-10)
    return {"mel_db": log_mel.astype(np.float32).tolist(), "mfcc": mfcc.astype(np.float32).tolist(),
            "chroma": chroma.astype(np.float32).tolist(), "centroid": centroid.astype(np.float32).tolist(),
            "contrast": spectral_contrast(power, freqs).astype(np.float32).tolist(),
            "tonnetz": tonnetz(chroma).astype(np.float32).tolist()}


SCHEMA = ("clip_id long, mel_db array<array<float>>, mfcc array<array<float>>, "
          "chroma array<array<float>>, centroid array<float>, contrast array<array<float>>, tonnetz array<array<float>>")


def spectral_features(clips: DataFrame, ids: tuple[str, ...] = ("clip_id",)) -> DataFrame:
    """Mel spectrogram (dB), MFCC, chroma (C..B), centroid, contrast and tonnetz per clip (bins × frames)."""
    ids = list(ids)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                samples = rec["samples"]
                x = np.asarray(samples if samples is not None else [], dtype=float)
                rows.append({**{k: rec[k] for k in ids}, **clip_features(x, int(rec["sample_rate"]))})
            yield pd.DataFrame(rows, columns=ids + ["mel_db", "mfcc", "chroma", "centroid", "contrast", "tonnetz"])

    id_schema = ", ".join(f"{k} {clips.schema[k].dataType.simpleString()}" for k in ids)
    schema = id_schema + SCHEMA[len("clip_id long"):]
    dealt = clips.select(*ids, "sample_rate", "samples").repartition(tasks_for(clips, CLIPS_PER_TASK), *ids)
    return dealt.mapInPandas(run, schema)


def pooled_vector(features: DataFrame) -> Column:
    """Mean over frames of each MFCC and chroma row: one fixed-length vector per clip."""
    def row_means(col: str) -> Column:
        return F.transform(col, lambda r: F.aggregate(r, F.lit(0.0), lambda a, v: a + v)
                           / F.greatest(F.size(r), F.lit(1)))
    return F.concat(row_means("mfcc"), row_means("chroma"))


def mask_features(matrix: Column, key: Column, seed: int, max_bins: int = 15,
                  max_frames: int = 35) -> Column:
    """Mask one band of up to ``max_bins`` rows and one span of up to ``max_frames`` columns.

    Masked cells take the matrix minimum (the silence level of a dB
    spectrogram); a mask is never larger than the matrix.
    Mask sizes and offsets come from a hash of ``key`` and ``seed``, so a
    clip gets the same masks on every run and partitioning.
    """
    h = F.abs(F.xxhash64(key, F.lit(seed)))
    rows = F.size(matrix)
    cols = F.size(F.get(matrix, 0))
    f = F.least(F.pmod(h, F.lit(max_bins + 1)).cast("int"), rows)
    f0 = F.pmod(F.floor(h / 101), F.greatest(rows - f + 1, F.lit(1))).cast("int")
    t = F.least(F.pmod(F.floor(h / 10007), F.lit(max_frames + 1)).cast("int"),
                cols)
    t0 = F.pmod(F.floor(h / 1000003), F.greatest(cols - t + 1, F.lit(1))).cast("int")
    masks = F.array(F.struct(f0.alias("f0"), (f0 + f).alias("f1"), t0.alias("t0"), (t0 + t).alias("t1")))
    # The lambda binds the bounds, so they are worked out once a matrix and not once a cell.
    return F.get(F.transform(masks, lambda m: F.transform(matrix, lambda row, i: F.transform(row, lambda v, j: F.when(
        ((i >= m["f0"]) & (i < m["f1"])) | ((j >= m["t0"]) & (j < m["t1"])), F.col("_fill")).otherwise(v)))), 0)


def largest_region_box(mask: np.ndarray) -> tuple[int, int, int, int] | None:
    """Bounding box (r0, r1, c0, c1), exclusive ends, of the largest 4-connected True region."""
    if not mask.any():
        return None
    cell = np.arange(mask.size).reshape(mask.shape)
    pairs = [(cell[:-1][both], cell[1:][both]) for both in [mask[:-1] & mask[1:]]]
    pairs += [(cell[:, :-1][both], cell[:, 1:][both]) for both in [mask[:, :-1] & mask[:, 1:]]]
    one, other = (np.concatenate(side) for side in zip(*pairs))
    region = cell.ravel().copy()  # becomes the first cell of each region
    while (region[one] != region[other]).any():
        lowest = np.minimum(region[one], region[other])
        np.minimum.at(region, region[one], lowest)
        np.minimum.at(region, region[other], lowest)
        region = region[region]
    while (region != region[region]).any():
        region = region[region]
    largest = np.bincount(region[mask.ravel()]).argmax()
    rows, cols = np.nonzero((region == largest).reshape(mask.shape) & mask)
    return int(rows.min()), int(rows.max()) + 1, int(cols.min()), int(cols.max()) + 1


def crop_dominant(features: DataFrame, col: str = "mel_db", pct: float = 76.0) -> DataFrame:
    """Threshold each matrix at its ``pct`` percentile and crop to the largest connected region."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for cid, matrix in zip(pdf["clip_id"], pdf[col]):
                m = np.array([np.asarray(r, dtype=float) for r in matrix]) if matrix is not None else None
                if m is None or m.size == 0:
                    out.append({"clip_id": cid, "cropped": None, "box": None})
                    continue
                box = largest_region_box(m >= np.percentile(m, pct))
                r0, r1, c0, c1 = box
                out.append({"clip_id": cid, "cropped": m[r0:r1, c0:c1].astype(np.float32).tolist(),
                            "box": [r0, r1, c0, c1]})
            yield pd.DataFrame(out, columns=["clip_id", "cropped", "box"])

    return features.select("clip_id", col).mapInPandas(
        run, "clip_id long, cropped array<array<float>>, box array<int>")

"""Beats of clips: onsets from rising spectra, and clips cut and put together again at them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def onsets(x: np.ndarray, rate: int, n_fft: int = 512, hop: int = 128, rise: float = 0.1) -> np.ndarray:
    """Sample positions at which notes begin.

    The strength of a frame is how much its spectrum, in decibels, rises over
    the frame before.  An onset is the strongest frame within 30 ms on either
    side and exceeds the mean of 100 ms on either side by ``rise`` of the
    clip's strongest one.
    """
    frames = np.lib.stride_tricks.sliding_window_view(np.pad(x, n_fft // 2 + hop), n_fft)[::hop]
    power = np.abs(np.fft.rfft(frames * np.hanning(n_fft), axis=1)) ** 2
    level = 10 * np.log10(np.maximum(power, max(power.max() * 1e-8, 1e-12)))
    strength = np.maximum(np.diff(level, axis=0), 0).mean(axis=1)
    if not strength.max() > 0:
        return np.zeros(0, int)
    strength /= strength.max()
    near, far = (max(1, round(seconds * rate / hop)) for seconds in (0.03, 0.1))
    around = lambda width, fill: np.lib.stride_tricks.sliding_window_view(
        np.pad(strength, width, constant_values=fill), 2 * width + 1)
    known = np.convolve(np.ones(len(strength)), np.ones(2 * far + 1))[far:-far]
    peaks = (strength == around(near, 0).max(axis=1)) & (strength >= around(far, 0).sum(axis=1) / known + rise)
    found = np.flatnonzero(peaks)
    return found[np.diff(found, prepend=-near - 1) > near] * hop


def beat_bounds(x: np.ndarray, rate: int, lookback: int = 2000) -> list[int]:
    """Where the beats begin and end.

    A beat begins at the lowest sample of the ``lookback`` samples before its
    onset, not before the last beat's beginning; of equal samples, at the
    latest.  The last beat is no longer than the mean of the others.
    """
    bounds = [0]
    for onset in onsets(x, rate):
        start = max(onset - lookback, bounds[-1] + 1)
        if start < onset:
            bounds.append(int(onset - 1 - np.argmin(x[start:onset][::-1])))
    if len(bounds) == 1:
        return [0, len(x)]
    return [*bounds, min(len(x), bounds[-1] + bounds[-1] // (len(bounds) - 1))]


def edit_beats(clips: DataFrame) -> DataFrame:
    """(clip_id, reversed, sample_rate, bounds, samples): every clip with its last beat shortened, forwards and with its beats in reverse order.

    A clip without onsets is one beat and stays as it is; a null or empty clip gives empty samples.
    """
    def run(batches):
        for batch in batches:
            ids, rates, sounds = (batch.column(i).to_pylist() for i in range(3))
            rows = []
            for clip_id, rate, samples in zip(ids, rates, sounds):
                x = np.nan_to_num(np.array(samples or [], float))
                bounds = beat_bounds(x, rate) if len(x) else [0, 0]
                beats = [x[a:b].astype(np.float32) for a, b in zip(bounds, bounds[1:])]
                rows += [(clip_id, False, rate, bounds, np.concatenate(beats)),
                         (clip_id, True, rate, bounds, np.concatenate(beats[::-1]))]
            types = [pa.int64(), pa.bool_(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.float32())]
            columns = list(zip(*rows)) or [[]] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)],
                                             names=["clip_id", "reversed", "sample_rate", "bounds", "samples"])

    return clips.select("clip_id", F.col("sample_rate").cast("int"), "samples").mapInArrow(
        run, "clip_id long, reversed boolean, sample_rate int, bounds array<int>, samples array<float>")

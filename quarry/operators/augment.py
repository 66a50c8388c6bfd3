"""New clips from old ones: pitch, tempo, noise, echo and loudness variants, and clips mixed with noises.

Which variant a clip gets, and how strong it is, comes from a hash of its id
and a seed, so it doesn't depend on the run or on how Spark deals out the clips.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRANSFORMATIONS = ["pitch", "stretch", "noise", "echo", "gain"]


def stretch(x: np.ndarray, speed: float, n_fft: int = 1024) -> np.ndarray:
    """Phase vocoder: ``speed`` times as fast at the same pitch."""
    hop, n = n_fft // 4, max(1, round(len(x) / speed))
    window = np.hanning(n_fft + 1)[:-1]
    padded = np.pad(x, (n_fft // 2, 2 * n_fft))
    frames = np.lib.stride_tricks.sliding_window_view(padded, n_fft)[::hop]
    spectra = np.fft.rfft(frames * window, axis=1)
    at = np.arange(0, len(spectra) - 1, speed)
    low, part = at.astype(int), (at % 1)[:, None]
    size = (1 - part) * np.abs(spectra[low]) + part * np.abs(spectra[low + 1])
    expected = 2 * np.pi * hop * np.arange(spectra.shape[1]) / n_fft
    turn = np.angle(spectra[low + 1]) - np.angle(spectra[low]) - expected
    turn = expected + turn - 2 * np.pi * np.round(turn / (2 * np.pi))
    phase = np.angle(spectra[0]) + np.concatenate([np.zeros((1, len(expected))), np.cumsum(turn, axis=0)[:-1]])
    pieces = np.fft.irfft(size * np.exp(1j * phase), n_fft, axis=1) * window
    out, weight = np.zeros(hop * len(pieces) + n_fft), np.zeros(hop * len(pieces) + n_fft)
    for i, piece in enumerate(pieces):
        out[i * hop:i * hop + n_fft] += piece
        weight[i * hop:i * hop + n_fft] += window ** 2
    out = (out / np.maximum(weight, 1e-3))[n_fft // 2:n_fft // 2 + n]
    return np.pad(out, (0, n - len(out)))


def shift_pitch(x: np.ndarray, steps: float) -> np.ndarray:
    """``steps`` semitones higher, at the same length."""
    factor = 2 ** (steps / 12)
    longer = stretch(x, 1 / factor)
    return np.interp(np.arange(len(x)) * factor, np.arange(len(longer)), longer, right=0.0)


def variant(x: np.ndarray, rate: int, rng: np.random.Generator) -> tuple[str, np.ndarray]:
    """A random transformation of a clip and its name with the strength."""
    kind = TRANSFORMATIONS[rng.integers(len(TRANSFORMATIONS))]
    if kind == "pitch":
        steps = int(rng.choice([-2, -1, 1, 2]))
        return f"pitch{steps:+d}", shift_pitch(x, steps)
    if kind == "stretch":
        speed = round(float(rng.uniform(0.8, 1.2)), 2)
        return f"stretch{speed:.2f}", stretch(x, speed)
    if kind == "noise":
        return "noise", x + rng.normal(0, 0.05 * max(float(x.std()), 1e-6), len(x))
    if kind == "echo":
        delay = round(0.3 * rate)
        late = np.concatenate([np.zeros(delay), 0.5 * x])
        return "echo", np.pad(x, (0, delay)) + late
    gain = round(float(rng.uniform(0.7, 1.3)), 2)
    return f"gain{gain:.2f}", gain * x


def _samples(values: list[np.ndarray | None]) -> pa.Array:
    return pa.array([None if v is None else v.astype(np.float32) for v in values], pa.list_(pa.float32()))


def augment_clips(clips: DataFrame, seed: int = 42) -> DataFrame:
    """(clip_id, transformation, sample_rate, samples): one seeded variant of every clip; silence and null clips stay empty."""
    def run(batches):
        for batch in batches:
            made = []
            for clip_id, rate, samples in zip(*(batch.column(i).to_pylist() for i in range(3))):
                x = np.nan_to_num(np.array(samples or [], float))
                rng = np.random.default_rng([seed, zlib.crc32(str(clip_id).encode())])
                made.append(variant(x, rate, rng) if len(x) else ("none", x))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([m[0] for m in made], pa.string()), batch.column(1),
                                              _samples([m[1] for m in made])], names=["clip_id", "transformation", "sample_rate", "samples"])

    return clips.select("clip_id", "sample_rate", "samples").mapInArrow(
        run, "clip_id long, transformation string, sample_rate int, samples array<float>")


def mix_noise(clips: DataFrame, noises: DataFrame, gains: tuple[float, ...] = (0.1, 0.3, 0.5), seed: int = 42) -> DataFrame:
    """Each clip with one noise of the bank added at every gain, tiled or cropped to the clip's length.

    ``noises`` (noise_id, samples) are numbered by id and a clip's hash picks
    the number, so clips and bank meet in one join.  Without noises there are no rows.
    """
    bank = noises.where(F.size("samples") > 0).groupBy(F.pmod(F.xxhash64("noise_id"), F.lit(64)).alias("slot")) \
        .agg(F.min_by(F.struct("noise_id", "samples"), "noise_id").alias("noise"))
    slots = bank.agg(F.sort_array(F.collect_list("slot"))).scalar()
    keyed = clips.select("clip_id", "sample_rate", "samples", slots.alias("slots")).where(F.size("slots") > 0)
    chosen = keyed.withColumn("slot", F.get("slots", F.pmod(F.xxhash64("clip_id", F.lit(seed)), F.size("slots")).cast("int")))
    at = lambda i: F.get("noise.samples", (i % F.size("noise.samples")).cast("int"))
    return chosen.join(F.broadcast(bank), "slot").select(  # 64 noises at most
        "clip_id", "noise.noise_id", "sample_rate", "samples", "noise", F.explode(F.array(*map(F.lit, gains))).alias("gain")) \
        .select("clip_id", "noise_id", "gain", "sample_rate",
                F.transform("samples", lambda x, i: (x + F.col("gain") * at(i)).cast("float")).alias("samples"))

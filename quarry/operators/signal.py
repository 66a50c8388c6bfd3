"""Array operators on decoded clips (mono float samples), mostly as native expressions."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType


def _zero() -> Column:
    return F.lit(0.0).cast(FloatType())


def fit_length(samples: Column, n: Column) -> Column:
    """First ``n`` samples, or the samples followed by zeros up to ``n``."""
    size = F.size(samples)
    return F.when(size >= n, F.slice(samples, 1, n)).otherwise(
        F.concat(samples, F.array_repeat(_zero(), n - size)))


def fit_clip_length(clips: DataFrame, seconds: float = 1.0) -> DataFrame:
    n = (F.col("sample_rate") * F.lit(seconds)).cast("int")
    return clips.select("clip_id", "sample_rate", fit_length(F.col("samples"), n).alias("samples"))


def clip_segments(clips: DataFrame) -> DataFrame:
    """Consecutive one-second segments; the last padded with zeros."""
    n = F.col("sample_rate")
    count = F.greatest(F.lit(1), F.ceil(F.size("samples") / n)).cast("int")
    seg = F.col("segment")
    piece = F.slice("samples", seg * n + 1, n)
    return (clips.select("clip_id", "samples", "sample_rate",
                         F.explode(F.sequence(F.lit(0), count - 1)).alias("segment"))
            .select("clip_id", seg.cast("int").alias("segment"),
                    fit_length(F.coalesce(piece, F.array().cast(ArrayType(FloatType()))), n)
                    .alias("samples")))


def repeat_clips(clips: DataFrame, factors=(2, 3)) -> DataFrame:
    f = F.col("factor")
    name = F.when(F.col("file_name").endswith(".wav"),
                  F.regexp_replace("file_name", r"\.wav$", F.concat(F.lit("_x"), f.cast("string"), F.lit(".wav"))))
    return (clips.select("clip_id", "file_name", "samples",
                         F.explode(F.array(*[F.lit(int(x)) for x in factors])).alias("factor"))
            .select("clip_id", "factor",
                    F.coalesce(name, F.concat("file_name", F.lit("_x"), f.cast("string"))).alias("variant_name"),
                    F.flatten(F.array_repeat("samples", f)).alias("samples")))


def clip_power_db(clips: DataFrame, floor_db: float = 80.0, amin: float = 1e-10) -> DataFrame:
    """10*log10(x²) relative to the loudest sample, raised to at least max - floor_db.

    The loudest sample maps to 0 dB, so the floor is -floor_db.  The per-clip
    reference level is paired with the samples through ``array_repeat`` and
    ``zip_with``: a lambda that referred to the reference column directly
    would recompute the whole-clip maximum for every element.
    """
    peak = F.array_max(F.transform("samples", lambda x: x * x))
    ref = 10.0 * F.log10(F.greatest(peak, F.lit(amin)))
    db = F.zip_with("samples", F.array_repeat(ref, F.size("samples")),
                    lambda x, r: F.greatest(10.0 * F.log10(F.greatest(x * x, F.lit(amin))) - r,
                                            F.lit(-floor_db)).cast(FloatType()))
    return clips.select("clip_id", db.alias("db"))


def resample(samples: Column, rate: Column, target: int) -> Column:
    """Linear-interpolation resampling of ``samples`` from ``rate`` to ``target`` Hz.

    The lambda reads the input column by index (O(1) per output sample).
    """
    n_in = F.size(samples)
    n_out = F.greatest(F.lit(1), F.round(n_in * F.lit(target) / rate).cast("int"))
    step = rate.cast("double") / F.lit(float(target))

    def at(j):
        pos = j * step
        i0 = F.least(F.floor(pos).cast("int"), n_in - 1)
        i1 = F.least(i0 + 1, n_in - 1)
        frac = pos - F.floor(pos)
        x0, x1 = F.get(samples, i0), F.get(samples, i1)
        return (x0 + (x1 - x0) * frac).cast(FloatType())

    return F.when(n_in > 0, F.transform(F.sequence(F.lit(0), n_out - 1), at))


def low_pass(clips: DataFrame, target_rate: int, taps: int = 63) -> DataFrame:
    """Clips without the tones that ``target_rate`` can't hold, which would else come back as low ones.

    Clips that need no filter, or are shorter than its ``taps``, stay as they are.
    """
    def run(batches):
        for batch in batches:
            out = []
            for rate, samples in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                if samples and rate > target_rate and len(samples) >= taps:
                    cutoff = 0.9 * target_rate / rate
                    kernel = np.sinc(cutoff * (np.arange(taps) - taps // 2)) * np.hamming(taps)
                    samples = np.convolve(np.nan_to_num(np.array(samples, float)), kernel / kernel.sum(), "same").astype(np.float32)
                out.append(samples)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.list_(pa.float32()))],
                                             names=["clip_id", "sample_rate", "samples"])

    return clips.select("clip_id", F.col("sample_rate").cast("int"), F.col("samples").cast("array<float>")).mapInArrow(
        run, "clip_id long, sample_rate int, samples array<float>")


def prepare_clips(clips: DataFrame, target_rate: int = 16000) -> DataFrame:
    """Clips resampled to ``target_rate`` (the stored clips are already mono)."""
    resampled = low_pass(clips, target_rate).select(
        "clip_id", F.when(F.col("sample_rate") == target_rate, F.col("samples"))
        .otherwise(resample(F.col("samples"), F.col("sample_rate"), target_rate)).alias("_out"))
    # The new rate is attached in a later projection: naming it in the same
    # SELECT would let the lambda above resolve 'sample_rate' to the new value.
    return resampled.select("clip_id", F.lit(target_rate).alias("sample_rate"),
                            F.col("_out").alias("samples"))


def frame_rms(samples: Column, frame: int = 2048, hop: int = 512) -> Column:
    """Root mean square of each frame (frames start every ``hop`` samples)."""
    n = F.size(samples)
    frames = F.greatest(F.lit(1), F.floor((n - 1) / hop).cast("int") + 1)
    return F.transform(F.sequence(F.lit(0), frames - 1), lambda f: F.sqrt(
        F.aggregate(F.slice(samples, f * hop + 1, frame), F.lit(0.0),
                    lambda acc, x: acc + x * x) / frame))


def frame_zero_crossings(samples: Column, frame: int = 2048, hop: int = 512) -> Column:
    """Share of sign changes between neighbouring samples in each frame."""
    n = F.size(samples)
    frames = F.greatest(F.lit(1), F.floor((n - 1) / hop).cast("int") + 1)

    def zcr(f):
        piece = F.slice(samples, f * hop + 1, frame)
        pairs = F.arrays_zip(F.slice(piece, 1, F.size(piece) - 1), F.slice(piece, 2, F.size(piece)))
        flips = F.aggregate(pairs, F.lit(0), lambda acc, p: acc + F.when(
            (p["0"] >= 0) != (p["1"] >= 0), 1).otherwise(0))
        return flips / F.greatest(F.size(piece) - 1, F.lit(1))

    return F.transform(F.sequence(F.lit(0), frames - 1), zcr)


def trim_silence(clips: DataFrame, top_db: float = 30.0, frame: int = 2048, hop: int = 512) -> DataFrame:
    """Cut leading and trailing frames quieter than ``top_db`` below the loudest frame."""
    staged = clips.select("clip_id", "sample_rate", "samples",
                          frame_rms(F.col("samples"), frame, hop).alias("_rms"))
    staged = staged.withColumn("_ref", F.array_max("_rms"))
    loud = F.transform("_rms", lambda r, i: F.when(
        (F.col("_ref") > 0) & (20 * F.log10(F.greatest(r, F.lit(1e-10)) / F.col("_ref")) > -top_db), i))
    staged = staged.withColumn("_idx", F.filter(loud, lambda i: i.isNotNull()))
    first = F.array_min("_idx")
    last = F.array_max("_idx")
    start = first * hop
    end = F.least(F.size("samples"), last * hop + frame)
    return staged.select("clip_id", "sample_rate",
                         F.when(F.size("_idx") > 0, F.slice("samples", start + 1, end - start))
                         .otherwise(F.array().cast(ArrayType(FloatType()))).alias("samples"),
                         F.coalesce(start, F.lit(0)).alias("start_sample"),
                         F.coalesce(end, F.lit(0)).alias("end_sample"))


def frame_pooling(clips: DataFrame, frame: int = 2048, hop: int = 512) -> DataFrame:
    """Mean, sum and max over time of frame RMS and zero-crossing rate per clip."""
    feats = clips.select("clip_id", frame_rms(F.col("samples"), frame, hop).alias("rms"),
                         frame_zero_crossings(F.col("samples"), frame, hop).alias("zcr"))
    rows = []
    for name in ("rms", "zcr"):
        c = F.col(name)
        total = F.aggregate(c, F.lit(0.0), lambda acc, x: acc + x)
        rows.append(F.struct(F.lit(name).alias("feature"), (total / F.size(c)).alias("mean"),
                             total.alias("sum"), F.array_max(c).alias("max"),
                             F.size(c).alias("frames")))
    return feats.select("clip_id", F.explode(F.array(*rows)).alias("p")).select("clip_id", "p.*")

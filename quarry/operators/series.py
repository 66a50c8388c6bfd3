"""Daily series operators: densify, lags, shifted rolling statistics, EWM,
quantile fences, autocorrelation and decomposition.

A series is identified by ``keys`` and ordered by ``date``.  After
:func:`dense_daily` there is exactly one row per key and calendar day, so a
shift of k rows is a shift of k days.  All per-series work runs in windows
partitioned by the series keys: a series holds one row per day, so its
partition is bounded by the calendar span, never by the raw row volume.
Rolling sums use running (prefix) sums and lags, which is O(n) per feature
instead of O(n * window).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

KEYS = ["department_id"]
DATE = "order_date"
VALUE = "gross_sales"

# Year-scale lags in days.
LAGS = ([360, 361, 362, 364, 365, 366, 367, 390]
        + [d for d in range(405, 691, 15) if d != 465]
        + [720, 750, 760, 790, 810, 840, 870, 900, 930, 960, 990])
# Rolling window sizes in days.
WINDOWS = list(range(1, 11)) + [12, 14, 21, 30, 35, 45, 60, 91, 98, 105, 112, 119, 126,
                                 150, 186, 200, 210, 250, 270, 300, 330, 365, 720]
SHIFTS = [365, 730, 1095]
EWM_ALPHAS = [0.95, 0.9, 0.85, 0.8, 0.75, 0.7, 0.65, 0.6]
EWM_LAGS = [360, 361, 362, 364, 365, 366, 367, 390] + [d for d in range(405, 691, 15) if d != 465] + [720]


def ordered(keys=KEYS, date=DATE) -> Window:
    return Window.partitionBy(*keys).orderBy(date)


def dense_daily(raw: DataFrame, keys=KEYS, date=DATE, value=VALUE) -> DataFrame:
    """One row per series and day from its first to its last date.

    Identical raw rows count once; ``value`` is the sum of the non-NULL values
    of the day (0 when there are none) and ``row_count`` the distinct rows.
    De-duplication and the daily sum share one shuffle on (keys, date).
    """
    daily = (raw.repartition(*keys, date).distinct()
             .groupBy(*keys, date)
             .agg(F.coalesce(F.sum(value), F.lit(0.0)).cast(DoubleType()).alias(value),
                  F.count(F.lit(1)).alias("row_count")))
    span = (daily.groupBy(*keys).agg(F.min(date).alias("_lo"), F.max(date).alias("_hi"))
            .select(*keys, F.explode(F.sequence("_lo", "_hi")).alias(date)))
    return (span.join(daily, [*keys, date], "left")
            .select(*keys, date, F.coalesce(F.col(value), F.lit(0.0)).alias(value),
                    F.coalesce(F.col("row_count"), F.lit(0)).cast(LongType()).alias("row_count")))


def with_position(series: DataFrame, keys=KEYS, date=DATE) -> DataFrame:
    """Add ``_pos``: 1-based position of the day within its series."""
    return series.withColumn("_pos", F.row_number().over(ordered(keys, date)))


def extend_calendar(series: DataFrame, end_date: str, keys=KEYS, date=DATE,
                    value=VALUE) -> DataFrame:
    """Append zero-valued future days after each series' last day up to ``end_date``."""
    last = series.groupBy(*keys).agg(F.max(date).alias("_last"))
    future = (last.where(F.col("_last") < F.lit(end_date).cast("date"))
              .select(*keys, F.explode(F.sequence(F.date_add("_last", 1),
                                                  F.lit(end_date).cast("date"))).alias(date))
              .select(*keys, date, F.lit(0.0).alias(value), F.lit(True).alias("is_future")))
    return (series.select(*keys, date, value, F.lit(False).alias("is_future"))
            .unionByName(future))


def long_form(wide: DataFrame, ids: list[str], columns: dict[str, tuple], names: list[str],
              value: str = "value") -> DataFrame:
    """Unpivot ``columns`` (column name -> label tuple) into rows with label columns ``names``."""
    entries = [F.struct(*[F.lit(v).alias(n) for n, v in zip(names, labels)],
                        F.col(c).alias(value)) for c, labels in columns.items()]
    return (wide.select(*ids, F.explode(F.array(*entries)).alias("_e"))
            .select(*ids, *[F.col(f"_e.{n}").alias(n) for n in names], F.col(f"_e.{value}").alias(value)))


def lag_features(series: DataFrame, lags=LAGS, keys=KEYS, date=DATE, value=VALUE, as_wide: bool = False) -> DataFrame:
    """Long form (keys, date, lag, value): the series ``lag`` days earlier."""
    w = ordered(keys, date)
    wide = series.select(*keys, date, *[F.lag(value, k).over(w).alias(f"_l{k}") for k in lags])
    if as_wide:
        return wide
    return long_form(wide, [*keys, date], {f"_l{k}": (int(k),) for k in lags}, ["lag"])


def shifted_rolling_means(series: DataFrame, shifts=SHIFTS, windows=WINDOWS, keys=KEYS,
                          date=DATE, value=VALUE, as_wide: bool = False) -> DataFrame:
    """Mean of the ``window`` days ending ``shift`` days back; NULL unless all exist."""
    w = ordered(keys, date)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = with_position(series, keys, date).withColumn("_cs", F.sum(value).over(run))
    cols = {}
    for s in shifts:
        for n in windows:
            total = F.lag("_cs", s).over(w) - F.coalesce(F.lag("_cs", s + n).over(w), F.lit(0.0))
            cols[f"_m{s}_{n}"] = F.when(F.col("_pos") > s + n - 1, total / n)
    wide = base.select(*keys, date, *[c.alias(k) for k, c in cols.items()])
    if as_wide:
        return wide
    return long_form(wide, [*keys, date],
                     {f"_m{s}_{n}": (int(s), int(n)) for s in shifts for n in windows},
                     ["shift", "window"])


def shifted_growth(series: DataFrame, shift: int = 365, windows=WINDOWS, keys=KEYS,
                   date=DATE, value=VALUE, as_wide: bool = False) -> DataFrame:
    """100 * (x[t-shift] / x[t-shift-w] - 1); NULL on a zero divisor or missing day."""
    w = ordered(keys, date)
    now = F.lag(value, shift).over(w)
    cols = {f"_g{n}": 100.0 * (F.try_divide(now, F.lag(value, shift + n).over(w)) - 1.0)
            for n in windows}
    wide = series.select(*keys, date, *[c.alias(k) for k, c in cols.items()])
    if as_wide:
        return wide
    return long_form(wide, [*keys, date], {f"_g{n}": (int(n),) for n in windows}, ["window"])


def _whole_units(value: str) -> Column:
    """Values truncated toward zero to integers."""
    return F.col(value).cast(LongType())


def shifted_change(series: DataFrame, shift: int = 365, windows=WINDOWS, keys=KEYS,
                   date=DATE, value=VALUE, as_wide: bool = False) -> DataFrame:
    """y[t-shift] - y[t-shift-w] for whole-unit values y."""
    w = ordered(keys, date)
    base = series.withColumn("_y", _whole_units(value))
    cols = {f"_c{n}": F.lag("_y", shift).over(w) - F.lag("_y", shift + n).over(w) for n in windows}
    wide = base.select(*keys, date, *[c.alias(k) for k, c in cols.items()])
    if as_wide:
        return wide
    return long_form(wide, [*keys, date], {f"_c{n}": (int(n),) for n in windows}, ["window"])


def shifted_std(series: DataFrame, shift: int = 365, windows=WINDOWS, keys=KEYS,
                date=DATE, value=VALUE, as_wide: bool = False) -> DataFrame:
    """Sample std of the ``w`` whole-unit values ending ``shift`` days back.

    Computed exactly from integer running sums of y and y².
    """
    w = ordered(keys, date)
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = (with_position(series, keys, date).withColumn("_y", _whole_units(value).cast("decimal(38,0)"))
            .withColumn("_s1", F.sum("_y").over(run))
            .withColumn("_s2", F.sum(F.col("_y") * F.col("_y")).over(run)))
    zero = F.lit(0).cast("decimal(38,0)")
    cols = {}
    for n in windows:
        s1 = F.lag("_s1", shift).over(w) - F.coalesce(F.lag("_s1", shift + n).over(w), zero)
        s2 = F.lag("_s2", shift).over(w) - F.coalesce(F.lag("_s2", shift + n).over(w), zero)
        var = (F.lit(n) * s2 - s1 * s1).cast(DoubleType()) / float(n * (n - 1)) if n > 1 else None
        cols[f"_s{n}"] = (F.when(F.col("_pos") > shift + n - 1, F.sqrt(F.greatest(var, F.lit(0.0))))
                          if var is not None else F.lit(None).cast(DoubleType()))
    wide = base.select(*keys, date, *[c.alias(k) for k, c in cols.items()])
    if as_wide:
        return wide
    return long_form(wide, [*keys, date], {f"_s{n}": (int(n),) for n in windows}, ["window"])


def ewm_features(series: DataFrame, alphas=EWM_ALPHAS, lags=EWM_LAGS, keys=KEYS,
                 date=DATE, value=VALUE, as_wide: bool = False) -> DataFrame:
    """Exponentially weighted mean of x[t-L-i], i >= 0, with weights (1-alpha)^i.

    All days since the series' first one count.  One pass per series computes
    the means of all alphas as an array per day; the lags shift that array.
    Missing values count as 0.
    """
    def means(days):
        days = days.sort_values(date)
        keep = 1.0 - np.array(alphas, float)
        total, weight, out = np.zeros(len(keep)), np.zeros(len(keep)), []
        for x in days[value].fillna(0.0):
            total, weight = x + keep * total, 1.0 + keep * weight
            out.append(total / weight)
        return days[[*keys, date]].assign(_ewm=out)

    w = ordered(keys, date)
    schema = series.select(*keys, date).schema.add("_ewm", ArrayType(DoubleType()))
    ewm = series.select(*keys, date, value).groupBy(*keys).applyInPandas(means, schema)
    if as_wide:
        lagged = ewm.select(*keys, date, *[F.lag("_ewm", L).over(w).alias(f"_a{L}") for L in lags])
        return lagged.select(*keys, date, *[F.get(f"_a{L}", F.lit(j)).alias(f"_e{j}_{L}")
                                            for j in range(len(alphas)) for L in lags])
    shifted = [F.struct(F.lit(int(L)).alias("lag"), F.lag("_ewm", L).over(w).alias("means")) for L in lags]
    each = [F.struct(F.lit(float(a)).alias("alpha"), F.get("_l.means", F.lit(j)).alias("value"))
            for j, a in enumerate(alphas)]
    return (ewm.select(*keys, date, F.array(*shifted).alias("_ls"))
            .select(*keys, date, F.explode("_ls").alias("_l"))
            .select(*keys, date, "_l.lag", F.explode(F.array(*each)).alias("_e"))
            .select(*keys, date, "_e.alpha", "lag", "_e.value"))


def by_series(keys=KEYS) -> Window:
    return Window.partitionBy(*keys)


def replace_tails(series: DataFrame, lo: float = 0.03, hi: float = 0.97, keys=KEYS,
                  value=VALUE) -> DataFrame:
    """Values strictly outside the [lo, hi] quantiles become the series mean."""
    w = by_series(keys)
    x = F.col(value)
    out = (x < F.percentile(value, lo).over(w)) | (x > F.percentile(value, hi).over(w))
    return (series.withColumn("replaced", out)
            .withColumn(value, F.when(F.col("replaced"), F.avg(value).over(w)).otherwise(x)))


def outlier_flags(series: DataFrame, k: float = 3.0, keys=KEYS, value=VALUE) -> DataFrame:
    """1 when outside [p25 - k*iqr, p75 + k*iqr]; weight = distance beyond the fence / iqr."""
    w = by_series(keys)
    x = F.col(value)
    p25, p75 = F.percentile(value, 0.25).over(w), F.percentile(value, 0.75).over(w)
    base = series.withColumn("_p25", p25).withColumn("_p75", p75)
    iqr = F.col("_p75") - F.col("_p25")
    lo, hi = F.col("_p25") - k * iqr, F.col("_p75") + k * iqr
    outside = (x < lo) | (x > hi)
    dist = F.when(x < lo, lo - x).otherwise(x - hi)
    return base.select(
        *series.columns,
        F.when(outside, 1).otherwise(0).alias("outlier_flag"),
        F.when(~outside, F.lit(0.0)).when(iqr != 0, dist / iqr).alias("outlier_weight"))


def replace_outliers(series: DataFrame, keys=KEYS, value=VALUE) -> DataFrame:
    """Fences p25 - 1.5*(p90 - p10) and p75 + 1.5*(p90 - p10); outliers -> inlier mean."""
    w = by_series(keys)
    x = F.col(value)
    pct = F.percentile(value, [0.1, 0.25, 0.75, 0.9]).over(w)
    base = series.withColumn("_q", pct)
    spread = F.col("_q")[3] - F.col("_q")[0]
    inlier = x.between(F.col("_q")[1] - 1.5 * spread, F.col("_q")[2] + 1.5 * spread)
    base = base.withColumn("_in", inlier)
    mean_in = F.avg(F.when(F.col("_in"), x)).over(w)
    return base.select(*[c for c in series.columns if c != value],
                       F.when(F.col("_in"), x).otherwise(mean_in).alias(value),
                       (~F.col("_in")).alias("replaced"))


def trim_band(series: DataFrame, lo: float = 0.1, hi: float = 0.9, keys=KEYS,
              value=VALUE) -> DataFrame:
    """Rows whose value lies within the series' [lo, hi] quantiles, bounds included."""
    w = by_series(keys)
    q = F.percentile(value, [lo, hi]).over(w)
    return (series.withColumn("_q", q)
            .where(F.col(value).between(F.col("_q")[0], F.col("_q")[1]))
            .drop("_q"))


def autocorrelation(series: DataFrame, nlags: int = 40, keys=KEYS, date=DATE,
                    value=VALUE) -> DataFrame:
    """Sample autocorrelation r_k, k = 0..min(nlags, n-1), denominator over the whole series."""
    w = ordered(keys, date)
    centred = series.withColumn("_d", F.col(value) - F.avg(value).over(by_series(keys)))
    lagged = centred.select(*keys, "_d", *[F.lag("_d", k).over(w).alias(f"_d{k}")
                                          for k in range(1, nlags + 1)])
    sums = lagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col("_d") * F.col("_d")).alias("_den"),
        *[F.sum(F.col("_d") * F.col(f"_d{k}")).alias(f"_p{k}") for k in range(1, nlags + 1)])
    entries = [F.struct(F.lit(0).alias("lag"), F.col("_den").alias("_num"))]
    entries += [F.struct(F.lit(k).alias("lag"), F.col(f"_p{k}").alias("_num"))
                for k in range(1, nlags + 1)]
    return (sums.select(*keys, "_n", "_den", F.explode(F.array(*entries)).alias("_e"))
            .where(F.col("_e.lag") <= F.col("_n") - 1)
            .select(*keys, F.col("_e.lag").alias("lag"),
                    F.when(F.col("_den") != 0, F.coalesce(F.col("_e._num"), F.lit(0.0))
                           / F.col("_den")).alias("acf")))


def partial_autocorrelation(acf: DataFrame, keys=KEYS) -> DataFrame:
    """Durbin-Levinson over each series' autocorrelations (a few dozen rows per series)."""
    import pandas as pd

    key_fields = [acf.schema[k] for k in keys]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in key_fields)
    schema += ", lag int, pacf double"

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("lag")
        r = pdf["acf"].to_numpy(dtype=float)
        n = len(r)
        out = [None] * n
        if n and not pd.isna(r[0]):
            out[0] = 1.0
            phi_prev: list[float] = []
            for k in range(1, n):
                if phi_prev:
                    num = r[k] - sum(phi_prev[j] * r[k - 1 - j] for j in range(k - 1))
                    den = 1.0 - sum(phi_prev[j] * r[j + 1] for j in range(k - 1))
                else:
                    num, den = r[1], 1.0
                phi_kk = num / den if den != 0 else float("nan")
                phi = [phi_prev[j] - phi_kk * phi_prev[k - 2 - j] for j in range(k - 1)] + [phi_kk]
                out[k] = phi_kk
                phi_prev = phi
        res = pdf[keys].copy()
        res["lag"] = pdf["lag"].astype("int32").to_numpy()
        res["pacf"] = out
        return res

    return acf.select(*keys, "lag", "acf").groupBy(*keys).applyInPandas(solve, schema)


def seasonal_decompose(series: DataFrame, period: int = 30, keys=KEYS, date=DATE,
                       value=VALUE) -> DataFrame:
    """Additive decomposition: centred moving average trend, de-meaned phase means."""
    w = ordered(keys, date)
    half = period // 2
    base = with_position(series, keys, date).withColumn("_n", F.count(F.lit(1)).over(by_series(keys)))
    if period % 2 == 0:
        core = F.sum(value).over(w.rowsBetween(-(half - 1), half - 1))
        ends = F.lag(value, half).over(w) + F.lead(value, half).over(w)
        trend = (core + 0.5 * ends) / period
    else:
        trend = F.sum(value).over(w.rowsBetween(-half, half)) / period
    inside = (F.col("_pos") > half) & (F.col("_pos") <= F.col("_n") - half)
    base = (base.withColumn("trend", F.when(inside, trend))
            .withColumn("_phase", F.pmod(F.col("_pos") - 1, F.lit(period))))
    phase_means = (base.groupBy(*keys, "_phase")
                   .agg(F.avg(F.col(value) - F.col("trend")).alias("_pm")))
    phase_means = phase_means.withColumn(
        "seasonal", F.col("_pm") - F.avg("_pm").over(by_series(keys)))
    return (base.join(phase_means.select(*keys, "_phase", "seasonal"), [*keys, "_phase"])
            .select(*keys, date, F.col(value).alias("observed"), "trend", "seasonal",
                    (F.col(value) - F.col("trend") - F.col("seasonal")).alias("residual")))

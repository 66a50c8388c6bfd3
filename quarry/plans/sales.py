"""Daily department sales jobs: the dense series, calendar and event tables,
history features, outlier handling, diagnostics and stand-in forecast errors.

The stand-in forecast used by the error jobs is the value 364 days earlier
(same weekday a year before), so the error pipeline runs without a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType

from quarry.functions.parsing import round_half_up
from quarry.operators import calendar as cal
from quarry.operators import series as ts
from quarry.operators.sarima import sarima_forecast
from quarry.sources.tables import read_table

K, D, V = "department_id", "order_date", "gross_sales"


def raw_sales(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "dept_daily")


def series(spark: SparkSession, base: str) -> DataFrame:
    return ts.dense_daily(raw_sales(spark, base))


def daily_department_series(spark: SparkSession, base: str) -> DataFrame:
    """Dense daily gross sales per department: the base of every series job."""
    return series(spark, base)


def series_tail_replacement(spark: SparkSession, base: str) -> DataFrame:
    return ts.replace_tails(series(spark, base).select(K, D, V)).select(K, D, V, "replaced")


def extend_calendar(spark: SparkSession, base: str, end_date: str = "2024-12-31") -> DataFrame:
    return ts.extend_calendar(series(spark, base).select(K, D, V), end_date)


def _span(spark: SparkSession, base: str) -> DataFrame:
    return cal.date_span(raw_sales(spark, base).select(D), D)


def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    return cal.calendar_features(_span(spark, base), D)


def holiday_calendar(spark: SparkSession, base: str) -> DataFrame:
    years = (raw_sales(spark, base).agg(F.year(F.min(D)).alias("lo"), F.year(F.max(D)).alias("hi"))
             .select(F.explode(F.sequence("lo", "hi")).alias("year")))
    return cal.holidays(years)


def event_flags(spark: SparkSession, base: str) -> DataFrame:
    return cal.event_flags(_span(spark, base), D)


def event_score(spark: SparkSession, base: str) -> DataFrame:
    return cal.event_score(cal.event_flags(_span(spark, base), D), date_col=D)


def learned_event_weights(spark: SparkSession, base: str) -> DataFrame:
    """Mean sales on each event flag relative to the department's weakest flag."""
    s = series(spark, base).select(K, D, V)
    flags = cal.event_flags(cal.date_span(s.select(D), D), D)
    joined = s.join(flags, D)
    entries = [F.struct(F.lit(f).alias("event"), F.col(f).alias("on")) for f in cal.FLAG_NAMES]
    long = joined.select(K, V, F.explode(F.array(*entries)).alias("_e"))
    means = (long.groupBy(K, F.col("_e.event").alias("event"))
             .agg(F.avg(F.when(F.col("_e.on"), F.col(V))).alias("mean_sales")))
    smallest = F.min("mean_sales").over(Window.partitionBy(K))
    return means.select(K, "event", "mean_sales",
                        F.when(F.col("mean_sales").isNotNull() & (smallest > 0),
                               F.bround(F.col("mean_sales") / smallest, 0)).cast(LongType())
                        .alias("weight"))


def sales_lag_features(spark: SparkSession, base: str) -> DataFrame:
    return ts.lag_features(series(spark, base).select(K, D, V))


def shifted_rolling_means(spark: SparkSession, base: str) -> DataFrame:
    return ts.shifted_rolling_means(series(spark, base).select(K, D, V))


def shifted_growth(spark: SparkSession, base: str) -> DataFrame:
    return ts.shifted_growth(series(spark, base).select(K, D, V))


def shifted_change(spark: SparkSession, base: str) -> DataFrame:
    return ts.shifted_change(series(spark, base).select(K, D, V))


def shifted_std(spark: SparkSession, base: str) -> DataFrame:
    return ts.shifted_std(series(spark, base).select(K, D, V))


def ewm_features(spark: SparkSession, base: str) -> DataFrame:
    return ts.ewm_features(series(spark, base).select(K, D, V))


def outlier_flags(spark: SparkSession, base: str, k: float = 3.0) -> DataFrame:
    return ts.outlier_flags(series(spark, base).select(K, D, V), k)


def outlier_replacement(spark: SparkSession, base: str) -> DataFrame:
    return ts.replace_outliers(series(spark, base).select(K, D, V))


def quantile_band_trim(spark: SparkSession, base: str, lo: float = 0.1, hi: float = 0.9) -> DataFrame:
    return ts.trim_band(series(spark, base).select(K, D, V), lo, hi)


def autocorrelation(spark: SparkSession, base: str, nlags: int = 40) -> DataFrame:
    return ts.autocorrelation(series(spark, base).select(K, D, V), nlags)


def partial_autocorrelation(spark: SparkSession, base: str, nlags: int = 40) -> DataFrame:
    return ts.partial_autocorrelation(autocorrelation(spark, base, nlags))


def seasonal_decomposition(spark: SparkSession, base: str, period: int = 30) -> DataFrame:
    return ts.seasonal_decompose(series(spark, base).select(K, D, V), period)


def series_time_split(spark: SparkSession, base: str, train_end: str = "2022-12-31",
                      validation_end: str = "2023-12-31") -> DataFrame:
    d = F.col(D)
    split = (F.when(d <= F.lit(train_end).cast("date"), "train")
             .when(d <= F.lit(validation_end).cast("date"), "validation").otherwise("test"))
    return series(spark, base).select(K, D, V, split.alias("split"))


def with_stand_in(s: DataFrame, keys=(K,), days: int = 364) -> DataFrame:
    """Add ``forecast`` = the value ``days`` days earlier (dense series)."""
    return s.withColumn("forecast", F.lag(V, days).over(ts.ordered(list(keys), D)))


def forecast_error_metrics(spark: SparkSession, base: str, start: str = "2023-01-01",
                           end: str = "2023-12-31") -> DataFrame:
    """MAE, MSE, RMSE and MAPE of the 364-days-earlier stand-in over ``start``..``end``."""
    s = with_stand_in(series(spark, base).select(K, D, V))
    ev = s.where(F.col(D).between(F.lit(start).cast("date"), F.lit(end).cast("date"))
                 & F.col("forecast").isNotNull() & F.col(V).isNotNull())
    err = F.col(V) - F.col("forecast")
    return (ev.groupBy(K).agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"),
                              F.avg(err * err).alias("mse"),
                              F.avg(F.when(F.col(V) != 0, F.abs(err) / F.abs(F.col(V)))).alias("mape"))
            .select(K, "n", "mae", "mse", F.sqrt("mse").alias("rmse"), "mape"))


def total_forecast_error(spark: SparkSession, base: str) -> DataFrame:
    """|Σforecast / Σactual − 1| per department and fully covered calendar year."""
    s = with_stand_in(series(spark, base).select(K, D, V))
    y = F.year(D)
    per_year = s.groupBy(K, y.cast(IntegerType()).alias("year")).agg(
        F.count(F.when(F.col("forecast").isNotNull() & F.col(V).isNotNull(), 1)).alias("_n"),
        F.sum(V).alias("actual_total"), F.sum("forecast").alias("forecast_total"))
    days = F.datediff(F.make_date(F.col("year") + 1, F.lit(1), F.lit(1)),
                      F.make_date(F.col("year"), F.lit(1), F.lit(1)))
    return (per_year.where(F.col("_n") == days)
            .select(K, "year", "actual_total", "forecast_total",
                    F.when(F.col("actual_total") != 0,
                           round_half_up(F.abs(F.col("forecast_total") / F.col("actual_total") - 1), 4))
                    .alias("error")))


def forecast_residuals(spark: SparkSession, base: str, days: int = 364) -> DataFrame:
    """Actual minus the stand-in per day; gaps filled with the department's mean residual."""
    raw = raw_sales(spark, base).distinct()
    actual = raw.groupBy(K, D).agg(F.sum(V).alias("a"))
    span = (actual.groupBy(K).agg(F.min(D).alias("_lo"), F.max(D).alias("_hi"))
            .where(F.date_add("_lo", days) <= F.col("_hi"))
            .select(K, F.explode(F.sequence(F.date_add("_lo", days), "_hi")).alias(D)))
    past = actual.select(K, F.date_add(D, days).alias(D), F.col("a").alias("f"))
    joined = (span.join(actual, [K, D], "left").join(past, [K, D], "left")
              .withColumn("_r", F.col("a") - F.col("f")))
    w = Window.partitionBy(K)
    filled = joined.select(K, D, F.coalesce("_r", F.avg("_r").over(w)).alias("residual"),
                           F.col("_r").isNull().alias("filled"),
                           F.row_number().over(ts.ordered([K], D)).alias("_pos"))
    return filled.where(F.col("_pos") > 1).drop("_pos")


def hybrid_forecast_report(spark: SparkSession, base: str, year: int = 2023) -> DataFrame:
    """Monthly base and corrected stand-in errors for ``year``, with their spread."""
    raw = raw_sales(spark, base).withColumn("_all", F.lit(0))
    line = F.concat_ws("/", K, "line_id").alias("line_id")  # equal rows of two departments are no repeats
    s = ts.dense_daily(raw.select("_all", D, line, V), keys=["_all"])
    w = ts.ordered(["_all"], D)
    x364, x728 = F.lag(V, 364).over(w), F.lag(V, 728).over(w)
    daily = s.select(D, F.col(V).alias("venda"), x364.alias("previsao"),
                     (x364 - x728).alias("previsao_residuos"))
    daily = daily.where(F.year(D) == year).withColumn(
        "previsao_total", F.col("previsao") + F.col("previsao_residuos"))
    monthly = daily.groupBy(F.trunc(D, "MM").alias("data_ref")).agg(
        *[F.sum(c).alias(c) for c in ["previsao", "venda", "previsao_residuos", "previsao_total"]])

    def err(c):
        return F.when(F.col("venda") != 0,
                      round_half_up(F.abs(F.col(c) / F.col("venda") - 1), 4))

    m = monthly.select("data_ref", *[round_half_up(c, 2).alias(c) for c in
                                     ["previsao", "venda", "previsao_residuos", "previsao_total"]],
                       err("previsao").alias("erro_base"), err("previsao_total").alias("erro_final"))
    # A year has twelve monthly rows, so the whole-table window is bounded.
    every = Window.partitionBy()
    return m.select("data_ref", "previsao", "venda", "erro_base", "previsao_residuos",
                    "previsao_total", "erro_final",
                    F.avg("erro_base").over(every).alias("media_erro_base"),
                    F.stddev_samp("erro_base").over(every).alias("desvio_erro_base"),
                    F.avg("erro_final").over(every).alias("media_erro_final"),
                    F.stddev_samp("erro_final").over(every).alias("desvio_erro_final"),
                    F.percentile("erro_final", 0.25).over(every).alias("p25"),
                    F.percentile("erro_final", 0.5).over(every).alias("p50"),
                    F.percentile("erro_final", 0.75).over(every).alias("p75"))


def stationarity_test(spark: SparkSession, base: str) -> DataFrame:
    """Augmented Dickey-Fuller test per department; stationary below the 5% critical value."""
    from quarry.operators.stationarity import adf_test

    return adf_test(series(spark, base).select(K, D, V), [K], D, V)


def residual_sarima_forecast(spark: SparkSession, base: str, train_end: str = "2022-12-31", steps: int = 365,
                             season: int = 30) -> DataFrame:
    """The stand-in forecast of the ``steps`` days after ``train_end``, corrected by a seasonal ARIMA forecast of its residuals.

    Only residuals up to ``train_end`` are used.  ``actual`` is null for days without sales data.
    """
    known = forecast_residuals(spark, base).where(F.col(D) <= F.lit(train_end).cast("date"))
    correction = sarima_forecast(known.select(K, D, "residual"), [K], D, "residual", steps, season)
    sales = series(spark, base).select(K, D, F.col(V).alias("actual"))
    past = sales.select(K, F.date_add(D, 364).alias(D), F.col("actual").alias("base_forecast"))
    return correction.join(past, [K, D], "left").join(sales, [K, D], "left").select(
        K, D, "actual", "base_forecast", F.col("residual").alias("residual_forecast"),
        (F.coalesce("base_forecast", F.lit(0.0)) + F.col("residual")).alias("forecast"))

"""Seasonal ARIMA (1,1,1)(1,1,1,s) per series, fitted by conditional least squares.

Spark deals the series out; each one is bounded by the calendar and is fitted
in one task.  The differences are undone from the last known values, so a
forecast goes on where the series ends.
"""

from __future__ import annotations

from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lagged(x: np.ndarray, lag: int) -> np.ndarray:
    return np.concatenate([np.zeros(min(lag, len(x))), x[:-lag]])


def _differences(x: np.ndarray, season: int) -> np.ndarray:
    return np.diff(x[season:] - x[:-season])


def _shocks(y: np.ndarray, parameters: np.ndarray, season: int) -> np.ndarray:
    """What the model can't foresee of each value, with nothing known before the first."""
    ar, ma, seasonal_ar, seasonal_ma = parameters
    left = y - ar * _lagged(y, 1)
    left = left - seasonal_ar * _lagged(left, season)
    for start in range(season, len(left), season):
        block = left[start:start + season]
        block -= seasonal_ma * left[start - season:start][:len(block)]
    return np.fromiter(accumulate(left.tolist(), lambda last, now: now - ma * last), float, len(left))


def fit_sarima(x: np.ndarray, season: int) -> np.ndarray:
    """AR, MA, seasonal AR and seasonal MA parameters, each between -1 and 1, that leave the least squared shocks."""
    y = _differences(np.asarray(x, float), season)
    if not np.abs(y).max(initial=0.0) > 1e-9 * max(1.0, np.abs(x).max(initial=0.0)):
        return np.zeros(4)  # the series follows its trend and season exactly
    y = y / y.std()
    shocks = lambda free: _shocks(y, np.tanh(free), season)
    free, damping = np.array([0.1, -0.1, 0.1, -0.1]), 1e-2
    now = shocks(free)
    for _ in range(200):
        slopes = np.stack([(shocks(free + 1e-5 * unit) - now) / 1e-5 for unit in np.eye(4)], axis=1)
        square, pull = slopes.T @ slopes, slopes.T @ now
        step = np.linalg.solve(square + damping * np.diag(np.diag(square) + 1e-9), -pull)
        after = shocks(np.clip(free + step, -3, 3))
        gain = now @ now - after @ after
        if gain > 0:
            free, now, damping = np.clip(free + step, -3, 3), after, damping / 5
            if gain < 1e-8 * (now @ now):
                break
        else:
            damping *= 5
            if damping > 1e8:
                break
    return np.tanh(free)


def forecast_sarima(x: np.ndarray, parameters: np.ndarray, season: int, steps: int) -> np.ndarray:
    """The next ``steps`` values of ``x``."""
    ar, ma, seasonal_ar, seasonal_ma = parameters
    y = _differences(np.asarray(x, float), season)
    e = np.concatenate([np.zeros(season + 1), _shocks(y, parameters, season), np.zeros(steps)])
    y, x, start = [0.0] * (season + 1) + y.tolist(), [*map(float, x)], len(e) - steps
    for t in range(start, start + steps):
        y.append(ar * y[t - 1] + seasonal_ar * y[t - season] - ar * seasonal_ar * y[t - season - 1]
                 + e[t] + ma * e[t - 1] + seasonal_ma * e[t - season] + ma * seasonal_ma * e[t - season - 1])
        x.append(y[t] + x[-1] + x[-season] - x[-season - 1])
    return np.array(x[len(x) - steps:])


def sarima_forecast(series: DataFrame, keys: list[str], date: str, value: str, steps: int, season: int = 30) -> DataFrame:
    """(keys, date, value) for the ``steps`` days after each dense daily series, in which both differences are undone from its last levels.

    Null values count as the series' mean.  A series shorter than four seasons
    keeps its mean level; an empty one gives no rows.
    """
    schema = series.select(*keys, date, F.col(value).cast("double").alias(value)).schema

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values(date)
        levels = frame[value].astype(float)
        levels = levels.fillna(levels.mean()).fillna(0.0).to_numpy()
        ahead = np.full(steps, levels.mean())
        if len(levels) >= 4 * season:
            ahead = forecast_sarima(levels, fit_sarima(levels, season), season, steps)
        days = pd.date_range(pd.Timestamp(frame[date].iloc[-1]) + pd.Timedelta(days=1), periods=steps).date
        return pd.DataFrame({**{k: frame[k].iloc[0] for k in keys}, date: days, value: ahead})

    return series.select(*schema.names).groupBy(*keys).applyInPandas(run, schema)

"""Augmented Dickey-Fuller test per series (constant, no trend), lag order by AIC.

Spark builds the dense series; each series (one row per day) goes to NumPy
through ``applyInPandas`` for the regressions.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# MacKinnon (2010) response-surface critical values, constant only:
# level -> (asymptotic, 1/n, 1/n^2) coefficients.
CRITICAL = {"1%": (-3.43035, -6.5393, -16.786), "5%": (-2.86154, -2.8903, -4.234),
            "10%": (-2.56677, -1.5384, -2.809)}

# MacKinnon (1994) approximation of the p-value, constant only: the normal distribution at a
# polynomial of the statistic, one below SPLIT and one above; past the ends it is 0 or 1.
P_BELOW = (2.1659, 1.4412, 0.038269)
P_ABOVE = (1.7339, 0.93202, -0.12745, -0.010368)
SPLIT, P_ZERO, P_ONE = -1.61, -18.83, 2.74


def p_value(stat: float) -> float:
    if stat < P_ZERO or stat > P_ONE:
        return float(stat > P_ONE)
    z = sum(c * stat ** i for i, c in enumerate(P_BELOW if stat <= SPLIT else P_ABOVE))
    return math.erfc(-z / math.sqrt(2)) / 2


def _ols(y: np.ndarray, x: np.ndarray):
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    n, k = x.shape
    sigma2 = float(resid @ resid) / max(n - k, 1)
    cov = sigma2 * np.linalg.pinv(x.T @ x)
    llf = -n / 2 * (np.log(2 * np.pi) + np.log(float(resid @ resid) / n) + 1)
    return beta, cov, llf


def adf(y: np.ndarray, max_lag: int | None = None) -> tuple[float, int, int]:
    """(statistic, lag order chosen by AIC, observations used)."""
    y = np.asarray(y, dtype=float)
    n = len(y)
    if max_lag is None:
        max_lag = int(np.ceil(12 * (n / 100) ** 0.25))
    max_lag = max(0, min(max_lag, n // 2 - 2))
    dy = np.diff(y)
    best = None
    for p in range(max_lag + 1):
        rows = len(dy) - max_lag
        target = dy[max_lag:]
        cols = [np.ones(rows), y[max_lag:-1]] + [dy[max_lag - i:len(dy) - i] for i in range(1, p + 1)]
        x = np.column_stack(cols)
        _, _, llf = _ols(target, x)
        aic = -2 * llf + 2 * x.shape[1]
        if best is None or aic < best[0]:
            best = (aic, p)
    p = best[1]
    target = dy[p:]
    rows = len(target)
    cols = [np.ones(rows), y[p:-1]] + [dy[p - i:len(dy) - i] for i in range(1, p + 1)]
    x = np.column_stack(cols)
    beta, cov, _ = _ols(target, x)
    return float(beta[1] / np.sqrt(cov[1, 1])), p, rows


def adf_test(series: DataFrame, keys: list[str], date: str, value: str) -> DataFrame:
    """Statistic, p-value and verdict per series: stationary below 0.05, unknown for short or constant series."""
    key_schema = ", ".join(f"{k} {series.schema[k].dataType.simpleString()}" for k in keys)
    schema = (key_schema + ", adf_stat double, used_lag int, n_obs int, crit_1pct double, "
              "crit_5pct double, crit_10pct double, p_value double, stationary boolean")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(date)
        y = pdf[value].to_numpy(dtype=float)
        out = {k: [pdf[k].iloc[0]] for k in keys}
        if len(y) < 10 or np.ptp(y) == 0:
            stat, lag, nobs = float("nan"), 0, len(y)
        else:
            stat, lag, nobs = adf(y)
        crit = {lvl: a + b / nobs + c / nobs ** 2 for lvl, (a, b, c) in CRITICAL.items()}
        p = None if np.isnan(stat) else p_value(stat)
        out.update(adf_stat=[stat], used_lag=[lag], n_obs=[nobs], crit_1pct=[crit["1%"]],
                   crit_5pct=[crit["5%"]], crit_10pct=[crit["10%"]], p_value=[p],
                   stationary=[None if p is None else p < 0.05])
        return pd.DataFrame(out)

    return series.select(*keys, date, value).groupBy(*keys).applyInPandas(run, schema)

"""Series features against a direct pandas computation on the sf0.01 sales."""

import math

import numpy as np
import pandas as pd
import pytest

from quarry.plans import sales


@pytest.fixture(scope="module")
def dense(spark, sf001):
    pdf = sales.daily_department_series(spark, sf001).toPandas()
    return pdf.sort_values(["department_id", "order_date"]).reset_index(drop=True)


def _close(a, b):
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    return b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def test_lags_long_form(spark, sf001, dense):
    out = sales.sales_lag_features(spark, sf001).toPandas()
    assert len(out) == len(dense) * 38
    x = dense["gross_sales"].to_numpy()
    got = out[out.lag == 365].sort_values("order_date")["value"].to_numpy()
    want = np.concatenate([[np.nan] * 365, x[:-365]])
    assert np.allclose(got, want, equal_nan=True)


def test_shifted_means_std_growth(spark, sf001, dense):
    x = dense["gross_sales"].to_numpy()
    y = np.trunc(x)
    means = sales.shifted_rolling_means(spark, sf001).toPandas()
    stds = sales.shifted_std(spark, sf001).toPandas()
    growth = sales.shifted_growth(spark, sf001).toPandas()
    rng = np.random.default_rng(0)
    for t in rng.integers(0, len(x), 40):
        for w in (1, 7, 30, 365):
            lo, hi = t - 365 - w + 1, t - 365
            m = x[lo:hi + 1].mean() if lo >= 0 else None
            got = means[(means.order_date == dense.order_date[t]) & (means["shift"] == 365)
                        & (means["window"] == w)]["value"].iloc[0]
            assert _close(None if pd.isna(got) else got, m)
            s = float(np.std(y[lo:hi + 1], ddof=1)) if lo >= 0 and w > 1 else None
            got = stds[(stds.order_date == dense.order_date[t]) & (stds["window"] == w)]["value"].iloc[0]
            assert _close(None if pd.isna(got) else got, s)
            g = None
            if t - 365 - w >= 0 and x[t - 365 - w] != 0:
                g = 100 * (x[t - 365] / x[t - 365 - w] - 1)
            got = growth[(growth.order_date == dense.order_date[t]) & (growth["window"] == w)]["value"].iloc[0]
            assert _close(None if pd.isna(got) else got, g)


def test_acf_matches_numpy(spark, sf001, dense):
    x = dense["gross_sales"].to_numpy()
    d = x - x.mean()
    acf = sales.autocorrelation(spark, sf001).toPandas().sort_values("lag")
    want = [float(np.sum(d[k:] * d[:len(d) - k]) / np.sum(d * d)) for k in range(41)]
    assert np.allclose(acf["acf"].to_numpy(), want)


def test_dickey_fuller_p_values():
    from quarry.operators.stationarity import p_value

    for stat, p in ((-3.43, 0.01), (-2.86, 0.05), (-2.57, 0.10), (-0.44, 0.90), (0.60, 0.9875)):  # published quantiles
        assert abs(p_value(stat) - p) < 0.004
    assert p_value(-50) == 0 and p_value(5) == 1

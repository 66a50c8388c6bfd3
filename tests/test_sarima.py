"""The seasonal ARIMA model on series that are made up here."""

import datetime as dt

import numpy as np

from quarry.operators.sarima import fit_sarima, forecast_sarima, sarima_forecast


def test_known_parameters_are_recovered():
    ar, ma, seasonal_ar, seasonal_ma, s = 0.5, 0.3, 0.4, -0.6, 7
    rng, n = np.random.default_rng(1), 6000
    e, y = rng.normal(size=n), np.zeros(n)
    for t in range(s + 1, n):
        y[t] = ar * y[t - 1] + seasonal_ar * y[t - s] - ar * seasonal_ar * y[t - s - 1] \
            + e[t] + ma * e[t - 1] + seasonal_ma * e[t - s] + ma * seasonal_ma * e[t - s - 1]
    x = np.cumsum(y)
    for t in range(s, n):
        x[t] += x[t - s]
    assert np.allclose(fit_sarima(x, s), [ar, ma, seasonal_ar, seasonal_ma], atol=0.06)


def test_forecasts_go_on_from_the_last_level(spark):
    days = np.arange(400)
    season = np.array([3.0, -1, 4, 1, -5, 9, -2])
    levels = 50 + 2 * days + season[days % 7]
    ahead = forecast_sarima(levels[:300], fit_sarima(levels[:300], 7), 7, 100)
    assert np.allclose(ahead, levels[300:])
    start = dt.date(2020, 1, 1)
    rows = [(k, start + dt.timedelta(int(d)), float(levels[d] * k)) for k in (1, 2) for d in range(300)] + [(3, start, 7.0), (3, start + dt.timedelta(1), None)]
    out = sarima_forecast(spark.createDataFrame(rows, "k int, day date, v double"), ["k"], "day", "v", 20, 7).collect()
    assert len(out) == 60
    for r in out:
        assert np.isclose(r["v"], 7.0 if r["k"] == 3 else r["k"] * levels[(r["day"] - start).days])

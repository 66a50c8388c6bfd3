"""Statistics of series, classes, stores and answers against plain numpy and Python, on small tables made up here."""

import datetime as dt
import math
from collections import Counter

import numpy as np
import pytest

from quarry.operators import basket as basket_ops
from quarry.operators import datasets
from quarry.operators import series as ts
from quarry.plans import basket

DAYS = 900


@pytest.fixture(scope="module")
def two(spark):
    """Two departments on very different levels, each with a few wild days; (table, values by department)."""
    rng = np.random.default_rng(11)
    values = {}
    for department, level in ((1, 100.0), (2, 9000.0)):
        x = level * (1 + 0.2 * np.sin(np.arange(DAYS) * 2 * np.pi / 30) + 0.05 * rng.normal(size=DAYS))
        x[[5, 300, 640]] = [level * 8, -level * 5, level * 30]
        values[department] = np.round(x, 2)
    rows = [(k, dt.date(2021, 1, 1) + dt.timedelta(i), float(v)) for k, x in values.items() for i, v in enumerate(x)]
    return spark.createDataFrame(rows, "department_id int, order_date date, gross_sales double").repartition(5), values


def per_department(table, *columns):
    rows = sorted(table.collect(), key=lambda r: (r["department_id"], r["order_date"]))
    return {k: [np.array([r[c] for r in rows if r["department_id"] == k], float) for c in columns] for k in (1, 2)}


def test_tails_and_bands(two):
    table, values = two
    made, band = per_department(ts.replace_tails(table), "gross_sales", "replaced"), per_department(ts.trim_band(table), "gross_sales")
    for k, x in values.items():
        out = (x < np.quantile(x, 0.03)) | (x > np.quantile(x, 0.97))
        assert np.allclose(made[k][0], np.where(out, x.mean(), x)) and (made[k][1] == out).all()
        assert np.allclose(band[k][0], x[(x >= np.quantile(x, 0.1)) & (x <= np.quantile(x, 0.9))])


def test_outliers(two):
    table, values = two
    flags = per_department(ts.outlier_flags(table), "outlier_flag", "outlier_weight")
    made = per_department(ts.replace_outliers(table), "gross_sales", "replaced")
    for k, x in values.items():
        p10, p25, p75, p90 = np.quantile(x, [0.1, 0.25, 0.75, 0.9])
        beyond = np.maximum(np.maximum(p25 - 3 * (p75 - p25) - x, x - p75 - 3 * (p75 - p25)), 0)
        assert (flags[k][0] == (beyond > 0)).all() and beyond.astype(bool).sum() == 3
        assert np.allclose(flags[k][1], beyond / (p75 - p25))
        kept = (x >= p25 - 1.5 * (p90 - p10)) & (x <= p75 + 1.5 * (p90 - p10))
        assert np.allclose(made[k][0], np.where(kept, x, x[kept].mean())) and (made[k][1] == ~kept).all()


def test_changes_and_decomposition(two):
    table, values = two
    change = per_department(ts.shifted_change(table, windows=[1, 30], as_wide=True), "_c1", "_c30")
    parts = per_department(ts.seasonal_decompose(table), "trend", "seasonal", "residual")
    for k, x in values.items():
        whole = np.trunc(x)
        for got, w in zip(change[k], (1, 30)):
            want = np.full(DAYS, np.nan)
            want[365 + w:] = whole[w:DAYS - 365] - whole[:DAYS - 365 - w]
            assert np.allclose(got, want, equal_nan=True)
        trend = np.full(DAYS, np.nan)
        weights = np.r_[0.5, np.ones(29), 0.5] / 30
        trend[15:DAYS - 15] = np.convolve(x, weights, "valid")
        phase = np.array([np.nanmean((x - trend)[i::30]) for i in range(30)])
        seasonal = np.resize(phase - phase.mean(), DAYS)
        for got, want in zip(parts[k], (trend, seasonal, x - trend - seasonal)):
            assert np.allclose(got, want, equal_nan=True)


def test_class_sizes(spark):
    sizes = {"C": 40, "D": 12, "E": 9, "F": 3, "G": 3}
    chords = [c for c, n in sizes.items() for _ in range(n)] + [None] * 4
    clips = spark.createDataFrame(list(enumerate(chords)), "clip_id long, chord string")
    n = np.array(list(sizes.values()))
    p25, median, p75 = np.quantile(n, [0.25, 0.5, 0.75])
    profile = datasets.class_profile(clips).first()
    assert tuple(profile) == pytest.approx((5, n.mean(), p25, median, p75, n.std(ddof=1), 3, 40, 3))
    plan = {r["chord"]: r["new_variants"] for r in datasets.augmentation_plan(clips).collect()}
    assert plan == {c: min(k, math.floor(median - k)) if k < p25 else 0 for c, k in sizes.items()}
    copies = Counter(r["chord"] for r in datasets.oversample(clips).collect())
    assert copies == {c: k * (40 // k) for c, k in sizes.items()}
    s = round(n.std(ddof=1))
    removed = {r["chord"]: r["removed"] for r in datasets.soft_downsample_plan(clips).collect()}
    assert removed == {c: min(k, s + round(s * (1 - p75 / k) * 1.2)) if k > p75 else 0 for c, k in sizes.items()}


def test_store_groups(spark, tmp_path):
    base = str(tmp_path)
    stores = [(1, " Bar", "Recife"), (2, "restaurante", "Natal "), (3, "bar", "Belém"), (4, "mercado", None)]
    revenue = {1: [10, 12, 14, 9], 2: [20, 25, 30], 3: [11, 13], 4: [500]}
    lines = [(100 * store + i, "05/03/2024", store, 1, f"{v},00") for store, vs in revenue.items() for i, v in enumerate(vs)]
    spark.createDataFrame(lines, "order_id long, order_date string, user_id long, product_id long, revenue string") \
        .write.parquet(f"{base}/order_facts.parquet")
    spark.createDataFrame([(*s, 1.0) for s in stores], "user_id long, category string, city string, monthly_revenue_target double") \
        .write.parquet(f"{base}/stores.parquet")
    row = basket.revenue_t_test(spark, base).first()
    a, b = np.array(revenue[1] + revenue[3], float), np.array(revenue[2], float)
    pooled = (a.var(ddof=1) * 5 + b.var(ddof=1) * 2) / 7
    assert (row["n_a"], row["n_b"], row["df"]) == (6, 3, 7) and row["significant"]
    assert row["t"] == pytest.approx((a.mean() - b.mean()) / math.sqrt(pooled * (1 / 6 + 1 / 3)))
    extreme = basket.extreme_store_groups(spark, base).first()
    assert tuple(extreme) == ("Natal", 25.0, "Recife", 11.25, 13.75, pytest.approx(25 / 11.25))


def test_student_t_table():
    from quarry.functions.statmath import student_t_two_sided_p

    for t, df, p in ((2.228, 10, 0.05), (12.706, 1, 0.05), (2.576, 10**6, 0.01), (0.0, 5, 1.0)):
        assert student_t_two_sided_p(t, df) == pytest.approx(p, abs=1e-4)


def test_product_revenue_is_clipped_and_scaled(spark):
    totals = [5.0, 10.0, 20.0, 40.0, 1000.0]
    products = spark.createDataFrame(list(enumerate(totals)), "product_id long, total_revenue double")
    made = {r["product_id"]: r for r in basket_ops.robust_scale(products, "total_revenue").collect()}
    clipped = np.clip(totals, *np.quantile(totals, [0.1, 0.9]))
    for p, want in enumerate((clipped - clipped.min()) / (np.ptp(clipped) + 1e-9)):
        assert made[p]["clipped"] == pytest.approx(clipped[p]) and made[p]["scaled"] == pytest.approx(want)

"""Exponential growth fits per group, on aggregated cumulative counts.

Spark reduces the lines to one row per (group, date) first; only those small
per-group series reach the Python solver (``applyInPandas``).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fit_exponential(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Least-squares a, b of y ≈ a·exp(b·x) (Levenberg-Marquardt from a log-linear start)."""
    pos = y > 0
    if pos.sum() >= 2 and np.ptp(x[pos]) > 0:
        b, ln_a = np.polyfit(x[pos], np.log(y[pos]), 1)
        a = float(np.exp(ln_a))
    else:
        a, b = float(np.mean(y)), 0.0
    lam = 1e-3

    def sse(a_, b_):
        with np.errstate(over="ignore", invalid="ignore"):
            r = y - a_ * np.exp(b_ * x)
        return float(np.sum(r * r)) if np.all(np.isfinite(r)) else float("inf")

    cur = sse(a, b)
    while True:  # ends: each step lowers the error by a least share, or raises lam to its limit
        e = np.exp(b * x)
        r = y - a * e
        jac = np.column_stack([e, a * x * e])
        g = jac.T @ r
        h = jac.T @ jac
        step = np.linalg.solve(h + lam * np.diag(np.diag(h) + 1e-12), g)
        na, nb = a + step[0], b + step[1]
        new = sse(na, nb)
        if new < cur:
            a, b, lam = float(na), float(nb), lam / 10
            if abs(cur - new) <= 1e-15 * max(cur, 1.0):
                cur = new
                break
            cur = new
        else:
            lam *= 10
            if lam > 1e12:
                break
    return a, b


def growth_fit(events: DataFrame, group: str, date: str, item: str, min_dates: int = 3) -> DataFrame:
    """Per group: fit of the cumulative number of distinct ``item`` over days since the first date."""
    first_seen = events.groupBy(group, item).agg(F.min(date).alias(date))
    # every date with an event counts, also those on which no new item starts
    per_day = (events.select(group, date, F.lit(0).alias("_new")).distinct()
               .unionByName(first_seen.select(group, date, F.lit(1).alias("_new")))
               .groupBy(group, date).agg(F.sum("_new").alias("_new")))
    w = Window.partitionBy(group).orderBy(date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = per_day.select(group, date, F.sum("_new").over(w).alias("y"),
                            F.datediff(F.col(date), F.min(date).over(Window.partitionBy(group))).alias("x"))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("x")
        if len(pdf) < min_dates:
            return pd.DataFrame(columns=[group, "a", "b", "last_date", "last_actual", "last_fitted", "gap"])
        x = pdf["x"].to_numpy(dtype=float)
        y = pdf["y"].to_numpy(dtype=float)
        a, b = fit_exponential(x, y)
        fitted = a * float(np.exp(b * x[-1]))
        return pd.DataFrame({group: [pdf[group].iloc[0]], "a": [a], "b": [b],
                             "last_date": [pdf[date].iloc[-1]], "last_actual": [int(y[-1])],
                             "last_fitted": [fitted], "gap": [float(y[-1]) - fitted]})

    schema = (f"{group} string, a double, b double, last_date date, last_actual long, "
              "last_fitted double, gap double")
    return series.groupBy(group).applyInPandas(solve, schema)


def cumulative_lead(lines: DataFrame, category: str, date: str, order: str, threshold: int = 1000) -> DataFrame:
    """Dates on which a category's running number of orders leads another's by more than ``threshold``.

    An order counts once per category, on its earliest date there.  Orders are
    reduced to one row per category and date before any window or pair.
    """
    daily = lines.groupBy(F.col(category).alias("category"), order).agg(F.min(date).alias("order_date")) \
        .groupBy("category", "order_date").agg(F.count("*").alias("new"))
    categories = daily.agg(F.collect_set("category")).scalar()
    grid = daily.select("order_date").distinct().select("order_date", F.explode(categories).alias("category"))
    running = F.sum(F.coalesce("new", F.lit(0))).over(Window.partitionBy("category").orderBy("order_date"))
    totals = grid.join(daily, ["order_date", "category"], "left").select("order_date", "category", running.alias("orders")) \
        .groupBy("order_date").agg(F.collect_list(F.struct("category", "orders")).alias("all"))
    return totals.select("order_date", "all", F.explode("all").alias("a")).select("order_date", "a", F.explode("all").alias("b")) \
        .select("order_date", F.col("a.category").alias("category_a"), F.col("b.category").alias("category_b"),
                F.col("a.orders").alias("orders_a"), F.col("b.orders").alias("orders_b"), (F.col("a.orders") - F.col("b.orders")).alias("lead")) \
        .where((F.col("lead") > threshold) & (F.col("category_a") != F.col("category_b")))

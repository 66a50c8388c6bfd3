"""Hand-worked cases with small rows built here (including odd rows)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quarry.functions.parsing import parse_brl, parse_dmy
from quarry.operators import auctions, basket, datasets, series


def test_pair_metrics_example(spark):
    lines = spark.createDataFrame(
        [(1, "A"), (1, "B"), (2, "A"), (2, "B"), (2, "C"), (3, "A"), (3, "A")],
        "order_id long, product_id string")
    rows = {(r.item_id_a, r.item_id_b): r for r in basket.pair_metrics(lines).collect()}
    assert len(rows) == 6 and ("A", "A") not in rows
    ab = rows[("A", "B")]
    assert ab.total_orders_company == 9 and ab.order_count == 2
    assert (ab.support, ab.confidence, ab.denominator_lift, ab.lift) == (0.2222, 0.5, 0.3333, 1.5002)


def test_pair_metrics_null_item_counts_but_is_not_output(spark):
    lines = spark.createDataFrame([(1, "x"), (1, None), (2, None)], "order_id long, product_id string")
    rows = basket.pair_metrics(lines).collect()
    assert rows == []  # pairs with NULL are hidden; T still counts them
    n = basket.pair_counts(lines).collect()
    assert sum(r.n for r in n) == 3


def test_target_tracking_example(spark):
    lines = spark.createDataFrame(
        [(dt.date(2023, 12, 5), 7, Decimal("100.00")), (dt.date(2024, 2, 1), 7, Decimal("300.00"))],
        "order_date date, user_id long, revenue decimal(18,2)")
    stores = spark.createDataFrame([(7, 150.0)], "user_id long, monthly_revenue_target double")
    feb = [r for r in basket.target_tracking(lines, stores).collect() if r.date_ref.month == 2][0]
    assert (feb.ytd_revenue, feb.avg_ytd_revenue, feb.ytd_target, feb.yearly_revenue_target) == \
        (400.0, 200.0, 300.0, 1800.0)


def test_ewm_example(spark):
    s = spark.createDataFrame([(1, dt.date(2024, 1, d), float(d)) for d in (1, 2, 3)],
                              "department_id int, order_date date, gross_sales double")
    out = series.ewm_features(s, alphas=[0.5], lags=[0]).orderBy("order_date").collect()
    assert [round(r.value, 4) for r in out] == [1.0, 1.6667, 2.4286]


def test_money_and_dates(spark):
    df = spark.createDataFrame([("R$ 12.345,67", "5/7/2023"), ("€ 1.200", "31/02/2024"),
                                ("n/a", None), (" -1.234,5 ", "2023-07-05")], "m string, d string")
    got = df.select(parse_brl("m", "R$").alias("m"), parse_dmy("d").alias("d")).collect()
    assert got[0].m == Decimal("12345.67") and got[0].d == dt.date(2023, 7, 5)
    assert got[1].d is None and got[2].m is None and got[2].d is None
    assert got[3].m == Decimal("-1234.50") and got[3].d is None


def test_stratified_split_counts(spark):
    rows = spark.createDataFrame([(i, "C") for i in range(10)], "clip_id long, chord string")
    got = datasets.stratified_split(rows, "chord", "clip_id", 42).groupBy("split").count().collect()
    assert {r.split: r["count"] for r in got} == {"train": 7, "validation": 1, "test": 2}


def test_split_is_stable_across_partitioning(spark):
    rows = spark.createDataFrame([(i, "ABC"[i % 3]) for i in range(300)], "clip_id long, chord string")
    a = datasets.stratified_split(rows.repartition(7), "chord", "clip_id", 3).collect()
    b = datasets.stratified_split(rows.coalesce(1), "chord", "clip_id", 3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_status_changes_example(spark):
    raw = spark.createDataFrame([("l", dt.datetime(2024, 1, d), s) for d, s in
                                 zip(range(1, 6), ["C", "C", "G", "G", "C"])],
                                "link string, updated_at timestamp_ntz, status string")
    out = auctions.status_changes(raw).orderBy("position").collect()
    assert [(r.status, r.position) for r in out] == [("C", 0), ("G", 2), ("C", 4)]


@pytest.mark.parametrize("label,tone", [("Dbm7", "C#"), ("C#m7", "C#"), ("Bb", "A#"), ("G", "G"), (None, None)])
def test_root_tone(spark, label, tone):
    df = spark.createDataFrame([(label,)], "l string")
    assert df.select(datasets.root_tone(F.col("l")).alias("t")).first().t == tone


def test_resample_and_trim(spark):
    from quarry.operators import signal

    clips = spark.createDataFrame(
        [(1, 2, [0.0, 1.0, 2.0, 3.0]), (2, 1, [0.0, 0.0, 0.0, 0.0])],
        "clip_id long, sample_rate int, samples array<float>")
    out = {r.clip_id: r.samples for r in signal.prepare_clips(clips, 1).collect()}
    assert out[1] == [0.0, 2.0] and out[2] == [0.0, 0.0, 0.0, 0.0]
    # a quiet lead-in, a loud middle and a quiet tail (made-up samples)
    samples = [0.0001] * 8 + [0.5, -0.5] * 4 + [0.0001] * 8
    clip = spark.createDataFrame([(1, 8, samples)], "clip_id long, sample_rate int, samples array<float>")
    r = signal.trim_silence(clip, top_db=30, frame=4, hop=4).first()
    assert (r.start_sample, r.end_sample) == (8, 16)


def test_power_db_peak_is_zero(spark):
    from quarry.operators import signal

    clip = spark.createDataFrame([(1, [0.5, -1.0, 0.0, 0.001])], "clip_id long, samples array<float>")
    db = signal.clip_power_db(clip).first().db
    assert max(db) == 0.0 and min(db) == -80.0 and abs(db[0] - (-6.0206)) < 1e-3

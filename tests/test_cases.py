"""Receipts, schedules and case sheets, reference months and order leads, on rows that are made up here."""

import datetime as dt
from decimal import Decimal

from quarry.operators import cases
from quarry.operators.growth import cumulative_lead
from quarry.sources.tables import SCHEMAS

D = dt.date


def receipts(spark):
    cells = [(1, 1, 11, 0, " 10:01:02 "), (1, 1, 11, 3, "R$ 1.249,02"), (1, 1, 16, 1, "Efetivada em 27/08/2017 x 01/01/2018"),
             (1, 1, 3, 1, "09/09/2009"), (1, 2, 11, 3, "-"), (1, 2, 16, 1, "em 31/02/2017"), (1, 3, 0, 0, None), (2, 1, 11, 3, "5,00")]
    return cases.transfer_receipts(spark.createDataFrame(cells, SCHEMAS["receipt_cells"]))


def params(spark, *rows):
    heads = [2.005, D(2020, 1, 1), None, " ipca-e ", float("nan"), None, D(2020, 2, 1), ""] + [None] * 20
    return spark.createDataFrame([(doc, f"n{doc}", None, None, flag, start, *heads) for doc, flag, start in rows], SCHEMAS["case_params"])


def test_receipts(spark):
    assert sorted(map(tuple, receipts(spark).collect())) == [
        (1, 1, D(2017, 8, 27), "10:01:02", Decimal("1249.02")), (1, 2, None, None, None), (1, 3, None, None, None),
        (2, 1, None, None, Decimal("5.00"))]


def test_schedule_and_calculation(spark):
    ledger = spark.createDataFrame([(2, D(2020, 2, 29), Decimal("3.00"), 1), (2, D(2020, 1, 31), Decimal("4.00"), 2), (9, D(2020, 1, 31), Decimal("1.00"), 1)],
                                   "doc_id long, month_end date, amount decimal(18,2), entries long")
    given = params(spark, (1, "x ", D(2019, 11, 15)), (2, "X", D(2019, 1, 1)), (3, None, None), (4, "X", None))
    schedule = cases.instalment_schedule(ledger, receipts(spark), given)
    rows = sorted(((r["doc_id"], r["kind"], r["number"], r["due_date"], r["amount"], r["source"]) for r in schedule.collect()), key=str)
    assert rows == sorted([
        (1, "instalment", 1, D(2019, 11, 30), Decimal("1249.02"), "receipts"), (1, "instalment", 2, D(2019, 12, 31), None, "receipts"),
        (1, "instalment", 3, D(2020, 1, 31), None, "receipts"), (2, "instalment", 1, D(2020, 1, 31), Decimal("4.00"), "ledger"),
        (2, "instalment", 2, D(2020, 2, 29), Decimal("3.00"), "ledger"), (9, "instalment", 1, D(2020, 1, 31), Decimal("1.00"), "ledger"),
        (1, "refund", 1, D(2017, 8, 27), Decimal("1249.02"), "receipts"), (1, "refund", 2, None, None, "receipts"),
        (1, "refund", 3, None, None, "receipts"), (2, "refund", 1, None, Decimal("5.00"), "receipts")], key=str)

    pages = spark.createDataFrame([(d, p, "t") for d in (1, 2, 3, 7) for p in (1, 2)], "doc_id long, page int, text string")
    summary = cases.case_summary(pages, given)
    heads = [tuple(r)[4:] for r in summary.where("doc_id = 1").orderBy("position").collect()]
    assert len(heads) == 7 and heads[0] == (1, "dano_moral", 2.005, D(2020, 1, 1), None, "IPCA-E") and heads[1][-1] is None
    zero = Decimal("0.00")
    assert sorted(map(tuple, cases.case_calculation(summary, schedule).collect())) == [
        (1, "n1", 1, Decimal("2.01"), "receipts", 3, Decimal("1249.02"), 3, Decimal("1249.02")),
        (2, "n2", 1, Decimal("2.01"), "ledger", 2, Decimal("7.00"), 1, Decimal("5.00")),
        (3, "n3", 1, Decimal("2.01"), None, 0, zero, 0, zero)]


def test_running_leads(spark):
    day = lambda n: D(2024, 1, n)
    rows = [("bar", day(1), 1), ("bar", day(1), 2), ("bar", day(3), 1), ("bar", day(2), 3), ("pub", day(2), 3), ("pub", day(4), 4)] + \
        [("inn", day(4), n) for n in range(10, 15)]
    frame = spark.createDataFrame(rows, "category string, day date, order_id long")
    assert sorted(map(tuple, cumulative_lead(frame, "category", "day", "order_id", 1).collect())) == [
        (day(1), "bar", "inn", 2, 0, 2), (day(1), "bar", "pub", 2, 0, 2), (day(2), "bar", "inn", 3, 0, 3), (day(2), "bar", "pub", 3, 1, 2),
        (day(4), "inn", "bar", 5, 3, 2), (day(4), "inn", "pub", 5, 2, 3)]

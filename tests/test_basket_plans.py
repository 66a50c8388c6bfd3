"""Order lines keep their layout by order, whatever size the session lets through for joins."""

import pytest

from quarry.plans import basket


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def no_small_tables(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_products_go_to_the_lines(no_small_tables, odd):
    assert "SortMergeJoin" not in plan(basket.lines_with_category(no_small_tables, odd))


def test_category_revenue_copies_no_lines(spark, odd):
    assert "Expand" not in plan(basket.monthly_category_revenue(spark, odd))


def test_stores_go_to_the_lines(no_small_tables, odd):
    assert "SortMergeJoin" not in plan(basket.lines_with_store(no_small_tables, odd))

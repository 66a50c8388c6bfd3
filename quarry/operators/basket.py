"""Market-basket operators over order lines.

Pairs are generated by a self-join of the distinct (order, item) rows on the
order key.  Distinct items per order are bounded by the item dimension, and the
pair counts are aggregated with map-side partial aggregation, so a hot item
never funnels through one task.  Whole-table totals are scalar subqueries:
Spark computes them once and inlines the value, instead of a one-partition
window over the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

from quarry.functions.parsing import exact_avg, round_half_up

# Money operands of exact share divisions.  DECIMAL(20,2) keeps the quotient at
# 18 decimal places, so rounding it to 3 places is exact (wider operands would
# make Spark cut the quotient to 6 places first and round twice).
EXACT = DecimalType(20, 2)


def basket_items(lines: DataFrame, order: str, item: str) -> DataFrame:
    """Distinct (order, item) rows plus the number of distinct items in the order."""
    baskets = lines.select(order, item).distinct()
    return baskets.withColumn("_basket_size", F.count(F.lit(1)).over(Window.partitionBy(order)))


def pair_counts(lines: DataFrame, order: str = "order_id", item: str = "product_id") -> DataFrame:
    """n(a, b): orders giving the ordered pair; a one-item order gives (a, a).

    NULL items count as one value (compared null-safely).
    """
    b = basket_items(lines, order, item)
    left = b.select(F.col(order), F.col(item).alias("a"), F.col("_basket_size"))
    right = b.select(F.col(order), F.col(item).alias("b"))
    pairs = (left.join(right, order)
             .where(~F.col("a").eqNullSafe(F.col("b")) | (F.col("_basket_size") == 1)))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))


def pair_metrics(lines: DataFrame, order: str = "order_id", item: str = "product_id",
                 names: tuple[str, str] = ("item_id_a", "item_id_b")) -> DataFrame:
    """Support, confidence and lift of every ordered pair of different non-NULL items.

    n, A (sum of n by first item), B (by second) and T (all n) include
    self-pairs and NULL items; ratios are rounded half up to 4 places and lift
    is computed from the rounded confidence and denominator.
    """
    n = pair_counts(lines, order, item)
    total = n.select(F.sum("n")).scalar()
    out = (n.withColumn("sum_a", F.sum("n").over(Window.partitionBy("a")))
           .withColumn("sum_b", F.sum("n").over(Window.partitionBy("b")))
           .where(F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))))
    support = round_half_up(F.col("n") / total, 4)
    confidence = round_half_up(F.col("n") / F.col("sum_a"), 4)
    denominator = round_half_up(F.col("sum_b") / total, 4)
    return out.select(
        F.col("a").alias(names[0]), F.col("b").alias(names[1]),
        F.col("n").cast("long").alias("order_count"),
        F.col("sum_a").cast("long").alias("total_orders_item_a"),
        F.col("sum_b").cast("long").alias("total_orders_item_b"),
        total.cast("long").alias("total_orders_company"),
        support.alias("support"),
        confidence.alias("confidence"),
        denominator.alias("denominator_lift"),
        round_half_up(F.try_divide(confidence, denominator), 4).alias("lift"),
    )


def item_frequency(lines: DataFrame) -> DataFrame:
    """Share of all orders that contain each product (4 places)."""
    total = lines.select(F.count_distinct("order_id")).scalar()
    per_item = (lines.select("order_id", "product_id").distinct()
                .groupBy("product_id").agg(F.count(F.lit(1)).alias("order_count")))
    return per_item.select(
        "product_id", "order_count", total.cast("long").alias("total_orders"),
        round_half_up(F.col("order_count") / total, 4).alias("frequency_items"))


def share_of_wallet(lines: DataFrame) -> DataFrame:
    """Mean share of its orders' revenue per product, and mean 1/items.

    Per-order shares are exact decimals rounded half up to 3 places; a zero
    order revenue gives a NULL share, which the mean ignores.
    """
    per_item = lines.groupBy("order_id", "product_id").agg(F.sum("revenue").alias("item_rev"))
    w = Window.partitionBy("order_id")
    shares = per_item.select(
        "order_id", "product_id",
        F.round(F.try_divide(F.col("item_rev").cast(EXACT),
                             F.sum("item_rev").over(w).cast(EXACT)), 3).alias("rev_share"),
        F.round(F.lit(1).cast(EXACT) / F.count(F.lit(1)).over(w), 3).alias("qty_share"))
    return shares.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.round(exact_avg("rev_share", 3), 4).cast(DoubleType()).alias("share_of_wallet"),
        F.round(exact_avg("qty_share", 3), 4).cast(DoubleType()).alias("qty_share"))


def classify_items(frequency: DataFrame, wallet: DataFrame, products: DataFrame) -> DataFrame:
    """DESTINATION / TRAFFIC DRIVER / VALUE DRIVER / COMPLEMENTARY against the medians."""
    items = (frequency.select("product_id", "frequency_items")
             .join(wallet.select("product_id", "share_of_wallet"), "product_id")
             .where(F.col("share_of_wallet").isNotNull()))
    med_f = items.select(round_half_up(F.percentile("frequency_items", 0.5), 4)).scalar()
    med_s = items.select(round_half_up(F.percentile("share_of_wallet", 0.5), 4)).scalar()
    high_f = F.col("frequency_items") >= F.col("median_frequency")
    high_s = F.col("share_of_wallet") >= F.col("median_share_of_wallet")
    cats = products.select("product_id", F.col("category").alias("category_item"))
    return (items.join(cats, "product_id", "left")
            .withColumn("median_frequency", med_f.cast(DoubleType()))
            .withColumn("median_share_of_wallet", med_s.cast(DoubleType()))
            .withColumn("classification_items",
                        F.when(high_f & high_s, "DESTINATION")
                        .when(high_f, "TRAFFIC DRIVER")
                        .when(high_s, "VALUE DRIVER")
                        .otherwise("COMPLEMENTARY"))
            .select("product_id", "frequency_items", "share_of_wallet", "category_item",
                    "median_frequency", "median_share_of_wallet", "classification_items"))


def target_tracking(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Monthly revenue per store with running sums and means against its target.

    Running values follow the months present, in date order, and never reset
    by year.
    """
    monthly = (lines.groupBy("user_id", F.trunc("order_date", "MM").alias("date_ref"))
               .agg(F.sum("revenue").alias("rev")))
    targets = stores.select("user_id", "monthly_revenue_target")
    running = Window.partitionBy("user_id").orderBy("date_ref").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    store = Window.partitionBy("user_id")

    def r2(c: Column) -> Column:
        return F.round(c, 2).cast(DoubleType())

    # Revenue stays an exact decimal through the means, so a mean ending in
    # 5 at the third place rounds up as written, not by its binary neighbour.
    return (monthly.join(targets, "user_id", "left")
            .select("date_ref", "user_id", r2(F.col("rev")).alias("revenue"),
                    "monthly_revenue_target",
                    r2(F.avg("rev").over(store)).alias("avg_store_sales"),
                    r2(F.avg("rev").over(running)).alias("avg_ytd_revenue"),
                    r2(F.sum("rev").over(running)).alias("ytd_revenue"),
                    F.round(F.sum("monthly_revenue_target").over(running), 2).alias("ytd_target"),
                    F.round(F.col("monthly_revenue_target") * 12, 0).alias("yearly_revenue_target")))


def affinity_edges(pairs: DataFrame, a: str = "item_id_a", b: str = "item_id_b") -> DataFrame:
    """Undirected edges (src < dst) carrying the lift and confidence of (src, dst)."""
    return (pairs.where(F.col(a) < F.col(b))
            .select(F.col(a).alias("src"), F.col(b).alias("dst"), "lift", "confidence",
                    F.when(F.col("lift") != 0, 1.0 / F.col("lift")).alias("inverse_lift")))


def robust_scale(df: DataFrame, value: str, lo: float = 0.1, hi: float = 0.9) -> DataFrame:
    """Clip ``value`` to its [lo, hi] percentiles, then min-max scale to [0, 1)."""
    p_lo = df.select(F.percentile(value, lo)).scalar()
    p_hi = df.select(F.percentile(value, hi)).scalar()
    clipped = df.withColumn("clipped", F.least(F.greatest(F.col(value), p_lo), p_hi))
    c_min = clipped.select(F.min("clipped")).scalar()
    c_max = clipped.select(F.max("clipped")).scalar()
    return clipped.withColumn("scaled", (F.col("clipped") - c_min) / (c_max - c_min + 1e-9))

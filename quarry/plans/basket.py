"""Basket, store and product jobs over the shop's order lines.

Each job takes the folder holding the raw tables and returns a DataFrame;
jobs that publish a table write it below the output folder (argument, else
:func:`quarry.session.output_root`) and return the written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from quarry.functions.parsing import norm_category, strip_ws
from quarry.functions.statmath import student_t_two_sided_p
from quarry.operators import basket as ops
from quarry.operators.graph import connected_components, louvain_communities
from quarry.operators.growth import cumulative_lead, growth_fit
from quarry.plans.orders import read_clean_lines
from quarry.session import output_root
from quarry.sources.sinks import write_and_reload, write_table
from quarry.sources.tables import read_table, tasks_for


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return f"{out_dir or output_root(spark)}/basket/{name}"


def order_profile(spark: SparkSession, base: str) -> DataFrame:
    """Lines, distinct products and revenue per order (checks baskets before pairs)."""
    lines = read_clean_lines(spark, base)
    return lines.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"),
        F.min("user_id").alias("user_id"),
        F.count(F.lit(1)).alias("line_count"),
        F.count_distinct("product_id").alias("distinct_items"),
        F.sum("revenue").cast("decimal(18,2)").alias("order_revenue"))


def item_pair_metrics(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Support, confidence and lift of product pairs, written clustered by item_id_a."""
    pairs = ops.pair_metrics(read_clean_lines(spark, base))
    return write_and_reload(spark, pairs, _out(spark, out_dir, "item_pair_metrics"),
                            cluster_by=["item_id_a"])


def lines_with_category(spark: SparkSession, base: str) -> DataFrame:
    """Clean lines with the product's trimmed, lower-cased category (NULL if unknown)."""
    products = read_table(spark, base, "products").select(
        "product_id", norm_category("category").alias("category"))
    return read_clean_lines(spark, base).join(F.broadcast(products), "product_id", "left")


def category_pair_metrics(spark: SparkSession, base: str) -> DataFrame:
    """The pair metrics with product categories in place of products."""
    return ops.pair_metrics(lines_with_category(spark, base), item="category",
                            names=("category_a", "category_b"))


def item_frequency(spark: SparkSession, base: str) -> DataFrame:
    return ops.item_frequency(read_clean_lines(spark, base))


def share_of_wallet(spark: SparkSession, base: str) -> DataFrame:
    return ops.share_of_wallet(read_clean_lines(spark, base))


def item_classification(spark: SparkSession, base: str) -> DataFrame:
    lines = read_clean_lines(spark, base)
    return ops.classify_items(ops.item_frequency(lines), ops.share_of_wallet(lines),
                              read_table(spark, base, "products"))


def store_target_tracking(spark: SparkSession, base: str) -> DataFrame:
    return ops.target_tracking(read_clean_lines(spark, base), read_table(spark, base, "stores"))


def store_city_coordinates(spark: SparkSession, base: str, lookup: DataFrame,
                           out_dir: str | None = None) -> DataFrame:
    """Stores with latitude/longitude from a (city, latitude, longitude) lookup.

    A store matches when its city without edge white space equals the lookup
    city exactly; unmatched stores keep NULL coordinates.  Written as a new
    store table.
    """
    stores = read_table(spark, base, "stores")
    geo = lookup.select(F.col("city").alias("_city"), F.col("latitude").cast(DoubleType()),
                        F.col("longitude").cast(DoubleType()))
    enriched = (stores.join(geo, strip_ws("city") == F.col("_city"), "left")
                .select("user_id", "category", "city", "monthly_revenue_target",
                        "latitude", "longitude"))
    return write_and_reload(spark, enriched, _out(spark, out_dir, "stores_with_coordinates"))


def affinity_edges(spark: SparkSession, base: str) -> DataFrame:
    return ops.affinity_edges(ops.pair_metrics(read_clean_lines(spark, base)))


def product_components(spark: SparkSession, base: str) -> DataFrame:
    """Connected groups of products linked through shared orders."""
    edges = ops.affinity_edges(ops.pair_metrics(read_clean_lines(spark, base)))
    comps = connected_components(edges.select("src", "dst"))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("product_id"), F.col("component").alias("macro_community"),
        "component_size")


def cluster_pair_metrics_of(lines: DataFrame, clusters: DataFrame) -> DataFrame:
    """Pair metrics between clusters given a (product_id, cluster) mapping, which goes to every task."""
    mapped = lines.join(F.broadcast(clusters.select("product_id", F.col("cluster").cast(LongType()))),
                        "product_id", "left")
    return ops.pair_metrics(mapped, item="cluster", names=("cluster_a", "cluster_b"))


def communities(spark: SparkSession, base: str, resolution: float = 1.0) -> DataFrame:
    edges = ops.affinity_edges(ops.pair_metrics(read_clean_lines(spark, base)))
    return louvain_communities(edges.select("src", "dst", F.col("lift").alias("weight")),
                               resolution=resolution)


def product_communities(spark: SparkSession, base: str, resolution: float = 1.0) -> DataFrame:
    """Louvain communities of products on the lift graph, with the number of communities."""
    comm = communities(spark, base, resolution).cache()
    count = comm.select(F.count_distinct("community")).first()[0]
    return comm.select(F.col("node").alias("product_id"), "community",
                       F.lit(count).cast(LongType()).alias("communities"))


def cluster_pair_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Pair metrics between the Louvain product communities."""
    clusters = communities(spark, base).select(
        F.col("node").alias("product_id"), F.col("community").alias("cluster"))
    return cluster_pair_metrics_of(read_clean_lines(spark, base), clusters)


def item_robust_scale(spark: SparkSession, base: str) -> DataFrame:
    totals = (read_clean_lines(spark, base).groupBy("product_id")
              .agg(F.sum("revenue").cast(DoubleType()).alias("total_revenue")))
    return ops.robust_scale(totals, "total_revenue").select(
        "product_id", "total_revenue", "clipped", "scaled")


def approx_revenue_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Monthly approximate line-revenue quantiles (rank error about 1/accuracy).

    ``percentile_approx`` keeps a bounded sketch per month and merges partial
    sketches map-side, so a month holding most lines costs no more memory.
    """
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    q = F.percentile_approx(F.col("revenue").cast(DoubleType()), probs, accuracy)
    out = (read_clean_lines(spark, base)
           .groupBy(F.trunc("order_date", "MM").alias("month"))
           .agg(F.count(F.lit(1)).alias("line_count"), q.alias("q")))
    return out.select("month", "line_count",
                      *[F.col("q")[i].alias(n) for i, n in
                        enumerate(["p10", "p25", "p50", "p75", "p90"])])


def monthly_category_revenue(spark: SparkSession, base: str) -> DataFrame:
    """Revenue, orders and stores per month and product category.

    Orders are counted where their lines already lie together; only the stores
    need a shuffle of their own, dealt by the number of lines.
    """
    lines = lines_with_category(spark, base).withColumn("month", F.trunc("order_date", "MM"))
    cell, tasks = ["month", "category"], tasks_for(read_table(spark, base, "order_facts"))
    orders = lines.groupBy("order_id", *cell).agg(F.sum("revenue").alias("revenue"))
    stores = lines.select(*cell, "user_id").repartition(tasks, *cell, "user_id").distinct()
    counted = (orders.select(*cell, "revenue", F.lit(1).alias("order"), F.lit(0).alias("store"))
               .unionByName(stores.select(*cell, F.lit(1).alias("store")), allowMissingColumns=True))
    return counted.groupBy(*cell).agg(F.sum("revenue").cast("decimal(18,2)").alias("revenue"),
                                      F.sum("order").alias("order_count"), F.sum("store").alias("store_count"))


def lines_with_store(spark: SparkSession, base: str) -> DataFrame:
    """Clean lines with their store's category and city; the lines stay where their order is."""
    stores = read_table(spark, base, "stores").select(
        "user_id", norm_category("category").alias("store_category"),
        strip_ws("city").alias("store_city"))
    return read_clean_lines(spark, base).join(F.broadcast(stores), "user_id")


def revenue_t_test(spark: SparkSession, base: str, group_a: str = "bar",
                   group_b: str = "restaurante", alpha: float = 0.05) -> DataFrame:
    """Pooled-variance two-sample t-test of line revenue between two store categories."""
    rev = F.col("revenue").cast(DoubleType())
    lines = lines_with_store(spark, base)
    a, b = F.col("store_category") == group_a, F.col("store_category") == group_b
    stats = lines.where(a | b).agg(
        F.count(F.when(a, 1)).alias("n_a"), F.count(F.when(b, 1)).alias("n_b"),
        F.avg(F.when(a, rev)).alias("mean_a"), F.avg(F.when(b, rev)).alias("mean_b"),
        F.var_samp(F.when(a, rev)).alias("var_a"), F.var_samp(F.when(b, rev)).alias("var_b"))
    ok = (F.col("n_a") >= 2) & (F.col("n_b") >= 2)
    df = F.col("n_a") + F.col("n_b") - 2
    sp2 = ((F.col("n_a") - 1) * F.col("var_a") + (F.col("n_b") - 1) * F.col("var_b")) / df
    t = F.try_divide(F.col("mean_a") - F.col("mean_b"),
                     F.sqrt(sp2 * (1.0 / F.col("n_a") + 1.0 / F.col("n_b"))))
    # One aggregated row reaches this Python function.
    p_value = F.udf(lambda t_, df_: student_t_two_sided_p(t_, df_), DoubleType())
    out = stats.select("n_a", "n_b", "mean_a", "mean_b",
                       F.when(ok, t).alias("t"), F.when(ok, df).cast(LongType()).alias("df"))
    out = out.withColumn("p_value", p_value(F.col("t"), F.col("df").cast(DoubleType())))
    return out.withColumn("significant", F.col("p_value") < alpha)


def extreme_store_groups(spark: SparkSession, base: str) -> DataFrame:
    """Cities with the highest and lowest mean line revenue, their difference and ratio."""
    means = (lines_with_store(spark, base).where(F.col("store_city").isNotNull())
             .groupBy("store_city").agg(F.avg(F.col("revenue").cast(DoubleType())).alias("m")))
    picked = means.agg(
        F.min_by("store_city", F.struct(-F.col("m"), F.col("store_city"))).alias("top_city"),
        F.max("m").alias("top_mean"),
        F.min_by("store_city", F.struct(F.col("m"), F.col("store_city"))).alias("bottom_city"),
        F.min("m").alias("bottom_mean"))
    return picked.select("top_city", "top_mean", "bottom_city", "bottom_mean",
                         (F.col("top_mean") - F.col("bottom_mean")).alias("difference"),
                         F.when(F.col("bottom_mean") != 0,
                                F.col("top_mean") / F.col("bottom_mean")).alias("ratio"))


def order_growth_fit(spark: SparkSession, base: str) -> DataFrame:
    """Exponential fit of the cumulative distinct orders per store category."""
    lines = lines_with_store(spark, base).where(F.col("store_category").isNotNull())
    return growth_fit(lines, "store_category", "order_date", "order_id").withColumnRenamed(
        "store_category", "category")


def cumulative_order_lead(spark: SparkSession, base: str, threshold: int = 1000) -> DataFrame:
    """Dates on which one store category is more than ``threshold`` orders ahead of another."""
    return cumulative_lead(lines_with_store(spark, base).where("store_category <> ''"), "store_category", "order_date", "order_id", threshold)


def product_dimension(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Classified products with their class, Louvain community (named by its leading category and
    size rank), connected component, mean sales per selling day and 2024 sales.

    The affinity edges are computed once and written below the checkpoint folder;
    both graph passes read them.
    """
    from quarry.session import LineageCutter

    lines = read_clean_lines(spark, base)
    products = read_table(spark, base, "products")
    edges = LineageCutter(spark, "product_dimension").cut(
        ops.affinity_edges(ops.pair_metrics(lines)))
    comm = louvain_communities(edges.select("src", "dst", F.col("lift").alias("weight")))
    comps = connected_components(edges.select("src", "dst"))
    classes = ops.classify_items(ops.item_frequency(lines), ops.share_of_wallet(lines), products)
    cats = products.select("product_id", norm_category("category").alias("_cat"))
    sized = (comm.join(cats, comm["node"] == cats["product_id"], "left")
             .groupBy("community").agg(F.count(F.lit(1)).alias("_size"),
                                       F.mode("_cat", True).alias("_lead")))
    named = sized.select("community", F.concat_ws(
        " ", F.coalesce("_lead", F.lit("mixed")),
        F.row_number().over(Window.partitionBy("_lead").orderBy(F.col("_size").desc(), "community"))
        .cast("string")).alias("cluster_name"))
    sales = lines.groupBy("product_id").agg(
        (F.sum("revenue") / F.count_distinct("order_date")).cast(DoubleType()).alias("sales_per_day"),
        F.sum(F.when(F.year("order_date") == 2024, F.col("revenue"))).cast(DoubleType()).alias("sales_2024"))
    dim = (products.join(classes.drop("category_item").where("frequency_items is not null"), "product_id")
           .join(comm.select(F.col("node").alias("product_id"), "community"), "product_id", "left")
           .join(named, "community", "left")
           .join(comps.select(F.col("node").alias("product_id"),
                              F.col("component").alias("macro_community")), "product_id", "left")
           .join(sales, "product_id", "left"))
    return write_and_reload(spark, dim.select(
        "product_id", "category", "product_name", "list_price", "frequency_items", "share_of_wallet",
        "classification_items", "community", "cluster_name", "macro_community", "sales_per_day",
        "sales_2024"), _out(spark, out_dir, "dim_product"))

"""The product dimension on a small shop that is made up here."""

from quarry.plans import basket


def test_classified_products_with_their_baskets(spark, tmp_path):
    base = str(tmp_path / "tables")
    baskets = [(1, 2)] * 6 + [(3, 4)] * 6 + [(2, 3)]
    lines = [(order, f"{order + 1:02d}/01/2024", 7, product, f"{10 * product},50")
             for order, products in enumerate(baskets) for product in products]
    spark.createDataFrame(lines, "order_id long, order_date string, user_id long, product_id long, revenue string") \
        .write.parquet(f"{base}/order_facts.parquet")
    spark.createDataFrame([(p, "beer" if p < 3 else "soda", f"p{p}", 1.0) for p in range(1, 6)],
                          "product_id long, category string, product_name string, list_price double") \
        .write.parquet(f"{base}/products.parquet")
    spark.createDataFrame([(7, "bar", "Recife", 1.0)], "user_id long, category string, city string, monthly_revenue_target double") \
        .write.parquet(f"{base}/stores.parquet")
    made = {r["product_id"]: r for r in basket.product_dimension(spark, base, out_dir=str(tmp_path / "out")).collect()}
    assert sorted(made) == [1, 2, 3, 4]  # nobody ordered the fifth
    assert made[1]["community"] == made[2]["community"] != made[3]["community"] == made[4]["community"]
    assert made[1]["cluster_name"].startswith("beer") and made[4]["cluster_name"].startswith("soda")
    assert len({r["macro_community"] for r in made.values()}) == 1  # one order links both pairs
    assert made[1]["sales_per_day"] == 10.5 and made[3]["sales_2024"] == 7 * 30.5
    assert all(r["classification_items"] for r in made.values())

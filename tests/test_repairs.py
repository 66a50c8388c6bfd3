"""Cases that once lost rows, ended a job or were off by one unit in the last place."""

import datetime as dt
import os

from pyspark.sql import functions as F

from quarry.operators import basket, datasets, growth, series
from quarry.operators.graph import connected_components, louvain_communities
from quarry.operators.web import _RecordParser, page_link_list, page_text_of
from quarry.plans import auctions, chords
from quarry.plans.web import frontier, page_urls
from quarry.streaming.ingest import dedup_lot_files


def test_split_sizes_are_exact(spark):
    rows = spark.range(90).select(F.col("id").alias("clip_id"), F.lit("C").alias("chord"))
    got = {r["split"]: r["count"] for r in datasets.stratified_split(rows, "chord", "clip_id", 1).groupBy("split").count().collect()}
    assert got == {"train": 63, "validation": 13, "test": 14}


def test_share_of_wallet_rounds_once(spark):
    # 20,000 orders: one share of 0.249 keeps the mean of the others, 0.250, just below a tie at 0.25005
    lines = spark.range(20_000).select(
        F.col("id").alias("order_id"), F.explode(F.array(F.lit(1), F.lit(2))).alias("product_id")).withColumn(
        "revenue", F.when(F.col("order_id") < 999, F.when(F.col("product_id") == 1, 251).otherwise(749))
        .otherwise(F.when(F.col("product_id") == 1, 250).otherwise(750)).cast("decimal(18,2)"))
    got = {r["product_id"]: r["share_of_wallet"] for r in basket.share_of_wallet(lines).collect()}
    assert got == {1: 0.25, 2: 0.75}  # 0.25004995 and 0.74995005


def test_growth_counts_dates_without_new_orders(spark):
    day = lambda n: dt.date(2023, 1, n)
    events = spark.createDataFrame([("a", day(1), 1), ("a", day(2), 2), ("a", day(3), 3), ("a", day(9), 1)],
                                   "g string, d date, o long")
    row = growth.growth_fit(events, "g", "d", "o").first()
    assert (row["last_date"], row["last_actual"]) == (day(9), 3)


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 200).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    got = connected_components(edges.union(spark.createDataFrame([(900, 901)], "src long, dst long")))
    assert {r[0]: r[1] for r in got.collect()} == {**{i: 1 for i in range(1, 201)}, 900: 900, 901: 900}


def test_pages_with_faults():
    # made-up pages for the test
    assert page_link_list("http://a.example/", "<a href='http://[bad'>x</a><a href='/y'>y</a>") == [("http://a.example/y", 0)]
    assert page_text_of("<html><head><title>T</title><body><p>text</p>") == "text"
    parser = _RecordParser(("div", "ad"), {"label": [("div", None, None)], "href": [("a", None, "href")]})
    parser.feed("<div class=ad>One <img src=i><a href=1>x</a></div><div class='ad big'>Two<br></div>")
    assert parser.records == [{"label": "One x", "href": "1"}, {"label": "Two"}]


def test_frontier_keeps_the_search_and_stays_bounded(spark):
    pages = spark.createDataFrame([(1, "http://a.example/s?q=x&page=2&s=1#top"), (2, "http://a.example/s?q=x"),
                                   (3, "http://a.example/")], "page_id long, url string")
    links = spark.createDataFrame([(1, "http://a.example/s?page=4"), (2, "http://a.example/s?page=999999999"),
                                   (3, "http://a.example/s?page=-3")], "page_id long, link string")
    got = {r["page_id"]: r for r in frontier(pages, links, "page", 3).collect()}
    assert got[1]["urls"] == ["http://a.example/s?q=x&page=3&s=1", "http://a.example/s?q=x&page=4&s=1"]
    assert (got[2]["last_page"], got[2]["urls"][0], len(got[2]["urls"])) == (999999999, "http://a.example/s?q=x&page=2", 3)
    assert (got[3]["last_page"], got[3]["urls"]) == (1, [])


def test_frontier_names_every_page_of_a_long_result(spark):
    pages = spark.createDataFrame([(1, "http://a.example/s?page=1&q=x")], "page_id long, url string")
    links = spark.createDataFrame([(1, "http://a.example/s?page=500")], "page_id long, link string")
    found = frontier(pages, links, "page", 100)
    row = found.first()
    urls = [f"{row['url_before']}{n}{row['url_after']}" for n in range(row["next_page"], row["last_page"] + 1)]
    assert urls == [f"http://a.example/s?page={n}&q=x" for n in range(2, 501)]
    blocks = found.select(*[page_urls(F.col("next_page") + at, 100) for at in range(0, 600, 100)]).first()
    assert [url for block in blocks for url in block] == urls


def test_late_lot_snapshots_are_kept(spark, tmp_path):
    # made-up lot cards: the second file holds one card 500 days older than the first, and a repeat
    columns = "titulo string, imagem string, status_lote string, lance_atual string, visitas_lances string, " \
              "link string, data_hora_atualizacao string"
    card = lambda n, when: (f"Leilão 1 - Lote 00{n} - casa em X", None, "Aberto", "R$ 1,00", "1 visita | 1 lance", f"/leilao/1/lote/{n}", when)
    landing, sink = str(tmp_path / "in"), str(tmp_path / "out")
    for rows in ([card(1, "10/06/2024 10:00:00")], [card(2, "01/01/2023 10:00:00"), card(1, "10/06/2024 10:00:00")]):
        spark.createDataFrame(rows, columns).coalesce(1).write.mode("append").parquet(landing)
        dedup_lot_files(spark, landing, sink, str(tmp_path / "state"), "https://lots.example")
    assert spark.read.parquet(sink).count() == 2
    assert os.path.isdir(sink)


def _communities(spark, pairs):
    edges = spark.createDataFrame([(a, b, float(w)) for a, b, w in pairs], "src long, dst long, weight double")
    return {r["node"]: r["community"] for r in louvain_communities(edges).collect()}


def test_joined_nodes_share_a_community(spark):
    assert _communities(spark, [(2, 3, 1.0), (8, 9, 0.0)]) == {2: 2, 3: 2, 8: 8, 9: 9}


def test_communities_of_a_ring_of_cliques(spark):
    pairs = [(4 * c + i, 4 * c + j, 1) for c in range(6) for i in range(4) for j in range(i + 1, 4)]
    ring = [(4 * c + 3, 4 * ((c + 1) % 6), 1) for c in range(6)]
    assert _communities(spark, pairs + ring) == {n: n // 4 * 4 for n in range(24)}


def test_weighted_means_keep_very_old_days(spark):
    days = [(d, dt.date(2023, 1, 1) + dt.timedelta(d), 1e30 if d == 0 else 0.0) for d in range(120)]
    rows = spark.createDataFrame([(k, day, x * k) for k in (1, 2) for _, day, x in days],
                                 "department_id int, order_date date, gross_sales double")
    got = {(r["department_id"], r["lag"]): r["value"] for r in
           series.ewm_features(rows, alphas=[0.6], lags=[0, 19, 120]).where("order_date = '2023-04-30'").collect()}
    for k in (1, 2):
        for lag in (0, 19):
            want = k * 1e30 * 0.4 ** (119 - lag) / sum(0.4 ** i for i in range(120 - lag))
            assert abs(got[k, lag] / want - 1) < 1e-9
        assert got[k, 120] is None


def test_snapshot_has_one_load_time(spark, odd, tmp_path):
    auctions.auction_lot_records(spark, odd, out_dir=str(tmp_path))
    times = [spark.read.parquet(f"{tmp_path}/auctions/{t}").select("loaded_at").distinct().collect()
             for t in ("raw_lots", "clean_lots")]
    assert len(times[0]) == 1 and times[0] == times[1]


def test_chords_with_too_few_clips_to_learn_from(spark, odd):
    held = chords.chord_classifier(spark, odd).collect()
    assert held and all(r["predicted"] is None and r["split"] != "train" for r in held)

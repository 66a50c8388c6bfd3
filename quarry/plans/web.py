"""Jobs over stored web pages: crawl frontier, readable text, repeated records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import portal, web
from quarry.plans.orders import log_counts
from quarry.session import output_root
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table


def page_links(spark: SparkSession, base: str) -> DataFrame:
    return web.page_links(read_table(spark, base, "pages"))


def page_text(spark: SparkSession, base: str) -> DataFrame:
    return web.page_text(read_table(spark, base, "pages"))


def page_records_extract(spark: SparkSession, base: str) -> DataFrame:
    """Navigation items and ad blocks of each page as records (tag/class/attribute rules)."""
    pages = read_table(spark, base, "pages")
    nav = web.extract_records(pages, ("li", None), {"label": [("a", None, None)],
                                                    "href": [("a", None, "href")]})
    ads = web.extract_records(pages, ("div", "ad"), {"label": [("div", None, None), ("span", None, None)],
                                                     "href": [("a", None, "href")]})
    return (nav.withColumn("kind", F.lit("nav_item"))
            .unionByName(ads.withColumn("kind", F.lit("ad"))))


def page_frontier(spark: SparkSession, base: str, param: str = "page", ahead: int = 100) -> DataFrame:
    """Per page: the last page number linked through ``param`` (1 if none) and all pages to fetch next, as a range.

    They are the pages ``next_page`` to ``last_page`` (none if ``next_page`` is
    larger); the URL of page n is ``url_before``, n, ``url_after``.  So one
    absurd page number can't blow up the result.  ``urls`` has the first
    ``ahead`` of them written out; ``page_urls`` gives any other block.
    """
    pages = read_table(spark, base, "pages")
    return frontier(pages.select("page_id", "url"), web.page_links(pages), param, ahead)


def frontier(pages: DataFrame, links: DataFrame, param: str, ahead: int) -> DataFrame:
    number = lambda url: F.try_parse_url(url, F.lit("QUERY"), F.lit(param)).try_cast("int")
    last = links.select("page_id", number(F.col("link")).alias("n")).where("n > 0") \
        .groupBy("page_id").agg(F.max("n").alias("last_page"))
    url = F.regexp_replace(F.coalesce("url", F.lit("")), r"#.*$", "")
    known = rf"^(.*?[?&]{param}=)[^&]*(.*)$"
    before = F.when(url.rlike(known), F.regexp_extract(url, known, 1)).otherwise(
        F.concat(url, F.when(url.contains("?"), "&").otherwise("?"), F.lit(f"{param}=")))
    after = F.when(url.rlike(known), F.regexp_extract(url, known, 2)).otherwise("")
    here = F.greatest(F.coalesce(number(F.col("url")), F.lit(1)), F.lit(1))
    return pages.join(last, "page_id", "left").select(
        "page_id", F.coalesce("last_page", F.lit(1)).alias("last_page"), (here.cast("long") + 1).alias("next_page"),
        before.alias("url_before"), after.alias("url_after")) \
        .withColumn("urls", page_urls(F.col("next_page"), ahead))


def page_urls(first: Column, size: int) -> Column:
    """The URLs of ``size`` pages of a frontier row from page ``first`` on, fewer at the end of its range."""
    until = F.least(F.col("last_page").cast("long"), first + size - 1)
    return F.when(until >= first, F.transform(
        F.sequence(first, F.greatest(until, first)),
        lambda n: F.concat("url_before", n.cast("string"), "url_after"))).otherwise(F.array().cast("array<string>"))


def auction_event_records(spark: SparkSession, base: str, out_dir: str | None = None, loaded_at: str | None = None) -> DataFrame:
    """Events on auction home pages; raw and clean rows are written with one load time, and their number is reported."""
    root = f"{out_dir or output_root(spark)}/auctions"
    loaded_at = loaded_at or spark.range(1).select(F.localtimestamp().cast("string")).first()[0]
    stamp = F.lit(loaded_at).cast("timestamp_ntz")
    raw = portal.raw_records(read_table(spark, base, "portal_pages"), "auction").withColumn("loaded_at", stamp)
    write_table(raw, f"{root}/raw_events", mode="append")
    stored = spark.read.schema(raw.schema).parquet(f"{root}/raw_events").where(F.col("loaded_at") == stamp)
    clean = portal.clean_events(stored)
    write_table(clean.withColumn("loaded_at", stamp), f"{root}/clean_events", mode="append")
    log_counts(spark, "auction_event_records", loaded_at=loaded_at, rows=stored.count())
    return clean


def property_listing_cards(spark: SparkSession, base: str) -> DataFrame:
    """One row per unit of a development or single card on listing pages."""
    return portal.records(read_table(spark, base, "portal_pages"), "listing")


def shop_item_records(spark: SparkSession, base: str) -> DataFrame:
    """Items on shop result pages with original and current price, link and photo."""
    return portal.records(read_table(spark, base, "portal_pages"), "shop")


def chord_catalog_records(spark: SparkSession, base: str) -> DataFrame:
    """Chords on reference pages with their names, sounds and frets."""
    return portal.records(read_table(spark, base, "portal_pages"), "chord")

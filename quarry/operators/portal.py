"""Records of stored result pages: auction events, property cards, shop items and chord tables.

Each page is parsed once, into a tree, and gives raw texts; numbers, prices and
links are then typed by Spark expressions or kept as they stand.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from quarry.functions.parsing import EDGE_SPACE, parse_brl
from quarry.operators.page_tree import Element, page_tree


def absolute(url: str | None, link: str | None) -> str | None:
    """``link`` as seen from the page at ``url``; as it stands if the two can't be joined."""
    if link is None:
        return None
    try:
        return urljoin(url or "", link)
    except ValueError:  # such as http://[bad
        return link


def auction_events(page: Element, url: str | None) -> Iterator[tuple]:
    for number, event in enumerate(page.all("li.event"), 1):
        href = event.value("a.more", "href")
        yield (number, event.text("span.name"), absolute(url, href), href, event.text("p.segment"), event.text("p.category"),
               event.text("div.info", "div.info-alt"))


#: What a card's pictograms stand for.
PICTOGRAMS = {"#size": "surface", "#planimetry": "rooms", "#stairs": "floor", "#bath": "bathrooms"}
DETAILS = ["surface", "rooms", "floor", "bathrooms"]


def property_cards(page: Element, url: str | None) -> Iterator[tuple]:
    """One row per unit of a development, else one per card; a unit takes what it lacks from nowhere else."""
    for number, card in enumerate(page.all("li.result"), 1):
        box = card.first("div.card")
        common = (number, None if box is None else box.attributes.get("id"), absolute(url, card.value("a.ad", "href")),
                  card.value("a.ad", "title"))
        units = [*card.all("div.unit")]
        for unit_no, unit in enumerate(units or [card], 1):
            details: dict[str, str] = {}
            for feature in unit.all("div.feature"):
                name = feature.attributes.get("data-type") or PICTOGRAMS.get(feature.value("use", "xlink:href"))
                if name in DETAILS:
                    details.setdefault(name, feature.text())
            yield (*common, unit_no if units else None, unit.text("div.unit-title") if units else None,
                   unit.text("span.unit-price", "div.price"), unit.value("img", "src"), *map(details.get, DETAILS))


def shop_items(page: Element, url: str | None) -> Iterator[tuple]:
    for number, item in enumerate(page.all("li.item"), 1):
        old, now = item.first("s.old-price"), item.first("div.now")
        yield (number, item.text("h2.title"), old and old.text("span.amount"), now and now.text("span.amount"),
               absolute(url, item.value("a.go", "href")), item.value("img.photo", "src"))


def chord_rows(page: Element, url: str | None) -> Iterator[tuple]:
    """The rows after the header of the table of chords: names in bold, other names as links, sounds and a picture."""
    table = page.first("table.chords")
    rows = [] if table is None else [row for row in [*table.all("tr")][1:] if row.first("td")]
    for number, row in enumerate(rows, 1):
        names = [b.text() for b in row.first("td").all("b")] + [None] * 3
        frets = re.search(r"frets:\s*(.+)$", row.value("img", "alt") or "")
        yield (number, *names[:3], [a.text() for a in row.all("a.alias")], [a.attributes["id"] for a in row.all("audio") if "id" in a.attributes],
               [f.strip() for f in frets[1].split(",")] if frets else None)


#: Per kind of page: what reads its records, and their columns.
KINDS: dict[str, tuple[Callable[[Element, str | None], Iterator[tuple]], str]] = {
    "auction": (auction_events, "event_no int, title string, link string, href string, segment_text string, category string, status string"),
    "listing": (property_cards, "result_no int, project_id string, link string, ads_title string, unit_no int, unit_title string, "
                                "price_text string, photo string, surface_text string, rooms string, floor string, bathrooms string"),
    "shop": (shop_items, "item_no int, title string, old_price_text string, price_text string, link string, photo string"),
    "chord": (chord_rows, "chord_no int, symbol string, name string, family string, aliases array<string>, audio_ids array<string>, "
                          "frets array<string>"),
}


def count_records(page: Element, kind: str) -> int:
    """How many record elements a page has; units of one card are one."""
    elements = {"auction": "li.event", "listing": "li.result", "shop": "li.item"}
    return sum(1 for _ in page.all(elements[kind])) if kind in elements else len([*chord_rows(page, None)])


def page_contents(pages: DataFrame) -> DataFrame:
    """(page_id, kind, records, status) of every page: ok, empty, missing (no html) or unknown (no such kind)."""
    def held(kind, html):
        if kind not in KINDS:
            return 0, "unknown"
        if not (html or "").strip(EDGE_SPACE):
            return 0, "missing"
        records = count_records(page_tree(html), kind)
        return records, "ok" if records else "empty"

    def run(batches):
        for batch in batches:
            found = [held(*x) for x in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([f[0] for f in found], pa.int64()),
                                              pa.array([f[1] for f in found], pa.string())], names=["page_id", "kind", "records", "status"])

    return pages.select("page_id", "kind", "html").mapInArrow(run, "page_id long, kind string, records long, status string")


def raw_records(pages: DataFrame, kind: str) -> DataFrame:
    """The texts of all records on pages of this kind, as they stand; null pages give no rows."""
    read, columns = KINDS[kind]
    schema = pages.sparkSession.createDataFrame([], f"page_id long, {columns}").schema

    def run(batches):
        arrow = to_arrow_schema(schema)
        for batch in batches:
            rows = [(page_id, *record) for page_id, url, html in zip(*(batch.column(i).to_pylist() for i in range(3)))
                    for record in read(page_tree(html), url)]
            columns = zip(*rows) if rows else [[]] * len(arrow)
            yield pa.RecordBatch.from_arrays([pa.array([*c], f.type) for c, f in zip(columns, arrow)], schema=arrow)

    return pages.where((F.col("kind") == kind) & F.col("html").isNotNull()).select("page_id", "url", "html").mapInArrow(run, schema)


def _part(column: str, pattern: str, group: int = 1) -> Column:
    found = F.regexp_extract(column, pattern, group)
    return F.when(F.col(column).rlike(pattern), found)


def clean_events(raw: DataFrame) -> DataFrame:
    """Events with the auction number from their link, and the segment and number of lots from 'imóveis (4)'."""
    counted = r"(?s)^(.*?)[\s\x{A0}]*\([\s\x{A0}]*(\d+)[\s\x{A0}]*\)"
    return raw.withColumn("segment_text", F.lower("segment_text")).select(
        "page_id", "event_no", "title", "link", _part("href", r"(\d+)").try_cast("long").alias("auction_id"),
        _part("segment_text", counted).alias("segment"), _part("segment_text", counted, 2).try_cast("int").alias("lots"),
        "category", "status")


def clean_cards(raw: DataFrame) -> DataFrame:
    """Units and single cards with price and surface as numbers; a price on request is null."""
    kind = F.coalesce("unit_title", F.regexp_extract("ads_title", r"^(.*?)\s+(?:all'asta|in)\s", 1))
    return raw.select(
        "page_id", "result_no", "unit_no", F.col("project_id").try_cast("long").alias("project_id"), "link", "ads_title",
        F.when(kind != "", kind).alias("typology"), parse_brl(_part("price_text", r"([\d.]+(?:,\d+)?)")).alias("price"),
        F.translate(_part("surface_text", r"(\d+(?:,\d+)?)"), ",", ".").try_cast("double").alias("surface"),
        "rooms", "floor", "bathrooms", "photo")


def clean_items(raw: DataFrame) -> DataFrame:
    """Items with their prices as numbers; the original price is null where nothing is taken off."""
    return raw.select("page_id", "item_no", "title", parse_brl("old_price_text", "R$").alias("original_price"),
                      parse_brl("price_text", "R$").alias("price"), "link", "photo")


CLEAN: dict[str, Callable[[DataFrame], DataFrame]] = {
    "auction": clean_events, "listing": clean_cards, "shop": clean_items, "chord": lambda raw: raw}


def records(pages: DataFrame, kind: str) -> DataFrame:
    return CLEAN[kind](raw_records(pages, kind))

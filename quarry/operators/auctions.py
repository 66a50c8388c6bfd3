"""Auction lot operators: parse lot cards, latest state, status changes, per-auction summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType

from quarry.functions.parsing import parse_brl, parse_dmy_hms, strip_ws

TITLE_PATTERN = r"^Leilão\s+(\d+)\s+-\s+Lote\s+(\d+)\s+-\s+(.*)$"


def _group(c: Column, pattern: str, idx: int) -> Column:
    g = F.regexp_extract(c, pattern, idx)
    return F.when(c.rlike(pattern), g)


def absolute_link(link: Column, base_url: str) -> Column:
    s = strip_ws(link)
    return F.when(s.rlike(r"^[a-zA-Z][a-zA-Z0-9+.-]*://"), s).otherwise(
        F.concat(F.lit(base_url.rstrip("/")), F.when(s.startswith("/"), s).otherwise(F.concat(F.lit("/"), s))))


def count_before(text: Column, word: str) -> Column:
    g = F.regexp_extract(text, rf"(\d+)\s*{word}s?\b", 1)
    return F.when(g != "", g.try_cast(IntegerType()))


def parse_lots(raw: DataFrame, base_url: str) -> DataFrame:
    title = strip_ws("titulo")
    return raw.select(
        _group(title, TITLE_PATTERN, 1).cast(LongType()).alias("leilao"),
        _group(title, TITLE_PATTERN, 2).cast(IntegerType()).alias("lote"),
        strip_ws(_group(title, TITLE_PATTERN, 3)).alias("bem"),
        F.lower(strip_ws("status_lote")).alias("status"),
        parse_brl(F.col("lance_atual"), "R$").alias("lance_atual"),
        count_before(F.col("visitas_lances"), "visita").alias("visitas"),
        count_before(F.col("visitas_lances"), "lance").alias("lances"),
        absolute_link(F.col("link"), base_url).alias("link"),
        F.col("imagem"),
        parse_dmy_hms("data_hora_atualizacao").alias("updated_at"))


SNAPSHOT = ["link", "updated_at", "status", "lance_atual", "visitas", "lances"]


def latest_state(parsed: DataFrame) -> DataFrame:
    """Per lot the latest snapshot; ties to the highest bid (NULL lowest)."""
    order = F.struct("updated_at", F.col("lance_atual").isNotNull(), "lance_atual",
                     "status", "visitas", "lances")
    distinct = parsed.distinct()
    return (distinct.groupBy("link")
            .agg(F.max_by(F.struct("updated_at", "status", "lance_atual", "visitas", "lances", "leilao"),
                          order).alias("s"),
                 F.count(F.lit(1)).alias("snapshots"))
            .select("link", "s.*", "snapshots"))


def status_changes(parsed: DataFrame) -> DataFrame:
    snaps = (parsed.select("link", "updated_at", "status").distinct()
             .groupBy("link", "updated_at").agg(F.min("status").alias("status")))
    w = Window.partitionBy("link").orderBy("updated_at")
    pos = (F.row_number().over(w) - 1).cast(IntegerType())
    prev = F.lag("status").over(w)
    return (snaps.select("link", "updated_at", "status", pos.alias("position"), prev.alias("_prev"))
            .where((F.col("position") == 0) | ~F.col("status").eqNullSafe(F.col("_prev")))
            .select("link", "updated_at", "position", "status"))


def auction_summary(latest: DataFrame) -> DataFrame:
    s = F.col("status")
    return (latest.where(F.col("leilao").isNotNull()).groupBy("leilao")
            .agg(F.count(F.lit(1)).alias("lots"),
                 F.count(F.when(s == "aberto", 1)).alias("open_lots"),
                 F.count(F.when(s == "vendido", 1)).alias("sold_lots"),
                 F.count(F.when(s == "encerrado", 1)).alias("closed_lots"),
                 F.coalesce(F.sum("lance_atual"), F.lit(0)).cast("decimal(18,2)").alias("total_last_bid")))

"""Case calculations: transfer receipts, claims, instalment schedules and refunds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.parsing import parse_brl, parse_dmy, strip_ws
from quarry.sources.tables import CLAIM_HEADS


def transfer_receipts(cells: DataFrame) -> DataFrame:
    """One receipt per page with table cells.

    The time stands in cell (11, 0), the amount in (11, 3) and the date within
    the text of (16, 1).  What is missing or unreadable there is null.
    """
    cell = lambda row, col: F.max(F.when((F.col("row_no") == row) & (F.col("col_no") == col), F.col("text")))
    raw = cells.groupBy("doc_id", "page").agg(cell(11, 0).alias("time"), cell(11, 3).alias("amount_text"), cell(16, 1).alias("date_text"))
    time = strip_ws("time")
    return raw.select("doc_id", "page", parse_dmy(F.regexp_extract("date_text", r"\d{2}/\d{2}/\d{4}", 0)).alias("transfer_date"),
                      F.when(time != "", time).alias("transfer_time"), parse_brl("amount_text", "R$").alias("amount"))


def instalment_schedule(ledger: DataFrame, receipts: DataFrame, params: DataFrame) -> DataFrame:
    """Numbered instalments and refunds of each case.

    Instalments are the ledger's monthly sums.  A case without a ledger whose
    parameters say so (``in_ded_texto`` X) takes its receipts instead, in page
    order on consecutive month ends from ``data_inicio_ded`` on.  Every receipt
    is a refund too, on its own date.  A case's rows are few: one per month or page.
    """
    def numbered(rows: DataFrame, kind: str, order: str, due: Column, source: str) -> DataFrame:
        number = F.row_number().over(Window.partitionBy("doc_id").orderBy(order))
        return rows.withColumn("number", number).select("doc_id", F.lit(kind).alias("kind"), "number", due.alias("due_date"),
                                                        F.col("amount").cast("decimal(18,2)").alias("amount"), F.lit(source).alias("source"))

    stands_in = params.where(F.upper(strip_ws("in_ded_texto")) == "X").select("doc_id", "data_inicio_ded") \
        .join(ledger.select("doc_id").distinct(), "doc_id", "left_anti")
    month_end = F.last_day(F.add_months("data_inicio_ded", F.col("number") - 1))
    return numbered(ledger, "instalment", "month_end", F.col("month_end"), "ledger") \
        .unionByName(numbered(receipts.join(stands_in, "doc_id"), "instalment", "page", month_end, "receipts")) \
        .unionByName(numbered(receipts, "refund", "page", F.col("transfer_date"), "receipts"))


def case_summary(documents: DataFrame, params: DataFrame) -> DataFrame:
    """Seven claim heads for every stored document that has parameters, whatever is missing in them."""
    index = lambda head: F.upper(strip_ws(f"{head}_indice"))
    heads = F.array(*[F.struct(F.lit(head).alias("claim_head"), F.col(head).alias("amount"), F.col(f"{head}_data_cor").alias("correction_from"),
                               F.col(f"{head}_data_jur").alias("interest_from"), F.nullif(index(head), F.lit("")).alias("price_index"))
                      for head in CLAIM_HEADS])
    return params.join(documents.select("doc_id").distinct(), "doc_id", "left_semi") \
        .select("doc_id", "n_processo", "autor", "data_distribuicao", F.posexplode(heads).alias("position", "claim")) \
        .select("doc_id", "n_processo", "autor", "data_distribuicao", (F.col("position") + 1).alias("position"), "claim.*")


def case_calculation(summary: DataFrame, schedule: DataFrame) -> DataFrame:
    """One row per case: its claims, instalments and refunds with their totals."""
    amount = F.when(F.abs("amount") < float("inf"), F.col("amount")).otherwise(0.0)
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,2)")
    claims = summary.groupBy("doc_id", "n_processo").agg(
        F.count_if(amount != 0).cast("int").alias("claims"), money(F.round(amount, 2).cast("decimal(18,2)")).alias("claims_total"))
    paid = F.col("kind") == "instalment"
    totals = schedule.groupBy("doc_id").agg(
        F.max(F.when(paid, F.col("source"))).alias("source"),
        F.count_if(paid).alias("instalments"), money(F.when(paid, F.col("amount"))).alias("instalments_total"),
        F.count_if(~paid).alias("refunds"), money(F.when(~paid, F.col("amount"))).alias("refunds_total"))
    zero = F.lit(0).cast("decimal(18,2)")
    return claims.join(totals, "doc_id", "left").select(
        "doc_id", "n_processo", "claims", "claims_total", "source", *[F.coalesce(c, z).alias(c) for c, z in (
            ("instalments", F.lit(0).cast("long")), ("instalments_total", zero), ("refunds", F.lit(0).cast("long")), ("refunds_total", zero))])


def unreadable(statements: DataFrame, receipts: DataFrame) -> DataFrame:
    """Statement rows with text and receipts that no amount or date can be read from, with the reason."""
    given = lambda c: F.coalesce(strip_ws(c), F.lit("")) != ""
    rows = statements.where(given("hist_financ") & F.trim("hist_financ").rlike(r"^\d")).select(
        "doc_id", "page", "row_no", F.when(parse_dmy("dt_vcto").isNull(), "no due date").when(parse_brl("vlr_final").isNull(), "no amount").alias("reason"))
    pages = receipts.select("doc_id", "page", F.lit(None).cast("int").alias("row_no"),
                            F.when(F.col("amount").isNull(), "no amount").when(F.col("transfer_date").isNull(), "no transfer date").alias("reason"))
    return rows.withColumn("source", F.lit("statement")).unionByName(pages.withColumn("source", F.lit("receipt"))).where("reason IS NOT NULL")

"""Declared schemas of the raw tables and readers that apply them.

Reading with a declared schema (instead of inferring one) keeps types stable
across files and lets the Parquet reader prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType, DateType, DoubleType, FloatType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, D = StringType(), LongType(), IntegerType(), DoubleType()

#: What a case may claim; each has an amount, two dates and an index in ``case_params``.
CLAIM_HEADS = ["dano_moral", "honorario_sucumbencial", "outras_multas", "multa_475", "multa_ma_fe", "outros", "empr_n_devol"]

SCHEMAS: dict[str, StructType] = {
    "order_facts": _schema(("order_id", L), ("order_date", S), ("user_id", L),
                           ("product_id", L), ("revenue", S)),
    "products": _schema(("product_id", L), ("category", S), ("product_name", S),
                        ("list_price", D)),
    "stores": _schema(("user_id", L), ("category", S), ("city", S),
                      ("monthly_revenue_target", D)),
    "dept_daily": _schema(("order_date", DateType()), ("department_id", I),
                          ("line_id", S), ("gross_sales", D)),
    "listing_snapshots": _schema(
        ("project_id", L), ("page", L), ("datetime_update", TimestampNTZType()),
        ("contract", S), ("ads_title", S), ("link", S), ("image", S), ("title", S),
        ("price", S), ("surface", S), ("bathrooms", S), ("floor", S), ("rooms", S),
        ("neighborhood_link", S), ("neighborhood", S), ("drill_down", S)),
    "auction_lots": _schema(("titulo", S), ("imagem", S), ("status_lote", S),
                            ("lance_atual", S), ("visitas_lances", S), ("link", S),
                            ("data_hora_atualizacao", S)),
    "vehicle_models": _schema(("codigo_modelo", L), ("codigo_marca", L),
                              ("tipo_veiculo", L), ("marca", S), ("modelo", S),
                              ("ano", S), ("codigo_ano", S),
                              ("data_hora_atualizacao", S)),
    "price_responses": _schema(("request_id", L), ("codigo_modelo", L),
                               ("codigo_ano", S), ("codigo_tabela", I),
                               ("fetched_at", TimestampNTZType()), ("payload", S)),
    "doc_pages": _schema(("doc_id", L), ("page", I), ("text", S)),
    "page_responses": _schema(("doc_id", L), ("page", I), ("response", S)),
    "statement_rows": _schema(("doc_id", L), ("page", I), ("row_no", I),
                              ("dt_vcto", S), ("parc", S), ("vlr_final", S),
                              ("tot_divida", S), ("vlr_lnc_pg", S),
                              ("hist_financ", S)),
    "clips": _schema(("clip_id", L), ("file_name", S), ("file_path", S),
                     ("chord", S), ("source_clip_id", L), ("sample_rate", I),
                     ("samples", ArrayType(FloatType()))),
    "embeddings": _schema(("vec_id", L), ("embedding", ArrayType(FloatType())),
                          ("label", I)),
    "pages": _schema(("page_id", L), ("url", S), ("html", S)),
    "portal_pages": _schema(("page_id", L), ("kind", S), ("url", S), ("html", S)),
    "receipt_cells": _schema(("doc_id", L), ("page", I), ("row_no", I), ("col_no", I), ("text", S)),
    "case_params": _schema(("doc_id", L), ("n_processo", S), ("autor", S), ("data_distribuicao", DateType()),
                           ("in_ded_texto", S), ("data_inicio_ded", DateType()),
                           *[(f"{head}{end}", kind) for head in CLAIM_HEADS for end, kind in
                             (("", D), ("_data_cor", DateType()), ("_data_jur", DateType()), ("_indice", S))]),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` below folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def tasks_for(table: DataFrame, rows: int = 500_000) -> int:
    """How many tasks share ``table`` so that each gets about ``rows`` rows at most.

    A shuffle into this many partitions needs the same memory per task however
    large the table is.  Counting a Parquet table reads its footers only.
    """
    return max(table.sparkSession.sparkContext.defaultParallelism, -(-table.count() // rows))


def read_stream(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int = 1) -> DataFrame:
    """Stream the Parquet files that land in ``folder`` with table ``name``'s schema."""
    return (spark.readStream.schema(SCHEMAS[name])
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(folder))

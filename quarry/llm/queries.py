"""Corpus jobs over the stored tables: (spark, table folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.additive_quality import quality_scores
from quarry.llm.decontamination import benchmark_hits
from quarry.llm.language_id import identify_languages
from quarry.llm.license_scan import license_notices
from quarry.llm.line_dedup import dedup_lines
from quarry.llm.quality_rules import judge_quality
from quarry.llm.repeated_passages import cut_repeated_passages
from quarry.llm.simhash import near_duplicates
from quarry.llm.source_mix import mix_sources
from quarry.llm.token_counts import token_counts
from quarry.llm.toxicity import toxicity_scores
from quarry.sources.tables import table_path


def _read(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def _fold(folds: int) -> Column:
    """The cross-validation fold of a document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Documents that repeat 10 words in a row of a benchmark item, with the items they leak."""
    hits = benchmark_hits(_read(spark, base, "documents"), _read(spark, base, "benchmark"), keep=["doc_id"])
    n_hit = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda x, y: x + y)
    return hits.select("row.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """The SimHash of every document and the group of near-duplicates it belongs to."""
    return near_duplicates(_read(spark, base, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens per document under the 32k word-piece vocabulary, and which exceed a context of 4096."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(_read(spark, base, "documents"), model, keep=["doc_id"]) \
        .select("row.doc_id", "n_bytes", "n_tokens", "over_limit")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of each document and whether the base rule and the learned rules keep it."""
    judged = judge_quality(_read(spark, base, "documents"), _read(spark, base, "labels"), keep=["doc_id"])
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "rule")


def repeated_line_removal(spark: SparkSession, base: str) -> DataFrame:
    """How many lines of each document an earlier document holds, and a digest of what is left."""
    return dedup_lines(_read(spark, base, "documents"), keep=["doc_id"]) \
        .select("row.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """License names and notices in each document."""
    found = license_notices(_read(spark, base, "documents"), keep=["doc_id"])
    return found.select("row.doc_id", "n_words", "n_base", "first_word", "last_word",
                        F.array_join("base_labels", ",").alias("base_labels"),
                        F.array_join("labels", ",").alias("labels"), "score")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    docs = _read(spark, base, "documents")
    return identify_languages(docs, docs.where(_fold(5) != 0), keep=["doc_id"]) \
        .select("row.doc_id", "lang_pred", "score", "rejected") \
        .select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score", "rejected")


def repeated_passage_removal(spark: SparkSession, base: str) -> DataFrame:
    """Documents without the passages of 200 bytes or more that occur twice or more in the corpus."""
    cut = cut_repeated_passages(_read(spark, base, "documents"), keep_first=False, keep=["doc_id"])
    n_removed = F.aggregate(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda x, y: x + y)
    return cut.select("row.doc_id", "n_bytes", n_removed.alias("n_removed"),
                      F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """A toxicity score for each document, learned from three quarters of the labelled ones."""
    docs = _read(spark, base, "documents")
    return _with_fold(toxicity_scores(docs, docs, toxicity_labels(spark, base), keep=["doc_id"]))


def document_quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """A quality score for each document, learned from three quarters of the labelled ones."""
    docs = _read(spark, base, "documents")
    labels = _read(spark, base, "labels").where(_fold(4) != 2).select("doc_id", "quality")
    return _with_fold(quality_scores(docs, docs, labels, keep=["doc_id"]))


def _with_fold(scored: DataFrame) -> DataFrame:
    return scored.select("row.doc_id", "score", "predicted") \
        .select("doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def toxicity_labels(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity labels outside the held-out fold."""
    return _read(spark, base, "labels").where(_fold(4) != 2).select("doc_id", "toxic")


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1, ... takes."""
    return mix_sources(_read(spark, base, "documents"), keep=["doc_id"]) \
        .select("row.doc_id", "size", "source_size", "target", "taken")

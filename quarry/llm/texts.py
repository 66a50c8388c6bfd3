"""Run a per-text kernel over a documents table in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

#: The characters [\x20\x09-\x0D], which also separate the words of ``bytes.split()``.
BLANKS = " \t\n\x0b\x0c\r"

#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
ALNUM_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32
                    for c in range(256))


def alnum_words(text: bytes | None) -> list[bytes]:
    """The lower-cased words ``[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+`` of a text; null has none."""
    return text.translate(ALNUM_LOWER).split() if text else []


def map_texts(docs: DataFrame, start: Callable[[], Callable[[list], Iterable[Sequence]]],
              results: dict[str, pa.DataType], keep: Sequence[str], more: Sequence[str] = ()) -> DataFrame:
    """``row`` (a struct of the columns in ``keep``) and the results of a kernel, per document.

    ``start()`` runs once per task and returns the kernel.  The kernel gets a
    list with the texts of a batch (UTF-8 bytes or None), then one list for
    each column named in ``more``, and returns one sequence per result.  The
    kept columns travel in a struct, so their names never clash with results.
    """
    frame = docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col("text"),
                        *[F.col(f"`{c}`").alias(f"more_{i}") for i, c in enumerate(more)])
    schema = StructType([frame.schema["row"], *[StructField(n, from_arrow_type(t)) for n, t in results.items()]])

    def run(batches):
        kernel = start()
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            values = kernel(texts, *[batch.column(f"more_{i}").to_pylist() for i in range(len(more))])
            columns = [pa.array(v, type=t) for v, t in zip(values, results.values(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *columns], names=["row", *results])

    return frame.mapInArrow(run, schema)


def pack(docs: DataFrame, keep: Sequence[str], *needed: str) -> DataFrame:
    """The columns in ``keep`` as one struct ``packed``, beside the ``needed`` ones, for joins that add columns."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("packed"), *needed)


def unpack(results: DataFrame) -> DataFrame:
    """The results of ``map_texts`` on ``packed``, with its columns in ``row`` again."""
    return results.select(F.col("row.packed").alias("row"), *[c for c in results.columns if c != "row"])


def labelled_sample(texts: DataFrame, label: str, per_class: int, labels: DataFrame | None = None,
                    seed: int = 5) -> tuple[list, dict]:
    """About ``per_class`` different (text, label) rows of every label for fitting a model, and all rows per label.

    The label is a column of ``texts`` or, by doc_id, of ``labels``.  Texts are
    chosen by a hash, so the sample doesn't depend on partitions, copies count
    as one, and only the chosen texts are moved.  Null labels and texts are
    left out.
    """
    known = texts.where(F.col("text").isNotNull())
    key = F.xxhash64(F.lit(seed), "text").alias("key")
    if labels is None:
        keyed = known.select(key, F.col(label).alias("label"))
    else:
        keyed = known.select("doc_id", key).join(labels.select("doc_id", F.col(label).alias("label")), "doc_id")
    different = keyed.where(F.col("label").isNotNull()).groupBy("label", "key").count()
    sizes, share = {}, F.lit(0.0)
    for value, rows, n in different.groupBy("label").agg(F.sum("count"), F.count("*")).collect():
        sizes[value] = rows
        share = F.when(F.col("label") == value, per_class / n).otherwise(share)
    if not sizes:
        return [], {}
    chosen = different.where(F.shiftrightunsigned("key", 11) / 2.0 ** 53 < share).select("key", "label")
    rows = known.select(key, "text").join(F.broadcast(chosen), "key") \
        .groupBy("key", "label").agg(F.first("text").cast("binary").alias("text")).select("text", "label").collect()
    return sorted((bytes(r[0]), r[1]) for r in rows), sizes

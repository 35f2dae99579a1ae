"""Document column expressions and key-based filtering shared by all operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Composite document key. text_key, a hash of the text, is only used to distinguish rows that share an id.
DOCUMENT_KEY_COLUMNS = ["doc_id", "text_key"]


def doc_id() -> Column:
    return F.col("doc_id").cast("bigint")


def text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    return text().cast("binary")


def valid_text_bytes() -> Column:
    """Return text bytes that are safe to decode, substituting the replacement character for invalid UTF-8."""
    return F.make_valid_utf8(text()).cast("binary")


def document_key() -> list[Column]:
    return [doc_id().alias("doc_id"), F.xxhash64(text()).alias("text_key")]


def select_with_document_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``DOCUMENT_KEY_COLUMNS`` and ``columns`` from rows with a non-null id."""
    return docs.filter(doc_id().isNotNull()).select(*document_key(), *columns)


def filter_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that match ``keys_df`` on ``DOCUMENT_KEY_COLUMNS``, preserving all columns.

    Rows with the same document key are deduplicated deterministically.
    """
    matched_df = select_with_document_key(docs, F.struct("*").alias("row")).join(
        keys_df.select(*DOCUMENT_KEY_COLUMNS), DOCUMENT_KEY_COLUMNS, "left_semi"
    )
    dedup_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy(
        F.col("row").dropFields("text").cast("string")
    )
    return (
        matched_df.withColumn("repeat", F.row_number().over(dedup_window))
        .filter("repeat = 1")
        .select("row.*")
    )


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniform pseudorandom value in [0, 1) that is stable across retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)

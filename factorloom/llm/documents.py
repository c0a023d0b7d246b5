"""Document keys and helpers for joining results back to their source documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorloom.operators.joins import deduplicate_by_key, broadcast_if_small

MAX_BROADCAST_BYTES = 16 * 1024 * 1024


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Build a join key from `doc_id` and a text hash, so joins work even when ids are null or not unique."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `document` key and `text`, replacing null text with an empty string."""
    return docs.select(document_key().alias("document"), text_or_empty().alias("text"))


def measured(df: DataFrame) -> DataFrame:
    """Broadcast `df` if it is small enough, to avoid shuffling full document text in a join."""
    return broadcast_if_small(df, MAX_BROADCAST_BYTES)


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select the `document` key and nest all columns in a `row` struct to avoid clashes with intermediate columns."""
    return docs.select(document_key().alias("document"), F.struct("*").alias("row"))


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows whose key appears in the `document` column of `keys`, preserving all columns."""
    return (
        select_keyed_rows(docs)
        .join(measured(keys.select("document")), "document", "left_anti")
        .select("row.*")
    )


def select_distinct_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one full row per document key in `keys`, keeping the row that sorts first when cast to a string."""
    matched = select_keyed_rows(docs).join(
        measured(keys.select("document")), "document", "left_semi"
    )
    return deduplicate_by_key(
        matched, ["document"], [F.col("row").cast("string")]
    ).select("row.*")

"""Helpers for reading document text and joining small lookup tables to documents without shuffling the text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, make_valid_utf8

from fanpulse.operators.skew import skew_join
from fanpulse.scratch import materialize_with_metrics

MAX_BROADCAST_BYTES = 32 << 20
# Estimated size of a row of a few numeric columns in a broadcast hash table.
ROW_BYTES = 48


def drop_null_doc_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null `doc_id`."""
    return docs.filter(col("doc_id").isNotNull())


def sanitize_text() -> Column:
    """Return `text` with nulls replaced by an empty string and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def texts(docs: DataFrame, text_type: str = "binary") -> DataFrame:
    """Select non-null `doc_id` and sanitized `text`, with the text cast to UTF-8 bytes or a string."""
    return drop_null_doc_ids(docs).select(
        col("doc_id").cast("long"), sanitize_text().cast(text_type).alias("text")
    )


def materialize_lookup(lookup: DataFrame, further_bytes: Column | int = 0) -> DataFrame:
    """Materialize a lookup for joining with a large table, adding a broadcast hint if it is small enough.

    `further_bytes` is the per-row size of array and string columns. Above `MAX_BROADCAST_BYTES` the join shuffles.
    """
    materialized, can_broadcast = _materialize_and_check_size(lookup, further_bytes)
    return broadcast(materialized) if can_broadcast else materialized


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    how: str = "inner",
    further_bytes: Column | int = 0,
) -> DataFrame:
    """Join a lookup table on a potentially skewed key.

    Small lookups are broadcast, as in `materialize_lookup`; larger ones use a salted join.
    """
    materialized, can_broadcast = _materialize_and_check_size(lookup, further_bytes)
    return (
        df.join(broadcast(materialized), join_key, how)
        if can_broadcast
        else skew_join(df, materialized, [join_key], how)
    )


def _materialize_and_check_size(
    lookup: DataFrame, further_bytes: Column | int
) -> tuple[DataFrame, bool]:
    materialized, metrics = materialize_with_metrics(
        lookup, size=F.sum(lit(ROW_BYTES).cast("long") + further_bytes)
    )
    return materialized, (metrics["size"] or 0) <= MAX_BROADCAST_BYTES


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join the documents against `rejected` on `doc_id`, keeping all of their columns."""
    rejected_ids = materialize_lookup(rejected.select("doc_id"))
    return drop_null_doc_ids(docs).join(
        rejected_ids, docs["doc_id"] == rejected_ids["doc_id"], "left_anti"
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name

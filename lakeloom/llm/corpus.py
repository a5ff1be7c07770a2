"""Helpers for selecting, deduplicating and filtering documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    length,
    make_valid_utf8,
    max_by,
    struct,
    to_json,
)

from lakeloom.functions.common import coalesce_string, quote_name
from lakeloom.sources.scratch import materialise_and_count

# Broadcast threshold for rows of one or two numeric columns (about 30 MB as a hash table).
BROADCAST_ROWS = 500_000


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select (doc_id, text) and `extra_cols`. Null text becomes empty, and invalid UTF-8 becomes U+FFFD."""
    text = make_valid_utf8(coalesce_string(col("text").cast("string")))
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Return one row per key, keeping the row with the longest JSON form and dropping null keys.

    Only the keys and the rows with duplicate keys are shuffled.
    """
    df = df.filter(isnotnull(key))
    duplicate_keys = (
        df.groupBy(key)
        .agg((F.count("*") > 1).alias("again"))
        .filter("again")
        .select(key)
    )
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys = broadcast_if_small(duplicate_keys)
    row_struct = struct(*map(quote_name, df.columns))
    row_json = to_json(row_struct)
    longest_row = max_by(row_struct, struct(length(row_json), row_json))
    deduplicated = (
        df.join(duplicate_keys, key, "left_semi")
        .groupBy(key)
        .agg(longest_row.alias("row"))
    )
    return deduplicated.select("row.*").unionByName(
        df.join(duplicate_keys, key, "left_anti")
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialise `df` and add a broadcast hint if it has at most `BROADCAST_ROWS` rows.

    Intended for one or two numeric columns joined to documents, where broadcasting avoids shuffling the text.
    """
    materialised, count = materialise_and_count(df)
    return broadcast(materialised) if count <= BROADCAST_ROWS else materialised


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded_df`, preserving all columns."""
    remaining = docs.join(
        broadcast_if_small(excluded_df.select("doc_id")), "doc_id", "left_anti"
    )
    return remaining.select(*map(quote_name, docs.columns))

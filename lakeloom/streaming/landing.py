"""Ingest raw streams into date-partitioned tables without dropping late-arriving rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from lakeloom.functions.layouts import Layout
from lakeloom.operators.frames import cached
from lakeloom.operators.partitions import collect_partitions
from lakeloom.operators.profiling import invalid_key_reason
from lakeloom.operators.tables import create_table
from lakeloom.operators.upsert import insert_if_absent
from lakeloom.sources.workspace import Workspace
from lakeloom.streaming.sinks import AppendOnlySink, for_each_batch


def ingest_stream(
    stream_df: DataFrame, layout: Layout, target: Workspace
) -> DataStreamWriter:
    """Append rows to their partitions, quarantining those with invalid partition keys with a `reason`."""
    validated_df = stream_df.withColumn("reason", invalid_key_reason(layout))
    valid_sink = AppendOnlySink(stream_df, target, layout.keys)
    quarantine_sink = AppendOnlySink(
        validated_df, target.companion("quarantine"), ["reason"]
    )

    def write_batch(batch_df: DataFrame, batch_key: str) -> None:
        valid_sink.write(
            batch_df.filter(col("reason").isNull()).drop("reason"), batch_key
        )
        quarantine_sink.write(batch_df.filter(col("reason").isNotNull()), batch_key)

    return for_each_batch(validated_df, target, write_batch)


def ingest_deduplicated(
    stream_df: DataFrame, layout: Layout, target: Workspace
) -> DataStreamWriter:
    """Append rows that have valid partition keys and are not already in the table.

    Rows are deduplicated against the target's partitions instead of streaming state. No watermark
    is needed to bound state size, so duplicates are detected however late they arrive.
    """
    table = create_table(
        stream_df.sparkSession, target.table, stream_df.schema, layout.keys, target.data
    )

    def write_batch(batch_df: DataFrame, _batch_key: str) -> None:
        with cached(batch_df) as cached_df:
            insert_if_absent(
                cached_df,
                table,
                cached_df.columns,
                collect_partitions(cached_df, layout.keys),
            )

    return for_each_batch(stream_df.filter(layout.has_period()), target, write_batch)

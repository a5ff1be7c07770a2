"""Streaming table sinks with exactly-once semantics.

Spark replays the micro-batch that was in progress when a stream stopped, so every sink here is
idempotent: the table is the same whether a batch is written once, twice, or retried after a partial write.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from lakeloom.functions.layouts import in_partitions
from lakeloom.operators.partitions import (
    append_rows,
    overwrite_partitions,
    collect_partitions,
)
from lakeloom.operators.tables import create_table
from lakeloom.sources import files
from lakeloom.sources.catalog import refresh_and_read_table
from lakeloom.sources.workspace import Workspace

BATCH_KEY_COLUMN = "_stream_batch"


def for_each_batch(
    stream_df: DataFrame, target: Workspace, write_fn: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Return a writer that checkpoints in the target's workspace and calls `write_fn(batch_df, batch_key)`.

    The batch key is stable across replays and unique across batches and streams. Set a trigger on
    the writer and start it, or pass it to `drain`.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_fn(batch_df, f"{query_id}-{batch_id}")

    checkpoint_path = target.path("temp", "checkpoint")
    return stream_df.writeStream.option(
        "checkpointLocation", checkpoint_path
    ).foreachBatch(write_batch)


def drain(writer: DataStreamWriter) -> None:
    """Process all data available since the last checkpoint, then stop the query."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


class AppendOnlySink:
    """Appends each batch to a partitioned table exactly once, preserving duplicate rows in the source.

    Each row stores its batch key in `BATCH_KEY_COLUMN`. A new batch is appended; a replayed batch
    overwrites its partitions, replacing any rows written by the earlier attempt.
    """

    def __init__(
        self, template_df: DataFrame, target: Workspace, keys: Sequence[str]
    ) -> None:
        schema = template_df.withColumn(BATCH_KEY_COLUMN, lit("")).schema
        self._table = create_table(
            template_df.sparkSession, target.table, schema, keys, target.data
        )
        self._last_begun = target.path("temp", "last_batch_begun")

    def write(self, df: DataFrame, batch_key: str) -> None:
        """Write a batch idempotently. Every row must have values for the table's partition keys."""
        spark, table = df.sparkSession, self._table
        tagged_df = df.withColumn(BATCH_KEY_COLUMN, lit(batch_key))
        last_started_key = files.exists(spark, self._last_begun) and files.read_text(
            spark, self._last_begun
        )
        if last_started_key != batch_key:
            files.write_text(spark, self._last_begun, batch_key)
            append_rows(tagged_df, table)
            return
        partition_filter = in_partitions(
            table.partition_keys, collect_partitions(df, table.partition_keys)
        )
        retained_df = refresh_and_read_table(spark, table.name).filter(
            partition_filter & (col(BATCH_KEY_COLUMN) != batch_key)
        )
        overwrite_partitions(retained_df.unionByName(tagged_df), table)

"""Incremental reloads that keep a load job's target table up to date with its streaming sources."""

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import collect_set
from pyspark.sql.streaming import DataStreamWriter

from lakeloom.errors import LoadFailed, UnsafeLocation
from lakeloom.functions.dates import DateRange
from lakeloom.operators.partitions import collect_partitions
from lakeloom.operators.profiling import Source
from lakeloom.plans.job import LoadJob
from lakeloom.plans.loader import create_target, run_load
from lakeloom.session import settings
from lakeloom.sources import files
from lakeloom.sources.workspace import Database, Workspace
from lakeloom.streaming.sinks import AppendOnlySink, for_each_batch

_ARRIVAL_SCHEMA = "table_name string, key_text string"

# AQE would otherwise prune an empty stage from the plan, and its observed metrics would be lost.
_OBSERVE_EMPTY_BATCHES = {
    "spark.sql.adaptive.optimizer.excludedRules": "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
}


def reload_on_arrival(
    streams: Sequence[Source], job: LoadJob, days: DateRange
) -> list[DataStreamWriter]:
    """Ingest each stream into the table that the job's SQL template reads, and reload the affected periods.

    The landing tables are created in the job's source database. A stream-stream join would need
    either unbounded state or a watermark; reloading whole periods from partitioned tables needs
    neither. A row from a monthly source affects every day of its month.

    Returns one writer per source, followed by a writer that triggers reloads from their log of
    updated partitions; drain them in that order. Each source has its own stream because Spark does
    not push filters down into a micro-batch, so filtering for one source would scan them all.
    """
    spark = streams[0].rows.sparkSession
    landing_db = Database(job.target.root, job.default_db).create(spark)
    arrival_log = job.target.path("temp", "arrivals")
    files.make_folder(spark, arrival_log)
    writers = [
        _ingest_source(source, days, landing_db.workspace(source.name), arrival_log)
        for source in streams
    ]
    create_target(spark, job)

    def get_source_partitions(period: date) -> set[tuple[str, str]]:
        return {
            (source.name, "/".join(source.layout.values(period))) for source in streams
        }

    def reload_affected_periods(batch_df: DataFrame, _batch_key: str) -> None:
        updated = set(collect_partitions(batch_df, ["table_name", "key_text"]))
        affected = [
            period
            for period in job.layout.grain.periods(*days)
            if get_source_partitions(period) & updated
        ]
        run = run_load(batch_df.sparkSession, job, periods=affected)
        if run.failures:
            raise LoadFailed(
                f"The batch must be repeated: {run.failures[0].error_message}"
            )

    arrivals_df = spark.readStream.schema(_ARRIVAL_SCHEMA).json(arrival_log)
    return [*writers, for_each_batch(arrivals_df, job.target, reload_affected_periods)]


def _ingest_source(
    source: Source, days: DateRange, target: Workspace, arrival_log: str
) -> DataStreamWriter:
    """Return a writer that appends the source to its table. A batch commits only after its partitions are logged."""
    spark = source.rows.sparkSession
    if files.contains_data(spark, target.data) and not files.exists(
        spark, target.path("temp", "checkpoint")
    ):
        raise UnsafeLocation(
            f"{target.table} has rows but no checkpoint of its own, so they would land twice"
        )
    sink = AppendOnlySink(source.rows, target, source.layout.keys)

    def write_batch(batch_df: DataFrame, batch_key: str) -> None:
        metrics = Observation()
        with settings(batch_df.sparkSession, _OBSERVE_EMPTY_BATCHES):
            sink.write(
                batch_df.observe(
                    metrics, collect_set(source.layout.key_text()).alias("touched")
                ),
                batch_key,
            )
        lines = (
            json.dumps({"table_name": source.name, "key_text": key})
            for key in metrics.get["touched"]
        )
        files.write_new_text_file(spark, arrival_log, "\n".join(lines))

    return for_each_batch(source.within(days), target, write_batch)

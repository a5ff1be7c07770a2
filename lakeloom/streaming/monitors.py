"""Streaming queries that maintain summary tables of source arrivals, registrations and logs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count,
    count_if,
    date_format,
    hour,
    struct,
    timestamp_add,
    to_date,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lakeloom.functions.dates import DateRange
from lakeloom.functions.logs import is_error
from lakeloom.operators import logs
from lakeloom.operators.frames import cached
from lakeloom.operators.profiling import (
    Source,
    get_first_arrivals_per_day,
    get_first_arrivals,
)
from lakeloom.operators.tables import create_table, save_report
from lakeloom.operators.upsert import IncrementalAggregate
from lakeloom.sources.workspace import Workspace
from lakeloom.streaming.sinks import for_each_batch

_READY_DAYS_SCHEMA = "anomesdia string, ready_at timestamp_ntz, last_source string"


def monitor_readiness(
    sources: Sequence[Source], date_range: DateRange, target: Workspace
) -> DataStreamWriter:
    """Maintain a table of days with data from all sources, with the ready time and last source to arrive.

    Streaming state holds one timestamp per source partition, so it is bounded by the number of dates.
    """
    spark = sources[0].rows.sparkSession
    schema = StructType.fromDDL(_READY_DAYS_SCHEMA)
    create_table(spark, target.table, schema, (), target.data)

    def get_ready_days(first_arrivals_df: DataFrame) -> DataFrame:
        arrivals = collect_list(struct("opened_at", "table_name"))
        last_arrivals = F.filter(
            "arrivals", lambda arrival: arrival.opened_at == col("ready_at")
        )
        return (
            get_first_arrivals_per_day(first_arrivals_df, sources, date_range)
            .groupBy(date_format("period", "yyyyMMdd").alias("anomesdia"))
            .agg(
                F.max("opened_at").alias("ready_at"),
                count("opened_at").alias("opened"),
                arrivals.alias("arrivals"),
            )
            .filter(col("opened") == len(sources))
            .select(
                "anomesdia",
                "ready_at",
                array_min(last_arrivals["table_name"]).alias("last_source"),
            )
        )

    def write_batch(batch_df: DataFrame, _batch_key: str) -> None:
        with cached(batch_df) as first_arrivals_df:
            # Force a full read: a partition commits state only when fully consumed, which a join may not do.
            first_arrivals_df.count()
            save_report(get_ready_days(first_arrivals_df), target)

    return for_each_batch(
        get_first_arrivals(sources, date_range), target, write_batch
    ).outputMode("complete")


def merge_stream(
    facts_df: DataFrame, summary: IncrementalAggregate
) -> DataStreamWriter:
    """Merge each micro-batch of a stream into a summary table."""
    summary.create(facts_df)
    return for_each_batch(
        facts_df, summary.target, lambda batch_df, _batch_key: summary.merge(batch_df)
    )


def hourly_event_summary(target: Workspace) -> IncrementalAggregate:
    """Define an aggregate of event, error and affected run counts per table and hour, partitioned by day."""
    return IncrementalAggregate(
        target,
        identity=["run_id", "window_start"],
        keys=["target_table", "window_start"],
        measures={
            "event_count": (F.sum, col("events")),
            "error_count": (F.sum, col("errors")),
            "affected_runs": (F.sum, (col("errors") > 0).cast("int")),
        },
        bucket=to_date("window_start").cast("string"),
        time="window_start",
    )


def count_hourly_events(
    log_files_df: DataFrame, summary: IncrementalAggregate
) -> DataStreamWriter:
    """Keep `hourly_event_summary` up to date. A late-arriving file updates only the days it covers."""
    event_time = col("event_time")
    hour_start = timestamp_add(
        "HOUR", hour(event_time), to_date(event_time).cast("timestamp_ntz")
    )

    def count_events_per_run(files_df: DataFrame) -> DataFrame:
        events_df = (
            logs.events(files_df)
            .filter(event_time.isNotNull())
            .withColumn("window_start", hour_start)
        )
        return events_df.groupBy("run_id", *summary.keys).agg(
            count("*").alias("events"),
            count_if(is_error(col("log_level"))).alias("errors"),
        )

    summary.create(count_events_per_run(log_files_df))

    def write_batch(batch_df: DataFrame, _batch_key: str) -> None:
        with cached(count_events_per_run(batch_df)) as counts_df:
            summary.merge(counts_df)

    return for_each_batch(log_files_df, summary.target, write_batch)

"""Streaming jobs. Each processes all available files, stops, and returns its output table.

Checkpoints are stored in the table's workspace, so rerunning a job with the same `database` resumes
from the last checkpoint, whether the previous run finished or was killed.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lakeloom.functions.dates import DateRange
from lakeloom.jobs.common import DAILY, SOURCE_DAYS, backfill_window, read_raw_sources
from lakeloom.jobs.customer_view import SOURCES, customer_view_job
from lakeloom.operators import registry
from lakeloom.operators.tables import save_report
from lakeloom.sources.catalog import refresh_and_read_table
from lakeloom.sources.inputs import SOURCE_LAYOUTS, stream_input
from lakeloom.sources.workspace import Database, open_database
from lakeloom.streaming import landing, monitors
from lakeloom.streaming.revision import reload_on_arrival
from lakeloom.streaming.sinks import BATCH_KEY_COLUMN, drain


def stream_clickstream_landing(
    spark: SparkSession, input_dir: str, database: Database | None = None
) -> DataFrame:
    """Ingest page views exactly once into year/month/day partitions, quarantining rows with invalid keys."""
    target = open_database(spark, database).workspace("landed_clicks")
    clicks = stream_input(spark, input_dir, "clickstream")
    drain(landing.ingest_stream(clicks, SOURCE_LAYOUTS["clickstream"], target))
    return refresh_and_read_table(spark, target.table).drop(BATCH_KEY_COLUMN)


def stream_approved_sales(
    spark: SparkSession, input_dir: str, database: Database | None = None
) -> DataFrame:
    """Ingest approved sales, deduplicating redelivered rows regardless of how late they arrive."""
    target = open_database(spark, database).workspace("streamed_approved_sales")
    approved_sales = (
        stream_input(spark, input_dir, "vendas_raw")
        .filter(col("status") == "APROVADA")
        .select(
            "id_transacao",
            "id_cliente",
            "valor_venda",
            "categoria_produto",
            "anomesdia",
        )
    )
    drain(landing.ingest_deduplicated(approved_sales, DAILY, target))
    return refresh_and_read_table(spark, target.table)


def stream_customer_view(
    spark: SparkSession,
    input_dir: str,
    database: Database | None = None,
    days: DateRange = SOURCE_DAYS,
) -> DataFrame:
    """Update the customer view as source data arrives, reloading partitions affected by late rows."""
    database = open_database(spark, database)
    job = replace(
        customer_view_job(database, backfill_window(days)),
        target=database.workspace("streamed_customer_view"),
        source_db=f"{database.name}_landed",
    )
    for writer in reload_on_arrival(
        read_raw_sources(spark, input_dir, SOURCES, stream_input), job, days
    ):
        drain(writer)
    return refresh_and_read_table(spark, job.target.table)


def stream_source_readiness(
    spark: SparkSession,
    input_dir: str,
    database: Database | None = None,
    days: DateRange = SOURCE_DAYS,
) -> DataFrame:
    """Record when each daily partition of the customer view became ready to load."""
    target = open_database(spark, database).workspace("ready_days")
    streams = read_raw_sources(spark, input_dir, SOURCES, stream_input)
    drain(monitors.monitor_readiness(streams, days, target))
    return refresh_and_read_table(spark, target.table)


def stream_partition_registry(
    spark: SparkSession, input_dir: str, database: Database | None = None
) -> DataFrame:
    """Update each table's partition count and latest write as partition registrations arrive."""
    target = open_database(spark, database).workspace("table_activity")
    registry_state = registry.partition_registry(target.companion("partitions"))
    drain(
        monitors.merge_stream(
            stream_input(spark, input_dir, "catalog_partitions"), registry_state
        )
    )
    registry_state.compact(spark)
    return save_report(
        registry.summarise_table_activity(registry_state.read(spark)), target
    )


def stream_log_error_windows(
    spark: SparkSession, input_dir: str, database: Database | None = None
) -> DataFrame:
    """Count events per table and hour as logs arrive, and return the hourly windows with errors."""
    hourly_summary = monitors.hourly_event_summary(
        open_database(spark, database).workspace("hourly_events")
    )
    drain(
        monitors.count_hourly_events(
            stream_input(spark, input_dir, "log_files"), hourly_summary
        )
    )
    hourly_summary.compact(spark)
    error_windows = hourly_summary.read(spark).filter(col("error_count") > 0)
    return error_windows.select(
        "target_table", "window_start", "event_count", "error_count", "affected_runs"
    )

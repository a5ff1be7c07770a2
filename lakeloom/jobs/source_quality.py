"""Data quality checks and profiling for raw sources, to run before downstream loads."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from lakeloom.functions.dates import DateRange
from lakeloom.jobs.common import BILLING_MONTHS, SOURCE_DAYS, read_raw_sources
from lakeloom.operators import profiling, sketches
from lakeloom.operators.frames import union_all
from lakeloom.operators.runs import SUCCESS
from lakeloom.operators.tables import save_report
from lakeloom.plans.journal import recorded_run
from lakeloom.sources.inputs import SOURCE_LAYOUTS, read_input
from lakeloom.sources.scans import get_scanned_partitions
from lakeloom.sources.workspace import Database, open_database

_DAILY_SOURCES = ("pedidos", "logistica", "clickstream", "vendas_raw")

# Each source's join key in the customer view.
_JOIN_COLUMNS = {
    "pedidos": "cliente_id",
    "faturamento": "cliente_id",
    "logistica": "pedido_id",
    "clickstream": "cliente_id",
}


def partition_row_counts(
    spark: SparkSession,
    input_dir: str,
    database: Database | None = None,
    days: DateRange = SOURCE_DAYS,
    months: DateRange = BILLING_MONTHS,
) -> DataFrame:
    """Save the row count of every expected source partition, including empty ones.

    The job is recorded as a run, with its status, elapsed time and bytes scanned.
    """
    target = open_database(spark, database).workspace("partition_row_counts")
    source_ranges = [
        (read_raw_sources(spark, input_dir, _DAILY_SOURCES), days),
        (read_raw_sources(spark, input_dir, ["faturamento"]), months),
    ]
    with recorded_run(spark, target, {"job_name": "partition row counts"}) as run:
        start_time = time.monotonic()
        counts = union_all(
            profiling.count_partition_rows(*args) for args in source_ranges
        )
        saved_counts = save_report(counts, target)
        elapsed = round(time.monotonic() - start_time, 3)
        scanned_bytes = sum(
            partition.bytes for partition in get_scanned_partitions(counts)
        )
        run.add_result("all", SUCCESS, elapsed_sec=elapsed, scanned_bytes=scanned_bytes)
    return saved_counts.drop("period")


def late_arrival_profile(
    spark: SparkSession, input_dir: str, days: DateRange = SOURCE_DAYS
) -> DataFrame:
    """Profile each daily source's arrival delays to help choose a job's lag and reprocessing range."""
    return profiling.compute_arrival_delays(
        read_raw_sources(spark, input_dir, _DAILY_SOURCES), days
    )


def partition_volume_anomalies(
    spark: SparkSession, input_dir: str, days: DateRange = SOURCE_DAYS
) -> DataFrame:
    """Classify each daily source partition as empty, anomalous relative to recent volume, or normal."""
    return profiling.detect_volume_anomalies(
        read_raw_sources(spark, input_dir, _DAILY_SOURCES), days
    )


def unloadable_rows_quarantine(
    spark: SparkSession, input_dir: str, database: Database | None = None
) -> DataFrame:
    """Quarantine source rows whose partition key matches no load window, and count them per key."""
    invalid_rows = profiling.unloadable_rows(
        read_raw_sources(spark, input_dir, SOURCE_LAYOUTS)
    )
    quarantine = save_report(
        invalid_rows, open_database(spark, database).workspace("unloadable_rows")
    )
    return quarantine.groupBy("table_name", "key_text", "reason").agg(
        count("*").alias("row_count")
    )


def approx_partition_customers(
    spark: SparkSession, input_dir: str, days: DateRange = SOURCE_DAYS
) -> DataFrame:
    """Count clickstream rows and approximate distinct customers per day, per month and overall."""
    [clicks] = read_raw_sources(spark, input_dir, ["clickstream"])
    estimates = sketches.approx_distinct_per_period(clicks, "cliente_id", days)
    return estimates.withColumnRenamed("estimate", "approx_customers")


def hot_join_keys(
    spark: SparkSession, input_dir: str, share: float = 0.01
) -> DataFrame:
    """Find skewed join keys that make up a large share of a source and would fan out the customer view."""
    join_keys = {
        name: read_input(spark, input_dir, name).select(c)
        for name, c in _JOIN_COLUMNS.items()
    }
    return sketches.find_heavy_hitters(join_keys, share).withColumnRenamed(
        "rows", "approx_rows"
    )

"""Reload only the partitions with newly ingested source rows, including late-arriving data."""

import json
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakeloom.functions.dates import timestamp_ntz_literal
from lakeloom.functions.layouts import Layout
from lakeloom.plans.job import LoadJob
from lakeloom.plans.journal import Run
from lakeloom.plans.loader import run_load
from lakeloom.sources import files
from lakeloom.sources.catalog import describe_table, read_table, table_exists


@dataclass(frozen=True)
class Bookmark:
    """Incremental load state: `current` periods include all source rows ingested before `read_before`."""

    read_before: datetime
    current: frozenset[date] = frozenset()


def catch_up(
    spark: SparkSession,
    job: LoadJob,
    source_table: str,
    as_of: date,
    ingestion_time_col: str = "ingested_at",
) -> Run:
    """Reload the periods in the job's window that have new rows in `source_table` since the last call.

    Periods that are new to the window or previously failed are always loaded. New rows must have a
    later `ingestion_time_col` value than every row present at the last call. The bookmark advances
    only after the load.
    """
    path = job.target.path("configuration", f"bookmark_{source_table}.json")
    is_first_run = not (
        files.exists(spark, path) and table_exists(spark, job.target.table)
    )
    bookmark = Bookmark(datetime.min) if is_first_run else _read_bookmark(spark, path)

    source_layout = Layout.of(*describe_table(spark, source_table).partition_keys)
    window = job.window.periods(job.layout.grain, as_of)
    source_periods = {
        period: _source_periods(job.layout, source_layout, period) for period in window
    }
    latest_ingestion_times = dict(
        read_table(spark, source_table)
        .filter(source_layout.covers(set().union(*source_periods.values())))
        .filter(col(ingestion_time_col) >= timestamp_ntz_literal(bookmark.read_before))
        .groupBy(*source_layout.keys)
        .agg(F.max(ingestion_time_col).cast("timestamp_ntz").alias("newest"))
        .select(source_layout.period(), "newest")
        .collect()
    )
    stale_periods = [
        p
        for p in window
        if p not in bookmark.current
        or latest_ingestion_times.keys() & source_periods[p]
    ]
    run = run_load(spark, job, as_of, periods=stale_periods)

    failed_partitions = {result.partition_value for result in run.failures}
    watermarks = (
        timestamp + timedelta(microseconds=1)
        for timestamp in latest_ingestion_times.values()
    )
    new_bookmark = Bookmark(
        max(watermarks, default=bookmark.read_before),
        frozenset(
            period
            for period in window
            if "/".join(job.layout.values(period)) not in failed_partitions
        ),
    )
    _write_bookmark(spark, path, new_bookmark)
    return run


def _source_periods(
    target_layout: Layout, source_layout: Layout, period: date
) -> list[date]:
    next_period = target_layout.grain.start(target_layout.grain.number(period) + 1)
    return source_layout.grain.periods(period, next_period - timedelta(days=1))


def _read_bookmark(spark: SparkSession, path: str) -> Bookmark:
    state = json.loads(files.read_text(spark, path))
    current_periods = frozenset(map(date.fromisoformat, state["current"]))
    return Bookmark(datetime.fromisoformat(state["read_before"]), current_periods)


def _write_bookmark(spark: SparkSession, path: str, bookmark: Bookmark) -> None:
    state = {"read_before": bookmark.read_before, "current": sorted(bookmark.current)}
    files.write_text(spark, path, json.dumps(state, default=str))

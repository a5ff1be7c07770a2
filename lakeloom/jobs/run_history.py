"""Archive, reporting and prediction jobs based on run history."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from lakeloom.functions.common import clean_name, coalesce_string, coalesce_array
from lakeloom.functions.dates import timestamp_ntz_literal
from lakeloom.jobs.common import LAST_MERGE, read_jobs
from lakeloom.operators import incidents, models, retries, runs, sketches
from lakeloom.operators.definitions import get_configured_targets
from lakeloom.operators.run_reports import summarise_by_owner, with_reports
from lakeloom.operators.tables import save_report
from lakeloom.sources import history
from lakeloom.sources.inputs import read_input, read_inputs
from lakeloom.sources.workspace import Database, open_database

_HISTORY_INPUTS = ("run_records", "partition_results")
_TRAIN_BEFORE = date(2024, 2, 23)


def _split(records: DataFrame, cutoff_date: date) -> tuple[DataFrame, DataFrame]:
    is_before_cutoff = col("start_at") < timestamp_ntz_literal(cutoff_date)
    return records.filter(is_before_cutoff), records.filter(~is_before_cutoff)


def run_records_archive(
    spark: SparkSession,
    input_dir: str,
    database: Database | None = None,
    last_merge: date = LAST_MERGE,
) -> DataFrame:
    """Append runs to a nested JSON archive in two batches split at `last_merge`, and read it back.

    Runs that are already archived are skipped.
    """
    records, results = read_inputs(spark, input_dir, *_HISTORY_INPUTS)
    archive_path = open_database(spark, database).workspace("run_archive").data
    archived_ids = history.read_records(spark, archive_path).select("run_id")
    for batch in _split(records.join(archived_ids, "run_id", "left_anti"), last_merge):
        history.append_records(runs.build_nested_records(batch, results), archive_path)
    return history.read_records(spark, archive_path).select(
        "run_id",
        "execution_id",
        "target_table",
        "parameters.partition_name",
        "parameters.job_owner",
        "start_at",
        "end_at",
        coalesce_array("lineage.upstream_sources.source_table").alias("source_tables"),
        "metrics.success_count",
        "metrics.failed_count",
    )


def run_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return success and failure counts, partitions processed and durations for each run."""
    records, results = read_inputs(spark, input_dir, *_HISTORY_INPUTS)
    return runs.with_metrics(runs.normalise_target_names(records), results).select(
        "run_id",
        "target_table",
        "metrics.*",
        runs.wall_clock_seconds().cast("double").alias("wall_seconds"),
    )


def run_reports(
    spark: SparkSession, input_dir: str, database: Database | None = None
) -> DataFrame:
    """Render a Markdown report for each run and save the reports as a table and as text files."""
    target = open_database(spark, database).workspace("run_reports")
    reports = with_reports(*read_inputs(spark, input_dir, *_HISTORY_INPUTS))
    saved_reports = save_report(
        reports.select(
            "run_id", "global_status", "loaded_partitions", "errors", "report"
        ),
        target,
    )
    saved_reports.select("report").write.text(target.path("reports", uuid.uuid4().hex))
    return saved_reports


def latest_run(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest run for each target table, including configured tables with no runs."""
    targets = get_configured_targets(read_jobs(spark, input_dir))
    return runs.get_latest_runs(read_input(spark, input_dir, "run_records"), targets)


def partition_state_merge(
    spark: SparkSession,
    input_dir: str,
    database: Database | None = None,
    last_merge: date = LAST_MERGE,
) -> DataFrame:
    """Merge runs into the stored per-partition load state in two batches split at `last_merge`."""
    records, results = read_inputs(spark, input_dir, *_HISTORY_INPUTS)
    state = retries.partition_state(
        open_database(spark, database).workspace("partition_state")
    )
    earlier_runs, later_runs = _split(records, last_merge)
    state.merge(retries.get_load_attempts(earlier_runs, results))
    state.compact(spark)
    state.merge(retries.get_load_attempts(later_runs, results))
    return retries.get_retry_states(state.read(spark))


def retry_ranges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the fewest backfill ranges, as job arguments, covering all partitions whose last load failed."""
    return retries.compute_retry_ranges(
        retries.get_load_attempts(*read_inputs(spark, input_dir, *_HISTORY_INPUTS))
    )


def failure_streaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each table's streaks of consecutive failed runs and when it recovered."""
    return incidents.find_failure_streaks(
        *read_inputs(spark, input_dir, *_HISTORY_INPUTS)
    )


def overlapping_runs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return runs that started while another run was still writing to the same table."""
    return incidents.overlaps(read_input(spark, input_dir, "run_records"))


def owner_run_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarise runs, failures, elapsed time and bytes scanned per owning team and day."""
    return summarise_by_owner(*read_inputs(spark, input_dir, *_HISTORY_INPUTS))


def approx_load_time_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 partition load times per day and partition layout."""
    loads = runs.get_timed_loads(*read_inputs(spark, input_dir, *_HISTORY_INPUTS))
    group_cols = [
        to_date("start_at").alias("run_date"),
        coalesce_string(clean_name("partition_name")).alias("partition_name"),
    ]
    probabilities = {"p50_sec": 0.5, "p95_sec": 0.95, "p99_sec": 0.99}
    quantiles = sketches.approx_quantiles(
        loads, group_cols, "elapsed_sec", probabilities
    )
    return quantiles.withColumnsRenamed({"count": "line_count", "max": "max_sec"})


def load_time_model(
    spark: SparkSession, input_dir: str, train_before: date = _TRAIN_BEFORE
) -> DataFrame:
    """Predict the duration of each recent partition load with a model trained on earlier loads."""
    return models.predict_load_times(
        *read_inputs(spark, input_dir, *_HISTORY_INPUTS), train_before
    )


def run_failure_model(
    spark: SparkSession, input_dir: str, train_before: date = _TRAIN_BEFORE
) -> DataFrame:
    """Predict each recent run's failure probability at start time with a model trained on earlier runs."""
    return models.predict_failures(
        *read_inputs(spark, input_dir, *_HISTORY_INPUTS), train_before
    )

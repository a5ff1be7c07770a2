"""Transformations for run records, their result rows and their aggregated metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    col,
    count,
    count_if,
    lit,
    map_from_arrays,
    struct,
    when,
)

from lakeloom.functions.common import clean_name, coalesce_zero
from lakeloom.functions.dates import seconds_between
from lakeloom.operators.frames import last_by
from lakeloom.operators.joins import splittable_join

# Result row statuses. Anything other than SUCCESS or FIRST_LOAD counts as a failure.
SUCCESS = "Success"
FIRST_LOAD = "First Load"
FAILED = "Failed"

RUN_ORDER = ("start_at", "run_id")


def normalise_target_names(df: DataFrame) -> DataFrame:
    """Normalise `target_table` in run records or logs so that names can be compared."""
    return df.withColumn("target_table", clean_name("target_table"))


def is_success() -> Column:
    """Return whether a result row represents a successfully written partition."""
    return col("status").isin(SUCCESS, FIRST_LOAD)


def finite_elapsed() -> Column:
    """Return `elapsed_sec`, or null if it is NaN or infinite."""
    return when(F.abs("elapsed_sec") < float("inf"), col("elapsed_sec"))


def deduplicate_results(results_df: DataFrame, *columns: str) -> DataFrame:
    """Select distinct `run_id`, `seq`, `status` and `columns`, since a report may be written twice."""
    return results_df.select("run_id", "seq", "status", *columns).distinct()


def get_timed_loads(
    runs_df: DataFrame, results_df: DataFrame, *columns: str
) -> DataFrame:
    """Return successful result rows with a finite elapsed time, joined to their runs."""
    timed_df = results_df.filter(is_success() & finite_elapsed().isNotNull())
    return splittable_join(
        deduplicate_results(timed_df, "elapsed_sec", *columns), runs_df, ["run_id"]
    )


def with_failed_flag(runs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Add a `failed` column that is true if any of the run's result rows is a failure."""
    failed_runs_df = (
        results_df.filter(~is_success())
        .select("run_id", lit(True).alias("failed"))
        .distinct()
    )
    return runs_df.join(failed_runs_df, "run_id", "left").withColumn(
        "failed", col("failed").isNotNull()
    )


def aggregate_latest_runs(runs_df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return each target's `run_count` with the ID, start time and given columns of its latest run."""
    return (
        normalise_target_names(runs_df)
        .groupBy("target_table")
        .agg(
            last_by(RUN_ORDER, *columns).alias("newest"), count("*").alias("run_count")
        )
        .select("target_table", "newest.*", "run_count")
    )


def get_latest_runs(runs_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Return the latest run per `target_table`, including tables in `targets_df` that have never run."""
    source_count = array_size("upstream_sources").alias("source_count")
    latest_df = aggregate_latest_runs(runs_df, "execution_id", "end_at", source_count)
    return latest_df.join(targets_df, "target_table", "full").select(
        "target_table",
        "run_id",
        "execution_id",
        "start_at",
        "end_at",
        coalesce_zero("source_count").alias("source_count"),
        coalesce_zero("run_count").alias("run_count"),
    )


def with_metrics(runs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Add a `metrics` struct with success, failure and total counts and the total duration in seconds."""
    elapsed = finite_elapsed()
    # Sum as decimal so the total is independent of row order and ties round deterministically.
    fits_decimal = F.abs(elapsed) < 1e15
    decimal_sum = F.sum(when(fits_decimal, elapsed.try_cast("decimal(28,12)")))
    duration = coalesce_zero(F.round(decimal_sum, 2)) + coalesce_zero(
        F.sum(when(~fits_decimal, elapsed))
    )
    agg_exprs = {
        "success_count": count_if(is_success()),
        "failed_count": count_if(~is_success()),
        "partitions_processed": count("*"),
        "total_duration_sec": duration,
    }
    totals_df = (
        deduplicate_results(results_df, "elapsed_sec")
        .groupBy("run_id")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    metrics = struct(*(coalesce_zero(name).alias(name) for name in agg_exprs))
    return runs_df.join(totals_df, "run_id", "left").select(
        *runs_df.columns, metrics.alias("metrics")
    )


def wall_clock_seconds() -> Column:
    """Return the seconds between a run's start and end as a decimal."""
    return seconds_between(col("start_at"), col("end_at"))


def build_nested_records(runs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Build one nested record per run, matching the schema of the run records that loads write."""
    parameter_cols = ("partition_name", "job_owner")
    return with_metrics(runs_df, results_df).select(
        "run_id",
        "execution_id",
        "target_table",
        "start_at",
        "end_at",
        map_from_arrays(lit(list(parameter_cols)), array(*parameter_cols)).alias(
            "parameters"
        ),
        "metrics",
        struct("upstream_sources").alias("lineage"),
    )

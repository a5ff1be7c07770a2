"""Detect incidents from the sequence of a table's runs: failure streaks and overlapping runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from lakeloom.operators.ordered import with_running_aggregates
from lakeloom.operators.runs import RUN_ORDER, normalise_target_names, with_failed_flag


def find_failure_streaks(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Return each table's streaks of consecutive failed runs, with the recovery time of each streak.

    Uses gaps-and-islands grouping: the runs in a streak and the successful run that ends it all have
    the same number of preceding successes.
    """
    failed = col("failed")
    outcomes = with_failed_flag(normalise_target_names(runs), results).select(
        "target_table", *RUN_ORDER, "end_at", "failed"
    )
    with_success_counts = with_running_aggregates(
        outcomes,
        "target_table",
        RUN_ORDER,
        sums={"successes": (~failed).cast("bigint")},
    )
    failed_run = when(failed, struct(*RUN_ORDER))
    return (
        with_success_counts.groupBy("target_table", "successes")
        .agg(
            F.min(failed_run)["run_id"].alias("first_run_id"),
            F.max(failed_run)["run_id"].alias("last_run_id"),
            count_if(failed).alias("failed_runs"),
            F.min(failed_run)["start_at"].alias("started_at"),
            F.max(when(~failed, col("end_at"))).alias("recovered_at"),
        )
        .filter(col("failed_runs") > 0)
        .drop("successes")
    )


def overlaps(runs: DataFrame) -> DataFrame:
    """Return the runs that started while earlier runs of the same table were still active.

    To avoid a self-join, a sweep line counts the active runs over start and end events in time
    order, with end events first on ties.
    """

    def build_event(time_col: str, is_start: bool, delta: int) -> Column:
        has_duration = col("end_at") > col("start_at")
        return struct(
            col(time_col).alias("time"),
            lit(is_start).alias("is_start"),
            when(has_duration, delta).otherwise(0).alias("change"),
        )

    events = normalise_target_names(runs).select(
        "target_table",
        "run_id",
        "end_at",
        inline(
            array(build_event("start_at", True, 1), build_event("end_at", False, -1))
        ),
    )
    with_active_counts = with_running_aggregates(
        events,
        "target_table",
        ["time", "is_start", "run_id"],
        sums={"active_runs": col("change")},
        maxima={"busy_until": col("end_at")},
    )
    return with_active_counts.filter(col("is_start") & (col("active_runs") > 0)).select(
        "run_id",
        "target_table",
        col("time").alias("start_at"),
        "active_runs",
        "busy_until",
    )

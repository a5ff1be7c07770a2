"""Compute load windows for a DataFrame of jobs.

A window is represented by its first and last period numbers, `first_number` and `last_number`, and
is empty if they are null or reversed. All functions expect normalised jobs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    dayofmonth,
    explode,
    greatest,
    lit,
    sequence,
    when,
)

from lakeloom.functions.common import coalesce_zero
from lakeloom.functions.dates import MIN_DATE, MAX_DATE, period_number, period_start
from lakeloom.functions.layouts import partition_grain, partition_value
from lakeloom.operators.definitions import parse_bound_date, has_no_bounds
from lakeloom.operators.joins import splittable_join

# Partition keys whose value identifies a single day or month.
DAILY_AND_MONTHLY_KEYS = ("anomesdia", "data", "anomes")


def lagged_windows(jobs_df: DataFrame, as_of: Column) -> DataFrame:
    """Return single-period windows, offset back from the run date by each job's lag."""
    last = _to_period_number(as_of) - col("defasagem")
    return _with_window(jobs_df, last, last)


def scheduled_windows(jobs_df: DataFrame, as_of: Column) -> DataFrame:
    """Return lagged windows, extended back by the reprocessing range on reprocessing days."""
    return _with_window(jobs_df, *_scheduled_bounds(as_of))


def backfill_windows(jobs_df: DataFrame) -> DataFrame:
    """Return windows spanning each job's backfill bounds."""
    return _with_window(jobs_df, *_backfill_bounds())


def effective_windows(jobs_df: DataFrame, as_of: Column) -> DataFrame:
    """Return the window each job would load: backfill if a bound is set, otherwise scheduled."""
    bound_pairs = zip(_scheduled_bounds(as_of), _backfill_bounds())
    first, last = (
        when(has_no_bounds(), scheduled).otherwise(backfill)
        for scheduled, backfill in bound_pairs
    )
    return _with_window(jobs_df, first, last)


def periods(windows_df: DataFrame) -> DataFrame:
    """Explode each window into one row per period, with `period_start` and `partition_value`."""
    first = col("first_number")
    last = col("last_number")
    return (
        windows_df.withColumn(
            "number", explode(when(first <= last, sequence(first, last)))
        )
        .withColumn("period_start", _to_period_start(col("number")))
        .withColumn("partition_value", _to_partition_value(col("period_start")))
        .drop("first_number", "last_number", "number")
    )


def window_end_partition() -> Column:
    """Return the partition value of a window's last period, or null if the window is empty."""
    return _to_partition_value(_to_period_start(when(_size() > 0, col("last_number"))))


def plan_loads(
    windows_df: DataFrame, tables_df: DataFrame, catalog_partitions_df: DataFrame
) -> DataFrame:
    """Return each job's load mode, window, and number of existing partitions it would overwrite."""
    target_partitions_df = periods(windows_df).select(
        "job_id",
        col("target_table").alias("full_name"),
        concat("partition_name", lit("="), "partition_value").alias("partition_spec"),
    )
    join_keys = ["full_name", "partition_spec"]
    existing_df = splittable_join(
        target_partitions_df,
        catalog_partitions_df.select(*join_keys).distinct(),
        join_keys,
        "left_semi",
    )
    load_mode = (
        when(_size() == 0, "NOTHING")
        .when(col("full_name").isNotNull(), "INCREMENTAL")
        .otherwise("FIRST_LOAD")
    )
    return (
        windows_df.join(tables_df, col("target_table") == col("full_name"), "left")
        .join(existing_df.groupBy("job_id").count(), "job_id", "left")
        .select(
            "job_id",
            load_mode.alias("load_mode"),
            _size().alias("window_size"),
            _to_partition_value(
                _to_period_start(when(_size() > 0, col("first_number")))
            ).alias("first_partition"),
            window_end_partition().alias("last_partition"),
            coalesce_zero("count").alias("to_replace"),
        )
    )


def _scheduled_bounds(as_of: Column) -> tuple[Column, Column]:
    last = _to_period_number(as_of) - col("defasagem")
    is_cutoff_day = col("dia_corte").isNull() | (col("dia_corte") == dayofmonth(as_of))
    lookback = when(
        col("reprocessamento") & is_cutoff_day, col("range_reprocessamento")
    )
    return last - lookback.otherwise(0), last


def _backfill_bounds() -> tuple[Column, Column]:
    start = col("start_bound")
    end = col("end_bound")
    return when(start <= end, _to_period_number(start)), _to_period_number(end)


def _with_window(jobs_df: DataFrame, first: Column, last: Column) -> DataFrame:
    min_period = _to_period_number(lit(MIN_DATE))
    max_period = _to_period_number(lit(MAX_DATE))
    first_col = col("first_number")
    last_col = col("last_number")
    return (
        jobs_df.filter(col("partition_name") != "")
        .withColumns(
            {
                "grain": partition_grain(col("partition_name")),
                "start_bound": parse_bound_date("dt_ini"),
                "end_bound": parse_bound_date("dt_fim"),
            }
        )
        .withColumns({"first_number": first, "last_number": last})
        .withColumns(
            {
                "first_number": when(first_col < min_period, min_period).otherwise(
                    first_col
                ),
                "last_number": when(last_col > max_period, max_period).otherwise(
                    last_col
                ),
            }
        )
        .drop("start_bound", "end_bound")
    )


def _size() -> Column:
    return greatest(col("last_number") - col("first_number") + 1, lit(0))


def _to_period_number(day: Column) -> Column:
    return period_number(day, col("grain"))


def _to_period_start(number: Column) -> Column:
    return period_start(number, col("grain"))


def _to_partition_value(period: Column) -> Column:
    return partition_value(period, col("partition_name"))

"""Identify partitions that need a retry, based on the load attempts in run results."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    length,
    lit,
    row_number,
    struct,
    when,
)

from lakeloom.functions.dates import Grain, parse_date, period_number
from lakeloom.operators.frames import last_by, with_non_null_column
from lakeloom.operators.joins import splittable_join
from lakeloom.operators.runs import (
    RUN_ORDER,
    normalise_target_names,
    deduplicate_results,
    is_success,
)
from lakeloom.operators.upsert import DEFAULT_BUCKETS, IncrementalAggregate, hash_bucket
from lakeloom.sources.workspace import Workspace


def get_load_attempts(runs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Return every partition load attempt, with its run's target table and start time."""
    attempts_df = deduplicate_results(
        results_df.filter(col("partition_value").isNotNull()), "partition_value"
    )
    run_starts_df = normalise_target_names(runs_df).select(
        "run_id", "target_table", "start_at"
    )
    return splittable_join(attempts_df, run_starts_df, ["run_id"])


def partition_state(
    target: Workspace, num_buckets: int = DEFAULT_BUCKETS
) -> IncrementalAggregate:
    """Define the incremental aggregate of load state per target partition, fed by `get_load_attempts`."""
    return IncrementalAggregate(
        target,
        identity=["run_id", "seq"],
        keys=["target_table", "partition_value"],
        measures={
            "attempts": (F.sum, lit(1)),
            "failures": (F.sum, (~is_success()).cast("int")),
            "last_attempt": (
                F.max,
                struct(*RUN_ORDER, "seq", (~is_success()).alias("failed")),
            ),
            "last_success_at": (F.max, when(is_success(), col("start_at"))),
        },
        bucket=hash_bucket(["target_table"], num_buckets),
        time="start_at",
    )


def get_retry_states(state_df: DataFrame) -> DataFrame:
    """Flatten `partition_state` rows, setting `needs_retry` where the latest attempt failed."""
    return state_df.select(
        "target_table",
        "partition_value",
        "attempts",
        "failures",
        col("last_attempt.run_id").alias("last_run_id"),
        col("last_attempt.failed").alias("needs_retry"),
        "last_success_at",
    )


def compute_retry_ranges(attempts_df: DataFrame) -> DataFrame:
    """Merge consecutive days or months whose latest load attempt failed into backfill ranges."""
    value = col("partition_value")
    grain = col("grain")
    day = coalesce(parse_date(value, "yyyyMMdd"), parse_date(value, "yyyy-MM-dd"))
    with_period_df = with_non_null_column(
        attempts_df, "period", coalesce(day, parse_date(value, "yyyyMM"))
    ).withColumn(
        "grain", when(length(value) == 6, Grain.MONTH.value).otherwise(Grain.DAY.value)
    )
    latest_attempt = last_by([*RUN_ORDER, "seq"], is_success().alias("succeeded"))
    # The window input is bounded: at most one row per table, grain and period.
    row_num = row_number().over(
        Window.partitionBy("target_table", "grain").orderBy("period")
    )
    return (
        with_period_df.groupBy("target_table", "grain", "period")
        .agg(latest_attempt["succeeded"].alias("succeeded"))
        .filter(~col("succeeded"))
        .withColumn("stretch", period_number(col("period"), grain) - row_num)
        .groupBy("target_table", "grain", "stretch")
        .agg(
            date_format(F.min("period"), "yyyyMMdd").alias("dt_ini"),
            date_format(F.max("period"), "yyyyMMdd").alias("dt_fim"),
            count("*").alias("periods"),
        )
        .drop("stretch")
    )

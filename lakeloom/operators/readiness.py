"""Readiness checks: a job may run only if all of its required upstream partitions are registered."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    current_timestamp,
    date_format,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from lakeloom.functions.common import any_of, case_when, coalesce_zero
from lakeloom.functions.dates import DateRange, subtract_periods
from lakeloom.functions.layouts import DATED_LAYOUTS
from lakeloom.operators.joins import splittable_join
from lakeloom.operators.lineage import get_current_sources
from lakeloom.operators.profiling import (
    Source,
    get_first_arrivals_per_day,
    get_first_arrivals,
)
from lakeloom.operators.registry import get_partition_key_names
from lakeloom.sources.scratch import materialise

APPROVED = "APPROVED"
BLOCKED = "BLOCKED"

_CHECK_COLUMNS = (
    "period_start",
    "source_table",
    "lag_applied",
    "expected_partition",
    "exists_in_catalog",
)


def check_sources(
    periods_df: DataFrame,
    sources_df: DataFrame,
    tables_df: DataFrame,
    registrations_df: DataFrame,
) -> DataFrame:
    """Check whether the expected upstream partition exists for each job, period and source.

    The period is converted to the source's grain before the source's lag is applied. Sources that
    are not partitioned by date are skipped; sources missing from the catalog always fail.

    Args:
        periods_df: (job_id, target_table, period_start) of the periods to be loaded.
        sources_df: distinct (target_table, source_table, lag_applied).
        tables_df: (full_name, key_names) of the catalog's tables.
        registrations_df: (full_name, partition_spec); may contain duplicates.
    """
    layout_cases = [
        (col("key_names") == lit(list(keys)), layout)
        for keys, layout in DATED_LAYOUTS.items()
    ]
    checkable_df = sources_df.join(
        tables_df, col("source_table") == col("full_name"), "left"
    ).filter(
        col("full_name").isNull() | any_of(condition for condition, _ in layout_cases)
    )
    expected_spec = case_when(
        (
            condition,
            layout.spec(
                subtract_periods(col("period_start"), layout.grain, col("lag_applied"))
            ),
        )
        for condition, layout in layout_cases
    )
    required_df = periods_df.join(checkable_df, "target_table").withColumn(
        "expected_partition", expected_spec
    )
    join_keys = ["source_table", "expected_partition"]
    registered_df = (
        registrations_df.select("full_name", "partition_spec")
        .toDF(*join_keys)
        .distinct()
    )
    return (
        splittable_join(
            required_df, registered_df.withColumn("found", lit(True)), join_keys, "left"
        )
        .withColumn("exists_in_catalog", col("found").isNotNull())
        .select("job_id", *_CHECK_COLUMNS)
    )


def check_recorded_sources(
    periods_df: DataFrame,
    runs_df: DataFrame,
    tables_df: DataFrame,
    registrations_df: DataFrame,
) -> DataFrame:
    """Run `check_sources` against an exported catalog, using the sources of each target's latest run."""
    return check_sources(
        periods_df,
        get_current_sources(runs_df),
        get_partition_key_names(tables_df),
        registrations_df,
    )


def verdicts(jobs_df: DataFrame, checks_df: DataFrame) -> DataFrame:
    """Add `status`, `checks` and `failed_checks` to each job. Any failed check blocks the job."""
    check_counts_df = checks_df.groupBy("job_id").agg(
        count("*").alias("made"), count_if(~col("exists_in_catalog")).alias("failed")
    )
    return jobs_df.join(check_counts_df, "job_id", "left").select(
        *jobs_df.columns,
        when(col("failed") > 0, BLOCKED).otherwise(APPROVED).alias("status"),
        coalesce_zero("made").alias("checks"),
        coalesce_zero("failed").alias("failed_checks"),
    )


def evaluate_historical_readiness(
    sources: Sequence[Source], date_range: DateRange, run_start: Column
) -> DataFrame:
    """Check whether each day's source partitions already had rows when that day's run started.

    `run_start` is an expression over the day column, `period`. Each result includes its `checks`.
    """
    is_ready = coalesce(col("opened_at") < run_start, lit(False))
    check_struct = struct(
        "table_name", "key_text", "opened_at", is_ready.alias("is_ready")
    )
    missing_sources = F.filter("checks", lambda check: ~check.is_ready)["table_name"]
    return (
        get_first_arrivals_per_day(
            get_first_arrivals(sources, date_range), sources, date_range
        )
        .groupBy("period")
        .agg(sort_array(collect_list(check_struct)).alias("checks"))
        .withColumns(
            {
                "anomesdia": date_format("period", "yyyyMMdd"),
                "run_start": run_start,
                "status": when(size(missing_sources) == 0, APPROVED).otherwise(BLOCKED),
                "missing_sources": array_join(missing_sources, ","),
            }
        )
    )


def write_audit_log(jobs_df: DataFrame, checks_df: DataFrame, path: str) -> DataFrame:
    """Append the job statuses and their checks to a JSON audit log, and return the logged statuses.

    Writes one record per check, or a single record for a job without checks, each with the job's
    status. This keeps the record size independent of the length of the load window.
    """
    checks_df = materialise(checks_df)
    job_status_df = verdicts(jobs_df, checks_df)
    details_df = checks_df.select("job_id", struct(*_CHECK_COLUMNS).alias("check"))
    audit_df = splittable_join(details_df, job_status_df, ["job_id"]).unionByName(
        job_status_df.filter(col("checks") == 0), allowMissingColumns=True
    )
    audit_df.withColumn("audited_at", current_timestamp()).write.mode("append").json(
        path
    )
    return job_status_df

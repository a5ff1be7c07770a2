"""Validate and run a table of job definitions for a given date.

Metadata checks are evaluated for all jobs at once using joins. Only the jobs that pass are
launched, with bounded concurrency, because each one is a separate SQL statement.
"""

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from itertools import batched, chain, groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    format_string,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from lakeloom.errors import SPARK_ERRORS, LakeloomError, format_error
from lakeloom.functions.common import (
    case_when,
    coalesce_string,
    coalesce_array,
    coalesce_zero,
)
from lakeloom.functions.templates import unknown_variables
from lakeloom.operators import definitions, graph, readiness, windows
from lakeloom.operators.frames import create_small_dataframe
from lakeloom.operators.joins import null_safe_anti_join
from lakeloom.plans.job import OPTIONAL_ARGUMENTS, REQUIRED_ARGUMENTS, LoadJob
from lakeloom.plans.journal import Outcome
from lakeloom.plans.loader import run_load
from lakeloom.session import clone_session
from lakeloom.sources.scratch import AppendOnlyScratchTable, materialise

# Input tables of `validate_jobs`, in argument order.
INPUT_TABLES = (
    "job_configs",
    "store_objects",
    "run_records",
    "catalog_tables",
    "catalog_partitions",
)

READY = "Ready"
INVALID = "Invalid"
IDLE = "Nothing To Load"

_OUTCOME_SCHEMA = """
    job_id bigint, table string, outcome string, error string, stored array<string>,
    partitions_failed bigint"""

# Maximum number of target tables whose job definitions are prefetched ahead of the running loads.
_MAX_PENDING_TARGETS = 256


def validate_jobs(
    job_configs_df: DataFrame,
    store_objects_df: DataFrame,
    runs_df: DataFrame,
    tables_df: DataFrame,
    catalog_partitions_df: DataFrame,
    as_of: date,
    audit_folder: str,
) -> DataFrame:
    """Return the normalised jobs with resolved SQL in `inline_sql`, an `admission` status and a `reason`.

    A job is `READY` if its definition and template are valid, its window is not empty, and it passes
    the readiness check, which writes an audit log. For a blocked job, `awaits` lists the missing
    (source_table, expected_partition) pairs.
    """
    jobs_df = definitions.with_validation_errors(
        definitions.normalise_jobs(job_configs_df)
    )
    jobs_df = materialise(definitions.with_resolved_sql(jobs_df, store_objects_df))
    periods_df = windows.periods(
        windows.effective_windows(jobs_df.filter("is_valid"), lit(as_of))
    )
    checks_df = materialise(
        readiness.check_recorded_sources(
            periods_df, runs_df, tables_df, catalog_partitions_df
        )
    )
    missing_partitions = collect_set(
        struct("source_table", "expected_partition")
    ).alias("awaits")
    missing_partitions_df = (
        checks_df.filter("NOT exists_in_catalog")
        .groupBy("job_id")
        .agg(missing_partitions)
    )
    scheduled_jobs_df = periods_df.select("job_id", "target_table").distinct()
    readiness_df = readiness.write_audit_log(
        scheduled_jobs_df, checks_df, audit_folder
    ).drop("target_table")
    table_refs_df = definitions.extract_table_references(
        jobs_df.select("job_id", "sql_text"), "sql_text"
    )

    unknown_vars = array_join(
        unknown_variables(col("sql_text"), coalesce_string("partition_name")), ","
    )
    blocked_reason = format_string(
        "%d upstream partitions are missing", "failed_checks"
    )
    rejection_rules = (
        (~col("is_valid"), INVALID, col("problems")),
        (col("origin") == "missing", INVALID, lit("missing_sql_file")),
        (col("tables").isNull(), INVALID, lit("unreadable_sql")),
        (unknown_vars != "", INVALID, concat(lit("unknown_variables: "), unknown_vars)),
        (col("status").isNull(), IDLE, lit("The window is empty")),
        (col("status") == readiness.BLOCKED, Outcome.BLOCKED.value, blocked_reason),
    )
    result_cols = {
        "admission": case_when(
            ((condition, lit(status)) for condition, status, _ in rejection_rules),
            lit(READY),
        ),
        "reason": case_when(
            (condition, reason) for condition, _, reason in rejection_rules
        ),
        "inline_sql": col("sql_text"),
        "sources": definitions.qualified_table_names(),
        "awaits": coalesce_array("awaits"),
    }
    return materialise(
        jobs_df.join(table_refs_df, "job_id", "left")
        .join(readiness_df, "job_id", "left")
        .join(missing_partitions_df, "job_id", "left")
        .withColumns(result_cols)
        .select(
            *job_configs_df.columns,
            "target_table",
            "sources",
            "awaits",
            "admission",
            "reason"
        )
    )


def run_validated_jobs(
    validated_df: DataFrame, root: str, as_of: date, parallelism: int = 8
) -> DataFrame:
    """Run the jobs in workspaces under `root` and return the final status of every job.

    Jobs run in waves, in dependency order; those in or downstream of a cycle run last, sequentially.
    A job runs only if earlier waves have written all the partitions in its `awaits` column and no
    load of one of its source tables has failed. Jobs with the same target table never run
    concurrently.
    """
    spark = validated_df.sparkSession
    candidates_df = materialise(
        _with_waves(
            validated_df.filter(col("admission").isin(READY, Outcome.BLOCKED.value))
        )
    )
    outcomes_table = AppendOnlyScratchTable(spark)
    outcomes_table.add(create_small_dataframe(spark, [], _OUTCOME_SCHEMA))
    with ThreadPoolExecutor(parallelism) as pool:
        for cyclic, wave in sorted(
            candidates_df.select("cyclic", "wave").distinct().collect()
        ):
            wave_df = candidates_df.filter(
                (col("cyclic") == cyclic) & (col("wave") == wave)
            )
            wave_df = materialise(_with_blocking_error(wave_df, outcomes_table.rows()))
            outcomes_table.add(
                wave_df.dropna(subset="error")
                .withColumns(
                    {
                        "table": col("target_table"),
                        "outcome": lit(Outcome.BLOCKED.value),
                    }
                )
                .to(outcomes_table.rows().schema)
            )
            runnable_jobs = (
                wave_df.filter(isnull("error"))
                .orderBy("target_table", "job_id")
                .toLocalIterator()
            )
            jobs_per_target = (
                list(jobs)
                for _, jobs in groupby(runnable_jobs, lambda job: job.target_table)
            )
            for batch in batched(jobs_per_target, _MAX_PENDING_TARGETS):
                results = (map if cyclic else pool.map)(
                    lambda jobs: _run_target_jobs(spark, jobs, root, as_of), batch
                )
                outcomes_table.add(
                    create_small_dataframe(
                        spark, chain.from_iterable(results), _OUTCOME_SCHEMA
                    )
                )
    return validated_df.join(outcomes_table.rows(), "job_id", "left").select(
        "job_id",
        "target_table",
        coalesce("outcome", "admission").alias("status"),
        when(isnull("outcome"), col("reason")).otherwise(col("error")).alias("reason"),
        coalesce_zero(array_size("stored")).cast("bigint").alias("partitions_loaded"),
        coalesce_zero("partitions_failed").alias("partitions_failed"),
    )


def _with_waves(jobs_df: DataFrame) -> DataFrame:
    """Add `cyclic` (in or downstream of a cycle) and `wave` (dependency depth, or 0 if cyclic)."""
    upstream_table = explode(
        concat(coalesce_array("sources"), "awaits.source_table")
    ).alias("dst")
    dependencies_df = jobs_df.select(
        col("target_table").alias("src"), upstream_table
    ).filter("src <> dst")
    edges_df = dependencies_df.join(
        jobs_df.select(col("target_table").alias("dst")), "dst", "left_semi"
    ).distinct()
    waves_df = graph.longest_walks(edges_df).selectExpr(
        "node AS target_table", "length IS NULL AS cyclic", "length AS wave"
    )
    return jobs_df.join(waves_df, "target_table", "left").fillna(
        {"cyclic": False, "wave": 0}
    )


def _with_blocking_error(jobs_df: DataFrame, outcomes_df: DataFrame) -> DataFrame:
    """Add an `error` column with the reason a job is blocked given earlier outcomes, or null if it can run."""
    # A dependency on a table missing from the catalog has a null partition; its first load satisfies it.
    loaded_partition = explode(array_append("stored", lit(None).cast("string"))).alias(
        "expected_partition"
    )
    loaded_df = outcomes_df.filter(array_size("stored") > 0).select(
        col("table").alias("source_table"), loaded_partition
    )
    missing_df = null_safe_anti_join(
        jobs_df.select("job_id", inline("awaits")), loaded_df
    )
    failed_df = outcomes_df.filter(
        col("outcome").isin(Outcome.FAILED.value, Outcome.PARTIAL.value)
    )
    failed_sources_df = jobs_df.select(
        "job_id", explode("sources").alias("table")
    ).join(failed_df, "table", "left_semi")
    errors_df = (
        missing_df.groupBy("job_id")
        .agg(
            format_string("%d upstream partitions are missing", count("*")).alias(
                "error"
            )
        )
        .union(
            failed_sources_df.select(
                "job_id", format_string("The load of %s has failed", "table")
            )
        )
    )
    return jobs_df.join(
        errors_df.groupBy("job_id").agg(F.max("error").alias("error")), "job_id", "left"
    )


def _run_target_jobs(
    spark: SparkSession, jobs: Sequence[Row], root: str, as_of: date
) -> list[tuple]:
    session, outcomes = clone_session(spark), []
    for definition in jobs:
        # For a new source table, only the load's own readiness check can determine the required partitions.
        reads_new_table = any(
            dependency.expected_partition is None for dependency in definition.awaits
        )
        fields = definition.asDict() | {"root": root, "gated": reads_new_table}
        arguments = {
            name: fields.get(name)
            for name in (*REQUIRED_ARGUMENTS, *OPTIONAL_ARGUMENTS)
        }
        try:
            job = LoadJob.from_arguments(arguments)
            run = run_load(session, job, as_of)
            error = run.failures[0].error_message if run.failures else None
            key_value_pairs = (
                zip(job.layout.keys, result.partition_value.split("/"))
                for result in run.loaded
            )
            partition_specs = [
                "/".join(map("=".join, pairs)) for pairs in key_value_pairs
            ]
            outcome = (run.outcome.value, error, partition_specs, len(run.failures))
        except (LakeloomError, *SPARK_ERRORS) as exc:
            outcome = (Outcome.FAILED.value, format_error(exc), [], 0)
        outcomes.append((definition.job_id, definition.target_table, *outcome))
    return outcomes

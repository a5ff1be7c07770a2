"""Load orchestration: overwrite a job's target partitions for a run date and record the run."""

import logging
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakeloom.errors import LoadFailed, LoadStopped, SchemaMismatch
from lakeloom.functions.layouts import NamedKeys, Period
from lakeloom.operators.runs import FIRST_LOAD, SUCCESS
from lakeloom.operators.tables import (
    create_table,
    restore_table,
    rollback_table_creation,
)
from lakeloom.plans.batches import BatchWriter, get_internal_columns, keyed_rows
from lakeloom.plans.evaluation import Evaluation, choose_evaluation
from lakeloom.plans.job import LoadJob
from lakeloom.plans.journal import Run, recorded_run
from lakeloom.plans.progress import LoadCheckpoint
from lakeloom.plans.reads import resolve_source_tables
from lakeloom.plans.staging import staged_first_cte
from lakeloom.plans.template import (
    TEMPLATE_SETTINGS,
    Template,
    resolve_template,
    ensure_sql_extension,
)
from lakeloom.plans.upstream import Upstream
from lakeloom.session import default_database, settings
from lakeloom.sources import files
from lakeloom.sources.catalog import TableInfo, describe_table, get_table_ddl
from lakeloom.sources.workspace import Database

StopSignal = Callable[[Period], bool]
RequestedPeriods = Iterable[date] | Iterable[Mapping[str, str]]


def run_load(
    spark: SparkSession,
    job: LoadJob,
    as_of: date | None = None,
    periods: RequestedPeriods | None = None,
    should_stop: StopSignal | None = None,
) -> Run:
    """Load the job's window as of a date (default: today in UTC), or only the given periods.

    For a job with `NamedKeys`, each item in `periods` maps every partition key to a value.

    A missing table is created from the query's schema. For an existing table, including one created
    by an earlier session, only the selected partitions are overwritten. A failed partition keeps its
    existing rows and is reported in the returned run; a job-level error is recorded and re-raised.
    A self-referencing table is loaded one period at a time, stopping at the first failure.

    `should_stop` is called before each batch with the batch's first period. On restart, a stopped or
    killed load skips its committed batches, unless their sources have changed.

    Loads that share a session run sequentially; use `clone_session` for each to run them concurrently.
    """
    as_of = as_of or _today()
    parameters = job.parameters() | {"as_of": as_of.isoformat()}
    with (
        recorded_run(spark, job.target, parameters, job.log_level) as run,
        default_database(spark, job.default_db),
        settings(spark, TEMPLATE_SETTINGS),
    ):
        template = _fetch_template(spark, job, run)
        window = _resolve_window(job, as_of, periods)
        target_exists = restore_table(spark, job.target.table, job.target.data)
        upstream = _record_upstream(
            spark, job, template, max(window, default=_sample_period(job, as_of)), run
        )
        if not window:
            run.note(
                logging.WARNING,
                "window",
                "The window is empty, so there is nothing to load",
            )
            return run
        if job.gated:
            upstream.require_ready(
                spark, job.target.table, window, job.target.path("audits")
            )
            run.note(logging.INFO, "gate", "All upstream partitions are there")
        job = _adjust_batching(job, upstream)
        evaluation = choose_evaluation(
            spark, template, job.layout, window, job.single_pass
        )
        load_fn = _run_incremental_load if target_exists else _run_initial_load
        load_fn(spark, job, evaluation, window, run, should_stop)
    return run


def preview_load(
    spark: SparkSession,
    job: LoadJob,
    as_of: date | None = None,
    periods: RequestedPeriods | None = None,
) -> DataFrame:
    """Return the rows that `run_load` would write, without writing data or recording a run."""
    as_of = as_of or _today()
    window = _resolve_window(job, as_of, periods)
    template = resolve_template(spark, job)
    with default_database(spark, job.default_db), settings(spark, TEMPLATE_SETTINGS):
        evaluation = choose_evaluation(
            spark, template, job.layout, window, job.single_pass
        )
        df = keyed_rows(spark, job, evaluation, window or [_sample_period(job, as_of)])
    return df.filter(lit(bool(window))).drop(*get_internal_columns(job))


def create_target(spark: SparkSession, job: LoadJob) -> TableInfo:
    """Create an empty target table from the query's schema if it does not already exist."""
    job.target.set_up(spark)
    with default_database(spark, job.default_db), settings(spark, TEMPLATE_SETTINGS):
        return _create_from_query(
            spark, job, resolve_template(spark, job), _sample_period(job, _today())
        )


def get_job_sources(
    spark: SparkSession, job: LoadJob, template: Template, period: Period | None = None
) -> set[str]:
    """Return the source tables that the job's template reads for a period."""
    query = template.bind(job.layout.variables(period or _sample_period(job, _today())))
    return resolve_source_tables(spark, query, job.default_db)


def _sample_period(job: LoadJob, day: date) -> Period:
    """Return a dummy period for binding a template when only its schema or sources are needed."""
    return ("0",) * len(job.layout.keys) if isinstance(job.layout, NamedKeys) else day


def _today() -> date:
    return datetime.now(UTC).date()


def _create_from_query(
    spark: SparkSession, job: LoadJob, template: Template, period: Period
) -> TableInfo:
    df = keyed_rows(
        spark, job, Evaluation(template, job.layout, single_pass=False), [period]
    )
    schema = df.drop(*get_internal_columns(job)).schema
    return create_table(
        spark, job.target.table, schema, job.layout.keys, job.target.data
    )


def _fetch_template(spark: SparkSession, job: LoadJob, run: Run) -> Template:
    template = resolve_template(spark, job)
    run.sql = template.text
    if job.sql is None:
        source_path = files.qualify_path(spark, ensure_sql_extension(job.sql_path))
        copy_path = files.qualify_path(
            spark, job.target.path("sql", source_path.rpartition("/")[2])
        )
        if copy_path != source_path:
            files.write_text(spark, copy_path, template.text)
    return template


def _restore_source(spark: SparkSession, root: str, table: str) -> bool:
    """Re-register a source table that an earlier session loaded under the same root."""
    if not (match := re.fullmatch(r"(\w+)\.(\w+)", table, re.ASCII)):
        return False
    database = Database(root, match[1])
    location = database.workspace(match[2]).data
    if not files.exists(spark, location):
        return False
    database.create(spark)
    return restore_table(spark, table, location)


def _record_upstream(
    spark: SparkSession, job: LoadJob, template: Template, period: Period, run: Run
) -> Upstream:
    def resolve_upstream() -> Upstream:
        return Upstream.look_up(
            spark, get_job_sources(spark, job, template, period), job.source_lags
        )

    upstream = resolve_upstream()
    if [
        table
        for table in upstream.missing
        if _restore_source(spark, job.target.root, table)
    ]:
        upstream = resolve_upstream()
    run.sources = upstream.snapshot(spark, period if isinstance(period, date) else None)
    run.note(logging.INFO, "lineage", f"Found {len(run.sources)} upstream tables")
    for table in upstream.missing:
        run.note(logging.WARNING, "lineage", f"Source {table} is not in the catalog")
    return upstream


def _adjust_batching(job: LoadJob, upstream: Upstream) -> LoadJob:
    """Return the job with `batch_size` and `single_pass` adjusted for its source tables."""
    if job.target.table in upstream.found:
        # A self-referencing table needs each period committed before the next is computed.
        return replace(job, batch_size=1, single_pass=False)
    if job.single_pass is None and len(upstream.found) > 1:
        return replace(job, single_pass=False)
    return job


def _resolve_window(
    job: LoadJob, as_of: date, periods: RequestedPeriods | None
) -> list[Period]:
    """Return the periods to load, sorted and deduplicated by partition value.

    If periods share a partition value, as with a month-only key, the latest one is kept.
    """
    if isinstance(job.layout, NamedKeys):
        return sorted(
            set(map(job.layout.request, [{}] if periods is None else periods))
        )
    grain = job.layout.grain
    dates = job.window.periods(grain, as_of) if periods is None else sorted(periods)
    period_starts = (grain.start(grain.number(day)) for day in dates)
    return sorted({job.layout.values(start): start for start in period_starts}.values())


def _run_initial_load(
    spark: SparkSession,
    job: LoadJob,
    evaluation: Evaluation,
    window: Sequence[Period],
    run: Run,
    should_stop: StopSignal | None,
) -> None:
    run.note(logging.INFO, "main", f"First load of {len(window)} periods")
    table = _create_from_query(spark, job, evaluation.template, window[-1])
    try:
        _write_in_batches(
            BatchWriter(spark, job, evaluation, table, run, FIRST_LOAD),
            window,
            should_stop,
        )
    finally:
        if run.loaded:
            run.ddl = get_table_ddl(spark, table.name)
        else:
            rollback_table_creation(spark, table.name, job.target.data)
    if not run.loaded:
        raise LoadFailed(
            f"No partition could be loaded: {run.failures[0].error_message}"
        )


def _run_incremental_load(
    spark: SparkSession,
    job: LoadJob,
    evaluation: Evaluation,
    window: Sequence[Period],
    run: Run,
    should_stop: StopSignal | None,
) -> None:
    run.note(logging.INFO, "main", f"Incremental load of {len(window)} periods")
    table = describe_table(spark, job.target.table)
    if (
        not table.registered
        or tuple(map(str.lower, table.partition_keys)) != job.layout.keys
    ):
        raise SchemaMismatch(
            f"{table.name} is not partitioned by {', '.join(job.layout.keys)}"
        )
    _write_in_batches(
        BatchWriter(spark, job, evaluation, table, run, SUCCESS), window, should_stop
    )


def _write_in_batches(
    writer: BatchWriter, window: Sequence[Period], should_stop: StopSignal | None
) -> None:
    job, run = writer.job, writer.run
    checkpoint = LoadCheckpoint(
        writer.spark, job, writer.evaluation.template, window, writer.sources
    )
    if writer.success_status == FIRST_LOAD:
        checkpoint.clear()
    if completed := checkpoint.stored():
        run.note(
            logging.INFO, "main", f"Resuming after {len(completed)} stored periods"
        )
    is_self_referencing = any(
        source.source_table == job.target.table for source in run.sources
    )
    pending = [period for period in window if period not in completed]
    if is_self_referencing and pending:
        pending = window[window.index(pending[0]) :]
    batch_size = job.batch_size or writer.evaluation.batch_size
    with staged_first_cte(
        writer.spark, job, writer.evaluation, pending, run
    ) as staged_cte:
        writer.staged = staged_cte
        while pending:
            if should_stop and should_stop(pending[0]):
                raise LoadStopped(
                    f"Stopped before {pending[0]}, with {len(pending)} periods to go"
                )
            if is_self_referencing and run.failures:
                raise LoadFailed(
                    f"{len(pending)} periods would build on {run.failures[0].partition_value}, which failed"
                )
            batch, pending = pending[:batch_size], pending[batch_size:]
            committed = writer.store(batch)
            if pending:
                checkpoint.add(batch, committed)
    checkpoint.clear()

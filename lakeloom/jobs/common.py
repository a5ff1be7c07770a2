"""Default dates, bundled SQL templates and helpers shared by several jobs."""

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from lakeloom.functions.dates import DateRange
from lakeloom.functions.layouts import Layout
from lakeloom.operators.definitions import normalise_jobs
from lakeloom.operators.profiling import Source
from lakeloom.operators.tables import create_table_as, save_report
from lakeloom.operators.windows import DAILY_AND_MONTHLY_KEYS
from lakeloom.plans.job import LoadJob, LoadWindow
from lakeloom.plans.journal import Run, recorded_run
from lakeloom.plans.loader import run_load
from lakeloom.sources.catalog import read_table
from lakeloom.sources.inputs import SOURCE_LAYOUTS, read_input
from lakeloom.sources.workspace import Database, Workspace

log = logging.getLogger(__name__)

# Default values for the jobs' date parameters.
RUN_DATE = date(2024, 3, 1)
SOURCE_DAYS = DateRange(date(2023, 12, 28), RUN_DATE)
BILLING_MONTHS = DateRange(date(2023, 3, 1), RUN_DATE)
LAST_MERGE = date(2024, 2, 15)

DAILY = Layout.of("anomesdia")
MONTHLY = Layout.of("anomes")

_TEMPLATES = Path(__file__).resolve().parent / "templates"


def template_path(name: str) -> str:
    """Return the URI of a bundled SQL template, without the optional `.sql` extension."""
    return f"file:{_TEMPLATES / name}"


def template_text(name: str) -> str:
    """Read the text of a bundled SQL template."""
    return (_TEMPLATES / f"{name}.sql").read_text(encoding="utf-8")


def backfill_window(date_range: DateRange) -> LoadWindow:
    """Return a load window covering every period in the date range."""
    return LoadWindow(start=date_range.first, end=date_range.last)


def read_raw_sources(
    spark: SparkSession,
    input_dir: str,
    names: Iterable[str],
    reader: Callable[[SparkSession, str, str], DataFrame] = read_input,
) -> list[Source]:
    """Read the named raw sources and pair each with its partition layout."""
    return [
        Source(name, reader(spark, input_dir, name), SOURCE_LAYOUTS[name])
        for name in names
    ]


def read_jobs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read and normalise the job definitions."""
    return normalise_jobs(read_input(spark, input_dir, "job_configs"))


def read_dated_jobs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the normalised definitions of jobs partitioned by day or month."""
    return read_jobs(spark, input_dir).filter(
        col("partition_name").isin(*DAILY_AND_MONTHLY_KEYS)
    )


def write_partitioned_table(
    df: DataFrame, target: Workspace, partition_keys: Sequence[str]
) -> DataFrame:
    """Create a partitioned table from `df`, save its DDL in a run record, and return the table."""
    spark = df.sparkSession
    with recorded_run(
        spark, target, {"partition_name": ",".join(partition_keys)}
    ) as run:
        run.ddl = create_table_as(df, target.table, partition_keys, target.data)
    return read_table(spark, target.table)


def replay_load(
    spark: SparkSession,
    input_dir: str,
    job: LoadJob,
    sources: Iterable[str],
    run_date: date,
    backfill_range: DateRange | None = None,
) -> Run:
    """Run a job as of `run_date` on only the rows ingested before then; backfill if a range is given."""
    Database(job.target.root, job.default_db).expose(
        spark, input_dir, *sources, before=run_date
    )
    return run_load(
        spark,
        replace(job, window=backfill_window(backfill_range)) if backfill_range else job,
        run_date,
    )


def quarantine_rows(df: DataFrame, target: Workspace, description: str) -> None:
    """Write rows that need review to a quarantine table, and log a warning if there are any."""
    observation = Observation()
    save_report(df.observe(observation, count("*").alias("rows")), target)
    if observation.get["rows"]:
        log.warning("%d %s; see %s", observation.get["rows"], description, target.table)

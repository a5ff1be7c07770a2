"""Run jobs in dependency order."""

from collections.abc import Sequence
from datetime import date
from graphlib import CycleError, TopologicalSorter

from pyspark.sql import SparkSession

from lakeloom.errors import InvalidJob, SourcesNotReady
from lakeloom.plans.job import LoadJob
from lakeloom.plans.journal import Run
from lakeloom.plans.loader import get_job_sources, run_load
from lakeloom.plans.template import resolve_template


def run_chain(
    spark: SparkSession, jobs: Sequence[LoadJob], as_of: date | None = None
) -> list[Run]:
    """Run the jobs in topological order, based on the tables their templates read.

    Raises `SourcesNotReady` rather than running a job whose upstream load has failed partitions.
    """
    jobs_by_target = {job.target.table: job for job in jobs}
    if len(jobs_by_target) < len(jobs):
        raise InvalidJob("Two jobs of a chain cannot load the same table")
    dependencies = {
        table: get_job_sources(spark, job, resolve_template(spark, job))
        & (jobs_by_target.keys() - {table})
        for table, job in jobs_by_target.items()
    }
    try:
        load_order = list(TopologicalSorter(dependencies).static_order())
    except CycleError as error:
        raise InvalidJob(
            f"Jobs read each other in a circle: {error.args[1]}"
        ) from error
    runs: dict[str, Run] = {}
    for table in load_order:
        failed_sources = sorted(
            source for source in dependencies[table] if runs[source].failures
        )
        if failed_sources:
            raise SourcesNotReady(
                f"{table} reads tables with failed partitions: {failed_sources}"
            )
        runs[table] = run_load(spark, jobs_by_target[table], as_of)
    return list(runs.values())

"""Materialize a template's first CTE once for periods that must be loaded sequentially."""

import logging
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from lakeloom.errors import (
    SPARK_ERRORS,
    InvalidTemplate,
    LoadStopped,
    format_error,
    is_cancellation,
)
from lakeloom.functions.common import quote_name
from lakeloom.functions.layouts import Period
from lakeloom.operators.partitions import cluster_by_partition, write_settings
from lakeloom.plans.evaluation import (
    PERIOD,
    Evaluation,
    bound_column,
    choose_evaluation,
)
from lakeloom.plans.job import LoadJob
from lakeloom.plans.journal import Run
from lakeloom.plans.reads import resolve_source_tables
from lakeloom.plans.template import Template
from lakeloom.session import settings
from lakeloom.sources import files
from lakeloom.sources.scans import ScannedPartition, get_scanned_partitions


@dataclass(frozen=True)
class StagedCte:
    """An evaluation that reads its first CTE from files partitioned by `keys`, plus the staging scan metrics."""

    evaluation: Evaluation
    keys: tuple[str, ...]
    sources: set[ScannedPartition]
    bytes_per_period: int


@contextmanager
def staged_first_cte(
    spark: SparkSession,
    job: LoadJob,
    evaluation: Evaluation,
    periods: Sequence[Period],
    run: Run,
) -> Iterator[StagedCte | None]:
    """Temporarily stage the first CTE, partitioned by period, if the job enables it and it reduces scans."""
    staged_cte = None
    with ExitStack() as exit_stack:
        if job.stage_first_cte and len(periods) > 1 and not evaluation.single_pass:
            try:
                staged_cte = _stage_first_cte(
                    spark, job, evaluation, periods, exit_stack
                )
            except SPARK_ERRORS as error:
                if is_cancellation(error):
                    raise LoadStopped("The load's Spark job was cancelled") from error
                # Fall back to computing the CTE per period, so that only the affected periods fail.
                run.note(
                    logging.WARNING,
                    "staging",
                    f"The first CTE could not be staged: {format_error(error)}",
                )
        yield staged_cte


def _stage_first_cte(
    spark: SparkSession,
    job: LoadJob,
    evaluation: Evaluation,
    periods: Sequence[Period],
    exit_stack: ExitStack,
) -> StagedCte | None:
    prefix, cte_sql, suffix = evaluation.template.split_at_first_cte()
    cte_evaluation = choose_evaluation(spark, Template(cte_sql), job.layout, periods)
    if job.target.table in resolve_source_tables(
        spark, cte_evaluation.statement(periods[:1]), job.default_db
    ):
        raise InvalidTemplate(
            "A CTE that reads the table being loaded cannot be staged"
        )
    if not cte_evaluation.single_pass:
        return None
    cte_df = cte_evaluation.rows(spark, periods).drop(PERIOD)
    sources = get_scanned_partitions(cte_df)
    # Skip staging for partitioned sources, where per-period queries can use partition pruning.
    if any(partition.keys for partition in sources):
        return None

    keys = tuple(map(bound_column, job.layout.keys))
    view_name = f"staged_{uuid.uuid4().hex}"
    path = files.join(
        exit_stack.enter_context(
            files.temporary_folder(spark, job.target.path("temp"))
        ),
        "rows",
    )
    with settings(spark, write_settings(spark)):
        cluster_by_partition(cte_df, keys).write.partitionBy(*keys).parquet(path)
    spark.read.schema(cte_df.schema).parquet(path).createTempView(view_name)
    exit_stack.callback(spark.catalog.dropTempView, view_name)

    period_filter = " AND ".join(
        f"{quote_name(bound_column(key))} = {{{key}}}" for key in job.layout.keys
    )
    staged_sql = f"SELECT * EXCEPT ({', '.join(map(quote_name, keys))}) FROM {view_name} WHERE {period_filter}"
    avg_bytes = round(sum(partition.bytes for partition in sources) / len(periods))
    return StagedCte(
        replace(evaluation, template=Template(prefix + staged_sql + suffix)),
        keys,
        sources,
        avg_bytes,
    )

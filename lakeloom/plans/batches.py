"""Write periods in batches, isolating failures so that one bad partition does not block the rest."""

import logging
import time
import uuid
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakeloom.errors import SPARK_ERRORS, LoadStopped, format_error, is_cancellation
from lakeloom.functions.common import quote_name
from lakeloom.functions.layouts import DATED_LAYOUTS, Period
from lakeloom.operators.conform import (
    ERROR_COLUMN,
    conform_to_schema,
    fail_on_invalid_rows,
)
from lakeloom.operators.joins import null_safe_semi_join
from lakeloom.operators.partitions import DELIVERY_SETTINGS, overwrite_partitions
from lakeloom.operators.runs import FAILED
from lakeloom.plans.evaluation import PERIOD, Evaluation, bound_column
from lakeloom.plans.job import KeyPolicy, LoadJob
from lakeloom.plans.journal import Run
from lakeloom.plans.staging import StagedCte
from lakeloom.session import settings, tagged
from lakeloom.sources.catalog import TableInfo
from lakeloom.sources.scans import ScannedPartition, get_scanned_partitions

# Step names used to log each partition's SQL and write outcome.
SQL_STEP = "sql"
WRITER_STEP = "writer"


def get_internal_columns(job: LoadJob) -> list[str]:
    """Return the internal columns that an evaluation adds to the template's output."""
    return [PERIOD, *map(bound_column, job.layout.keys)]


def keyed_rows(
    spark: SparkSession, job: LoadJob, evaluation: Evaluation, periods: Sequence[Period]
) -> DataFrame:
    """Evaluate the template for the periods, setting the partition columns under `KeyPolicy.STAMP`."""
    df = evaluation.rows(spark, periods)
    if job.key_policy is not KeyPolicy.STAMP:
        return df
    return df.withColumns(
        {key: col(quote_name(bound_column(key))) for key in job.layout.keys}
    )


@dataclass
class BatchWriter:
    """Writes a job's periods to its target table and records each result in the run."""

    spark: SparkSession
    job: LoadJob
    evaluation: Evaluation
    table: TableInfo
    run: Run
    success_status: str
    staged: StagedCte | None = None
    _scans: dict[tuple[Period, ...], set[ScannedPartition]] = field(
        default_factory=dict
    )
    _asking_helps: bool = True
    _failures_in_a_row: int = 0

    def store(self, periods: Sequence[Period]) -> list[Period]:
        """Overwrite the periods' partitions and return the periods that succeeded.

        The batch is a single write that changes nothing on failure. Failing periods are then isolated,
        with one query for validation errors or otherwise by bisecting the batch, and the rest are
        retried. After consecutive failures, periods are written one at a time, so an error that
        affects all of them costs about one write per period.
        """
        for period in periods:
            sql = self.evaluation.template.bind(
                self.job.layout.variables(period)
            ).strip()
            self.run.note(
                logging.INFO, SQL_STEP, f"Partition {self._name(period)} runs: {sql}"
            )
        pending_batches, succeeded = [list(periods)], []
        while pending_batches:
            batch = pending_batches.pop()
            if len(batch) > 1 and self._failures_in_a_row > 1:
                next_batches = [batch[:1], batch[1:]]
            elif (next_batches := self._attempt(batch)) is None:
                succeeded += batch
            pending_batches += filter(None, reversed(next_batches or []))
        return succeeded

    def scan(
        self, periods: Sequence[Period], df: DataFrame | None = None
    ) -> set[ScannedPartition]:
        """Return the partitions scanned by the periods' query, cached on first use in this run."""
        if tuple(periods) not in self._scans:
            df = self.evaluation.rows(self.spark, periods) if df is None else df
            try:
                self._scans[tuple(periods)] = get_scanned_partitions(df)
            except SPARK_ERRORS:
                # A query that fails planning scans nothing; the write will report the error.
                self._scans[tuple(periods)] = set()
        return self._scans[tuple(periods)]

    def sources(self, periods: Sequence[Period]) -> set[ScannedPartition]:
        """Return the result of `scan`, replacing a staged CTE's temporary files with its sources."""
        partitions = self.scan(periods)
        if not self.staged:
            return partitions
        return {
            partition for partition in partitions if partition.keys != self.staged.keys
        } | self.staged.sources

    def _attempt(self, batch: list[Period]) -> list[list[Period]] | None:
        """Write the batch. Return None on success, or record known errors and return batches to retry."""
        df = self._conformed(batch)
        scanned_bytes = _bytes_by_period(self.scan(batch, df), batch)
        if self.staged:
            scanned_bytes = {
                period: size + self.staged.bytes_per_period
                for period, size in scanned_bytes.items()
            }
        query_id = uuid.uuid4().hex
        start_time = time.monotonic()
        try:
            with tagged(self.spark, query_id), settings(self.spark, DELIVERY_SETTINGS):
                self._write(df, batch)
        except SPARK_ERRORS as error:
            _raise_if_cancelled(error)
            errors = (
                {batch[0]: format_error(error)}
                if len(batch) == 1
                else self._misfits(df, batch)
            )
        else:
            self._failures_in_a_row = 0
            self._report(dict.fromkeys(batch), scanned_bytes, query_id, start_time)
            return None
        if not errors:
            return [batch[: len(batch) // 2], batch[len(batch) // 2 :]]
        self._failures_in_a_row += len(batch) == 1
        self._report(errors, scanned_bytes, query_id, start_time)
        return [[period for period in batch if period not in errors]]

    def _name(self, period: Period) -> str:
        return "/".join(self.job.layout.values(period))

    def _conformed(self, periods: Sequence[Period]) -> DataFrame:
        job = self.job
        expected_values = {
            table_key: col(quote_name(bound_column(key)))
            for table_key, key in zip(self.table.partition_keys, job.layout.keys)
            if job.key_policy is KeyPolicy.CHECK
        }
        df = keyed_rows(
            self.spark,
            job,
            self.staged.evaluation if self.staged else self.evaluation,
            periods,
        )
        return conform_to_schema(
            df, self.table.schema, expected_values, keep=get_internal_columns(job)
        )

    def _write(self, df: DataFrame, periods: Sequence[Period]) -> None:
        partition_keys = self.table.partition_keys
        if self.job.key_policy is KeyPolicy.ROUTE:
            latest_periods_df = df.groupBy(*map(quote_name, partition_keys)).agg(
                F.max(PERIOD).alias(PERIOD)
            )
            df = null_safe_semi_join(df, latest_periods_df) if len(periods) > 1 else df
            requested_partitions = []
        else:
            requested_partitions = [
                self.job.layout.values(period) for period in periods
            ]
        mixes_partitions = (
            self.evaluation.single_pass or self.job.key_policy is KeyPolicy.ROUTE
        )
        # A period written alone uses all cores, so without a rebalance it gets more files than batched ones.
        is_leftover_period = len(periods) == 1 and self.job.batch_size != 1
        rebalance = self.job.rebalance or mixes_partitions or is_leftover_period
        overwrite_partitions(
            fail_on_invalid_rows(df, partition_keys[0]),
            self.table,
            requested_partitions,
            rebalance,
        )

    def _misfits(self, df: DataFrame, periods: Sequence[Period]) -> dict[Period, str]:
        """Return one validation error per invalid period. Skipped after a call that finds none."""
        errors = {}
        if self._asking_helps:
            errors_df = (
                df.groupBy(PERIOD).agg(F.min(ERROR_COLUMN).alias(ERROR_COLUMN)).dropna()
            )
            try:
                errors = {
                    periods[index]: message
                    for index, message in sorted(errors_df.collect())
                }
            except SPARK_ERRORS as error:
                _raise_if_cancelled(error)
            self._asking_helps = bool(errors)
        return errors

    def _report(
        self,
        errors: Mapping[Period, str | None],
        scanned_bytes: Mapping[Period, int],
        query_id: str,
        start_time: float,
    ) -> None:
        """Record each period's result, splitting the query's elapsed time evenly across the periods."""
        query_stats = {
            "elapsed_sec": round((time.monotonic() - start_time) / len(errors), 3),
            "query_id": query_id,
        }
        for period, error in errors.items():
            partition = self._name(period)
            status = FAILED if error else self.success_status
            self.run.add_result(
                partition,
                status,
                scanned_bytes=scanned_bytes[period],
                error_message=error,
                **query_stats,
            )
            if error:
                self.run.note(
                    logging.ERROR, WRITER_STEP, f"Partition {partition} failed: {error}"
                )
            else:
                self.run.note(
                    logging.INFO, WRITER_STEP, f"Partition {partition} stored"
                )


def _bytes_by_period(
    partitions: Iterable[ScannedPartition], periods: Sequence[Period]
) -> dict[Period, int]:
    """Split each partition's bytes evenly across the periods it covers, or all periods if none match."""
    periods_by_partition = defaultdict(list)
    for period in periods:
        for layout in DATED_LAYOUTS.values() if isinstance(period, date) else ():
            periods_by_partition[
                layout.keys, _strip_leading_zeros(layout.values(period))
            ].append(period)
    totals = dict.fromkeys(periods, 0.0)
    for partition in partitions:
        matching_periods = periods_by_partition.get(
            (partition.keys, _strip_leading_zeros(partition.values)), periods
        )
        for period in matching_periods:
            totals[period] += partition.bytes / len(matching_periods)
    return {period: round(total) for period, total in totals.items()}


def _strip_leading_zeros(values: Sequence[str]) -> tuple[str, ...]:
    return tuple(value.lstrip("0") for value in values)


def _raise_if_cancelled(error: Exception) -> None:
    if is_cancellation(error):
        raise LoadStopped("The load's Spark job was cancelled") from error

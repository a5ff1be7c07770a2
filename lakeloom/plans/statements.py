"""Run ad hoc SQL and report the status of each statement."""

import time
import uuid
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Observation, SparkSession
from pyspark.sql.functions import count

from lakeloom.errors import SPARK_ERRORS, format_error
from lakeloom.plans.template import TEMPLATE_SETTINGS
from lakeloom.session import default_database, settings, tagged

SUCCEEDED = "SUCCEEDED"
FAILED = "FAILED"

RESULT_SCHEMA = """
    statement_no int, query_id string, status string, row_count bigint, reason string,
    elapsed_sec double"""


class StatementResult(NamedTuple):
    """The execution result of one statement, matching `RESULT_SCHEMA`."""

    statement_no: int
    query_id: str
    status: str
    row_count: int | None
    reason: str | None
    elapsed_sec: float


def run_statements(
    spark: SparkSession, statements: Iterable[str], database: str
) -> list[StatementResult]:
    """Run the statements in order against a default database, continuing after failures."""
    with default_database(spark, database), settings(spark, TEMPLATE_SETTINGS):
        return [
            _run(spark, statement_no, sql)
            for statement_no, sql in enumerate(statements, start=1)
        ]


def _run(spark: SparkSession, statement_no: int, statement: str) -> StatementResult:
    query_id = uuid.uuid4().hex
    start_time = time.monotonic()
    try:
        # Use a noop write because count() would prune the columns and hide errors in evaluating them.
        observation = Observation()
        with tagged(spark, query_id):
            df = spark.sql(statement).observe(observation, count("*").alias("rows"))
            df.write.format("noop").mode("append").save()
        outcome = (SUCCEEDED, observation.get["rows"], None)
    except SPARK_ERRORS as error:
        outcome = (FAILED, None, format_error(error))
    return StatementResult(
        statement_no, query_id, *outcome, round(time.monotonic() - start_time, 3)
    )

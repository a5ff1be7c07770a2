"""Compare each job's output with independent reference SQL on sample and edge-case inputs."""

import pytest
from pyspark.sql.functions import isnotnull

from lakeloom.jobs.expected import expected_sql
from lakeloom.jobs.index import JOBS
from tests.support import assert_matches_sql, get_physical_plan

EXPECTED_SQL_ALIASES = {
    "customer_view_load": "customer_view",
    "stream_customer_view": "customer_view",
}

FREE_TEXT_COLUMNS = {
    "failed_load_records": "error_message",
    "load_isolated_failures": "error_message",
    "run_reports": "report",
    "run_sql_statements": "reason",
}


def assert_job_matches_sql(spark, job_name, input_dir):
    result_df = JOBS[job_name](spark, input_dir)
    if job_name in FREE_TEXT_COLUMNS:
        result_df = result_df.withColumn(
            FREE_TEXT_COLUMNS[job_name], isnotnull(FREE_TEXT_COLUMNS[job_name])
        )
    assert_matches_sql(
        result_df, input_dir, expected_sql(EXPECTED_SQL_ALIASES.get(job_name, job_name))
    )
    plan = get_physical_plan(result_df)
    assert not [
        operator
        for operator in ("EvalPython", "Cartesian", "NestedLoop")
        if operator in plan
    ]


@pytest.mark.parametrize(
    ("name", "column"), [("calendar_load", "data"), ("order_date_parts", "order_date")]
)
def test_results_are_sorted_by_date_ascending_nulls_last(
    spark, awkward_dir, name, column
):
    dates = [row[column] for row in JOBS[name](spark, awkward_dir).collect()]
    assert dates == sorted(filter(None, dates)) + [None] * dates.count(None)

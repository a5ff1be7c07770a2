"""Test sketches against exact results and models against held-out runs."""

import json
import math
import statistics
from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, when

from lakeloom.jobs import log_reports, run_history, source_quality
from lakeloom.jobs.expected import expected_sql
from lakeloom.operators import models, sketches
from lakeloom.sources.inputs import read_inputs
from tests.support import to_multiset, run_sql, write_inputs

SPLIT_DATE = date(2024, 2, 23)
TIMED_LOADS_SQL = f"""
    SELECT * FROM ({expected_sql("parts/lines")}) JOIN run_records USING (run_id)
    WHERE ok AND isfinite(elapsed_sec)"""


@pytest.fixture(params=["larger_sample_dir", "awkward_dir"])
def input_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_customers_are_within_five_percent(spark, input_dir):
    exact_sql = f"""
        SELECT coalesce(anomesdia, anomes, 'all'), (count(*), count(DISTINCT cliente_id))
        FROM clickstream JOIN ({expected_sql("parts/days")}) USING (year, month, day)
        GROUP BY ROLLUP (anomes, anomesdia)"""
    expected = dict(run_sql(input_dir, exact_sql).fetchall())
    estimates = source_quality.approx_partition_customers(spark, input_dir).collect()
    assert sorted(row.period_key for row in estimates) == sorted(expected)
    for row in estimates:
        row_count, customer_count = expected[row.period_key]
        assert row.row_count == row_count
        assert abs(row.approx_customers - customer_count) <= 0.05 * customer_count


def test_approx_quantiles_are_within_rank_tolerance(spark, input_dir):
    exact_sql = f"""
        SELECT (start_at::DATE, coalesce(lower(trim(partition_name)), '')),
            list(elapsed_sec ORDER BY elapsed_sec)
        FROM ({TIMED_LOADS_SQL}) GROUP BY 1"""
    expected = dict(run_sql(input_dir, exact_sql).fetchall())
    estimates = run_history.approx_load_time_quantiles(spark, input_dir).collect()
    assert len(estimates) == len(expected)
    for row in estimates:
        load_times = expected[row.run_date, row.partition_name]
        assert (row.line_count, row.max_sec) == (len(load_times), load_times[-1])
        tolerance = 0.01 * len(load_times) + 1
        for quantile, value in (
            (0.5, row.p50_sec),
            (0.95, row.p95_sec),
            (0.99, row.p99_sec),
        ):
            min_rank = load_times.index(value) + 1
            max_rank = bisect_right(load_times, value)
            assert (
                min_rank - tolerance
                <= quantile * len(load_times)
                <= max_rank + tolerance
            )


def test_finds_heavy_hitter_among_rare_values(spark):
    value_expr = "CASE WHEN id % 100 = 0 THEN 'heavy' WHEN id % 250 = 1 THEN 'light' ELSE string(id) END"
    heavy_hitters_df = sketches.find_heavy_hitters(
        {"t": spark.range(0, 100_000, 1, 7).selectExpr(value_expr)}
    )
    assert to_multiset(heavy_hitters_df) == to_multiset(
        [("t", "heavy", 1_000, 100_000)]
    )


def test_load_time_model_outperforms_median_baseline(spark, larger_sample_dir):
    median_sql = f"SELECT median(elapsed_sec) FROM ({TIMED_LOADS_SQL}) WHERE start_at < '{SPLIT_DATE}'"
    [median] = run_sql(larger_sample_dir, median_sql).fetchone()
    rows = run_history.load_time_model(spark, larger_sample_dir).collect()
    mae = statistics.mean(abs(row.actual_sec - row.predicted_sec) for row in rows)
    assert mae < 0.3 * statistics.mean(abs(row.actual_sec - median) for row in rows)


def test_failure_model_auc_exceeds_threshold(spark, larger_sample_dir):
    rows = run_history.run_failure_model(spark, larger_sample_dir).collect()
    negative_risks = sorted(row.failure_risk for row in rows if not row.failed)
    positive_risks = [row.failure_risk for row in rows if row.failed]
    mean_rank = (
        statistics.mean(
            bisect_left(negative_risks, risk) + bisect_right(negative_risks, risk)
            for risk in positive_risks
        )
        / 2
    )
    assert mean_rank / len(negative_risks) > 0.7


def test_predictions_have_no_target_leakage(spark, sample_dir):
    runs_df, results_df = read_inputs(
        spark, sample_dir, "run_records", "partition_results"
    )
    held_out_df = runs_df.filter(f"start_at >= '{SPLIT_DATE}'").join(
        results_df, "run_id", "left_semi"
    )
    held_out_ids = [run.run_id for run in held_out_df.orderBy("start_at").collect()]

    def collect_predictions(predict, partition_results_df):
        rows = predict(runs_df, partition_results_df, SPLIT_DATE).collect()
        return {(row.run_id, row.asDict().get("seq")): row[-1] for row in rows}

    def override_column(column, value, run_ids):
        override_expr = when(col("run_id").isin(run_ids), value).otherwise(col(column))
        return results_df.withColumn(column, override_expr)

    flipped_status = when(col("status") == "Failed", "Success").otherwise("Failed")
    for predict, modified_results_df in (
        (
            models.predict_load_times,
            override_column("elapsed_sec", col("elapsed_sec") * 9, held_out_ids),
        ),
        (
            models.predict_failures,
            override_column("status", flipped_status, held_out_ids[-1:]),
        ),
    ):
        assert collect_predictions(predict, modified_results_df) == pytest.approx(
            collect_predictions(predict, results_df)
        )


@pytest.mark.parametrize("split", [SPLIT_DATE, date(2000, 1, 1)])
def test_every_held_out_example_has_valid_prediction(spark, awkward_dir, split):
    def count_held_out(examples_sql):
        count_sql = f"SELECT count(*) FROM ({examples_sql}) WHERE start_at >= '{split}'"
        return run_sql(awkward_dir, count_sql).fetchone()[0]

    time_predictions = run_history.load_time_model(spark, awkward_dir, split).collect()
    assert sum(
        0 <= row.predicted_sec < math.inf for row in time_predictions
    ) == count_held_out(TIMED_LOADS_SQL)
    risk_predictions = run_history.run_failure_model(
        spark, awkward_dir, split
    ).collect()
    assert sum(
        0 <= row.failure_risk <= 1 for row in risk_predictions
    ) == count_held_out("FROM run_records")


def test_extracts_log_message_templates(spark, tmp_path):
    # Synthetic log messages.
    baseline_messages = [
        f"Run begins for {name}" for name in ("sales", "orders", "clicks", "ação")
    ]
    baseline_messages += ["Writing partition 20240229", "Writing partition retail"]
    baseline_messages += [
        "Run ends",
        "Run  ends",
        "Disk is full",
        "Disk was removed",
        "Disk check passed",
        "",
        None,
    ]
    new_messages = [
        "Crash\n\tat line 1\n\tat line 22",
        "Crash" + "\n\tat line 3" * 5_000,
    ]
    written_at = datetime(2024, 2, 29)
    log_files = [
        (
            run_id,
            "t",
            written_at + timedelta(days=run_id),
            json.dumps([{"message": m} for m in messages]),
        )
        for run_id, messages in enumerate(
            [baseline_messages, baseline_messages + new_messages]
        )
    ]
    templates_df = log_reports.log_message_templates(
        spark, write_inputs(tmp_path, log_files=log_files)
    )
    assert to_multiset(
        templates_df.select("template", "event_count", "is_new")
    ) == to_multiset(
        [
            ("Run begins for <*>", 8, False),
            ("Writing partition <*>", 4, False),
            ("Run ends", 4, False),
            ("Disk is full", 2, False),
            ("Disk was removed", 2, False),
            ("Disk check passed", 2, False),
            ("", 2, False),
            ("Crash at line <*>", 2, True),
        ]
    )

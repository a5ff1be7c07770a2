"""Skew-aware operators match their standard Spark equivalents and spread hot keys across tasks."""

import random
from datetime import datetime
from itertools import batched

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id

from lakeloom.jobs.customer_view import customer_view, customer_view_outer
from lakeloom.operators.frames import create_small_dataframe
from lakeloom.operators.joins import salted_left_join, splittable_join
from lakeloom.operators.ordered import with_running_aggregates
from lakeloom.session import settings
from tests.support import to_multiset, get_physical_plan, write_inputs

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def create_skewed_df(spark):
    return spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "md5(string(id)) AS v"
    )


def test_splittable_join_splits_hot_key_when_joined_to_aggregate(spark):
    skewed_df = create_skewed_df(spark)
    counts_df = skewed_df.groupBy("k").count()
    with settings(spark, LARGE_TABLE_CONF):
        baseline_df = skewed_df.join(counts_df, "k", "left")
        split_df = splittable_join(skewed_df, counts_df, ["k"], "left")
        assert to_multiset(split_df) == to_multiset(baseline_df)
    assert "skew=true" in get_physical_plan(
        split_df
    ) and "skew=true" not in get_physical_plan(baseline_df)


def test_customer_view_uses_skew_join_for_hot_customer(spark, tmp_path):
    ingested_at = datetime(2024, 3, 1)
    customer_ids = [f"c{n}" if n % 3 else "hot" for n in range(24_000)]
    for batch in batched(enumerate(customer_ids), 3_000):
        clicks = [
            ("e", customer_id, f"/page/{n}", 1, "2024", "02", "29", ingested_at)
            for n, customer_id in batch
        ]
        write_inputs(tmp_path, clickstream=clicks)
    input_dir = write_inputs(
        tmp_path,
        pedidos=[
            (customer_id, customer_id, 1.0, 1, "20240229", ingested_at)
            for customer_id in ("hot", "c1")
        ],
        faturamento=[
            (customer_id, "ok", 0.0, "202402", ingested_at)
            for customer_id in ("hot", "c1")
        ],
        logistica=[
            ("d", order_id, "post", "ok", "2024-02-29", ingested_at)
            for order_id in ("hot", "c1")
        ],
    )
    with settings(spark, LARGE_TABLE_CONF):
        view_df = customer_view(spark, input_dir)
        assert len(view_df.collect()) == 8_001
    assert "skew=true" in get_physical_plan(view_df)


def test_salted_left_join_matches_standard_left_join(spark):
    keys = ["hot", "hot", "copies", "cold", "alone", None]
    left_df = create_small_dataframe(spark, enumerate(keys), "n int, k string")
    matching_rows = (
        [("hot", n) for n in range(50)] + [("copies", None)] * 9 + [("cold", 1)]
    )
    right_df = create_small_dataframe(
        spark, matching_rows + [(None, n) for n in range(9)], "k string, v int"
    )
    expected_df = left_df.join(
        right_df.withColumn("found", lit(True)), "k", "left"
    ).fillna(False)
    salted_df = right_df.withColumn("salt", col("v"))
    assert to_multiset(
        salted_left_join(left_df, salted_df, ["k"], "found", "salt", rows_per_shard=2)
    ) == to_multiset(expected_df)


def test_salted_left_join_distributes_hot_key_across_tasks(spark):
    left_df = spark.range(3).toDF("k")
    right_df = create_skewed_df(spark)
    with settings(spark, LARGE_TABLE_CONF):
        joined_df = salted_left_join(
            left_df, right_df, ["k"], "found", "v", rows_per_shard=200
        )
        task_counts_df = (
            joined_df.withColumn("task", spark_partition_id()).groupBy("task").count()
        )
        assert max(row["count"] for row in task_counts_df.collect()) < 20_000 / 4


def test_customer_view_outer_distributes_identical_clicks_across_tasks(spark, tmp_path):
    ingested_at = datetime(2024, 3, 1)
    input_dir = write_inputs(
        tmp_path,
        pedidos=[("o", "hot", 1.0, 1, "20240229", ingested_at)],
        clickstream=[("e", "hot", "/home", 1, "2024", "02", "29", ingested_at)]
        * 20_000,
    )
    with settings(spark, LARGE_TABLE_CONF):
        view_df = customer_view_outer(spark, input_dir, rows_per_task=100)
        assert get_physical_plan(view_df).count("FileScan") == 4
        task_counts = [
            row["count"]
            for row in view_df.groupBy(spark_partition_id()).count().collect()
        ]
    assert sum(task_counts) == 20_000 and max(task_counts) < 20_000 / 4


def test_running_aggregates_accumulate_across_blocks(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice("abbbbbbcd"), n, rng.choice([None, -1, 2, n])) for n in range(400)
    ]
    df = create_small_dataframe(
        spark, rng.sample(rows, len(rows)), "k string, at int, v int"
    )
    preceding_window = (
        Window.partitionBy("k").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.select(
        "*",
        coalesce(F.sum("v").over(preceding_window), lit(0)),
        F.max("v").over(preceding_window),
    )
    with settings(spark, LARGE_TABLE_CONF):
        actual_df = with_running_aggregates(
            df, "k", ["at"], {"total": col("v")}, {"peak": col("v")}
        )
        assert len(actual_df.inputFiles()) == 8
        assert to_multiset(
            actual_df.select("k", "at", "v", "total", "peak")
        ) == to_multiset(expected_df)

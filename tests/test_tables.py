"""Tests for creating, rebuilding, exporting, publishing, purging and upserting into tables."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from lakeloom.errors import SPARK_ERRORS, InvalidPartition, UnsafeLocation
from lakeloom.jobs.expected import expected_sql
from lakeloom.jobs.source_tables import scan_partitioned
from lakeloom.operators import upsert
from lakeloom.operators.frames import create_small_dataframe
from lakeloom.operators.partitions import (
    export_partitions,
    measure_partition,
    overwrite_partition,
    publish_partitions,
    purge_partitions,
)
from lakeloom.operators.registry import partition_registry, get_registry_entries
from lakeloom.operators.tables import (
    create_table_as,
    drop_external_table,
    replace_table,
    restore_table,
)
from lakeloom.session import settings
from lakeloom.sources import files
from lakeloom.sources.inputs import SCHEMAS, read_input
from tests.support import (
    assert_matches_sql,
    to_multiset,
    list_data_files,
    list_partitions,
)

ROWS = [
    (1, "x", "01"),
    (2, "x", "a/b c%"),
    (3, "x", None),
    (4, "xy", "01"),
    (5, "it's ${a}", "1"),
]
PARTITION_KEYS = ("region", "lot")


@pytest.fixture
def rows(spark):
    return create_small_dataframe(spark, ROWS, "n int, region string, lot string")


@pytest.fixture
def failing_rows(spark):
    return spark.range(1).selectExpr(
        "int(raise_error('no')) AS n", "'x' AS region", "'01' AS lot"
    )


@pytest.fixture
def target(database, rows):
    workspace = database.workspace("lots")
    create_table_as(rows, workspace.table, PARTITION_KEYS, workspace.data)
    return workspace


def test_failed_query_does_not_create_table(spark, database, rows, failing_rows):
    workspace = database.workspace("lots")
    with pytest.raises(SPARK_ERRORS):
        create_table_as(failing_rows, workspace.table, PARTITION_KEYS, workspace.data)
    assert not restore_table(spark, workspace.table, workspace.data)
    create_table_as(rows, workspace.table, ["lot"], workspace.data)


def test_replace_table_can_read_from_target_and_change_partition_keys(spark, target):
    replacement_df = spark.table(target.table).filter("n < 3").select("lot", "region")
    replace_table(replacement_df, target.table, ["region"], target.data)
    drop_external_table(spark, target.table)
    assert restore_table(spark, target.table, target.data)
    assert to_multiset(spark.table(target.table)) == to_multiset(
        [("01", "x"), ("a/b c%", "x")]
    )
    assert list_partitions(spark, target.table) == {"region=x"}
    assert len(list_data_files(target.path())) == 1


def test_failed_replace_or_overwrite_leaves_table_unchanged(
    spark, target, rows, failing_rows
):
    with pytest.raises(SPARK_ERRORS):
        replace_table(failing_rows, target.table, PARTITION_KEYS, target.data)
    for invalid_df in (failing_rows, rows):
        with pytest.raises(SPARK_ERRORS):
            overwrite_partition(invalid_df, target.table, ("x", "01"))
    assert to_multiset(spark.table(target.table)) == to_multiset(ROWS)


def test_overwrite_partition_rejects_table_with_static_overwrite_mode(
    spark, database, rows
):
    table = f"{database.name}.static"
    writer = rows.write.partitionBy(*PARTITION_KEYS).option(
        "partitionOverwriteMode", "static"
    )
    writer.saveAsTable(table, path=database.workspace("static").data)
    with pytest.raises(InvalidPartition):
        overwrite_partition(rows.filter("n = 1"), table, ("x", "01"))
    assert to_multiset(spark.table(table)) == to_multiset(ROWS)


@pytest.mark.parametrize("location", [None, "", "  ", "/", "file:///", "/lake/.."])
def test_rejects_blank_and_root_locations(spark, location):
    with pytest.raises(UnsafeLocation):
        files.validate_location(spark, location)


def test_replace_table_rejects_occupied_or_overlapping_locations(
    spark, tmp_path, target, rows
):
    unrelated_file = tmp_path / "other" / "precious.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("keep")
    for location in (
        str(unrelated_file.parent),
        target.path(),
        f"{target.data}/inside",
    ):
        with pytest.raises(UnsafeLocation):
            replace_table(rows, target.table, PARTITION_KEYS, location)
    assert unrelated_file.exists() and to_multiset(
        spark.table(target.table)
    ) == to_multiset(ROWS)


def test_measure_partition_filters_by_any_partition_key(spark, target):
    expected_bytes = sum(
        file.stat().st_size for file in Path(target.data).glob("*/lot=01/*.parquet")
    )
    assert measure_partition(spark, target.table, {"lot": "01"}) == (
        2,
        2,
        expected_bytes,
    )
    assert measure_partition(spark, target.table, {"region": "x", "lot": "1"}) == (
        0,
        0,
        0,
    )


def test_purge_matches_exact_values_and_keeps_catalog_entries(spark, target):
    partitions_before = list_partitions(spark, target.table)
    assert purge_partitions(spark, target.table, ["region"], ["x"]) == 3
    assert purge_partitions(spark, target.table, ["region"], ["x"]) == 0
    assert purge_partitions(spark, target.table, PARTITION_KEYS, ["xy", "1"]) == 0
    assert (
        purge_partitions(spark, target.table, PARTITION_KEYS, ["it's ${a}", "1"]) == 1
    )
    assert to_multiset(spark.table(target.table)) == to_multiset([(4, "xy", "01")])
    assert list_partitions(spark, target.table) == partitions_before


@pytest.mark.parametrize(
    ("keys", "values"),
    [([], []), (["lot"], ["01"]), (PARTITION_KEYS, ["x"]), (["region"], [""])],
)
def test_purge_rejects_ambiguous_partition_spec(spark, target, keys, values):
    with pytest.raises(InvalidPartition):
        purge_partitions(spark, target.table, keys, values)


def test_exported_partitions_can_be_published_and_overwritten(
    spark, tmp_path, target, rows
):
    export_dir = tmp_path / "export with space"
    assert (
        export_partitions(
            rows.withColumn("n", -col("n")), str(export_dir), PARTITION_KEYS
        )
        == 1
    )
    locations = {
        ("x", "01"): f"{export_dir}/region=x/lot=01",
        ("new", "1"): f"{export_dir}/region=xy/lot=01",
    }
    statuses = publish_partitions(spark, target.table, locations)
    assert statuses == {("x", "01"): "Updated", ("new", "1"): "Created"}
    assert to_multiset(spark.table(target.table)) == to_multiset(
        [(-1, "x", "01"), (-4, "new", "1"), *ROWS[1:]]
    )
    overwrite_partition(rows.filter("n = 1"), target.table, ("x", "01"))
    overwrite_partition(rows.filter("n = 0"), target.table, ("new", "1"))
    assert to_multiset(spark.table(target.table)) == to_multiset(ROWS)


def test_output_file_count_scales_with_partition_size(spark, database):
    workspace = database.workspace("skewed")
    skewed_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "md5(string(id)) AS text", "sign(id % 999) AS k"
    )
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}):
        create_table_as(skewed_df, workspace.table, ["k"], workspace.data)
    assert len(list_data_files(Path(workspace.data, "k=0.0"))) == 1
    assert len(list_data_files(Path(workspace.data, "k=1.0"))) >= 4


def test_month_scan_prunes_other_partitions(spark, sample_dir):
    input_files = scan_partitioned(spark, sample_dir).inputFiles()
    assert input_files and all("/year=2024/month=02/" in file for file in input_files)


def test_registry_handles_overlapping_out_of_order_merges_and_failed_compaction(
    spark, monkeypatch, database, awkward_dir
):
    registrations_df = read_input(spark, awkward_dir, "catalog_partitions")
    registry = partition_registry(database.workspace("registry"), buckets=3)
    registry.merge(registrations_df.filter("registration_id > 6000"))
    registry.compact(spark)
    registry.merge(registrations_df.filter("registration_id < 7000"))
    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(upsert, "overwrite_partitions", lambda *_: 1 / 0)
        registry.compact(spark)
    purge_partitions(spark, registry.target.table, [upsert.BUCKET], ["0"])
    registry.merge(
        registrations_df.union(registrations_df).filter(
            "registration_id BETWEEN 3000 AND 8000"
        )
    )
    assert_matches_sql(
        get_registry_entries(registry.read(spark)),
        awkward_dir,
        expected_sql("register_partitions"),
    )
    registry.compact(spark, worthwhile=0)
    for registry_df in (registry.read(spark), spark.table(registry.target.table)):
        assert_matches_sql(
            get_registry_entries(registry_df),
            awkward_dir,
            expected_sql("register_partitions"),
        )


def test_small_merge_does_not_rewrite_large_registry(
    spark, database, larger_sample_dir
):
    registrations_df = read_input(spark, larger_sample_dir, "catalog_partitions")
    registry = partition_registry(database.workspace("registry"))
    registry.merge(registrations_df)
    registry.compact(spark)
    files_before = list_data_files(database.root)
    sampled_rows = registrations_df.orderBy(F.hash("registration_id")).take(100)
    updates = [
        (-1 - n, *row[1:4], datetime(2024, 3, 2)) for n, row in enumerate(sampled_rows)
    ]
    registry.merge(
        create_small_dataframe(spark, updates, SCHEMAS["catalog_partitions"])
    )
    registry.compact(spark)
    files_after = list_data_files(database.root)
    assert files_before < files_after
    assert (
        sum(
            pq.read_metadata(Path(database.root, file)).num_rows
            for file in files_after - files_before
        )
        == 100
    )
    assert (
        registry.read(spark).agg(F.sum("calls")).first()[0]
        == registrations_df.count() + 100
    )

"""Catalog reports and reconciliation between the catalog and the object store."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from lakeloom.functions.dates import timestamp_ntz_literal
from lakeloom.jobs.common import LAST_MERGE, RUN_DATE, read_dated_jobs, read_jobs
from lakeloom.operators import inventory, registry, windows
from lakeloom.operators.definitions import get_configured_targets
from lakeloom.sources.inputs import read_input, read_inputs
from lakeloom.sources.workspace import Database, open_database

_CATALOG_INPUTS = ("catalog_tables", "catalog_partitions")


def register_partitions(
    spark: SparkSession,
    input_dir: str,
    database: Database | None = None,
    last_merge: date = LAST_MERGE,
) -> DataFrame:
    """Upsert registrations into the partition registry in two batches, split at `last_merge`."""
    registrations = read_input(spark, input_dir, "catalog_partitions")
    registry_table = registry.partition_registry(
        open_database(spark, database).workspace("registry")
    )
    is_before_last_merge = col("registered_at") < timestamp_ntz_literal(last_merge)
    registry_table.merge(registrations.filter(is_before_last_merge))
    registry_table.compact(spark)
    registry_table.merge(registrations.filter(~is_before_last_merge))
    return registry.get_registry_entries(registry_table.read(spark))


def list_partitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return every registered partition as decoded key-value pairs."""
    return registry.decode_partition_specs(
        read_input(spark, input_dir, "catalog_partitions")
    )


def typed_partition_values(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cast every registered partition value to the declared type of its partition key."""
    return registry.cast_partition_values(
        *read_inputs(spark, input_dir, *_CATALOG_INPUTS)
    )


def latest_partition(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest (maximum) partition and the partition count for each table."""
    tables = registry.with_latest_partition(
        *read_inputs(spark, input_dir, *_CATALOG_INPUTS)
    )
    return tables.select("full_name", "latest_partition", "partition_count")


def describe_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each job's target table exists, with its columns, partition keys and location."""
    targets = get_configured_targets(read_jobs(spark, input_dir))
    return registry.describe(targets, read_input(spark, input_dir, "catalog_tables"))


def table_ddl(spark: SparkSession, input_dir: str) -> DataFrame:
    """Generate the DDL to recreate each table in the catalog."""
    return registry.generate_ddl(read_input(spark, input_dir, "catalog_tables"))


def partition_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ranges of missing daily or monthly partitions to backfill for each table."""
    return registry.find_partition_gaps(
        read_input(spark, input_dir, "catalog_partitions")
    )


def table_freshness(
    spark: SparkSession, input_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Report how stale each date-partitioned table is, and whether that exceeds its job's allowed lag."""
    registrations = read_input(spark, input_dir, "catalog_partitions")
    return registry.compute_freshness(registrations, read_jobs(spark, input_dir), as_of)


def catalog_store_reconcile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find partitions that point to the wrong location, contain no files, or are unregistered."""
    return inventory.reconcile_partitions(
        *read_inputs(spark, input_dir, *_CATALOG_INPUTS, "store_objects")
    )


def purge_plan(
    spark: SparkSession, input_dir: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Preview the objects and bytes each job would delete in one day's reload or a full rebuild."""
    reload_partitions = windows.lagged_windows(
        read_dated_jobs(spark, input_dir), lit(as_of)
    ).select(
        "job_id",
        col("target_table").alias("full_name"),
        concat("partition_name", lit("="), windows.window_end_partition()).alias(
            "partition_spec"
        ),
    )
    tables, objects = read_inputs(spark, input_dir, "catalog_tables", "store_objects")
    return inventory.preview_purge(reload_partitions, tables, objects)

"""Helpers for reading tables, metadata and partitions through the session catalog."""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from lakeloom.functions.common import quote_name, quote_table, quote_text
from lakeloom.functions.layouts import DATED_LAYOUTS
from lakeloom.functions.specs import (
    classify_key_types,
    build_partition_spec,
    spec_sort_key,
)

# Table property listing the logical partition columns of a view or unpartitioned table.
KEYS_PROPERTY = "lakeloom.partition.columns"


@dataclass(frozen=True)
class TableInfo:
    """Table metadata. `registered` is True if the catalog tracks the table's partitions."""

    name: str
    schema: StructType
    partition_keys: tuple[str, ...]
    registered: bool
    location: str | None
    options: Mapping[str, str]

    @property
    def key_types(self) -> list[str]:
        """The declared type of each partition key."""
        return [self.schema[key].dataType.simpleString() for key in self.partition_keys]


def create_database(spark: SparkSession, database: str, location: str) -> None:
    """Create the database at `location` if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote_name(database)} LOCATION {quote_text(location)}"
    )


def table_exists(spark: SparkSession, table: str) -> bool:
    """Return whether the table or view exists in the catalog."""
    return spark.catalog.tableExists(quote_table(table))


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a catalog table. Unlike a path-based read, this keeps partition values like '03' as strings."""
    return spark.table(quote_table(table))


def refresh_table(spark: SparkSession, table: str) -> None:
    """Invalidate the session's cached file listing for the table."""
    spark.catalog.refreshTable(quote_table(table))


def refresh_and_read_table(spark: SparkSession, table: str) -> DataFrame:
    """Refresh and read a table that a stream or another session may have written to."""
    refresh_table(spark, table)
    return read_table(spark, table)


def describe_table(spark: SparkSession, table: str) -> TableInfo:
    """Return the schema, partition keys and location of an existing table or view."""
    [[metadata_json]] = spark.sql(
        f"DESCRIBE EXTENDED {quote_table(table)} AS JSON"
    ).collect()
    metadata = json.loads(metadata_json)
    registered_keys = metadata.get("partition_columns", [])
    declared_keys = metadata.get("table_properties", {}).get(KEYS_PROPERTY, "")
    return TableInfo(
        name=table,
        schema=read_table(spark, table).schema,
        partition_keys=tuple(registered_keys or filter(None, declared_keys.split(","))),
        registered=bool(registered_keys),
        location=metadata.get("location"),
        options={
            key.lower(): value
            for key, value in metadata.get("storage_properties", {}).items()
        },
    )


def get_table_ddl(spark: SparkSession, table: str) -> str:
    """Return the table's CREATE TABLE statement."""
    [[ddl]] = spark.sql(f"SHOW CREATE TABLE {quote_table(table)}").collect()
    return ddl


def list_partitions(spark: SparkSession, table: TableInfo) -> DataFrame:
    """Return one (full_name, partition_spec) row per partition. The table must have partition keys.

    Registered partitions come from the catalog alone; otherwise only the key columns are scanned.
    """
    if table.registered:
        return _with_table_name(
            spark.sql(f"SHOW PARTITIONS {quote_table(table.name)}"), table
        )
    return _with_table_name(
        _distinct_keys(spark, table).select(build_partition_spec(table.partition_keys)),
        table,
    )


def get_latest_partition(
    spark: SparkSession, table: TableInfo, since: date | None = None
) -> DataFrame:
    """Return the latest `list_partitions` row, if any, comparing keys by their declared types.

    If a date-partitioned table has to be scanned, `since` filters out rows that sort before that date.
    """
    if table.registered:
        sort_key = spec_sort_key(
            col("partition_spec"), classify_key_types(lit(table.key_types))
        )
        return list_partitions(spark, table).orderBy(desc(sort_key)).limit(1)
    keys_df = _distinct_keys(spark, table)
    if since and table.partition_keys in DATED_LAYOUTS:
        keys_df = keys_df.filter(DATED_LAYOUTS[table.partition_keys].not_before(since))
    latest_df = keys_df.orderBy(
        *(desc(quote_name(key)) for key in table.partition_keys)
    ).limit(1)
    return _with_table_name(
        latest_df.select(build_partition_spec(table.partition_keys)), table
    )


def _distinct_keys(spark: SparkSession, table: TableInfo) -> DataFrame:
    return (
        read_table(spark, table.name)
        .select(*map(quote_name, table.partition_keys))
        .distinct()
    )


def _with_table_name(specs_df: DataFrame, table: TableInfo) -> DataFrame:
    return specs_df.select(lit(table.name), "*").toDF("full_name", "partition_spec")

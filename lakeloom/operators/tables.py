"""Create and replace external, partitioned Parquet tables.

A partitioned table stores its definition in a hidden file alongside its data, so it can be restored
even if the catalog does not persist across applications, as with Spark's default in-memory catalog.
"""

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakeloom.errors import SchemaMismatch, UnsafeLocation
from lakeloom.functions.common import quote_name, quote_table, quote_text
from lakeloom.operators.partitions import (
    append_rows,
    cluster_by_partition,
    truncate_partitions,
    write_settings,
)
from lakeloom.session import settings
from lakeloom.sources import files
from lakeloom.sources.catalog import (
    TableInfo,
    describe_table,
    read_table,
    get_table_ddl,
    table_exists,
)
from lakeloom.sources.workspace import Workspace

_DEFINITION_FILE = "_definition.json"


def create_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partition_keys: Sequence[str],
    location: str,
) -> TableInfo:
    """Create the table unless it already exists in the catalog or at the location.

    `schema` must include the partition keys. For a partitioned table, a location with data but no
    table definition raises `UnsafeLocation`, because the schema of that data is unknown.
    """
    if not restore_table(spark, table, location):
        _require_keys(schema, partition_keys)
        if partition_keys and files.contains_data(spark, location):
            raise UnsafeLocation(f"{location} holds data but no table definition")
        _create_with_definition(spark, table, schema, partition_keys, location)
    return describe_table(spark, table)


def restore_table(spark: SparkSession, table: str, location: str) -> bool:
    """Register the table from its definition file if the catalog lacks it; return whether it now exists."""
    if table_exists(spark, table):
        return True
    definition = _read_definition(spark, files.validate_location(spark, location))
    if definition:
        _register_table(
            spark,
            table,
            StructType.fromJson(definition["schema"]),
            definition["keys"],
            location,
        )
    return bool(definition)


def drop_external_table(spark: SparkSession, table: str) -> None:
    """Drop an external table from the catalog. Its files are kept, so it can be restored."""
    spark.sql(f"DROP TABLE IF EXISTS {quote_table(table)}")


def rollback_table_creation(spark: SparkSession, table: str, location: str) -> None:
    """Drop a table that was never populated and clear its definition so that it can be redefined."""
    drop_external_table(spark, table)
    files.write_text(spark, files.join(location, _DEFINITION_FILE), "{}")


def create_table_as(
    df: DataFrame, table: str, partition_keys: Sequence[str], location: str
) -> str:
    """Create a table from `df` at an empty location using dynamic partitioning, and return its DDL.

    The table creation is rolled back if the query fails.
    """
    spark = df.sparkSession
    if table_exists(spark, table):
        raise UnsafeLocation(
            f"{table} already exists; replace it to change its definition"
        )
    _require_empty_location(spark, files.validate_location(spark, location))
    table_info = create_table(spark, table, df.schema, partition_keys, location)
    try:
        append_rows(df, table_info)
    except BaseException:
        rollback_table_creation(spark, table, location)
        raise
    return get_table_ddl(spark, table)


def replace_table(
    df: DataFrame, table: str, partition_keys: Sequence[str], location: str
) -> str:
    """Replace a table with `df`, discarding its old schema, partitions and files. Return the new DDL.

    The new data is fully staged before the old table is modified, so a failed query changes nothing
    and the query may read from the table itself. The location must be empty or be the table's
    current location; unrelated files are never deleted.
    """
    spark = df.sparkSession
    if not partition_keys:
        raise SchemaMismatch("A table is rebuilt with at least one partition key")
    if not restore_table(spark, table, location):
        return create_table_as(df, table, partition_keys, location)
    _require_keys(df.schema, partition_keys)
    old_table = describe_table(spark, table)
    old_location, location = (
        files.validate_location(spark, path) for path in (old_table.location, location)
    )
    if location.startswith(f"{old_location}/"):
        raise UnsafeLocation(f"{location} lies inside the table that it would replace")
    if location != old_location:
        _require_empty_location(spark, location)
    with files.staged_folder(spark, location) as staging_path:
        with settings(spark, write_settings(spark)):
            cluster_by_partition(df, partition_keys).write.partitionBy(
                *partition_keys
            ).parquet(staging_path)
        truncate_partitions(spark, old_table, ())
        drop_external_table(spark, table)
    _create_with_definition(spark, table, df.schema, partition_keys, location)
    return get_table_ddl(spark, table)


def save_report(df: DataFrame, target: Workspace) -> DataFrame:
    """Overwrite an unpartitioned table with `df`, creating it if needed, and return the table."""
    spark = df.sparkSession
    table_info = create_table(spark, target.table, df.schema, (), target.data)
    aligned_df = df.select(*map(quote_name, table_info.schema.names))
    aligned_df.write.insertInto(quote_table(table_info.name), overwrite=True)
    return read_table(spark, table_info.name)


def _create_with_definition(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partition_keys: Sequence[str],
    location: str,
) -> None:
    _register_table(spark, table, schema, partition_keys, location)
    if partition_keys:
        definition = {"schema": schema.jsonValue(), "keys": list(partition_keys)}
        files.write_text(
            spark,
            files.join(location, _DEFINITION_FILE),
            json.dumps(definition, indent=2),
        )


def _register_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partition_keys: Sequence[str],
    location: str,
) -> None:
    location = files.validate_location(spark, location)
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quote_name, partition_keys))})"
        if partition_keys
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_table(table)} ({schema.toNullable().toDDL()}) USING parquet "
        f"{partition_clause} LOCATION {quote_text(location)}"
    )
    if partition_keys and files.contains_data(spark, location):
        spark.catalog.recoverPartitions(quote_table(table))


def _read_definition(spark: SparkSession, location: str) -> dict:
    path = files.join(location, _DEFINITION_FILE)
    return (
        json.loads(files.read_text(spark, path) or "{}")
        if files.exists(spark, path)
        else {}
    )


def _require_keys(schema: StructType, partition_keys: Sequence[str]) -> None:
    column_names = {name.lower() for name in schema.names}
    missing_keys = [key for key in partition_keys if key.lower() not in column_names]
    if missing_keys:
        raise SchemaMismatch(
            f"The result has no column for the partition keys {missing_keys}"
        )


def _require_empty_location(spark: SparkSession, location: str) -> None:
    if _read_definition(spark, location) or not files.is_empty_folder(
        spark, location, _DEFINITION_FILE
    ):
        raise UnsafeLocation(f"{location} holds files that are not this table's")

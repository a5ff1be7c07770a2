"""Write, export, register, measure and purge table partitions.

Existing files are only replaced through Spark's own overwrite, and only once the new ones are complete.
A partition is identified by a tuple of values, in the order of the table's partition keys.
"""

import logging
import secrets
from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, expr, lit, struct

from lakeloom.errors import InvalidPartition
from lakeloom.functions.common import (
    all_of,
    coalesce_string,
    coalesce_zero,
    quote_name,
    quote_table,
    quote_text,
)
from lakeloom.functions.layouts import in_partitions
from lakeloom.functions.specs import NULL_PARTITION
from lakeloom.operators.conform import conform_to_schema, fail_on_invalid_rows
from lakeloom.session import ADAPTIVE_TUNING, settings, filter_unset_settings
from lakeloom.sources import files
from lakeloom.sources.catalog import TableInfo, describe_table, read_table
from lakeloom.sources.scans import get_scanned_partitions

log = logging.getLogger(__name__)

Partition = tuple[str, ...]

CREATED = "Created"
UPDATED = "Updated"

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"

_WRITE_SETTINGS = {
    # Set on the session: inserts ignore the equivalent writer option and would overwrite the whole table.
    OVERWRITE_MODE: "dynamic",
    # AQE is needed to split oversized partitions, and streaming queries disable it.
    "spark.sql.adaptive.enabled": "true",
}

# Each small partition needs its own file anyway, so spread them across idle cores.
_WRITE_TUNING = ADAPTIVE_TUNING | {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"
}

# For input that reaches the writer with one table partition per task.
_DIRECT_WRITE_TUNING = ADAPTIVE_TUNING | {
    # A union would otherwise merge the tasks of identically partitioned branches.
    "spark.sql.unionOutputPartitioning": "false",
    # With this, a task sorts by partition only if it encounters a second partition.
    "spark.sql.maxConcurrentOutputFileWriters": "2",
}

# Loads and exports use GZIP. Working tables keep the session's codec, which is faster to write.
DELIVERY_SETTINGS = {"spark.sql.parquet.compression.codec": "gzip"}

_PARTITIONS_PER_STATEMENT = 500


class PartitionSize(NamedTuple):
    """Row, file and byte counts for one or more partitions."""

    rows: int
    files: int
    bytes: int


def write_settings(spark: SparkSession) -> dict[str, str]:
    """Return the Spark settings used for partition writes."""
    return _WRITE_SETTINGS | filter_unset_settings(spark, _WRITE_TUNING)


def cluster_by_partition(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rebalance by partition key, so a small partition yields one file and a large one spans many tasks."""
    return rows.hint("rebalance", *(col(quote_name(key)) for key in keys))


def collect_partitions(rows: DataFrame, keys: Sequence[str]) -> list[Partition]:
    """Collect the distinct partitions of `rows`, which must have a value for every partition key."""
    partition_values = rows.select(
        *(col(quote_name(key)).cast("string") for key in keys)
    )
    return [tuple(row) for row in partition_values.distinct().collect()]


def append_rows(rows: DataFrame, table: TableInfo) -> None:
    """Append rows that have the table's columns, registering any new partitions."""
    # Appends with the same attempt ID share a staging directory. Use a unique ID to avoid
    # committing files left there by a killed job.
    attempt_settings = {
        "mapreduce.job.application.attempt.id": str(secrets.randbits(31))
    }
    with settings(
        rows.sparkSession, write_settings(rows.sparkSession) | attempt_settings
    ):
        _prepare_for_write(rows, table).write.insertInto(quote_table(table.name))


def overwrite_partitions(
    rows: DataFrame,
    table: TableInfo,
    requested: Sequence[Partition] = (),
    rebalance: bool = True,
) -> None:
    """Overwrite the partitions present in `rows` and truncate any other `requested` partitions.

    All of these are registered. Other partitions are untouched, and nothing changes if the query fails.
    `rebalance` can be disabled if each partition's rows come directly from their own shuffle.
    """
    spark = rows.sparkSession
    keys = _registered_keys(table)
    _require_overwrite_mode(table, "dynamic")
    # Without AQE coalescing, every small shuffle partition would become a separate file.
    if (
        rebalance
        or spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled").lower()
        != "true"
    ):
        prepared_df = _prepare_for_write(rows, table)
        write_conf = write_settings(spark)
    else:
        prepared_df = _reorder_columns(rows, table)
        write_conf = _WRITE_SETTINGS | filter_unset_settings(
            spark, _DIRECT_WRITE_TUNING
        )
    observation = Observation()
    observed_df = prepared_df.observe(
        observation,
        collect_set(struct(*map(quote_name, keys))).alias("written"),
        expr(_typed_partitions_sql(table, requested)).alias("requested"),
    )
    with settings(spark, write_conf):
        observed_df.write.insertInto(quote_table(table.name), overwrite=True)
    if requested:
        metrics = observation.get
        written = set(metrics["written"])
        unwritten = [
            partition
            for partition, typed_values in zip(requested, metrics["requested"])
            if typed_values not in written
        ]
        _truncate_non_empty_partitions(spark, table, unwritten)


def overwrite_partition(rows: DataFrame, table: str, partition: Partition) -> None:
    """Overwrite one partition with `rows`, which must all belong to it. Empty input truncates it."""
    table_info = describe_table(rows.sparkSession, table)
    keys = _registered_keys(table_info)
    _require_value_per_key(keys, partition)
    conformed_df = conform_to_schema(
        rows, table_info.schema, dict(zip(keys, map(lit, partition)))
    )
    with settings(rows.sparkSession, DELIVERY_SETTINGS):
        overwrite_partitions(
            fail_on_invalid_rows(conformed_df, keys[0]), table_info, [partition]
        )


def export_partitions(rows: DataFrame, path: str, keys: Sequence[str]) -> int:
    """Write rows to nested `key=value` directories, overwriting only those and bypassing the catalog.

    Returns the number of rows skipped because a partition key is null or empty.
    """
    spark = rows.sparkSession
    has_all_keys = all_of(
        coalesce_string(col(quote_name(key)).cast("string")) != "" for key in keys
    )
    observation = Observation()
    observed_df = cluster_by_partition(rows, keys).observe(
        observation, count_if(~has_all_keys).alias("unkeyed")
    )
    writer = observed_df.filter(has_all_keys).write.mode("overwrite").partitionBy(*keys)
    with settings(spark, write_settings(spark) | DELIVERY_SETTINGS):
        writer.parquet(files.validate_location(spark, path))
    skipped_count = observation.get["unkeyed"]
    if skipped_count:
        log.warning(
            "%d rows lack a value for %s and were not exported",
            skipped_count,
            "/".join(keys),
        )
    return skipped_count


def register_partitions(
    spark: SparkSession,
    table: TableInfo,
    partitions: Collection[Partition],
    locations: Mapping[Partition, str] | None = None,
) -> None:
    """Add missing partitions to the catalog, at their default locations unless `locations` is given."""
    clauses = [
        _partition_clause(table, partition)
        + (f" LOCATION {quote_text(locations[partition])}" if locations else "")
        for partition in sorted(partitions)
    ]
    for start in range(0, len(clauses), _PARTITIONS_PER_STATEMENT):
        batch = " ".join(clauses[start : start + _PARTITIONS_PER_STATEMENT])
        spark.sql(f"ALTER TABLE {quote_table(table.name)} ADD IF NOT EXISTS {batch}")


def publish_partitions(
    spark: SparkSession, table: str, paths: Mapping[Partition, str]
) -> dict[Partition, str]:
    """Set each partition's location and return whether its catalog entry was created or updated."""
    table_info = describe_table(spark, table)
    for partition in paths:
        _require_value_per_key(_registered_keys(table_info), partition)
    locations = {
        partition: files.validate_location(spark, path)
        for partition, path in paths.items()
    }
    existing = {
        partition
        for partition in locations
        if _list_registered_partitions(spark, table_info, partition)
    }
    for location in locations.values():
        files.make_folder(spark, location)
    register_partitions(spark, table_info, locations.keys() - existing, locations)
    for partition in existing:
        spark.sql(
            f"ALTER TABLE {quote_table(table)} {_partition_clause(table_info, partition)} "
            f"SET LOCATION {quote_text(locations[partition])}"
        )
    return {
        partition: UPDATED if partition in existing else CREATED for partition in paths
    }


def purge_partitions(
    spark: SparkSession, table: str, keys: Sequence[str], values: Sequence[str]
) -> int:
    """Truncate the partitions that match a full or leading partition spec, keeping them registered.

    Returns the number of data files removed.
    """
    table_info = describe_table(spark, table)
    _require_value_per_key(keys, values)
    if tuple(keys) != _registered_keys(table_info)[: len(keys)]:
        raise InvalidPartition(
            f"{list(keys)} are not leading partition keys of {table}"
        )
    prefix = tuple(values)
    file_count = _count_files(spark, table_info, [prefix])
    if file_count:
        # Overwriting a prefix takes one job for any number of partitions, but drops their catalog entries.
        registered_partitions = _list_registered_partitions(spark, table_info, prefix)
        truncate_partitions(spark, table_info, prefix)
        register_partitions(spark, table_info, registered_partitions)
    log.info(
        "Removed %d files from %s %s",
        file_count,
        table,
        _partition_clause(table_info, prefix),
    )
    return file_count


def measure_partition(
    spark: SparkSession, table: str, spec: Mapping[str, str]
) -> PartitionSize:
    """Return the total size of the partitions that match a full or partial partition spec."""
    _require_value_per_key(list(spec), list(spec.values()))
    sizes = measure_partitions(spark, table, list(spec), [tuple(spec.values())])
    return PartitionSize(
        *sizes.agg(
            *(coalesce_zero(F.sum(f"size.{name}")) for name in PartitionSize._fields)
        ).first()
    )


def measure_partitions(
    spark: SparkSession,
    table: str,
    keys: Sequence[str],
    partitions: Collection[Partition],
) -> DataFrame:
    """Return the keys and a `size` struct (see `PartitionSize`) for each given partition that has rows."""
    rows = read_table(spark, table).filter(in_partitions(keys, partitions))
    key_cols = list(map(quote_name, keys))
    file_metadata = struct("_metadata.file_path", "_metadata.file_size").alias("_file")
    file_stats = (
        rows.select(*key_cols, file_metadata)
        .groupBy(*key_cols, "_file")
        .agg(count("*").alias("_rows"))
    )
    metrics = (F.sum("_rows"), count("*"), F.sum("_file.file_size"))
    size = struct(
        *(metric.alias(name) for metric, name in zip(metrics, PartitionSize._fields))
    )
    return file_stats.groupBy(*key_cols).agg(size.alias("size"))


def truncate_partitions(
    spark: SparkSession, table: TableInfo, prefix: Partition
) -> None:
    """Delete all data under a partition prefix with an empty overwrite. An empty prefix truncates the table."""
    _require_overwrite_mode(table, "static")
    static_keys = table.partition_keys[: len(prefix)]
    nulls = ", ".join("NULL" for name in table.schema.names if name not in static_keys)
    clause = _partition_clause(
        table, prefix, open_keys=table.partition_keys[len(prefix) :]
    )
    with settings(spark, {OVERWRITE_MODE: "static"}):
        spark.sql(
            f"INSERT OVERWRITE {quote_table(table.name)} {clause} SELECT {nulls} WHERE false"
        )


def _prepare_for_write(rows: DataFrame, table: TableInfo) -> DataFrame:
    return cluster_by_partition(_reorder_columns(rows, table), table.partition_keys)


def _reorder_columns(rows: DataFrame, table: TableInfo) -> DataFrame:
    """Select columns in table schema order, since `insertInto` resolves them by position."""
    return rows.select(*map(quote_name, table.schema.names))


def _truncate_non_empty_partitions(
    spark: SparkSession, table: TableInfo, partitions: list[Partition]
) -> None:
    # Register first, so that files left in a partition directory by a failed run are also found.
    register_partitions(spark, table, partitions)
    pending_batches = [partitions] if partitions else []
    # Most of these partitions are empty, so check them in batches and bisect only those with files.
    while pending_batches:
        if _count_files(spark, table, batch := pending_batches.pop()):
            if len(batch) == 1:
                truncate_partitions(spark, table, batch[0])
            else:
                pending_batches += [batch[: len(batch) // 2], batch[len(batch) // 2 :]]


def _count_files(
    spark: SparkSession, table: TableInfo, prefixes: Sequence[Partition]
) -> int:
    keys = table.partition_keys[: len(prefixes[0])]
    rows = read_table(spark, table.name).filter(in_partitions(keys, prefixes))
    return sum(partition.files for partition in get_scanned_partitions(rows))


def _list_registered_partitions(
    spark: SparkSession, table: TableInfo, prefix: Partition
) -> set[Partition]:
    query = (
        f"SHOW PARTITIONS {quote_table(table.name)} {_partition_clause(table, prefix)}"
    )
    return {
        tuple(unquote(segment.partition("=")[2]) for segment in spec.split("/"))
        for [spec] in spark.sql(query).collect()
    }


def _partition_clause(
    table: TableInfo, prefix: Partition, open_keys: Sequence[str] = ()
) -> str:
    static_specs = [
        f"{quote_name(key)} = {'NULL' if value == NULL_PARTITION else quote_text(value)}"
        for key, value in zip(table.partition_keys, prefix)
    ]
    return (
        f"PARTITION ({', '.join([*static_specs, *map(quote_name, open_keys)])})"
        if prefix
        else ""
    )


def _typed_partitions_sql(table: TableInfo, partitions: Sequence[Partition]) -> str:
    """Build a SQL array of the partitions cast to their key types, so month '02' compares equal to 2."""
    casts = (
        (
            f"CAST({quote_text(value)} AS {key_type})"
            for value, key_type in zip(partition, table.key_types)
        )
        for partition in partitions
    )
    return "array({})".format(
        ", ".join(f"struct({', '.join(values)})" for values in casts)
    )


def _registered_keys(table: TableInfo) -> tuple[str, ...]:
    if not table.registered:
        raise InvalidPartition(f"{table.name} is not a partitioned table")
    return table.partition_keys


def _require_overwrite_mode(table: TableInfo, mode: str) -> None:
    """Raise if the table sets a `partitionOverwriteMode` other than `mode`.

    The table option overrides the session setting, and the wrong mode deletes too much or nothing.
    """
    if table.options.get("partitionoverwritemode", mode).lower() != mode:
        raise InvalidPartition(
            f"{table.name} must not fix its own partitionOverwriteMode"
        )


def _require_value_per_key(keys: Sequence[str], values: Sequence[str]) -> None:
    if not keys or len(keys) != len(values) or not all(values):
        raise InvalidPartition(
            f"Keys {list(keys)} need one value each, not {list(values)}"
        )

"""Reconcile the catalog with an object store inventory. This module never deletes data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    isnotnull,
    left,
    length,
    lit,
    nullif,
    replace,
    rtrim,
    sequence,
    substring_index,
    when,
)

from lakeloom.functions.common import coalesce_zero
from lakeloom.operators.frames import last_by, union_all, with_non_null_column
from lakeloom.operators.joins import splittable_join
from lakeloom.operators.registry import REGISTRATION_ORDER, PARTITION_ID_COLUMNS


def _strip_trailing_slashes(folder: Column | str) -> Column:
    return rtrim(folder, lit("/"))


def _last_segment(path: Column | str) -> Column:
    return substring_index(path, "/", -1)


def _parent_prefix(key: str) -> Column:
    """Return the key up to and including its last slash."""
    return left(key, length(key) - length(_last_segment(key)))


def filter_data_files(store_objects: DataFrame) -> DataFrame:
    """Keep the objects that a reader would treat as data files, and add their `folder`."""
    is_data = col("object_key").contains("/") & _last_segment("object_key").rlike(
        "^[^_.]"
    )
    folder = _strip_trailing_slashes(_parent_prefix("object_key"))
    return store_objects.filter(is_data).withColumn("folder", folder)


def get_current_partition_locations(registrations: DataFrame) -> DataFrame:
    """Return (full_name, partition_spec, folder) from the latest registration of each partition."""
    folder = _strip_trailing_slashes(last_by(REGISTRATION_ORDER, "folder")["folder"])
    return registrations.groupBy(*PARTITION_ID_COLUMNS).agg(folder.alias("folder"))


def reconcile_partitions(
    tables: DataFrame, registrations: DataFrame, store_objects: DataFrame
) -> DataFrame:
    """Return a finding for every registered partition and every unregistered partition folder."""
    # Both uses of `folder_stats` push the same filters to the scan, so that Spark computes it only once.
    folder_stats = (
        filter_data_files(store_objects)
        .filter(isnotnull("folder"))
        .groupBy("folder")
        .agg(count("*").alias("file_count"), F.sum("size_bytes").alias("total_bytes"))
    )
    partitions = get_current_partition_locations(registrations)
    table_locations = tables.select(
        "full_name",
        _strip_trailing_slashes("folder").alias("home"),
        lit(True).alias("known"),
    )
    expected_folder = _strip_trailing_slashes(
        concat("home", lit("/"), "partition_spec")
    )
    finding = (
        when(col("known").isNull(), "unknown_table")
        .when(~coalesce(col("folder") == expected_folder, lit(False)), "misplaced")
        .when(col("file_count").isNull(), "empty")
        .otherwise("ok")
    )
    with_table_location = partitions.join(table_locations, "full_name", "left")
    registered = splittable_join(
        with_table_location, folder_stats, ["folder"], "left"
    ).withColumn("finding", finding)
    unregistered_finding = when(_last_segment("folder").contains("="), "unregistered")
    unmatched_folders = splittable_join(
        folder_stats, partitions.select("folder").distinct(), ["folder"], "left_anti"
    )
    unregistered = with_non_null_column(
        unmatched_folders, "finding", unregistered_finding
    )
    return union_all([registered, unregistered]).select(
        *PARTITION_ID_COLUMNS,
        "folder",
        "finding",
        coalesce_zero("file_count").alias("file_count"),
        coalesce_zero("total_bytes").alias("total_bytes"),
    )


def aggregate_by_prefix(store_objects: DataFrame) -> DataFrame:
    """Return (prefix, objects, bytes) for every object key prefix that ends in a slash.

    This turns a prefix match into an equi-join. Objects are pre-aggregated per folder, and the totals
    are then rolled up to the folder's ancestors.
    """
    folder_stats = store_objects.groupBy(
        _parent_prefix("object_key").alias("prefix")
    ).agg(count("*").alias("objects"), F.sum("size_bytes").alias("bytes"))
    depths = sequence(lit(1), length("prefix") - length(replace("prefix", lit("/"))))
    return (
        folder_stats.filter(col("prefix") != "")
        .withColumn("depth", explode(depths))
        .withColumn("prefix", expr("substring_index(prefix, '/', depth) || '/'"))
        .groupBy("prefix")
        .agg(F.sum("objects").alias("objects"), F.sum("bytes").alias("bytes"))
    )


def preview_purge(
    reloads: DataFrame, tables: DataFrame, store_objects: DataFrame
) -> DataFrame:
    """Report what reloading one partition, or rebuilding the table, would delete from the object store.

    `reloads` has (job_id, full_name, partition_spec). A table whose folder is missing or is the root
    of the store is marked `refused`, since its prefix would match every object.
    """
    table_location = nullif(_strip_trailing_slashes("folder"), lit(""))
    purge_plans = reloads.join(tables, "full_name").select(
        "job_id",
        table_location.isNull().alias("refused"),
        concat(table_location, lit("/"), "partition_spec", lit("/")).alias(
            "partition_prefix"
        ),
        concat(table_location, lit("/")).alias("table_prefix"),
    )
    scopes = ("partition", "table")
    prefixes = purge_plans.unpivot(
        ["job_id", "refused"],
        [f"{scope}_prefix" for scope in scopes],
        "scope",
        "prefix",
    )

    def get_scope_value(scope: str, value_col: str) -> Column:
        return F.max(when(col("scope") == f"{scope}_prefix", col(value_col)))

    return (
        splittable_join(
            prefixes, aggregate_by_prefix(store_objects), ["prefix"], "left"
        )
        .groupBy("job_id", "refused")
        .agg(
            get_scope_value("partition", "prefix").alias("partition_prefix"),
            *(
                coalesce_zero(get_scope_value(scope, metric)).alias(f"{scope}_{metric}")
                for scope in scopes
                for metric in ("objects", "bytes")
            ),
        )
    )

"""Catalog-wide queries over exported table metadata and partition registration events."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    forall,
    format_string,
    get,
    isnotnull,
    lead,
    lit,
    posexplode,
    posexplode_outer,
    size,
    split,
    struct,
    transform,
    when,
)

from lakeloom.functions import specs
from lakeloom.functions.common import coalesce_array, coalesce_zero
from lakeloom.functions.dates import Grain, period_number, period_start
from lakeloom.functions.partition_values import date_from_digits
from lakeloom.operators.frames import last_by, with_non_null_column
from lakeloom.operators.joins import splittable_join
from lakeloom.operators.partitions import CREATED, UPDATED
from lakeloom.operators.upsert import DEFAULT_BUCKETS, IncrementalAggregate, hash_bucket
from lakeloom.sources.workspace import Workspace

PARTITION_ID_COLUMNS = ("full_name", "partition_spec")
REGISTRATION_ORDER = ("registered_at", "registration_id")

_DEFAULT_GRAINS = (Grain.DAY, Grain.MONTH)

# DDL to recreate a catalog table. Placeholders: database, table, columns, partition clause, location.
_DDL_TEMPLATE = (
    "CREATE EXTERNAL TABLE IF NOT EXISTS `%s`.`%s` (%s) %sSTORED AS PARQUET LOCATION '%s' "
    "TBLPROPERTIES ('classification'='parquet');"
)


def partition_registry(
    target: Workspace, buckets: int = DEFAULT_BUCKETS
) -> IncrementalAggregate:
    """Define the incremental aggregate that tracks each partition's first and latest registration."""
    return IncrementalAggregate(
        target,
        identity=["registration_id"],
        keys=PARTITION_ID_COLUMNS,
        measures={
            "created_at": (F.min, col("registered_at")),
            "last_call": (F.max, struct(*REGISTRATION_ORDER, "folder")),
            "calls": (F.sum, lit(1)),
        },
        bucket=hash_bucket(["full_name"], buckets),
        time="registered_at",
    )


def get_registry_entries(registry_df: DataFrame) -> DataFrame:
    """Convert `partition_registry` rows to catalog entries with a created or updated status."""
    status = when(col("calls") == 1, CREATED).otherwise(UPDATED).alias("status")
    return registry_df.select(
        *PARTITION_ID_COLUMNS,
        "last_call.folder",
        "created_at",
        "last_call.registered_at",
        "calls",
        status,
    )


def summarise_table_activity(registry_df: DataFrame) -> DataFrame:
    """Aggregate `partition_registry` rows to partition count, reload count and latest registration per table."""
    latest = last_by(REGISTRATION_ORDER, "partition_spec", "folder")
    return (
        registry_df.select("*", "last_call.*")
        .groupBy("full_name")
        .agg(
            count("*").alias("created_count"),
            (F.sum("calls") - count("*")).alias("updated_count"),
            latest["partition_spec"].alias("last_spec"),
            latest["folder"].alias("last_folder"),
            latest["registered_at"].alias("last_registered_at"),
        )
    )


def get_partition_key_names(tables_df: DataFrame) -> DataFrame:
    """Return (full_name, key_names) for every catalog table."""
    return tables_df.select(
        "full_name", col("partition_keys.col_name").alias("key_names")
    )


def decode_partition_specs(registrations_df: DataFrame) -> DataFrame:
    """Explode each distinct partition spec into one row per segment, with the value unescaped."""
    partitions_df = registrations_df.select(*PARTITION_ID_COLUMNS).distinct()
    return partitions_df.select(
        "*", posexplode(specs.split_spec("partition_spec"))
    ).select(
        *PARTITION_ID_COLUMNS,
        (col("pos") + 1).alias("ordinal"),
        specs.segment_key(col("col")).alias("key_name"),
        specs.decode_value(specs.segment_value(col("col"))).alias("key_value"),
    )


def cast_partition_values(
    tables_df: DataFrame, registrations_df: DataFrame
) -> DataFrame:
    """Return the typed value of each declared key for every distinct partition of a catalog table."""
    raw_value = specs.segment_value(get(specs.split_spec("partition_spec"), col("pos")))
    return (
        _with_key_types(tables_df, registrations_df)
        .select(*PARTITION_ID_COLUMNS, posexplode("key_kinds").alias("pos", "key_kind"))
        .select(
            *PARTITION_ID_COLUMNS,
            (col("pos") + 1).alias("ordinal"),
            raw_value.alias("value"),
            "key_kind",
        )
        .withColumns(specs.parse_typed_value(col("value"), col("key_kind")))
        .drop("value", "key_kind")
    )


def with_latest_partition(
    tables_df: DataFrame, registrations_df: DataFrame
) -> DataFrame:
    """Add each table's `latest_partition` (its maximum partition spec) and `partition_count`."""
    table_stats_df = (
        _with_key_types(tables_df, registrations_df)
        .withColumn(
            "order", specs.spec_sort_key(col("partition_spec"), col("key_kinds"))
        )
        .groupBy("full_name")
        .agg(
            F.max("order")["spec"].alias("greatest"),
            count("order").alias("partition_count"),
        )
    )
    return tables_df.join(table_stats_df, "full_name", "left").select(
        *tables_df.columns,
        when(size("partition_keys") > 0, col("greatest")).alias("latest_partition"),
        coalesce_zero("partition_count").alias("partition_count"),
    )


def _with_key_types(tables_df: DataFrame, registrations_df: DataFrame) -> DataFrame:
    key_types_df = tables_df.select(
        "full_name",
        specs.classify_key_types("partition_keys.col_type").alias("key_kinds"),
    )
    return splittable_join(
        registrations_df.select(*PARTITION_ID_COLUMNS).distinct(),
        key_types_df,
        ["full_name"],
    )


def describe(table_names_df: DataFrame, tables_df: DataFrame) -> DataFrame:
    """List each requested table's columns by ordinal. A table with no columns gets one row with ordinal 0."""
    data_columns = coalesce_array("data_columns")
    all_columns = concat(data_columns, coalesce_array("partition_keys"))
    return (
        table_names_df.toDF("full_name")
        .join(tables_df.withColumn("found", lit(True)), "full_name", "left")
        .withColumn("data_column_count", size(data_columns))
        .select(
            "full_name",
            "found",
            "folder",
            "data_column_count",
            posexplode_outer(all_columns),
        )
        .select(
            "full_name",
            coalesce_zero(col("pos") + 1).alias("ordinal"),
            col("found").isNotNull().alias("table_exists"),
            col("col.col_name").alias("column_name"),
            col("col.col_type").alias("data_type"),
            (col("pos") >= col("data_column_count")).alias("is_partition_key"),
            "folder",
        )
    )


def generate_ddl(tables_df: DataFrame) -> DataFrame:
    """Return (full_name, ddl) for every table. `ddl` is null if the table metadata is incomplete."""

    def format_column_defs(array_col: str) -> Column:
        return transform(
            coalesce_array(array_col),
            lambda column: concat(
                lit("`"), column.col_name, lit("` "), column.col_type
            ),
        )

    column_defs = col("columns")
    key_defs = col("keys")
    db_name, table_name = (get(split("full_name", r"\.", 2), index) for index in (0, 1))
    partition_clause = format_string("PARTITIONED BY (%s) ", array_join(key_defs, ", "))
    is_complete = (
        table_name.isNotNull()
        & col("folder").isNotNull()
        & (size(column_defs) > 0)
        & forall(concat(column_defs, key_defs), isnotnull)
    )
    statement = format_string(
        _DDL_TEMPLATE,
        db_name,
        table_name,
        array_join(column_defs, ", "),
        when(size(key_defs) > 0, partition_clause).otherwise(""),
        "folder",
    )
    return tables_df.withColumns(
        {
            "columns": format_column_defs("data_columns"),
            "keys": format_column_defs("partition_keys"),
        }
    ).select("full_name", when(is_complete, statement).alias("ddl"))


def parse_partition_periods(
    registrations_df: DataFrame, *grains: Grain, first_year: int = 1000
) -> DataFrame:
    """Add `grain` and `period`, keeping registrations whose spec is a valid period at one of the grains."""
    spec = col("partition_spec")
    grain = col("grain")
    period = when(grain.isNotNull(), date_from_digits(spec, first_year))
    with_grain_df = registrations_df.withColumn(
        "grain", specs.infer_spec_grain(spec, *grains)
    )
    return with_non_null_column(with_grain_df, "period", period)


def find_partition_gaps(registrations_df: DataFrame) -> DataFrame:
    """Find the ranges of missing days or months between each table's registered partitions."""
    # `distinct` limits the window to one row per period, however often a table re-registers partitions.
    window = Window.partitionBy("full_name", "grain").orderBy("number")
    grain = col("grain")
    period_num = col("number")
    next_period_num = col("following")
    return (
        parse_partition_periods(registrations_df, *_DEFAULT_GRAINS)
        .select(
            "full_name", "grain", period_number(col("period"), grain).alias("number")
        )
        .distinct()
        .withColumn("following", lead("number").over(window))
        .filter(next_period_num > period_num + 1)
        .select(
            "full_name",
            "grain",
            period_start(period_num + 1, grain).alias("gap_start"),
            period_start(next_period_num - 1, grain).alias("gap_end"),
            (next_period_num - period_num - 1).alias("missing_periods"),
        )
    )


def compute_freshness(
    registrations_df: DataFrame, jobs_df: DataFrame, as_of: date, default_lag: int = 1
) -> DataFrame:
    """Compute how many periods each date-partitioned table is behind `as_of`.

    A table is late if that exceeds the maximum lag of its jobs. `jobs_df` must be normalised.
    """
    latest_df = (
        parse_partition_periods(registrations_df, *_DEFAULT_GRAINS)
        .filter(col("period") <= as_of)
        .groupBy("full_name", "grain")
        .agg(F.max("period").alias("latest_period"))
    )
    lags_df = jobs_df.groupBy(col("target_table").alias("full_name")).agg(
        F.max("defasagem").alias("lag")
    )
    as_of_num, latest_num = (
        period_number(day, col("grain")) for day in (lit(as_of), col("latest_period"))
    )
    periods_behind = (as_of_num - latest_num).cast("int")
    allowed_lag = coalesce("lag", lit(default_lag))
    return latest_df.join(lags_df, "full_name", "left").select(
        *latest_df.columns,
        periods_behind.alias("periods_behind"),
        allowed_lag.alias("allowed_lag"),
        (periods_behind > allowed_lag).alias("is_late"),
    )

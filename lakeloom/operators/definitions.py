"""Validate job definitions and their SQL in bulk."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    lower,
    nullif,
    transform,
    upper,
    when,
)

from lakeloom.functions.common import (
    case_by_key,
    clean_name,
    is_blank,
    coalesce_string,
    coalesce_zero,
)
from lakeloom.functions.dates import parse_date
from lakeloom.functions.table_names import tables_read
from lakeloom.functions.templates import (
    decode_text,
    render,
    detect_encoding,
    unknown_variables,
)

# Sentinel value that launchers pass for an unset backfill bound.
UNSET_BOUND = "190001"

BOUND_FIELDS = ("dt_ini", "dt_fim")
REQUIRED_FIELDS = ("db", "table_name", "region_name", "partition_name")
LOG_LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL")


def normalise_jobs(job_configs: DataFrame) -> DataFrame:
    """Clean the names in the job definitions, fill in defaults and add `target_table`."""
    level = upper("log_level")
    return job_configs.withColumns(
        {
            "db": clean_name("db"),
            "table_name": clean_name("table_name"),
            "partition_name": clean_name("partition_name"),
            "defasagem": coalesce_zero("defasagem"),
            "reprocessamento": coalesce("reprocessamento", lit(False)),
            "range_reprocessamento": coalesce_zero("range_reprocessamento"),
            "log_level": when(level.isin(*LOG_LEVELS), level).otherwise("INFO"),
        }
    ).withColumn("target_table", concat("db", lit("."), "table_name"))


def get_configured_targets(jobs: DataFrame) -> DataFrame:
    """Return the distinct `target_table` values of normalised jobs that specify both a database and a table."""
    jobs_with_target = jobs.filter((col("db") != "") & (col("table_name") != ""))
    return jobs_with_target.select("target_table").distinct()


def has_no_bounds() -> Column:
    """Return whether both backfill bounds of a job are unset."""
    start, end = (coalesce(bound, lit(UNSET_BOUND)) for bound in BOUND_FIELDS)
    return (start == UNSET_BOUND) & (end == UNSET_BOUND)


def parse_bound_date(bound: str) -> Column:
    """Parse a yyyyMMdd or yyyyMM (first of the month) bound as a date; null if unset or invalid."""
    return parse_date(nullif(bound, lit(UNSET_BOUND)), "yyyyMM[dd]")


def with_validation_errors(jobs: DataFrame) -> DataFrame:
    """Add `problems`, the comma-separated reasons why a job cannot be launched, and `is_valid`."""
    has_bounds = (
        parse_bound_date("dt_ini").isNotNull() & parse_bound_date("dt_fim").isNotNull()
    )
    error_conditions = {
        **{f"missing_{name}": is_blank(name) for name in REQUIRED_FIELDS},
        "missing_sql": is_blank("inline_sql") & is_blank("path_sql_origem"),
        "bad_bounds": ~(has_no_bounds() | has_bounds),
    }
    errors = concat_ws(
        ",", *(when(condition, name) for name, condition in error_conditions.items())
    )
    return jobs.withColumn("problems", errors).withColumn(
        "is_valid", col("problems") == ""
    )


def get_sql_templates(store_objects: DataFrame) -> DataFrame:
    """Return (object_key, encoding, sql_text) for every SQL file in the object store."""
    content = col("sql_bytes")
    return store_objects.filter(content.isNotNull()).select(
        "object_key",
        detect_encoding(content).alias("encoding"),
        decode_text(content).alias("sql_text"),
    )


def with_resolved_sql(jobs: DataFrame, store_objects: DataFrame) -> DataFrame:
    """Add each job's `sql_text` and `origin`, plus `object_key` and `encoding` for SQL read from a file."""
    path = col("path_sql_origem")
    is_inline = col("inline_sql").isNotNull()
    object_key = when(lower(path).endswith(".sql"), path).otherwise(
        concat(path, lit(".sql"))
    )
    is_file = col("encoding").isNotNull()
    return (
        jobs.withColumn("object_key", when(~is_inline, object_key))
        .join(get_sql_templates(store_objects), "object_key", "left")
        .withColumns(
            {
                "origin": when(is_inline, "inline")
                .when(is_file, "file")
                .otherwise("missing"),
                "object_key": when(is_file, col("object_key")),
                "sql_text": coalesce("inline_sql", "sql_text"),
            }
        )
    )


def preview_inline_sql(jobs: DataFrame, day: date) -> DataFrame:
    """Render each normalised job's inline SQL for the given day, or list its unknown variables."""
    template = col("inline_sql")
    partition_name = coalesce_string("partition_name")
    period_starts = {
        "anomes": lit(day.replace(day=1)),
        "ano": lit(day.replace(month=1, day=1)),
    }
    rendered = render(
        template, partition_name, case_by_key(partition_name, period_starts, lit(day))
    )
    return (
        jobs.filter(template.isNotNull())
        .withColumn(
            "missing_variables",
            array_join(unknown_variables(template, partition_name), ","),
        )
        .withColumn("rendered_sql", when(col("missing_variables") == "", rendered))
        .select("job_id", "rendered_sql", "missing_variables")
    )


def extract_table_references(templates: DataFrame, sql_col: str) -> DataFrame:
    """Replace a SQL column with the `tables` it reads, or null if the SQL cannot be parsed.

    Parsing is expensive relative to the input size, so the rows are first repartitioned across the cluster.
    """
    num_partitions = max(
        templates.sparkSession.sparkContext.defaultParallelism,
        int(templates.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    repartitioned = templates.filter(col(sql_col).isNotNull()).repartition(
        num_partitions, *templates.columns
    )
    return repartitioned.withColumn("tables", tables_read(col(sql_col))).drop(sql_col)


def qualified_table_names() -> Column:
    """Return the distinct `db.table` names in a job's `tables`; unqualified names default to its `db`."""
    names = transform(
        "tables", lambda t: concat_ws(".", coalesce(t["db"], "db"), t["name"])
    )
    return array_distinct(names)


def extract_source_tables(jobs: DataFrame, sql_col: str) -> DataFrame:
    """Return one row per job and `source_table`; unparsable SQL yields a single row with a null source."""
    source_tables = coalesce(qualified_table_names(), array(lit(None)))
    return (
        extract_table_references(jobs, sql_col)
        .withColumn("source_table", explode(source_tables))
        .drop("tables")
    )

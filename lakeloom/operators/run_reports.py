"""Human-readable run reports and summaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    format_string,
    lit,
    nullif,
    size,
    sort_array,
    struct,
    to_date,
    when,
)

from lakeloom.functions.common import (
    clean_name,
    coalesce_string,
    coalesce_array,
    coalesce_zero,
)
from lakeloom.operators.runs import (
    normalise_target_names,
    deduplicate_results,
    is_success,
    wall_clock_seconds,
)

# Overall run statuses.
ALL_SUCCEEDED = "SUCCESS"
SOME_FAILED = "FINISHED_WITH_ERRORS"


def with_reports(runs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Add each run's `global_status`, `loaded_partitions`, `errors` and Markdown `report`."""

    def format_value(col_name: str) -> Column:
        return coalesce(col(col_name).cast("string"), lit("-"))

    loaded_partition = when(is_success(), col("partition_value"))
    cells = (
        format_value(name)
        for name in ("partition_value", "status", "elapsed_sec", "query_id")
    )
    error_source = coalesce("partition_value", lit("job"))
    report_line = struct(
        "seq",
        loaded_partition.alias("partition"),
        when(
            loaded_partition.isNotNull(), format_string("| %s | %s | %s | %s |", *cells)
        ).alias("row"),
        when(
            ~is_success(),
            concat_ws(": ", error_source, coalesce_string("error_message")),
        ).alias("error"),
    )
    report_lines_df = (
        deduplicate_results(
            results_df, "partition_value", "elapsed_sec", "query_id", "error_message"
        )
        .groupBy("run_id")
        .agg(sort_array(collect_list(report_line)).alias("lines"))
    )
    column_to_field = {
        "loaded_partitions": "partition",
        "table_rows": "row",
        "errors": "error",
    }
    status = when(size("errors") == 0, ALL_SUCCEEDED).otherwise(SOME_FAILED)
    header = format_string(
        "# Load of `%s`, run %d\n\n- Status: **%s**\n- Started: %s UTC\n- Duration: %.2f s\n"
        "- partition_name: `%s`\n",
        "target_table",
        "run_id",
        status,
        format_value("start_at"),
        wall_clock_seconds().cast("double"),
        format_value("partition_name"),
    )
    markdown_table = _markdown_section(
        "\n| Partition | Status | Seconds | Query |\n| --- | --- | --- | --- |",
        "\n",
        "table_rows",
    )
    return (
        runs_df.join(report_lines_df, "run_id", "left")
        .withColumns(
            {
                name: coalesce_array(array_compact(f"lines.{field}"))
                for name, field in column_to_field.items()
            }
        )
        .withColumn("global_status", status)
        .withColumn(
            "report",
            concat(
                header,
                markdown_table,
                _markdown_section("\n## Errors\n", "\n- ", "errors"),
            ),
        )
        .drop("lines", "table_rows")
    )


def _markdown_section(title: str, item_prefix: str, items_col: str) -> Column:
    text = concat(array_join(array_prepend(items_col, title), item_prefix), lit("\n"))
    return when(size(items_col) > 0, text).otherwise("")


def summarise_by_owner(runs_df: DataFrame, results_df: DataFrame) -> DataFrame:
    """Aggregate runs, failures, tables, duration and bytes scanned by job owner and day."""
    run_stats_df = (
        deduplicate_results(results_df, "scanned_bytes")
        .groupBy("run_id")
        .agg(
            bool_or(~is_success()).alias("failed"),
            F.sum("scanned_bytes").alias("bytes"),
        )
    )
    owner = coalesce(nullif(clean_name("job_owner"), lit("")), lit("n/a"))
    table_stats_df = (
        normalise_target_names(runs_df)
        .join(run_stats_df, "run_id", "left")
        .groupBy(
            owner.alias("job_owner"),
            to_date("start_at").alias("run_date"),
            "target_table",
        )
        .agg(
            count("*").alias("runs"),
            count_if("failed").alias("failures"),
            F.sum(wall_clock_seconds()).alias("seconds"),
            F.sum("bytes").alias("bytes"),
        )
    )
    return table_stats_df.groupBy("job_owner", "run_date").agg(
        F.sum("runs").alias("run_count"),
        F.sum("failures").alias("failed_runs"),
        count("*").alias("table_count"),
        count_if(col("failures") > 0).alias("failed_tables"),
        F.sum("seconds").cast("double").alias("run_seconds"),
        coalesce_zero(F.sum("bytes")).alias("scanned_bytes"),
    )

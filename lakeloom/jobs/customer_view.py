"""Customer view jobs: daily orders joined to billing, deliveries and clicks."""

from datetime import date, timedelta
from math import prod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_format,
    expr,
    isnull,
    struct,
)

from lakeloom.functions.common import coalesce_zero
from lakeloom.functions.dates import DateRange, Grain
from lakeloom.jobs.common import (
    DAILY,
    RUN_DATE,
    SOURCE_DAYS,
    backfill_window,
    read_raw_sources,
    replay_load,
    template_text,
)
from lakeloom.operators.frames import build_calendar
from lakeloom.operators.joins import salted_left_join, splittable_join
from lakeloom.operators.profiling import Source
from lakeloom.operators.readiness import APPROVED, evaluate_historical_readiness
from lakeloom.plans.job import LoadJob, LoadWindow
from lakeloom.plans.loader import create_target, preview_load, run_load
from lakeloom.sources.catalog import read_table, table_exists
from lakeloom.sources.inputs import SOURCE_LAYOUTS
from lakeloom.sources.scratch import materialise
from lakeloom.sources.workspace import Database, open_database

SOURCES = ("pedidos", "faturamento", "logistica", "clickstream")

# Sources joined to orders, as source name -> (label, join key, output columns).
_JOINED_SOURCES = {
    "faturamento": ("billing", "cliente_id", ("status_pagamento",)),
    "logistica": ("delivery", "pedido_id", ("transportadora", "status_entrega")),
    "clickstream": ("click", "cliente_id", ("pagina_acessada",)),
}

# Business date expression for each table alias in the template. Billing is monthly, so it uses the order date.
_DAY_BY_ALIAS = {
    "p": "p.anomesdia",
    "f": "p.anomesdia",
    "l": "replace(l.data, '-', '')",
    "c": "concat(c.year, c.month, c.day)",
}


def customer_view_job(
    database: Database, window: LoadWindow, extra_filter: str = ""
) -> LoadJob:
    """Build the customer view's load job, appending any `AND` predicates in `extra_filter`."""
    return LoadJob(
        target=database.workspace("customer_view"),
        layout=DAILY,
        sql=template_text("customer_view") + extra_filter,
        window=window,
        single_pass=True,
        name="customer view",
    )


def customer_view(
    spark: SparkSession, input_dir: str, days: DateRange = SOURCE_DAYS
) -> DataFrame:
    """Compute the view for a date range from its SQL template, without writing it."""
    database = open_database(spark)
    database.expose(spark, input_dir, *SOURCES)
    return preview_load(
        spark, customer_view_job(database, backfill_window(days)), days.last
    )


def customer_view_load(
    spark: SparkSession,
    input_dir: str,
    database: Database | None = None,
    days: DateRange = SOURCE_DAYS,
) -> DataFrame:
    """Load the view for a date range, record the run and its lineage, and return the table."""
    database = open_database(spark, database)
    database.expose(spark, input_dir, *SOURCES)
    job = customer_view_job(database, backfill_window(days))
    run_load(spark, job, days.last)
    return read_table(spark, job.target.table)


def customer_view_refresh(
    spark: SparkSession,
    input_dir: str,
    database: Database | None = None,
    as_of: date = RUN_DATE,
    built_on: date = date(2024, 2, 27),
) -> DataFrame:
    """Reload the last six days to pick up late-arriving rows; a missing table is first built as of `built_on`."""
    database = open_database(spark, database)
    job = customer_view_job(database, LoadWindow(reprocess_range=5))
    if not table_exists(spark, job.target.table):
        initial_range = DateRange(SOURCE_DAYS.first, built_on - timedelta(days=1))
        replay_load(spark, input_dir, job, SOURCES, built_on, initial_range)
    database.expose(spark, input_dir, *SOURCES)
    run_load(spark, job, as_of)
    return read_table(spark, job.target.table)


def customer_view_gated_load(
    spark: SparkSession,
    input_dir: str,
    database: Database | None = None,
    days: DateRange = SOURCE_DAYS,
    start_hour: int = 3,
) -> DataFrame:
    """Load only the days whose four source partitions had landed by the next morning's run.

    Each day is built from the rows ingested before its run started. Readiness results are written
    to the audit log before anything is loaded, and returned with the number of rows loaded.
    """
    database = open_database(spark, database)
    database.expose(spark, input_dir, *SOURCES)
    cutoff_interval = f"INTERVAL {24 + start_hour} HOURS"
    # Derive each cutoff from the row's own date so that late-arriving rows are filtered at the scan.
    on_time_filter = "".join(
        f"AND {alias}.ingested_at < CAST(try_to_date({day_expr}, 'yyyyMMdd') AS TIMESTAMP_NTZ) + {cutoff_interval}\n"
        for alias, day_expr in _DAY_BY_ALIAS.items()
    )
    job = customer_view_job(database, backfill_window(days), on_time_filter)
    run_start = col("period").cast("timestamp_ntz") + expr(cutoff_interval)
    readiness = materialise(
        evaluate_historical_readiness(
            read_raw_sources(spark, input_dir, SOURCES), days, run_start
        )
    )
    readiness.write.mode("append").json(job.target.path("audits"))

    approved_days = readiness.filter(col("status") == APPROVED).select("period")
    create_target(spark, job)
    run_load(spark, job, days.last, periods=[day for [day] in approved_days.collect()])
    row_counts = read_table(spark, job.target.table).groupBy("anomesdia").count()
    return readiness.join(row_counts, "anomesdia", "left").select(
        "anomesdia",
        "status",
        "missing_sources",
        coalesce_zero("count").alias("rows_loaded"),
    )


def customer_view_outer(
    spark: SparkSession,
    input_dir: str,
    days: DateRange = SOURCE_DAYS,
    rows_per_task: int = 100_000,
) -> DataFrame:
    """Build the view with left joins, keeping every order and adding a match flag per joined source.

    Skewed join keys (a customer or order with more than `rows_per_task` matches in a day) are salted across tasks.
    """
    orders, *joined_sources = read_raw_sources(spark, input_dir, SOURCES)
    view = _with_join_keys(orders, days)
    output_columns, flag_columns = [], []
    # File name and row index identify a row uniquely, even among exact duplicates.
    row_id = struct("_metadata.file_name", "_metadata.row_index").alias("place")
    for source in joined_sources:
        label, join_column, columns = _JOINED_SOURCES[source.name]
        join_keys = [join_column, *source.layout.keys]
        source_df = (
            source.within(days)
            .select(*join_keys, *columns, row_id)
            .dropna(subset=[join_column])
        )
        view = salted_left_join(
            view, source_df, join_keys, f"has_{label}", "place", rows_per_task
        )
        output_columns += columns
        flag_columns.append(f"has_{label}")
    return view.select(
        "pedido_id",
        "cliente_id",
        "valor_total",
        *output_columns,
        "anomesdia",
        *flag_columns,
    )


def customer_view_reconciliation(
    spark: SparkSession, input_dir: str, days: DateRange = SOURCE_DAYS
) -> DataFrame:
    """Report, per day, how many orders the view drops and why, and the join fan-out of the rest.

    Each source is aggregated to counts before the join, so the full view is never computed.
    """
    orders, *joined_sources = read_raw_sources(spark, input_dir, SOURCES)
    orders_with_counts = _with_join_keys(orders, days)
    labels = []
    for source in joined_sources:
        label, join_column, _ = _JOINED_SOURCES[source.name]
        join_keys = [join_column, *source.layout.keys]
        key_counts = (
            source.within(days).groupBy(*join_keys).agg(count("*").alias(label))
        )
        orders_with_counts = splittable_join(
            orders_with_counts, key_counts, join_keys, "left"
        )
        labels.append(label)
    fan_out = prod(coalesce_zero(label) for label in labels)
    daily_stats = orders_with_counts.groupBy("anomesdia").agg(
        count("*").alias("order_rows"),
        *(count_if(isnull(label)).alias(f"no_{label}") for label in labels),
        count_if(fan_out > 0).alias("kept_orders"),
        F.sum(fan_out).alias("view_rows"),
        F.max(fan_out).alias("max_fanout"),
    )
    date_spine = build_calendar(spark, Grain.DAY, *days).select(
        date_format("period", DAILY.key_pattern).alias("anomesdia")
    )
    return date_spine.join(daily_stats, "anomesdia", "left").fillna(0)


def _with_join_keys(orders: Source, days: DateRange) -> DataFrame:
    """Filter orders to `days` and derive each joined source's partition keys from the order date."""
    orders_df = orders.within(days).withColumn("order_date", orders.layout.period())
    key_formats = {
        key: fmt
        for name in _JOINED_SOURCES
        for key, fmt in SOURCE_LAYOUTS[name].patterns.items()
    }
    return orders_df.withColumns(
        {key: date_format("order_date", fmt) for key, fmt in key_formats.items()}
    )

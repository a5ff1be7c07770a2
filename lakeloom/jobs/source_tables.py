"""Jobs that build partitioned copies of the raw sources and the related calendar table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, trunc

from lakeloom.functions.dates import MIN_BUSINESS_YEAR, DateRange, timestamp_ntz_literal
from lakeloom.jobs.common import (
    BILLING_MONTHS,
    DAILY,
    MONTHLY,
    RUN_DATE,
    SOURCE_DAYS,
    backfill_window,
    replay_load,
    write_partitioned_table,
    template_path,
    template_text,
)
from lakeloom.operators import partitions, tables
from lakeloom.operators.frames import create_small_dataframe
from lakeloom.plans.job import KeyPolicy, LoadJob, LoadWindow
from lakeloom.plans.loader import create_target, run_load
from lakeloom.sources.catalog import read_table, table_exists
from lakeloom.sources.inputs import SOURCE_LAYOUTS, read_input
from lakeloom.sources.workspace import Database, open_database, new_scratch_database


def create_table_as(
    spark: SparkSession, input_dir: str, database: Database | None = None
) -> DataFrame:
    """Write all deliveries to a new table, dynamically partitioned by their date key."""
    deliveries = read_input(spark, input_dir, "logistica").drop("ingested_at")
    target = open_database(spark, database).workspace("deliveries")
    return write_partitioned_table(deliveries, target, ["data"])


def scan_partitioned(
    spark: SparkSession,
    input_dir: str,
    database: Database | None = None,
    month: date = date(2024, 2, 1),
    page: str = "/carrinho",
) -> DataFrame:
    """Read one month of views of a page from the partitioned clicks table, creating it if missing."""
    target = open_database(spark, database).workspace("clicks")
    partition_cols = SOURCE_LAYOUTS["clickstream"].keys
    if not table_exists(spark, target.table):
        write_partitioned_table(
            read_input(spark, input_dir, "clickstream"), target, partition_cols
        )
    clicks = read_table(spark, target.table)
    in_month = (col("year") == f"{month:%Y}") & (col("month") == f"{month:%m}")
    return clicks.filter(in_month & (col("pagina_acessada") == page)).select(
        "evento_id",
        "cliente_id",
        col("pagina_acessada").alias("pagina"),
        "tempo_sessao",
        *partition_cols,
    )


def orders_range_backfill(
    spark: SparkSession,
    input_dir: str,
    database: Database | None = None,
    dt_ini: str = "202401",
    dt_fim: str = "20240301",
    built_on: date = date(2024, 1, 2),
) -> DataFrame:
    """Backfill orders from `dt_ini` to `dt_fim`, overriding the job's lag and reprocessing range.

    If the table does not exist, it is first built as of `built_on`. Partitions outside the bounds
    are left unchanged.
    """
    database = open_database(spark, database)
    job = LoadJob.from_arguments(
        {
            "root": database.root,
            "db": database.name,
            "table_name": "orders",
            "region_name": "default",
            "partition_name": "anomesdia",
            "path_sql_origem": template_path("orders"),
            "defasagem": 2,
            "reprocessamento": True,
            "range_reprocessamento": 3,
            "dt_ini": dt_ini,
            "dt_fim": dt_fim,
        }
    )
    if not table_exists(spark, job.target.table):
        replay_load(spark, input_dir, job, ["pedidos"], built_on, SOURCE_DAYS)
    database.expose(spark, input_dir, "pedidos")
    run_load(spark, job, RUN_DATE)
    return read_table(spark, job.target.table)


def load_stamped_partitions(
    spark: SparkSession,
    input_dir: str,
    database: Database | None = None,
    days: DateRange = DateRange(SOURCE_DAYS.first, date(2024, 3, 10)),
) -> DataFrame:
    """Load orders partitioned by ingestion date, keeping the source partition key as a column."""
    database = open_database(spark, database)
    database.expose(spark, input_dir, "pedidos")
    job = LoadJob(
        database.workspace("orders_by_arrival"),
        DAILY,
        sql_path=template_path("orders_by_arrival"),
        window=backfill_window(days),
        key_policy=KeyPolicy.STAMP,
        single_pass=True,
    )
    run_load(spark, job, days.last)
    return read_table(spark, job.target.table)


def billing_monthly_reload(
    spark: SparkSession,
    input_dir: str,
    database: Database | None = None,
    run_dates: Sequence[date] = (date(2024, 2, 1), date(2024, 2, 20), date(2024, 3, 5)),
    built_on: date = date(2023, 12, 10),
) -> DataFrame:
    """Replay runs that reload the previous month's billing, plus two more months on the 1st.

    If the table does not exist, it is first built from the months that were complete on `built_on`.
    """
    job = LoadJob(
        open_database(spark, database).workspace("billing"),
        MONTHLY,
        sql_path=template_path("billing"),
        window=LoadWindow(lag=1, reprocess_range=2, cutoff_day=1),
    )
    if not table_exists(spark, job.target.table):
        months = DateRange(
            BILLING_MONTHS.first, job.window.periods(MONTHLY.grain, built_on)[-1]
        )
        replay_load(spark, input_dir, job, ["faturamento"], built_on, months)
    for run_date in run_dates:
        replay_load(spark, input_dir, job, ["faturamento"], run_date)
    return read_table(spark, job.target.table)


def calendar_load(
    spark: SparkSession, input_dir: str, database: Database | None = None
) -> DataFrame:
    """Build the calendar table with date attributes for every day of each month that has orders."""
    job = LoadJob(
        open_database(spark, database).workspace("calendar"),
        DAILY,
        sql_path=template_path("month_calendar"),
        key_policy=KeyPolicy.ROUTE,
    )
    months = _select_source_dates(read_input(spark, input_dir, "pedidos")).select(
        trunc("day", "month")
    )
    calendar_df = _load_days(spark, job, months)
    attribute_cols = calendar_df.drop("data", "anomesdia").columns
    return calendar_df.select("data", "anomesdia", *attribute_cols).orderBy("data")


def constant_row_load(
    spark: SparkSession, input_dir: str, database: Database | None = None
) -> DataFrame:
    """Smoke-test a deployment by loading one typed constant row for each day that has sales.

    The job also sets `sql_path` to show that inline SQL takes precedence.
    """
    job = LoadJob(
        open_database(spark, database).workspace("smoke_test"),
        DAILY,
        sql=template_text("smoke_test"),
        sql_path=template_path("approved_sales"),
    )
    return _load_days(
        spark, job, _select_source_dates(read_input(spark, input_dir, "vendas_raw"))
    )


def _select_source_dates(source: DataFrame) -> DataFrame:
    partition_keys = source.select(*DAILY.keys).distinct()
    return partition_keys.select(DAILY.period(MIN_BUSINESS_YEAR).alias("day"))


def _load_days(spark: SparkSession, job: LoadJob, days: DataFrame) -> DataFrame:
    """Run the load for each distinct date in a single-column DataFrame.

    There is at most one date per partition, so they are safe to collect to the driver.
    """
    run = run_load(
        spark,
        job,
        RUN_DATE,
        periods=[day for [day] in days.distinct().collect() if day],
    )
    if not run.results:
        create_target(spark, job)
    return read_table(spark, job.target.table)


def export_partitions(
    spark: SparkSession,
    input_dir: str,
    database: Database | None = None,
    exported_on: date = date(2024, 2, 15),
) -> DataFrame:
    """Export the clickstream as of `exported_on`, then overwrite that month with its complete data.

    Returns the row count and session seconds per exported partition. No catalog entry is created.
    """
    export_path = (
        (database or new_scratch_database(spark)).workspace("click_export").data
    )
    partition_cols = SOURCE_LAYOUTS["clickstream"].keys
    clicks = read_input(spark, input_dir, "clickstream")
    in_month = (col("year") == f"{exported_on:%Y}") & (
        col("month") == f"{exported_on:%m}"
    )
    for predicate in (
        col("ingested_at") < timestamp_ntz_literal(exported_on),
        in_month,
    ):
        partitions.export_partitions(
            clicks.filter(predicate), export_path, partition_cols
        )
    exported_df = spark.read.schema(clicks.schema).parquet(export_path)
    return exported_df.groupBy(*partition_cols).agg(
        count("*").alias("row_count"),
        coalesce(F.sum("tempo_sessao"), lit(0)).alias("session_seconds"),
    )


def publish_partitions(
    spark: SparkSession, input_dir: str, database: Database | None = None
) -> DataFrame:
    """Publish two billing releases by setting a table's partition locations to exported directories.

    The first release covers the months through December 2023, as of December 10. The second
    restates the months from November onward and leaves the open month unpublished. Returns each
    month's latest registration status and the number of rows visible in the table.
    """
    target = open_database(spark, database).workspace("published_billing")
    billing = read_input(spark, input_dir, "faturamento")
    tables.create_table(spark, target.table, billing.schema, MONTHLY.keys, target.data)
    months = MONTHLY.grain.periods(*BILLING_MONTHS)
    statuses = {MONTHLY.values(month): "Unregistered" for month in months}

    def publish_release(
        name: str, df: DataFrame, export_months: list[date], publish_months: list[date]
    ) -> None:
        release_path = target.path("releases", name)
        partitions.export_partitions(
            df.filter(MONTHLY.covers(export_months)), release_path, MONTHLY.keys
        )
        locations = {
            MONTHLY.values(month): f"{release_path}/anomes={month:%Y%m}"
            for month in publish_months
        }
        statuses.update(partitions.publish_partitions(spark, target.table, locations))

    first_release_date = date(2023, 12, 10)
    restated_from = date(2023, 11, 1)
    initial_months = [month for month in months if month < first_release_date]
    restated_months = [month for month in months if month >= restated_from]
    publish_release(
        "first",
        billing.filter(col("ingested_at") < timestamp_ntz_literal(first_release_date)),
        initial_months,
        initial_months,
    )
    publish_release("second", billing, restated_months, restated_months[:-1])

    status_rows = [(month, status) for (month,), status in statuses.items()]
    visible_counts = (
        read_table(spark, target.table)
        .groupBy("anomes")
        .agg(count("*").alias("visible_rows"))
    )
    return (
        create_small_dataframe(spark, status_rows, "anomes string, status string")
        .join(visible_counts, "anomes", "left")
        .fillna(0)
    )

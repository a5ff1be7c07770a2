"""Jobs that load the approved sales table and its downstream aggregates."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_format

from lakeloom.functions.dates import DateRange, Grain
from lakeloom.functions.layouts import Layout
from lakeloom.jobs.common import (
    DAILY,
    MONTHLY,
    RUN_DATE,
    SOURCE_DAYS,
    backfill_window,
    replay_load,
    template_path,
)
from lakeloom.operators.profiling import Source, count_partition_rows
from lakeloom.plans.catch_up import catch_up
from lakeloom.plans.chain import run_chain
from lakeloom.plans.job import LoadJob, LoadWindow
from lakeloom.plans.loader import run_load
from lakeloom.plans.provision import Declaration, provision_tables
from lakeloom.sources.catalog import read_table, table_exists
from lakeloom.sources.scratch import materialise
from lakeloom.sources.workspace import Database, open_database

SOURCE = "vendas_raw"


def _build_load_job(
    database: Database, table: str, window: LoadWindow, layout: Layout = DAILY
) -> LoadJob:
    return LoadJob(
        database.workspace(table), layout, sql_path=template_path(table), window=window
    )


def approved_sales_load(
    spark: SparkSession,
    input_dir: str,
    database: Database | None = None,
    days: DateRange = SOURCE_DAYS,
) -> DataFrame:
    """Build the deduplicated approved sales table from job arguments and a SQL file."""
    database = open_database(spark, database)
    database.expose(spark, input_dir, SOURCE)
    job = LoadJob.from_arguments(
        {
            "root": database.root,
            "db": database.name,
            "table_name": "approved_sales",
            "region_name": "default",
            "partition_name": "anomesdia",
            "path_sql_origem": template_path("approved_sales"),
            "dt_ini": f"{days.first:%Y%m%d}",
            "dt_fim": f"{days.last:%Y%m%d}",
        }
    )
    run_load(spark, job, days.last)
    return read_table(spark, job.target.table)


def approved_sales_reprocess(
    spark: SparkSession,
    input_dir: str,
    database: Database | None = None,
    run_dates: DateRange = DateRange(date(2024, 2, 26), RUN_DATE),
) -> DataFrame:
    """Replay daily runs with a two-day lag, reprocessing three more days to pick up late-arriving rows."""
    database = open_database(spark, database)
    job = _build_load_job(
        database, "approved_sales", LoadWindow(lag=2, reprocess_range=3)
    )
    for run_date in Grain.DAY.periods(*run_dates):
        replay_load(spark, input_dir, job, [SOURCE], run_date)
    return read_table(spark, job.target.table)


def changed_partitions_reload(
    spark: SparkSession,
    input_dir: str,
    database: Database | None = None,
    days: DateRange = SOURCE_DAYS,
    built_on: date = date(2024, 2, 20),
) -> DataFrame:
    """Reload only the approved sales partitions whose source received rows since the last load.

    If the table does not exist, it is first built as of `built_on`. Returns one row per day with a
    reload flag and the row counts before and after.
    """
    database = open_database(spark, database)
    job = _build_load_job(database, "approved_sales", backfill_window(days))
    source_table = database.workspace(SOURCE).table

    def count_target_rows(alias: str) -> DataFrame:
        table = Source(job.target.name, read_table(spark, job.target.table), DAILY)
        return count_partition_rows([table], days).select(
            "period", col("row_count").alias(alias)
        )

    if not table_exists(spark, job.target.table):
        database.expose(spark, input_dir, SOURCE, before=built_on)
        catch_up(spark, job, source_table, built_on)
    counts_before = materialise(count_target_rows("rows_before"))
    database.expose(spark, input_dir, SOURCE)
    run = catch_up(spark, job, source_table, days.last)

    partition_key = date_format("period", DAILY.key_pattern)
    return counts_before.join(count_target_rows("rows_after"), "period").select(
        partition_key.alias("anomesdia"),
        partition_key.isin([result.partition_value for result in run.loaded]).alias(
            "reloaded"
        ),
        "rows_before",
        "rows_after",
    )


def chained_loads(
    spark: SparkSession,
    input_dir: str,
    database: Database | None = None,
    days: DateRange = SOURCE_DAYS,
) -> DataFrame:
    """Load approved sales, daily sales and monthly sales per category in dependency order."""
    database = open_database(spark, database)
    database.expose(spark, input_dir, SOURCE)
    window = backfill_window(days)
    monthly_job = _build_load_job(database, "monthly_sales", window, MONTHLY)
    jobs = [
        monthly_job,
        _build_load_job(database, "daily_sales", window),
        _build_load_job(database, "approved_sales", window),
    ]
    run_chain(spark, jobs, days.last)
    return read_table(spark, monthly_job.target.table).select(
        "anomes", "categoria_produto", "active_days", "sale_count", "total_amount"
    )


def self_reading_load(
    spark: SparkSession,
    input_dir: str,
    database: Database | None = None,
    first_day: date = SOURCE_DAYS.first,
    built_on: date = date(2024, 2, 27),
    reloaded: DateRange = DateRange(date(2024, 2, 20), RUN_DATE),
) -> DataFrame:
    """Build each customer's daily running balance, deriving each partition from the previous one.

    The table is backfilled as of `built_on`, then the `reloaded` days are reloaded from the full source.
    """
    database = open_database(spark, database)
    target = database.workspace("balances")
    columns = {
        "id_cliente": "bigint",
        "day_amount": "decimal(38,2)",
        "balance": "decimal(38,2)",
    }
    provision_tables(spark, [Declaration(target, columns, {"anomesdia": "string"})])
    job = LoadJob(
        target,
        DAILY,
        sql_path=template_path("running_balance"),
        window=backfill_window(reloaded),
        stage_first_cte=True,
    )
    backfill_days = DateRange(first_day, built_on - timedelta(days=1))
    replay_load(spark, input_dir, job, [SOURCE], built_on, backfill_days)
    database.expose(spark, input_dir, SOURCE)
    run_load(spark, job, reloaded.last)
    return read_table(spark, target.table)

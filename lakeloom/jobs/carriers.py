"""Jobs that build shipping carrier tables."""

from collections.abc import Sequence
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_format, lit

from lakeloom.functions.dates import DateRange
from lakeloom.functions.layouts import NamedKeys
from lakeloom.functions.specs import NULL_PARTITION
from lakeloom.jobs.common import (
    DAILY,
    LAST_MERGE,
    RUN_DATE,
    SOURCE_DAYS,
    backfill_window,
    template_path,
)
from lakeloom.jobs.drills import must_be_refused
from lakeloom.plans.job import LoadJob
from lakeloom.plans.loader import create_target, run_load
from lakeloom.sources.catalog import read_table
from lakeloom.sources.history import read_records
from lakeloom.sources.inputs import SOURCE_LAYOUTS
from lakeloom.sources.workspace import Database, open_database


def cte_template_load(
    spark: SparkSession,
    input_dir: str,
    database: Database | None = None,
    days: DateRange = SOURCE_DAYS,
) -> DataFrame:
    """Load each carrier's orders, customers and items per day from a template of chained CTEs.

    Returns the table with a `sources` column listing the run's upstream lineage, which excludes CTEs.
    """
    database = open_database(spark, database)
    database.expose(spark, input_dir, "pedidos", "logistica")
    target = database.workspace("carrier_summary")
    job = LoadJob(
        target,
        DAILY,
        sql_path=template_path("carrier_summary"),
        window=backfill_window(days),
        single_pass=True,
    )
    run = run_load(spark, job, days.last)
    run_record = read_records(spark, run.artifact("metadata", "run", ".json")).first()
    source_tables = sorted(
        source.source_table.rpartition(".")[2]
        for source in run_record.lineage.upstream_sources
    )
    summary_df = read_table(spark, target.table).selectExpr(
        "anomesdia", "* EXCEPT (anomesdia)"
    )
    return summary_df.withColumn("sources", lit(",".join(source_tables)))


def multi_key_load(
    spark: SparkSession,
    input_dir: str,
    database: Database | None = None,
    built_on: date = LAST_MERGE,
    carriers: Sequence[str] = (
        "D'Orvalim Fretes",
        "Brisquel Norte/Sul",
        "Trevolim Log",
    ),
    months: Sequence[str] = ("202402", "202403"),
) -> DataFrame:
    """Load deliveries partitioned by carrier and month, so that each carrier can be reloaded independently.

    Loads every (carrier, month) partition as of `built_on`, then reloads the given `carriers` and `months`
    from the full source. Also verifies that a request without a month is rejected.
    """
    database = open_database(spark, database)
    layout = NamedKeys(("transportadora", "anomes"))
    job = LoadJob(
        database.workspace("carrier_deliveries"),
        layout,
        sql_path=template_path("carrier_month"),
    )

    database.expose(spark, input_dir, "logistica", before=built_on)
    month = date_format(
        SOURCE_LAYOUTS["logistica"].period(first_year=1000), "yyyyMM"
    ).alias("anomes")
    with_carrier_df = read_table(spark, f"{database.name}.logistica").filter(
        ~col("transportadora").isin("", NULL_PARTITION)
    )
    partitions_df = with_carrier_df.select("transportadora", month).distinct().dropna()
    run_load(spark, job, built_on, [row.asDict() for row in partitions_df.collect()])

    database.expose(spark, input_dir, "logistica")
    run_load(
        spark,
        job,
        RUN_DATE,
        [dict(zip(layout.keys, values)) for values in product(carriers, months)],
    )
    with must_be_refused("a request without a month"):
        run_load(spark, job, RUN_DATE, [{"transportadora": carriers[0]}])
    return read_table(spark, create_target(spark, job).name)

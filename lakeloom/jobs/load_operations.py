"""Operational load jobs: resuming across sessions, auditing from logs, and measuring scan costs."""

import time
import uuid
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, regexp_extract, when

from lakeloom.functions.dates import DateRange, Grain
from lakeloom.jobs.common import (
    DAILY,
    RUN_DATE,
    SOURCE_DAYS,
    backfill_window,
    replay_load,
    write_partitioned_table,
    template_path,
)
from lakeloom.jobs.drills import must_be_refused
from lakeloom.operators import logs
from lakeloom.operators.frames import create_small_dataframe
from lakeloom.operators.partitions import PartitionSize, measure_partitions
from lakeloom.operators.runs import FAILED, SUCCESS
from lakeloom.operators.tables import drop_external_table, restore_table
from lakeloom.plans.batches import SQL_STEP, WRITER_STEP
from lakeloom.plans.job import LoadJob
from lakeloom.plans.journal import recorded_run
from lakeloom.plans.loader import create_target, run_load
from lakeloom.plans.provision import Declaration, provision_tables
from lakeloom.session import clone_session
from lakeloom.sources.catalog import refresh_and_read_table, read_table
from lakeloom.sources.history import read_run_history
from lakeloom.sources.inputs import SOURCE_LAYOUTS, read_input
from lakeloom.sources.scans import get_scanned_partitions
from lakeloom.sources.workspace import Database, Workspace, open_database


def load_across_sessions(
    spark: SparkSession, input_dir: str, prefix: str = "curated/orders"
) -> DataFrame:
    """Provision, load and reload orders under `prefix`, each in a new session where the table is unregistered.

    A load with a mismatched schema is rejected. `launch_no` identifies the session that wrote each row.
    """
    database = open_database(spark)
    target = replace(database.workspace("orders"), prefix=prefix)

    def start_fresh_session() -> SparkSession:
        drop_external_table(spark, target.table)
        return clone_session(spark)

    def build_job(
        launch_no: int, start: date, end: date, columns: str = "cliente_id, qtd_itens"
    ) -> LoadJob:
        sql = f"""
            SELECT pedido_id, valor_total, {columns}, {launch_no} AS launch_no, anomesdia
            FROM pedidos WHERE anomesdia = {{anomesdia}}"""
        return LoadJob(
            target, DAILY, sql, window=backfill_window(DateRange(start, end))
        )

    columns = {
        "pedido_id": "string",
        "cliente_id": "string",
        "valor_total": "double",
        "qtd_itens": "int",
    }
    provision_tables(
        start_fresh_session(),
        [Declaration(target, columns | {"launch_no": "int"}, {"anomesdia": "string"})],
    )
    replay_load(
        start_fresh_session(),
        input_dir,
        build_job(2, SOURCE_DAYS.first, date(2024, 2, 14)),
        ["pedidos"],
        date(2024, 2, 15),
    )
    database.expose(spark, input_dir, "pedidos")
    run_load(start_fresh_session(), build_job(3, date(2024, 2, 10), RUN_DATE), RUN_DATE)
    with must_be_refused("a result with other columns than the stored table"):
        run_load(
            start_fresh_session(),
            build_job(4, date(2024, 1, 1), RUN_DATE, "string(qtd_itens) AS qtd_itens"),
            RUN_DATE,
        )
    restore_table(start_fresh_session(), target.table, target.data)
    return refresh_and_read_table(spark, target.table)


def load_audit_trail(
    spark: SparkSession,
    input_dir: str,
    database: Database | None = None,
    days: DateRange = SOURCE_DAYS,
) -> DataFrame:
    """Load sales with amount validation, then parse the run log for each partition's SQL and errors."""
    database = open_database(spark, database)
    database.expose(spark, input_dir, "vendas_raw")
    target = database.workspace("checked_sales")
    job = LoadJob(
        target,
        DAILY,
        sql_path=template_path("checked_sales"),
        window=backfill_window(days),
        single_pass=True,
    )
    create_target(spark, job)
    run = run_load(spark, job, days.last)

    log_file = read_run_history(spark, database.root)["log_files"].filter(
        col("run_id") == run.run_id
    )
    day, event_type, detail = (
        regexp_extract("message", r"(?s)^Partition (\d+) (\w+)(?:: (.*))?", group)
        for group in (1, 2, 3)
    )
    error = col("error_message")
    return (
        logs.events(log_file)
        .filter(col("module_name").isin(SQL_STEP, WRITER_STEP))
        .groupBy(day.alias("anomesdia"))
        .agg(
            F.max(when(event_type == "runs", detail)).alias("executed_sql"),
            F.max(when(event_type == "failed", detail)).alias("error_message"),
        )
        .select(
            "anomesdia",
            when(error.isNull(), SUCCESS).otherwise(FAILED).alias("status"),
            "executed_sql",
            error,
            regexp_extract(error, r"offending rows: (\d+)", 1)
            .try_cast("bigint")
            .alias("offending_rows"),
        )
    )


def load_scan_costs(
    spark: SparkSession, input_dir: str, days: DateRange = SOURCE_DAYS
) -> DataFrame:
    """Load daily page views from partitioned clicks, and report the bytes scanned and stored."""
    database = open_database(spark)
    layout = SOURCE_LAYOUTS["clickstream"]
    source = database.workspace("clicks")
    target = database.workspace("pages_viewed")
    write_partitioned_table(
        read_input(spark, input_dir, "clickstream"), source, layout.keys
    )
    # Per-day queries each prune to one partition; a single pass could only prune on each key independently.
    job = LoadJob(
        target,
        DAILY,
        sql_path=template_path("pages_viewed"),
        window=backfill_window(days),
        single_pass=False,
        rebalance=False,
    )
    run = run_load(spark, job, days.last)

    periods = Grain.DAY.periods(*days)
    sizes = _count_partitions(
        spark, target, [DAILY.values(period) for period in periods]
    )
    source_bytes, target_bytes = (
        {
            part.values: part.bytes
            for part in get_scanned_partitions(
                read_table(spark, table).filter(table_layout.covers(periods))
            )
        }
        for table, table_layout in ((source.table, layout), (target.table, DAILY))
    )
    metrics = [
        (
            *day,
            sizes[day].rows,
            sizes[day].bytes,
            source_bytes.get(source_partition, 0),
            target_bytes.get(day, 0),
        )
        for day, source_partition in zip(
            map(DAILY.values, periods), map(layout.values, periods)
        )
    ]
    schema = "anomesdia string, row_count long, count_scanned_bytes long, source_bytes long, target_bytes long"
    results = read_run_history(spark, database.root)["partition_results"].filter(
        col("run_id") == run.run_id
    )
    load_scans = results.selectExpr(
        "partition_value AS anomesdia", "scanned_bytes AS load_scanned_bytes"
    )
    return load_scans.join(
        create_small_dataframe(spark, metrics, schema), "anomesdia"
    ).select(
        "anomesdia",
        "row_count",
        "load_scanned_bytes",
        "count_scanned_bytes",
        "source_bytes",
        "target_bytes",
    )


def _count_partitions(
    spark: SparkSession, target: Workspace, days: list[tuple]
) -> dict[tuple, PartitionSize]:
    """Count rows per daily partition in one query, recording each one's status, bytes and share of elapsed time."""
    with recorded_run(spark, target, {"job_name": "partition counts"}) as run:
        query_id = uuid.uuid4().hex
        start_time = time.monotonic()
        sizes = dict.fromkeys(days, PartitionSize(0, 0, 0))
        for day, size in measure_partitions(
            spark, target.table, DAILY.keys, days
        ).collect():
            sizes[day,] = PartitionSize(*size)
        avg_elapsed_sec = round((time.monotonic() - start_time) / len(days), 3)
        for [day], size in sizes.items():
            run.add_result(
                day,
                SUCCESS,
                elapsed_sec=avg_elapsed_sec,
                scanned_bytes=size.bytes,
                query_id=query_id,
            )
    return sizes

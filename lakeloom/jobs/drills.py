"""Fault-injection drills that verify loads fail safely on a deployment's own catalog, storage and data.

Each drill runs in a new scratch database, injects faults that loads encounter in practice, and
returns the resulting stored state. A drill raises if an operation that should be rejected succeeds.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count,
    inline,
    lit,
    raise_error,
    str_to_map,
)

from lakeloom.errors import SPARK_ERRORS, LakeloomError, format_error
from lakeloom.functions.common import all_of, coalesce_zero
from lakeloom.functions.dates import DateRange
from lakeloom.functions.specs import decode_value
from lakeloom.jobs.common import (
    BILLING_MONTHS,
    DAILY,
    MONTHLY,
    RUN_DATE,
    SOURCE_DAYS,
    backfill_window,
    replay_load,
    write_partitioned_table,
    template_text,
)
from lakeloom.jobs.customer_view import SOURCES
from lakeloom.operators import partitions, tables
from lakeloom.operators.frames import create_small_dataframe, union_all
from lakeloom.plans import provision
from lakeloom.plans.job import LoadJob
from lakeloom.plans.journal import recorded_run
from lakeloom.plans.loader import run_load
from lakeloom.plans.provision import Declaration
from lakeloom.plans.statements import RESULT_SCHEMA, run_statements
from lakeloom.sources.catalog import (
    describe_table,
    list_partitions,
    read_table,
    table_exists,
)
from lakeloom.sources.history import read_workspace_records
from lakeloom.sources.inputs import SOURCE_LAYOUTS, read_input, read_column_types
from lakeloom.sources.scratch import materialise
from lakeloom.sources.workspace import Database, Workspace, open_database

log = logging.getLogger(__name__)


@contextmanager
def must_be_refused(fault: str) -> Iterator[None]:
    """Expect the block to raise a Lakeloom or Spark error and log it; raise if the block succeeds."""
    try:
        yield
    except (LakeloomError, *SPARK_ERRORS) as error:
        log.warning("Refused %s: %s", fault, format_error(error))
    else:
        raise LakeloomError(f"The drill failed: {fault} was accepted")


def provision_tables(spark: SparkSession, input_dir: str) -> DataFrame:
    """Provision the customer view's sources from their file schemas, with one invalid and one duplicate declaration.

    Returns the catalog's column metadata for every table that exists afterwards.
    """
    database = open_database(spark)
    declarations = []
    for source in SOURCES:
        columns = read_column_types(spark, input_dir, source)
        del columns["ingested_at"]
        partition_columns = {
            key: columns.pop(key) for key in SOURCE_LAYOUTS[source].keys
        }
        declarations.append(
            Declaration(database.workspace(source), columns, partition_columns)
        )
    invalid_declaration = Declaration(
        database.workspace("broken"), {"id": "no_such_type"}, {"data": "string"}
    )
    declarations.insert(2, invalid_declaration)
    duplicate_declaration = replace(declarations[0], columns={"something_else": "int"})
    provision.provision_tables(spark, [*declarations, duplicate_declaration])

    targets = (declaration.target for declaration in declarations)
    return union_all(
        _describe_columns(spark, target)
        for target in targets
        if table_exists(spark, target.table)
    )


def _describe_columns(spark: SparkSession, target: Workspace) -> DataFrame:
    table_df = read_table(spark, target.table)
    partition_keys = describe_table(spark, target.table).partition_keys
    row_count = table_df.count()
    columns = [
        (target.name, ordinal, name, data_type, name in partition_keys, row_count)
        for ordinal, (name, data_type) in enumerate(table_df.dtypes, start=1)
    ]
    schema = """
        table_name string, ordinal int, column_name string, data_type string,
        is_partition_key boolean, row_count bigint"""
    return create_small_dataframe(spark, columns, schema)


def failed_load_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Attempt initial loads with faulty templates or windows, and summarise their run records."""
    database = open_database(spark)
    database.expose(spark, input_dir, "pedidos")
    valid_sql = template_text("orders")
    scenarios = {
        "no_partition_column": {
            "sql": f"SELECT * EXCEPT (anomesdia) FROM ({valid_sql})"
        },
        "syntax_error": {"sql": f"{valid_sql} AND ("},
        "missing_variable": {"sql": valid_sql.replace("{anomesdia}", "{business_day}")},
        "missing_sql_file": {"sql": None, "sql_path": f"{database.root}/no_such_file"},
        "unquoted_placeholder": {
            "sql": valid_sql.replace("'{anomesdia}'", "{anomesdia}")
        },
        "empty_window": {"window": backfill_window(DateRange(*reversed(SOURCE_DAYS)))},
    }
    outcomes = []
    for scenario, overrides in scenarios.items():
        target = database.workspace(scenario)
        job = replace(
            LoadJob(target, DAILY, valid_sql, window=backfill_window(SOURCE_DAYS)),
            **overrides,
        )
        try:
            run_load(spark, job, RUN_DATE)
        except (LakeloomError, *SPARK_ERRORS) as error:
            log.warning("Load %s ended in an error: %s", scenario, format_error(error))
        exists = table_exists(spark, target.table)
        row_count = read_table(spark, target.table).count() if exists else 0
        outcomes.append((target.table, scenario, exists, row_count))

    run_summary = (
        read_workspace_records(spark, database.root)
        .groupBy("target_table")
        .agg(
            F.max("outcome").alias("status"),
            count("*").alias("record_count"),
            F.max(array_max("results.error_message")).alias("error_message"),
        )
    )
    schema = (
        "target_table string, scenario string, table_exists boolean, rows_loaded bigint"
    )
    return (
        create_small_dataframe(spark, outcomes, schema)
        .join(run_summary, "target_table", "left")
        .select(
            "scenario",
            "status",
            "table_exists",
            "rows_loaded",
            "record_count",
            "error_message",
        )
    )


def load_isolated_failures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reload sales with mistyped amounts that overflow a decimal column; only the affected days should fail.

    Returns each day's status from the run record, with its current row count and total amount.
    """
    database = open_database(spark)
    target = database.workspace("sale_amounts")
    columns = {"id_transacao": "bigint", "valor_venda": "decimal(10,2)"}
    provision.provision_tables(
        spark, [Declaration(target, columns, {"anomesdia": "string"})]
    )
    sql = "SELECT id_transacao, valor_venda, anomesdia FROM vendas_raw WHERE anomesdia = {anomesdia}"
    job = LoadJob(target, DAILY, sql, window=backfill_window(SOURCE_DAYS))
    filtered_job = replace(
        job, sql=f"{sql} AND coalesce(abs(valor_venda) < 100000000, true)"
    )
    replay_load(spark, input_dir, filtered_job, ["vendas_raw"], date(2024, 2, 1))
    database.expose(spark, input_dir, "vendas_raw")
    run = run_load(spark, job, RUN_DATE)

    run_record = read_workspace_records(spark, database.root).filter(
        col("run_id") == run.run_id
    )
    partition_results = run_record.select(inline("results")).withColumnRenamed(
        "partition_value", "anomesdia"
    )
    daily_totals = (
        read_table(spark, target.table)
        .groupBy("anomesdia")
        .agg(count("*").alias("rows"), F.sum("valor_venda").alias("amount"))
    )
    return partition_results.join(daily_totals, "anomesdia", "left").select(
        "anomesdia",
        "status",
        coalesce_zero("rows").alias("rows_stored"),
        coalesce_zero("amount").cast("decimal(38,2)").alias("amount_stored"),
        "error_message",
    )


def load_schema_alignment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Load a declared table with reordered columns, then check that missing and extra columns are rejected."""
    database = open_database(spark)
    database.expose(spark, input_dir, "vendas_raw")
    target = database.workspace("declared_sales")
    columns = {
        "id_transacao": "bigint",
        "id_cliente": "bigint",
        "valor_venda": "decimal(18,2)",
        "status": "string",
    }
    provision.provision_tables(
        spark, [Declaration(target, columns, {"anomesdia": "string"})]
    )

    def load(select_list: str) -> None:
        sql = f"SELECT {select_list} FROM vendas_raw WHERE anomesdia = {{anomesdia}}"
        run_load(
            spark,
            LoadJob(target, DAILY, sql, window=backfill_window(SOURCE_DAYS)),
            RUN_DATE,
        )

    load("ANOMESDIA, STATUS, VALOR_VENDA, ID_CLIENTE, ID_TRANSACAO")
    with must_be_refused("a result that lacks a column"):
        load("id_transacao, valor_venda, status, anomesdia")
    with must_be_refused("a result with an extra column"):
        load("id_transacao, id_cliente, id_produto, valor_venda, status, anomesdia")
    return read_table(spark, target.table)


def replace_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Replace the billing table with its overdue customers, then try invalid SQL and an empty location."""
    target = open_database(spark).workspace("billing")
    billing = write_partitioned_table(
        read_input(spark, input_dir, "faturamento"), target, MONTHLY.keys
    )
    in_billing_months = MONTHLY.covers(MONTHLY.grain.periods(*BILLING_MONTHS))
    overdue = billing.filter(
        in_billing_months & (col("status_pagamento") == "ATRASADO")
    )

    def rebuild(df: DataFrame, location: str = target.data) -> None:
        tables.replace_table(df, target.table, MONTHLY.keys, location)

    rebuild(overdue.select("cliente_id", "anomes").distinct())
    with must_be_refused("a query that is not valid SQL"):
        rebuild(spark.sql(f"SELECT cliente_id, anomes FROM {target.table} WHERE ("))
    with must_be_refused("an empty location"):
        rebuild(read_table(spark, target.table), location="")
    return read_table(spark, target.table)


def overwrite_partition(spark: SparkSession, input_dir: str) -> DataFrame:
    """Overwrite one daily orders partition twice, another with no rows, and a third with a failing query."""
    target = open_database(spark).workspace("orders")
    orders = read_input(spark, input_dir, "pedidos").drop("ingested_at")
    write_partitioned_table(orders, target, DAILY.keys)

    def overwrite(day: str, df: DataFrame) -> None:
        with recorded_run(spark, target, {"job_name": "overwrite", "anomesdia": day}):
            partitions.overwrite_partition(
                df.filter(col("anomesdia") == day), target.table, (day,)
            )

    for _ in range(2):
        overwrite("20240229", orders.filter(col("qtd_itens") > 1))
    overwrite("20240228", orders.filter(lit(False)))
    error_expr = raise_error(lit("This failure is part of the drill")).cast("string")
    failing_df = spark.range(1).select(
        error_expr.alias("pedido_id"), lit("20240227").alias("anomesdia")
    )
    with must_be_refused("a query that fails while it runs"):
        overwrite("20240227", union_all([orders, failing_df]))
    return read_table(spark, target.table)


def purge_partitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Purge one month and two single days of clicks, then attempt a purge with a missing partition value.

    Returns every partition that is still registered, with its row counts before and after.
    """
    target = open_database(spark).workspace("clicks")
    keys = SOURCE_LAYOUTS["clickstream"].keys
    clicks = read_input(spark, input_dir, "clickstream")
    write_partitioned_table(
        clicks.filter(all_of(col(key) != "" for key in keys)), target, keys
    )

    def count_rows_by_partition(alias: str) -> DataFrame:
        return (
            read_table(spark, target.table).groupBy(*keys).agg(count("*").alias(alias))
        )

    counts_before = materialise(count_rows_by_partition("rows_before"))
    with recorded_run(spark, target, {"job_name": "purge"}) as run:
        for values in (("2024", "01"), ("2024", "02", "29"), ("2024", "02", "2")):
            removed_count = partitions.purge_partitions(
                spark, target.table, keys[: len(values)], values
            )
            run.note(
                logging.INFO,
                "purge",
                f"Removed {removed_count} files below {'/'.join(values)}",
            )
    with must_be_refused("two keys with one value"):
        partitions.purge_partitions(spark, target.table, keys[:2], ["2024"])

    spec = str_to_map("partition_spec", lit("/"), lit("="))
    return (
        list_partitions(spark, describe_table(spark, target.table))
        .select(*(decode_value(spec[key]).alias(key) for key in keys))
        .join(counts_before, list(keys), "left")
        .join(count_rows_by_partition("rows_after"), list(keys), "left")
        .fillna(0)
    )


def run_sql_statements(
    spark: SparkSession, input_dir: str, database: Database | None = None
) -> DataFrame:
    """Run three valid queries on the sources, interleaved with two invalid statements."""
    database = open_database(spark, database)
    database.expose(spark, input_dir, *SOURCES)
    statements = (
        "SELECT DISTINCT cliente_id FROM pedidos",
        "SELECT * FROM no_such_table",
        "SELECT DISTINCT cliente_id FROM clickstream EXCEPT SELECT DISTINCT cliente_id FROM faturamento",
        "THIS IS NOT SQL",
        "SELECT pedido_id FROM logistica GROUP BY pedido_id HAVING count(*) > 1",
    )
    results = create_small_dataframe(
        spark, run_statements(spark, statements, database.name), RESULT_SCHEMA
    )
    report = tables.save_report(results, database.workspace("statement_results"))
    return report.select("statement_no", "status", "row_count", "reason")

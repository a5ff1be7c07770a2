"""Tests for job side outputs: quarantine tables, audits, reports and run records."""

import re
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit

from lakeloom.functions.dates import DateRange
from lakeloom.jobs import (
    customer_view,
    drills,
    load_operations,
    log_reports,
    run_history,
    sales,
    source_quality,
)
from lakeloom.jobs.expected import expected_sql
from lakeloom.plans import batches
from lakeloom.sources.history import read_workspace_records
from lakeloom.sources.inputs import read_input
from lakeloom.sources.workspace import FOLDERS
from tests.awkward_inputs import MALFORMED_LOGS
from tests.support import (
    assert_matches_sql,
    to_multiset,
    list_partitions,
    get_physical_plan,
    write_inputs,
)


def test_customer_view_records_lineage_and_ddl(spark, database, sample_dir):
    customer_view.customer_view_load(spark, sample_dir, database)
    target = database.workspace("customer_view")
    [record] = read_workspace_records(spark, database.root).collect()
    sources = {
        source.source_table.partition(".")[2]: source
        for source in record.lineage.upstream_sources
    }
    assert sources.keys() == set(customer_view.SOURCES)
    assert sources["clickstream"].partition_keys == ["year", "month", "day"]
    [latest_month] = (
        read_input(spark, sample_dir, "faturamento").agg(F.max("anomes")).first()
    )
    assert sources["faturamento"].partition_spec == f"anomes={latest_month}"
    assert "PARTITIONED BY (anomesdia)" in record.artifacts.ddl
    assert (
        record.metrics.success_count == len(list_partitions(spark, target.table)) == 65
    )
    assert {folder.name for folder in Path(target.path()).iterdir()} == set(FOLDERS)


def test_blocked_days_are_audited_and_get_no_partition(spark, database, awkward_dir):
    status_df = customer_view.customer_view_gated_load(
        spark, awkward_dir, database
    ).drop("rows_loaded")
    target = database.workspace("customer_view")
    assert to_multiset(
        spark.read.json(target.path("audits")).select(status_df.columns)
    ) == to_multiset(status_df)
    approved = {
        f"anomesdia={row.anomesdia}"
        for row in status_df.collect()
        if row.status == "APPROVED"
    }
    assert approved and list_partitions(spark, target.table) == approved


def test_chained_jobs_record_their_upstream_table(spark, database, awkward_dir):
    sales.chained_loads(spark, awkward_dir, database)
    records = read_workspace_records(spark, database.root).orderBy("start_at").collect()
    upstream_tables = [
        source.source_table
        for record in records
        for source in record.lineage.upstream_sources
    ]
    assert upstream_tables == [
        f"{database.name}.{name}"
        for name in ("vendas_raw", "approved_sales", "daily_sales")
    ]


def test_malformed_logs_are_quarantined(spark, database, awkward_dir):
    log_reports.log_events_ingest(spark, awkward_dir, database)
    quarantine_df = spark.table(f"{database.name}.log_events_quarantine")
    assert to_multiset(quarantine_df.select("log_json")) == to_multiset(
        zip(MALFORMED_LOGS)
    )


def test_invalid_key_rows_are_quarantined_with_all_columns(
    spark, database, awkward_dir
):
    source_quality.unloadable_rows_quarantine(spark, awkward_dir, database)
    quarantine_df = spark.table(f"{database.name}.unloadable_rows")
    missing_key_df = quarantine_df.filter(
        "table_name = 'pedidos' AND reason = 'missing'"
    ).select("pedidos.*")
    assert to_multiset(missing_key_df) == to_multiset(
        read_input(spark, awkward_dir, "pedidos").filter("nvl(anomesdia, '') = ''")
    )


def test_archiving_run_records_is_idempotent(spark, database, awkward_dir):
    first_result = to_multiset(
        run_history.run_records_archive(spark, awkward_dir, database)
    )
    assert (
        to_multiset(run_history.run_records_archive(spark, awkward_dir, database))
        == first_result
    )


def test_saved_reports_include_every_partition_and_error(spark, database, awkward_dir):
    reports = run_history.run_reports(spark, awkward_dir, database).collect()
    files = Path(database.workspace("run_reports").path("reports")).rglob("part-*")
    saved_text = "".join(file.read_text(encoding="utf-8") for file in files)
    for run in reports:
        assert run.report in saved_text
        assert all(
            item in run.report
            for item in (run.global_status, *run.loaded_partitions, *run.errors)
        )


def test_gated_load_pushes_late_row_filter_down_to_scans(
    spark, monkeypatch, sample_dir
):
    plans = []
    monkeypatch.setattr(
        batches,
        "overwrite_partitions",
        lambda df, *_: plans.append(get_physical_plan(df)),
    )
    customer_view.customer_view_gated_load(spark, sample_dir)
    filtered_tables = re.findall(
        r"Filter .*\(ingested_at#\d+ < .*\n.*FileScan parquet \S+\.([a-z]+)_", plans[0]
    )
    assert set(filtered_tables) == {"pedidos", "logistica", "clickstream"}


def test_audit_trail_records_executed_sql_and_full_error_per_day(spark, sample_dir):
    audit_df = load_operations.load_audit_trail(spark, sample_dir)
    assert_matches_sql(
        audit_df.drop("executed_sql", "error_message"),
        sample_dir,
        expected_sql("load_audit_trail"),
    )
    for row in audit_df.collect():
        assert f"'{row.anomesdia}'" in row.executed_sql and "{" not in row.executed_sql
        expected_error = f"amount out of range\noffending rows: {row.offending_rows}"
        assert (
            row.error_message is None
            if row.status == "Success"
            else expected_error in row.error_message
        )


def test_scan_costs_match_daily_partition_sizes(spark, sample_dir):
    costs_df = load_operations.load_scan_costs(spark, sample_dir)
    assert_matches_sql(
        costs_df.select("anomesdia", "row_count"),
        sample_dir,
        expected_sql("load_scan_costs"),
    )
    for row in costs_df.collect():
        assert (row.load_scanned_bytes, row.count_scanned_bytes) == (
            row.source_bytes,
            row.target_bytes,
        )
        assert (row.row_count > 0) == (row.source_bytes > 0) == (row.target_bytes > 0)


def test_pages_viewed_is_written_without_an_extra_shuffle(spark, monkeypatch, tmp_path):
    def make_click(customer, page, day):
        return ("e", customer, page, 1, "2024", "02", day, datetime(2024, 3, 1))

    plans = {}
    original_insert = DataFrameWriter.insertInto

    def capture_plan_and_insert(writer, table, **options):
        plans[table] = get_physical_plan(writer._df)
        original_insert(writer, table, **options)

    monkeypatch.setattr(DataFrameWriter, "insertInto", capture_plan_and_insert)
    # Synthetic clicks: duplicates, nulls, empty strings, invalid date keys, and no rows on the 28th.
    clicks = product(("a", "", None), ("/", "/", None), ("27", "29", "", None))
    input_dir = write_inputs(
        tmp_path, clickstream=[make_click(*fields) for fields in clicks]
    )
    costs_df = load_operations.load_scan_costs(
        spark, input_dir, DateRange(date(2024, 2, 27), date(2024, 2, 29))
    )
    assert to_multiset(costs_df.select("anomesdia", "row_count")) == to_multiset(
        [("20240227", 6), ("20240228", 0), ("20240229", 6)]
    )
    [target] = [table for table in plans if "pages_viewed" in table]
    assert plans[target].count("Exchange") == 3
    assert (
        len(spark.table(target).inputFiles()) == 2
        and len(list_partitions(spark, target)) == 3
    )


def test_running_balances_do_not_rescan_sales_per_day(
    spark, monkeypatch, tmp_path, database
):
    def make_sale(
        sale_id,
        customer_id,
        amount,
        day,
        status="APROVADA",
        ingested_at=datetime(2024, 2, 1),
    ):
        return (
            sale_id,
            customer_id,
            1,
            amount and Decimal(amount),
            None,
            "pix",
            status,
            day,
            ingested_at,
        )

    scanned_files = []
    original_write = batches.overwrite_partitions

    def capture_input_files_and_write(df, *args):
        scanned_files.extend(df.inputFiles())
        original_write(df, *args)

    monkeypatch.setattr(batches, "overwrite_partitions", capture_input_files_and_write)
    # Synthetic sales: duplicates, nulls, a restated amount, invalid date keys, late rows, and no rows on the 28th.
    rows = [
        make_sale(1, 7, 10, "20240227"),
        make_sale(None, None, -3, "20240227"),
        make_sale(2, 8, None, "20240227"),
    ] * 2
    rows += [
        make_sale(1, 7, 10, "20240229"),
        make_sale(1, 7, 11, "20240229"),
        make_sale(3, 7, 99, "20240229", None),
    ]
    rows += [make_sale(4, 7, 99, day) for day in (None, "", "2024-02-27")]
    rows += [
        make_sale(5, 8, 5, day, ingested_at=datetime(2024, 3, 5))
        for day in ("20240227", "20240229")
    ]
    input_dir = write_inputs(tmp_path / "in", vendas_raw=rows)
    leap_day = date(2024, 2, 29)
    reload_range = DateRange(date(2024, 2, 28), leap_day)
    balances_df = sales.self_reading_load(
        spark, input_dir, database, date(2024, 2, 27), leap_day, reload_range
    )
    expected = {
        "20240227": [(7, 10, 10), (None, -3, -3), (8, 0, 0)],
        "20240228": [(7, 0, 10), (None, 0, -3), (8, 0, 0)],
        "20240229": [(7, 21, 31), (None, 0, -3), (8, 5, 5)],
    }
    assert to_multiset(balances_df) == to_multiset(
        [(*row, day) for day in expected for row in expected[day]]
    )
    assert scanned_files and not [
        file for file in scanned_files if "vendas_raw" in file
    ]
    upstream_df = read_workspace_records(spark, database.root).select(
        "lineage.upstream_sources.source_table"
    )
    provisioning = ([],)
    backfill = ([f"{database.name}.balances", f"{database.name}.vendas_raw"],)
    assert to_multiset(upstream_df) == to_multiset([provisioning, backfill, backfill])


def test_running_balances_are_empty_without_sales(spark, tmp_path, database):
    date_range = DateRange(date(2024, 2, 27), date(2024, 2, 29))
    assert not to_multiset(
        sales.self_reading_load(
            spark, write_inputs(tmp_path / "in"), database, *date_range, date_range
        )
    )
    assert len(list_partitions(spark, f"{database.name}.balances")) == 3


def test_row_counts_record_scanned_bytes_for_window_only(spark, tmp_path, database):
    orders_df = spark.sql(
        "SELECT 'o' AS pedido_id, explode(array('20240229', '20200101')) AS anomesdia"
    )
    orders_df.write.partitionBy("anomesdia").parquet(
        str(tmp_path / "in/pedidos.parquet")
    )
    source_quality.partition_row_counts(spark, write_inputs(tmp_path / "in"), database)
    [[result]] = (
        read_workspace_records(spark, database.root)
        .select(explode("results"))
        .collect()
    )
    source_globs = (
        "pedidos.parquet/anomesdia=20240229",
        "faturamento*",
        "logistica*",
        "clickstream*",
        "vendas*",
    )
    expected_bytes = sum(
        file.stat().st_size
        for pattern in source_globs
        for file in tmp_path.glob(f"in/{pattern}/*.parquet")
    )
    assert (result.status, result.scanned_bytes) == (
        "Success",
        expected_bytes,
    ) and result.elapsed_sec > 0


def test_provisioning_infers_schema_from_files(spark, tmp_path, sample_dir):
    extended_df = read_input(spark, sample_dir, "pedidos").withColumn("canal", lit(1.5))
    extended_df.write.parquet(str(tmp_path / "pedidos.parquet"))
    columns_df = drills.provision_tables(spark, write_inputs(tmp_path)).filter(
        "column_name = 'canal'"
    )
    assert to_multiset(columns_df) == to_multiset(
        [("pedidos", 5, "canal", "double", False, 0)]
    )


def test_statement_results_have_unique_query_ids_and_elapsed_times(
    spark, database, sample_dir
):
    drills.run_sql_statements(spark, sample_dir, database)
    results = spark.table(f"{database.name}.statement_results").collect()
    assert len({result.query_id for result in results}) == 5
    assert all(result.elapsed_sec > 0 for result in results)

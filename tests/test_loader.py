"""Tests for the loader: partition writes, preservation of existing data and run metadata."""

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import isnotnull

from lakeloom import (
    Declaration,
    KeyPolicy,
    Layout,
    LoadJob,
    LoadWindow,
    Outcome,
    catch_up,
    preview_load,
    provision_tables,
    run_chain,
    run_load,
)
from lakeloom.errors import (
    InvalidJob,
    InvalidTemplate,
    LoadFailed,
    LoadStopped,
    SchemaMismatch,
    SourcesNotReady,
    UnsafeLocation,
)
from lakeloom.jobs.customer_view import SOURCES
from lakeloom.jobs.expected import expected_sql
from lakeloom.operators import logs, runs
from lakeloom.operators.frames import create_small_dataframe
from lakeloom.operators.tables import drop_external_table
from lakeloom.plans import batches
from lakeloom.session import settings, clone_session
from lakeloom.sources.history import read_run_history, read_workspace_records
from tests.support import (
    assert_matches_sql,
    to_multiset,
    list_data_files,
    list_partitions,
    write_inputs,
)

AS_OF_DATE = date(2024, 3, 1)
FIRST = "20240228"
SECOND = "20240229"
THIRD = "20240301"
COPY_SQL = "SELECT n, anomesdia FROM numbers WHERE anomesdia = '{anomesdia}'"
DAILY_ROWS = [(1, FIRST), (2, SECOND), (3, THIRD)]
RESTATED_ROWS = [(10, FIRST), (20, SECOND), (30, THIRD)]


@pytest.fixture
def job(database):
    window = LoadWindow(reprocess_range=2)
    return LoadJob(
        database.workspace("target"), Layout.of("anomesdia"), COPY_SQL, window=window
    )


@pytest.fixture
def load(spark, job):
    def load_rows(rows, as_of=AS_OF_DATE, should_stop=None, **overrides):
        create_small_dataframe(
            spark, rows, "n int, anomesdia string"
        ).createOrReplaceTempView("numbers")
        return run_load(
            spark, replace(job, **overrides), as_of, should_stop=should_stop
        )

    yield load_rows
    spark.catalog.dropTempView("numbers")


@pytest.fixture
def stored(spark, job):
    return lambda: to_multiset(spark.table(job.target.table))


def get_partition_statuses(run):
    return {result.partition_value: result.status for result in run.results}


def test_first_load_creates_table_and_rerun_is_idempotent(job, load, stored):
    first_run = load(DAILY_ROWS)
    rerun = load(DAILY_ROWS)
    assert stored() == to_multiset(DAILY_ROWS)
    assert set(get_partition_statuses(first_run).values()) == {"First Load"}
    assert set(get_partition_statuses(rerun).values()) == {"Success"}
    assert "PARTITIONED BY (anomesdia)" in first_run.ddl and rerun.ddl is None
    assert all(
        file.endswith(".gz.parquet") for file in list_data_files(job.target.data)
    )


def test_preview_returns_window_rows_without_writing(spark, job, load, stored):
    load(DAILY_ROWS, window=LoadWindow())
    assert to_multiset(preview_load(spark, job, AS_OF_DATE)) == to_multiset(DAILY_ROWS)
    assert preview_load(
        spark, replace(job, window=LoadWindow(reprocess_range=-1)), AS_OF_DATE
    ).isEmpty()
    assert stored() == to_multiset(DAILY_ROWS[2:])


def test_concurrent_loads_in_shared_session_are_isolated(spark, job, load, stored):
    load(DAILY_ROWS)
    single_day_jobs = [replace(job, window=LoadWindow(lag)) for lag in (0, 1, 0)]
    with ThreadPoolExecutor() as pool:
        assert all(
            run.loaded
            for run in pool.map(
                lambda day_job: run_load(spark, day_job, AS_OF_DATE), single_day_jobs
            )
        )
    assert stored() == to_multiset(DAILY_ROWS)
    assert spark.catalog.currentDatabase() == "default"


def test_overwrites_only_window_and_truncates_partitions_without_source_rows(
    spark, job, load, stored
):
    load(DAILY_ROWS)
    load([(10, FIRST), (30, THIRD)], as_of=date(2024, 3, 2))
    assert stored() == to_multiset([(1, FIRST), (30, THIRD)])
    days = (FIRST, SECOND, THIRD, "20240302")
    assert list_partitions(spark, job.target.table) == {
        f"anomesdia={day}" for day in days
    }


@pytest.mark.parametrize("single_pass", [True, False])
def test_failed_partition_keeps_existing_data_while_others_load(
    load, stored, single_pass
):
    load(DAILY_ROWS)
    failing_sql = COPY_SQL.replace("SELECT n", "SELECT int(n + 0 / (n - 20)) AS n")
    run = load(RESTATED_ROWS, sql=failing_sql, single_pass=single_pass)
    assert stored() == to_multiset([(10, FIRST), (2, SECOND), (30, THIRD)])
    assert get_partition_statuses(run) == {
        FIRST: "Success",
        SECOND: "Failed",
        THIRD: "Success",
    }
    assert run.outcome is Outcome.PARTIAL
    assert "FINISHED_WITH_ERRORS" in run.report() and "DIVIDE_BY_ZERO" in run.report()


def test_partition_fails_when_query_returns_rows_outside_it(load, stored):
    load(DAILY_ROWS)
    run = load(RESTATED_ROWS, sql=COPY_SQL.replace("anomesdia =", "anomesdia <="))
    assert stored() == to_multiset([(10, FIRST), (2, SECOND), (3, THIRD)])
    assert all(
        "outside the partition" in failure.error_message for failure in run.failures
    )


def test_stamp_policy_does_not_require_partition_column(load, stored):
    load(DAILY_ROWS, sql="SELECT max(n) AS n FROM numbers", key_policy=KeyPolicy.STAMP)
    assert stored() == to_multiset([(3, FIRST), (3, SECOND), (3, THIRD)])


@pytest.mark.parametrize("batch_size", [None, 1])
def test_route_policy_keeps_last_write_per_partition(load, stored, batch_size):
    sql = (
        "SELECT int({day}) AS n, anomesdia FROM numbers WHERE anomesdia >= {anomesdia}"
    )
    load(
        DAILY_ROWS + [(4, "x")],
        sql=sql,
        key_policy=KeyPolicy.ROUTE,
        batch_size=batch_size,
    )
    assert stored() == to_multiset([(28, FIRST), (29, SECOND), (1, THIRD), (1, "x")])


def test_self_referencing_load_reads_previous_period(load, stored):
    load(DAILY_ROWS)
    running_total_sql = """
        SELECT int(sum(n)) AS n, {anomesdia} AS anomesdia FROM (
            SELECT n FROM numbers WHERE anomesdia = {anomesdia}
            UNION ALL SELECT n FROM target WHERE to_date(anomesdia, 'yyyyMMdd') = date({data}) - 1)"""
    load(RESTATED_ROWS, sql=running_total_sql, gated=True)
    assert stored() == to_multiset([(10, FIRST), (30, SECOND), (60, THIRD)])


@pytest.mark.parametrize(
    ("coalescing", "batch_size"), [("true", 1), ("true", 2), ("false", 2)]
)
def test_load_without_rebalance_overwrites_and_truncates_partitions(
    spark, job, load, stored, coalescing, batch_size
):
    load(DAILY_ROWS)
    rows = [(n, FIRST) for n in (None, *range(50))]
    overrides = {
        "sql": COPY_SQL.replace("SELECT", "SELECT DISTINCT"),
        "single_pass": False,
        "rebalance": False,
    }
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": coalescing}):
        load(rows * 2, batch_size=batch_size, **overrides)
    assert stored() == to_multiset(rows) and len(list_data_files(job.target.data)) == 1


@pytest.fixture
def staged_job(spark, database, job):
    def make_staged_job(rows, partition_keys=()):
        source_df = create_small_dataframe(spark, rows, "n int, anomesdia string")
        source_df.write.partitionBy(*partition_keys).mode("append").saveAsTable(
            f"{database.name}.src"
        )
        sql = """
            WITH part AS ( -- (
                SELECT int(6 / n) AS n, anomesdia FROM src WHERE anomesdia = {anomesdia} AND anomesdia != ')'
            ) SELECT * FROM part"""
        return replace(
            job, sql=sql, single_pass=False, batch_size=1, stage_first_cte=True
        )

    return make_staged_job


@pytest.mark.parametrize("keys", [(), ("anomesdia",)])
def test_staged_load_resumes_unless_source_changed(spark, staged_job, stored, keys):
    job = staged_job(DAILY_ROWS, keys)
    staged_files = set()

    def stop_at_second_period(period):
        staged_files.update(list_data_files(job.target.path("temp")))
        return period.day == 29

    for late_rows, expected_partitions in (
        ([], [SECOND, THIRD]),
        ([(6, FIRST)], [FIRST, SECOND, THIRD]),
    ):
        with pytest.raises(LoadStopped):
            run_load(spark, job, AS_OF_DATE, should_stop=stop_at_second_period)
        assert (
            list(
                get_partition_statuses(
                    run_load(
                        spark,
                        staged_job(late_rows, keys) if late_rows else job,
                        AS_OF_DATE,
                    )
                )
            )
            == expected_partitions
        )
    assert stored() == to_multiset([(6, FIRST), (1, FIRST), (3, SECOND), (2, THIRD)])
    assert bool(staged_files) == (not keys) and not list_data_files(
        job.target.path("temp")
    )


def test_staged_cte_error_fails_only_affected_period(spark, staged_job, stored):
    run = run_load(spark, staged_job([(1, FIRST), (0, SECOND), (3, THIRD)]), AS_OF_DATE)
    assert [failure.partition_value for failure in run.failures] == [SECOND]
    assert stored() == to_multiset([(6, FIRST), (2, THIRD)])


def test_rejects_staging_cte_that_reads_target(load):
    load(DAILY_ROWS)
    with pytest.raises(InvalidTemplate, match="cannot be staged"):
        load(
            [],
            sql=f"WITH own AS ({COPY_SQL.replace('numbers', 'target')}) TABLE own",
            stage_first_cte=True,
        )


def test_cancelled_load_stops_without_retrying_partitions(spark, load, stored):
    load(DAILY_ROWS)
    spark.sparkContext._jsc.sc().cancelJobGroupAndFutureJobs("unwanted")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "unwanted")
    try:
        with pytest.raises(LoadStopped):
            load(RESTATED_ROWS)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert stored() == to_multiset(DAILY_ROWS)


def test_partitions_with_numeric_composite_keys_are_loaded_and_truncated(
    spark, job, load, stored
):
    key_types = dict.fromkeys(("year", "month", "day"), "int")
    provision_tables(spark, [Declaration(job.target, {"N": "bigint"}, key_types)])
    overrides = {"layout": Layout.of(*key_types), "key_policy": KeyPolicy.STAMP}
    sql = COPY_SQL.replace("n, anomesdia", "n")
    load(DAILY_ROWS, sql=sql, **overrides)
    load(RESTATED_ROWS[1:], sql=sql, **overrides)
    assert stored() == to_multiset([(20, 2024, 2, 29), (30, 2024, 3, 1)])
    assert len(list_partitions(spark, job.target.table)) == 3


def test_first_load_leaves_no_table_when_all_partitions_fail(spark, job, load):
    with pytest.raises(LoadFailed, match="no luck"):
        load(
            DAILY_ROWS,
            sql=COPY_SQL.replace("SELECT n", "SELECT int(raise_error('no luck')) AS n"),
        )
    assert not spark.catalog.tableExists(job.target.table)


def test_rejects_ddl_statement_as_template(job, load, stored):
    load(DAILY_ROWS)
    with pytest.raises(AnalysisException):
        load(DAILY_ROWS, sql=f"DROP TABLE {job.target.table}")
    assert stored() == to_multiset(DAILY_ROWS)


def test_rejected_load_is_recorded_and_restores_session_state(spark, job, load):
    load(DAILY_ROWS)
    state_before = spark.conf.getAll, spark.catalog.currentDatabase()
    with pytest.raises(SchemaMismatch):
        load(DAILY_ROWS, layout=Layout.of("data"))
    assert (spark.conf.getAll, spark.catalog.currentDatabase()) == state_before
    [record] = (
        read_workspace_records(spark, job.target.root)
        .filter("outcome = 'Failed'")
        .collect()
    )
    assert "not partitioned by data" in Path(record.artifacts.report).read_text()
    assert "CRITICAL" in Path(record.artifacts.log).read_text()


def test_latin1_sql_file_is_resolved_without_extension_and_copied(
    tmp_path, job, load, stored
):
    sql = "SELECT 'ação' AS word, {anomesdia} AS anomesdia;"
    (tmp_path / "words.sql").write_bytes(sql.encode("latin-1"))
    load([], sql=None, sql_path=str(tmp_path / "words"), window=LoadWindow())
    assert stored() == to_multiset([("ação", THIRD)])
    assert Path(job.target.path("sql", "words.sql")).read_text(encoding="utf-8") == sql


def test_stopped_load_resumes_after_last_completed_batch(job, load, stored):
    with pytest.raises(LoadStopped):
        load(DAILY_ROWS, batch_size=1, should_stop=lambda period: period.day == 29)
    # Simulate the truncated file left by a process killed mid-commit.
    truncated_file = Path(job.target.data, f"anomesdia={SECOND}", "part-0.parquet")
    truncated_file.parent.mkdir()
    truncated_file.write_bytes(b"PAR1")
    assert set(get_partition_statuses(load(RESTATED_ROWS[::2], batch_size=1))) == {
        SECOND,
        THIRD,
    }
    assert stored() == to_multiset([(1, FIRST), (30, THIRD)])
    load(RESTATED_ROWS, batch_size=1)
    assert stored() == to_multiset(RESTATED_ROWS)


def test_table_is_recovered_after_catalog_loss(spark, job, load, stored):
    load(DAILY_ROWS)
    drop_external_table(spark, job.target.table)
    assert get_partition_statuses(load(RESTATED_ROWS, window=LoadWindow())) == {
        THIRD: "Success"
    }
    assert stored() == to_multiset([(1, FIRST), (2, SECOND), (30, THIRD)])


def test_new_session_enforces_existing_table_schema(spark, job, load, stored):
    load(DAILY_ROWS)
    drop_external_table(spark, job.target.table)
    with pytest.raises(SchemaMismatch):
        load(RESTATED_ROWS, sql=COPY_SQL.replace("SELECT n", "SELECT n AS renamed"))
    drop_external_table(spark, job.target.table)
    load(
        RESTATED_ROWS,
        sql=COPY_SQL.replace("SELECT n", "SELECT string(n) AS n"),
        window=LoadWindow(),
    )
    assert stored() == to_multiset([(1, FIRST), (2, SECOND), (30, THIRD)])


def test_new_session_resumes_backfill_and_recovers_source_tables(
    spark, database, job, load
):
    load(DAILY_ROWS)
    downstream_job = replace(
        job,
        target=database.workspace("next"),
        sql=COPY_SQL.replace("numbers", "target"),
        batch_size=1,
    )

    def interrupt_load_and_drop_tables():
        with pytest.raises(LoadStopped):
            run_load(
                spark,
                downstream_job,
                AS_OF_DATE,
                should_stop=lambda period: period == AS_OF_DATE,
            )
        for load_job in (job, downstream_job):
            drop_external_table(spark, load_job.target.table)

    interrupt_load_and_drop_tables()
    assert get_partition_statuses(run_load(spark, downstream_job, AS_OF_DATE)) == {
        THIRD: "Success"
    }
    interrupt_load_and_drop_tables()
    load(RESTATED_ROWS, window=LoadWindow(lag=2))
    assert set(get_partition_statuses(run_load(spark, downstream_job, AS_OF_DATE))) == {
        FIRST,
        THIRD,
    }
    assert to_multiset(spark.table(downstream_job.target.table)) == to_multiset(
        [(10, FIRST), (2, SECOND), (3, THIRD)]
    )


def test_rejects_existing_data_without_table_definition(spark, job, load):
    spark.sql("SELECT 'text' AS n, '20240101' AS anomesdia").write.partitionBy(
        "anomesdia"
    ).parquet(job.target.data)
    with pytest.raises(UnsafeLocation):
        load(DAILY_ROWS)


def test_workspace_accepts_any_prefix_under_root(job, load):
    load(DAILY_ROWS, target=replace(job.target, prefix="curated/daily/n"))
    assert all(
        file.startswith("curated/daily/n/data/")
        for file in list_data_files(job.target.root)
    )
    with pytest.raises(InvalidJob):
        replace(job.target, prefix="../elsewhere")


def test_lossy_cast_fails_its_partition(load, stored):
    load(DAILY_ROWS)
    run = load(RESTATED_ROWS, sql=COPY_SQL.replace("SELECT n", "SELECT n / 4 AS n"))
    assert stored() == to_multiset([(1, FIRST), (5, SECOND), (3, THIRD)])
    assert [failure.error_message for failure in run.failures] == [
        f"n = {n} does not fit int" for n in (2.5, 7.5)
    ]


def test_write_attempts_are_bounded_when_all_periods_fail(load, monkeypatch):
    rows = [(day, f"202402{day:02}") for day in range(1, 17)]
    window = LoadWindow(start=date(2024, 2, 1), end=date(2024, 2, 16))
    load(rows, window=window)
    write_calls = []
    original_write = batches.overwrite_partitions
    monkeypatch.setattr(
        batches,
        "overwrite_partitions",
        lambda *args: write_calls.append(1) or original_write(*args),
    )
    run = load(
        rows,
        window=window,
        sql=COPY_SQL.replace("SELECT n", "SELECT int(1 / (n - n)) AS n"),
    )
    assert len(run.failures) == 16 and len(write_calls) <= 16 + 4


def test_log_and_report_capture_full_errors_and_executed_sql(load):
    load(DAILY_ROWS)
    sql = COPY_SQL.replace(
        "SELECT n", "SELECT int(raise_error('line one\\nthe cause')) AS n"
    )
    run = load(DAILY_ROWS, sql=sql, window=LoadWindow())
    artifacts = run.record()["artifacts"]
    messages = "".join(
        event["message"] for event in json.loads(Path(artifacts["log"]).read_text())
    )
    assert sql.replace("{anomesdia}", THIRD) in messages
    assert all(
        "line one\nthe cause" in text
        for text in (messages, Path(artifacts["report"]).read_text())
    )


def test_scanned_bytes_count_only_partitions_read(spark, database, job, load):
    load(DAILY_ROWS + [(n, SECOND) for n in range(500)])
    downstream_job = replace(
        job,
        target=database.workspace("next"),
        sql=COPY_SQL.replace("numbers", "target"),
    )
    run = run_load(
        spark, replace(downstream_job, window=LoadWindow(reprocess_range=1)), AS_OF_DATE
    )
    partition_sizes = {
        file.parent.name[-8:]: file.stat().st_size
        for file in Path(job.target.data).rglob("*.parquet")
    }
    assert [result.scanned_bytes for result in run.results] == [
        partition_sizes[SECOND],
        partition_sizes[THIRD],
    ]
    assert "(average of 2)" in run.report()


def test_self_referencing_load_stops_at_first_failure(load, stored):
    load(DAILY_ROWS)
    sql = (
        COPY_SQL.replace("SELECT n", "SELECT int(n + 0 / (n - 20)) AS n")
        + " AND EXISTS (TABLE target)"
    )
    with pytest.raises(LoadFailed, match=SECOND):
        load(RESTATED_ROWS, sql=sql)
    assert stored() == to_multiset([(10, FIRST), (2, SECOND), (3, THIRD)])


@pytest.mark.parametrize(
    ("sql", "sources"),
    [
        (
            "WITH src AS (SELECT * FROM src WHERE anomesdia = {anomesdia}) SELECT * FROM src",
            ["src"],
        ),
        ("SELECT * FROM over_src WHERE anomesdia = {anomesdia}", ["over_src", "src"]),
        (
            "SELECT 1 AS n, {anomesdia} AS anomesdia WHERE 1 IN (SELECT n FROM src)",
            ["src"],
        ),
    ],
)
def test_readiness_check_resolves_ctes_views_and_uppercase_keys(
    spark, database, job, sql, sources
):
    provision_tables(
        spark,
        [Declaration(database.workspace("src"), {"n": "int"}, {"ANOMESDIA": "string"})],
    )
    spark.sql(f"INSERT INTO {database.name}.src VALUES (1, '{SECOND}')")
    spark.sql(f"CREATE VIEW {database.name}.over_src AS TABLE {database.name}.src")
    gated_job = replace(job, sql=sql, gated=True, window=LoadWindow())
    with pytest.raises(SourcesNotReady, match="1 of 1"):
        run_load(spark, gated_job, AS_OF_DATE)
    audit_df = spark.read.json(job.target.path("audits")).select(
        "status", "check.source_table"
    )
    assert to_multiset(audit_df) == to_multiset([("BLOCKED", f"{database.name}.src")])
    run = run_load(spark, gated_job, date(2024, 2, 29))
    assert (
        run.loaded
        and [source.source_table.partition(".")[2] for source in run.sources] == sources
    )


def test_readiness_check_audits_and_blocks_until_lagged_partition_exists(
    spark, database, job, load
):
    load(DAILY_ROWS, window=LoadWindow(lag=1, reprocess_range=2))
    downstream_job = replace(
        job,
        target=database.workspace("next"),
        sql=COPY_SQL.replace("numbers", "target"),
        gated=True,
    )
    with pytest.raises(SourcesNotReady, match="1 of 3"):
        run_load(spark, downstream_job, AS_OF_DATE)
    assert not spark.catalog.tableExists(downstream_job.target.table)
    audit_df = spark.read.json(downstream_job.target.path("audits")).filter(
        "NOT check.exists_in_catalog"
    )
    assert to_multiset(
        audit_df.select("status", "check.expected_partition")
    ) == to_multiset([("BLOCKED", f"anomesdia={THIRD}")])
    run = run_load(
        spark, replace(downstream_job, source_lags={job.target.table: 1}), AS_OF_DATE
    )
    [source] = run.sources
    assert (source.partition_spec, source.defasagem) == (f"anomesdia={SECOND}", 1)


def test_load_reads_source_rows_inserted_by_another_session(
    spark, database, job, stored
):
    source = Declaration(
        database.workspace("feed"), {"n": "int"}, {"anomesdia": "string"}
    )
    provision_tables(spark, [source])
    feed_job = replace(job, sql=COPY_SQL.replace("numbers", "feed"))
    [empty_source] = run_load(spark, feed_job, AS_OF_DATE).sources
    assert (empty_source.partition_keys, empty_source.partition_spec) == (
        ["anomesdia"],
        None,
    )
    for n in (1, 2):
        clone_session(spark).sql(
            f"INSERT INTO {source.target.table} VALUES ({n}, '{FIRST}')"
        )
        run_load(spark, feed_job, AS_OF_DATE)
    assert stored() == to_multiset([(1, FIRST), (2, FIRST)])


@pytest.mark.parametrize(
    "as_of", [date(2023, 12, 31), date(2024, 2, 9), date(2030, 1, 1)]
)
def test_finds_latest_partition_of_flat_source_for_any_as_of_date(
    spark, tmp_path, database, job, as_of
):
    days = [
        ("2023", "12", "31"),
        ("2024", "02", "09"),
        ("2024", "01", "30"),
        (None, None, None),
    ]
    input_dir = write_inputs(
        tmp_path / "in", clickstream=[("e", "c", "/", 1, *day) for day in days]
    )
    database.expose(spark, input_dir, "clickstream")
    sql = "SELECT count(*) AS n, {anomesdia} AS anomesdia FROM clickstream"
    [source] = run_load(spark, replace(job, sql=sql), as_of).sources
    assert source.partition_spec == "year=2024/month=02/day=09"


def test_loader_run_history_is_compatible_with_reporting_operators(spark, job, load):
    run = load(DAILY_ROWS, owner="Finance")
    history = read_run_history(spark, job.target.root)
    [record] = runs.with_metrics(
        history["run_records"], history["partition_results"]
    ).collect()
    assert (record.run_id, record.job_owner) == (run.run_id, "Finance")
    assert (record.start_at, record.metrics.success_count) == (run.start_at, 3)
    events_df = logs.events(history["log_files"]).filter(isnotnull("event_time"))
    assert events_df.count() == len(run.events)


def test_log_omits_events_below_configured_level(job, load):
    load(DAILY_ROWS, log_level="ERROR")
    assert not list(Path(job.target.path("logs")).iterdir())
    [record_file] = Path(job.target.path("metadata")).glob("*.json")
    assert json.loads(record_file.read_text())["lineage"]["sql"] == COPY_SQL


def test_chain_rejects_cycles_and_stops_on_upstream_failure(spark, database, job, load):
    def make_copy_job(source_name, target_name):
        return replace(
            job,
            target=database.workspace(target_name),
            sql=COPY_SQL.replace("numbers", source_name),
        )

    with pytest.raises(InvalidJob, match="circle"):
        run_chain(spark, [make_copy_job("a", "b"), make_copy_job("b", "a")], AS_OF_DATE)
    load(DAILY_ROWS)
    partially_failing_job = replace(
        job, sql=COPY_SQL.replace("anomesdia =", "anomesdia <=")
    )
    with pytest.raises(SourcesNotReady):
        run_chain(
            spark, [make_copy_job("target", "next"), partially_failing_job], AS_OF_DATE
        )


def test_catch_up_reloads_only_partitions_with_new_rows(
    spark, tmp_path, database, job, stored
):
    def ingest_and_catch_up(*orders, as_of=AS_OF_DATE):
        write_inputs(
            tmp_path / "in", pedidos=[("o", "c", 1.0, *order) for order in orders]
        )
        database.expose(spark, str(tmp_path / "in"), "pedidos")
        sql = COPY_SQL.replace("SELECT n", "SELECT qtd_itens").replace(
            "numbers", "pedidos"
        )
        return set(
            get_partition_statuses(
                catch_up(
                    spark, replace(job, sql=sql), f"{database.name}.pedidos", as_of
                )
            )
        )

    future_row = (4, "20240302")
    assert (
        len(
            ingest_and_catch_up(
                *((*row, datetime(2024, 3, 1)) for row in [*DAILY_ROWS, future_row])
            )
        )
        == 3
    )
    files_before = list_data_files(job.target.data)
    assert ingest_and_catch_up((9, FIRST, datetime(2024, 3, 9))) == {FIRST}
    assert {
        file.partition("/")[0]
        for file in files_before ^ list_data_files(job.target.data)
    } == {f"anomesdia={FIRST}"}
    assert ingest_and_catch_up() == set()
    assert ingest_and_catch_up(as_of=date(2024, 3, 2)) == {"20240302"}
    assert stored() == to_multiset([*DAILY_ROWS, (9, FIRST), future_row])


def test_join_with_date_predicates_only_in_where_clause_loads_per_day(
    spark, database, job, awkward_dir
):
    database.expose(spark, awkward_dir, *SOURCES)
    sql = """
        SELECT pedido_id, cliente_id, valor_total, status_pagamento, transportadora,
            status_entrega, pagina_acessada, anomesdia
        FROM "pedidos" LEFT JOIN logistica USING (pedido_id)
        LEFT JOIN clickstream USING (cliente_id) LEFT JOIN faturamento USING (cliente_id)
        WHERE (year, month, day) = ({year}, {month}, {day}) AND data = {data}
            AND anomes = {anomes} AND CAST(anomesdia AS VARCHAR) = {anomesdia}"""
    run_load(spark, replace(job, sql=sql), AS_OF_DATE)
    expected = f"{expected_sql('customer_view')} WHERE anomesdia >= '{FIRST}'"
    assert_matches_sql(spark.table(job.target.table), awkward_dir, expected)

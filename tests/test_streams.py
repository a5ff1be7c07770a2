"""Streams end with the batch result, however their input is cut up, ordered or interrupted."""

import json
import os
import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from lakeloom.errors import UnsafeLocation
from lakeloom.functions.dates import DateRange
from lakeloom.jobs import streams
from lakeloom.jobs.expected import expected_sql
from lakeloom.operators.frames import create_small_dataframe
from lakeloom.session import settings
from lakeloom.sources.catalog import refresh_and_read_table
from lakeloom.sources.history import read_workspace_records
from lakeloom.sources.inputs import read_input
from lakeloom.sources.workspace import Database
from lakeloom.streaming import revision
from lakeloom.streaming.sinks import BATCH_KEY_COLUMN, AppendOnlySink
from tests.awkward_inputs import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    to_multiset,
    get_physical_plan,
    write_inputs,
)

EXPECTED_SQL_BY_STREAM = {
    streams.stream_clickstream_landing: "stream_clickstream_landing",
    streams.stream_approved_sales: "stream_approved_sales",
    streams.stream_customer_view: "customer_view",
    streams.stream_source_readiness: "stream_source_readiness",
    streams.stream_partition_registry: "stream_partition_registry",
    streams.stream_log_error_windows: "stream_log_error_windows",
}


def crash_before_checkpoint(patched):
    """Make every stream die after it has written a batch and before it has noted that."""
    register = DataStreamWriter.foreachBatch

    def register_crashing(writer, write):
        def write_then_crash(batch, batch_id):
            write(batch, batch_id)
            raise RuntimeError("made-up crash")

        return register(writer, write_then_crash)

    patched.setattr(DataStreamWriter, "foreachBatch", register_crashing)


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_STREAM, ids=lambda job: job.__name__)
def test_shuffled_arrivals_and_a_crash_do_not_matter(
    spark, monkeypatch, tmp_path, database, job
):
    rng = random.Random(2)
    tables = {
        name: rng.sample(rows, len(rows))
        for name, rows in generate_edge_case_tables().items()
    }

    def deliver(half):
        return write_inputs(
            tmp_path / "in", **{name: rows[half::2] for name, rows in tables.items()}
        )

    job(spark, deliver(0), database)
    seen = set((tmp_path / "in").glob("*/*"))
    input_dir = deliver(1)
    for backdated in set((tmp_path / "in").glob("*/*")) - seen:
        os.utime(backdated, (0, 0))
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        crash_before_checkpoint(patched)
        job(spark, input_dir, database)
    # A new application would also begin with an empty catalog.
    for known in spark.catalog.listDatabases(f"{database.name}*"):
        for table in spark.catalog.listTables(known.name):
            spark.sql(f"DROP TABLE IF EXISTS {known.name}.{table.name}")
    assert_matches_sql(
        job(spark, input_dir, database),
        input_dir,
        expected_sql(EXPECTED_SQL_BY_STREAM[job]),
    )


def test_events_at_the_ends_of_the_calendar_do_not_stop_the_stream(
    spark, tmp_path, database
):
    times = [
        "9999-12-31T23:59:59-03:00",
        "0001-01-01T00:00:00+03:00",
        "2024-03-01T10:00:00+00:00",
    ]
    for run_id, time in enumerate(times):
        log = json.dumps([{"timestamp": time, "level": "ERROR"}])
        inputs = write_inputs(
            tmp_path / "in", log_files=[(run_id, "db.t", datetime(2024, 3, 1), log)]
        )
        assert (
            streams.stream_log_error_windows(spark, inputs, database).count()
            == run_id + 1
        )


def test_readiness_is_recorded_when_state_partitions_outnumber_the_days(
    spark, tmp_path, database
):
    day = DateRange(date(2024, 2, 29), date(2024, 2, 29))
    early = datetime(2024, 3, 1, 1)
    late = datetime(2024, 3, 1, 2)
    inputs = write_inputs(
        tmp_path / "in",
        pedidos=[("o", "c", 1.0, 1, "20240229", early)],
        faturamento=[("c", "ok", 0.0, "202402", early)],
        logistica=[("d", "o", "post", "ok", "2024-02-29", early)],
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not to_multiset(
            streams.stream_source_readiness(spark, inputs, database, day)
        )
        write_inputs(
            inputs, clickstream=[("e", "c", "/home", 1, "2024", "02", "29", late)]
        )
        ready = streams.stream_source_readiness(spark, inputs, database, day)
    assert to_multiset(ready) == to_multiset([("20240229", late, "clickstream")])


def test_the_customer_view_lands_its_sources_without_caching_them(
    spark, monkeypatch, database, awkward_dir
):
    plans, write = [], AppendOnlySink.write

    def write_noting_plan(sink, rows, batch_key):
        plans.append(get_physical_plan(rows))
        write(sink, rows, batch_key)

    monkeypatch.setattr(AppendOnlySink, "write", write_noting_plan)
    view = streams.stream_customer_view(spark, awkward_dir, database)
    assert_matches_sql(view, awkward_dir, expected_sql("customer_view"))
    assert ["InMemoryTableScan" in plan for plan in plans] == [False] * 4


def make_order_source_rows(customer, day):
    """Made-up rows of the view's four sources, for one order on a day of February 2024."""
    landed = datetime(2024, 3, 1)
    return {
        "pedidos": [(f"o{day}", customer, None, 1, f"202402{day}", landed)],
        "faturamento": [(customer, None, 0.0, "202402", landed)],
        "logistica": [("d", f"o{day}", "post", "ok", f"2024-02-{day}", landed)],
        "clickstream": [("e", customer, None, 1, "2024", "02", day, landed)],
    }


def test_the_customer_view_reads_each_arriving_row_once(
    spark, monkeypatch, tmp_path, database
):
    rows_read = []

    def drain_counting(writer):
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        rows_read.extend(progress.numInputRows for progress in query.recentProgress)

    monkeypatch.setattr(streams, "drain", drain_counting)
    copies = {
        name: rows * 250 for name, rows in make_order_source_rows(None, "29").items()
    }
    inputs = write_inputs(tmp_path / "in", **copies)
    assert not to_multiset(streams.stream_customer_view(spark, inputs, database))
    assert 1_000 <= sum(rows_read) < 1_100


def test_rows_landed_before_a_crash_revise_just_their_own_days(
    spark, monkeypatch, tmp_path, database
):
    def crash(*_, **__):
        raise RuntimeError("made-up crash")

    for customer, day in (("a", "27"), ("b", "28"), (None, "29")):
        inputs = write_inputs(tmp_path / "in", **make_order_source_rows(customer, day))
    streams.stream_customer_view(spark, inputs, database)
    unkeyed = [
        ("o27", "a", 1.0, 1, key, datetime(2024, 3, 2))
        for key in (None, "", "2024-02-27")
    ]
    write_inputs(
        inputs,
        pedidos=unkeyed,
        logistica=[],
        clickstream=make_order_source_rows("b", "28")["clickstream"] * 2,
    )
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patched.setattr(revision, "run_load", crash)
        streams.stream_customer_view(spark, inputs, database)
    assert_matches_sql(
        streams.stream_customer_view(spark, inputs, database),
        inputs,
        expected_sql("customer_view"),
    )
    _, revised = (
        read_workspace_records(spark, database.root).orderBy("start_at").collect()
    )
    assert [line.partition_value for line in revised.results] == ["20240228"]


def test_a_landed_table_without_its_checkpoint_is_refused(spark, tmp_path, database):
    inputs = write_inputs(tmp_path / "in", **make_order_source_rows("a", "29"))
    orders = read_input(spark, inputs, "pedidos")
    landed = (
        Database(database.root, f"{database.name}_landed")
        .create(spark)
        .workspace("pedidos")
    )
    AppendOnlySink(orders, landed, ["anomesdia"]).write(orders, "another stream")
    with pytest.raises(UnsafeLocation, match="land twice"):
        streams.stream_customer_view(spark, inputs, database)


def test_landed_and_quarantined_rows_add_up_to_the_source(spark, database, awkward_dir):
    source = read_input(spark, awkward_dir, "clickstream")
    landed = streams.stream_clickstream_landing(spark, awkward_dir, database)
    quarantined = refresh_and_read_table(
        spark, f"{database.name}.landed_clicks_quarantine"
    )
    assert to_multiset(landed.select(source.columns)) + to_multiset(
        quarantined.select(source.columns)
    ) == to_multiset(source)


def test_a_source_may_be_partitioned_into_folders(spark, tmp_path, sample_dir):
    clicks = read_input(spark, sample_dir, "clickstream")
    clicks.write.partitionBy("year", "month", "day").parquet(
        str(tmp_path / "clickstream.parquet")
    )
    landed = streams.stream_clickstream_landing(spark, str(tmp_path))
    assert_matches_sql(landed, sample_dir, expected_sql("stream_clickstream_landing"))


def test_an_append_ignores_the_uncommitted_files_of_a_killed_one(spark, database):
    rows = create_small_dataframe(spark, [(1, "a")], "n int, k string")
    target = database.workspace("appended")
    sink = AppendOnlySink(rows, target, ["k"])
    sink.write(rows, "first")
    [stored] = Path(target.data).rglob("*.parquet")
    # A made-up leftover: the finished task of a job that never committed.
    leftover = Path(target.data, "_temporary/0/task_1_0001_m_000000/k=a/part-9.parquet")
    leftover.parent.mkdir(parents=True)
    leftover.write_bytes(stored.read_bytes())
    sink.write(rows, "second")
    assert to_multiset(
        spark.table(target.table).select(BATCH_KEY_COLUMN)
    ) == to_multiset([("first",), ("second",)])

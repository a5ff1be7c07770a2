"""Test the CLI commands, including an end-to-end run of the job configuration table."""

import json
import re
from datetime import date, datetime
from pathlib import Path

import pytest

from lakeloom import Declaration, provision_tables
from lakeloom.cli import main
from lakeloom.jobs.common import template_path
from lakeloom.jobs.expected import expected_sql
from lakeloom.jobs.index import JOBS
from tests.support import assert_matches_sql, to_multiset, write_inputs


@pytest.fixture
def command(spark):
    def run(*args, **options):
        flags = [
            str(part)
            for name, value in options.items()
            for part in (f"--{name}", value)
        ]
        return main([*map(str, args), *flags], spark)

    return run


def test_load_count_history_and_metrics_end_to_end(
    spark, tmp_path, capsys, command, database, sample_dir
):
    load_options = {
        "root": database.root,
        "DB": database.name,
        "table_name": "sales",
        "region_name": "north",
    }
    load_options |= {
        "partition_name": "anomesdia",
        "dt_ini": 20231228,
        "dt_fim": 202403,
        "inputs": sample_dir,
    }
    assert (
        command("load", **load_options, path_sql_origem=template_path("approved_sales"))
        == 0
    )
    sales_df = spark.table(f"{database.name}.sales")
    assert_matches_sql(sales_df, sample_dir, expected_sql("approved_sales_load"))
    assert command("load", **load_options, inline_sql="SELECT nothing") == 1
    assert command("load", **load_options) == 2

    row_count = sales_df.filter("anomesdia = '20240126'").count()
    spark.sql(f"DROP TABLE {database.name}.sales")
    assert (
        command(
            "count",
            "anomesdia=20240126",
            root=database.root,
            db=database.name,
            table_name="sales",
        )
        == 0
    )
    assert json.loads(capsys.readouterr().out.splitlines()[-1])["rows"] == row_count > 0

    assert command("history", root=database.root, output=tmp_path / "history") == 0
    assert (
        command(
            "job", "run_metrics", inputs=tmp_path / "history", output=tmp_path / "out"
        )
        == 0
    )
    metrics_df = spark.read.parquet(str(tmp_path / "out")).select(
        "success_count", "failed_count"
    )
    assert to_multiset(metrics_df) == to_multiset([(65, 0), (0, 1)])


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "JOBS.md").read_text(encoding="utf-8")
    assert re.findall(r"^\| `(\w+)` \|", jobs_doc, re.MULTILINE) == list(JOBS)


def test_load_exits_when_required_arguments_are_missing(command):
    with pytest.raises(SystemExit, match="2"):
        command("load", db="shop")


def test_provisioning_continues_after_invalid_declaration(
    spark, tmp_path, command, database
):
    declarations = [
        {
            "db": database.name,
            "table": name,
            "columns": {"a b": data_type},
            "partitions": {"k": "INT"},
        }
        for name, data_type in (("bad", "no_such_type"), ("good", "VARCHAR"))
    ]
    (tmp_path / "tables.json").write_text(json.dumps(declarations))
    assert command("provision", tmp_path / "tables.json", root=database.root) == 1
    assert not spark.catalog.tableExists(f"{database.name}.bad")
    assert spark.table(f"{database.name}.good").dtypes == [
        ("a b", "string"),
        ("k", "int"),
    ]


def test_configured_jobs_run_in_dependency_order_and_report_status(
    spark, tmp_path, command, database
):
    constant_sql = "SELECT 1 AS n, {data} AS data"
    job_cases = {
        "a_reader": (
            {"inline_sql": "SELECT n + 1 AS n, data FROM base WHERE data = {data}"},
            "Success",
        ),
        "base": ({"path_sql_origem": "sql/base"}, "Success"),
        "circle_a": ({"inline_sql": "SELECT * FROM circle_b"}, "Failed"),
        "circle_b": ({"inline_sql": "SELECT * FROM circle_a"}, "Failed"),
        "early": ({"inline_sql": constant_sql}, "Blocked"),
        "first": ({"inline_sql": constant_sql}, "Success"),
        "follower": ({"inline_sql": "SELECT * FROM first"}, "Success"),
        "faulty": (
            {"inline_sql": "SELECT 1 AS n, 'another day' AS data"},
            "Finished With Errors",
        ),
        "hopeful": ({"inline_sql": "SELECT * FROM faulty"}, "Blocked"),
        "idle": (
            {"inline_sql": constant_sql, "dt_ini": "202402", "dt_fim": "202401"},
            "Nothing To Load",
        ),
        "lost": ({"path_sql_origem": "sql/lost"}, "Invalid"),
        "unbalanced": ({"inline_sql": "SELECT (1"}, "Invalid"),
        "unbound": ({"inline_sql": "SELECT {branch}"}, "Invalid"),
        "unplaced": ({"inline_sql": constant_sql, "region_name": None}, "Invalid"),
    }
    default_config = {
        "db": database.name,
        "region_name": "north",
        "partition_name": "data",
    }
    timestamp = datetime(2024, 2, 1)
    input_dir = write_inputs(
        tmp_path / "in",
        job_configs=[
            default_config | overrides | {"job_id": job_id, "table_name": name}
            for job_id, (name, (overrides, _)) in enumerate(job_cases.items())
        ],
        store_objects=[("sql/base.sql", 1, timestamp, constant_sql.encode())],
        run_records=[
            (
                run_id,
                "e",
                f"{database.name}.{name}",
                "data",
                None,
                timestamp,
                timestamp,
                [(source, None, 0)],
            )
            for run_id, (name, source) in enumerate(
                {"early": "db.gone", "follower": f"{database.name}.first"}.items()
            )
        ],
    )
    provision_tables(
        spark,
        [Declaration(database.workspace("faulty"), {"n": "int"}, {"data": "string"})],
    )
    assert (
        command(
            "run-configured", inputs=input_dir, root=database.root, as_of="2024-03-01"
        )
        == 1
    )
    outcomes_df = spark.read.json(
        f"{database.root}/configured_runs/2024-03-01/outcomes"
    )
    expected = [
        (f"{database.name}.{name}", status) for name, (_, status) in job_cases.items()
    ]
    assert to_multiset(outcomes_df.select("target_table", "status")) == to_multiset(
        expected
    )
    assert to_multiset(spark.table(f"{database.name}.a_reader")) == to_multiset(
        [(2, "2024-03-01")]
    )

"""Tests for SQL template binding, multi-period evaluation and table reference extraction."""

import re
from datetime import date, datetime

import pytest
from pyspark.errors import ParseException

from lakeloom import Grain, Layout
from lakeloom.errors import InvalidTemplate
from lakeloom.jobs.common import template_text
from lakeloom.jobs.customer_view import SOURCES
from lakeloom.jobs.lineage_reports import lineage_drift
from lakeloom.operators.tables import create_table_as
from lakeloom.plans.evaluation import Evaluation, choose_evaluation
from lakeloom.plans.reads import parse_table_references
from lakeloom.plans.template import Template
from lakeloom.session import default_database, settings
from lakeloom.sources.inputs import SOURCE_LAYOUTS, read_input
from tests.support import to_multiset, get_physical_plan, write_inputs

DAILY_LAYOUT = Layout.of("anomesdia")
DAYS = Grain.DAY.periods(date(2024, 2, 26), date(2024, 3, 1))


@pytest.mark.parametrize(
    ("text", "bound"),
    [
        ("SELECT '{data}', {month};; \n", "SELECT '2024-02-09', '02'"),
        ("SELECT '{year}/{month}%' FROM t_{ano}x", "SELECT '2024/02%' FROM t_2024x"),
        ("SELECT '[0-9]{4}', 'it''s {day}' -- {day}", "SELECT '[0-9]{4}', 'it''s 09'"),
        ("SELECT /*+ REBALANCE */ /* it's */ {day}", "SELECT /*+ REBALANCE */   '09'"),
        (
            "SELECT cast(a as varchar), 'as varchar)'",
            "SELECT cast(a AS STRING), 'as varchar)'",
        ),
    ],
)
def test_binds_placeholders_as_strings(text, bound):
    assert Template(text).bind(Layout.of("ano").variables(date(2024, 2, 9))) == bound


def test_bind_prevents_sql_injection():
    values = {"k": "it's {k}"}
    assert (
        Template("SELECT {k}, '<{k}>'").bind(values)
        == r"SELECT 'it\'s {k}', '<it\'s {k}>'"
    )
    with pytest.raises(InvalidTemplate):
        Template("SELECT * FROM t_{k}").bind(values)


def test_rejects_unknown_placeholders():
    with pytest.raises(InvalidTemplate, match="ANOMES, filial"):
        Template("SELECT {filial}, {ANOMES}").bind(DAILY_LAYOUT.variables(DAYS[0]))


DAILY_FROM_CLAUSE = "FROM pedidos WHERE anomesdia = '{anomesdia}'"


@pytest.mark.parametrize(
    ("text", "in_one_pass"),
    [
        (f"SELECT DISTINCT cliente_id, anomesdia {DAILY_FROM_CLAUSE}", True),
        (
            f"SELECT cliente_id, count(*) AS n, {{data}} AS data {DAILY_FROM_CLAUSE} GROUP BY 1",
            None,
        ),
        (f"SELECT count(*) AS n, sum(qtd_itens) AS items {DAILY_FROM_CLAUSE}", None),
        (f"SELECT max(qtd_itens) AS most {DAILY_FROM_CLAUSE}", None),
        (f"SELECT count(*) AS n {DAILY_FROM_CLAUSE} HAVING count(*) < 10", None),
        (
            f"SELECT cliente_id, count(*) AS n {DAILY_FROM_CLAUSE} GROUP BY ROLLUP (cliente_id)",
            None,
        ),
        (
            f"SELECT cliente_id, rank() OVER (ORDER BY cliente_id) AS place {DAILY_FROM_CLAUSE}",
            None,
        ),
        (f"SELECT cliente_id {DAILY_FROM_CLAUSE} ORDER BY 1 DESC LIMIT 2", None),
        (f"WITH o AS (SELECT * {DAILY_FROM_CLAUSE}) SELECT pedido_id FROM o", True),
        (
            f"WITH o AS (SELECT * {DAILY_FROM_CLAUSE}) SELECT a.qtd_itens FROM o a JOIN o USING (pedido_id)",
            False,
        ),
        (
            "SELECT pedido_id FROM pedidos WHERE cast(anomesdia as varchar) = {anomesdia}",
            True,
        ),
        ("SELECT pedido_id FROM pedidos WHERE anomesdia <= '{anomesdia}'", False),
        ("SELECT pedido_id FROM pedidos WHERE left(anomesdia, 6) = '{anomes}'", False),
        ("SELECT pedido_id FROM pedidos WHERE anomesdia = '{anomes}{day}'", False),
        (
            "SELECT pedido_id FROM pedidos WHERE date(ingested_at) = DATE '{data}'",
            False,
        ),
        ("SELECT 1 AS one", True),
        (template_text("month_calendar"), True),
    ],
)
def test_chosen_evaluation_matches_per_period_evaluation(
    spark, database, awkward_dir, text, in_one_pass
):
    database.expose(spark, awkward_dir, "pedidos")
    template = Template(text)
    with default_database(spark, database.name):
        evaluation = choose_evaluation(spark, template, DAILY_LAYOUT, DAYS)
        per_period_evaluation = Evaluation(template, DAILY_LAYOUT, single_pass=False)
        assert to_multiset(evaluation.rows(spark, DAYS)) == to_multiset(
            per_period_evaluation.rows(spark, DAYS)
        )
    assert in_one_pass in (None, evaluation.single_pass)


def test_customer_view_scans_each_source_once_with_partition_pruning(
    spark, database, sample_dir
):
    for name in SOURCES:
        target = database.workspace(name)
        df = read_input(spark, sample_dir, name)
        create_table_as(df, target.table, SOURCE_LAYOUTS[name].keys, target.data)
    template = Template(template_text("customer_view"))
    with default_database(spark, database.name):
        evaluation = choose_evaluation(
            spark, template, DAILY_LAYOUT, DAYS, single_pass=True
        )
        df = evaluation.rows(spark, DAYS[:2])
    # Dynamic partition pruning reuses the join's broadcast but lists its scan again in the plan string.
    with settings(
        spark, {"spark.sql.optimizer.dynamicPartitionPruning.enabled": "false"}
    ):
        assert get_physical_plan(df).count("FileScan") == 4
    scanned_partitions = {
        re.search(r"/data/(.*)/part-", file)[1] for file in df.inputFiles()
    }
    assert scanned_partitions == {
        *("anomesdia=20240226", "data=2024-02-26", "year=2024/month=02/day=26"),
        *("anomesdia=20240227", "data=2024-02-27", "year=2024/month=02/day=27"),
        "anomes=202402",
    }


TABLES_BY_QUERY = {
    'select * from "Db"."A" x, `db`.b AS y,\nc JOIN cat.db . d ON f(x, y) = 1, e': "db.a db.b c db.d e",
    "SELECT extract(YEAR FROM t.at), trim(BOTH 'x' FROM s), a IS NOT DISTINCT FROM b FROM t": "t",
    "SELECT 'from x :(', \"from\" -- from y (\n/* don't JOIN z */ FROM/**/t WHERE a = {from}": "t",
    'WITH A AS (SELECT 1 FROM db.a), b (x, y) AS (SELECT * FROM a) SELECT * FROM "B", db.b': "db.a db.b",
    "WITH RECURSIVE r AS (SELECT 1 FROM s UNION ALL SELECT 1 FROM r) SELECT * FROM r": "s",
    "SELECT (SELECT x FROM a), y FROM (SELECT 1 FROM b GROUP BY p, q), (c JOIN d USING (k, j))": "a b c d",
    "SELECT x FROM a UNION SELECT y, z FROM b ORDER BY y, z": "a b",
    "SELECT 1 FROM a CROSS JOIN UNNEST(xs) WITH ORDINALITY u (x, n), b, LATERAL (SELECT 1 FROM c)": "a b c",
    "SELECT 1 FROM a LATERAL VIEW explode(m) e AS k, v WHERE k IN (SELECT k FROM b)": "a b",
    "SELECT * FROM (VALUES 1, 2) v (n), explode(array(1)), range(3)": "",
    "SELECT a.from, a.join FROM ação a WINDOW w AS (), v AS ()": "ação",
    "SELECT 1 FROM t WHERE x IN ("
    + ", ".join(["'" + "x" * 50_000 + "'"] + ["1"] * 9_000)
    + ")": "t",
    "SELECT * FROM VALUES 1, 2 AS v (n), t": "t",
    "SELECT x FROM a UNION ALL VALUES (1), (2)": "a",
    "SELECT * FROM a UNION ALL TABLE b": "a b",
    "SELECT * EXCEPT (x) FROM a WHERE y EXCEPT DISTINCT TABLE b": "a b",
    "SELECT 1 FROM a JOIN b ON b.k = ARRAY[a.p, a.q, (SELECT 1 FROM c)], d": "a b c d",
    "SELECT 1 FROM a JOIN b ON window = 1 JOIN c ON true": "a b c",
    "SELECT x * 100. FROM t": "t",
    "SELECT 'it\\'s' FROM t": "t",
    "SELECT 1": "",
    "": "",
    "SELECT 1 FROM t WHERE (a": None,
    "SELECT 1 FROM t WHERE a) OR (b": None,
}


def test_cte_shadows_table_only_after_its_definition(spark):
    query = """
        WITH a AS (SELECT * FROM a, b), b AS (SELECT 'two
        lines' FROM a), c AS (TABLE b) SELECT * FROM c, (WITH d AS (TABLE c) TABLE d), d"""
    assert parse_table_references(spark, query, "db") == {"db.a", "db.b", "db.d"}


def extract_tables_with_spark(spark, sql, default_db):
    template = Template(sql)
    try:
        return parse_table_references(
            spark, template.bind(dict.fromkeys(template.variables, "1")), default_db
        )
    except ParseException:
        return set()


def test_lineage_drift_compares_template_with_latest_run_only(spark, tmp_path):
    def make_run_record(run_id, table, *sources):
        start_at = datetime(2024, 2, run_id)
        return (
            run_id,
            "e",
            table,
            None,
            None,
            start_at,
            start_at,
            [(s, None, 0) for s in sources] or None,
        )

    templates = {
        "a": "SELECT 1 FROM kept, x.new",
        "b": "SELECT 1 FROM y",
        "c": "(",
        "d": "TABLE z",
    }
    input_dir = write_inputs(
        tmp_path,
        job_configs=[
            (n, "DB", name, None, sql)
            for n, (name, sql) in enumerate(templates.items())
        ],
        run_records=[
            make_run_record(1, "db.a", "x.new"),
            make_run_record(2, " DB.A", "DB.KEPT ", "x.old", "x.old", None),
            make_run_record(3, "db.b"),
            make_run_record(4, "db.c", "x.unknown"),
        ],
    )
    assert to_multiset(lineage_drift(spark, input_dir)) == to_multiset(
        [
            (0, "db.a", 2, "x.new", "unrecorded"),
            (0, "db.a", 2, "x.old", "obsolete"),
            (1, "db.b", 3, "db.y", "unrecorded"),
        ]
    )

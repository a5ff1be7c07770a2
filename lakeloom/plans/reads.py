"""Extract a query's source tables from its Spark logical plans."""

import re
from collections.abc import Iterator
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from lakeloom.plans.template import TEMPLATE_SETTINGS
from lakeloom.session import default_database, settings
from lakeloom.sources.catalog import describe_table, table_exists

_PLAN_SETTINGS = TEMPLATE_SETTINGS | {"spark.sql.debug.maxToStringFields": "100000"}
_INDENT = len("+- ")


class _PlanNode(NamedTuple):
    depth: int
    text: str


def resolve_source_tables(spark: SparkSession, query: str, default_db: str) -> set[str]:
    """Return the `db.table` name of every table and view the query reads, directly or through views.

    A view that declares its own partition keys is returned instead of its underlying tables. Falls back
    to `parse_table_references` if the query cannot be analyzed yet, e.g. because a source is missing.
    """
    try:
        with default_database(spark, default_db), settings(spark, _PLAN_SETTINGS):
            plan = (
                spark.sql(f"SELECT * FROM (\n{query}\n)")
                ._jdf.queryExecution()
                .analyzed()
                .treeString()
            )
    except AnalysisException:
        return parse_table_references(spark, query, default_db)
    cached_exists = cache(partial(table_exists, spark))
    cached_describe = cache(partial(describe_table, spark))

    def get_table_name(node: _PlanNode) -> str | None:
        match = re.match(r"subqueryalias (\S+\.\S+)$|view \(`([^`]+)`,", node.text)
        name = match and (match[1] or match[2]).removeprefix("spark_catalog.")
        return name if name and cached_exists(name) else None

    return {
        name
        for *ancestors, node in _iter_node_paths(plan)
        if (name := get_table_name(node))
        and not any(
            cached_describe(view).partition_keys
            for view in filter(None, map(get_table_name, ancestors))
        )
    }


def parse_table_references(
    spark: SparkSession, query: str, default_db: str
) -> set[str]:
    """Return the `db.table` name of every table referenced in the query text.

    Names come from Spark's parsed logical plan, so the tables do not need to exist yet, and invalid
    SQL raises an error instead of being treated as a query with no sources.
    """
    # Select a nonexistent column so that analysis fails and Spark skips planning the query.
    with settings(spark, _PLAN_SETTINGS):
        [[explain_output]] = spark.sql(
            f"EXPLAIN EXTENDED SELECT _only._parse FROM (\n{query}\n)"
        ).collect()

    def qualify_name(name_parts: list[str]) -> str:
        if len(name_parts) == 1 and not _is_temporary_view(spark, name_parts[0]):
            return f"{default_db}.{name_parts[0]}"
        return ".".join(name_parts).removeprefix("spark_catalog.")

    return {
        qualify_name(name_parts)
        for path in _iter_node_paths(
            explain_output.partition("== Analyzed Logical Plan ==")[0]
        )
        if (name_parts := _parse_node_list(path[-1], "unresolvedrelation"))
        and (len(name_parts) > 1 or name_parts[0] not in _visible_ctes(path))
    }


def _iter_node_paths(plan: str) -> Iterator[list[_PlanNode]]:
    """Yield the path to each node of a plan tree string, ancestors first, with node text lowercased."""
    path: list[_PlanNode] = []
    for indent, text in re.findall(r"^([ :]*[+:]- )'?(.*)", plan.lower(), re.MULTILINE):
        node = _PlanNode(len(indent) // _INDENT, text)
        path = [*(ancestor for ancestor in path if ancestor.depth < node.depth), node]
        yield path


def _parse_node_list(node: _PlanNode, node_type: str) -> list[str]:
    match = re.match(rf"{node_type} \[(.*?)\]", node.text)
    return match[1].split(", ") if match else []


def _visible_ctes(path: list[_PlanNode]) -> Iterator[str]:
    """Yield the names of the CTEs in scope for the last node of the path.

    The body of a WITH can reference all of its CTEs. A CTE definition, which is printed one level
    deeper, can only reference the CTEs defined before it.
    """
    for node, child in pairwise(path):
        for name in _parse_node_list(node, "cte"):
            if child == (node.depth + 2, f"subqueryalias {name}"):
                break
            yield name


def _is_temporary_view(spark: SparkSession, name: str) -> bool:
    quoted_name = f"`{name}`"
    return (
        spark.catalog.tableExists(quoted_name)
        and spark.catalog.getTable(quoted_name).isTemporary
    )

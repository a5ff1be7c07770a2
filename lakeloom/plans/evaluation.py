"""Evaluate a template for many periods in one query, with the same result as one query per period.

Widening a template's predicates to a range would mix rows from different days. Two strategies
preserve the per-period semantics instead:

* Per period: a union of the bound queries. Each branch gets its own partition pruning, but the plan
  grows with the number of periods, and a source that is not partitioned by period is scanned once
  per branch.
* Single pass: a lateral join of the period list to the template. Spark decorrelates this into
  ordinary joins and aggregations, scanning each source once regardless of the window size.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeloom.errors import SPARK_ERRORS
from lakeloom.functions.common import quote_name, quote_text
from lakeloom.functions.layouts import Layout, NamedKeys, Period
from lakeloom.plans.template import Template

# Column holding the zero-based index, within the batch, of the period that produced a row.
PERIOD = "_period"

_SINGLE_PASS_BATCH_SIZE = 366
_UNION_BATCH_SIZE = 16


def bound_column(variable: str) -> str:
    """Return the name of the column that holds a variable's value for the period being loaded."""
    return f"_bound_{variable}"


@dataclass(frozen=True)
class Evaluation:
    """A template and its evaluation strategy."""

    template: Template
    layout: Layout | NamedKeys
    single_pass: bool

    @property
    def batch_size(self) -> int:
        """The number of periods per batch that keeps the query plan reasonably small."""
        return _SINGLE_PASS_BATCH_SIZE if self.single_pass else _UNION_BATCH_SIZE

    def rows(self, spark: SparkSession, periods: Sequence[Period]) -> DataFrame:
        """Return the template's output with the `PERIOD` index and bound partition key columns."""
        return spark.sql(self.statement(periods))

    def statement(self, periods: Sequence[Period]) -> str:
        """Build the SQL statement used by `rows`."""
        if self.single_pass and len(periods) > 1:
            return self._lateral(periods)
        return "\nUNION ALL\n".join(
            self._branch(*indexed_period) for indexed_period in enumerate(periods)
        )

    def _branch(self, index: int, period: Period) -> str:
        values = self.layout.variables(period)
        key_exprs = ", ".join(
            f"{quote_text(values[key])} AS {_quote_bound_column(key)}"
            for key in self.layout.keys
        )
        return f"SELECT *, {index} AS {PERIOD}, {key_exprs} FROM (\n{self.template.bind(values)}\n)"

    def _lateral(self, periods: Sequence[Period]) -> str:
        names = sorted(self.template.variables | {*self.layout.keys})
        values = {
            name: [
                quote_text(self.layout.variables(period)[name]) for period in periods
            ]
            for name in names
        }
        window_rows = ", ".join(
            f"({index}, {', '.join(row)})"
            for index, row in enumerate(zip(*values.values()))
        )
        # These predicates are always true for the window. Spark pushes them through the template's
        # equality conditions to the sources, where they prune partitions and row groups before any join.
        pruning_filter = " AND ".join(
            f"{_outer_reference(name)} IN ({', '.join(sorted(set(values[name])))})"
            for name in names
        )
        return (
            f"SELECT _result.*, _window.{PERIOD}, {', '.join(map(_outer_reference, self.layout.keys))}\n"
            f"FROM VALUES {window_rows} AS _window({PERIOD}, {', '.join(map(_quote_bound_column, names))})\n"
            f"JOIN LATERAL (\n{self.template.correlate(_outer_reference)}\n) AS _result\n"
            f"WHERE {pruning_filter}"
        )


def choose_evaluation(
    spark: SparkSession,
    template: Template,
    layout: Layout | NamedKeys,
    periods: Sequence[Period],
    single_pass: bool | None = None,
) -> Evaluation:
    """Choose a single pass if it is supported and either efficient or requested, otherwise a union.

    Joins are evaluated per period by default: in a single pass Spark applies the period predicates
    only after the joins, so a join without a date key would first match rows across all days.
    """
    union = Evaluation(template, layout, False)
    lateral = Evaluation(template, layout, True)
    if (
        single_pass is False
        or len(periods) < 2
        or template.correlate(_outer_reference) is None
    ):
        return union
    template.require(layout.variables(periods[0]))
    try:
        explain_df = spark.sql(
            f"EXPLAIN FORMATTED {lateral.statement([periods[0], periods[-1]])}"
        )
    except SPARK_ERRORS:
        return union
    plan = "\n".join(line for [line] in explain_df.collect())
    if not plan.startswith("== Physical Plan ==") or re.search(
        "NestedLoop|Cartesian", plan
    ):
        return union
    scan_count = len(
        re.findall(r"^\(\d+\) (?:Batch|InMemoryTable)?Scan\b", plan, re.MULTILINE)
    )
    scan_filters = " ".join(
        re.findall("^(?:Partition|Pushed)Filters: .*", plan, re.MULTILINE)
    )
    bound_values = {layout.variables(periods[0])[name] for name in template.variables}
    is_pruned = not bound_values.isdisjoint(
        re.findall(r"(?<![#\w])[\w-]+", scan_filters)
    )
    return (
        lateral
        if single_pass or scan_count == 0 or (scan_count == 1 and is_pruned)
        else union
    )


def _quote_bound_column(variable: str) -> str:
    return quote_name(bound_column(variable))


def _outer_reference(variable: str) -> str:
    return f"_window.{_quote_bound_column(variable)}"

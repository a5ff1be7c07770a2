"""Table lineage and dependency analysis derived from run records."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    col,
    concat,
    count,
    explode,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
)

from lakeloom.functions.common import clean_name, coalesce_array, coalesce_zero
from lakeloom.functions.dates import Grain, timestamp_ntz_literal, period_number
from lakeloom.operators import graph
from lakeloom.operators.joins import splittable_join
from lakeloom.operators.ordered import with_running_aggregates
from lakeloom.operators.registry import parse_partition_periods
from lakeloom.operators.runs import (
    RUN_ORDER,
    normalise_target_names,
    aggregate_latest_runs,
    with_failed_flag,
)
from lakeloom.sources.scratch import materialise


def _source_names() -> Column:
    """Return a run's distinct source table names as the array column `sources`."""
    names = transform("upstream_sources.source_table", clean_name)
    return array_distinct(array_compact(names)).alias("sources")


def explode_sources(runs: DataFrame) -> DataFrame:
    """Explode each run's sources into one row per entry, with its ordinal, partition spec and lag."""
    return runs.select("run_id", posexplode("upstream_sources")).select(
        "run_id",
        (col("pos") + 1).alias("ordinal"),
        "col.partition_spec",
        coalesce_zero("col.defasagem").alias("lag_applied"),
    )


def get_current_sources(runs: DataFrame) -> DataFrame:
    """Return the distinct (target_table, source_table, lag_applied) of each target's latest run."""
    sources = transform(
        "upstream_sources",
        lambda source: struct(
            clean_name(source.source_table).alias("source_table"),
            coalesce_zero(source.defasagem).alias("lag_applied"),
        ),
    )
    return (
        aggregate_latest_runs(runs, "upstream_sources")
        .select("target_table", inline(array_distinct(sources)))
        .filter(col("source_table").isNotNull())
    )


def _materialise_latest_runs(runs: DataFrame, *columns: str) -> DataFrame:
    """Materialise each target's latest run with its `sources`, so the history is scanned only once."""
    return materialise(aggregate_latest_runs(runs, _source_names(), *columns))


def _dependency_edges(latest_runs: DataFrame) -> DataFrame:
    """Return (src, dst) edges from each table to its source tables, excluding self-loops."""
    edges = latest_runs.select(
        col("target_table").alias("src"), explode("sources").alias("dst")
    )
    return edges.filter(col("src") != col("dst"))


def build_lineage_edges(runs: DataFrame) -> DataFrame:
    """Return every recorded dependency, when it was first and last seen, and whether the latest run has it."""
    all_edges = (
        normalise_target_names(runs)
        .select(
            "target_table", *RUN_ORDER, explode(_source_names()).alias("source_table")
        )
        .groupBy("target_table", "source_table")
        .agg(
            count("*").alias("run_count"),
            F.min("start_at").alias("first_seen"),
            F.max("start_at").alias("last_seen"),
        )
    )
    current_edges = aggregate_latest_runs(runs, _source_names()).select(
        "target_table",
        explode("sources").alias("source_table"),
        lit(True).alias("is_current"),
    )
    return all_edges.join(
        current_edges, ["target_table", "source_table"], "left"
    ).fillna({"is_current": False})


def detect_lineage_changes(runs: DataFrame) -> DataFrame:
    """Return the sources that each run added or removed relative to its table's previous run.

    Runs without sources are skipped, since their lineage may simply have been lost.
    """
    runs_with_sources = (
        normalise_target_names(runs)
        .select("target_table", *RUN_ORDER, _source_names())
        .filter(size("sources") > 0)
    )
    runs_with_previous = with_running_aggregates(
        runs_with_sources,
        "target_table",
        RUN_ORDER,
        maxima={"before": struct(*RUN_ORDER, "sources")},
    )
    changes = concat(
        _labelled_difference("sources", "before.sources", "added"),
        _labelled_difference("before.sources", "sources", "removed"),
    )
    return runs_with_previous.select(
        "*", inline(changes).alias("source_table", "change_type")
    ).select(
        "run_id",
        "source_table",
        "target_table",
        "change_type",
        col("before.run_id").alias("previous_run_id"),
        col("start_at").alias("changed_at"),
    )


def detect_lineage_drift(templates: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the sources that differ between a job's template and its table's latest run.

    `templates` has columns (job_id, target_table, template_sources). The readiness gate uses the recorded
    sources, so it never checks an `unrecorded` source and waits needlessly for an `obsolete` one.
    """
    latest_runs = aggregate_latest_runs(runs, _source_names()).withColumn(
        "sources", coalesce_array("sources")
    )
    findings = concat(
        _labelled_difference("template_sources", "sources", "unrecorded"),
        _labelled_difference("sources", "template_sources", "obsolete"),
    )
    return splittable_join(templates, latest_runs, ["target_table"]).select(
        "job_id",
        "target_table",
        "run_id",
        inline(findings).alias("source_table", "finding"),
    )


def _labelled_difference(left_col: str, right_col: str, label: str) -> Column:
    """Return a (name, label) struct for each element of `left_col` that is not in `right_col`."""
    names = array_except(left_col, right_col)
    return transform(
        names, lambda name: struct(name.alias("name"), lit(label).alias("label"))
    )


def compute_transitive_closure(runs: DataFrame) -> DataFrame:
    """Return each table's direct and indirect upstream tables with hop counts, flagging those with no sources."""
    paths = graph.all_pairs_distances(
        _dependency_edges(aggregate_latest_runs(runs, _source_names()))
    )
    non_roots = (
        paths.filter(col("hops") == 1).select(col("src").alias("dst")).distinct()
    )
    return splittable_join(
        paths, non_roots.withColumn("reads", lit(True)), ["dst"], "left"
    ).select(
        col("src").alias("target_table"),
        col("dst").alias("upstream_table"),
        "hops",
        col("reads").isNull().alias("is_root"),
    )


def compute_build_order(runs: DataFrame) -> DataFrame:
    """Return each table's topological level as `wave`, which is null for tables in or downstream of a cycle."""
    latest_runs = _materialise_latest_runs(runs)
    depths = graph.longest_walks(_dependency_edges(latest_runs))
    nodes = (
        latest_runs.select("target_table")
        .union(latest_runs.select(explode("sources")))
        .toDF("node")
    )
    roots = (
        nodes.distinct().join(depths, "node", "left_anti").withColumn("length", lit(0))
    )
    return depths.unionByName(roots).select(
        col("node").alias("full_name"),
        col("length").alias("wave"),
        col("length").isNotNull().alias("orderable"),
    )


def find_cycles(runs: DataFrame) -> DataFrame:
    """Return the tables in dependency cycles, with the name and size of their strongly connected component."""
    components = graph.cyclic_groups(
        _dependency_edges(aggregate_latest_runs(runs, _source_names()))
    )
    return components.toDF("full_name", "group_name", "group_size")


def compute_failure_impact(runs: DataFrame, results: DataFrame) -> DataFrame:
    """Return the tables downstream of a table whose latest run failed, with their owner and nearest failure."""
    latest_runs = _materialise_latest_runs(runs, "job_owner")
    failed_runs = with_failed_flag(latest_runs, results).filter("failed")
    seeds = failed_runs.select(
        col("target_table").alias("origin"), col("target_table").alias("node")
    )
    nearest_failure = F.min(struct("hops", "origin"))
    impacted_tables = (
        graph.multi_source_distances(
            seeds, graph.reverse_edges(_dependency_edges(latest_runs))
        )
        .filter(col("node") != col("origin"))
        .groupBy(col("node").alias("target_table"))
        .agg(
            count("*").alias("failing_upstreams"),
            nearest_failure["origin"].alias("nearest_failure"),
            nearest_failure["hops"].alias("hops"),
        )
    )
    return latest_runs.select("target_table", "job_owner").join(
        impacted_tables, "target_table"
    )


def _get_daily_partitions(registrations: DataFrame) -> DataFrame:
    """Return (full_name, day, calls, registered_at) for each daily partition, regardless of its spec format."""
    return materialise(
        parse_partition_periods(registrations, Grain.DAY, first_year=1)
        .groupBy("full_name", col("period").alias("day"))
        .agg(count("*").alias("calls"), F.max("registered_at").alias("registered_at"))
    )


def _get_partition_dependencies(
    runs: DataFrame, daily_partitions: DataFrame
) -> DataFrame:
    """Join each registered daily target partition to the registered source partitions it is built from."""

    def select_with_prefix(prefix: str) -> DataFrame:
        partitions = daily_partitions.select("full_name", "day", "registered_at")
        return partitions.toDF(
            f"{prefix}_table", f"{prefix}_day", f"{prefix}_registered_at"
        )

    targets_with_sources = splittable_join(
        select_with_prefix("target"), get_current_sources(runs), ["target_table"]
    )
    source_period = period_number(col("target_day"), Grain.DAY) - col("lag_applied")
    return targets_with_sources.withColumn("number", source_period).join(
        select_with_prefix("source").withColumn(
            "number", period_number(col("source_day"), Grain.DAY)
        ),
        ["source_table", "number"],
    )


def find_stale_partitions(runs: DataFrame, registrations: DataFrame) -> DataFrame:
    """Return the daily partitions last written before a source partition they are built from."""
    return (
        _get_partition_dependencies(runs, _get_daily_partitions(registrations))
        .filter(col("source_registered_at") > col("target_registered_at"))
        .select(
            "target_table",
            "target_day",
            "source_table",
            "source_day",
            "target_registered_at",
            "source_registered_at",
        )
    )


def find_downstream_partitions(
    runs: DataFrame, registrations: DataFrame, since: date
) -> DataFrame:
    """Return the daily partitions built, directly or indirectly, from one rewritten on or after `since`."""

    def partition_node(table_col: str, day_col: str) -> Column:
        return struct(
            col(table_col).alias("full_name"), col(day_col).alias("partition_day")
        )

    daily_partitions = _get_daily_partitions(registrations)
    rewritten = daily_partitions.filter(
        (col("calls") > 1) & (col("registered_at") >= timestamp_ntz_literal(since))
    )
    edges = _get_partition_dependencies(runs, daily_partitions).select(
        partition_node("source_table", "source_day").alias("src"),
        partition_node("target_table", "target_day").alias("dst"),
    )
    seeds = rewritten.select(partition_node("full_name", "day").alias("node"))
    return graph.multi_source_distances(seeds, edges).select("node.*", "hops")

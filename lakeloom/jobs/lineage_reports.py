"""Table lineage reports: dependencies, build order, failure impact and backfills."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakeloom.jobs.common import read_jobs
from lakeloom.operators import definitions, lineage
from lakeloom.operators.tables import save_report
from lakeloom.sources.inputs import read_input, read_inputs
from lakeloom.sources.workspace import Database, open_database


def lineage_edges(
    spark: SparkSession, input_dir: str, database: Database | None = None
) -> DataFrame:
    """Save every table-to-table dependency, with when it was observed and whether it is still active."""
    edges = lineage.build_lineage_edges(read_input(spark, input_dir, "run_records"))
    return save_report(edges, open_database(spark, database).workspace("lineage_edges"))


def lineage_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report when each table's load started or stopped reading a source."""
    return lineage.detect_lineage_changes(read_input(spark, input_dir, "run_records"))


def lineage_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find differences between the tables a job's template reads and those its last run recorded."""
    objects, records = read_inputs(spark, input_dir, "store_objects", "run_records")
    jobs = definitions.with_resolved_sql(read_jobs(spark, input_dir), objects)
    table_refs = definitions.extract_table_references(
        jobs.select("job_id", "db", "target_table", "sql_text"), "sql_text"
    )
    return lineage.detect_lineage_drift(
        table_refs.withColumn("template_sources", definitions.qualified_table_names()),
        records,
    )


def lineage_closure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each table's direct and transitive upstream tables, with their distance."""
    return lineage.compute_transitive_closure(
        read_input(spark, input_dir, "run_records")
    )


def lineage_build_order(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sort tables into topological levels so that each is loaded after its dependencies."""
    return lineage.compute_build_order(read_input(spark, input_dir, "run_records"))


def lineage_cycles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find groups of tables with circular dependencies that could block each other."""
    return lineage.find_cycles(read_input(spark, input_dir, "run_records"))


def failure_impact(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the tables downstream of any table whose latest run failed, with their owners."""
    return lineage.compute_failure_impact(
        *read_inputs(spark, input_dir, "run_records", "partition_results")
    )


def stale_partitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find daily partitions that were loaded before their upstream partition was last rewritten."""
    return lineage.find_stale_partitions(
        *read_inputs(spark, input_dir, "run_records", "catalog_partitions")
    )


def backfill_cascade(
    spark: SparkSession, input_dir: str, rewritten_since: date = date(2024, 2, 25)
) -> DataFrame:
    """Find the daily partitions to reload because an upstream partition was rewritten."""
    records, registrations = read_inputs(
        spark, input_dir, "run_records", "catalog_partitions"
    )
    return lineage.find_downstream_partitions(records, registrations, rewritten_since)

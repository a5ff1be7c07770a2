"""Jobs that parse raw run logs into events and report on errors, durations and message patterns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakeloom.jobs.common import RUN_DATE, quarantine_rows
from lakeloom.operators import logs
from lakeloom.operators.message_templates import learn_templates
from lakeloom.operators.tables import save_report
from lakeloom.sources.inputs import read_input, read_inputs
from lakeloom.sources.workspace import Database, open_database


def _read_log_events(spark: SparkSession, input_dir: str) -> DataFrame:
    return logs.events(read_input(spark, input_dir, "log_files"))


def log_events_ingest(
    spark: SparkSession, input_dir: str, database: Database | None = None
) -> DataFrame:
    """Write all log events to one typed table, and quarantine malformed log files."""
    target = open_database(spark, database).workspace("log_events")
    log_files = read_input(spark, input_dir, "log_files")
    quarantine_rows(
        logs.find_malformed_logs(log_files),
        target.companion("quarantine"),
        "logs cannot be read",
    )
    return save_report(logs.events(log_files).drop("written_at"), target)


def log_level_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count events, runs and tables for each logger and log level."""
    return logs.summarise_log_levels(_read_log_events(spark, input_dir))


def log_error_patterns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group logged errors by pattern to show which recur across runs and tables."""
    return logs.group_error_patterns(_read_log_events(spark, input_dir))


def log_step_durations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Break down each table's load time by module."""
    return logs.compute_step_durations(read_input(spark, input_dir, "log_files"))


def silent_failures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find runs that reported only successful results but logged an error."""
    return logs.find_silent_failures(
        *read_inputs(spark, input_dir, "log_files", "partition_results")
    )


def log_message_templates(
    spark: SparkSession, input_dir: str, new_since: date = RUN_DATE
) -> DataFrame:
    """Extract recurring log message templates, flagging those first seen since `new_since`."""
    return learn_templates(_read_log_events(spark, input_dir), new_since)

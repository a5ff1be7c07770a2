"""Events and error reports from the raw log files of runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_replace,
    size,
    struct,
    substring_index,
    transform,
    upper,
    when,
)

from lakeloom.functions.common import evaluate_once, coalesce_string
from lakeloom.functions.dates import seconds_between
from lakeloom.functions.logs import event_time, is_error, parse_log
from lakeloom.operators.runs import (
    normalise_target_names,
    deduplicate_results,
    is_success,
)


def _parse_log_column() -> Column:
    return parse_log(col("log_json"))


def find_malformed_logs(log_files: DataFrame) -> DataFrame:
    """The files that are not a JSON array of objects. An empty array is readable."""
    return log_files.filter(_parse_log_column().isNull())


def events(log_files: DataFrame) -> DataFrame:
    """One typed row per event of a readable file, with its place in the file."""
    listed = normalise_target_names(log_files).select(
        "run_id",
        "target_table",
        "written_at",
        posexplode(_parse_log_column()).alias("pos", "event"),
    )
    return listed.select(
        "run_id",
        (col("pos") + 1).alias("ordinal"),
        "target_table",
        event_time(col("event.timestamp")).alias("event_time"),
        upper("event.level").alias("log_level"),
        "event.logger",
        "event.message",
        col("event.module").alias("module_name"),
        "written_at",
    )


def summarise_log_levels(log_events: DataFrame) -> DataFrame:
    """How much each logger says at each level, and in how many runs and tables."""
    return _count_occurrences(log_events, "log_level", "logger")


def group_error_patterns(log_events: DataFrame) -> DataFrame:
    """Errors grouped by the first line of their message, with its numbers masked."""
    first_line = substring_index(coalesce_string("message"), "\n", 1)
    errors = log_events.filter(is_error(col("log_level"))).withColumns(
        {
            "logger": coalesce_string("logger"),
            "pattern": regexp_replace(first_line, "[0-9]+", "#"),
        }
    )
    return _count_occurrences(errors, "log_level", "logger", "pattern")


def _count_occurrences(log_events: DataFrame, *keys: str) -> DataFrame:
    """A run has one table, so rolling up by run and then by table counts both without repeats."""
    last_written = F.max("written_at").alias("written_at")
    return (
        log_events.groupBy(*keys, "target_table", "run_id")
        .agg(count("*").alias("events"), last_written)
        .groupBy(*keys, "target_table")
        .agg(F.sum("events").alias("events"), count("*").alias("runs"), last_written)
        .groupBy(*keys)
        .agg(
            F.sum("events").alias("event_count"),
            F.sum("runs").alias("run_count"),
            count("*").alias("table_count"),
            F.max("written_at").alias("last_written_at"),
        )
    )


def compute_step_durations(log_files: DataFrame) -> DataFrame:
    """Per table and module, the time from each timed event to the next one in the same file.

    Neighbours are paired inside each file's own array, so events are neither shuffled nor sorted.
    """

    def timed(event: Column) -> Column:
        time = event_time(event["timestamp"])
        module = coalesce_string(event["module"])
        return struct(time.alias("time"), module.alias("module_name"))

    def steps(timeline: Column) -> Column:
        def step(event: Column, position: Column) -> Column:
            seconds = seconds_between(event.time, get(timeline, position + 1).time)
            return struct(
                event.module_name.alias("module_name"), seconds.alias("seconds")
            )

        return transform(timeline, step)

    timeline = F.filter(
        transform(_parse_log_column(), timed), lambda event: event.time.isNotNull()
    )
    length = greatest("seconds", lit(0)).cast("bigint")
    return (
        normalise_target_names(log_files)
        .select("target_table", inline(evaluate_once(timeline, steps)))
        .filter(col("seconds").isNotNull())
        .groupBy("target_table", "module_name")
        .agg(
            count("*").alias("step_count"),
            F.sum(length).alias("total_seconds"),
            F.max(length).alias("max_seconds"),
        )
    )


def find_silent_failures(log_files: DataFrame, results: DataFrame) -> DataFrame:
    """The runs whose report has only successes although their log holds an error."""

    def summary_if_any(errors: Column) -> Column:
        summary = struct(
            size(errors).cast("bigint").alias("error_count"),
            get(errors, 0)["message"].alias("first_message"),
        )
        return when(size(errors) > 0, array(summary))

    errors = F.filter(_parse_log_column(), lambda event: is_error(event["level"]))
    troubled = normalise_target_names(log_files).select(
        "run_id", "target_table", inline(evaluate_once(errors, summary_if_any))
    )
    clean_reports = (
        deduplicate_results(results)
        .groupBy("run_id")
        .agg(count("*").alias("reported_lines"), bool_and(is_success()).alias("clean"))
        .filter("clean")
    )
    return troubled.join(clean_reports, "run_id").select(
        "run_id", "target_table", "reported_lines", "error_count", "first_message"
    )

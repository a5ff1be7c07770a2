"""Column expressions for parsing JSON run logs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    size,
    timestamp_add,
    try_to_timestamp,
    unix_seconds,
    upper,
    when,
)

from lakeloom.functions.common import evaluate_once, is_full_match

EVENT_TYPE = "struct<timestamp:string, level:string, logger:string, message:string, module:string>"
ERROR_LEVELS = ("ERROR", "CRITICAL")

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = "end of log"
_TIMESTAMP_REGEX = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d\d:\d\d"


def parse_log(log_json: Column) -> Column:
    """Parse a log into its events, returning null unless it is exactly one JSON array of objects.

    On its own, `from_json` would accept a bare object and ignore text after the array. Parsing the
    log as the first of two arrays, with a sentinel in the second, rejects both cases.
    """
    wrapped_json = concat(
        lit("["), log_json, lit(f', [{{"message": "{_END_SENTINEL}"}}]]')
    )

    def extract_events_if_valid(arrays: Column) -> Column:
        events = get(arrays, 0)
        sentinel = get(get(arrays, 1), 0)
        is_complete = (size(arrays) == 2) & (sentinel["message"] == _END_SENTINEL)
        return when(is_complete & forall(events, isnotnull), events)

    parsed = from_json(wrapped_json, f"array<array<{EVENT_TYPE}>>", _STRICT_JSON)
    return evaluate_once(parsed, extract_events_if_valid)


def event_time(timestamp: Column) -> Column:
    """Parse an ISO timestamp with whole seconds and an offset into a UTC TIMESTAMP_NTZ, or null if invalid."""
    instant = try_to_timestamp(timestamp, lit("yyyy-MM-dd'T'HH:mm:ssXXX"))
    epoch_seconds = when(
        is_full_match(timestamp, _TIMESTAMP_REGEX), unix_seconds(instant)
    )
    return timestamp_add(
        "SECOND", epoch_seconds, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )


def is_error(level: Column) -> Column:
    """Check whether a log level is one of `ERROR_LEVELS`, ignoring case."""
    return upper(level).isin(*ERROR_LEVELS)

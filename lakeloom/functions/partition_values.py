"""Reformat and shift partition values. Values that are not dates pass through unchanged."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_format,
    lit,
    lower,
    ltrim,
    regexp_extract,
    regexp_replace,
    struct,
    substr,
    substring,
    trim,
    when,
)

from lakeloom.functions.common import all_of, evaluate_once, case_when
from lakeloom.functions.dates import Grain, parse_date, subtract_periods
from lakeloom.functions.layouts import ISO_DATE, PARTITION_PATTERNS, Layout

# (key name regex, grain, compact pattern, dashed pattern). The first matching entry is used.
_SINGLE_KEY_FORMATS = (
    ("anomesdia|data", Grain.DAY, "yyyyMMdd", "yyyy-MM-dd"),
    ("anomes", Grain.MONTH, "yyyyMM", "yyyy-MM"),
    ("ano|year", Grain.YEAR, "yyyy", "yyyy"),
)

_COMPOSITE_KEYS = ("year", "month", "day")


def _to_unpadded_pattern(pattern: str) -> str:
    return pattern.replace("MM", "M").replace("dd", "d")


def parse_partition_date(value: Column) -> Column:
    """Parse a date from a dashed value, a yyyyMM value, or a value with a yyyyMMdd prefix."""
    trimmed = trim(value)
    return (
        when(trimmed.contains("-"), parse_date(trimmed, _to_unpadded_pattern(ISO_DATE)))
        .when(F.length(trimmed) == 6, parse_date(trimmed, "yyyyMM"))
        .otherwise(parse_date(substring(trimmed, 1, 8), "yyyyMMdd"))
    )


def format_partition(value: Column, partition_name: str) -> Column:
    """Reformat a value using the partition name's date pattern. Unknown names use ISO dates."""
    pattern = PARTITION_PATTERNS.get(partition_name.strip().lower(), ISO_DATE)
    return coalesce(date_format(parse_partition_date(value), pattern), value)


def date_from_digits(value: Column, first_year: int = 1000) -> Column:
    """Strip non-digit characters and parse the remainder as yyyyMMdd, yyyyMM or yyyy."""
    return parse_date(regexp_replace(value, "[^0-9]+", ""), "yyyy[MM[dd]]", first_year)


def format_date_variants(
    day: Column, patterns: Mapping[str, str], fallback: Column
) -> dict[str, Column]:
    """Format a date with each named pattern, using `fallback` where the date is null."""
    return {
        name: coalesce(date_format(day, pattern), fallback)
        for name, pattern in patterns.items()
    }


def shift_partition(value: Column, key_name: Column, lag: Column) -> Column:
    """Shift a single-key value back by `lag` periods of the key's grain, keeping its compact or dashed format."""

    def shift_value(grain: Grain, input_pattern: str, output_pattern: str) -> Column:
        return date_format(
            subtract_periods(parse_date(value, input_pattern), grain, lag),
            output_pattern,
        )

    shifted = case_when(
        (
            lower(key_name).rlike(key_regex),
            coalesce(
                shift_value(grain, compact, compact),
                shift_value(grain, _to_unpadded_pattern(dashed), dashed),
            ),
        )
        for key_regex, grain, compact, dashed in _SINGLE_KEY_FORMATS
    )
    return coalesce(when(lag != 0, shifted), value)


def find_last_segment(spec: Column, key: str) -> Column:
    """Return the spec's last `key=value` segment for `key`, ignoring case, or '' if there is none."""
    return regexp_extract(spec, rf"(?is)\A(?:.*/)?({key}=[^/]*)", 1)


def shift_composite(spec: Column, lag: Column) -> Column:
    """Shift a year[/month[/day]] spec back by `lag` periods of its finest grain, dropping other keys."""
    segments = struct(
        *(find_last_segment(spec, key).alias(key) for key in _COMPOSITE_KEYS)
    )
    layouts_finest_first = [
        Layout.of(*_COMPOSITE_KEYS[:length]) for length in (3, 2, 1)
    ]

    def shift_by_finest_grain(bound_segments: Column) -> Column:
        return case_when(
            (
                all_of(bound_segments[key] != "" for key in layout.keys),
                _shift_segments(bound_segments, layout, lag),
            )
            for layout in layouts_finest_first
        )

    return coalesce(
        when(lag != 0, evaluate_once(segments, shift_by_finest_grain)), spec
    )


def _shift_segments(segments: Column, layout: Layout, lag: Column) -> Column:
    def extract_unpadded_value(key: str) -> Column:
        return ltrim(substr(segments[key], lit(len(key) + 2)), lit("0"))

    def format_spec(day: Column) -> Column:
        pairs = (
            concat(substring(segments[key], 1, len(key) + 1), date_format(day, pattern))
            for key, pattern in layout.patterns.items()
        )
        return when(day.isNotNull(), concat_ws("/", *pairs))

    day = parse_date(
        concat_ws("/", *map(extract_unpadded_value, layout.keys)),
        _to_unpadded_pattern(layout.key_pattern),
    )
    return evaluate_once(subtract_periods(day, layout.grain, lag), format_spec)

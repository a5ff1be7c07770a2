"""Partition layouts. A table's partition key names determine its date format and grain."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, date_format, expr, lit

from lakeloom.errors import InvalidJob, InvalidPartition
from lakeloom.functions.common import (
    case_by_key,
    coalesce_string,
    quote_name,
    quote_text,
)
from lakeloom.functions.dates import (
    Grain,
    date_pattern_to_regex,
    format_date,
    parse_date,
)

ISO_DATE = "yyyy-MM-dd"

# Date variables available to every template, and their date patterns.
VARIABLE_PATTERNS = {
    "anomesdia": "yyyyMMdd",
    "anomes": "yyyyMM",
    "data": ISO_DATE,
    "year": "yyyy",
    "month": "MM",
    "day": "dd",
}

# Date patterns for the partition names recognised in job definitions. Other names use ISO dates.
PARTITION_PATTERNS = {
    "ano": "yyyy",
    "mes": "MM",
    "anomes": "yyyyMM",
    "anomesdia": "yyyyMMdd",
    "data": ISO_DATE,
}

# Partition names whose grain differs from the monthly default.
PARTITION_GRAINS = {"anomesdia": Grain.DAY, "data": Grain.DAY, "ano": Grain.YEAR}

# Identifies one partition to load: a period start date for `Layout`, or key values for `NamedKeys`.
type Period = date | tuple[str, ...]


@dataclass(frozen=True)
class Layout:
    """A table's date partition keys and the grain of each partition."""

    keys: tuple[str, ...]
    grain: Grain

    @staticmethod
    def of(*keys: str) -> "Layout":
        """Infer the layout from partition key names. A single unknown key defaults to monthly grain."""
        if len(keys) != 1 and keys not in DATED_LAYOUTS:
            raise InvalidJob(f"The partition keys {list(keys)} do not spell a date")
        return DATED_LAYOUTS.get(keys, Layout(keys, Grain.MONTH))

    @property
    def patterns(self) -> dict[str, str]:
        """The date pattern of each key."""
        known_patterns = VARIABLE_PATTERNS | PARTITION_PATTERNS
        return {key: known_patterns.get(key, ISO_DATE) for key in self.keys}

    @property
    def key_pattern(self) -> str:
        """The date pattern of `key_text`."""
        return "/".join(self.patterns.values())

    @property
    def spec_shape(self) -> str:
        """The regex matching this layout's partition specs. It checks the format, not date validity."""
        return "/".join(
            f"{key}={date_pattern_to_regex(pattern)}"
            for key, pattern in self.patterns.items()
        )

    def values(self, period: date) -> tuple[str, ...]:
        """Return the partition key values for a period."""
        return tuple(format_date(period, pattern) for pattern in self.patterns.values())

    def variables(self, period: date) -> dict[str, str]:
        """Return the template variables for a period: the six date variables plus the partition keys."""
        patterns = VARIABLE_PATTERNS | self.patterns
        return {
            name: format_date(period, pattern) for name, pattern in patterns.items()
        }

    def spec(self, period: Column) -> Column:
        """Format a period as a partition spec, such as `year=2024/month=02`."""
        segment_patterns = (
            f"'{key}='{pattern}" for key, pattern in self.patterns.items()
        )
        return date_format(period, "/".join(segment_patterns))

    def key_text(self) -> Column:
        """Concatenate the partition columns with slashes, treating nulls as empty strings."""
        return concat_ws("/", *(coalesce_string(key) for key in self.keys))

    def period(self, first_year: int = 1) -> Column:
        """Strictly parse the partition columns into a period start date, or null if they are invalid."""
        return parse_date(self.key_text(), self.key_pattern, first_year)

    def has_period(self) -> Column:
        """Check whether `period` is non-null. A fast path of two set lookups skips parsing for most rows."""
        key_sql = " || '/' || ".join(map(quote_name, self.keys))
        years = ", ".join(f"'{year}'" for year in range(2000, 2100))
        non_leap_year_periods = self.grain.periods(date(2001, 1, 1), date(2001, 12, 31))
        suffixes = ", ".join(
            quote_text(format_date(day, self.key_pattern)[4:])
            for day in non_leap_year_periods
        )
        is_known_valid = expr(
            f"(left({key_sql}, 4) IN ({years}) AND substr({key_sql}, 5) IN ({suffixes})) IS TRUE"
        )
        return is_known_valid | self.period().isNotNull()

    def covers(self, periods: Iterable[date]) -> Column:
        """Build a predicate matching the partitions of the given periods. Supports partition pruning."""
        return in_partitions(self.keys, {self.values(period) for period in periods})

    def not_before(self, period: date) -> Column:
        """Build a predicate matching keys that sort at or after the period's. Supports partition pruning."""
        *leading_pairs, (key, value) = zip(
            map(quote_name, self.keys), map(quote_text, self.values(period))
        )
        predicate = f"{key} >= {value}"
        for key, value in reversed(leading_pairs):
            predicate = f"{key} > {value} OR {key} = {value} AND ({predicate})"
        return expr(predicate)


@dataclass(frozen=True)
class NamedKeys:
    """Partition keys whose values each run supplies instead of deriving from a date, e.g. carrier and month."""

    keys: tuple[str, ...]

    def request(self, values_by_key: Mapping[str, str]) -> tuple[str, ...]:
        """Validate that there is exactly one non-empty value per key and return the values in key order."""
        if values_by_key.keys() != set(self.keys) or not all(values_by_key.values()):
            raise InvalidPartition(
                f"Keys {list(self.keys)} need one value each, not {dict(values_by_key)}"
            )
        return tuple(values_by_key[key] for key in self.keys)

    def values(self, partition: tuple[str, ...]) -> tuple[str, ...]:
        """Return the key values of a partition."""
        return partition

    def variables(self, partition: tuple[str, ...]) -> dict[str, str]:
        """Return the template variables for a partition, one per partition key."""
        return dict(zip(self.keys, partition))


# Layouts whose partition keys fully identify a date, month or year.
DATED_LAYOUTS = {
    layout.keys: layout
    for layout in (
        Layout(("anomesdia",), Grain.DAY),
        Layout(("data",), Grain.DAY),
        Layout(("year", "month", "day"), Grain.DAY),
        Layout(("anomes",), Grain.MONTH),
        Layout(("year", "month"), Grain.MONTH),
        Layout(("ano",), Grain.YEAR),
        Layout(("year",), Grain.YEAR),
    )
}


def in_partitions(keys: Sequence[str], partitions: Collection[Sequence[str]]) -> Column:
    """Build a predicate matching rows whose partition columns equal one of the value tuples.

    The predicate is nested by key, as in `year = ... AND (month = ... AND day IN (...) OR ...)`,
    which allows catalog partition pruning and Parquet pushdown and needs few comparisons per row.
    """

    def build_predicate(depth: int, value_tuples: Iterable[Sequence[str]]) -> str:
        key = quote_name(keys[depth])
        groups = groupby(value_tuples, itemgetter(depth))
        if depth == len(keys) - 1:
            return f"{key} IN ({', '.join(quote_text(value) for value, _ in groups)})"
        return " OR ".join(
            f"{key} = {quote_text(value)} AND ({build_predicate(depth + 1, group)})"
            for value, group in groups
        )

    return expr(build_predicate(0, sorted(partitions)) if partitions else "false")


def partition_grain(partition_name: Column) -> Column:
    """Return the grain for a partition name, defaulting to monthly."""
    grains = {name: lit(grain.value) for name, grain in PARTITION_GRAINS.items()}
    return case_by_key(partition_name, grains, lit(Grain.MONTH.value))


def partition_value(period: Column, partition_name: Column) -> Column:
    """Format a period using the partition name's date pattern, defaulting to an ISO date."""
    formatted_values = {
        name: date_format(period, pattern)
        for name, pattern in PARTITION_PATTERNS.items()
    }
    return case_by_key(partition_name, formatted_values, date_format(period, ISO_DATE))

"""Strict date parsing, period arithmetic, and calendar attributes.

Invalid input yields null instead of raising, whether or not ANSI mode is enabled.
"""

import re
from datetime import date, datetime, time, timedelta
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_format,
    date_sub,
    expr,
    last_day,
    lit,
    quarter,
    regexp_replace,
    rtrim,
    trunc,
    unix_date,
    weekday,
    weekofyear,
    when,
)

from lakeloom.functions.common import case_by_key

# Partition values use four-digit years, which limits periods to this range.
MIN_DATE = date(1000, 1, 1)
MAX_DATE = date(9999, 12, 31)

# In business data, dates before this year are placeholders rather than real dates.
MIN_BUSINESS_YEAR = 1900

_DATE_FIELD_REGEX = "y+|M+|d+"

# Regex for the digits of each date pattern field.
_FIELD_DIGITS = {
    "yyyy": "[0-9]{4}",
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
}


class DateRange(NamedTuple):
    """An inclusive date range from `first` to `last`."""

    first: date
    last: date


class Grain(StrEnum):
    """The time granularity of a period. Periods of the same grain are numbered consecutively."""

    DAY = "day"
    MONTH = "month"
    YEAR = "year"

    def number(self, day: date) -> int:
        """Return the number of the period containing `day`."""
        if self is Grain.DAY:
            return (day - date(1970, 1, 1)).days
        return day.year * 12 + day.month - 1 if self is Grain.MONTH else day.year

    def start(self, number: int) -> date:
        """Return the start date of the period with the given number."""
        if self is Grain.DAY:
            return date(1970, 1, 1) + timedelta(days=number)
        return (
            date(number // 12, number % 12 + 1, 1)
            if self is Grain.MONTH
            else date(number, 1, 1)
        )

    def periods(self, start_date: date, end_date: date) -> list[date]:
        """Return the start dates of all periods from the one containing `start_date` through `end_date`."""
        return [
            self.start(n)
            for n in range(self.number(start_date), self.number(end_date) + 1)
        ]


def period_number(day: Column, grain: Grain | Column) -> Column:
    """Column equivalent of `Grain.number`. Returns a bigint so that a 32-bit lag cannot overflow it."""
    if isinstance(grain, Column):
        return case_by_key(
            grain, {member.value: period_number(day, member) for member in Grain}
        )
    if grain is Grain.DAY:
        return unix_date(day).cast("bigint")
    year = F.year(day).cast("bigint")
    return year * 12 + F.month(day) - 1 if grain is Grain.MONTH else year


def period_start(number: Column, grain: Grain | Column) -> Column:
    """Column equivalent of `Grain.start`. Returns null outside the years 1000 to 9999."""
    if isinstance(grain, Column):
        return case_by_key(
            grain, {member.value: period_start(number, member) for member in Grain}
        )
    min_number = grain.number(MIN_DATE)
    max_number = grain.number(MAX_DATE)
    offset = when(
        number.between(min_number, max_number), (number - min_number).cast("int")
    )
    if grain is Grain.DAY:
        return date_add(lit(MIN_DATE), offset)
    return add_months(lit(MIN_DATE), offset if grain is Grain.MONTH else offset * 12)


def subtract_periods(day: Column, grain: Grain, num_periods: Column) -> Column:
    """Return the start of the period `num_periods` before the one containing `day`; negatives shift forward."""
    return period_start(period_number(day, grain) - num_periods, grain)


def date_pattern_to_regex(pattern: str) -> str:
    """Convert a date pattern to a regex with one capture group per field; `[...]` marks an optional part."""
    with_optional_groups = pattern.replace("[", "(?:").replace("]", ")?")
    return re.sub(
        _DATE_FIELD_REGEX,
        lambda match: f"({_FIELD_DIGITS[match[0]]})",
        with_optional_groups,
    )


def parse_date(text: Column, pattern: str, first_year: int = MIN_DATE.year) -> Column:
    """Strictly parse a date using a pattern in year, month, day order, returning null if it is invalid.

    An omitted month or day defaults to 1. A single regex replacement validates the format and converts
    it to ISO form, so `text` is evaluated once and a cheap cast can replace pattern-based parsing.
    """
    min_year = f"{first_year:04d}"
    earlier_year_regexes = [
        f"{min_year[:i]}[0-{int(digit) - 1}]"
        for i, digit in enumerate(min_year)
        if digit != "0"
    ]
    date_regex = (
        rf"\A(?!{'|'.join(earlier_year_regexes)}){date_pattern_to_regex(pattern)}\z"
    )
    replacement = "-".join(
        f"${group + 1}" for group in range(len(re.findall(_DATE_FIELD_REGEX, pattern)))
    )
    iso_text = regexp_replace(text, f"{date_regex}|(?s:.+)", replacement)
    return rtrim(iso_text, lit("-")).try_cast("date")


def format_date(day: date, pattern: str) -> str:
    """Format a Python date using a pattern of `yyyy`, `MM` and `dd` fields."""
    year, month, day_of_month = day.isoformat().split("-")
    return (
        pattern.replace("yyyy", year).replace("MM", month).replace("dd", day_of_month)
    )


def timestamp_ntz_sql(value: date) -> str:
    """Format a datetime, or a date at midnight, as a TIMESTAMP_NTZ SQL literal."""
    timestamp = (
        value if isinstance(value, datetime) else datetime.combine(value, time())
    )
    return f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'"


def timestamp_ntz_literal(value: date) -> Column:
    """Return `timestamp_ntz_sql` as a column. `F.lit` would apply the system time zone."""
    return expr(timestamp_ntz_sql(value))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the signed seconds between two TIMESTAMP_NTZ values, as a decimal so that sums are exact.

    `timestamp_diff` would interpret them in the session time zone and miscount across DST transitions.
    """
    return (end - start).cast("decimal(20,6)")


def calendar_attributes(day: Column) -> dict[str, Column]:
    """Return related dates and ISO calendar fields for a date. Weekdays start at Monday = 1."""
    return {
        "month_start": trunc(day, "month"),
        "month_end": last_day(day),
        "previous_day": date_sub(day, 1),
        "month_before": add_months(day, -1),
        "semana_ano": weekofyear(day),
        "dia_semana": weekday(day) + 1,
        "nome_dia": date_format(day, "EEEE"),
        "trimestre": quarter(day),
    }

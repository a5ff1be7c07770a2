"""Decode and preview SQL templates stored in a column."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_except,
    btrim,
    coalesce,
    date_format,
    decode,
    format_string,
    is_valid_utf8,
    lit,
    regexp_extract_all,
    replace,
    rtrim,
    sort_array,
    try_validate_utf8,
    when,
)

from lakeloom.functions.common import is_full_match
from lakeloom.functions.layouts import VARIABLE_PATTERNS, partition_value

VARIABLE_NAME_REGEX = "[A-Za-z_][A-Za-z0-9_]*"
PLACEHOLDER_REGEX = rf"\{{({VARIABLE_NAME_REGEX})\}}"

_ASCII_WHITE_SPACE = " \t\n\v\f\r"


def detect_encoding(content: Column) -> Column:
    """Return 'utf-8' if the bytes are valid UTF-8, otherwise 'latin-1'. Null input returns null."""
    is_utf8 = is_valid_utf8(content.cast("string"))
    return when(is_utf8, "utf-8").when(content.isNotNull(), "latin-1")


def decode_text(content: Column) -> Column:
    """Decode bytes losslessly as UTF-8 with a Latin-1 fallback, consistent with `detect_encoding`."""
    return coalesce(
        try_validate_utf8(content.cast("string")), decode(content, "ISO-8859-1")
    )


def unknown_variables(template: Column, partition_name: Column) -> Column:
    """Return the sorted placeholder names that are neither a date variable nor the job's partition key."""
    used_names = regexp_extract_all(template, lit(PLACEHOLDER_REGEX), 1)
    known_names = array(partition_name, *map(lit, VARIABLE_PATTERNS))
    return sort_array(array_except(used_names, known_names))


def render(template: Column, partition_name: Column, period: Column) -> Column:
    """Substitute the known placeholders for a period, then strip outer whitespace and trailing semicolons."""
    has_custom_variable = is_full_match(
        partition_name, VARIABLE_NAME_REGEX
    ) & ~partition_name.isin(*VARIABLE_PATTERNS)
    custom_placeholder = when(
        has_custom_variable, format_string("{%s}", partition_name)
    )
    rendered = replace(
        template,
        custom_placeholder.otherwise(""),
        partition_value(period, partition_name),
    )
    for name, pattern in VARIABLE_PATTERNS.items():
        rendered = replace(rendered, lit(f"{{{name}}}"), date_format(period, pattern))
    return rtrim(btrim(rendered, lit(_ASCII_WHITE_SPACE)), lit(";"))

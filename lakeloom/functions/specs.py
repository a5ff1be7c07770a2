"""Parse, build and sort partition specs such as `year=2024/month=02`, and infer their grain."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    concat,
    expr,
    format_string,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    url_decode,
    when,
    zip_with,
)

from lakeloom.functions.common import (
    case_when,
    is_full_match,
    coalesce_string,
    quote_name,
    quote_text,
)
from lakeloom.functions.dates import Grain
from lakeloom.functions.layouts import DATED_LAYOUTS

# Placeholder for a null partition value in catalogs and directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_NUMBER_REGEX = r"[+-]?[0-9]+(?:\.[0-9]+)?"


def split_spec(spec: Column | str) -> Column:
    """Split a partition spec into its `key=value` segments."""
    return split(spec, "/")


def segment_key(segment: Column) -> Column:
    """Return the text before the first '=', or the whole segment if there is no '='."""
    return substring_index(segment, "=", 1)


def segment_value(segment: Column) -> Column:
    """Return the text after the first '=' without unescaping it, or '' if there is no '='."""
    return substr(segment, length(segment_key(segment)) + 2)


def decode_value(value: Column) -> Column:
    """Decode one level of ASCII `%XX` escapes. Returns null for an empty or null partition value."""
    percent_escaped = regexp_replace(value, "%(?![0-7][0-9A-Fa-f])", "%25")
    plus_escaped = replace(percent_escaped, lit("+"), lit("%2B"))
    return when(~value.isin("", NULL_PARTITION), url_decode(plus_escaped))


def build_partition_spec(keys: Sequence[str]) -> Column:
    """Build a partition spec from a row's key columns, escaping '%', '/' and '=' in the values."""

    def build_segment_sql(key: str) -> str:
        value_sql = f"nullif(string({quote_name(key)}), '')"
        for character in "%/=":
            value_sql = f"replace({value_sql}, '{character}', '%{ord(character):02X}')"
        return (
            f"concat({quote_text(key)}, '=', coalesce({value_sql}, '{NULL_PARTITION}'))"
        )

    return expr(f"concat_ws('/', {', '.join(map(build_segment_sql, keys))})")


def _is_present(value: Column) -> Column:
    is_null_literal = (octet_length(value) == 4) & (lower(value) == "null")
    return ~coalesce_string(value).isin("", NULL_PARTITION) & ~is_null_literal


def classify_key_types(declared_types: Column | str) -> Column:
    """Classify each declared partition key type as 'integer', 'number' or 'text'."""
    return transform(
        declared_types,
        lambda data_type: when(lower(data_type).contains("int"), "integer")
        .when(lower(data_type).rlike("decimal|float|double"), "number")
        .otherwise("text"),
    )


def _as_integer(value: Column) -> Column:
    return when(is_full_match(value, "[+-]?[0-9]+"), value.try_cast("bigint"))


def _as_number(value: Column) -> Column:
    return when(is_full_match(value, _NUMBER_REGEX), value.try_cast("double"))


def _numeric_sort_key(value: Column) -> Column:
    """Encode a number of arbitrary precision as a string whose lexicographic order matches numeric order."""
    integer_part = regexp_extract(value, "^[+-]?0*+([0-9]*)", 1)
    digits = concat(integer_part, regexp_extract(value, r"\.([0-9]*[1-9])", 1))
    magnitude = format_string("%010d%s", length(integer_part), digits)
    # Negatives use the nines' complement; the trailing '~' sorts them after longer values with the same prefix.
    negative_key = format_string(
        "-%s~", translate(magnitude, "0123456789", "9876543210")
    )
    sort_key = when(value.startswith("-") & (digits != ""), negative_key).otherwise(
        magnitude
    )
    return when(is_full_match(value, _NUMBER_REGEX), sort_key)


def parse_typed_value(value: Column, key_kind: Column) -> dict[str, Column]:
    """Parse a value into its `kind` and the matching typed column. Malformed numbers fall back to text."""
    integer = when(key_kind == "integer", _as_integer(value))
    number = when(key_kind == "number", _as_number(value))
    kind = (
        when(integer.isNotNull(), "integer")
        .when(number.isNotNull(), "number")
        .when(_is_present(value), "text")
        .otherwise("empty")
    )
    return {
        "kind": kind,
        "integer_value": integer,
        "number_value": number,
        "text_value": when(kind == "text", value),
    }


def spec_sort_key(spec: Column, key_kinds: Column) -> Column:
    """Build a struct that contains `spec` and sorts key by key, using the kinds from `classify_key_types`.

    Missing values and malformed numbers sort first, and the spec string breaks ties.
    """

    def build_segment_sort_key(kind: Column, segment: Column) -> Column:
        value = segment_value(segment)
        return struct(
            when(kind == "integer", _as_integer(value)).alias("integer"),
            when(kind == "number", _numeric_sort_key(value)).alias("number"),
            when((kind == "text") & _is_present(value), value).alias("text"),
        )

    sort_keys = zip_with(
        key_kinds,
        F.slice(split_spec(spec), 1, array_size(key_kinds)),
        build_segment_sort_key,
    )
    return struct(sort_keys.alias("ranks"), spec.alias("spec"))


def infer_spec_grain(spec: Column, *grains: Grain) -> Column:
    """Return the first of `grains` with a layout matching the spec's format, or null if none matches."""

    def build_grain_regex(grain: Grain) -> str:
        return "|".join(
            layout.spec_shape
            for layout in DATED_LAYOUTS.values()
            if layout.grain is grain
        )

    return case_when(
        (is_full_match(spec, build_grain_regex(grain)), lit(grain.value))
        for grain in grains
    )

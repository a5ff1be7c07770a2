"""Shared helpers for building column expressions and quoting SQL."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, lit, lower, transform, trim, when


def clean_name(name: Column | str) -> Column:
    """Normalise a name for comparison by trimming spaces and lowercasing it."""
    return lower(trim(name))


def coalesce_string(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def coalesce_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def coalesce_array(items: Column | str) -> Column:
    """Replace null with an empty array."""
    return coalesce(items, array())


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return coalesce_string(trim(text)) == ""


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the regex. Unlike `$`, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with OR."""
    return reduce(or_, conditions)


def case_when(
    cases: Iterable[tuple[Column, Column]], default: Column | None = None
) -> Column:
    """Build a CASE WHEN expression from ordered (condition, value) pairs and an optional default."""
    first, *rest = cases
    case_expr = reduce(lambda acc, case: acc.when(*case), rest, when(*first))
    return case_expr if default is None else case_expr.otherwise(default)


def case_by_key(
    key: Column, mapping: Mapping[str, Column], default: Column | None = None
) -> Column:
    """Build a CASE expression that looks up `key` in `mapping`, falling back to `default`."""
    return case_when(((key == name, value) for name, value in mapping.items()), default)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive expression, evaluating it once per row however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]


def quote_name(name: str) -> str:
    """Quote a single identifier for use in SQL or `F.col`."""
    return "`" + name.replace("`", "``") + "`"


def quote_table(table: str) -> str:
    """Quote each part of a qualified table name."""
    return ".".join(quote_name(part) for part in table.split("."))


def quote_text(text: str) -> str:
    """Quote text as a SQL string literal. `${` is also escaped to prevent Spark variable substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )

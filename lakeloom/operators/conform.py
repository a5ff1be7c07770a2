"""Conform a query result to the schema of its target table."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    format_string,
    isnotnull,
    isnull,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from lakeloom.errors import SchemaMismatch
from lakeloom.functions.common import quote_name

ERROR_COLUMN = "_problem"


def conform_to_schema(
    df: DataFrame,
    schema: StructType,
    required_values: Mapping[str, Column] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return `df` with the schema's column names, order and types, plus `keep` and `ERROR_COLUMN`.

    Columns are matched by name, case-insensitively; missing, extra or duplicate columns raise
    `SchemaMismatch`. `ERROR_COLUMN` is null for valid rows. Otherwise it describes a value that cannot
    be safely cast to its target type, or that differs from the column's entry in `required_values`.
    """
    source_names = _match_columns(
        [name for name in df.columns if name not in keep], schema
    )
    columns, errors = [], []
    for field in schema:
        cast_value = value = col(quote_name(source_names[field.name]))
        if (
            source_type := df.schema[source_names[field.name]].dataType
        ) != field.dataType:
            cast_value = value.try_cast(field.dataType)
            is_invalid = isnotnull(value) & (
                isnull(cast_value) | _is_lossy_cast(value, source_type, field.dataType)
            )
            cast_error = lit(f"does not fit {field.dataType.simpleString()}")
            errors.append(
                _build_error_message(is_invalid, field.name, value, cast_error)
            )
        columns.append(cast_value)
        if field.name in (required_values or {}):
            expected = required_values[field.name]
            partition_error = concat(
                lit("is outside the partition being loaded, "), expected
            )
            is_mismatch = ~cast_value.eqNullSafe(expected.try_cast(field.dataType))
            errors.append(
                _build_error_message(is_mismatch, field.name, value, partition_error)
            )
    first_error = coalesce(*errors, lit(None).cast("string"))
    return df.select(*columns, *map(quote_name, keep), first_error).toDF(
        *schema.names, *keep, ERROR_COLUMN
    )


def fail_on_invalid_rows(conformed_df: DataFrame, partition_key: str) -> DataFrame:
    """Drop `ERROR_COLUMN` and fail the Spark job when a row with an error is evaluated.

    The check is embedded in a partition key expression rather than a filter. Spark may push a filter
    below a join, where it would fail on rows that are not part of the result.
    """
    error = col(ERROR_COLUMN)
    checked_key = when(error.isNotNull(), raise_error(error)).otherwise(
        col(quote_name(partition_key))
    )
    return conformed_df.withColumn(partition_key, checked_key).drop(ERROR_COLUMN)


def _is_lossy_cast(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Return whether the cast loses digits or the time of day, such as casting 1.9 to an integer."""
    if isinstance(source_type, StringType) and isinstance(target_type, DecimalType):
        source_type = DoubleType()
        original = value.try_cast("double")
    elif isinstance(source_type, NumericType | TimestampType | TimestampNTZType):
        original = value
    else:
        return lit(False)
    can_round = isinstance(target_type, NumericType | BooleanType | DateType)
    return (
        ~value.try_cast(target_type).try_cast(source_type).eqNullSafe(original)
        if can_round
        else lit(False)
    )


def _build_error_message(
    condition: Column, column_name: str, value: Column, reason: Column
) -> Column:
    message = format_string(
        "%s = %s %s", lit(column_name), value.cast("string"), reason
    )
    return when(condition, message)


def _match_columns(columns: Sequence[str], schema: StructType) -> dict[str, str]:
    actual = Counter(name.lower() for name in columns)
    expected = Counter(name.lower() for name in schema.names)
    if actual != expected:
        raise SchemaMismatch(
            f"The result does not match the table: it lacks {sorted(expected - actual)} "
            f"and adds {sorted(actual - expected)}"
        )
    original_names = {name.lower(): name for name in columns}
    return {name: original_names[name.lower()] for name in schema.names}

"""Common DataFrame helpers shared by several operators."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, isnotnull, max_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeloom.functions.dates import Grain, period_start


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame within a `with` block. Lineage is retained, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers to read them."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def build_calendar(
    spark: SparkSession, grain: Grain, start_date: date, end_date: date
) -> DataFrame:
    """Return one row per `period`, from the one containing `start_date` through the one containing `end_date`."""
    period_numbers = spark.range(
        grain.number(start_date), grain.number(end_date) + 1, numPartitions=1
    )
    return period_numbers.select(period_start(col("id"), grain).alias("period"))


def with_non_null_column(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, evaluated only once, and drop the rows where it is null.

    Spark would push a filter or join predicate on an ordinary column down to the scan and evaluate
    the expression there as well. `explode` acts as a barrier to this predicate pushdown.
    """
    return rows.withColumn(name, explode(array(value))).where(isnotnull(name))


def last_by(order_cols: Sequence[str], *value_cols: Column | str) -> Column:
    """Aggregate each group to a struct of the `order_cols` and `value_cols` of its last row.

    Unlike a ranking window, this uses map-side partial aggregation, so no task holds a whole group.
    """
    return max_by(struct(*order_cols, *value_cols), struct(*order_cols))

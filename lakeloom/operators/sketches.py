"""Approximate aggregations using fixed-size sketches, which keep shuffles small at any input size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from lakeloom.functions.dates import DateRange
from lakeloom.operators.frames import union_all
from lakeloom.operators.profiling import Source

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14


def approx_distinct_per_period(
    source: Source, column: str, date_range: DateRange
) -> DataFrame:
    """Compute exact row counts and a column's approximate distinct counts per day, per month and overall.

    The source is scanned once; monthly and overall estimates come from merging the daily sketches.
    """
    # HLL sketches ignore empty strings, so hash the values first to have them counted.
    hashed_value = when(col(column).isNotNull(), xxhash64(column))
    daily_aggs = struct(
        count("*").alias("rows"),
        hll_sketch_agg(hashed_value, _HLL_PRECISION).alias("sketch"),
    )
    period_keys = {
        "day": date_format("period", "yyyyMMdd"),
        "month": date_format("period", "yyyyMM"),
        "all": lit("all"),
    }
    rollup_levels = map_from_arrays(
        lit(list(period_keys)), array(*period_keys.values())
    )
    return (
        source.per_period(date_range, daily_aggs.alias("daily"))
        .select("daily.*", explode(rollup_levels).alias("grain", "period_key"))
        .groupBy("grain", "period_key")
        .agg(
            F.sum("rows").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("estimate"),
        )
    )


def approx_quantiles(
    df: DataFrame,
    group_cols: Sequence[Column | str],
    column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute the named quantiles per group, within 0.1% rank error, plus the exact `count` and `max`."""
    estimates = percentile_approx(column, list(quantiles.values()), accuracy=1000)
    return df.groupBy(*group_cols).agg(
        count(column).alias("count"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
        F.max(column).alias("max"),
    )


def find_heavy_hitters(
    key_dfs: Mapping[str, DataFrame], min_share: float = 0.01
) -> DataFrame:
    """Find values that make up at least `min_share` of the non-null rows of each single-column DataFrame.

    The first pass finds candidates with a sketch of 2 / min_share counters, which has no false
    negatives. The second pass counts only those candidates, so rare values are never shuffled.
    """

    def tag_candidates(table_name: str, df: DataFrame) -> DataFrame:
        values_df = df.toDF("value").dropna()
        freq_items_df = values_df.freqItems(["value"], support=min_share / 2).toDF(
            "items"
        )
        candidates_df = broadcast(
            freq_items_df.select(explode("items").alias("key_value"))
        )
        tagged_df = values_df.join(
            candidates_df, col("value") == col("key_value"), "left"
        )
        return tagged_df.select(lit(table_name).alias("table_name"), "key_value")

    return (
        union_all(tag_candidates(table_name, df) for table_name, df in key_dfs.items())
        .groupBy("table_name", "key_value")
        .agg(count("*").alias("rows"))
        .withColumn("keyed_rows", F.sum("rows").over(Window.partitionBy("table_name")))
        .filter(
            col("key_value").isNotNull()
            & (col("rows") / col("keyed_rows") >= min_share)
        )
    )

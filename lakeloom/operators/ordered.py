"""Running aggregates per key that tolerate data skew."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    greatest,
    row_number,
    spark_partition_id,
    struct,
)

from lakeloom.functions.common import coalesce_zero
from lakeloom.sources.scratch import materialise

_BLOCK = "_block"


def with_running_aggregates(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running sums (0 if none) and maxima (null if none) over the preceding rows of each key.

    `key` must not be null and `order_by` must be unique within a key. A window partitioned by key
    alone would put a hot key in one task. Instead, rows are range-partitioned into equal-sized blocks,
    windows run within each block, and a key that spans blocks carries its aggregates forward.
    """
    sums, maxima = sums or {}, maxima or {}
    agg_funcs = dict.fromkeys(sums, F.sum) | dict.fromkeys(maxima, F.max)
    # Range partition boundaries vary between evaluations, so materialise to keep them stable.
    blocks = materialise(
        df.withColumns({**sums, **maxima})
        .repartitionByRange(key, *order_by)
        .withColumn(_BLOCK, spark_partition_id())
    )

    def aggregate_preceding(window) -> dict[str, Column]:
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_func(name).over(frame) for name, agg_func in agg_funcs.items()
        }

    cross_block_window = Window.partitionBy(key).orderBy(_BLOCK)
    carryover_df = (
        blocks.groupBy(key, _BLOCK)
        .agg(*(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()))
        .withColumns(
            aggregate_preceding(cross_block_window)
            | {"_continues": row_number().over(cross_block_window) > 1}
        )
        .filter("_continues")
        .select(key, _BLOCK, struct(*agg_funcs).alias("_carried"))
    )
    # Only a block's first key can continue from the previous block, so at most one row per block is broadcast.
    joined_df = blocks.withColumns(
        aggregate_preceding(Window.partitionBy(key, _BLOCK).orderBy(*order_by))
    ).join(broadcast(carryover_df), [key, _BLOCK], "left")
    running_sums = {
        name: coalesce_zero(name) + coalesce_zero(f"_carried.{name}") for name in sums
    }
    running_maxima = {name: greatest(name, f"_carried.{name}") for name in maxima}
    return joined_df.withColumns(running_sums | running_maxima).drop(_BLOCK, "_carried")

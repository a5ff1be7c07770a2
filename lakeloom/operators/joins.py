"""Join helpers for skewed and nullable join keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from lakeloom.functions.common import all_of, quote_name
from lakeloom.operators.frames import create_small_dataframe

_KEY_HASH = "_key_hash"
_KEY_TEXT = "_key_text"
_NUM_SALTS = "_shards"
_SALT = "_shard"


def splittable_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join whose skewed partitions adaptive query execution (AQE) can always split.

    Spark skips skew join optimisation if the join shares its shuffle with an upstream or downstream
    aggregation. Adding a hash of the keys to the join key forces a separate shuffle without changing
    the result. The hash comes first because names and paths with common prefixes are slow to sort.
    """
    left, right = (df.withColumn(_KEY_HASH, xxhash64(*keys)) for df in (left, right))
    return left.join(right, [_KEY_HASH, *keys], how).drop(_KEY_HASH)


def null_safe_semi_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows of `left` with a null-safe match in `right` on all columns of `right`."""
    return _null_safe_join(left, right, "left_semi")


def null_safe_anti_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the rows of `left` that `null_safe_semi_join` would exclude."""
    return _null_safe_join(left, right, "left_anti")


def _null_safe_join(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    aliases = {name: f"_other_{i}" for i, name in enumerate(right.columns)}
    condition = all_of(
        col(quote_name(name)).eqNullSafe(col(alias)) for name, alias in aliases.items()
    )
    return left.join(right.toDF(*aliases.values()), condition, how)


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    matched_col: str,
    salt_col: str,
    rows_per_shard: int = 100_000,
    hot_key_fraction: float = 0.0001,
) -> DataFrame:
    """Left join to a possibly skewed right side, adding a boolean `matched_col` to every row.

    Spark cannot split the right side of a left join, as each split would emit null-padded rows for
    the left rows it does not match. Instead, a hot key's right rows are salted and its left rows are
    replicated for every salt. A hot key is known to have matches, so its null-padded rows are dropped.

    `salt_col` is a right-side column that distinguishes rows; it is dropped from the output. A key is hot
    if its row count exceeds both `rows_per_shard` and `hot_key_fraction` of the total, so there are at
    most `1 / hot_key_fraction` hot keys.
    """
    key_json = to_json(struct(*map(quote_name, keys)))
    right = right.dropna(subset=list(keys)).withColumn(matched_col, lit(True))
    salt_counts = _compute_salt_counts(
        right, key_json, rows_per_shard, hot_key_fraction
    )
    if not salt_counts:
        return splittable_join(left, right.drop(salt_col), keys, "left").fillna(
            False, [matched_col]
        )

    hot_keys_df = broadcast(
        create_small_dataframe(
            right.sparkSession,
            salt_counts.items(),
            f"{_KEY_TEXT} string, {_NUM_SALTS} long",
        )
    )
    left, right = (
        df.join(hot_keys_df, key_json == col(_KEY_TEXT), "left") for df in (left, right)
    )
    num_salts = coalesce(_NUM_SALTS, lit(1))
    salted_right = right.withColumn(_SALT, pmod(xxhash64(salt_col), num_salts)).drop(
        salt_col, _KEY_TEXT, _NUM_SALTS
    )
    replicated_left = left.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
    return (
        splittable_join(replicated_left, salted_right, [*keys, _SALT], "left")
        .fillna(False, [matched_col])
        .filter(col(matched_col) | col(_NUM_SALTS).isNull())
        .drop(_SALT, _NUM_SALTS, _KEY_TEXT)
    )


def _compute_salt_counts(
    df: DataFrame, key: Column, rows_per_shard: int, hot_key_fraction: float
) -> dict[str, int]:
    """Return the number of salts for each hot key, estimated with a single-pass top-k sketch.

    The error in each estimated row count is less than half of `hot_key_fraction` of the total.
    """
    max_hot_keys = math.ceil(1 / hot_key_fraction)
    sketch = expr(f"approx_top_k(key, {max_hot_keys}, {8 * max_hot_keys})")
    total_rows, top_keys = df.select(key.alias("key")).agg(F.count("*"), sketch).first()
    threshold = max(rows_per_shard, hot_key_fraction * total_rows)
    return {
        key_json: math.ceil(count / rows_per_shard)
        for key_json, count in top_keys or []
        if count > threshold
    }

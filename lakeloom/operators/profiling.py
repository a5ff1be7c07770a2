"""Profile raw sources for volume, arrival latency and partition key quality, across partition layouts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    date_format,
    datediff,
    get,
    inline,
    lit,
    size,
    sort_array,
    struct,
    to_date,
    when,
)

from lakeloom.functions.common import (
    any_of,
    is_full_match,
    coalesce_string,
    coalesce_zero,
)
from lakeloom.functions.dates import DateRange, Grain, date_pattern_to_regex
from lakeloom.functions.layouts import Layout
from lakeloom.operators.frames import build_calendar, union_all, with_non_null_column


class Source(NamedTuple):
    """A raw source and its partition layout. `rows` must have an `ingested_at` column."""

    name: str
    rows: DataFrame
    layout: Layout

    def within(self, date_range: DateRange) -> DataFrame:
        """Return the rows whose partition keys exactly match a period overlapping the date range."""
        return self.rows.filter(
            self.layout.covers(self.layout.grain.periods(*date_range))
        )

    def per_period(
        self, date_range: DateRange, agg_expr: Column, *group_cols: Column
    ) -> DataFrame:
        """Aggregate each non-empty `period`. Partition keys are parsed once per group, not per row."""
        aggregated_df = (
            self.within(date_range)
            .groupBy(*self.layout.keys, *group_cols)
            .agg(agg_expr)
        )
        with_period_df = with_non_null_column(
            aggregated_df, "period", self.layout.period()
        )
        return with_period_df.withColumn("table_name", lit(self.name)).drop(
            *self.layout.keys
        )


def count_partition_rows(sources: Sequence[Source], date_range: DateRange) -> DataFrame:
    """Count the rows in every partition expected for the date range, including empty partitions."""

    def count_source_rows(source: Source) -> DataFrame:
        counts_df = source.per_period(date_range, count("*").alias("row_count"))
        calendar_df = build_calendar(
            source.rows.sparkSession, source.layout.grain, *date_range
        )
        return calendar_df.join(counts_df, "period", "left").select(
            lit(source.name).alias("table_name"),
            "period",
            source.layout.spec(col("period")).alias("partition_spec"),
            coalesce_zero("row_count").alias("row_count"),
        )

    return union_all(map(count_source_rows, sources))


def detect_volume_anomalies(
    sources: Sequence[Source], date_range: DateRange, lookback_days: int = 7
) -> DataFrame:
    """Compare each daily partition's row count with the median of the preceding `lookback_days` days."""
    # The window input is small: one row per table and day.
    lookback_window = (
        Window.partitionBy("table_name")
        .orderBy("period")
        .rowsBetween(-lookback_days, -1)
    )
    prior_counts = sort_array(collect_list("row_count").over(lookback_window))
    row_count = col("row_count")
    baseline = col("baseline")
    volume_status = (
        when(row_count == 0, "EMPTY")
        .when(2 * row_count < baseline, "LOW")
        .when(row_count > 2 * baseline, "HIGH")
        .otherwise("OK")
    )
    return (
        count_partition_rows(sources, date_range)
        .withColumn(
            "baseline",
            when(
                size(prior_counts) == lookback_days,
                get(prior_counts, lookback_days // 2),
            ),
        )
        .select(
            "table_name",
            col("period").alias("partition_day"),
            "row_count",
            "baseline",
            volume_status.alias("verdict"),
        )
    )


def compute_arrival_delays(
    sources: Sequence[Source], date_range: DateRange
) -> DataFrame:
    """Count the rows of daily sources by days from partition date to ingestion, with a cumulative share."""
    ingest_date = to_date("ingested_at").alias("landed")
    daily_counts_df = union_all(
        s.per_period(date_range, count("*").alias("rows"), ingest_date) for s in sources
    )
    window = Window.partitionBy("table_name")
    share = F.sum("row_count").over(window.orderBy("delay_days")) / F.sum(
        "row_count"
    ).over(window)
    return (
        daily_counts_df.groupBy(
            "table_name", datediff("landed", "period").alias("delay_days")
        )
        .agg(F.sum("rows").alias("row_count"), count("*").alias("partition_count"))
        .withColumn("cumulative_share", share)
    )


def get_first_arrivals(sources: Sequence[Source], date_range: DateRange) -> DataFrame:
    """Return each partition's earliest ingestion time as (table_name, key_text, opened_at).

    Supports streaming DataFrames.
    """
    arrivals_df = union_all(
        source.within(date_range).select(
            lit(source.name).alias("table_name"),
            source.layout.key_text().alias("key_text"),
            "ingested_at",
        )
        for source in sources
    )
    return arrivals_df.groupBy("table_name", "key_text").agg(
        F.min("ingested_at").alias("opened_at")
    )


def get_first_arrivals_per_day(
    arrivals_df: DataFrame, sources: Sequence[Source], date_range: DateRange
) -> DataFrame:
    """Return the first arrival time of the required partition, if any, per day (`period`) and source."""
    partitions = (
        struct(
            lit(source.name).alias("table_name"),
            date_format("period", source.layout.key_pattern).alias("key_text"),
        )
        for source in sources
    )
    required_df = build_calendar(
        arrivals_df.sparkSession, Grain.DAY, *date_range
    ).select("*", inline(array(*partitions)))
    return required_df.join(arrivals_df, ["table_name", "key_text"], "left")


def invalid_key_reason(layout: Layout) -> Column:
    """Classify a row's partition key as missing, malformed or impossible; null if it is valid.

    Rows with an invalid key are never picked up by a load.
    """
    reason = (
        when(any_of(coalesce_string(key) == "" for key in layout.keys), "missing")
        .when(
            ~is_full_match(
                layout.key_text(), date_pattern_to_regex(layout.key_pattern)
            ),
            "malformed",
        )
        .otherwise("impossible")
    )
    return when(~layout.has_period(), reason)


def unloadable_rows(sources: Sequence[Source]) -> DataFrame:
    """Return the rows with an `invalid_key_reason`, each nested in a struct column named after its source."""
    return union_all(
        source.rows.filter(~source.layout.has_period()).select(
            lit(source.name).alias("table_name"),
            source.layout.key_text().alias("key_text"),
            invalid_key_reason(source.layout).alias("reason"),
            struct("*").alias(source.name),
        )
        for source in sources
    )

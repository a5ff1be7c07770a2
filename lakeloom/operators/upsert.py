"""Idempotent inserts and upserts into plain partitioned Parquet tables.

Each step appends only the new rows in its input, so rerunning it, even after a partial failure,
produces the same table. Concurrent writers to a table are not supported.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    date_from_unix_date,
    lit,
    pmod,
    unix_date,
    xxhash64,
)

from lakeloom.functions.common import coalesce_zero
from lakeloom.functions.layouts import in_partitions
from lakeloom.operators.joins import null_safe_anti_join
from lakeloom.operators.partitions import (
    Partition,
    append_rows,
    overwrite_partitions,
    collect_partitions,
    register_partitions,
)
from lakeloom.operators.tables import create_table
from lakeloom.sources import files
from lakeloom.sources.catalog import (
    TableInfo,
    describe_table,
    refresh_and_read_table,
    read_table,
)
from lakeloom.sources.workspace import Workspace

BUCKET = "bucket"
_TIME = "_time"
_VERSION = "_version"

# Buckets limit what a compaction rewrites, not its parallelism: a large bucket has many writers.
DEFAULT_BUCKETS = 16


def hash_bucket(keys: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> Column:
    """Return a hash partition value for rows without a date. A table's bucket count must not change."""
    return pmod(xxhash64(*keys), lit(buckets)).cast("string")


def insert_if_absent(
    df: DataFrame,
    table: TableInfo,
    identity: Sequence[str],
    affected_partitions: Sequence[Partition],
    pruning_filter: Column | str = "true",
) -> None:
    """Deduplicate and append the rows whose `identity` key is not yet in `affected_partitions`.

    Rows with the same key must be identical. `pruning_filter` must hold for every input row; it
    avoids scanning existing rows that cannot match.
    """
    spark = df.sparkSession
    # An interrupted append may have written rows to a partition directory without registering it.
    register_partitions(spark, table, affected_partitions)
    existing_keys_df = (
        _read_partitions(spark, table, affected_partitions)
        .filter(pruning_filter)
        .select(*identity)
    )
    append_rows(null_safe_anti_join(df, existing_keys_df).distinct(), table)


def _read_partitions(
    spark: SparkSession, table: TableInfo, partitions: Sequence[Partition]
) -> DataFrame:
    return read_table(spark, table.name).filter(
        in_partitions(table.partition_keys, partitions)
    )


@dataclass(frozen=True)
class IncrementalAggregate:
    """An incrementally maintained aggregate of `measures` by `keys` that tolerates late and duplicate facts.

    A measure pairs `F.sum`, `F.min` or `F.max` with the expression to aggregate. `merge` only appends
    facts with a new `identity` to a ledger table, so it never writes more than its batch. `read`
    merges the summary table with the uncompacted facts, and `compact` persists that result and can
    run at any time. Every step is safe to retry after a failure, and a lost summary bucket is
    rebuilt from the ledger.

    Both tables are partitioned by `bucket`, a string that must be derived from the keys. `time` is the
    event time column: deduplication skips ledger files that are older than the entire batch.
    """

    target: Workspace
    identity: Sequence[str]
    keys: Sequence[str]
    measures: Mapping[str, tuple[Callable[[str], Column], Column]]
    bucket: Column
    time: str

    def create(self, facts_df: DataFrame) -> tuple[TableInfo, TableInfo]:
        """Return the ledger and summary tables, creating them from the schema of `facts_df` if missing."""
        entries_df = self._entries(facts_df).withColumn(_VERSION, lit(0))
        dfs_by_workspace = {
            self.target.companion("ledger"): entries_df,
            self.target: self._combine(entries_df),
        }
        ledger, summary = (
            create_table(
                facts_df.sparkSession,
                workspace.table,
                df.schema,
                [BUCKET],
                workspace.data,
            )
            for workspace, df in dfs_by_workspace.items()
        )
        return ledger, summary

    def merge(self, facts_df: DataFrame) -> None:
        """Append the batch's new facts to the ledger without modifying existing files."""
        entries_df, (ledger, _) = self._entries(facts_df), self.create(facts_df)
        # Collect dates as epoch days, because Python dates only cover the years 1 to 9999.
        min_days = dict(
            entries_df.groupBy(BUCKET)
            .agg(unix_date(F.min(_TIME).cast("date")))
            .collect()
        )
        if min_days:
            min_time = date_from_unix_date(lit(min(min_days.values()))).cast(
                "timestamp_ntz"
            )
            versioned_df = entries_df.withColumn(
                _VERSION, lit(self._compactions(facts_df.sparkSession) + 1)
            )
            insert_if_absent(
                versioned_df,
                ledger,
                self.identity,
                list(zip(min_days)),
                col(_TIME) >= min_time,
            )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the aggregate of all facts merged so far, including the `BUCKET` column."""
        return self._combine(
            refresh_and_read_table(spark, self.target.table).union(self._pending(spark))
        ).drop(_VERSION)

    def compact(self, spark: SparkSession, worthwhile: float = 0.1) -> None:
        """Rewrite the buckets whose ratio of pending facts to summary rows exceeds `worthwhile`.

        The threshold bounds write amplification regardless of how often compaction runs.
        """
        # Bump the version first so that facts merged from now on are not treated as compacted.
        files.write_text(
            spark, files.join(self._marks, str(self._compactions(spark) + 1)), ""
        )
        summary_df = refresh_and_read_table(spark, self.target.table)
        pending_df = self._pending(spark)
        weighted_df = summary_df.select(BUCKET, lit(-worthwhile).alias("gain")).union(
            pending_df.select(BUCKET, lit(1.0))
        )
        eligible_df = (
            weighted_df.groupBy(BUCKET)
            .agg((F.sum("gain") > 0).alias("is_due"))
            .filter("is_due")
        )
        if buckets := collect_partitions(eligible_df, [BUCKET]):
            merged_df = self._combine(
                summary_df.union(pending_df).filter(in_partitions([BUCKET], buckets))
            )
            overwrite_partitions(merged_df, describe_table(spark, self.target.table))

    @property
    def _marks(self) -> str:
        return self.target.path("configuration", "compactions")

    def _compactions(self, spark: SparkSession) -> int:
        return max(map(int, files.list_folder(spark, self._marks)), default=0)

    def _pending(self, spark: SparkSession) -> DataFrame:
        """Return the ledger facts not yet compacted into their bucket, with the summary's columns."""
        summary_df = read_table(spark, self.target.table)
        versions_df = summary_df.groupBy(BUCKET).agg(F.max(_VERSION).alias("included"))
        ledger_df = refresh_and_read_table(spark, self.target.companion("ledger").table)
        # Safe to broadcast: there is one row per bucket, so the partition count bounds the size.
        pending_df = ledger_df.join(broadcast(versions_df), BUCKET, "left").filter(
            col(_VERSION) > coalesce_zero("included")
        )
        return pending_df.select(*summary_df.columns)

    def _entries(self, facts_df: DataFrame) -> DataFrame:
        measure_cols = (value.alias(name) for name, (_, value) in self.measures.items())
        key_cols = dict.fromkeys([*self.identity, *self.keys])
        return facts_df.select(
            *key_cols,
            *measure_cols,
            col(self.time).alias(_TIME),
            self.bucket.alias(BUCKET),
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        agg_exprs = (
            agg_func(name).alias(name) for name, (agg_func, _) in self.measures.items()
        )
        return df.groupBy(*self.keys, BUCKET).agg(
            *agg_exprs, F.max(_VERSION).alias(_VERSION)
        )

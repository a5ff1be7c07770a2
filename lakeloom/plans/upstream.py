"""Partition metadata and readiness checks for a single job's upstream tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit, lower, regexp_replace

from lakeloom.errors import SourcesNotReady
from lakeloom.operators import readiness
from lakeloom.operators.frames import create_small_dataframe, union_all
from lakeloom.plans.journal import UpstreamSource
from lakeloom.sources.catalog import (
    TableInfo,
    describe_table,
    get_latest_partition,
    list_partitions,
    refresh_table,
    table_exists,
)


@dataclass(frozen=True)
class Upstream:
    """The expected lag of each upstream table, plus catalog metadata for those that exist."""

    lags: Mapping[str, int]
    found: Mapping[str, TableInfo]

    @staticmethod
    def look_up(
        spark: SparkSession, tables: set[str], lags: Mapping[str, int]
    ) -> "Upstream":
        """Look up the tables in the catalog. Tables without a configured lag default to 0."""
        names = sorted(tables)
        existing = [name for name in names if table_exists(spark, name)]
        # Refresh cached file listings so a long-lived session sees files added by other writers.
        for name in existing:
            refresh_table(spark, name)
        return Upstream(
            {name: lags.get(name, 0) for name in names},
            {name: describe_table(spark, name) for name in existing},
        )

    @property
    def missing(self) -> list[str]:
        """Names of the upstream tables that are not in the catalog."""
        return [name for name in self.lags if name not in self.found]

    @property
    def _partitioned(self) -> list[TableInfo]:
        return [table for table in self.found.values() if table.partition_keys]

    def snapshot(
        self, spark: SparkSession, expected_date: date
    ) -> list[UpstreamSource]:
        """Return each source with its partition keys and latest partition.

        Older partitions are searched only for sources with no data on or after `expected_date`.
        """
        latest_specs: dict[str, str] = {}
        for since in (expected_date, None):
            unresolved = [
                table for table in self._partitioned if table.name not in latest_specs
            ]
            if unresolved:
                latest_specs.update(
                    union_all(
                        get_latest_partition(spark, t, since) for t in unresolved
                    ).collect()
                )
        return [
            UpstreamSource(
                source_table=name,
                partition_keys=(
                    list(self.found[name].partition_keys) if name in self.found else []
                ),
                partition_types=(
                    self.found[name].key_types if name in self.found else []
                ),
                partition_spec=latest_specs.get(name),
                defasagem=lag,
            )
            for name, lag in self.lags.items()
        ]

    def require_ready(
        self,
        spark: SparkSession,
        target_table: str,
        periods: Sequence[date],
        audit_folder: str,
    ) -> None:
        """Check each period's upstream partitions, write the audit log, then raise if any are missing."""
        job_df = create_small_dataframe(
            spark, [(0, target_table)], "job_id bigint, target_table string"
        )
        periods_df = job_df.withColumn("period_start", explode(lit(list(periods))))
        sources_df = create_small_dataframe(
            spark,
            [
                (target_table, name, lag)
                for name, lag in self.lags.items()
                if name != target_table
            ],
            "target_table string, source_table string, lag_applied int",
        )
        keys_df = create_small_dataframe(
            spark,
            [
                (table.name, [key.lower() for key in table.partition_keys])
                for table in self.found.values()
            ],
            "full_name string, key_names array<string>",
        )
        empty_df = create_small_dataframe(
            spark, [], "full_name string, partition_spec string"
        )
        partitions_df = union_all(
            [
                empty_df,
                *(_list_normalised_partitions(spark, t) for t in self._partitioned),
            ]
        )
        checks_df = readiness.check_sources(
            periods_df, sources_df, keys_df, partitions_df
        )
        summary = readiness.write_audit_log(job_df, checks_df, audit_folder).first()
        if summary.status == readiness.BLOCKED:
            raise SourcesNotReady(
                f"{summary.failed_checks} of {summary.checks} upstream partitions are missing; "
                f"see {audit_folder}"
            )


def _list_normalised_partitions(spark: SparkSession, table: TableInfo) -> DataFrame:
    """List the table's partitions with lowercased specs and zero-padded integer month and day values."""
    spec = lower("partition_spec")
    for key, key_type in zip(map(str.lower, table.partition_keys), table.key_types):
        if key in ("month", "day") and "int" in key_type:
            spec = regexp_replace(spec, rf"(?<=/{key}=)(?=\d\b)", "0")
    return list_partitions(spark, table).withColumn("partition_spec", spec)

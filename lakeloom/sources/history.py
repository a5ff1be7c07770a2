"""Archive run records, and read the records and logs of all runs as DataFrames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, regexp_extract
from pyspark.sql.types import StructType

from lakeloom.sources import files
from lakeloom.sources.inputs import SCHEMAS

RECORD_SCHEMA = """
    run_id bigint, execution_id string, target_table string, outcome string,
    start_at timestamp_ntz, end_at timestamp_ntz,
    parameters map<string, string>,
    artifacts struct<workspace: string, report: string, log: string, ddl: string>,
    metrics struct<
        success_count: bigint, failed_count: bigint, partitions_processed: bigint,
        total_duration_sec: double>,
    lineage struct<sql: string, upstream_sources: array<struct<
        source_table: string, partition_keys: array<string>, partition_types: array<string>,
        partition_spec: string, defasagem: int>>>,
    results array<struct<
        seq: int, partition_value: string, status: string, elapsed_sec: double,
        scanned_bytes: bigint, query_id: string, error_message: string>>"""

# Spark's default JSON timestamp format truncates to milliseconds.
JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def append_records(records_df: DataFrame, folder: str) -> None:
    """Append nested run records to a JSON archive without modifying existing files."""
    records_df.write.mode("append").options(**JSON_OPTIONS).json(folder)


def read_records(spark: SparkSession, pattern: str) -> DataFrame:
    """Read nested run records from an archive folder or glob pattern."""
    if not files.glob_exists(spark, pattern):
        return _empty_dataframe(spark, RECORD_SCHEMA)
    return spark.read.schema(RECORD_SCHEMA).options(**JSON_OPTIONS).json(pattern)


def read_workspace_records(
    spark: SparkSession, root: str, db: str = "*", table: str = "*"
) -> DataFrame:
    """Read the run records from the workspaces under `root`."""
    return read_records(spark, files.join(root, db, table, "metadata"))


def read_run_history(
    spark: SparkSession, root: str, workspace_glob: str = "*/*"
) -> dict[str, DataFrame]:
    """Read all runs under `root` as the `run_records`, `partition_results` and `log_files` inputs.

    This lets every run history report work on the library's own loads. `workspace_glob` matches the
    workspace folders; override it only for tables whose prefix has a different depth.
    """
    records_df = read_records(spark, files.join(root, workspace_glob, "metadata"))
    runs_df = records_df.select(
        "*",
        col("parameters")["partition_name"].alias("partition_name"),
        col("parameters")["job_owner"].alias("job_owner"),
        "lineage.upstream_sources",
    )
    tables = {
        "run_records": runs_df,
        "partition_results": records_df.select("run_id", inline("results")),
        "log_files": _read_log_files(
            spark, files.join(root, workspace_glob, "logs")
        ).join(
            records_df.select(
                "run_id", "target_table", col("end_at").alias("written_at")
            ),
            "run_id",
        ),
    }
    return {
        name: df.to(StructType.fromDDL(SCHEMAS[name])) for name, df in tables.items()
    }


def _read_log_files(spark: SparkSession, pattern: str) -> DataFrame:
    if not files.glob_exists(spark, pattern):
        return _empty_dataframe(spark, "run_id bigint, log_json string")
    run_id = regexp_extract("_metadata.file_name", r"_(\d+)\.json$", 1).try_cast(
        "bigint"
    )
    raw_logs_df = spark.read.text(pattern, wholetext=True)
    return raw_logs_df.select(run_id.alias("run_id"), col("value").alias("log_json"))


def _empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    return spark.range(0).to(StructType.fromDDL(schema))

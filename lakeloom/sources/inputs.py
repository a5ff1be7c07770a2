"""Schemas and readers for the inputs: five raw sources and seven job, catalog and run metadata tables.

Each is a Parquet file or a folder, optionally partitioned, named `<table>.parquet` in one input folder.
Explicit schemas avoid a schema inference job and let a stream start on an empty folder.
"""

from pyspark.sql import DataFrame, SparkSession

from lakeloom.functions.layouts import Layout
from lakeloom.session import settings
from lakeloom.sources import files

_COLUMN_LIST = "array<struct<col_name: string, col_type: string>>"

SCHEMAS = {
    "pedidos": """
        pedido_id string, cliente_id string, valor_total double, qtd_itens int,
        anomesdia string, ingested_at timestamp_ntz""",
    "faturamento": """
        cliente_id string, status_pagamento string, score_fraude double,
        anomes string, ingested_at timestamp_ntz""",
    "logistica": """
        entrega_id string, pedido_id string, transportadora string, status_entrega string,
        data string, ingested_at timestamp_ntz""",
    "clickstream": """
        evento_id string, cliente_id string, pagina_acessada string, tempo_sessao int,
        year string, month string, day string, ingested_at timestamp_ntz""",
    "vendas_raw": """
        id_transacao bigint, id_cliente bigint, id_produto bigint, valor_venda decimal(12,2),
        categoria_produto string, metodo_pagamento string, status string,
        anomesdia string, ingested_at timestamp_ntz""",
    "job_configs": """
        job_id bigint, db string, table_name string, path_sql_origem string, inline_sql string,
        region_name string, partition_name string, defasagem int, reprocessamento boolean,
        range_reprocessamento int, dia_corte int, dt_ini string, dt_fim string,
        log_level string, job_name string, job_owner string""",
    "catalog_tables": f"""
        full_name string, data_columns {_COLUMN_LIST}, partition_keys {_COLUMN_LIST},
        folder string, created_at timestamp_ntz""",
    "catalog_partitions": """
        registration_id bigint, full_name string, partition_spec string, folder string,
        registered_at timestamp_ntz""",
    "store_objects": """
        object_key string, size_bytes bigint, modified_at timestamp_ntz, sql_bytes binary""",
    "run_records": """
        run_id bigint, execution_id string, target_table string, partition_name string,
        job_owner string, start_at timestamp_ntz, end_at timestamp_ntz, upstream_sources
        array<struct<source_table: string, partition_spec: string, defasagem: int>>""",
    "partition_results": """
        run_id bigint, seq int, partition_value string, status string, elapsed_sec double,
        scanned_bytes bigint, query_id string, error_message string""",
    "log_files": """
        run_id bigint, target_table string, written_at timestamp_ntz, log_json string""",
}

# The date partition columns of each raw source.
SOURCE_LAYOUTS = {
    "pedidos": Layout.of("anomesdia"),
    "faturamento": Layout.of("anomes"),
    "logistica": Layout.of("data"),
    "clickstream": Layout.of("year", "month", "day"),
    "vendas_raw": Layout.of("anomesdia"),
}


def input_path(input_dir: str, table: str) -> str:
    """Return the path of an input table."""
    return files.join(input_dir, f"{table}.parquet")


def read_input(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(input_path(input_dir, table))


def read_column_types(
    spark: SparkSession, input_dir: str, table: str
) -> dict[str, str]:
    """Infer column names and types from an input's files. Partition columns are read as strings."""
    with settings(
        spark, {"spark.sql.sources.partitionColumnTypeInference.enabled": "false"}
    ):
        return dict(spark.read.parquet(input_path(input_dir, table)).dtypes)


def read_inputs(spark: SparkSession, input_dir: str, *tables: str) -> list[DataFrame]:
    """Read several input tables, in the given order."""
    return [read_input(spark, input_dir, table) for table in tables]


def stream_input(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read an input table as a streaming file source."""
    # By default Spark skips new files whose modification time is over a week older than the latest file's.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    # The streaming schema must match the column order of a batch read, with partition columns last.
    reader = spark.readStream.schema(
        read_input(spark, input_dir, table).schema
    ).options(**options)
    # The file source also requires a folder or glob, so a single-file table is passed as a glob.
    is_file = files.is_file(spark, input_path(input_dir, table))
    return reader.parquet(input_path(input_dir, f"{{{table}}}" if is_file else table))

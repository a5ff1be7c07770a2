"""Helpers for building test inputs and comparing results."""

import math
import uuid
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeloom.sources.inputs import SCHEMAS


def write_inputs(folder, **tables) -> str:
    """Append a Parquet file of rows (tuples or dicts) to each given input table; create missing tables empty."""
    for name, ddl in SCHEMAS.items():
        table_dir = Path(folder) / f"{name}.parquet"
        if name in tables or not table_dir.exists():
            schema = to_arrow_schema(StructType.fromDDL(ddl))
            records = [
                row if isinstance(row, dict) else dict(zip(schema.names, row))
                for row in tables.get(name, [])
            ]
            table_dir.mkdir(parents=True, exist_ok=True)
            file_path = table_dir / f"{uuid.uuid4().hex}.parquet"
            pq.write_table(pa.Table.from_pylist(records, schema), file_path)
    return str(folder)


def run_sql(input_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Execute DuckDB SQL with the input tables registered as views."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(input_dir) / f"{name}.parquet"
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{source}')")
    return connection.execute(sql)


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.12g}")
    return value


def to_multiset(rows) -> Counter:
    """Return the rows of a DataFrame or list as a multiset of tuples."""
    return Counter(
        map(_normalize_value, rows.collect() if hasattr(rows, "collect") else rows)
    )


def assert_matches_sql(actual_df, input_dir: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL result, ignoring row order."""
    expected = run_sql(input_dir, sql)
    assert actual_df.columns == [column[0] for column in expected.description]
    actual_rows = to_multiset(actual_df)
    expected_rows = to_multiset(expected.fetchall())
    assert (
        not actual_rows - expected_rows
    ), f"instead of {list(expected_rows - actual_rows)[:5]}"
    assert not expected_rows - actual_rows


def get_physical_plan(df) -> str:
    """Return the physical plan as text. After an action, this is the final adaptive (AQE) plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def list_data_files(folder) -> set[str]:
    """Return the relative paths of all Parquet files under a directory."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("*.parquet")}


def list_partitions(spark, table: str) -> set[str]:
    """Return the table's partition specs from the catalog."""
    return {spec for [spec] in spark.sql(f"SHOW PARTITIONS {table}").collect()}

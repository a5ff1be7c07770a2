"""Provision empty tables from declared schemas before their initial load."""

import logging
from collections.abc import Iterable, Mapping
from contextlib import suppress
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from lakeloom.errors import SPARK_ERRORS, LakeloomError
from lakeloom.operators.tables import create_table, restore_table
from lakeloom.plans.journal import Run, recorded_run
from lakeloom.sources.catalog import get_table_ddl
from lakeloom.sources.workspace import Workspace


@dataclass(frozen=True)
class Declaration:
    """A table definition: data columns and partition keys as ordered mappings of name to SQL type."""

    target: Workspace
    columns: Mapping[str, str]
    partition_keys: Mapping[str, str]

    def schema(self) -> StructType:
        """Return the schema, with partition keys last. An unsized `varchar` maps to `string`."""
        return StructType(
            [
                StructField(
                    name,
                    DataType.fromDDL(
                        "string" if sql_type.lower() == "varchar" else sql_type
                    ),
                )
                for name, sql_type in (
                    *self.columns.items(),
                    *self.partition_keys.items(),
                )
            ]
        )


def provision_tables(
    spark: SparkSession, declarations: Iterable[Declaration]
) -> list[Run]:
    """Create each declared table, along with its workspace and a run record containing its DDL.

    Existing tables are left unchanged. An invalid declaration is recorded as a failed run, and the
    remaining declarations are still processed.
    """
    runs = []
    for declaration in declarations:
        target = declaration.target
        partition_keys = list(declaration.partition_keys)
        parameters = {
            "job_name": "provisioning",
            "partition_name": ",".join(partition_keys),
        }
        with suppress(LakeloomError, *SPARK_ERRORS), recorded_run(
            spark, target, parameters
        ) as run:
            runs.append(run)
            if restore_table(spark, target.table, target.data):
                run.note(logging.INFO, "provisioning", "The table exists and is kept")
            else:
                create_table(
                    spark,
                    target.table,
                    declaration.schema(),
                    partition_keys,
                    target.data,
                )
            run.ddl = get_table_ddl(spark, target.table)
    return runs

"""Storage layout for a table's data, metadata and run artifacts."""

import re
import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from lakeloom.errors import InvalidJob
from lakeloom.functions.common import quote_table, quote_text
from lakeloom.functions.dates import timestamp_ntz_sql
from lakeloom.sources import files, scratch
from lakeloom.sources.catalog import KEYS_PROPERTY, create_database
from lakeloom.sources.inputs import SCHEMAS, SOURCE_LAYOUTS, input_path

# The subfolders of a table's workspace.
FOLDERS = (
    "scripts",
    "data",
    "sql",
    "temp",
    "logs",
    "reports",
    "metadata",
    "audits",
    "configuration",
)


@dataclass(frozen=True)
class Workspace:
    """A table's catalog name and folder: `<root>/<prefix>/`, or `<root>/<db>/<name>/` by default."""

    root: str
    db: str
    name: str
    prefix: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "db", self.db.strip().lower())
        object.__setattr__(self, "name", self.name.strip().lower())
        # These names can come from job configs and become folders, so reject path traversal such as '..'.
        if not re.fullmatch(r"\w+\.\w+", self.table, re.ASCII):
            raise InvalidJob(f"{self.table!r} is not a usable database and table name")
        if self.prefix is not None and {"", ".", ".."} & set(
            self.prefix.strip("/").split("/")
        ):
            raise InvalidJob(f"{self.prefix!r} is not a folder below the root")

    @property
    def table(self) -> str:
        """The table's qualified name."""
        return f"{self.db}.{self.name}"

    @property
    def data(self) -> str:
        """The table's data location."""
        return self.path("data")

    def path(self, *parts: str) -> str:
        """Build a path inside the workspace."""
        return files.join(
            self.root, (self.prefix or f"{self.db}/{self.name}").strip("/"), *parts
        )

    def companion(self, suffix: str) -> "Workspace":
        """Return the workspace of an auxiliary table, such as this table's quarantine."""
        prefix = self.prefix and f"{self.prefix.rstrip('/')}_{suffix}"
        return Workspace(self.root, self.db, f"{self.name}_{suffix}", prefix)

    def set_up(self, spark: SparkSession) -> None:
        """Create the database and workspace folders if they do not exist."""
        Database(self.root, self.db).create(spark)
        for folder in FOLDERS:
            files.make_folder(spark, self.path(folder))


@dataclass(frozen=True)
class Database:
    """A catalog database whose table workspaces share one root folder."""

    root: str
    name: str

    def create(self, spark: SparkSession) -> "Database":
        """Create the database if it does not exist."""
        create_database(
            spark,
            self.name,
            files.qualify_path(spark, files.join(self.root, self.name)),
        )
        return self

    def workspace(self, table: str) -> Workspace:
        """Return the workspace of a table in this database."""
        return Workspace(self.root, self.name, table)

    def expose(
        self,
        spark: SparkSession,
        input_dir: str,
        *sources: str,
        before: date | None = None,
    ) -> None:
        """Register raw sources as read-only views so that SQL templates can query them by name.

        If `before` is set, the views include only rows ingested before that time, which allows
        point-in-time replay of a past run.
        """
        predicate = f"ingested_at < {timestamp_ntz_sql(before)}" if before else "true"
        for source in sources:
            location = files.qualify_path(spark, input_path(input_dir, source))
            suffix = uuid.uuid5(uuid.NAMESPACE_URL, location).hex
            external_table = quote_table(f"{self.name}.{source}_{suffix}")
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {external_table} ({SCHEMAS[source]}) "
                f"USING parquet LOCATION {quote_text(location)}"
            )
            spark.sql(f"REFRESH TABLE {external_table}")
            spark.sql(
                f"CREATE OR REPLACE VIEW {quote_table(f'{self.name}.{source}')} "
                f"TBLPROPERTIES ('{KEYS_PROPERTY}' = '{','.join(SOURCE_LAYOUTS[source].keys)}') "
                f"AS SELECT * FROM {external_table} WHERE {predicate}"
            )


def new_scratch_database(spark: SparkSession) -> Database:
    """Return a `Database` with a unique name and root folder on the cluster's shared storage."""
    name = f"scratch_{uuid.uuid4().hex}"
    return Database(
        files.join(scratch.get_checkpoint_dir(spark), f"lakeloom-{name}"), name
    )


def open_database(spark: SparkSession, database: Database | None = None) -> Database:
    """Create the database if needed and return it, defaulting to `new_scratch_database`."""
    return (database or new_scratch_database(spark)).create(spark)

"""Materialise intermediate results on shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from lakeloom.errors import UnsafeLocation
from lakeloom.session import settings
from lakeloom.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Shuffle files are no longer needed once the result has been materialised.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SCOPE: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise UnsafeLocation(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path, deleted when the enclosing `scratch_scope` (or else the application) exits."""
    parent = _SCOPE.get() or files.make_temporary_folder(
        spark, get_checkpoint_dir(spark)
    )
    return files.join(parent, uuid.uuid4().hex)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate results written inside the block when it exits."""
    with files.temporary_folder(spark, get_checkpoint_dir(spark)) as folder:
        token = _SCOPE.set(folder)
        try:
            yield
        finally:
            _SCOPE.reset(token)


def keeps_only_result[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate an operator that takes a DataFrame to materialise its result and delete intermediate data."""

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        spark = next(
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        ).sparkSession
        result_path = new_scratch_path(spark)
        with scratch_scope(spark):
            return materialise(operator(*args, **kwargs), result_path)

    return wrapper


def materialise(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write the DataFrame to a new folder as Parquet and read it back.

    This truncates the lineage and gives downstream joins accurate size statistics instead of an
    estimate whose error compounds with every iteration of a loop.
    """
    folder = folder or new_scratch_path(df.sparkSession)
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialise_and_count(
    df: DataFrame, counted: Column | None = None, folder: str | None = None
) -> tuple[DataFrame, int]:
    """Materialise the DataFrame and, in the same pass, count all rows or only those matching `counted`."""
    observation = Observation()
    count_expr = F.count("*") if counted is None else count_if(counted)
    materialised_df = materialise(
        df.observe(observation, count_expr.alias("rows")), folder
    )
    return materialised_df, observation.get["rows"]


class AppendOnlyScratchTable:
    """A scratch table that a loop appends to and reads in one scan, regardless of the iteration count."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark)
        self._steps: list[DataFrame] = []

    def add(
        self, df: DataFrame, counted: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Append rows with the same schema and return the result of `materialise_and_count` for them."""
        folder = files.join(self._folder, f"step-{len(self._steps)}")
        materialised_df, count = materialise_and_count(df, counted, folder)
        self._steps.append(materialised_df)
        return materialised_df, count

    def rows(self) -> DataFrame:
        """Return all rows appended so far."""
        reader = self._spark.read.schema(self._steps[0].schema)
        return reader.parquet(self._folder, recursiveFileLookup=True)

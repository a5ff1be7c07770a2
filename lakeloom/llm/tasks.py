"""Helpers for running Arrow batch functions in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeloom.llm.batches import SLICE_BYTES
from lakeloom.session import filter_unset_settings
from lakeloom.sources import files
from lakeloom.sources.scratch import get_checkpoint_dir

# Takes the record batches of a partition or group and yields the columns of each output batch.
type BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]]

# Keep batches small: each one is held in the JVM, in transit and in Python at the same time.
_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES * 7 // 8)
}

_CONTEXTS_WITH_PACKAGE: WeakSet = WeakSet()


def map_batches(df: DataFrame, compute: BatchFunction, schema: str) -> DataFrame:
    """Apply `compute` to the record batches of each partition."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(_typed(compute, schema), schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], compute: BatchFunction, schema: str
) -> DataFrame:
    """Group by `keys` and apply `compute` to each group as an iterator of record batches."""
    _prepare_session(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(_typed(compute, schema), schema)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_work(df: DataFrame) -> DataFrame:
    """Repartition small but expensive-to-process rows, which Spark would otherwise run in a single task."""
    return df.repartition(get_shuffle_partitions(df.sparkSession))


def _typed(compute: BatchFunction, schema: str):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in compute(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)
        # Python workers are reused and would otherwise retain the memory freed by Arrow and numpy.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return wrapper


def _prepare_session(spark: SparkSession) -> None:
    for key, value in filter_unset_settings(spark, _ARROW_BATCH_CONF).items():
        spark.conf.set(key, value)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per SparkContext, so they don't need it installed."""
    if spark.sparkContext in _CONTEXTS_WITH_PACKAGE:
        return
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    # A package imported from an archive was passed to spark-submit and is already on the executors.
    if package_dir.is_dir():
        with zipfile.ZipFile(buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        temp_dir = files.make_temporary_folder(spark, get_checkpoint_dir(spark))
        zip_path = files.qualify_path(
            spark, files.join(temp_dir, f"{Path(temp_dir).name}.zip")
        )
        files.write_bytes(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path.replace(" ", "%20"))
    _CONTEXTS_WITH_PACKAGE.add(spark.sparkContext)

"""Inspect a query's physical plan to find the files it scans after partition pruning, without running it."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame

from lakeloom.session import settings
from lakeloom.sources import files

# Disable AQE and dynamic partition pruning, as both defer partition selection until runtime.
_STATIC_PLANNING = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.optimizer.dynamicPartitionPruning.enabled": "false",
}


class ScannedPartition(NamedTuple):
    """A scanned partition, or a whole unpartitioned source. `first_file` changes when it is rewritten."""

    keys: tuple[str, ...]
    values: tuple[str, ...]
    first_file: str
    files: int
    bytes: int


def get_scanned_partitions(df: DataFrame) -> set[ScannedPartition]:
    """Return the distinct partitions with at least one file that evaluating `df` would scan."""
    with settings(df.sparkSession, _STATIC_PLANNING):
        root_plan = df.select("*")._jdf.queryExecution().executedPlan()
    plans = [root_plan, *_iter_jvm_collection(root_plan.subqueriesAll())]
    leaves = (
        leaf for plan in plans for leaf in _iter_jvm_collection(plan.collectLeaves())
    )
    scans = (
        leaf
        for leaf in leaves
        if leaf.getClass().getSimpleName() == "FileSourceScanExec"
    )
    return {
        partition for scan in scans for partition in _iter_scan_partitions(df, scan)
    }


def _iter_scan_partitions(df: DataFrame, scan) -> Iterator[ScannedPartition]:
    schema = scan.relation().partitionSchema()
    listing = scan.selectedPartitions()
    keys = tuple(name.lower() for name in schema.fieldNames())
    for partition in _iter_jvm_collection(listing.filePartitionIterator()):
        if num_files := partition.numFiles():
            first_file = partition.files().next()
            path = first_file.getPath().toString()
            if not keys:
                yield ScannedPartition((), (), path, num_files, listing.totalFileSize())
                continue
            values = tuple(partition.values().toSeq(schema).mkString("\0").split("\0"))
            size = (
                first_file.getLen()
                if num_files == 1
                else files.size(df.sparkSession, path.rpartition("/")[0])
            )
            yield ScannedPartition(keys, values, path, num_files, size)


def _iter_jvm_collection(collection) -> Iterator:
    iterator = collection.iterator()
    while iterator.hasNext():
        yield iterator.next()

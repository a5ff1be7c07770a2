"""SparkSession builders and context managers for temporary session settings."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import RLock
from weakref import WeakKeyDictionary

from pyspark.sql import SparkSession

# Adaptive query execution (AQE) defaults for skewed keys. Values set by the deployment take precedence.
ADAPTIVE_TUNING = {
    # Split skewed join partitions at lower thresholds, even if that adds a shuffle downstream.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when every partition on one side fits this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}

# Results do not depend on these settings.
_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SESSION_LOCKS: WeakKeyDictionary = WeakKeyDictionary()


def build_session(
    app_name: str = "lakeloom",
    master: str | None = None,
    overrides: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session tuned for the library. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_SESSION_SETTINGS, **(overrides or {})}).getOrCreate()
    for key, value in filter_unset_settings(spark, ADAPTIVE_TUNING).items():
        spark.conf.set(key, value)
    return spark


def filter_unset_settings(
    spark: SparkSession, values: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of `values` whose keys are not explicitly set on the session."""
    return {
        key: value for key, value in values.items() if spark.conf.get(key, None) is None
    }


def clone_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same SparkContext and catalog and an independent copy of the settings."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    with _get_session_lock(spark), ExitStack() as stack:
        for key, value in values.items():
            previous_value = spark.conf.get(key, None)
            if previous_value is None:
                stack.callback(spark.conf.unset, key)
            else:
                stack.callback(spark.conf.set, key, previous_value)
            spark.conf.set(key, value)
        yield


@contextmanager
def default_database(spark: SparkSession, database: str) -> Iterator[None]:
    """Temporarily resolve unqualified table names against `database`."""
    with _get_session_lock(spark), ExitStack() as stack:
        stack.callback(
            spark.catalog.setCurrentDatabase, spark.catalog.currentDatabase()
        )
        spark.catalog.setCurrentDatabase(database)
        yield


def _get_session_lock(spark: SparkSession) -> RLock:
    """Return the per-session lock that stops threads from resetting each other's overwrite mode."""
    return _SESSION_LOCKS.setdefault(spark, RLock())


@contextmanager
def tagged(spark: SparkSession, tag: str) -> Iterator[None]:
    """Tag the block's Spark jobs so that an ID from a report can be found in the event log."""
    spark.addTag(tag)
    try:
        yield
    finally:
        spark.removeTag(tag)

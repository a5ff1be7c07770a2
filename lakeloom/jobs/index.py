"""Registry of all job functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from lakeloom.jobs import (
    carriers,
    catalog_reports,
    customer_view,
    drills,
    lineage_reports,
    load_operations,
    log_reports,
    partition_values,
    run_history,
    sales,
    scheduling,
    source_quality,
    source_tables,
    streams,
)

_MODULES = (
    customer_view,
    sales,
    carriers,
    source_tables,
    load_operations,
    streams,
    scheduling,
    source_quality,
    partition_values,
    catalog_reports,
    run_history,
    log_reports,
    lineage_reports,
    drills,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
}

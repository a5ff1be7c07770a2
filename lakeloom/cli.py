"""The command line. The exit status is 0 on success, 1 if work failed, and 2 for bad arguments."""

import argparse
import inspect
import json
import logging
import time
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from lakeloom.errors import SPARK_ERRORS, InvalidJob, LakeloomError, format_error
from lakeloom.functions.dates import DateRange
from lakeloom.jobs.index import JOBS
from lakeloom.operators.partitions import measure_partition
from lakeloom.operators.tables import restore_table
from lakeloom.plans import fleet
from lakeloom.plans.job import OPTIONAL_ARGUMENTS, REQUIRED_ARGUMENTS, LoadJob
from lakeloom.plans.journal import Outcome
from lakeloom.plans.loader import preview_load, run_load
from lakeloom.plans.provision import Declaration, provision_tables
from lakeloom.session import build_session
from lakeloom.sources import files
from lakeloom.sources.history import read_run_history
from lakeloom.sources.inputs import SOURCE_LAYOUTS, input_path, read_inputs
from lakeloom.sources.workspace import Database, Workspace

log = logging.getLogger(__name__)

# Parsers for `--set name=value`, keyed by the type annotation of the job parameter.
_PARAMETER_PARSERS = {
    str: str,
    int: int,
    float: float,
    date: date.fromisoformat,
    DateRange: lambda text: DateRange(*map(date.fromisoformat, text.split(".."))),
    Sequence[str]: lambda text: text.split(","),
    Sequence[date]: lambda text: [date.fromisoformat(day) for day in text.split(",")],
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    options = _build_parser().parse_args(argv)
    try:
        return options.command(spark or build_session(), options)
    except (LakeloomError, *SPARK_ERRORS) as error:
        log.error(format_error(error))
        return 2 if isinstance(error, InvalidJob) else 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakeloom", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler, **kwargs) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, **kwargs
        )
        subparser.set_defaults(command=handler)
        return subparser

    load_parser = add_command("load", _run_load)
    for name, help_text in (REQUIRED_ARGUMENTS | OPTIONAL_ARGUMENTS).items():
        required = name in REQUIRED_ARGUMENTS
        load_parser.add_argument(
            f"--{name}", f"--{name.upper()}", required=required, help=help_text
        )
    load_parser.add_argument(
        "--as_of", type=date.fromisoformat, help="run date; by default today in UTC"
    )
    load_parser.add_argument(
        "--inputs", help="folder of raw sources to make readable by their names"
    )
    load_parser.add_argument(
        "--preview", action="store_true", help="show rows instead of storing them"
    )

    job_summaries = (
        f"  {name}: {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    epilog = "\n".join(["jobs:", *job_summaries])
    job_parser = add_command(
        "job",
        _run_job,
        epilog=epilog,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    job_parser.add_argument(
        "name", choices=JOBS, metavar="NAME", help="one of the jobs below"
    )
    job_parser.add_argument(
        "--inputs", required=True, help="folder of the input tables"
    )
    job_parser.add_argument(
        "--output", help="new folder for the result; without it a sample is shown"
    )
    job_parser.add_argument(
        "--database", nargs=2, metavar=("ROOT", "DB"), help="where to keep tables"
    )
    job_parser.add_argument(
        "--set", action="append", default=[], help="job parameter, as NAME=VALUE"
    )

    configured_parser = add_command("run-configured", _run_configured_jobs)
    configured_parser.add_argument(
        "--inputs", required=True, help="folder of the input tables"
    )
    configured_parser.add_argument(
        "--root", required=True, help=REQUIRED_ARGUMENTS["root"]
    )
    configured_parser.add_argument(
        "--as_of", required=True, type=date.fromisoformat, help="run date"
    )
    configured_parser.add_argument(
        "--parallelism", type=int, default=8, help="loads to run at a time"
    )

    provision_parser = add_command("provision", _provision_tables)
    provision_parser.add_argument(
        "--root", required=True, help=REQUIRED_ARGUMENTS["root"]
    )
    provision_parser.add_argument(
        "file",
        type=Path,
        help="JSON list of {db, table, columns, partitions[, prefix]}",
    )

    count_parser = add_command("count", _count_partition_rows)
    for name in ("root", "db", "table_name"):
        count_parser.add_argument(
            f"--{name}", required=True, help=REQUIRED_ARGUMENTS[name]
        )
    count_parser.add_argument("--prefix", help=OPTIONAL_ARGUMENTS["prefix"])
    count_parser.add_argument(
        "spec", nargs="+", metavar="KEY=VALUE", help="some or all of the partition keys"
    )

    history_parser = add_command("history", _export_history)
    history_parser.add_argument(
        "--root", required=True, help=REQUIRED_ARGUMENTS["root"]
    )
    history_parser.add_argument(
        "--workspaces",
        default="*/*",
        help="pattern of the tables' folders below the root",
    )
    history_parser.add_argument(
        "--output", required=True, help="new input folder to write the tables to"
    )
    return parser


def _run_load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load a table from a SQL template and print the run's report."""
    argument_names = REQUIRED_ARGUMENTS | OPTIONAL_ARGUMENTS
    job = LoadJob.from_arguments(
        {name: getattr(options, name) for name in argument_names}
    )
    source_db = Database(options.root, job.default_db).create(spark)
    if options.inputs:
        available_sources = (
            s
            for s in SOURCE_LAYOUTS
            if files.exists(spark, input_path(options.inputs, s))
        )
        source_db.expose(spark, options.inputs, *available_sources)
    if options.preview:
        preview_load(spark, job, options.as_of).show()
        return 0
    run = run_load(spark, job, options.as_of)
    print(run.report())
    return int(run.outcome is not Outcome.SUCCESS)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run one of the ready-made jobs."""
    job = JOBS[options.name]
    signature_params = inspect.signature(job).parameters
    job_kwargs = {}
    for name, _, raw_value in (setting.partition("=") for setting in options.set):
        try:
            job_kwargs[name] = _PARAMETER_PARSERS[signature_params[name].annotation](
                raw_value
            )
        except (KeyError, TypeError, ValueError) as error:
            raise InvalidJob(
                f"{options.name} cannot take {name}={raw_value}"
            ) from error
    if options.database:
        if "database" not in signature_params:
            raise InvalidJob(f"{options.name} keeps no tables in a database")
        job_kwargs["database"] = Database(*options.database)
    result_df = job(spark, options.inputs, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)
    return 0


def _run_configured_jobs(spark: SparkSession, options: argparse.Namespace) -> int:
    """Validate, gate and load every job in job_configs for a date."""
    run_dir = files.join(options.root, "configured_runs", str(options.as_of))
    inputs = read_inputs(spark, options.inputs, *fleet.INPUT_TABLES)
    validated_jobs = fleet.validate_jobs(
        *inputs, options.as_of, files.join(run_dir, "audits")
    )
    outcomes_df = fleet.run_validated_jobs(
        validated_jobs, options.root, options.as_of, options.parallelism
    )
    outcomes_df.write.mode("append").json(files.join(run_dir, "outcomes"))
    outcomes_df.groupBy("status").count().show()
    has_failures = col("status").isin(Outcome.FAILED.value, Outcome.PARTIAL.value)
    return int(not outcomes_df.filter(has_failures).isEmpty())


def _provision_tables(spark: SparkSession, options: argparse.Namespace) -> int:
    """Create empty tables from a file of declarations."""
    declarations = (
        Declaration(
            Workspace(options.root, d["db"], d["table"], d.get("prefix")),
            d["columns"],
            d["partitions"],
        )
        for d in json.loads(options.file.read_text(encoding="utf-8"))
    )
    runs = provision_tables(spark, declarations)
    for run in runs:
        print(run.target.table, run.outcome)
    return int(any(run.failures for run in runs))


def _count_partition_rows(spark: SparkSession, options: argparse.Namespace) -> int:
    """Print the row count of a table partition, with the files and bytes scanned and the elapsed seconds."""
    target = Workspace(options.root, options.db, options.table_name, options.prefix)
    Database(target.root, target.db).create(spark)
    restore_table(spark, target.table, target.data)
    start_time = time.monotonic()
    stats = measure_partition(
        spark, target.table, dict(pair.partition("=")[::2] for pair in options.spec)
    )
    print(
        json.dumps(
            stats._asdict() | {"seconds": round(time.monotonic() - start_time, 3)}
        )
    )
    return 0


def _export_history(spark: SparkSession, options: argparse.Namespace) -> int:
    """Export the records and logs of all runs as input tables for the reporting jobs."""
    for name, df in read_run_history(spark, options.root, options.workspaces).items():
        df.write.parquet(input_path(options.output, name))
    return 0

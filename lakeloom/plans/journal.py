"""Run tracking: write a run record, report and log to the table's workspace, regardless of outcome."""

import json
import logging
import secrets
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from enum import StrEnum

from pyspark.sql import SparkSession

from lakeloom.errors import LoadStopped, SourcesNotReady, format_error
from lakeloom.operators.run_reports import ALL_SUCCEEDED, SOME_FAILED
from lakeloom.operators.runs import FAILED
from lakeloom.sources import files
from lakeloom.sources.workspace import Workspace

log = logging.getLogger("lakeloom.load")


class Outcome(StrEnum):
    """The final status of a run."""

    SUCCESS = "Success"
    PARTIAL = "Finished With Errors"
    BLOCKED = "Blocked"
    STOPPED = "Stopped"
    FAILED = "Failed"


@dataclass(frozen=True)
class PartitionResult:
    """The result of loading one partition, or a job-level result if `partition_value` is None."""

    seq: int
    partition_value: str | None
    status: str
    elapsed_sec: float | None = None
    scanned_bytes: int | None = None
    query_id: str | None = None
    error_message: str | None = None


@dataclass(frozen=True)
class UpstreamSource:
    """A source table of a run, with its latest partition at run time and its expected lag."""

    source_table: str
    partition_keys: list[str]
    partition_types: list[str]
    partition_spec: str | None
    defasagem: int


def _now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass
class Run:
    """Metadata and results of one run, updated as it progresses. Timestamps are in UTC."""

    target: Workspace
    parameters: Mapping[str, str]
    log_level: str = "INFO"
    run_id: int = field(default_factory=lambda: secrets.randbits(63))
    start_at: datetime = field(default_factory=_now)
    end_at: datetime | None = None
    outcome: Outcome | None = None
    sql: str | None = None
    ddl: str | None = None
    sources: list[UpstreamSource] = field(default_factory=list)
    results: list[PartitionResult] = field(default_factory=list)
    events: list[dict[str, str]] = field(default_factory=list)

    @property
    def execution_id(self) -> str:
        """An ID based on the start time, to the second. Unlike `run_id`, it is not unique."""
        return f"exec_{self.start_at:%Y%m%d_%H%M%S}"

    @property
    def loaded(self) -> list[PartitionResult]:
        """The results of successfully loaded partitions."""
        return [result for result in self.results if result.status != FAILED]

    @property
    def failures(self) -> list[PartitionResult]:
        """The results with a failed status."""
        return [result for result in self.results if result.status == FAILED]

    def note(self, level: int, step: str, message: str) -> None:
        """Log a message, and add it to the persisted run log if its level is at least `log_level`."""
        log.log(level, "%s: %s", self.target.table, message)
        if level >= logging.getLevelNamesMapping()[self.log_level]:
            self.events.append(
                {
                    "timestamp": datetime.now(UTC).isoformat(timespec="seconds"),
                    "level": logging.getLevelName(level),
                    "logger": log.name,
                    "message": message,
                    "module": step,
                }
            )

    def add_result(self, partition: str | None, status: str, **details) -> None:
        """Append a result with the next sequence number."""
        self.results.append(
            PartitionResult(len(self.results) + 1, partition, status, **details)
        )

    def artifact(self, folder: str, artifact_type: str, extension: str = "") -> str:
        """Return the workspace path of one of this run's artifacts."""
        return self.target.path(
            folder, f"{artifact_type}_{self.execution_id}_{self.run_id}{extension}"
        )

    def record(self) -> dict:
        """Serialize the finished run to a dict matching `sources.history.RECORD_SCHEMA`."""
        return {
            "run_id": self.run_id,
            "execution_id": self.execution_id,
            "target_table": self.target.table,
            "outcome": self.outcome,
            "start_at": self.start_at.isoformat(timespec="microseconds"),
            "end_at": self.end_at.isoformat(timespec="microseconds"),
            "parameters": dict(self.parameters),
            "artifacts": {
                "workspace": self.target.path(),
                "report": self.artifact("reports", "report", ".md"),
                "log": self.artifact("logs", "log", ".json") if self.events else None,
                "ddl": self.ddl,
            },
            "metrics": {
                "success_count": len(self.loaded),
                "failed_count": len(self.failures),
                "partitions_processed": len(self.results),
                "total_duration_sec": round(
                    sum(r.elapsed_sec or 0.0 for r in self.results), 2
                ),
            },
            "lineage": {
                "sql": self.sql,
                "upstream_sources": [asdict(s) for s in self.sources],
            },
            "results": [asdict(result) for result in self.results],
        }

    def report(self) -> str:
        """Render the finished run as a Markdown report."""
        lines = [
            f"# Load of `{self.target.table}`, run {self.run_id}",
            "",
            f"- Status: **{SOME_FAILED if self.failures else ALL_SUCCEEDED}** ({self.outcome})",
            f"- Started: {self.start_at:%Y-%m-%d %H:%M:%S} UTC",
            f"- Duration: {(self.end_at - self.start_at).total_seconds():.2f} s",
            *(f"- {name}: `{value}`" for name, value in self.parameters.items()),
        ]
        if self.loaded:
            partitions_per_query = Counter(result.query_id for result in self.loaded)
            lines += [
                "",
                "| Partition | Status | Seconds | Bytes scanned | Query |",
                "| --- " * 5 + "|",
            ]
            for result in self.loaded:
                count = partitions_per_query[result.query_id]
                seconds = (
                    f"{result.elapsed_sec} (average of {count})"
                    if count > 1
                    else result.elapsed_sec
                )
                cells = (
                    result.partition_value,
                    result.status,
                    seconds,
                    result.scanned_bytes,
                    result.query_id,
                )
                lines.append(f"| {' | '.join(map(str, cells))} |")
        if self.failures:
            lines += ["", "## Errors"]
            for result in self.failures:
                lines += [
                    "",
                    f"### {result.partition_value or 'Job'}",
                    "",
                    "~~~~",
                    result.error_message,
                    "~~~~",
                ]
        return "\n".join(lines) + "\n"


@contextmanager
def recorded_run(
    spark: SparkSession,
    target: Workspace,
    parameters: Mapping[str, str],
    log_level: str = "INFO",
) -> Iterator[Run]:
    """Set up the workspace and track the enclosed block as a run. Exceptions are recorded and re-raised."""
    run = Run(target, parameters, log_level)
    try:
        run.note(logging.INFO, "main", "Run begins")
        target.set_up(spark)
        yield run
        run.outcome = Outcome.PARTIAL if run.failures else Outcome.SUCCESS
    except BaseException as error:
        outcome_by_error = {
            SourcesNotReady: Outcome.BLOCKED,
            LoadStopped: Outcome.STOPPED,
        }
        run.outcome = outcome_by_error.get(type(error), Outcome.FAILED)
        run.add_result(None, FAILED, error_message=format_error(error))
        run.note(logging.CRITICAL, "main", format_error(error))
        raise
    finally:
        run.note(logging.INFO, "main", f"Run ends: {run.outcome}")
        run.end_at = _now()
        _save_run_record(spark, run)


def _save_run_record(spark: SparkSession, run: Run) -> None:
    record = run.record()
    files.write_text(spark, record["artifacts"]["report"], run.report())
    if run.events:
        events_json = json.dumps(run.events, ensure_ascii=False, indent=2)
        files.write_text(spark, record["artifacts"]["log"], events_json)
    record_json = json.dumps(record, ensure_ascii=False) + "\n"
    files.write_text(spark, run.artifact("metadata", "run", ".json"), record_json)

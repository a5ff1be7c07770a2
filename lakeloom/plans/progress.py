"""Checkpointing that lets an interrupted load resume where it left off."""

import hashlib
import json
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from lakeloom.functions.layouts import Period
from lakeloom.plans.job import LoadJob
from lakeloom.plans.template import Template
from lakeloom.sources import files
from lakeloom.sources.scans import ScannedPartition


class LoadCheckpoint:
    """Tracks the periods committed by earlier attempts of the same load whose source files are unchanged.

    An entry is written only after its batch is committed, and reloading a partition is idempotent,
    so a missing or partially written entry causes extra work but no data loss. A different template
    or window uses a separate checkpoint. An entry is invalidated when the files that `scan_sources`
    finds for its batch change, so a load restarted much later still picks up newly arrived rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: LoadJob,
        template: Template,
        periods: Sequence[Period],
        scan_sources: Callable[[Sequence[Period]], set[ScannedPartition]],
    ) -> None:
        load_key = (
            template.text,
            job.default_db,
            job.layout.keys,
            job.key_policy.value,
            periods,
        )
        self._spark = spark
        self._periods = periods
        self._scan = scan_sources
        self._numbers = {period: index for index, period in enumerate(periods)}
        self._path = job.target.path("temp", f"marks_{_digest(load_key)}.json")
        self._marks = self._read()

    def stored(self) -> set[Period]:
        """Return the committed periods whose sources are unchanged and that can be skipped."""
        return {
            self._periods[index]
            for entry in self._marks
            if entry["sources"]
            == self._sources([self._periods[index] for index in entry["batch"]])
            for index in entry["stored"]
        }

    def add(self, batch: Sequence[Period], committed: Sequence[Period]) -> None:
        """Record which periods of a batch were committed."""
        batch_indices, committed_indices = (
            list(map(self._numbers.get, periods)) for periods in (batch, committed)
        )
        self._marks.append(
            {
                "batch": batch_indices,
                "stored": committed_indices,
                "sources": self._sources(batch),
            }
        )
        self._write()

    def clear(self) -> None:
        """Reset the checkpoint so that the next run with the same parameters loads every period."""
        if self._marks:
            self._marks = []
            self._write()

    def _sources(self, batch: Sequence[Period]) -> str:
        return _digest(sorted(self._scan(batch)))

    def _read(self) -> list[dict]:
        if not files.exists(self._spark, self._path):
            return []
        try:
            return json.loads(files.read_text(self._spark, self._path))
        except ValueError:
            return []

    def _write(self) -> None:
        files.write_text(self._spark, self._path, json.dumps(self._marks))


def _digest(value: object) -> str:
    return hashlib.sha256(repr(value).encode()).hexdigest()

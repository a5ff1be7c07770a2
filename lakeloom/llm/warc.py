"""Convert legacy ARC crawls to WARC and read WARC files.

Each task streams its files record by record, so files may be of any size and payloads are never
shuffled. A corrupt file fails the job with an error naming it, rather than losing records silently.
"""

import hashlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    struct,
)

from lakeloom.llm import storage
from lakeloom.llm.arc import gzip_member, parse_arc
from lakeloom.llm.batches import SLICE_BYTES
from lakeloom.llm.tasks import map_batches, repartition_work
from lakeloom.llm.warc_records import (
    WarcRecord,
    to_warc_filename,
    from_arc,
    parse_header_fields,
    parse_warc,
)
from lakeloom.operators.joins import splittable_join
from lakeloom.sources import files
from lakeloom.sources.scratch import materialise

_ARC_FILE_GLOB = "*.{arc,arc.gz}"

# Approximate size of a row, excluding its payload.
_ROW_BYTES = 1024

# Maps output column names to WARC header fields.
_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "date": "warc-date",
    "target_uri": "warc-target-uri",
    "ip_address": "warc-ip-address",
    "content_type": "content-type",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}
_RECORD_SCHEMA = f"""
    file string, {", ".join(f"{name} string" for name in _FIELDS)},
    http_headers map<string, string>, payload_bytes long, payload binary"""


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Read the folder's `.warc` and `.warc.gz` files into a DataFrame with one row per record.

    Each row has the `file`, the main WARC header fields, `http_headers` keyed by lowercase name, the
    payload size and, if `with_payload` is set, the stored `payload`. Missing fields are null.
    """
    payload_fn = bytes if with_payload else lambda payload: None
    return _read(
        spark,
        files.qualify_path(spark, folder),
        "*.{warc,warc.gz}",
        parse_warc,
        payload_fn,
    )


def convert_arc(
    spark: SparkSession,
    source: str,
    destination: str,
    min_revisit_bytes: int | None = 0,
    precedence: Column | str = "date",
) -> DataFrame:
    """Convert each `.arc` or `.arc.gz` to a `.warc.gz` in an empty folder and return per-file counts.

    File descriptions become warcinfo records, HTTP and DNS captures become responses, and everything
    else becomes a resource.

    Responses with identical payloads of at least `min_revisit_bytes` are deduplicated: the one with the
    lowest `precedence` (an expression over the `read_warc` columns) is kept, and the others become revisit
    records. Ties, such as between repeated records, are broken by the lowest record id. Pass None as
    `min_revisit_bytes` to disable deduplication. Empty payloads count as identical, large payloads are
    kept whole, and an empty source produces no files.
    """
    source, destination = files.qualify_path(
        spark, source
    ), storage.require_empty_folder(spark, destination)

    def convert_files(batches):
        for batch in batches:
            for name, revisits in zip(batch["file"].to_pylist(), batch["revisits"]):
                originals = dict(revisits.as_py() or [])
                record_count = 0
                with (
                    storage.open_stream(files.join(source, name)) as arc_stream,
                    storage.publish(destination, to_warc_filename(name)) as stream,
                ):
                    for record_count, record in enumerate(
                        _parse_arc_as_warc(arc_stream, name), 1
                    ):
                        original = originals.get(record.fields["WARC-Record-ID"])
                        stream.write(
                            gzip_member(
                                (
                                    record.revisiting(original) if original else record
                                ).formatted()
                            )
                        )
                yield [to_warc_filename(name)], [record_count], [len(originals)]

    files_df = storage.list_files(spark, source, _ARC_FILE_GLOB)
    if min_revisit_bytes is None:
        files_df = files_df.withColumn(
            "revisits", lit(None).cast("map<string, string>")
        )
    else:
        files_df = files_df.join(
            _find_revisits(spark, source, min_revisit_bytes, precedence), "file", "left"
        )
    return materialise(
        map_batches(
            repartition_work(files_df),
            convert_files,
            "file string, records long, revisits long",
        )
    )


def _find_revisits(
    spark: SparkSession, source: str, min_bytes: int, precedence: Column | str
) -> DataFrame:
    """Return, for each file, a map from the id of each duplicate record to its original."""
    # Compare payloads by SHA-256, because SHA-1 collisions exist on the web.
    records = _read(
        spark,
        source,
        _ARC_FILE_GLOB,
        _parse_arc_as_warc,
        lambda payload: hashlib.sha256(payload).digest(),
    )
    responses = materialise(
        records.filter(
            (col("record_type") == "response") & (col("payload_bytes") >= min_bytes)
        ).select(
            "file",
            "payload",
            struct(struct(precedence), "record_id", "target_uri", "date").alias("own"),
        )
    )
    originals = responses.groupBy("payload").agg(
        F.min("own").alias("original"), count("*").alias("copies")
    )
    return (
        splittable_join(responses, originals.filter("copies > 1"), ["payload"])
        .filter("own.record_id <> original.record_id")
        .groupBy("file")
        .agg(
            map_from_entries(collect_list(struct("own.record_id", "original"))).alias(
                "revisits"
            )
        )
    )


def _parse_arc_as_warc(stream: BinaryIO, name: str) -> Iterator[WarcRecord]:
    return (from_arc(record, name) for record in parse_arc(stream, name))


def _read(
    spark: SparkSession,
    folder: str,
    pattern: str,
    parse: Callable[[BinaryIO, str], Iterator[WarcRecord]],
    payload_fn: Callable[[bytes], bytes | None],
) -> DataFrame:
    """Read the records of the matching files, applying `payload_fn` to each payload."""

    def read_rows(name: str) -> Iterator[tuple]:
        with storage.open_stream(files.join(folder, name)) as stream:
            for fields, head, payload in parse(stream, name):
                fields = {field.lower(): value for field, value in fields.items()}
                yield name, *map(fields.get, _FIELDS.values()), parse_header_fields(
                    head
                ), len(payload), payload_fn(payload)

    def read_batches(batches):
        buffer, buffered_bytes = [], 0
        for row in (
            row
            for batch in batches
            for name in batch["file"].to_pylist()
            for row in read_rows(name)
        ):
            buffer.append(row)
            buffered_bytes += _ROW_BYTES + len(row[-1] or b"")
            if buffered_bytes >= SLICE_BYTES:
                yield map(list, zip(*buffer))
                buffer, buffered_bytes = [], 0
        if buffer:
            yield map(list, zip(*buffer))

    return map_batches(
        repartition_work(storage.list_files(spark, folder, pattern)),
        read_batches,
        _RECORD_SCHEMA,
    )

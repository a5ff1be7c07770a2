"""Reader and writer for versions 1 and 2 of ARC, the archive format of early web crawls.

A record is a header line followed by content, whose length is the last header field. The first
record of a file, `filedesc://`, declares the version, which determines the header fields:

    1: URL IP-address Archive-date Content-type Archive-length
    2: URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length
"""

import hashlib
import re
import zlib
from collections.abc import Iterator
from contextlib import ExitStack
from typing import BinaryIO, NamedTuple

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakeloom.llm import storage
from lakeloom.llm.tasks import map_batches

# Header fields that version 2 adds between the content type and the length.
VERSION_2_FIELDS = ("Result-code", "Checksum", "Location", "Offset", "Filename")

# Old crawlers left spaces in URLs and content types, so anchor the match on the IP address and date.
_COMMON_HEADER_REGEX = rb"(.+?) ([\da-fA-F.:-]+) (\d{8,17}) (.*?)"
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_HEADER_REGEX + rb" \d+"),
    2: re.compile(_COMMON_HEADER_REGEX + rb" (\S+) (\S+) (\S+) (\d+|-) (\S+) \d+"),
}
_FIELD_DEFAULTS = {
    "url": "about:blank",
    "ip_address": "0.0.0.0",
    "date": "19700101000000",
    "content_type": "no-type",
}


class CorruptArchive(ValueError):
    """Raised when an archive is truncated or malformed."""


class ArcRecord(NamedTuple):
    """A record and its `offset` in the uncompressed file; `extra` holds the `VERSION_2_FIELDS`."""

    offset: int
    url: str
    ip_address: str
    date: str
    content_type: str
    extra: dict[str, str]
    content: bytes


def parse_arc(stream: BinaryIO, name: str) -> Iterator[ArcRecord]:
    """Yield each record in a file, including `filedesc://`. Records are delimited only by declared length."""
    header_pattern, offset = None, 0
    for line in stream:
        content = b""
        if header := line.strip():
            length = header.rpartition(b" ")[2]
            if not length.isdigit() or len(content := stream.read(int(length))) < int(
                length
            ):
                raise CorruptArchive(
                    f"{name}: the record at offset {offset} lacks its declared length"
                )
            if header.startswith(b"filedesc://"):
                header_pattern = _HEADER_PATTERNS.get(
                    int(content[:1]) if content[:1].isdigit() else 0
                )
            if not (
                header_match := header_pattern and header_pattern.fullmatch(header)
            ):
                raise CorruptArchive(
                    f"{name}: no header line of ARC version 1 or 2 at offset {offset}"
                )
            url, *other_fields = header_match.groups()
            ip_address, date, content_type, *extra = (
                field.decode("latin-1") for field in other_fields
            )
            extra = dict(zip(VERSION_2_FIELDS, extra))
            yield ArcRecord(
                offset,
                _percent_encode(url),
                ip_address,
                date,
                content_type,
                extra,
                content,
            )
        offset += len(line) + len(content)


def write_arc(captures: DataFrame, output_dir: str, version: Column | int = 2) -> int:
    """Write rows of (url, ip_address, date as yyyyMMddHHmmss, content_type, content) to an empty directory.

    Each partition produces one ARC file per version, with each record as a separate GZIP member. Null
    fields are replaced with the format's placeholders. Returns the number of records written.
    """
    output_dir = storage.require_empty_folder(captures.sparkSession, output_dir)

    def write_partition(batches):
        writers, record_count = {}, 0
        with ExitStack() as stack:
            for row in (row for batch in batches for row in batch.to_pylist()):
                if (row_version := row["version"]) not in writers:
                    name = f"crawl-{TaskContext.get().partitionId():06}-v{row_version}.arc.gz"
                    writers[row_version] = _ArcWriter(
                        stack.enter_context(storage.publish(output_dir, name)),
                        name,
                        row_version,
                        row["date"],
                    )
                writers[row_version].add(
                    row
                    | {"url": (row["url"] or "").replace("filedesc:", "filedesc%3A")}
                )
                record_count += 1
        yield [[record_count]]

    records_df = captures.select(
        "url",
        "ip_address",
        "date",
        "content_type",
        col("content").cast("binary"),
        lit(version).alias("version"),
    )
    return (
        map_batches(records_df, write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def gzip_member(content: bytes) -> bytes:
    """Compress bytes as a single GZIP member, so a record can be read independently from its offset."""
    return zlib.compress(content, level=1, wbits=16 + zlib.MAX_WBITS)


def _percent_encode(field: bytes) -> str:
    """Percent-encode spaces and all bytes outside printable ASCII."""
    return re.sub(rb"[^!-~]", lambda match: b"%%%02X" % match[0][0], field).decode()


class _ArcWriter:
    """Writes an ARC file one record at a time, starting with the `filedesc://` record."""

    def __init__(
        self, stream: BinaryIO, name: str, version: int, date: str | None
    ) -> None:
        self._stream = stream
        self._name = name
        self._offset = 0
        self._extra = {1: (), 2: VERSION_2_FIELDS}[version]
        field_names = " ".join(
            [
                "URL",
                "IP-address",
                "Archive-date",
                "Content-type",
                *self._extra,
                "Archive-length",
            ]
        )
        content = f"{version} 0 lakeloom\n{field_names}\n".encode()
        self.add(
            {
                "url": f"filedesc://{name}",
                "date": date,
                "content_type": "text/plain",
                "content": content,
            }
        )

    def add(self, row: dict) -> None:
        """Append a record."""
        content = row["content"] or b""
        fields = [
            _percent_encode((row.get(field) or default).encode())
            for field, default in _FIELD_DEFAULTS.items()
        ]
        if self._extra:
            status_match = re.match(rb"HTTP/\S+ (\d+)", content)
            checksum = hashlib.md5(content, usedforsecurity=False).hexdigest()
            fields += [
                status_match[1].decode() if status_match else "-",
                checksum,
                "-",
                str(self._offset),
                self._name,
            ]
        record = f"{' '.join(fields)} {len(content)}\n".encode() + content + b"\n"
        self._stream.write(gzip_member(record))
        self._offset += len(record)

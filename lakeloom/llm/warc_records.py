"""Serialise and parse individual WARC 1.1 records, and create them from ARC records."""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple

from lakeloom.llm.arc import ArcRecord, CorruptArchive

_HTTP_RESPONSE_CONTENT_TYPE = "application/http; msgtype=response"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BLANK_LINE = re.compile(rb"\n\r?\n")


class WarcRecord(NamedTuple):
    """WARC header fields and a content block, split into an HTTP `head` (if any) and a `payload`."""

    fields: dict[str, str]
    head: bytes
    payload: bytes

    def formatted(self) -> bytes:
        """Serialise the record, adding the block digest and content length."""
        block = self.head + self.payload
        fields = self.fields | {
            "WARC-Block-Digest": labelled_digest(block),
            "Content-Length": len(block),
        }
        lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
        return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"

    def revisiting(self, original: Mapping[str, str]) -> "WarcRecord":
        """Return a revisit record with no payload that references the original's record_id, target_uri and date."""
        revisit_fields = {
            "WARC-Type": "revisit",
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["target_uri"],
            "WARC-Refers-To-Date": original["date"],
        }
        return WarcRecord(self.fields | revisit_fields, self.head, b"")


def labelled_digest(content: bytes) -> str:
    """Return the base32 SHA-1 digest in the `sha1:<digest>` format used by WARC headers."""
    return (
        "sha1:"
        + base64.b32encode(
            hashlib.sha1(content, usedforsecurity=False).digest()
        ).decode()
    )


def to_warc_filename(arc_name: str) -> str:
    """Return the WARC output file name for an ARC file."""
    return f"{arc_name}.warc.gz"


def from_arc(record: ArcRecord, arc_name: str) -> WarcRecord:
    """Convert an ARC record to WARC. The id derives from the file, offset, date and URL, so it is deterministic."""
    record_key = f"{arc_name}#{record.offset} {record.date} {record.url}"
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>",
        "WARC-Date": _to_warc_date(record.date),
        "Content-Type": " ".join(record.content_type.split()),
    }
    if record.url.startswith("filedesc://"):
        description = " ".join(record.content.decode("latin-1").split())
        warcinfo = {"format": "WARC File Format 1.1", "arc-description": description}
        fields |= {"WARC-Type": "warcinfo", "Content-Type": "application/warc-fields"}
        fields["WARC-Filename"] = to_warc_filename(arc_name)
        return WarcRecord(
            fields,
            b"",
            "".join(
                f"{name}: {value}\r\n" for name, value in warcinfo.items()
            ).encode(),
        )

    head, payload = b"", record.content
    if record.content.startswith(b"HTTP/"):
        head, payload = _split_http(record.content)
        fields |= {"WARC-Type": "response", "Content-Type": _HTTP_RESPONSE_CONTENT_TYPE}
    elif record.url.startswith("dns:"):
        fields["WARC-Type"] = "response"
    fields |= {
        "WARC-Target-URI": record.url,
        "WARC-Payload-Digest": labelled_digest(payload),
    }
    if record.ip_address not in ("0.0.0.0", "-"):
        fields["WARC-IP-Address"] = record.ip_address
    fields |= {
        f"ARC-{name}": value for name, value in record.extra.items() if value != "-"
    }
    return WarcRecord(fields, head, payload)


def parse_warc(stream: BinaryIO, name: str) -> Iterator[WarcRecord]:
    """Yield the records of a WARC 1.0 or 1.1 file, with lowercase field names."""
    for line in filter(bytes.strip, stream):
        lines = [line]
        while lines[-1].strip():
            lines.append(stream.readline())
        fields = parse_header_fields(b"".join(lines))
        length = fields.get("content-length", "")
        if not line.startswith(b"WARC/") or not length.isdecimal():
            raise CorruptArchive(f"{name}: {line[:40]!r} does not begin a WARC record")
        if len(block := stream.read(int(length))) < int(length):
            raise CorruptArchive(
                f"{name}: the record {fields.get('warc-record-id')} is cut off"
            )
        is_http = fields.get("content-type", "").startswith("application/http")
        yield WarcRecord(fields, *(_split_http(block) if is_http else (b"", block)))


def parse_header_fields(head: bytes) -> dict[str, str]:
    """Parse the fields after the first line of a WARC or HTTP header. Duplicate names keep the last value."""
    lines = re.sub(r"\r?\n[ \t]+", " ", head.decode(errors="replace")).split("\n")[1:]
    parts = (line.partition(":") for line in lines)
    return {
        name.strip().lower(): value.strip() for name, colon, value in parts if colon
    }


def _split_http(message: bytes) -> tuple[bytes, bytes]:
    separator = _BLANK_LINE.search(message)
    return (
        (message[: separator.end()], message[separator.end() :])
        if separator
        else (message, b"")
    )


def _to_warc_date(arc_date: str) -> str:
    """Convert an ARC date to WARC format. The time is zero-padded, and invalid dates become the Unix epoch."""
    try:
        return (
            datetime.fromisoformat(f"{arc_date[:8]}T{arc_date[8:14]:0<6}").isoformat()
            + "Z"
        )
    except ValueError:
        return "1970-01-01T00:00:00Z"

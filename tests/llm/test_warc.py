"""Test ARC-to-WARC conversion of hand-written files and round trips through both formats."""

import base64
import gzip
import hashlib
import io

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from lakeloom.errors import UnsafeLocation
from lakeloom.llm.arc import CorruptArchive, parse_arc, write_arc
from lakeloom.llm.warc import convert_arc, read_warc
from lakeloom.llm.warc_records import parse_warc
from tests.llm.support import EDGE_CASE_TEXTS, make_documents
from tests.support import to_multiset

# Synthetic captures. The page body mimics record headers and contains non-text bytes.
PAGE_BODY = b"\r\n\r\nWARC/1.1\r\n\nhttp://example.org/ 192.0.2.9 19990101000000 text/html 5\n\xff\x00"
HTTP_RESPONSE = b"HTTP/1.0 200 OK\nServer: old\n folded\n\n" + PAGE_BODY


def record(header, content):
    return b"%s %d\n%s\n" % (header, len(content), content)


ARC_V1_BYTES = b"".join(
    [
        record(
            b"filedesc://one.arc 0.0.0.0 19960923142103 text/plain",
            b"1 0 Test\nURL IP-address\n",
        ),
        record(
            b"http://example.com/a b\xe9 192.0.2.1 199611041421 text/html; charset=x",
            HTTP_RESPONSE,
        ),
        record(b"ftp://example.com/f 192.0.2.2 19961304000000 no-type", b"plain"),
        record(b"dns:example.com 192.0.2.3 19961104142103 text/dns", b"A 192.0.2.1"),
    ]
)
ARC_V2_RECORDS = [
    record(
        b"filedesc://two.arc 0.0.0.0 20010101000000 text/plain 200 - - 0 two.arc",
        b"2 0 Test\nURL\n",
    ),
    record(
        b"http://example.net/ 192.0.2.4 20010203040506 text/html 200 fac069 - 87 two.arc",
        HTTP_RESPONSE,
    ),
]


@pytest.fixture
def legacy(tmp_path):
    arc_dir = tmp_path / "old crawl"
    arc_dir.mkdir()
    (arc_dir / "one.arc").write_bytes(ARC_V1_BYTES)
    (arc_dir / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, ARC_V2_RECORDS)))
    return str(arc_dir)


def test_converts_arc_v1_and_v2_to_equivalent_warc_records(spark, tmp_path, legacy):
    counts_df = convert_arc(spark, legacy, str(tmp_path / "new"))
    assert to_multiset(counts_df) == to_multiset(
        [("one.arc.warc.gz", 4, 0), ("two.arc.gz.warc.gz", 2, 1)]
    )
    rows = read_warc(spark, str(tmp_path / "new")).collect()
    assert to_multiset(
        [(row.record_type, row.target_uri, row.date, row.ip_address) for row in rows]
    ) == to_multiset(
        [
            ("warcinfo", None, "1996-09-23T14:21:03Z", None),
            (
                "response",
                "http://example.com/a%20b%E9",
                "1996-11-04T14:21:00Z",
                "192.0.2.1",
            ),
            ("resource", "ftp://example.com/f", "1970-01-01T00:00:00Z", "192.0.2.2"),
            ("response", "dns:example.com", "1996-11-04T14:21:03Z", "192.0.2.3"),
            ("warcinfo", None, "2001-01-01T00:00:00Z", None),
            ("revisit", "http://example.net/", "2001-02-03T04:05:06Z", "192.0.2.4"),
        ]
    )
    original, revisit = sorted(
        (row for row in rows if row.http_headers), key=lambda row: row.date
    )
    assert (original.payload, revisit.payload, revisit.refers_to) == (
        PAGE_BODY,
        b"",
        original.record_id,
    )
    assert original.http_headers == revisit.http_headers == {"server": "old folded"}
    digest = "sha1:" + base64.b32encode(hashlib.sha1(PAGE_BODY).digest()).decode()
    assert original.payload_digest == revisit.payload_digest == digest

    warc_bytes = gzip.decompress((tmp_path / "new/one.arc.warc.gz").read_bytes())
    block_digest = base64.b32encode(hashlib.sha1(HTTP_RESPONSE).digest())
    assert (
        b"%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\nWARC/1.1"
        % (block_digest, len(HTTP_RESPONSE), HTTP_RESPONSE)
        in warc_bytes
    )
    assert b"ARC-Checksum: fac069" in gzip.decompress(
        (tmp_path / "new/two.arc.gz.warc.gz").read_bytes()
    )


def test_conversion_is_deterministic_and_refuses_to_overwrite(spark, tmp_path, legacy):
    for name in "ab":
        assert to_multiset(
            convert_arc(spark, legacy, str(tmp_path / name), None).select("revisits")
        ) == to_multiset([(0,)] * 2)
    assert (
        len({(tmp_path / name / "two.arc.gz.warc.gz").read_bytes() for name in "ab"})
        == 1
    )
    with pytest.raises(UnsafeLocation):
        convert_arc(spark, legacy, legacy)


@pytest.mark.parametrize(
    "content",
    [
        ARC_V1_BYTES[:-4],
        ARC_V2_RECORDS[1],
        ARC_V1_BYTES.replace(b"1 0 Test", b"3 0 Test"),
        b"not an archive",
    ],
)
def test_corrupt_archive_error_includes_file_name(content):
    for parse in (parse_arc, parse_warc):
        with pytest.raises(CorruptArchive, match="bad.file"):
            list(parse(io.BytesIO(content), "bad.file"))


def test_edge_case_rows_round_trip_and_small_payloads_are_not_deduplicated(
    spark, tmp_path
):
    http_header = "HTTP/1.1 200 OK\r\n\r\n"
    long_body = "long page\n" * 500_000
    bodies = [text or "" for text in EDGE_CASE_TEXTS] + [
        "abc",
        "abc",
        "abcd",
        "abcd",
        "abcd",
        long_body,
    ]
    rows = [
        (url, None, None, None, http_header + body)
        for url, body in zip([*EDGE_CASE_TEXTS, *["filedesc://x"] * 6], bodies)
    ]
    schema = "url string, ip_address string, date string, content_type string, content string"
    captures_df = make_documents(spark, [*rows, (None,) * 5], schema)
    assert (
        write_arc(captures_df, str(tmp_path / "old"), pmod(F.hash("url"), lit(2)) + 1)
        == len(rows) + 1
    )
    convert_arc(
        spark, str(tmp_path / "old"), str(tmp_path / "new"), min_revisit_bytes=4
    )
    records_df = read_warc(spark, str(tmp_path / "new")).filter(
        "record_type <> 'warcinfo'"
    )
    expected = [("response", body) for body in bodies if body != "abcd"]
    expected += [
        ("response", "abcd"),
        ("revisit", ""),
        ("revisit", ""),
        ("resource", ""),
    ]
    assert to_multiset(
        records_df.selectExpr("record_type", "string(payload)")
    ) == to_multiset(expected)

    assert write_arc(captures_df.limit(0), str(tmp_path / "none")) == 0
    assert (
        convert_arc(spark, str(tmp_path / "none"), str(tmp_path / "empty")).collect()
        == []
    )
    assert read_warc(spark, str(tmp_path / "empty")).collect() == []

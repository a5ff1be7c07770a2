"""Streaming file I/O from within tasks, for formats that have no Spark data source.

Supports mounted file systems, HDFS, S3 and any other file system available through Arrow.
"""

import gzip
import io
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from lakeloom.errors import UnsafeLocation
from lakeloom.sources import files

_GZIP_MAGIC = b"\x1f\x8b"


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create the output folder and return its URI. Raises UnsafeLocation rather than clearing existing files."""
    folder = files.validate_location(spark, folder)
    if not files.is_empty_folder(spark, folder):
        raise UnsafeLocation(f"{folder} already holds files")
    files.make_folder(spark, folder)
    return folder


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return the names of the files in the folder that match the glob pattern, in a `file` column."""
    files_df = spark.read.load(folder, format="binaryFile", pathGlobFilter=pattern)
    return files_df.selectExpr("substring_index(path, '/', -1) AS file")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(/.*)", uri, re.DOTALL
    ).groups("")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority}{quote(path)}"
    )


def open_seekable(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(uri)
    return fs.open_input_file(path)


@contextmanager
def open_stream(uri: str) -> Iterator[BinaryIO]:
    """Open a file for sequential reads, transparently decompressing gzip content."""
    fs, path = _resolve_filesystem(uri)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), 1 << 20
    ) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2).startswith(_GZIP_MAGIC)
            else stream
        )


@contextmanager
def publish(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so that failed or duplicate task attempts are safe."""
    fs, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
    try:
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            yield stream
        fs.move(temp_path, f"{path}/{name}")
    except BaseException:
        # Each attempt writes its own temporary file, which nothing else would clean up.
        with suppress(OSError):
            fs.delete_file(temp_path)
        raise

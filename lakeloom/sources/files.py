"""Hadoop FileSystem helpers for small files and folders on any storage that Spark can access.

Table data is never read or written here. These helpers handle a few kilobytes of run metadata:
templates, reports, run records and progress markers.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import SparkSession

from lakeloom.errors import UnsafeLocation


def join(folder: str, *parts: str) -> str:
    """Join path segments onto a folder path or URI."""
    return "/".join([folder.rstrip("/"), *parts])


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path as a normalised absolute URI, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def validate_location(spark: SparkSession, location: str | None) -> str:
    """Return the qualified location, raising if it is blank or the root of a file system or bucket."""
    qualified_path = (
        qualify_path(spark, location) if location and location.strip() else ""
    )
    if not urlsplit(qualified_path).path.strip("/"):
        raise UnsafeLocation(f"Refusing to keep a table at {location!r}")
    return qualified_path.rstrip("/")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_empty_folder(
    spark: SparkSession, folder: str, ignored_name: str | None = None
) -> bool:
    """Return whether the folder is missing or has no files at any depth, excluding `ignored_name`."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path):
        file_iterator = fs.listFiles(hadoop_path, True)
        while file_iterator.hasNext():
            if file_iterator.next().getPath().getName() != ignored_name:
                return False
    return True


def list_folder(spark: SparkSession, folder: str) -> Iterator[str]:
    """List the names of a folder's direct children. A missing folder is treated as empty."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return (status.getPath().getName() for status in statuses)


def contains_data(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has an entry that Spark's readers would not skip as hidden."""
    return any(
        name[0] not in "._" or "=" in name for name in list_folder(spark, folder)
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the total size of a file or folder in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create the folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under `parent` that is deleted when the application exits."""
    folder = join(parent, f"lakeloom-temporary-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a uniquely named folder under `parent` and delete it when the block exits."""
    folder = make_temporary_folder(spark, parent)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a file, overwriting it if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read the entire file as bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a file as UTF-8."""
    write_bytes(spark, path, text.encode("utf-8"))


def write_new_text_file(spark: SparkSession, folder: str, text: str) -> None:
    """Write a uniquely named text file via a hidden temp file, so Spark never reads a partial write."""
    name = uuid.uuid4().hex
    temp_path = join(folder, f".{name}")
    path = join(folder, name)
    write_text(spark, temp_path, text)
    fs, temp_hadoop_path = _get_fs_and_path(spark, temp_path)
    if not fs.rename(temp_hadoop_path, _get_fs_and_path(spark, path)[1]):
        raise OSError(f"Could not move {temp_path} to {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the file as UTF-8, falling back to Latin-1 for the whole file if decoding fails."""
    content = read_bytes(spark, path)
    try:
        return content.decode("utf-8")
    except UnicodeDecodeError:
        return content.decode("latin-1")


@contextmanager
def staged_folder(spark: SparkSession, destination: str) -> Iterator[str]:
    """Yield a staging path next to `destination` and move its subfolders into `destination` on success."""
    parent, _, name = destination.rstrip("/").rpartition("/")
    staging_folder = f"{parent}/{name}-staging-{uuid.uuid4().hex}"
    yield staging_folder
    fs, staging_path = _get_fs_and_path(spark, staging_folder)
    _, destination_path = _get_fs_and_path(spark, destination)
    fs.mkdirs(destination_path)
    for status in fs.listStatus(staging_path):
        if status.isDirectory() and not fs.rename(status.getPath(), destination_path):
            raise OSError(
                f"Could not move {status.getPath().toString()} to {destination}"
            )
    fs.delete(staging_path, True)

"""File utilities that use the session's Hadoop configuration, so they work on any storage Spark can read."""

import re
from contextlib import closing
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Matches the output of Hadoop's FileStatus.toString(), which omits the length for directories.
_FILE_STATUS_PATTERN = re.compile(
    r"path=.*/(.*?); isDirectory=(?:true|false; length=(\d+)).*?; modification_time=(\d+)",
    re.DOTALL,
)


class FileEntry(NamedTuple):
    """An entry in a directory listing. ``size`` is None for directories."""

    name: str
    size: int | None
    modified_ms: int


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with its scheme and host so it resolves to the same location on every node."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_sibling_path(spark: SparkSession, path: str, name: str) -> str:
    """Return the path of ``name`` in the parent directory of ``path``."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return f"{fs.makeQualified(hadoop_path).getParent().toString().rstrip('/')}/{name}"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Check whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark job."""
    return exists(spark, f"{folder}/_SUCCESS")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Ensure the ``_SUCCESS`` marker exists after a job completes; some clusters are configured not to write it."""
    touch(spark, f"{folder}/_SUCCESS")


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a directory, in bytes."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_entries(spark: SparkSession, folder: str) -> list[FileEntry]:
    """Return the direct children of ``folder`` sorted by name, or an empty list if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Every Py4J call is a round trip to the JVM, so fetch the whole listing as one string.
    listing = (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(fs.listStatus(hadoop_path))
        .mkString("\0")
    )
    entries = (
        _FILE_STATUS_PATTERN.search(status).groups()
        for status in listing.split("\0")
        if status
    )
    return sorted(
        FileEntry(name, size and int(size), int(modified_ms))
        for name, size, modified_ms in entries
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    return [entry.name for entry in list_entries(spark, folder)]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or directory to ``target``, which must not already exist."""
    (fs, source), (_, destination) = get_filesystem_and_path(
        spark, path
    ), get_filesystem_and_path(spark, target)
    fs.mkdirs(destination.getParent())
    if fs.exists(destination) or not fs.rename(source, destination):
        raise OSError(f"Could not move {path} to {target}.")


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or None if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())

"""Utilities for small files on any Hadoop-compatible file system configured in Spark."""

import uuid
from collections.abc import Iterable, Iterator
from itertools import batched

from pyspark.sql import SparkSession

from answergauge.errors import ConcurrentWriteError

CHUNKS_PER_WRITE = 10_000


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or below the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in every session."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def url_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, percent-encoded to match the file URLs that Spark reports."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getRawPath()


def walk_url_paths(spark: SparkSession, directory: str) -> Iterator[str]:
    """Recursively yield the :func:`url_path` of every file, including those that Spark's readers ignore."""
    fs, hadoop_path = _locate(spark, directory)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        if entry.isDirectory():
            yield from walk_url_paths(spark, entry.getPath().toString())
        else:
            yield entry.getPath().toUri().getRawPath()


def glob_last_paths(
    spark: SparkSession, pattern: str, count: int | None = None
) -> list[str]:
    """Return the paths matching a glob pattern in alphabetical order, optionally only the last ``count``."""
    fs, hadoop_path = _locate(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    indices = range(len(matches))[-count if count else None :]
    return [matches[index].getPath().toString() for index in indices]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(
    spark: SparkSession, path: str, chunks: Iterable[str], *, replace: bool
) -> None:
    """Write text atomically by streaming it to a hidden temporary file and renaming that file.

    Unless ``replace`` is set, raises ``ConcurrentWriteError`` if the target exists at rename time.
    """
    directory, _, name = path.rpartition("/")
    fs, temp_path = _locate(spark, f"{directory or '.'}/.{name}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        for batch in batched(chunks, CHUNKS_PER_WRITE):
            stream.write("".join(batch).encode())
    finally:
        stream.close()

    hadoop = spark._jvm.org.apache.hadoop.fs
    target_path = hadoop.Path(path)
    target_exists = fs.exists(target_path)
    if target_exists and replace:
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            temp_path, target_path, options
        )
    elif target_exists or not fs.rename(temp_path, target_path):
        raise ConcurrentWriteError(f"another job has written {path} meanwhile")


def remove_folder(spark: SparkSession, directory: str) -> None:
    """Recursively delete a directory. Intended only for directories created by the current job."""
    fs, hadoop_path = _locate(spark, directory)
    fs.delete(hadoop_path, True)


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

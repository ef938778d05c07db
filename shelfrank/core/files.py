"""File utilities built on the Hadoop FileSystem API, so they support any URI Spark can read."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

from pyspark.sql import SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path or glob pattern matches any file or directory."""
    fs, hadoop_path = resolve_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file rather than a directory."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def glob_numbered_paths(spark: SparkSession, pattern: str) -> dict[int, str]:
    """Return the paths that match a glob pattern, keyed by the last number in each path."""
    return {
        int(re.findall(r"\d+", path)[-1]): path for path in glob_paths(spark, pattern)
    }


def create_if_absent(spark: SparkSession, path: str) -> bool:
    """Create an empty file if it does not exist, and return whether it was created."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.createNewFile(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def file_signature(spark: SparkSession, pattern: str) -> list[list[int]]:
    """Return the size and modification time of each matching path, to detect changed inputs."""
    fs, hadoop_path = resolve_path(spark, pattern)
    return [
        [
            fs.getContentSummary(status.getPath()).getLength(),
            status.getModificationTime(),
        ]
        for status in fs.globStatus(hadoop_path) or ()
    ]


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories the caller wrote in this run."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.cancelDeleteOnExit(hadoop_path)
    fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file such as a report or a status record."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: dict) -> None:
    """Write a small JSON file."""
    write_text(spark, path, json.dumps(document, indent=2) + "\n")


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a small JSON file, returning ``None`` if it is missing or partially written."""
    try:
        return json.loads(read_text(spark, path)) if exists(spark, path) else None
    except ValueError:
        return None


def iter_numbered_json(
    spark: SparkSession, pattern: str, upper_bound: float
) -> Iterator[tuple[int, dict]]:
    """Yield ``(number, document)`` for valid JSON files numbered below ``upper_bound``.

    Files are found with :func:`glob_numbered_paths` and read in descending order of number.
    """
    for number, path in sorted(
        glob_numbered_paths(spark, pattern).items(), reverse=True
    ):
        if number < upper_bound and (document := read_json(spark, path)) is not None:
            yield number, document

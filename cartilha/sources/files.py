"""Directory listing and small JSON file utilities for any Hadoop-compatible file system."""

import json
import posixpath
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from typing import Any

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else ()
    return sorted(status.getPath().getName() for status in statuses)


def check_safe_to_overwrite(
    spark: SparkSession, path: str, markers: Sequence[str]
) -> None:
    """Raise if a non-empty directory has none of the ``markers`` that identify previous output."""
    has_marker = any(exists(spark, f"{path}/{marker}") for marker in markers)
    if not has_marker and list_dir(spark, path):
        raise FileExistsError(f"{path} holds something other than an earlier output")


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write JSON to a temporary file and rename it, so readers never see a partial write."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(
        spark, f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.draft"
    )
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(content, indent=2, ensure_ascii=False).encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not publish {path}")


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


class CommitLog:
    """An append-only log of numbered JSON entries, where the latest is the current state.

    Entries are never overwritten, so an interrupted job leaves either the old state or the
    new one. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def latest(self) -> Any:
        """Return the latest entry, or None if the log is empty."""
        latest_id = self._length()
        return read_json(self.spark, self._path(latest_id)) if latest_id else None

    def append(self, content: Any) -> None:
        write_json(self.spark, self._path(self._length() + 1), content)

    def _length(self) -> int:
        """Count entries by binary search over their contiguous IDs to avoid a directory listing."""

        def is_missing(entry_id: int) -> bool:
            return not exists(self.spark, self._path(entry_id))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _path(self, entry_id: int) -> str:
        return f"{self.folder}/{entry_id:010d}.json"

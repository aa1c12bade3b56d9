"""Helpers for small metadata files on any Hadoop file system that Spark can resolve."""

import json
import uuid
from functools import lru_cache
from typing import Any

from pyspark.sql import SparkSession

from hireloom.errors import JobFailed


@lru_cache(maxsize=1)
def _get_hadoop_handles(spark: SparkSession) -> tuple[Any, Any]:
    return (
        getattr(spark._jvm, "org.apache.hadoop.fs.Path"),
        spark._jsc.hadoopConfiguration(),
    )


def _resolve_filesystem(spark: SparkSession, path: str) -> tuple[Any, Any]:
    path_class, hadoop_conf = _get_hadoop_handles(spark)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves identically on every node."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they don't exist."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    filesystem.mkdirs(hadoop_path)


def require_path(spark: SparkSession, path: str) -> None:
    """Raise ``JobFailed`` if the path doesn't exist, so it isn't mistaken for an empty folder."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    if not filesystem.exists(hadoop_path):
        raise JobFailed(f"{path} does not exist")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file fully into memory."""
    filesystem, hadoop_path = _resolve_filesystem(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def list_matching_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of files and folders matching a glob pattern."""
    filesystem, hadoop_path = _resolve_filesystem(spark, pattern)
    return [
        status.getPath().getName()
        for status in filesystem.globStatus(hadoop_path) or []
    ]


class Journal:
    """A single-writer log stored as a folder of numbered JSON entries. Each entry is committed atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def latest(self) -> dict[str, Any] | None:
        filesystem, pattern = _resolve_filesystem(self.spark, f"{self.folder}/*.json")
        entries = filesystem.globStatus(pattern)
        return (
            json.loads(read_bytes(self.spark, entries[-1].getPath().toString()))
            if entries
            else None
        )

    def entry(self, number: int) -> dict[str, Any]:
        return json.loads(read_bytes(self.spark, self._path(number)))

    def add(self, entry: dict[str, Any]) -> dict[str, Any]:
        """Commit the entry under its ``number``, by default the next in sequence. Raise ``JobFailed`` on conflict."""
        if "number" not in entry:
            entry = {**entry, "number": (self.latest() or {"number": 0})["number"] + 1}
        filesystem, target_path = _resolve_filesystem(
            self.spark, self._path(entry["number"])
        )
        _, temp_path = _resolve_filesystem(
            self.spark, f"{self.folder}/{uuid.uuid4().hex}.draft"
        )
        stream = filesystem.create(temp_path, False)
        try:
            stream.write(json.dumps(entry).encode())
        finally:
            stream.close()
        if filesystem.exists(target_path) or not filesystem.rename(
            temp_path, target_path
        ):
            raise JobFailed(
                f"another job wrote entry {entry['number']} of {self.folder} first"
            )
        return entry

    def _path(self, number: int) -> str:
        return f"{self.folder}/{number:012d}.json"

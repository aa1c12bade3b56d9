"""Versioned Parquet tables updated with the write-audit-publish pattern."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hireloom.errors import NotPublished
from hireloom.storage.files import Journal, list_matching_names, qualify_path
from hireloom.storage.scratch import scratch_folder

# Validates staged rows and raises to prevent them from being published.
Check = Callable[[DataFrame], Any]

# Metadata stored with a version, such as the refresh or micro-batch that wrote it.
Labels = Mapping[str, Any]


@dataclass(frozen=True)
class Version:
    """A table snapshot, listing the folders that contain its data."""

    number: int
    schema: dict[str, Any]
    folders: list[str]
    partition_by: str | None = None
    labels: dict[str, Any] = field(default_factory=dict)


class Table:
    """A table whose readers see only committed writes.

    Every write goes to a new folder and becomes visible once a journal entry references that folder.
    As a result, a failed or cancelled job leaves the previous version intact, a job can read
    the table it is overwriting, and no data is ever deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self._journal = Journal(spark, f"{self.path}/_versions")

    def current(self) -> Version | None:
        entry = self._journal.latest()
        return Version(**entry) if entry else None

    def version(self, number: int) -> Version:
        return Version(**self._journal.entry(number))

    def read(self, version: Version | None = None) -> DataFrame:
        """Read the given version, defaulting to the current one."""
        version = version or self.current()
        if version is None:
            raise NotPublished(f"{self.path} has not been written yet")
        schema = StructType.fromJson(version.schema)
        if not version.folders:
            return self.spark.range(0).select(
                *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        reader = self.spark.read.schema(schema)
        if version.partition_by:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*self.locations(version)).select(*schema.names)

    def locations(self, version: Version) -> list[str]:
        """Return the full paths of a version's data folders."""
        return [
            f"{self.path}/{folder}" if folder.startswith("write=") else folder
            for folder in version.folders
        ]

    def create_if_absent(
        self, schema: StructType, existing_data_path: str | None = None
    ) -> None:
        """Create the table if it doesn't exist, either empty or referencing existing Parquet data in place."""
        if self.current() is None:
            folders = (
                [qualify_path(self.spark, existing_data_path)]
                if existing_data_path
                else []
            )
            self._publish(Version(1, schema.jsonValue(), folders))

    def replace(
        self,
        rows: DataFrame,
        check: Check | None = None,
        partition_by: str | None = None,
        labels: Labels | None = None,
    ) -> None:
        """Overwrite the table with ``rows``."""
        self._publish(self._write(self.current(), rows, check, partition_by, labels))

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_by: str,
        should_replace: Callable[[str], bool],
        check: Check | None = None,
    ) -> None:
        """Overwrite only the partitions whose string value satisfies ``should_replace`` with ``rows``."""
        previous = self.current()
        staged = self._write(previous, rows, check, partition_by)
        retained_folders = [
            folder
            for folder in _folders(previous)
            if not should_replace(folder.rpartition("=")[2])
        ]
        self._publish(replace(staged, folders=[*retained_folders, *staged.folders]))

    def append(
        self,
        rows: DataFrame,
        labels: Labels | None = None,
        superseding: Sequence[str] = (),
        partition_by: str | None = None,
    ) -> None:
        """Append ``rows``, replacing the folders in ``superseding``. Partitioning must match the table's."""
        previous = self.current()
        staged = self._write(previous, rows, partition_by=partition_by, labels=labels)
        retained_folders = [
            folder for folder in _folders(previous) if folder not in superseding
        ]
        self._publish(replace(staged, folders=[*retained_folders, *staged.folders]))

    def unused_folders(self) -> list[str]:
        """List folders from superseded, failed or in-progress writes, for a retention policy to expire."""
        active_folders = {folder.split("/")[0] for folder in _folders(self.current())}
        all_folders = list_matching_names(self.spark, f"{self.path}/write=*")
        return [
            f"{self.path}/{name}" for name in all_folders if name not in active_folders
        ]

    def _write(
        self,
        previous: Version | None,
        rows: DataFrame,
        check: Check | None = None,
        partition_by: str | None = None,
        labels: Labels | None = None,
    ) -> Version:
        version_number = previous.number + 1 if previous else 1
        folder = f"write=v{version_number}-{uuid.uuid4().hex}"
        location = f"{self.path}/{folder}"
        if partition_by:
            # Rebalance to avoid small files and to split skewed partitions across tasks.
            rows.hint("rebalance", partition_by).write.partitionBy(
                partition_by
            ).parquet(location)
            folders = [
                f"{folder}/{name}"
                for name in list_matching_names(
                    self.spark, f"{location}/{partition_by}=*"
                )
            ]
        else:
            rows.write.parquet(location)
            folders = [folder]
        staged = Version(
            version_number,
            rows.schema.jsonValue(),
            folders,
            partition_by,
            dict(labels or {}),
        )
        if check:
            check(self.read(staged))
        return staged

    def _publish(self, version: Version) -> None:
        self._journal.add(asdict(version))


def create_scratch_table(spark: SparkSession, prefix: str) -> Table:
    """Create a table in the shared scratch folder."""
    return Table(spark, scratch_folder(spark, prefix))


def publish_scratch_table(rows: DataFrame, prefix: str) -> DataFrame:
    """Publish ``rows`` as a new scratch table and read it back."""
    table = create_scratch_table(rows.sparkSession, prefix)
    table.replace(rows)
    return table.read()


def get_folder_version(folder: str) -> int:
    """Return the number of the table version that added the folder."""
    return int(folder.removeprefix("write=v").partition("-")[0])


def _folders(version: Version | None) -> list[str]:
    return version.folders if version else []

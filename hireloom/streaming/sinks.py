"""Idempotent sinks that write each micro-batch exactly once. The batch id is committed together with its rows."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from hireloom.operators.dedupe import keep_last_per_key
from hireloom.sources.schemas import nullable_struct
from hireloom.storage.table import Table, Version, get_folder_version

# Once a table has this many folders of similar age, they are compacted into one.
_COMPACTION_FAN_IN = 8


class Sink(ABC):
    """A table that tracks its last committed batch id."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.table = Table(spark, path)
        self.table.create_if_absent(schema)

    def has_batch(self, batch_id: int) -> bool:
        return self.table.current().labels.get("batch", -1) >= batch_id

    @abstractmethod
    def write(self, df: DataFrame, batch_id: int) -> None:
        """Write a batch unless it has already been committed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""


class AppendSink(Sink):
    """An append-only table. Folders are compacted as in ``UpsertSink`` to keep their number low."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self._partition_by = partition_by

    def write(self, df: DataFrame, batch_id: int) -> None:
        if self.has_batch(batch_id):
            return
        version = self.table.current()
        if folders_to_compact := _get_folders_to_compact(version):
            df = df.unionByName(
                self.table.read(replace(version, folders=folders_to_compact))
            )
        self.table.append(
            df, {"batch": batch_id}, folders_to_compact, self._partition_by
        )

    def read(self) -> DataFrame:
        return self.table.read()


class UpsertSink(Sink):
    """A merge-on-read table with one row per key: the last by ``precedence``, by default from the latest batch.

    Each batch writes only its own rows, and reads deduplicate by key. Folders are compacted in
    tiers, so each row is rewritten only a logarithmic number of times and reads scan only a few
    folders. This avoids the cost of rewriting the whole table for every batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        precedence: Sequence[Column] = (),
    ):
        super().__init__(
            spark,
            path,
            StructType(
                [*schema, *nullable_struct(_batch=LongType(), _is_live=BooleanType())]
            ),
        )
        self._keys = keys
        self._precedence = [*precedence, "_batch", "_is_live"]

    def write(
        self, df: DataFrame, batch_id: int, instead_of: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, which must be unique by key, and delete the rows of ``instead_of`` that are not in ``df``."""
        if self.has_batch(batch_id):
            return
        version = self.table.current()
        changes = df.withColumn("_is_live", F.lit(True))
        if instead_of is not None:
            changes = _symmetric_difference(
                changes, instead_of.withColumn("_is_live", F.lit(False)), df.columns
            )
        changes = changes.select(
            *df.columns, F.lit(batch_id).cast("bigint").alias("_batch"), "_is_live"
        )

        folders_to_compact = _get_folders_to_compact(version)
        if folders_to_compact:
            changes = self._winners(
                self.table.read(
                    replace(version, folders=folders_to_compact)
                ).unionByName(changes)
            )
        if folders_to_compact == version.folders:
            changes = changes.filter("_is_live")
        self.table.append(changes, {"batch": batch_id}, superseding=folders_to_compact)

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current rows. ``key_filter`` optionally filters on key columns before the deduplication shuffle."""
        version = self.table.current()
        df = self.table.read(version)
        if key_filter:
            df = key_filter(df)
        return (
            (self._winners(df) if len(version.folders) > 1 else df)
            .filter("_is_live")
            .drop("_batch", "_is_live")
        )

    def _winners(self, changes: DataFrame) -> DataFrame:
        return keep_last_per_key(changes, self._keys, self._precedence)


def _symmetric_difference(
    new_df: DataFrame, old_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the rows that appear in only one of the two DataFrames."""
    combined = new_df.unionByName(old_df)
    row_counts = combined.groupBy(*columns).agg(
        F.max("_is_live").alias("_is_live"), F.count("*").alias("_sides")
    )
    return row_counts.filter("_sides = 1")


def _get_folders_to_compact(version: Version) -> list[str]:
    """Return the folders to compact with the next batch, if any: those from the last 7, 63, 511, ... writes."""
    span = 1
    while version.number % (span * _COMPACTION_FAN_IN) == 0:
        span *= _COMPACTION_FAN_IN
    return [
        folder
        for folder in version.folders
        if get_folder_version(folder) > version.number + 1 - span
    ]

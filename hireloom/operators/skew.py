"""Detect hot keys: keys with too many rows for a single task."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.session import task_count
from hireloom.settings import ROWS_PER_SHARD

# Any key outside the 10,000 most frequent holds under 0.01% of the rows and is treated as a regular key.
_MAX_HOT_KEYS = 10_000

# Shards are hash-partitioned, so a few per task balance the load. More would only increase replication.
_SHARDS_PER_TASK = 4


class HotKeys:
    """The keys in ``rows`` that must be split across several tasks. Falsy if there are none.

    Keys are counted exactly and stored as hashes, so the driver holds at most 10,000 pairs of integers.
    They affect only how rows are processed, never which rows are included.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        rows_per_shard = ROWS_PER_SHARD.get(rows.sparkSession)
        key_counts = (
            rows.groupBy(F.xxhash64(*keys)).count().filter(f"count > {rows_per_shard}")
        )
        top_keys = key_counts.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS).collect()
        max_shards = _SHARDS_PER_TASK * task_count(rows.sparkSession)
        self._shards = {
            key_hash: min(math.ceil(count / rows_per_shard), max_shards)
            for key_hash, count in top_keys
        }

    def __bool__(self) -> bool:
        return bool(self._shards)

    def with_shards(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add ``_shards``: the shard count for the row's key, or null if the key is not hot."""
        values_sql = ", ".join(
            f"({key_hash}L, {shard_count})"
            for key_hash, shard_count in self._shards.items()
        )
        hot_keys_df = rows.sparkSession.sql(
            f"VALUES {values_sql} AS hot(_key_hash, _shards)"
        )
        return rows.join(
            F.broadcast(hot_keys_df), F.xxhash64(*keys) == F.col("_key_hash"), "left"
        ).drop("_key_hash")

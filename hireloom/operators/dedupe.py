"""Deduplicate rows by key."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to ``order``. Null is treated as a regular key value.

    Uses an aggregation instead of a window, so each task reduces a hot key to one row before the shuffle.
    The aggregation sorts by ``keys``, so it is fastest with the highest-cardinality key first.
    """
    return _deduplicate(rows, keys, order, F.min_by)


def keep_last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key according to ``order``."""
    return _deduplicate(rows, keys, order, F.max_by)


def deduplicate_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row per key in a stream, assuming rows with equal ``keys`` are exact duplicates.

    Streaming ``dropDuplicates`` sends every duplicate to the task that holds the key's state, and cannot
    follow an aggregation. To limit skew, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)


def recency_order() -> list[Column]:
    """Return sort columns that put the latest loaded feed record last. On ties, the earliest arrival sorts last."""
    return [F.col("load_date"), F.bitwise_not("record_id")]


def _deduplicate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(F.struct(*value_cols), F.struct(*order)).alias("_row")
    )
    return deduplicated.select(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )

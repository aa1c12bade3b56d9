"""Assign consecutive row numbers, globally or per group, without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hireloom.operators.lookup import Lookup
from hireloom.storage.scratch import materialize

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def with_position(
    df: DataFrame,
    order: Sequence[str],
    output_col: str,
    start: int = 1,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add a row number sorted by ``order``, ascending with nulls last. ``order`` must have no ties.

    The rows are range-sorted and materialized to keep their partition assignments stable. A row number
    is the row's index within its partition plus the sizes of all preceding partitions; only those
    sizes are collected to the driver. The result is a plain scan, so it is cheap to reuse.

    With ``groups``, numbering restarts in each group, and the result is a scan joined to the group offsets.
    """
    sorted_df = df.orderBy(*(F.asc_nulls_last(column) for column in [*groups, *order]))
    indexed_df = materialize(
        sorted_df.withColumn("_slot", F.monotonically_increasing_id())
    )
    if groups:
        offset_df = _with_group_offset(indexed_df, groups)
        return offset_df.withColumn(
            output_col, F.col("_slot") + F.col("_offset") + start
        ).drop("_slot", "_offset")
    row_number = F.col("_slot") % (1 << _ROW_BITS) + start
    if len(indexed_df.inputFiles()) > 1:
        row_number += _partition_offset(indexed_df)
    return indexed_df.withColumn(output_col, row_number).drop("_slot")


def with_surrogate_key(
    df: DataFrame, order: Sequence[str], key_col: str, prefix: str, start: int = 1
) -> DataFrame:
    """Prepend a surrogate key column made of ``prefix`` and the row number by ``order``, such as ``R12``."""
    numbered_df = with_position(df, order, key_col, start)
    return numbered_df.select(
        F.concat(F.lit(prefix), F.col(key_col).cast("string")).alias(key_col),
        *df.columns,
    )


def positions_in_groups(
    df: DataFrame, keys: Sequence[str], order_col: str, output_col: str
) -> DataFrame:
    """Deduplicate each group on ``order_col`` and add a 1-based row number within the group as ``output_col``."""
    return with_position(
        df.dropDuplicates([order_col, *keys]), [order_col], output_col, groups=keys
    )


def _with_group_offset(indexed_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add ``_offset`` such that ``_slot + _offset`` is the row's 0-based index within its group.

    One pass computes each group's first slot and row count per partition. The window runs only on those summaries.
    """
    df = indexed_df.withColumn("_partition", _slot_partition_id())
    keys = [*groups, "_partition"]
    partition_stats = df.groupBy(*keys).agg(
        F.min("_slot").alias("_first_slot"), F.count("*").alias("_rows")
    )
    rows_before = F.sum("_rows").over(
        Window.partitionBy(*groups).orderBy("_partition")
    ) - F.col("_rows")
    offsets = materialize(
        partition_stats.select(
            *keys, (rows_before - F.col("_first_slot")).alias("_offset")
        )
    )
    return (
        Lookup(offsets, keys, nulls_match=True)
        .join(df, spread_by="_slot")
        .drop("_partition")
    )


def _slot_partition_id() -> Column:
    return F.shiftright("_slot", _ROW_BITS).cast("int")


def _partition_offset(indexed_df: DataFrame) -> Column:
    partition_id = _slot_partition_id()
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts))), initial=0
    )
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]

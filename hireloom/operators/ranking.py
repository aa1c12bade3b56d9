"""Select the top k rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SALT_BUCKETS = 256


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, with their 1-based rank in ``rank_col``.

    Spark limits each task to ``k`` rows per group before the shuffle. Those rows are ranked within
    256 salt buckets, and only each bucket's top ``k`` enter the final ranking. The final task
    therefore processes at most ``256 * k`` rows per group, regardless of group size.
    """
    salted_window = Window.partitionBy(*keys, "_heat").orderBy(*order)
    group_window = Window.partitionBy(*keys).orderBy(*order)
    return (
        df.withColumn("_heat", F.spark_partition_id() % _SALT_BUCKETS)
        .withColumn(rank_col, F.row_number().over(salted_window))
        .filter(F.col(rank_col) <= k)
        .withColumn(rank_col, F.row_number().over(group_window))
        .filter(F.col(rank_col) <= k)
        .drop("_heat")
    )

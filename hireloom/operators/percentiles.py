"""Compute exact percentiles for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Histogram buckets have equal width on a log scale, giving each a relative width of about 1.6%.
_BUCKETS_PER_LOG_UNIT = 64


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's non-null count (``observations``) and one column per entry in ``quantiles``.

    A percentile is the linearly interpolated value at position ``quantile * (observations - 1)``.
    Spark's built-in ``percentile`` holds a group's distinct values in one task's memory. This instead
    uses a coarse histogram to find the buckets containing the target positions and sorts only those.
    """
    positions = {
        name: f"((observations - 1) * {quantile}D)"
        for name, quantile in quantiles.items()
    }
    bucket_sql = f"coalesce(floor(signum(value) * log1p(abs(value)) * {_BUCKETS_PER_LOG_UNIT}), 0)"
    # Wrap the group key in a struct to make the join null-safe.
    value_counts = (
        df.selectExpr(f"struct({', '.join(keys)}) AS key", f"{value_col} AS value")
        .filter("value IS NOT NULL")
        .groupBy("key", "value")
        .agg(F.expr("count(*) AS n"))
        .selectExpr("*", f"{bucket_sql} AS slice")
    )
    target_buckets = (
        value_counts.groupBy("key", "slice")
        .agg(F.expr("sum(n) AS n"))
        .selectExpr(
            "*",
            "sum(n) OVER (PARTITION BY key) AS observations",
            "sum(n) OVER (PARTITION BY key ORDER BY slice) - n AS below",
        )
        .filter(
            " OR ".join(
                f"(ceil({pos}) >= below AND floor({pos}) < below + n)"
                for pos in positions.values()
            )
        )
        .selectExpr("key", "slice", "observations", "below AS below_slice")
    )
    ranked = value_counts.join(target_buckets, ["key", "slice"]).selectExpr(
        "*",
        "below_slice + sum(n) OVER (PARTITION BY key, slice ORDER BY value) - n AS below",
    )
    percentiles = (
        F.expr(f"{_interpolation_sql(pos)} AS {name}")
        for name, pos in positions.items()
    )
    return (
        ranked.groupBy("key", "observations")
        .agg(*percentiles)
        .select("key.*", "observations", *quantiles)
    )


def _interpolation_sql(position: str) -> str:
    lower = f"max(value) FILTER (WHERE below <= floor({position}))"
    upper = f"max(value) FILTER (WHERE below <= ceil({position}))"
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"

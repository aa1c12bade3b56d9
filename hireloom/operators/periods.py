"""Turning repeated sightings of a value into the periods during which it held."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.dates import epoch_minutes
from hireloom.operators.dedupe import keep_first
from hireloom.operators.skew import HotKeys


def value_periods(
    sightings: DataFrame, key: str, time: str, tie_break: str, columns: Sequence[str]
) -> DataFrame:
    """One row per run of equal ``columns`` in each key's sightings. At one time, the least ``tie_break`` counts.

    Returns ``key``, ``version`` (from 1), the structs ``state`` and ``previous_state``,
    ``valid_from`` and ``valid_to`` (exclusive; null while current).

    An ordinary key is handled whole, in one shuffle. A key with too many sightings for one task is
    handled minute by minute.
    """
    rows = sightings.selectExpr(
        f"{key} AS key",
        f"{time} AS valid_from",
        f"{tie_break} AS tie_break",
        f"struct({', '.join(columns)}) AS state",
    )
    if hot := HotKeys(rows, ["key"]):
        marked = hot.with_shards(rows, ["key"])
        is_hot = F.isnotnull("_shards")
        periods = _build_periods_by_key(marked.filter(~is_hot)).union(
            _build_periods_by_minute(marked.filter(is_hot))
        )
    else:
        periods = _build_periods_by_key(rows)
    return periods.withColumnRenamed("key", key)


def _build_periods_by_key(rows: DataFrame) -> DataFrame:
    in_order = "(PARTITION BY key ORDER BY valid_from, tie_break)"
    return (
        rows.selectExpr(
            "*", f"valid_from <=> lag(valid_from) OVER {in_order} AS is_tie"
        )
        .filter("NOT is_tie")
        .selectExpr("*", f"lag(state) OVER {in_order} AS previous_state")
        .filter("NOT state <=> previous_state")
        .selectExpr(
            "key",
            f"bigint(row_number() OVER {in_order}) AS version",
            "state",
            "previous_state",
            "valid_from",
            f"lead(valid_from) OVER {in_order} AS valid_to",
        )
    )


def _build_periods_by_minute(rows: DataFrame) -> DataFrame:
    """Compare sightings within each minute, and stitch the minutes together from one summary row each."""
    within_minute = "(PARTITION BY key, minute ORDER BY valid_from)"
    compared = (
        keep_first(rows, ["key", "valid_from"], ["tie_break"])
        # As a column that can't be null it draws no filter from the join, so both sides share one shuffle.
        .withColumn("minute", F.coalesce(epoch_minutes("valid_from"), F.lit(0)))
        .selectExpr("*", f"lag(state) OVER {within_minute} AS prior")
        .selectExpr("*", "state != prior AS changed")
    )
    return (
        compared.join(_compute_minute_boundaries(compared), ["key", "minute"])
        .filter("coalesce(changed, opens_period)")
        .selectExpr(
            "key",
            f"earlier_periods + row_number() OVER {within_minute} AS version",
            "state",
            "coalesce(prior, state_before) AS previous_state",
            "valid_from",
            f"coalesce(lead(valid_from) OVER {within_minute}, next_start) AS valid_to",
        )
    )


def _compute_minute_boundaries(compared: DataFrame) -> DataFrame:
    """Per key and minute, what the minute needs to know about the minutes before and after it."""
    before = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        compared.groupBy("key", "minute")
        .agg(
            F.expr("min_by(state, valid_from) AS first_state"),
            F.expr("max_by(state, valid_from) AS last_state"),
            F.expr("min(valid_from) AS first_sighting"),
            F.expr("min(valid_from) FILTER (WHERE changed) AS first_change"),
            F.expr("count_if(changed) AS changes"),
        )
        .selectExpr(
            "*",
            "lag(last_state) OVER (PARTITION BY key ORDER BY minute) AS state_before",
        )
        .selectExpr("*", "NOT first_state <=> state_before AS opens_period")
        .selectExpr(
            "key",
            "minute",
            "state_before",
            "opens_period",
            f"coalesce(sum(changes + int(opens_period)) OVER (PARTITION BY key ORDER BY minute {before}), 0)"
            " AS earlier_periods",
            # Looking back in reverse order takes linear time; a frame that runs to the end would be quadratic.
            f"min(if(opens_period, first_sighting, first_change)) OVER (PARTITION BY key ORDER BY minute DESC {before})"
            " AS next_start",
        )
    )

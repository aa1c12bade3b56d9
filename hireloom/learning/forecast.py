"""Weekly posting volume forecasts per role."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.marts.hiring import compute_weekly_volume
from hireloom.storage.scratch import materialize

FORECAST_FROM = date(2026, 8, 31)
WEEKS_AHEAD = 4

# Candidate exponential smoothing factors (the latest week's weight); 1 is a naive forecast that repeats that week.
_SMOOTHING_FACTORS = (0.1, 0.15, 0.2, 0.3, 0.5, 0.7, 1.0)

# Number of rolling-origin backtest folds used to select the smoothing factor.
_BACKTEST_FOLDS = 3


def forecast_volume(
    staged: DataFrame, start: date = FORECAST_FROM, weeks_ahead: int = WEEKS_AHEAD
) -> DataFrame:
    """Forecast weekly volume per role from ``start`` (a Monday), with actuals and the last training week's volume.

    The forecast is the role's exponentially smoothed weekly volume. The smoothing factor minimizes backtest
    error across all roles on the most recent history; data from ``start`` onward is not used for fitting.
    A smoothed level is a weighted sum, so all candidates are evaluated in one aggregation.
    """
    if start.weekday() != 0:
        raise ValueError(f"forecasts start on a Monday, which {start} is not")
    weekly_volume = materialize(
        compute_weekly_volume(staged.filter("role IS NOT NULL"))
        .selectExpr(
            "role", f"datediff(week_start, DATE '{start}') div 7 AS week", "postings"
        )
        .filter(F.col("week") < weeks_ahead)
    )
    smoothing = _select_smoothing_factor(weekly_volume.filter("week < 0"), weeks_ahead)
    forecasts = weekly_volume.groupBy("role").agg(
        F.expr("min(week) < 0 AS has_history"),
        F.expr(_weekly_volumes_sql(0, weeks_ahead)).alias("actual"),
        F.expr(_weekly_volumes_sql(-1, 1))[0].alias("last_week_postings"),
        F.expr(_smoothed_level_sql(smoothing, 0)).alias("forecast_postings"),
    )
    return (
        forecasts.filter("has_history")
        .select("*", F.posexplode("actual").alias("week", "actual_postings"))
        .withColumn("week_start", F.date_add(F.lit(start), 7 * F.col("week")))
        .select(
            "role",
            "week_start",
            "actual_postings",
            "last_week_postings",
            "forecast_postings",
        )
    )


def _select_smoothing_factor(history: DataFrame, weeks_ahead: int) -> float:
    trials = history.selectExpr(
        "*",
        f"explode(array({', '.join(f'{smoothing}D' for smoothing in _SMOOTHING_FACTORS)})) AS smoothing",
        f"explode(sequence(-{_BACKTEST_FOLDS * weeks_ahead}, -1, {weeks_ahead})) AS origin",
    )
    level = F.expr(_smoothed_level_sql("smoothing", "origin"))
    actual = F.expr(_weekly_volumes_sql("origin", weeks_ahead))
    errors = (
        trials.groupBy("role", "smoothing", "origin")
        .agg(level.alias("level"), actual.alias("actual"))
        .groupBy("smoothing")
        .agg(
            F.expr(
                "sum(aggregate(actual, 0D, (total, volume) -> total + abs(volume - level))) AS error"
            )
        )
    )
    best = errors.orderBy(F.round("error", 6), F.desc("smoothing")).first()
    return best["smoothing"] if best else max(_SMOOTHING_FACTORS)


def _smoothed_level_sql(smoothing: float | str, origin: int | str) -> str:
    """Return a SQL aggregate for the smoothed volume of the weeks before ``origin``. Missing weeks count as zero."""
    return f"sum(if(week < {origin}, postings * {smoothing} * pow(1 - {smoothing}, {origin} - 1 - week), 0))"


def _weekly_volumes_sql(origin: int | str, num_weeks: int) -> str:
    """Return a SQL aggregate for an array of ``num_weeks`` weekly volumes, starting at ``origin``."""
    return f"array({', '.join(f'sum(if(week = {origin} + {offset}, postings, 0))' for offset in range(num_weeks))})"

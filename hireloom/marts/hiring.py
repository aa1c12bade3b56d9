"""Hiring volume reports by period and location, built from the staged postings.

All windows run over pre-aggregated counts, so their size depends on the date range, not the number of postings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.dates import month_start, week_start
from hireloom.functions.text import mentions_remote_work


def remote_split(staged: DataFrame) -> DataFrame:
    """Return the count and share of remote, on-site and unknown (no description) postings per role and region."""
    counts = staged.groupBy(
        "role", "region", mentions_remote_work().alias("is_remote")
    ).agg(F.count("*").alias("postings"))
    return counts.withColumn(
        "share",
        F.col("postings")
        / F.sum("postings").over(Window.partitionBy("role", "region")),
    )


def monthly_volume(staged: DataFrame) -> DataFrame:
    """Count postings per role and month. Undated postings are grouped under a null month."""
    return staged.groupBy(
        "role", month_start("job_posted_date").alias("month_start")
    ).agg(F.count("*").alias("postings"))


def compute_weekly_volume(staged: DataFrame) -> DataFrame:
    """Count postings per role and week, omitting undated postings and empty weeks."""
    dated_postings = staged.filter("job_posted_date IS NOT NULL")
    return dated_postings.groupBy(
        "role", week_start("job_posted_date").alias("week_start")
    ).agg(F.count("*").alias("postings"))


def compute_weekly_growth(staged: DataFrame) -> DataFrame:
    """Compute week-over-week growth and a four-week moving average for every week from a role's first to its last."""
    week_window = Window.partitionBy("role").orderBy("week_start")
    # Fill gaps by generating the empty weeks after each non-empty week, which avoids a calendar table join.
    gap_filled = (
        compute_weekly_volume(staged)
        .withColumn(
            "until",
            F.coalesce(
                F.date_sub(F.lead("week_start").over(week_window), 7), "week_start"
            ),
        )
        .withColumn(
            "days_later", F.expr("explode(sequence(0, datediff(until, week_start), 7))")
        )
        .selectExpr(
            "role",
            "date_add(week_start, days_later) AS week_start",
            "if(days_later = 0, postings, 0) AS postings",
        )
    )
    return gap_filled.select(
        "*",
        F.try_divide("postings", F.lag("postings").over(week_window)).alias(
            "growth_factor"
        ),
        F.avg("postings").over(week_window.rowsBetween(-3, 0)).alias("average_4_weeks"),
    )

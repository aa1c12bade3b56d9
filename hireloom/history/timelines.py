"""Posting histories, and the open counts and salary averages derived from them.

A posting can have millions of records. To keep window partitions small, records are first reduced to
one row per day or bucketed by minute.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.dates import load_day
from hireloom.functions.salary import midpoint, rounded_quotient
from hireloom.operators.dedupe import recency_order, keep_last_per_key
from hireloom.operators.periods import value_periods

TRACKED_COLUMNS = ("title", "salary_min", "salary_max", "contract_type")

# Salaries of at least this magnitude could overflow a decimal sum, so they are summed separately as doubles.
_SALARY_LIMIT = 1e24


def build_validity_periods(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build each posting's ``value_periods`` by load date. Ties go to the first record to arrive."""
    return value_periods(
        records.filter("id IS NOT NULL"), "id", "load_date", "record_id", columns
    )


def build_scd2_history(feed: DataFrame) -> DataFrame:
    """Build a Type 2 slowly changing dimension of each posting's title, salary and contract type."""
    return build_validity_periods(feed, TRACKED_COLUMNS).selectExpr(
        "id",
        "int(version) AS version",
        "state.*",
        "valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def compute_lifetimes(feed: DataFrame) -> DataFrame:
    """Compute each posting's listing period, days seen, longest gap, and lag from posted date to first load."""
    posting_days = (
        feed.filter("id IS NOT NULL")
        .groupBy("id", load_day().alias("day"))
        .agg(F.min("job_posted_date").alias("posted"))
        .withColumn(
            "day_before", F.lag("day").over(Window.partitionBy("id").orderBy("day"))
        )
    )
    return posting_days.groupBy("id").agg(
        F.min("day").alias("first_seen"),
        F.max("day").alias("last_seen"),
        F.expr("int(count(*)) AS days_seen"),
        F.expr("datediff(max(day), min(day)) + 1 AS days_listed"),
        F.expr("coalesce(max(datediff(day, day_before)) - 1, 0) AS longest_pause"),
        F.expr("datediff(min(day), to_date(min(posted))) AS days_until_found"),
    )


def count_open_adverts(feed: DataFrame) -> DataFrame:
    """Count open postings per country, role and day. A posting is open from its first load day through its last.

    The count is a running sum of open and close events, which avoids exploding each posting into daily rows.
    """
    market_keys = ["country", "role"]
    postings = (
        feed.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(
            F.expr(
                "min_by(struct(country, job_title_short AS role), record_id) AS market"
            ),
            F.array(F.min(load_day()), F.max(load_day())).alias("ends"),
        )
    )
    daily_events = (
        postings.select("market.*", F.posexplode("ends").alias("end", "day"))
        .groupBy(*market_keys, "day")
        .agg(
            F.expr("count_if(end = 0) AS opened"), F.expr("count_if(end = 1) AS closed")
        )
    )
    market_window = Window.partitionBy(*market_keys).orderBy("day")
    # Forward-fill the days between events while any posting remains open.
    return (
        daily_events.withColumn(
            "left_open", F.sum(F.col("opened") - F.col("closed")).over(market_window)
        )
        .withColumn("next_event", F.lead("day").over(market_window))
        .withColumn(
            "later",
            F.expr(
                "explode(sequence(0, if(left_open > 0, datediff(next_event, day) - 1, 0)))"
            ),
        )
        .selectExpr(
            *market_keys,
            "date_add(day, later) AS open_day",
            "left_open + if(later = 0, closed, 0) AS open_adverts",
            "if(later = 0, opened, 0) AS opened",
            "if(later = 0, closed, 0) AS closed",
        )
    )


def salary_by_role_over_time(feed: DataFrame) -> DataFrame:
    """Compute the posting count and average salary midpoint per role as of the end of each load day.

    Each revision retracts the posting's previous contribution and adds its new one. Role totals are
    running sums of these deltas, which avoids joining postings to days.
    """
    records = feed.filter("id IS NOT NULL").withColumn("load_day", load_day())
    window = Window.partitionBy("role").orderBy("since")
    running_totals = (
        _compute_salary_deltas(records)
        .select(
            "role",
            "since",
            F.lead("since").over(window).alias("until"),
            *(
                F.sum(name).over(window).alias(name)
                for name in ("postings", "salaries", "total", "huge", "huge_total")
            ),
        )
        .filter("postings > 0")
    )
    load_days = (
        records.select("load_day").distinct().agg(F.collect_list("load_day")).scalar()
    )
    total = F.expr("double(coalesce(total, 0)) + if(huge > 0, huge_total, 0)")
    return running_totals.withColumn("load_days", load_days).select(
        F.expr(
            "explode(filter(load_days, day -> day >= since AND (until IS NULL OR day < until))) AS load_day"
        ),
        "role",
        "postings",
        rounded_quotient(total, "salaries").alias("average_salary"),
    )


def _compute_salary_deltas(records: DataFrame) -> DataFrame:
    """Compute the net change in posting count, non-null salary count and salary total per role and day (``since``)."""
    entry = F.struct(F.col("job_title_short").alias("role"), midpoint().alias("salary"))
    observations = records.select(
        "id", "load_day", "load_date", "record_id", entry.alias("entry")
    )
    revisions = (
        keep_last_per_key(observations, ["id", "load_day"], recency_order())
        .withColumn(
            "replaced",
            F.lag("entry").over(Window.partitionBy("id").orderBy("load_day")),
        )
        .filter("NOT entry <=> replaced")
    )
    changelog = revisions.selectExpr(
        "load_day AS since", "stack(2, 1, entry, -1, replaced) AS (sign, moved)"
    )
    may_overflow = F.abs("moved.salary") >= _SALARY_LIMIT
    delta = F.col("sign") * F.col("moved.salary")
    return (
        changelog.filter("moved IS NOT NULL")
        .groupBy("moved.role", "since")
        .agg(
            F.sum("sign").alias("postings"),
            F.expr("sum(nvl2(moved.salary, sign, 0)) AS salaries"),
            # Sum as decimals so that retracting a large salary leaves no rounding error in the running total.
            F.sum(F.when(~may_overflow, delta).cast("decimal(38, 0)")).alias("total"),
            F.sum(F.when(may_overflow, F.col("sign"))).alias("huge"),
            F.sum(F.when(may_overflow, delta)).alias("huge_total"),
        )
    )

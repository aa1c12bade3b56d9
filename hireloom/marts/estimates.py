"""Approximate aggregates over the full feed, using sketches whose size doesn't grow with the row count."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.dates import week_start
from hireloom.functions.salary import midpoint

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_HLL_REGISTER_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000

QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

# Tracking this many names bounds each count's error at 0.03% of the total row count.
_MAX_TRACKED_NAMES = 10_000
_COUNT_ERROR = 0.0003

# Number of intermediate groups in the two-stage merge of per-task sketches.
_MERGE_GROUPS = 256


def estimate_market_size(feed: DataFrame) -> DataFrame:
    """Estimate distinct postings and companies per country, by load week and overall (null ``week_start``).

    The overall totals are unions of the weekly sketches, so the feed is scanned only once.
    """
    weekly_sketches = feed.groupBy(
        "country", week_start("load_date").alias("week_start")
    ).agg(
        F.count("*").alias("rows_read"),
        _distinct_sketch("id").alias("adverts"),
        _distinct_sketch("company_name").alias("companies"),
    )
    return weekly_sketches.groupingSets(
        [["country", "week_start"], ["country"]], "country", "week_start"
    ).agg(
        F.sum("rows_read").alias("rows_read"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in ("adverts", "companies")
        ),
    )


def estimate_salary_quantiles(feed: DataFrame) -> DataFrame:
    """Estimate the quartiles and 90th percentile of distinct records' salary midpoints, per country and role."""
    records = (
        feed.filter("salary_min IS NOT NULL AND salary_max IS NOT NULL")
        .select(
            "record_id",
            "country",
            F.col("job_title_short").alias("role"),
            midpoint().alias("salary"),
        )
        .distinct()
    )
    salary_stats = records.groupBy("country", "role").agg(
        F.count("*").alias("records"),
        F.percentile_approx(
            "salary", list(QUANTILES.values()), _QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantile_exprs = [
        f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    ]
    return salary_stats.selectExpr("country", "role", "records", *quantile_exprs)


def estimate_frequent_companies(feed: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Estimate row counts for all companies with at least ``min_share`` of the rows that name a company.

    Companies just below the threshold may also be returned. A frequent-items sketch avoids the shuffle
    of all distinct names that an exact count requires.
    """
    if min_share <= 2 * _COUNT_ERROR:
        raise ValueError(
            f"the sketch can't resolve shares of {2 * _COUNT_ERROR} or less"
        )
    threshold = min_share - _COUNT_ERROR
    sketches = (
        feed.filter("company_name IS NOT NULL")
        .select(
            "company_name",
            (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            F.expr(
                f"approx_top_k_accumulate(company_name, {_MAX_TRACKED_NAMES}) AS sketch"
            ),
            F.count("*").alias("n"),
        )
    )
    # Without a grouping key, an empty partition would emit an empty sketch, which Spark fails to serialize.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_NAMES}) AS sketch"),
        F.sum("n").alias("total_rows"),
    )
    max_candidates = math.ceil(1 / (threshold - _COUNT_ERROR))
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {max_candidates}))", "total_rows"
        )
        .toDF("company_name", "estimated_rows", "total_rows")
        .filter(F.col("estimated_rows") >= F.col("total_rows") * threshold)
    )


def _distinct_sketch(column: str) -> Column:
    # Hash the values first because the HLL sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_REGISTER_BITS
    )

"""Dimension tables built from the staged postings.

Role, location and company surrogate keys are row numbers in code-point order. A rebuild reassigns them,
so a fact table is only valid with the dimensions from the same build.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.dates import date_key
from hireloom.operators.numbering import with_surrogate_key
from hireloom.session import run_concurrently
from hireloom.storage.scratch import materialize

ROLE_PREFIX = "R"
LOCATION_PREFIX = "L"
COMPANY_PREFIX = "C"


def role_dimension(staged: DataFrame) -> DataFrame:
    """Build the role dimension from the distinct search terms."""
    return with_surrogate_key(
        _distinct_members(staged, "role"), ["role"], "role_id", ROLE_PREFIX
    )


def company_dimension(staged: DataFrame) -> DataFrame:
    """Build the company dimension from the distinct company names, without normalizing them."""
    return with_surrogate_key(
        _distinct_members(staged, "company_name"),
        ["company_name"],
        "company_id",
        COMPANY_PREFIX,
    )


def location_dimension(staged: DataFrame) -> DataFrame:
    """Build the dimension of distinct (city, region) pairs. Missing locations yield one all-null pair, sorted last."""
    locations = staged.select("city", "region").distinct()
    return with_surrogate_key(
        locations, ["city", "region"], "location_id", LOCATION_PREFIX
    )


def date_dimension(staged: DataFrame) -> DataFrame:
    """Build the sorted dimension of posting dates, with English day and month names and ISO week numbers."""
    days = _distinct_members(
        staged.select(F.to_date("job_posted_date").alias("date_day")), "date_day"
    )
    return days.orderBy("date_day").select(
        date_key("date_day").alias("date_id"),
        "date_day",
        F.dayname("date_day").alias("day_name"),
        F.date_format(F.trunc("date_day", "month"), "MMMM").alias("month_name"),
        F.month("date_day").alias("month_number"),
        F.year("date_day").alias("year"),
        F.weekofyear("date_day").alias("week_number"),
    )


def extract_dimension_members(staged: DataFrame) -> list[DataFrame]:
    """Reduce ``staged`` in one scan to small inputs that yield the same role, location and date dimensions."""
    role_cols = ["role"]
    location_cols = ["city", "region"]
    date_cols = ["job_posted_date"]
    members = materialize(
        staged.withColumn("job_posted_date", F.to_date("job_posted_date"))
        .groupingSets(
            [role_cols, location_cols, date_cols],
            *role_cols,
            *location_cols,
            *date_cols
        )
        .agg((F.grouping("city") == 0).alias("is_place"))
    )
    # Columns outside a row's grouping set are null. Only the location dimension keeps nulls, so it needs a filter.
    return [
        members.select(role_cols),
        members.filter("is_place").select(location_cols),
        members.select(date_cols),
    ]


def materialize_dimensions(
    staged: DataFrame, *extra_builders: Callable[[DataFrame], DataFrame]
) -> list[DataFrame]:
    """Materialize the role, location and date dimensions and run any ``extra_builders``, all concurrently."""
    builders = [
        role_dimension,
        location_dimension,
        lambda df: materialize(date_dimension(df)),
        *extra_builders,
    ]
    return run_concurrently(
        staged.sparkSession, *(partial(builder, staged) for builder in builders)
    )


def _distinct_members(staged: DataFrame, column: str) -> DataFrame:
    return staged.select(column).filter(F.isnotnull(column)).distinct()

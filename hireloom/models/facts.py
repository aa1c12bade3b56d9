"""Fact tables of postings with dimension keys. All postings are retained; unmatched values get a null key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.operators.lookup import join_lookups, build_lookups

_SALARY_COLUMNS = ["minimum_salary", "maximum_salary", "salary_avg_year"]


def postings_fact(
    staged: DataFrame, roles: DataFrame, locations: DataFrame, dates: DataFrame
) -> DataFrame:
    """Build the fact table for the published marts, joining locations on city only.

    If a city occurs in several regions, each of its postings fans out to one row per region, which
    increases its weight in the marts. ``single_row_fact`` avoids this fan-out.
    """
    # Run the fan-out join last.
    dimensions = build_lookups(
        (roles, ["role"]),
        (dates.select("date_day", "date_id"), ["date_day"]),
        (locations.select("city", "location_id"), ["city"]),
    )
    return join_lookups(_with_day(staged), "id", dimensions).selectExpr(
        "id AS job_id",
        "role_id",
        "location_id",
        "date_id",
        "title",
        "company_name",
        *_SALARY_COLUMNS,
        "description AS job_description",
        "load_date",
    )


def build_salary_fact(
    staged: DataFrame, roles: DataFrame, locations: DataFrame
) -> DataFrame:
    """Build only the three ``postings_fact`` columns that the salary marts read, skipping the date dimension."""
    dimensions = build_lookups(
        (roles, ["role"]), (locations.select("city", "location_id"), ["city"])
    )
    return join_lookups(staged, "id", dimensions).select(
        "role_id", "location_id", "salary_avg_year"
    )


def single_row_fact(
    staged: DataFrame,
    roles: DataFrame,
    locations: DataFrame,
    dates: DataFrame,
    companies: DataFrame,
    *carried: str
) -> DataFrame:
    """Build a fact table with exactly one row per posting, using a null-safe join on city and region."""
    # Struct equality treats null fields as equal, so the all-null location matches its dimension row.
    location_key = F.struct("city", "region")
    dimensions = build_lookups(
        (roles, ["role"]),
        (dates.select("date_day", "date_id"), ["date_day"]),
        (locations.select(location_key.alias("place"), "location_id"), ["place"]),
        (companies, ["company_name"]),
    )
    fact = join_lookups(
        _with_day(staged).withColumn("place", location_key), "id", dimensions
    )
    return fact.selectExpr(
        "id AS job_id",
        "role_id",
        "company_id",
        "location_id",
        "date_id",
        *_SALARY_COLUMNS,
        *carried,
    )


def _with_day(staged: DataFrame) -> DataFrame:
    return staged.withColumn("date_day", F.to_date("job_posted_date"))

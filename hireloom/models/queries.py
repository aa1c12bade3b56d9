"""Build individual models directly from a data directory's raw table.

Only the requested model is published. Staging is evaluated lazily, so each model reads only the columns it needs.
"""

from pyspark.sql import DataFrame, SparkSession

from hireloom.models import facts, views
from hireloom.models.dimensions import (
    company_dimension,
    date_dimension,
    location_dimension,
    role_dimension,
    materialize_dimensions,
)
from hireloom.models.staging import posting_flags, read_staged
from hireloom.session import run_concurrently
from hireloom.sources.datasets import RAW_POSTINGS
from hireloom.storage.table import publish_scratch_table


def stage_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staging table: renamed columns, city and region, and the salary midpoint."""
    return publish_scratch_table(read_staged(spark, data_dir), "stage_postings")


def stage_posting_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's week, month, exact salary midpoint and flags for missing and fixed salaries."""
    return posting_flags(RAW_POSTINGS.read(spark, data_dir))


def dim_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the role dimension."""
    return publish_scratch_table(
        role_dimension(read_staged(spark, data_dir)), "dim_roles"
    )


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the location dimension."""
    return publish_scratch_table(
        location_dimension(read_staged(spark, data_dir)), "dim_location"
    )


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension."""
    return publish_scratch_table(
        date_dimension(read_staged(spark, data_dir)), "dim_dates"
    )


def dim_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the company dimension."""
    return publish_scratch_table(
        company_dimension(read_staged(spark, data_dir)), "dim_company"
    )


def fact_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table for the published marts, joining locations on city only."""
    staged = read_staged(spark, data_dir)
    return publish_scratch_table(
        facts.postings_fact(staged, *materialize_dimensions(staged)), "fact_postings"
    )


def fact_one_row_per_posting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table with exactly one row per posting and foreign keys to all four dimensions."""
    staged = read_staged(spark, data_dir)
    fact = facts.single_row_fact(
        staged, *materialize_dimensions(staged, company_dimension)
    )
    return publish_scratch_table(fact, "fact_one_row_per_posting")


def average_salary_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the average advertised salary per role as a temporary view, highest salary first."""
    return _create_session_view(
        "average_salary_by_role",
        views.AVERAGE_SALARY_BY_ROLE,
        read_staged(spark, data_dir),
    )


def average_salary_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the average advertised salary per role and region as a temporary view."""
    return _create_session_view(
        "average_salary_by_location",
        views.AVERAGE_SALARY_BY_LOCATION,
        read_staged(spark, data_dir),
    )


def _create_session_view(view_name: str, sql: str, staged: DataFrame) -> DataFrame:
    spark = staged.sparkSession
    roles, locations = run_concurrently(
        spark, lambda: role_dimension(staged), lambda: location_dimension(staged)
    )
    fact = facts.build_salary_fact(staged, roles, locations)
    mart = spark.sql(sql, fact_postings=fact, dim_roles=roles, dim_location=locations)
    mart.createOrReplaceTempView(view_name)
    return spark.table(view_name)

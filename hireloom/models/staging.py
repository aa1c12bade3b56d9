"""Staging models that convert the raw table to the schema used by all downstream models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.salary import exact_midpoint, midpoint
from hireloom.functions.text import extract_city, fill_missing_label, extract_region
from hireloom.sources.datasets import RAW_POSTINGS


def staged_postings(raw: DataFrame, *carried: str) -> DataFrame:
    """Derive role, city, region, salary midpoint and contract type, passing through any ``carried`` columns."""
    return raw.select(
        "id",
        F.col("job_title_short").alias("role"),
        "title",
        "company_name",
        "job_posted_date",
        extract_city().alias("city"),
        extract_region().alias("region"),
        F.col("salary_min").alias("minimum_salary"),
        F.col("salary_max").alias("maximum_salary"),
        midpoint().alias("salary_avg_year"),
        fill_missing_label("contract_type").alias("contract_type"),
        "description",
        "load_date",
        *carried,
    )


def read_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and stage a data directory's postings lazily, so Spark can prune unused columns."""
    return staged_postings(RAW_POSTINGS.read(spark, data_dir))


def posting_flags(raw: DataFrame) -> DataFrame:
    """Derive date parts and salary flags, so analysts can filter on the nulls that averages silently ignore."""
    return raw.select(
        F.col("id").alias("job_id"),
        F.weekofyear("job_posted_date").alias("week_posted"),
        F.month("job_posted_date").alias("month_posted"),
        exact_midpoint().alias("salary_mid"),
        F.expr("salary_min IS NULL OR salary_max IS NULL AS is_salary_missing"),
        F.expr("(salary_min = salary_max) IS TRUE AS is_fixed_salary"),
    )

"""Salary, hiring and company reports that run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hireloom.marts import companies, estimates, hiring, keywords, salaries
from hireloom.models.staging import read_staged, staged_postings
from hireloom.sources.datasets import POSTING_FEED, RAW_POSTINGS


def salary_range_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average, minimum and maximum advertised salary per role."""
    return salaries.range_by_role(read_staged(spark, data_dir))


def salary_percentiles_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact salary percentiles per role, which are less sensitive to outliers than an average."""
    return salaries.compute_percentiles_by_role(read_staged(spark, data_dir))


def salary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posting counts and average salary by role, region and contract type, with all subtotals."""
    return salaries.cube(read_staged(spark, data_dir))


def remote_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare remote and on-site salaries for each role."""
    return salaries.compute_remote_premium(read_staged(spark, data_dir))


def top_paid_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three highest-paying postings per role and region."""
    return salaries.get_top_paid_postings(read_staged(spark, data_dir))


def salary_by_location_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average salary by each posting's own region, alongside the published average."""
    return salaries.corrected_by_location(read_staged(spark, data_dir))


def remote_jobs_by_role_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count remote and on-site postings per role and region."""
    return hiring.remote_split(read_staged(spark, data_dir))


def hiring_trends_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per role and month."""
    return hiring.monthly_volume(read_staged(spark, data_dir))


def hiring_growth_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings per role for every week, with growth and a four-week moving average."""
    return hiring.compute_weekly_growth(read_staged(spark, data_dir))


def top_hiring_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten companies with the most postings for each role, and their market share."""
    return companies.rank_companies_by_postings(read_staged(spark, data_dir))


def company_hiring_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each company's hiring volume, locations, roles and salaries."""
    return companies.build_hiring_profiles(read_staged(spark, data_dir))


def approx_market_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct postings and companies per country, by load week and overall."""
    return estimates.estimate_market_size(POSTING_FEED.read(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate salary quartiles and the 90th percentile per country and role."""
    return estimates.estimate_salary_quantiles(POSTING_FEED.read(spark, data_dir))


def approx_frequent_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent companies (heavy hitters) in the search results."""
    return estimates.estimate_frequent_companies(POSTING_FEED.read(spark, data_dir))


def role_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the twenty terms most overrepresented in each role's descriptions relative to all roles."""
    return keywords.find_distinctive_terms(
        staged_postings(RAW_POSTINGS.read_spread(spark, data_dir))
    )

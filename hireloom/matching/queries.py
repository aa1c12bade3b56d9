"""Entity matching queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hireloom.matching.company_names import name_clusters
from hireloom.matching.job_families import title_families
from hireloom.matching.places import resolve_posting_locations
from hireloom.matching.reposts import count_monthly_vacancies, vacancies
from hireloom.sources.datasets import RAW_POSTINGS


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group postings that advertise the same vacancy under different ids."""
    return vacancies(RAW_POSTINGS.read(spark, data_dir))


def vacancy_trends_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each role's monthly postings into new vacancies and reposts."""
    return count_monthly_vacancies(RAW_POSTINGS.read(spark, data_dir))


def company_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve spelling variants of company names to one canonical name per employer."""
    return name_clusters(RAW_POSTINGS.read(spark, data_dir))


def discover_job_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group free-text job titles into families."""
    return title_families(RAW_POSTINGS.read(spark, data_dir))


def resolve_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each free-text location to one city and region."""
    return resolve_posting_locations(RAW_POSTINGS.read(spark, data_dir))

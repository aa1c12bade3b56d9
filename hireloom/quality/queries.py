"""Entry points that run data quality tests and audits against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hireloom.models.staging import read_staged
from hireloom.plans.star import STAR_MODELS, build_models
from hireloom.quality import distortions, loads, raw_tables
from hireloom.quality.star_tests import run_star_tests
from hireloom.sources.datasets import MIRROR_POSTINGS, POSTING_FEED, RAW_POSTINGS
from hireloom.storage.warehouse import create_scratch_warehouse


def star_schema_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema tables and return the failure count for each data quality test."""
    warehouse = create_scratch_warehouse(spark, RAW_POSTINGS, data_dir)
    build_models(
        warehouse, [model for model in STAR_MODELS if model.materialization == "table"]
    ).raise_on_failure()
    return run_star_tests(warehouse)


def load_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every daily load's row count and primary key."""
    return loads.compute_daily_counts(POSTING_FEED.read(spark, data_dir))


def duplicate_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids where keeping only the first record discards conflicting values."""
    return loads.find_conflicting_duplicates(POSTING_FEED.read(spark, data_dir))


def search_term_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between the postings returned by different search terms."""
    return loads.compute_term_overlap(POSTING_FEED.read(spark, data_dir))


def reconcile_raw_and_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw tables of the primary and mirror warehouses by id."""
    return raw_tables.reconcile(
        RAW_POSTINGS.read(spark, data_dir), MIRROR_POSTINGS.read(spark, data_dir)
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the raw table."""
    return raw_tables.profile_columns(RAW_POSTINGS.read(spark, data_dir))


def city_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities that appear in multiple regions and cause join fan-out in the fact table."""
    return distortions.find_city_fanout(read_staged(spark, data_dir))


def location_id_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map location keys built from the older mirror to those built from the current raw table."""
    return distortions.detect_location_key_drift(
        MIRROR_POSTINGS.read(spark, data_dir), RAW_POSTINGS.read(spark, data_dir)
    )


def salary_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag salaries that would silently distort the marts."""
    return distortions.find_salary_anomalies(read_staged(spark, data_dir))

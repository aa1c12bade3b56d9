"""Run each stream over all data in a data directory, writing to a new scratch folder."""

from pyspark.sql import DataFrame, SparkSession

from hireloom.models.dimensions import materialize_dimensions
from hireloom.models.staging import read_staged
from hireloom.sources.datasets import LANDING_FILES, POSTING_FEED
from hireloom.storage.scratch import scratch_folder
from hireloom.streaming import adverts, ingest, trends


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each job from incoming landing files exactly once, with its source metadata."""
    return ingest.landing_ingest(
        LANDING_FILES.stream(spark, data_dir), scratch_folder(spark, "stream")
    ).catch_up()


def stream_drop_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the at-least-once feed into a table with one row per record."""
    return ingest.exactly_once_records(
        POSTING_FEED.stream(spark, data_dir), scratch_folder(spark, "stream")
    ).catch_up()


def stream_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each advert's latest record into a raw table."""
    return ingest.latest_postings(
        POSTING_FEED.stream(spark, data_dir), scratch_folder(spark, "stream")
    ).catch_up()


def stream_fact_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming records with dimension keys from the latest build."""
    dimensions = materialize_dimensions(read_staged(spark, data_dir))
    feed = POSTING_FEED.stream(spark, data_dir)
    return ingest.build_fact_lookup_job(
        feed, scratch_folder(spark, "stream"), *dimensions
    ).catch_up()


def stream_hiring_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the count of distinct adverts per role and week."""
    return trends.weekly_adverts(
        POSTING_FEED.stream(spark, data_dir), scratch_folder(spark, "stream")
    ).catch_up()


def stream_rolling_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each role's average salary over a seven-day sliding window."""
    return trends.rolling_salary(
        POSTING_FEED.stream(spark, data_dir), scratch_folder(spark, "stream")
    ).catch_up()


def stream_salary_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track salary changes between consecutive observations of each advert."""
    return adverts.salary_changes(
        POSTING_FEED.stream(spark, data_dir), scratch_folder(spark, "stream")
    ).catch_up()


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each advert's observations into active periods, to distinguish relisted adverts from continuous ones."""
    return adverts.listing_spells(
        POSTING_FEED.stream(spark, data_dir), scratch_folder(spark, "stream")
    ).catch_up()

"""Entry points that run incremental loads and history queries on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hireloom.history import merges, snapshots, timelines
from hireloom.history.lasting_star import IncrementalStarSchema
from hireloom.models.dimensions import company_dimension
from hireloom.operators.dedupe import keep_first
from hireloom.sources.datasets import POSTING_FEED, RAW_POSTINGS
from hireloom.storage.table import publish_scratch_table, create_scratch_table
from hireloom.storage.warehouse import create_scratch_warehouse


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed by posting id, keeping the first record to arrive."""
    return keep_first(
        POSTING_FEED.read(spark, data_dir).drop("country"), ["id"], ["record_id"]
    )


def upsert_raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the raw table and label each row as inserted, updated or kept."""
    target = create_scratch_table(spark, "job_postings")
    target.create_if_absent(RAW_POSTINGS.schema, RAW_POSTINGS.path(data_dir))
    merges.upsert_into_raw(
        POSTING_FEED.read(spark, data_dir),
        target,
        create_scratch_table(spark, "quarantine"),
    )
    return target.read()


def backfill_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every load day, rerun the latest day as a nightly job would, and return all snapshots."""
    feed = POSTING_FEED.read(spark, data_dir)
    target = create_scratch_table(spark, "daily_snapshots")
    quarantine = create_scratch_table(spark, "quarantine")
    latest_day = snapshots.backfill_snapshots(feed, target, quarantine)
    snapshots.backfill_snapshots(feed, target, quarantine, latest_day, latest_day)
    return target.read()


def snapshot_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each daily snapshot with the previous one."""
    return snapshots.compute_churn(POSTING_FEED.read(spark, data_dir))


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each posting's title, salary and contract type."""
    return publish_scratch_table(
        timelines.build_scd2_history(POSTING_FEED.read(spark, data_dir)),
        "posting_history",
    )


def extend_company_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the feed's new companies to the company dimension, preserving existing surrogate keys."""
    dimension = create_scratch_table(spark, "company_keys")
    merges.init_company_dimension(
        company_dimension(RAW_POSTINGS.read(spark, data_dir)), dimension
    )
    merges.add_new_companies(POSTING_FEED.read(spark, data_dir), dimension)
    return dimension.read()


def update_star_incrementally(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a fact table and its four dimensions from the feed, preserving existing keys."""
    star = IncrementalStarSchema(create_scratch_warehouse(spark))
    star.start(RAW_POSTINGS.read(spark, data_dir))
    star.update(POSTING_FEED.read(spark, data_dir))
    dim_cols = (
        "role_id",
        "role",
        "company_id",
        "company_name",
        "location_id",
        "city",
        "region",
        "date_id",
        "date_day",
    )
    return star.read().select("job_id", *dim_cols, "salary_avg_year", "load_date")


def salary_mart_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average salary per role as of the end of each load day."""
    return timelines.salary_by_role_over_time(POSTING_FEED.read(spark, data_dir))


def advert_lifetimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each posting stays listed and how soon it is first ingested."""
    return timelines.compute_lifetimes(POSTING_FEED.read(spark, data_dir))


def open_adverts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open, newly opened and closed postings per country, role and day."""
    return timelines.count_open_adverts(POSTING_FEED.read(spark, data_dir))

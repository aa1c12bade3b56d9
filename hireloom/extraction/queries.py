"""Extraction jobs and reports that run on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from hireloom.extraction import replies, searches
from hireloom.extraction.land import assemble_searches, land_replies
from hireloom.loading.envelopes import parse_files
from hireloom.sources.datasets import API_REPLIES, LANDING_FILES, SEARCH_RUNS
from hireloom.sources.landing_folder import LandingFolder
from hireloom.storage.scratch import scratch_folder
from hireloom.storage.table import create_scratch_table


def land_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the search API responses to a new landing folder, and list each file with its posting ids."""
    folder = LandingFolder(spark, scratch_folder(spark, "landing"))
    land_replies(
        API_REPLIES.read(spark, data_dir),
        folder,
        create_scratch_table(spark, "landing_report"),
    )
    return parse_files(folder.read(), ["id"]).selectExpr(
        "file_path",
        "job_title_short",
        "country",
        "bigint(size(jobs)) AS job_count",
        "jobs.id AS job_ids",
    )


def search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each search can be landed, and which pages failed or are missing."""
    return assemble_searches(API_REPLIES.read(spark, data_dir)).drop("content")


def search_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each run into its searches, and flag those whose file a later search overwrites."""
    return searches.build_work_list(SEARCH_RUNS.read(spark, data_dir))


def pending_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List planned searches that have no landing file, so a restart can skip completed ones."""
    return searches.find_pending_searches(
        SEARCH_RUNS.read(spark, data_dir),
        LANDING_FILES.read(spark, data_dir),
        API_REPLIES.read(spark, data_dir),
    )


def search_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many pages each search needs, and how many postings the page cap excludes."""
    return replies.compute_search_coverage(API_REPLIES.read(spark, data_dir))


def search_result_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 500 results per country and title across runs."""
    return replies.get_latest_results(API_REPLIES.read(spark, data_dir))


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find result pages that need refetching after errors or interrupted runs."""
    return replies.find_pages_to_refetch(API_REPLIES.read(spark, data_dir))


def request_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count throttled, failed and unreadable requests per day and country."""
    return replies.compute_daily_request_health(API_REPLIES.read(spark, data_dir))

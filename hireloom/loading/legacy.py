"""Legacy flat records that predate the star schema: no primary key, no deduplication, and dates as strings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.functions.salary import tolerant_midpoint
from hireloom.functions.text import mentions_remote_work
from hireloom.loading.envelopes import explode_jobs, parse_files, unreadable_files
from hireloom.loading.snapshot import LANDING_ORDER
from hireloom.storage.scratch import materialize
from hireloom.storage.table import Table

PREVIEW_ROWS = 3


def flatten_records(files: DataFrame, report: Table) -> DataFrame:
    """Return one record per job, and overwrite ``report`` with the list of unreadable files."""
    jobs = parse_files(files).select(
        "*", F.posexplode_outer("jobs").alias("position", "job")
    )
    records = materialize(jobs.select(*LANDING_ORDER, "fault", *_record_columns()))
    report.replace(unreadable_files(records))
    return records.filter("position IS NOT NULL").drop(*LANDING_ORDER, "fault")


def preview_records(files: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` records in landing order."""
    first_jobs = (
        explode_jobs(parse_files(files)).orderBy(*LANDING_ORDER).limit(num_rows)
    )
    return first_jobs.select(*_record_columns())


def _record_columns() -> list[Column]:
    return [
        F.col("job.id").alias("job_id"),
        F.col("job.title").alias("job_title"),
        F.col("job.created").alias("job_posted_date"),
        F.col("job.company.display_name").alias("company_name"),
        F.col("job.location.display_name").alias("job_location"),
        tolerant_midpoint("job.salary_min", "job.salary_max").alias("salary_year_avg"),
        F.col("job.contract_time").alias("job_schedule_type"),
        mentions_remote_work("job.description").alias("job_work_from_home"),
    ]

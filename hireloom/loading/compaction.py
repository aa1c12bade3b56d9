"""Compact many small landing files into a single table of current jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.loading.envelopes import explode_jobs, parse_files, unreadable_files
from hireloom.operators.dedupe import keep_last_per_key
from hireloom.session import run_concurrently
from hireloom.storage.scratch import materialize
from hireloom.storage.table import Table


def current_files(parsed: DataFrame) -> DataFrame:
    """Return the latest readable file per name, breaking ties by greatest path, plus all unreadable files."""
    # Give each unreadable file its own deduplication key, so one pass finds both the latest and the unreadable files.
    candidates = parsed.withColumn("alone", F.expr("nvl2(fault, file_path, NULL)"))
    return keep_last_per_key(
        candidates, ["file_name", "alone"], ["landed_at", "file_path"]
    ).drop("alone")


def compact_landing(files: DataFrame, target: Table, report: Table) -> None:
    """Overwrite ``target`` with the jobs from the latest readable file per name, partitioned by country.

    Partition directories don't distinguish an empty country from a null one, so ``country_as_landed`` preserves
    the original value. Unreadable files are listed in ``report`` and never supersede a readable file.
    """
    deduplicated_files = materialize(current_files(parse_files(files).drop("content")))
    jobs = explode_jobs(deduplicated_files).selectExpr(
        "file_name",
        "position",
        "file_path",
        "country",
        "country AS country_as_landed",
        "job_title_short",
        "job.*",
    )
    run_concurrently(
        files.sparkSession,
        lambda: target.replace(jobs, partition_by="country"),
        lambda: report.replace(unreadable_files(deduplicated_files)),
    )

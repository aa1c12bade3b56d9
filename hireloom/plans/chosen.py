"""Selective refresh of searches in a landing folder that holds only the current file per search."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from hireloom.extraction.land import assemble_searches
from hireloom.extraction.replies import PAGE_CAP
from hireloom.extraction.searches import filter_replies
from hireloom.loading.envelopes import is_bad_date, parse_files
from hireloom.loading.snapshot import LANDING_ORDER, load_raw
from hireloom.operators.dedupe import keep_first, keep_last_per_key
from hireloom.plans.refresh import LANDING_REPORT_TABLE
from hireloom.plans.star import FACT, build_star
from hireloom.sources.landing_folder import LandingFolder
from hireloom.sources.schemas import TEXT, nullable_struct
from hireloom.storage.files import make_folder
from hireloom.storage.scratch import materialize
from hireloom.storage.table import Table
from hireloom.storage.warehouse import Warehouse

# File names don't include the run id, so a manifest tracks which run wrote each file.
MANIFEST_TABLE = "raw.landing_manifest"
_MANIFEST_SCHEMA = nullable_struct(file_name=TEXT, action=TEXT, run_id=LongType())


def refresh_chosen(
    replies: DataFrame,
    landing: LandingFolder,
    warehouse: Warehouse,
    load_timestamp: datetime,
    countries: Sequence[str] | None = None,
    titles: Sequence[str] | None = None,
    page_cap: int = PAGE_CAP,
) -> DataFrame:
    """Overwrite each selected search's file with its latest complete run, then reload and rebuild the star schema.

    Selected searches that produced no file are listed in the landing report. Returns one row per file in the
    folder, with its manifest action and the number of jobs, raw rows and fact rows it contributes.
    """
    searches = materialize(
        assemble_searches(filter_replies(replies, countries, titles), page_cap)
    )
    warehouse.table(LANDING_REPORT_TABLE).replace(searches.drop("content"))
    landed = searches.filter("landed").selectExpr(
        "substr(file_path, instr(file_path, '/') + 1) AS file_name",
        "bigint(substring_index(file_path, '/', 1)) AS run_id",
        "content",
    )
    overwrite_files(
        keep_last_per_key(landed, ["file_name"], ["run_id"]),
        landing,
        warehouse.table(MANIFEST_TABLE),
    )
    files = landing.read()
    load_raw(files, warehouse, load_timestamp)
    build_star(warehouse).raise_on_failure()
    return (
        warehouse.table(MANIFEST_TABLE)
        .read()
        .join(_count_file_contributions(files, warehouse.read_table(FACT)), "file_name")
    )


def overwrite_files(files: DataFrame, landing: LandingFolder, manifest: Table) -> None:
    """Write ``file_name, run_id, content`` rows as files and mark each file added, replaced or kept in the manifest."""
    make_folder(landing.spark, landing.path)
    manifest.create_if_absent(_MANIFEST_SCHEMA)
    existing = materialize(
        landing.read().selectExpr("file_path AS file_name", "true AS was_there")
    )
    written = landing.write(
        files.selectExpr("file_name AS file_path", "run_id", "content")
    )
    action = "CASE WHEN new_run IS NULL THEN 'kept' WHEN was_there THEN 'replaced' ELSE 'added' END AS action"
    previous_entries = existing.join(
        manifest.read().drop("action"), "file_name", "left"
    )
    merged_entries = previous_entries.join(
        written.toDF("file_name", "new_run"), "file_name", "full"
    )
    manifest.replace(
        merged_entries.selectExpr(
            "file_name", action, "coalesce(new_run, run_id) AS run_id"
        )
    )


def _count_file_contributions(files: DataFrame, fact: DataFrame) -> DataFrame:
    parsed = materialize(
        parse_files(files, ["id", "created"]).select("file_path", "jobs")
    )
    jobs = parsed.select("file_path", F.posexplode("jobs").alias("position", "job"))
    valid_jobs = jobs.filter(F.isnotnull("job.id") & ~is_bad_date(F.col("job.created")))
    loaded_counts = (
        keep_first(
            valid_jobs.select(F.col("job.id").alias("job_id"), *LANDING_ORDER),
            ["job_id"],
            LANDING_ORDER,
        )
        .join(fact.groupBy("job_id").count(), "job_id")
        .groupBy("file_path")
        .agg(F.count("*").alias("postings_loaded"), F.sum("count").alias("fact_rows"))
    )
    job_counts = parsed.select(
        "file_path", F.array_size("jobs").cast("bigint").alias("job_count")
    )
    return (
        job_counts.join(loaded_counts, "file_path", "left")
        .fillna(0)
        .withColumnRenamed("file_path", "file_name")
    )

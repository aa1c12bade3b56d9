"""Strict load: each run's folder is loaded as a separate, all-or-nothing snapshot."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hireloom.loading.envelopes import is_bad_date, parse_files, posting_columns
from hireloom.loading.snapshot import LANDING_ORDER, load_date_column
from hireloom.operators.dedupe import keep_first
from hireloom.operators.lookup import Lookup
from hireloom.session import run_concurrently
from hireloom.sources.schemas import RAW_COLUMNS
from hireloom.storage.scratch import materialize
from hireloom.storage.table import Table

# There are many runs and most are small, so partition by run id range rather than by run.
RUN_IDS_PER_PARTITION = 1_000_000

_FAULT_COUNTS = [
    "count(fault) AS bad_files",
    "count_if(null_id) AS null_ids",
    "count_if(bad_date) AS bad_dates",
]


def load_runs_strictly(
    files: DataFrame, snapshots: Table, invalid_files: Table, load_timestamp: datetime
) -> DataFrame:
    """Write a snapshot for every valid run and return each run's counts and status.

    Any unreadable file, null id or invalid date rejects the run. Its previous snapshot is retained, and
    the failing files are recorded in ``invalid_files``. All runs are validated and written together from
    one materialized copy, so a file that changes during the load can't bypass validation.
    """
    spark = files.sparkSession
    flagged_jobs = materialize(_flag_job_errors(files))
    errors_by_file = flagged_jobs.filter(
        "fault IS NOT NULL OR null_id OR bad_date"
    ).groupBy("run_id", "file_path", "fault")
    run_summaries, _ = run_concurrently(
        spark,
        lambda: materialize(_summarize_run_validation(flagged_jobs)),
        lambda: invalid_files.replace(
            errors_by_file.agg(*map(F.expr, _FAULT_COUNTS)).drop("bad_files")
        ),
    )
    valid_run_ids = run_summaries.filter("status = 'loaded'").select("run_id")
    _replace_snapshots(
        snapshots,
        valid_run_ids,
        flagged_jobs.filter("position IS NOT NULL"),
        load_timestamp,
    )
    return run_summaries


def read_snapshot(snapshots: Table, run_id: int) -> DataFrame:
    """Return the raw table from a run's last successful load, scanning only that run's partition."""
    partition = snapshots.read().filter(
        F.col("run_range") == _run_id_bucket(F.lit(run_id))
    )
    return partition.filter(F.col("run_id") == run_id).select(*RAW_COLUMNS)


def _replace_snapshots(
    snapshots: Table, run_ids: DataFrame, jobs: DataFrame, load_timestamp: datetime
) -> None:
    """Upsert the given runs' snapshots, rewriting only the folders that contain their previous snapshots."""
    run_lookup, run_ranges = run_concurrently(
        jobs.sparkSession,
        lambda: Lookup(run_ids, ["run_id"], nulls_match=True),
        lambda: {
            run_range
            for (run_range,) in run_ids.select(_run_id_bucket("run_id"))
            .distinct()
            .collect()
        },
    )
    deduplicated = keep_first(
        run_lookup.join(jobs, "left_semi", spread_by="file_path"),
        ["id", "run_id"],
        LANDING_ORDER,
    )
    rows = deduplicated.withColumns(
        {
            "load_date": load_date_column(load_timestamp),
            "run_range": _run_id_bucket("run_id"),
        }
    ).select("run_range", "run_id", *RAW_COLUMNS)
    stale_folders = []
    if version := snapshots.current():
        folder = F.regexp_extract(F.input_file_name(), "([^/]+/[^/]+)/[^/]+$", 1).alias(
            "folder"
        )
        stored_runs = (
            snapshots.read(version)
            .filter(F.col("run_range").isin(run_ranges))
            .select("run_id", folder)
            .distinct()
        )
        stale_folders = [
            row.folder
            for row in run_lookup.join(stored_runs, "left_semi")
            .select("folder")
            .distinct()
            .collect()
        ]
    if stale_folders:
        existing_rows = snapshots.read(replace(version, folders=stale_folders))
        rows = rows.unionByName(
            run_lookup.join(existing_rows, "left_anti", spread_by="id")
        )
    snapshots.append(rows, superseding=stale_folders, partition_by="run_range")


def _run_id_bucket(run_id: Column | str) -> Column:
    return F.zeroifnull(F.call_function("div", run_id, F.lit(RUN_IDS_PER_PARTITION)))


def _flag_job_errors(files: DataFrame) -> DataFrame:
    """Return one row per job with error flags, plus a row with a null ``position`` for each file without jobs."""
    jobs = parse_files(files).select(
        "*", F.posexplode_outer("jobs").alias("position", "job")
    )
    return jobs.select(
        "run_id",
        *LANDING_ORDER,
        "fault",
        F.expr("position IS NOT NULL AND job.id IS NULL AS null_id"),
        is_bad_date(F.col("job.created")).alias("bad_date"),
        *posting_columns(),
    )


def _summarize_run_validation(flagged_jobs: DataFrame) -> DataFrame:
    count_exprs = [
        "count_if(coalesce(position, 0) = 0) AS files",
        "count(position) AS jobs",
        "count(DISTINCT id) AS ids",
    ]
    run_counts = flagged_jobs.groupBy("run_id").agg(
        *map(F.expr, count_exprs + _FAULT_COUNTS)
    )
    return run_counts.withColumn(
        "faultless", F.expr("bad_files + null_ids + bad_dates = 0")
    ).selectExpr(
        "run_id",
        "files",
        "bad_files",
        "jobs",
        "null_ids",
        "bad_dates",
        "if(faultless, 'loaded', 'refused') AS status",
        "if(faultless, ids, 0) AS rows_loaded",
    )

"""Load jobs and landing reports that run against a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.functions.dates import parse_iso
from hireloom.loading import audit, export, legacy
from hireloom.loading.compaction import compact_landing
from hireloom.loading.snapshot import (
    LANDING_ORDER,
    load_current,
    load_mirror,
    load_raw,
    validate_jobs,
)
from hireloom.loading.strict import load_runs_strictly
from hireloom.sources.datasets import LANDING_FILES, MIRROR_POSTINGS, POSTING_FEED
from hireloom.sources.landing_folder import LandingFolder
from hireloom.storage.scratch import scratch_folder
from hireloom.storage.table import create_scratch_table
from hireloom.storage.warehouse import RAW_TABLE, create_scratch_warehouse

# Default load timestamp, fixed so that query results are reproducible.
LOAD_TIMESTAMP = datetime(2027, 1, 4)


def load_raw_snapshot(
    spark: SparkSession, data_dir: str, load_timestamp: datetime = LOAD_TIMESTAMP
) -> DataFrame:
    """Load the landing files into a new warehouse and return its raw table."""
    warehouse = create_scratch_warehouse(spark)
    load_raw(
        LandingFolder.unpack(LANDING_FILES.read_spread(spark, data_dir)).read(),
        warehouse,
        load_timestamp,
    )
    return warehouse.read_table(RAW_TABLE)


def load_current_snapshot(
    spark: SparkSession, data_dir: str, load_timestamp: datetime = LOAD_TIMESTAMP
) -> DataFrame:
    """Load only the latest landing file per search into a new warehouse and return its raw table."""
    warehouse = create_scratch_warehouse(spark)
    load_current(LANDING_FILES.read_spread(spark, data_dir), warehouse, load_timestamp)
    return warehouse.read_table(RAW_TABLE)


def load_mirror_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the mirror's pre-populated raw table from the landing files and return the result."""
    mirror = create_scratch_warehouse(spark, MIRROR_POSTINGS, data_dir)
    load_mirror(
        LandingFolder.unpack(LANDING_FILES.read_spread(spark, data_dir)).read(), mirror
    )
    return mirror.read_table(RAW_TABLE)


def load_all_or_nothing(
    spark: SparkSession, data_dir: str, load_timestamp: datetime = LOAD_TIMESTAMP
) -> DataFrame:
    """Load each run as a separate snapshot or reject it entirely, and return the status of each run."""
    snapshots = create_scratch_table(spark, "run_snapshots")
    invalid_files = create_scratch_table(spark, "offending_files")
    return load_runs_strictly(
        LANDING_FILES.read_spread(spark, data_dir),
        snapshots,
        invalid_files,
        load_timestamp,
    )


def load_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files and jobs that a load would quarantine, without loading anything."""
    validated = validate_jobs(LANDING_FILES.read_spread(spark, data_dir))
    return validated.filter("reason IS NOT NULL").select(
        *LANDING_ORDER, "reason", "id", "created"
    )


def flatten_legacy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landing files into records with a tolerant salary and a work-from-home flag."""
    return legacy.flatten_records(
        LANDING_FILES.read_spread(spark, data_dir),
        create_scratch_table(spark, "unreadable_files"),
    )


def preview_legacy_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first three flattened records."""
    return legacy.preview_records(LANDING_FILES.read(spark, data_dir))


def landing_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report any data quality issues in each landing file."""
    return audit.audit_files(LANDING_FILES.read_spread(spark, data_dir))


def landing_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the time since each search last landed any jobs."""
    return audit.compute_search_freshness(LANDING_FILES.read(spark, data_dir))


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types observed in job records, to show what the declared schema drops."""
    return audit.build_field_inventory(LANDING_FILES.read_spread(spark, data_dir))


def compact_current_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the latest readable file per file name into one table and return its jobs."""
    target = create_scratch_table(spark, "current_landing")
    compact_landing(
        LANDING_FILES.read_spread(spark, data_dir),
        target,
        create_scratch_table(spark, "unreadable_files"),
    )
    lineage_columns = [
        "file_name",
        "position",
        "file_path",
        "country_as_landed AS country",
        "job_title_short",
    ]
    return target.read().selectExpr(*lineage_columns, "id", "title", "created")


def export_landing_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed as JSON envelopes of 50 jobs, then read them back and summarize each one."""
    export_dir = scratch_folder(spark, "envelopes")
    export.export_envelopes(POSTING_FEED.read(spark, data_dir), export_dir)
    return export.read_envelopes(spark, export_dir).select(
        "country",
        "job_title_short",
        "page",
        F.size("jobs").cast("bigint").alias("job_count"),
        F.col("jobs.id").alias("job_ids"),
        F.array_max(F.transform("jobs.created", parse_iso)).alias("newest_posted"),
    )

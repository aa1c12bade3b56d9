"""Snapshot load: overwrite a warehouse's raw table with the jobs in the landing files."""

import logging
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hireloom.loading.checks import check_primary_key
from hireloom.loading.compaction import current_files
from hireloom.loading.envelopes import is_bad_date, parse_files, posting_columns
from hireloom.operators.dedupe import keep_first
from hireloom.session import session_settings, run_concurrently
from hireloom.sources.schemas import MIRROR_POSTINGS, RAW_POSTINGS
from hireloom.storage.scratch import materialize
from hireloom.storage.table import Check, Labels
from hireloom.storage.warehouse import RAW_TABLE, Warehouse

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "raw.quarantine"

# The order in which jobs landed. Among jobs with the same id, the first determines the posting's role.
LANDING_ORDER = ["file_path", "position"]

# When packing files into partitions, Spark estimates the cost of opening a file at 4 MB. JSON parsing is far
# slower than reading, and that default would create a task and a scratch file for every few landing files.
_OPEN_COST = "spark.sql.files.openCostInBytes"
_LANDING_OPEN_COST = "128k"


@dataclass(frozen=True)
class LoadSummary:
    rows_loaded: int
    repeats_dropped: int
    quarantined_files: int
    quarantined_jobs: int


def load_date_column(load_timestamp: datetime) -> Column:
    """Return a timezone-naive ``load_date`` literal for the whole run, so that reruns are reproducible."""
    return F.lit(load_timestamp.replace(tzinfo=None).isoformat()).cast("timestamp_ntz")


def validate_jobs(files: DataFrame) -> DataFrame:
    """Return one flattened row per job or unreadable file, with a rejection ``reason`` on invalid rows."""
    return _validate_parsed_jobs(parse_files(files))


def load_raw(
    files: DataFrame,
    warehouse: Warehouse,
    stamp: datetime,
    labels: Labels | None = None,
    check: Check | None = None,
) -> LoadSummary:
    """Load the main warehouse's twelve-column raw table. ``check`` runs after the primary key and row count checks."""
    literal_columns = {"load_date": load_date_column(stamp)}
    return _load(
        validate_jobs(files),
        LANDING_ORDER,
        warehouse,
        RAW_POSTINGS,
        literal_columns,
        labels,
        check,
    )


def load_current(
    files: DataFrame, warehouse: Warehouse, stamp: datetime
) -> LoadSummary:
    """Load the raw table from each search's latest readable file, dropping delisted postings and applying updates.

    Jobs are deduplicated by id, keeping the first by file name regardless of which run it came from.
    """
    jobs = _validate_parsed_jobs(current_files(parse_files(files).drop("content")))
    return _load(
        jobs,
        ["file_name", "position"],
        warehouse,
        RAW_POSTINGS,
        {"load_date": load_date_column(stamp)},
    )


def load_mirror(files: DataFrame, warehouse: Warehouse) -> LoadSummary:
    """Load a mirror warehouse's raw table, which has 32-bit salaries and no link or load timestamp."""
    return _load(validate_jobs(files), LANDING_ORDER, warehouse, MIRROR_POSTINGS, {})


def _validate_parsed_jobs(parsed: DataFrame) -> DataFrame:
    jobs = parsed.select("*", F.posexplode_outer("jobs").alias("position", "job"))
    job_error = F.when(F.isnull("job.id"), "null_id").when(
        is_bad_date(F.col("job.created")), "bad_date"
    )
    return jobs.filter("fault IS NOT NULL OR position IS NOT NULL").select(
        "file_name",
        *LANDING_ORDER,
        F.coalesce("fault", job_error).alias("reason"),
        "job.created",
        *posting_columns()
    )


def _load(
    jobs: DataFrame,
    order: list[str],
    warehouse: Warehouse,
    schema: StructType,
    literal_columns: dict[str, Column],
    labels: Labels | None = None,
    check: Check | None = None,
) -> LoadSummary:
    """Quarantine invalid rows, keep the first job per id, and publish the table if its checks pass."""
    spark = warehouse.spark
    table = warehouse.table(RAW_TABLE)
    table.create_if_absent(schema)
    # Materialize to parse the JSON only once. Partition by validity so the quarantine write scans only invalid rows.
    with _override_open_cost(spark, _LANDING_OPEN_COST):
        validated = materialize(
            jobs.withColumn("faulty", F.isnotnull("reason")), partition_by="faulty"
        )
    summary, _ = run_concurrently(
        spark,
        lambda: _summarize(validated),
        lambda: warehouse.table(QUARANTINE_TABLE).replace(
            validated.filter("faulty").drop("faulty")
        ),
    )

    def validate_output(output: DataFrame) -> None:
        check_primary_key(output, "id", summary.rows_loaded)
        if check:
            check(output)

    postings = keep_first(
        validated.filter("NOT faulty").drop("faulty"), ["id"], order
    ).withColumns(literal_columns)
    # A decompressed scratch file is enough input for a whole task, so limit each sort task to one file.
    with _override_open_cost(
        spark, spark.conf.get("spark.sql.files.maxPartitionBytes")
    ):
        table.replace(postings.to(schema), validate_output, labels=labels)
    warehouse.register_table(RAW_TABLE)
    log.info("%s into %s", summary, table.path)
    return summary


def _override_open_cost(spark: SparkSession, size: str) -> AbstractContextManager[None]:
    """Temporarily set the file open cost to ``size``, unless the session already configures it."""
    return session_settings(
        spark, {} if spark.conf.get(_OPEN_COST, None) else {_OPEN_COST: size}
    )


def _summarize(validated: DataFrame) -> LoadSummary:
    totals = validated.selectExpr(
        "if(reason IS NULL, id, NULL) AS id", "reason", "position"
    ).selectExpr(
        "count(DISTINCT id)",
        "count(id) - count(DISTINCT id)",
        "count_if(position IS NULL)",
        "count_if(position IS NOT NULL AND reason IS NOT NULL)",
    )
    return LoadSummary(*totals.first())

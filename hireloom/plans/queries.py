"""Build and refresh entry points that read a data directory and write to a new scratch warehouse."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hireloom.errors import JobInterrupted
from hireloom.loading.compaction import current_files
from hireloom.loading.envelopes import parse_files
from hireloom.loading.queries import LOAD_TIMESTAMP
from hireloom.loading.snapshot import load_current
from hireloom.operators.lookup import join_lookups, build_lookups
from hireloom.plans import star
from hireloom.plans.chosen import MANIFEST_TABLE, overwrite_files, refresh_chosen
from hireloom.plans.dictionary import build_data_dictionary
from hireloom.plans.refresh import (
    LOAD_STEP,
    STEPS,
    ResumableRefresh,
    refresh_mirror,
    refresh_warehouse,
)
from hireloom.sources.datasets import API_REPLIES, LANDING_FILES, RAW_POSTINGS
from hireloom.sources.landing_folder import LandingFolder
from hireloom.storage.scratch import materialize, scratch_folder
from hireloom.storage.warehouse import RAW_TABLE, Warehouse, create_scratch_warehouse

# The most frequently refreshed searches.
HOME_COUNTRIES = ("gb",)
CORE_TITLES = ("data engineer", "data scientist", "data analyst", "software engineer")


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all seven models and return the stored fact table joined to its dimensions."""
    warehouse = _build_warehouse(spark, data_dir)
    dimensions = build_lookups(
        (warehouse.read_table(star.ROLES), ["role_id"]),
        (warehouse.read_table(star.LOCATIONS), ["location_id"]),
        (warehouse.read_table(star.DATES).select("date_id", "date_day"), ["date_id"]),
    )
    return join_lookups(warehouse.read_table(star.FACT), "job_id", dimensions).select(
        "job_id",
        "role_id",
        "role",
        "location_id",
        "city",
        "region",
        "date_id",
        "date_day",
        "salary_avg_year",
    )


def rebuild_downstream_models(
    spark: SparkSession, data_dir: str, select: str = "dim_location"
) -> DataFrame:
    """Run a full build, rebuild the selected model and its downstream models, and report on all seven."""
    warehouse = _build_warehouse(spark, data_dir)
    rebuilt = star.build_star(warehouse, select).raise_on_failure().built
    row_counts = [
        _row_count(
            model.read(warehouse),
            model=model.name,
            materialization=model.materialization,
            rebuilt=model.name in rebuilt,
        )
        for model in star.STAR_MODELS
    ]
    return reduce(DataFrame.union, row_counts)


def warehouse_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build and return a data dictionary of each model's inputs, row count and columns."""
    return build_data_dictionary(_build_warehouse(spark, data_dir))


def full_refresh_warehouse(
    spark: SparkSession, data_dir: str, load_timestamp: datetime = LOAD_TIMESTAMP
) -> DataFrame:
    """Run the landing, load and build steps, and return the union of both salary marts."""
    warehouse = create_scratch_warehouse(spark)
    landing = LandingFolder.unpack(LANDING_FILES.read_spread(spark, data_dir))
    refresh_warehouse(
        API_REPLIES.read(spark, data_dir), landing, warehouse, load_timestamp
    )
    return _union_salary_marts(warehouse)


def refresh_chosen_searches(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] = HOME_COUNTRIES,
    titles: Sequence[str] = CORE_TITLES,
) -> DataFrame:
    """Refresh the selected searches in a compacted landing folder and return row counts per file."""
    warehouse = create_scratch_warehouse(spark)
    landing = LandingFolder(spark, scratch_folder(spark, "landing"), pattern="*")
    latest_files = current_files(
        parse_files(LANDING_FILES.read_spread(spark, data_dir), []).drop("jobs")
    )
    overwrite_files(
        latest_files.filter("fault IS NULL"), landing, warehouse.table(MANIFEST_TABLE)
    )
    return refresh_chosen(
        API_REPLIES.read(spark, data_dir),
        landing,
        warehouse,
        LOAD_TIMESTAMP,
        countries,
        titles,
    )


def serve_marts_during_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild from a new snapshot, reading the marts while paused before the fact table and again on completion."""
    warehouse = _build_warehouse(spark, data_dir)
    load_current(LANDING_FILES.read_spread(spark, data_dir), warehouse, LOAD_TIMESTAMP)
    deferred = star.get_downstream_models("fact_postings")
    star.build_models(
        warehouse, [model for model in star.STAR_MODELS if model not in deferred]
    ).raise_on_failure()

    reopened = Warehouse(spark, warehouse.root)
    marts_during_rebuild = materialize(
        _union_salary_marts(reopened).selectExpr("'stopped' AS moment", "*")
    )
    star.finish_build(reopened).raise_on_failure()
    return marts_during_rebuild.union(
        _union_salary_marts(reopened).selectExpr("'finished'", "*")
    )


def full_refresh_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the API responses in an empty folder, load them into a mirror warehouse and return its raw table."""
    mirror = create_scratch_warehouse(spark)
    refresh_mirror(
        API_REPLIES.read(spark, data_dir),
        LandingFolder(spark, scratch_folder(spark, "landing")),
        mirror,
    )
    return mirror.read_table(RAW_TABLE)


def resume_stopped_refresh(
    spark: SparkSession, data_dir: str, interrupt_at: str = "fact_postings"
) -> DataFrame:
    """Interrupt a refresh at the given step, resume it and report which attempt published each step."""
    steps = list(STEPS)
    interrupted_steps = steps[steps.index(interrupt_at) :]

    def simulate_interruption(step: str) -> None:
        if step in interrupted_steps:
            raise JobInterrupted(step)

    root = scratch_folder(spark, "warehouse")
    landing = LandingFolder.unpack(LANDING_FILES.read_spread(spark, data_dir))
    with suppress(JobInterrupted):
        ResumableRefresh(Warehouse(spark, root), "rehearsal").run(
            landing, LOAD_TIMESTAMP, simulate_interruption
        )

    warehouse = Warehouse(spark, root)
    refresh = ResumableRefresh(warehouse, "rehearsal")
    refresh.run(landing, LOAD_TIMESTAMP)
    outputs = {LOAD_STEP: warehouse.read_table(RAW_TABLE)} | {
        m.name: m.read(warehouse) for m in star.STAR_MODELS
    }
    row_counts = [
        _row_count(
            outputs[step], step=step, position=steps.index(step) + 1, attempt=attempt
        )
        for step, attempt in refresh.finished_steps().items()
    ]
    return reduce(DataFrame.union, row_counts)


def _build_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, RAW_POSTINGS, data_dir)
    star.build_star(warehouse).raise_on_failure()
    return warehouse


def _union_salary_marts(warehouse: Warehouse) -> DataFrame:
    by_role = warehouse.read_view(star.SALARY_BY_ROLE).selectExpr(
        "'by_role' AS mart", "roles AS role", "string(NULL) AS region", "average_salary"
    )
    return by_role.union(
        warehouse.read_view(star.SALARY_BY_LOCATION).selectExpr("'by_location'", "*")
    )


def _row_count(df: DataFrame, **labels: Any) -> DataFrame:
    label_columns = [F.lit(value).alias(name) for name, value in labels.items()]
    return df.select(*label_columns, F.count("*").alias("row_count"))

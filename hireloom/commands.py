"""CLI command handlers. Each opens the given directories, runs one job, and prints the result."""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from hireloom.catalogue import all_queries
from hireloom.errors import CheckFailed, JobFailed
from hireloom.extraction.land import land_replies
from hireloom.extraction.replies import PAGE_CAP
from hireloom.extraction.searches import filter_replies
from hireloom.history.lasting_star import IncrementalStarSchema
from hireloom.history.merges import (
    add_new_companies,
    upsert_into_raw,
    init_company_dimension,
)
from hireloom.history.snapshots import backfill_snapshots
from hireloom.history.timelines import build_scd2_history
from hireloom.learning import salary_jobs
from hireloom.learning.role_model import classify_roles
from hireloom.learning.splits import TEST_FROM
from hireloom.loading import legacy, snapshot
from hireloom.loading.compaction import compact_landing
from hireloom.loading.envelopes import parse_files, unreadable_files
from hireloom.loading.export import export_envelopes
from hireloom.loading.strict import load_runs_strictly
from hireloom.models.dimensions import company_dimension
from hireloom.plans import chosen, extras, star
from hireloom.plans import refresh as refreshes
from hireloom.plans.dictionary import build_data_dictionary
from hireloom.quality.star_tests import run_star_tests
from hireloom.sources.datasets import (
    API_REPLIES,
    LANDING_FILES,
    POSTING_FEED,
    RAW_POSTINGS,
)
from hireloom.sources.landing_folder import LandingFolder
from hireloom.storage.files import require_path
from hireloom.storage.table import Table
from hireloom.storage.warehouse import RAW_TABLE, Warehouse
from hireloom.streaming import adverts, ingest, trends

_FEED_STREAMS = {
    "drop-redeliveries": ingest.exactly_once_records,
    "upsert-latest": ingest.latest_postings,
    "hiring-trends": trends.weekly_adverts,
    "rolling-salary": trends.rolling_salary,
    "salary-changes": adverts.salary_changes,
    "listing-spells": adverts.listing_spells,
}
STREAMS = ["landing-ingest", "fact-lookup", *_FEED_STREAMS]

MODELS = [*star.STAR_MODELS, *extras.EXTRA_MODELS]


def land(
    spark: SparkSession,
    data: str,
    landing: str,
    report: str,
    page_cap: int = PAGE_CAP,
    countries: Sequence[str] | None = None,
    titles: Sequence[str] | None = None,
) -> None:
    """Write the search API responses as landing files."""
    replies = filter_replies(API_REPLIES.read(spark, data), countries, titles)
    print(
        land_replies(
            replies, LandingFolder(spark, landing), Table(spark, report), page_cap
        )
    )


def restore(spark: SparkSession, data: str, landing: str) -> None:
    """Restore archived landing files to a landing folder."""
    print(
        f"restored {LandingFolder.unpack(LANDING_FILES.read_spread(spark, data), landing).path}"
    )


def attach(spark: SparkSession, data: str, warehouse: str) -> None:
    """Initialize a warehouse from an existing raw table without copying its data."""
    raw_table = Warehouse(spark, warehouse).table(RAW_TABLE)
    if raw_table.current():
        raise JobFailed(f"{warehouse} already has a raw table")
    require_path(spark, RAW_POSTINGS.path(data))
    raw_table.create_if_absent(RAW_POSTINGS.schema, RAW_POSTINGS.path(data))
    _print_row_count(raw_table)


def load(
    spark: SparkSession, landing: str, warehouse: str, stamp: datetime | None = None
) -> None:
    """Overwrite a warehouse's raw table with the postings in the landing folder."""
    print(
        snapshot.load_raw(
            LandingFolder(spark, landing).read(),
            Warehouse(spark, warehouse),
            stamp or _now(),
        )
    )


def load_current(
    spark: SparkSession, landing: str, warehouse: str, stamp: datetime | None = None
) -> None:
    """Overwrite a warehouse's raw table with the postings in each search's latest landing file."""
    print(
        snapshot.load_current(
            LandingFolder(spark, landing).read(),
            Warehouse(spark, warehouse),
            stamp or _now(),
        )
    )


def load_mirror(spark: SparkSession, landing: str, warehouse: str) -> None:
    """Overwrite a mirror warehouse's ten-column raw table with the postings in the landing folder."""
    print(
        snapshot.load_mirror(
            LandingFolder(spark, landing).read(), Warehouse(spark, warehouse)
        )
    )


def load_strict(
    spark: SparkSession, landing: str, warehouse: str, stamp: datetime | None = None
) -> None:
    """Load each run as a separate snapshot, rejecting runs with any validation error."""
    target = Warehouse(spark, warehouse)
    snapshots = target.table("raw.run_snapshots")
    invalid_files = target.table("raw.offending_files")
    run_statuses = load_runs_strictly(
        LandingFolder(spark, landing).read(), snapshots, invalid_files, stamp or _now()
    )
    run_statuses.groupBy("status").count().show()
    invalid_files.read().show(truncate=False)


def build(spark: SparkSession, warehouse: str, select: str = "stage_postings") -> None:
    """Build the star schema, or one model and its downstream models."""
    _raise_on_failure(star.build_star(Warehouse(spark, warehouse), select))


def finish_build(spark: SparkSession, warehouse: str) -> None:
    """Build only the models that are missing or older than their inputs."""
    _raise_on_failure(star.finish_build(Warehouse(spark, warehouse)))


def build_extras(spark: SparkSession, warehouse: str, select: str = "") -> None:
    """Build the extra models outside the star schema, or one of them and its downstream models."""
    _raise_on_failure(extras.build_extras(Warehouse(spark, warehouse), select))


def test(spark: SparkSession, warehouse: str) -> None:
    """Run data quality tests on the stored star schema, and fail unless all of them pass."""
    results = run_star_tests(Warehouse(spark, warehouse)).collect()
    for result in results:
        print(
            f"{'pass' if result.passed else 'FAIL'}  {result.test_name}: {result.failures} failures"
        )
    if failed_tests := [result.test_name for result in results if not result.passed]:
        raise CheckFailed(", ".join(failed_tests))
    print("all tests passed")


def show(spark: SparkSession, warehouse: str, model: str, rows: int = 20) -> None:
    """Show the first rows of a built model."""
    star.get_model(model, MODELS).read(Warehouse(spark, warehouse)).show(
        rows, truncate=40
    )


def describe(spark: SparkSession, warehouse: str, rows: int = 100) -> None:
    """Show the inputs, size and columns of each model in the stored star schema."""
    build_data_dictionary(Warehouse(spark, warehouse)).show(rows, truncate=False)


def refresh(
    spark: SparkSession,
    data: str,
    landing: str,
    warehouse: str,
    stamp: datetime | None = None,
    page_cap: int = PAGE_CAP,
    countries: Sequence[str] | None = None,
    titles: Sequence[str] | None = None,
) -> None:
    """Land, load and build in one run."""
    replies = filter_replies(API_REPLIES.read(spark, data), countries, titles)
    target = Warehouse(spark, warehouse)
    refreshes.refresh_warehouse(
        replies, LandingFolder(spark, landing), target, stamp or _now(), page_cap
    )
    print(f"refreshed {target.root}")


def refresh_chosen(
    spark: SparkSession,
    data: str,
    landing: str,
    warehouse: str,
    stamp: datetime | None = None,
    page_cap: int = PAGE_CAP,
    countries: Sequence[str] | None = None,
    titles: Sequence[str] | None = None,
) -> None:
    """Overwrite the selected searches' files in a landing folder with one file per search, then load and build."""
    replies = API_REPLIES.read(spark, data)
    folder = LandingFolder(spark, landing)
    target = Warehouse(spark, warehouse)
    files = chosen.refresh_chosen(
        replies, folder, target, stamp or _now(), countries, titles, page_cap
    )
    files.filter("action != 'kept'").show(truncate=False)


def refresh_mirror(
    spark: SparkSession,
    data: str,
    landing: str,
    warehouse: str,
    page_cap: int = PAGE_CAP,
    countries: Sequence[str] | None = None,
    titles: Sequence[str] | None = None,
) -> None:
    """Land and load a mirror warehouse in one run."""
    replies = filter_replies(API_REPLIES.read(spark, data), countries, titles)
    target = Warehouse(spark, warehouse)
    refreshes.refresh_mirror(replies, LandingFolder(spark, landing), target, page_cap)
    print(f"refreshed {target.root}")


def resume(
    spark: SparkSession,
    landing: str,
    warehouse: str,
    refresh_id: str,
    stamp: datetime | None = None,
) -> None:
    """Load and build, skipping steps completed by an earlier attempt at the same refresh."""
    refresh_job = refreshes.ResumableRefresh(Warehouse(spark, warehouse), refresh_id)
    refresh_job.run(LandingFolder(spark, landing), stamp or _now())
    for step, attempt in refresh_job.finished_steps().items():
        print(f"{step}: published by attempt {attempt}")


def preview(spark: SparkSession, landing: str, rows: int = legacy.PREVIEW_ROWS) -> None:
    """Show the first flattened records in the landing folder, and any unreadable files."""
    files = LandingFolder(spark, landing).read()
    legacy.preview_records(files, rows).show(rows, truncate=40)
    unreadable_files(parse_files(files, [])).show(truncate=False)


def compact(spark: SparkSession, landing: str, warehouse: str) -> None:
    """Compact the latest landing file for each file name into one table."""
    target = Warehouse(spark, warehouse)
    compacted_table = target.table("raw.current_landing")
    compact_landing(
        LandingFolder(spark, landing).read(),
        compacted_table,
        target.table("raw.unreadable_files"),
    )
    _print_row_count(compacted_table)


def export(spark: SparkSession, data: str, output: str) -> None:
    """Write the feed's records to a new directory as JSON envelopes."""
    export_envelopes(POSTING_FEED.read(spark, data), output)
    print(f"exported to {output}")


def merge(spark: SparkSession, data: str, warehouse: str) -> None:
    """Upsert the feed into a warehouse's raw table."""
    target = Warehouse(spark, warehouse)
    quarantine = target.table("raw.feed_quarantine")
    upsert_into_raw(
        POSTING_FEED.read(spark, data),
        target.table(RAW_TABLE),
        quarantine,
        with_action=False,
    )
    target.register_table(RAW_TABLE)
    _print_row_count(target.table(RAW_TABLE))


def update_star(spark: SparkSession, data: str, warehouse: str) -> None:
    """Update the star schema from the feed with stable surrogate keys. The first run seeds it from the raw table."""
    target = Warehouse(spark, warehouse)
    star_schema = IncrementalStarSchema(target)
    if star_schema.fact.current() is None:
        star_schema.start(target.read_table(RAW_TABLE))
    star_schema.update(POSTING_FEED.read(spark, data))
    _print_row_count(star_schema.fact)


def backfill(
    spark: SparkSession,
    data: str,
    warehouse: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> None:
    """Backfill the daily snapshots for a range of load dates."""
    target = Warehouse(spark, warehouse)
    table = target.table("history.daily_snapshots")
    backfill_snapshots(
        POSTING_FEED.read(spark, data),
        table,
        target.table("history.quarantine"),
        first_day,
        last_day,
    )
    _print_row_count(table)


def history(spark: SparkSession, data: str, warehouse: str) -> None:
    """Rebuild the SCD Type 2 posting history table from the feed."""
    table = Warehouse(spark, warehouse).table("history.posting_versions")
    table.replace(build_scd2_history(POSTING_FEED.read(spark, data)))
    _print_row_count(table)


def company_keys(spark: SparkSession, data: str, warehouse: str) -> None:
    """Assign stable surrogate keys to new companies in the feed. The first run seeds the keys from the raw table."""
    target = Warehouse(spark, warehouse)
    key_table = target.table("dimensions.company_keys")
    if key_table.current() is None:
        init_company_dimension(
            company_dimension(target.read_table(RAW_TABLE)), key_table
        )
    add_new_companies(POSTING_FEED.read(spark, data), key_table)
    _print_row_count(key_table)


def train_salary(
    spark: SparkSession, warehouse: str, output: str, test_from: date = TEST_FROM
) -> None:
    """Train the salary model on the raw table, and save it to the output directory."""
    target = Warehouse(spark, warehouse)
    report = salary_jobs.train_predictor(
        target.read_table(RAW_TABLE), output, test_from
    )
    target.table("learning.predicted_salaries").replace(report.scored)
    print(
        f"mean absolute test error: {report.model_error}; of the median: {report.baseline_error}"
    )


def train_roles(
    spark: SparkSession, warehouse: str, output: str, test_from: date = TEST_FROM
) -> None:
    """Train the role classifier on the raw table, and save it to the output directory."""
    target = Warehouse(spark, warehouse)
    report = classify_roles(target.read_table(RAW_TABLE), output, test_from)
    target.table("learning.predicted_roles").replace(report.classified)
    print(f"test accuracy: {report.test_accuracy}")


def backtest(
    spark: SparkSession,
    warehouse: str,
    months: Sequence[date] = salary_jobs.BACKTEST_MONTHS,
) -> None:
    """Retrain the salary model for each month, and compare it with the role-average baseline."""
    target = Warehouse(spark, warehouse)
    salary_jobs.backtest(
        target.read_table(RAW_TABLE),
        target.table("learning.backtest_predictions"),
        months,
    ).show()


def stream(
    spark: SparkSession,
    job: str,
    output: str,
    data: str | None = None,
    landing: str | None = None,
    warehouse: str | None = None,
    every: str | None = None,
) -> None:
    """Run a streaming job from its last checkpoint. landing-ingest can watch a landing folder instead of a table."""
    if job == "landing-ingest" and landing:
        landing_folder = LandingFolder(spark, landing)
        stream_job = ingest.landing_ingest(
            landing_folder.stream(), output, landing_folder.empty_files
        )
    elif not data:
        raise JobFailed(f"{job} needs --data")
    elif job == "landing-ingest":
        stream_job = ingest.landing_ingest(LANDING_FILES.stream(spark, data), output)
    elif job in _FEED_STREAMS:
        stream_job = _FEED_STREAMS[job](POSTING_FEED.stream(spark, data), output)
    elif not warehouse:
        raise JobFailed(f"{job} needs --warehouse for its dimensions")
    else:
        dimensions = map(
            Warehouse(spark, warehouse).read_table,
            [star.ROLES, star.LOCATIONS, star.DATES],
        )
        stream_job = ingest.build_fact_lookup_job(
            POSTING_FEED.stream(spark, data), output, *dimensions
        )
    if every:
        stream_job.start(processingTime=every).awaitTermination()
    else:
        print(f"caught up; the table has {stream_job.catch_up().count()} rows")


def query(
    spark: SparkSession, name: str, data: str, output: str | None = None, rows: int = 20
) -> None:
    """Run a query on a data directory, and show its first rows or write the result to a new Parquet directory."""
    result = all_queries()[name](spark, data)
    if output:
        result.write.parquet(output)
    else:
        result.show(rows, truncate=40)


def _now() -> datetime:
    return datetime.now(UTC)


def _raise_on_failure(report: star.BuildReport) -> None:
    print(f"built: {', '.join(report.built) or 'nothing'}")
    report.raise_on_failure()


def _print_row_count(table: Table) -> None:
    print(f"{table.path} has {table.read().count()} rows")

"""Daily snapshots of the feed and the churn between consecutive snapshots."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hireloom.functions.dates import load_day
from hireloom.functions.text import row_hash
from hireloom.history.merges import records_without_id
from hireloom.loading.checks import check_one_row_per_id
from hireloom.operators.dedupe import keep_first
from hireloom.session import run_concurrently
from hireloom.sources.schemas import RAW_COLUMNS
from hireloom.storage.table import Table


def daily_snapshots(records: DataFrame) -> DataFrame:
    """Return the first record to arrive for each ``load_day`` and non-null id."""
    with_load_day = records.filter("id IS NOT NULL").select(
        load_day().alias("load_day"), "*"
    )
    return keep_first(with_load_day, ["id", "load_day"], ["record_id"])


def backfill_snapshots(
    feed: DataFrame,
    target: Table,
    quarantine: Table,
    first_day: date | None = None,
    last_day: date | None = None,
) -> date | None:
    """Overwrite only the snapshot partitions in an inclusive range of load days, and return the last day.

    Omitted bounds default to the feed's earliest and latest load days, so partitions outside its range are kept.
    """
    if not (first_day and last_day):
        earliest, latest = feed.select(F.min(load_day()), F.max(load_day())).first()
        first_day = first_day or earliest
        last_day = last_day or latest
    # If the feed is empty, an omitted bound produces an empty range.
    start = datetime.combine(first_day or date.max, time.min)
    end = datetime.combine(last_day or date.min, time.max)
    # Predicates on load_date are pushed down to the Parquet scan; predicates on the derived day would not be.
    feed = feed.filter(
        f"load_date >= TIMESTAMP_NTZ '{start}' AND load_date <= TIMESTAMP_NTZ '{end}'"
    )
    with_load_day = feed.withColumn("load_day", load_day())
    snapshots = daily_snapshots(feed).select("load_day", *RAW_COLUMNS)

    def in_range(day: str) -> bool:
        return start <= datetime.fromisoformat(day) <= end

    def check_snapshots(written: DataFrame) -> None:
        check_one_row_per_id(
            written, with_load_day.filter("id IS NOT NULL"), ["load_day"]
        )

    run_concurrently(
        feed.sparkSession,
        lambda: quarantine.replace_partitions(
            records_without_id(with_load_day), "load_day", in_range
        ),
        lambda: target.replace_partitions(
            snapshots, "load_day", in_range, check_snapshots
        ),
    )
    return last_day


def compute_churn(feed: DataFrame) -> DataFrame:
    """Count the postings added, removed, changed and unchanged since the previous snapshot, per load day.

    To avoid joining snapshots, each posting is compared with its previous appearance in a window with
    at most one row per day. The counts are then derived from daily aggregates.
    """
    # Adding zero normalizes -0.0 to 0.0; the two are equal but would serialize and hash differently.
    salaries = [
        (F.col(name) + 0.0).alias(name) for name in ("salary_min", "salary_max")
    ]
    content_hash = row_hash(
        "title", "company_name", "location", *salaries, "contract_type", "description"
    )
    snapshots = daily_snapshots(
        feed.select("id", "record_id", "load_date", content_hash.alias("content"))
    )

    posting_window = Window.partitionBy("id").orderBy("load_day")
    comparisons = snapshots.select(
        "load_day",
        F.lag("load_day").over(posting_window).alias("since"),
        (F.col("content") != F.lag("content").over(posting_window)).alias("differs"),
    )
    daily_counts = (
        comparisons.groupBy("load_day", "since")
        .agg(F.count("*").alias("adverts"), F.count_if("differs").alias("changed"))
        .groupBy("load_day")
        .agg(
            F.sum("adverts").alias("adverts"),
            F.max(F.struct("since", "adverts", "changed")).alias("most_recent"),
        )
    )
    day_window = Window.orderBy("load_day")
    return (
        daily_counts.withColumn("previous_day", F.lag("load_day").over(day_window))
        .withColumn("previous_adverts", F.lag("adverts", default=0).over(day_window))
        .withColumn(
            "stayed",
            F.expr("if(most_recent.since = previous_day, most_recent.adverts, 0)"),
        )
        .withColumn(
            "changed",
            F.expr("if(most_recent.since = previous_day, most_recent.changed, 0)"),
        )
        .selectExpr(
            "load_day",
            "previous_day",
            "adverts - stayed AS added",
            "previous_adverts - stayed AS removed",
            "changed",
            "stayed - changed AS unchanged",
        )
    )

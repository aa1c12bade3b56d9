"""Streaming aggregations. The state store holds the running aggregates, and each batch upserts those that changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hireloom.functions.dates import week_start
from hireloom.functions.salary import midpoint, rounded_average
from hireloom.operators.dedupe import deduplicate_stream
from hireloom.streaming.job import StreamJob
from hireloom.streaming.sinks import UpsertSink


def weekly_adverts(feed: DataFrame, folder: str) -> StreamJob:
    """Maintain an exact count of distinct adverts per role and posting week."""
    observations = feed.filter("id IS NOT NULL AND job_posted_date IS NOT NULL").select(
        F.col("job_title_short").alias("role"),
        week_start("job_posted_date").alias("week_start"),
        "id",
    )
    keys = ["role", "week_start"]
    counts = (
        deduplicate_stream(observations, [*keys, "id"])
        .groupBy(*keys)
        .agg(F.count("*").alias("adverts"))
    )
    return _build_upsert_job(counts, keys, folder)


def rolling_salary(feed: DataFrame, folder: str, days: int = 7) -> StreamJob:
    """Count distinct records and average their salary midpoint per role, over sliding windows starting each midnight."""
    records = feed.select(
        "record_id",
        "load_date",
        F.col("job_title_short").alias("role"),
        midpoint().alias("salary"),
    )
    aggregates = (
        deduplicate_stream(records, ["record_id"])
        .groupBy(F.window("load_date", f"{days} days", "1 day"), "role")
        .agg(
            F.count("*").alias("records"),
            rounded_average("salary").alias("average_salary"),
        )
        .select(
            F.to_date("window.start").alias("window_start"),
            "role",
            "records",
            "average_salary",
        )
    )
    return _build_upsert_job(aggregates, ["window_start", "role"], folder)


def _build_upsert_job(aggregates: DataFrame, keys: list[str], folder: str) -> StreamJob:
    sink = UpsertSink(
        aggregates.sparkSession, f"{folder}/figures", aggregates.schema, keys
    )
    return StreamJob(aggregates, folder, sink, sink.write, output_mode="update")

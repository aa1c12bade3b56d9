"""Streaming ingestion of files and records into tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType

from hireloom.functions.text import extract_city, extract_region
from hireloom.history.merges import records_without_id
from hireloom.loading.envelopes import (
    explode_jobs,
    parse_files,
    posting_columns,
    unreadable_files,
)
from hireloom.operators.dedupe import (
    deduplicate_stream,
    recency_order,
    keep_last_per_key,
)
from hireloom.operators.lookup import join_lookups, build_lookups
from hireloom.session import cached
from hireloom.sources.schemas import TEXT, nullable_struct
from hireloom.streaming.job import StreamJob
from hireloom.streaming.sinks import AppendSink, UpsertSink

KEYED_RECORD = nullable_struct(
    record_id=LongType(),
    job_id=TEXT,
    role_id=TEXT,
    location_id=TEXT,
    date_id=TEXT,
    has_new_member=BooleanType(),
)


def landing_ingest(
    files: DataFrame, folder: str, empty_files: Callable[[], DataFrame] | None = None
) -> StreamJob:
    """Append every job from incoming landing files with its source metadata. Unreadable files go to ``quarantine``.

    In a watched folder an empty file triggers a batch but produces no row, so ``empty_files`` lists those files.
    """
    spark = files.sparkSession
    parsed = parse_files(files).drop("content")

    def flatten_jobs(envelopes: DataFrame) -> DataFrame:
        source_cols = ["file_path", "position", "country"]
        return explode_jobs(envelopes).select(
            *source_cols, *posting_columns(), F.col("landed_at").alias("load_date")
        )

    jobs_sink = AppendSink(spark, f"{folder}/jobs", flatten_jobs(parsed).schema)
    quarantine_sink = AppendSink(
        spark, f"{folder}/quarantine", unreadable_files(parsed).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            unreadable = unreadable_files(batch_df)
            if empty_files:
                new_empty_files = empty_files().join(
                    quarantine_sink.read(), "file_path", "left_anti"
                )
                unreadable = unreadable.union(
                    unreadable_files(parse_files(new_empty_files))
                )
            quarantine_sink.write(unreadable, batch_id)
            jobs_sink.write(flatten_jobs(batch_df), batch_id)

    return StreamJob(parsed, folder, jobs_sink, process_batch)


def exactly_once_records(feed: DataFrame, folder: str) -> StreamJob:
    """Append each record exactly once, no matter how late it is redelivered. State holds one id per record."""
    records_sink = AppendSink(feed.sparkSession, f"{folder}/records", feed.schema)
    return StreamJob(
        deduplicate_stream(feed, ["record_id"]),
        folder,
        records_sink,
        records_sink.write,
    )


def latest_postings(feed: DataFrame, folder: str) -> StreamJob:
    """Upsert each advert's most recently loaded record. Records without an id go to ``quarantine``.

    Precedence depends on load date rather than batch order, so the stream is stateless.
    """
    spark = feed.sparkSession
    records = feed.drop("country")
    postings_sink = UpsertSink(
        spark, f"{folder}/postings", records.schema, ["id"], recency_order()
    )
    quarantine_sink = UpsertSink(
        spark, f"{folder}/quarantine", records_without_id(records).schema, ["record_id"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_sink.write(records_without_id(batch_df), batch_id)
        postings_sink.write(
            keep_last_per_key(
                batch_df.filter("id IS NOT NULL"), ["id"], recency_order()
            ),
            batch_id,
        )

    return StreamJob(records, folder, postings_sink, process_batch)


def build_fact_lookup_job(
    feed: DataFrame,
    folder: str,
    roles: DataFrame,
    locations: DataFrame,
    dates: DataFrame,
) -> StreamJob:
    """Append each record once with its keys from static dimensions, flagging records with an unmatched value."""
    lookups = build_lookups(
        (roles, ["role"]),
        (locations, ["city", "region"]),
        (dates.select("date_day", "date_id"), ["date_day"]),
    )
    records = feed.select(
        "record_id",
        F.col("id").alias("job_id"),
        F.col("job_title_short").alias("role"),
        extract_city().alias("city"),
        extract_region().alias("region"),
        F.to_date("job_posted_date").alias("date_day"),
    )
    dimension_keys = {"role": "role_id", "city": "location_id", "date_day": "date_id"}
    is_unmatched = " OR ".join(
        f"({value} IS NOT NULL AND {key} IS NULL)"
        for value, key in dimension_keys.items()
    )
    facts_sink = AppendSink(feed.sparkSession, f"{folder}/facts", KEYED_RECORD)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            enriched = join_lookups(batch_df, "record_id", lookups)
            facts_sink.write(
                enriched.withColumn("has_new_member", F.expr(is_unmatched)).select(
                    *KEYED_RECORD.names
                ),
                batch_id,
            )

    return StreamJob(
        deduplicate_stream(records, ["record_id"]), folder, facts_sink, process_batch
    )

"""Test that streaming results match batch results across micro-batch splits, late data and crashes."""

import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hireloom.models.dimensions import materialize_dimensions
from hireloom.models.staging import read_staged
from hireloom.sources.datasets import LANDING_FILES, POSTING_FEED
from hireloom.sources.landing_folder import LandingFolder
from hireloom.storage.table import Table
from hireloom.streaming import adverts, expected_sql, ingest, trends
from hireloom.streaming.sinks import AppendSink, UpsertSink
from tests.builders import (
    add_parquet_file,
    at,
    make_feed_record,
    make_dataframe,
    make_landing_file,
    make_salary_fields,
)
from tests.comparing import assert_matches_sql, values


def run_until_crash(job, after_publishing):
    """Run the job and inject a failure just before or after it publishes a batch, before Spark commits it."""
    original_append = job.sink.table.append

    def failing_append(*args, **kwargs):
        if after_publishing:
            original_append(*args, **kwargs)
        raise OSError("machine lost")

    job.sink.table.append = failing_append
    with pytest.raises(StreamingQueryException, match="machine lost"):
        job.catch_up()


@pytest.fixture
def run_with_crashes(spark, awkward_dir, tmp_path):
    """Stream the edge-case data in three batches, crashing and restarting once on each of the last two."""

    def run(make_job, dataset=POSTING_FEED):
        def create_job():
            return make_job(
                dataset.stream(spark, str(tmp_path)), str(tmp_path / "stream")
            )

        rows = pq.read_table(dataset.path(awkward_dir)).to_pylist()
        for batch_index in range(3):
            add_parquet_file(tmp_path, dataset, rows[batch_index::3])
            if batch_index:
                run_until_crash(create_job(), after_publishing=batch_index == 1)
            result_df = create_job().catch_up()
        return result_df

    return run


@pytest.fixture
def deliver(spark, tmp_path):
    """Append records to the feed and process them with a new job instance."""

    def run(make_job, *records):
        add_parquet_file(tmp_path, POSTING_FEED, records)
        return make_job(
            POSTING_FEED.stream(spark, str(tmp_path)), str(tmp_path / "stream")
        ).catch_up()

    return run


@pytest.mark.parametrize(
    ("make_job", "sql"),
    [
        (ingest.exactly_once_records, expected_sql.STREAM_DROP_REDELIVERIES),
        (ingest.latest_postings, expected_sql.STREAM_UPSERT_LATEST),
        (trends.weekly_adverts, expected_sql.STREAM_HIRING_TRENDS),
        (trends.rolling_salary, expected_sql.STREAM_ROLLING_SALARY),
        (adverts.salary_changes, expected_sql.STREAM_SALARY_CHANGES),
        (adverts.listing_spells, expected_sql.STREAM_LISTING_SPELLS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_feed_streams_recover_from_crashes(
    run_with_crashes, awkward_dir, make_job, sql
):
    assert_matches_sql(run_with_crashes(make_job), sql, awkward_dir)


def test_fact_lookup_recovers_from_crashes(spark, run_with_crashes, awkward_dir):
    dimensions = materialize_dimensions(read_staged(spark, awkward_dir))
    facts_df = run_with_crashes(
        lambda feed_df, job_dir: ingest.build_fact_lookup_job(
            feed_df, job_dir, *dimensions
        )
    )
    assert_matches_sql(facts_df, expected_sql.STREAM_FACT_LOOKUP, awkward_dir)


def test_landing_ingest_recovers_from_crashes_and_quarantines_each_invalid_file_once(
    spark, run_with_crashes, awkward_dir, tmp_path
):
    postings_df = run_with_crashes(ingest.landing_ingest, LANDING_FILES)
    assert_matches_sql(postings_df, expected_sql.STREAM_LANDING_INGEST, awkward_dir)
    invalid_files_df = LANDING_FILES.read(spark, awkward_dir).filter("run_id >= 100")
    quarantine = Table(spark, str(tmp_path / "stream" / "quarantine"))
    assert values(quarantine.read(), "file_path") == values(
        invalid_files_df, "file_path"
    )


def test_landing_ingest_streams_from_landing_folder(spark, tmp_path):
    files = [
        make_landing_file("1/c++ é_gb.json", [{"id": 1}, {"id": 2}]),
        make_landing_file("2/.net_gb.json", [{"id": 1}]),
    ]
    folder = LandingFolder.unpack(make_dataframe(spark, LANDING_FILES, files))
    postings_df = ingest.landing_ingest(folder.stream(), str(tmp_path)).catch_up()
    expected = [
        ("1/c++ é_gb.json", "1"),
        ("1/c++ é_gb.json", "2"),
        ("2/.net_gb.json", "1"),
    ]
    assert values(postings_df, "file_path", "id") == expected

    for empty_file in ("3/a.json", "4/a.json"):
        LandingFolder.unpack(
            make_dataframe(
                spark, LANDING_FILES, [make_landing_file(empty_file, content="")]
            ),
            folder.path,
        )
        ingest.landing_ingest(
            folder.stream(), str(tmp_path), folder.empty_files
        ).catch_up()
    quarantined = values(Table(spark, str(tmp_path / "quarantine")).read())
    assert quarantined == [("3/a.json", "malformed"), ("4/a.json", "malformed")]


def test_files_are_ingested_regardless_of_age(deliver, tmp_path):
    deliver(ingest.latest_postings, make_feed_record(1, "a", at(1)))
    add_parquet_file(tmp_path, POSTING_FEED, [make_feed_record(2, "b", at(1))])
    os.utime(
        f"{POSTING_FEED.path(str(tmp_path))}/part-001.parquet",
        (0, time.time() - 30 * 86_400),
    )
    assert values(
        deliver(ingest.latest_postings, make_feed_record(3, "c", at(1))), "id"
    ) == ["a", "b", "c"]


@pytest.mark.parametrize(
    ("make_job", "expected"),
    [
        (adverts.salary_changes, [("a", at(3), 10, 20)]),
        (adverts.listing_spells, [("a", at(1), at(3), 2)]),
    ],
)
def test_on_time_batch_does_not_read_history(monkeypatch, deliver, make_job, expected):
    deliver(make_job, make_feed_record(1, "a", at(1), **make_salary_fields(10)))
    tables_read, original_read = [], Table.read

    def spy_read(table, version=None):
        tables_read.append(os.path.basename(table.path))
        return original_read(table, version)

    monkeypatch.setattr(Table, "read", spy_read)
    assert (
        values(
            deliver(make_job, make_feed_record(2, "a", at(3), **make_salary_fields(20)))
        )
        == expected
    )
    # Exclude the last read, which loads the result.
    assert tables_read[:-1] == ["latest"]


def test_late_record_merges_two_listing_spells(deliver):
    spells_df = deliver(
        adverts.listing_spells,
        make_feed_record(1, "a", at(1)),
        make_feed_record(2, "a", at(15)),
    )
    assert values(spells_df) == [("a", at(1), at(1), 1), ("a", at(15), at(15), 1)]
    relisted_at = at(22, microsecond=1)
    spells_df = deliver(
        adverts.listing_spells,
        make_feed_record(3, "a", at(8)),
        make_feed_record(4, "a", relisted_at),
    )
    assert values(spells_df) == [
        ("a", at(1), at(15), 3),
        ("a", relisted_at, relisted_at, 1),
    ]


def test_late_record_updates_salary_change_timestamp(large_plans, deliver):
    on_time_records = [
        make_feed_record(1, "a", at(1), **make_salary_fields(10)),
        make_feed_record(2, "a", at(9), **make_salary_fields(20)),
    ]
    assert values(deliver(adverts.salary_changes, *on_time_records)) == [
        ("a", at(9), 10, 20)
    ]
    assert values(
        deliver(
            adverts.salary_changes,
            make_feed_record(3, "a", at(5), **make_salary_fields(20)),
        )
    ) == [("a", at(5), 10, 20)]


def test_salary_changes_compares_with_deduplicated_record_and_preserves_earlier_changes(
    deliver,
):
    initial_records = [(1, at(1), 10), (2, at(2), 20), (3, at(2), 99)]
    deliver(
        adverts.salary_changes,
        *(
            make_feed_record(record_id, "a", event_time, **make_salary_fields(salary))
            for record_id, event_time, salary in initial_records
        ),
    )
    changes_df = deliver(
        adverts.salary_changes,
        make_feed_record(4, "a", at(3), **make_salary_fields(30)),
    )
    assert values(changes_df) == [("a", at(2), 10, 20), ("a", at(3), 20, 30)]


def test_latest_postings_ignores_stale_records_and_quarantines_null_ids(
    spark, deliver, tmp_path
):
    deliver(ingest.latest_postings, make_feed_record(1, "a", at(9), title="newer"))
    latest_df = deliver(
        ingest.latest_postings,
        make_feed_record(2, "a", at(1), title="older"),
        make_feed_record(3, None, at(9)),
    )
    assert values(latest_df, "id", "title") == [("a", "newer")]
    assert values(
        Table(spark, str(tmp_path / "stream" / "quarantine")).read(), "record_id"
    ) == [3]


def test_duplicates_are_dropped_before_stateful_operator(spark, tmp_path):
    add_parquet_file(tmp_path, POSTING_FEED, [make_feed_record(1, "a", at(1))] * 25_000)
    job = ingest.exactly_once_records(
        POSTING_FEED.stream(spark, str(tmp_path)), str(tmp_path / "stream")
    )
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        < 10
    )
    assert values(job.sink.read(), "record_id") == [1]


def test_upsert_sink_compacts_folders_without_restoring_deleted_rows(spark, tmp_path):
    def make_row_df(key, batch_id):
        return spark.range(key, key + 1, numPartitions=1).selectExpr(
            "id", f"{batch_id} AS written_by"
        )

    sink = UpsertSink(spark, str(tmp_path), make_row_df(0, 0).schema, ["id"])
    sink.write(make_row_df(9, 0), 0)
    for batch_id in range(1, 17):
        sink.write(
            make_row_df(batch_id % 2, batch_id),
            batch_id,
            instead_of=make_row_df(9, 0) if batch_id == 10 else None,
        )
    sink.write(make_row_df(0, 3), 3)
    assert values(sink.read()) == [(0, 16), (1, 15)]
    assert len(sink.table.current().folders) == 3


def test_append_sink_compacts_folders(spark, tmp_path):
    df = spark.range(9, numPartitions=1).selectExpr("id", "id % 2 AS part")
    sink = AppendSink(spark, str(tmp_path), df.schema, partition_by="part")
    for batch_id in range(9):
        sink.write(df.filter(f"id = {batch_id} AND id != 3"), batch_id)
    assert values(sink.read(), "id") == [0, 1, 2, 4, 5, 6, 7, 8]
    assert len(sink.table.current().folders) == 3

"""Tests that merges and backfills are idempotent, independent of batch boundaries and safe to interrupt."""

from datetime import date

import pytest

from hireloom.errors import CheckFailed
from hireloom.history import merges, timelines
from hireloom.history.lasting_star import IncrementalStarSchema
from hireloom.history.snapshots import backfill_snapshots, compute_churn
from hireloom.models.dimensions import company_dimension
from hireloom.sources.datasets import POSTING_FEED, RAW_POSTINGS
from hireloom.storage.table import Table
from hireloom.storage.warehouse import Warehouse
from tests.builders import (
    at,
    make_feed_record,
    make_dataframe,
    make_salary_fields,
    make_posting,
)
from tests.comparing import values


@pytest.fixture
def target(spark, tmp_path):
    return Table(spark, str(tmp_path / "target"))


@pytest.fixture
def quarantine(spark, tmp_path):
    return Table(spark, str(tmp_path / "quarantine"))


def test_upsert_is_atomic_and_idempotent(spark, monkeypatch, target, quarantine):
    target.replace(
        make_dataframe(
            spark,
            RAW_POSTINGS,
            [make_posting(posting_id, title="stored") for posting_id in "abc"],
        )
    )
    records = [
        make_feed_record(1, "a", at(5), title="as old as the stored row"),
        make_feed_record(2, "b", at(6)),
        make_feed_record(3, "d", at(1), title="new"),
        *[make_feed_record(4, None, at(6))] * 2,
    ]
    feed_df = make_dataframe(spark, POSTING_FEED, records)

    with monkeypatch.context() as patch, pytest.raises(CheckFailed):
        patch.setattr(merges, "merged_postings", lambda df, _: df.union(df))
        merges.upsert_into_raw(feed_df, target, quarantine)
    assert values(target.read(), "id") == ["a", "b", "c"]

    for actions in (["kept", "updated", "kept", "inserted"], ["kept"] * 4):
        merges.upsert_into_raw(feed_df, target, quarantine)
        expected = list(
            zip("abcd", ["stored", None, "stored", "new"], actions, strict=True)
        )
        assert values(target.read(), "id", "title", "action") == expected
        assert values(quarantine.read(), "record_id", "reason") == [(4, "null_id")]


def test_backfill_overwrites_only_the_requested_date_range(spark, target, quarantine):
    def make_feed(title, days):
        records = [
            make_feed_record(day, "a", at(day, 23, 59, 59, 999_999), title=title)
            for day in days
        ]
        return make_dataframe(
            spark,
            POSTING_FEED,
            [*records, *(make_feed_record(-day, None, at(day)) for day in days)],
        )

    backfill_snapshots(make_feed("first", [1, 2, 3, 4]), target, quarantine)
    backfill_snapshots(
        make_feed("second", [1, 2, 4]),
        target,
        quarantine,
        date(2026, 10, 2),
        date(2026, 10, 3),
    )
    title_by_day = {
        day.day: title for day, title in values(target.read(), "load_day", "title")
    }
    assert title_by_day == {1: "first", 2: "second", 4: "first"}
    assert values(quarantine.read(), "record_id") == [-4, -2, -1]


def test_company_keys_are_independent_of_batch_boundaries(spark, target):
    existing_postings = [
        make_posting(1, company_name="Oak"),
        make_posting(2, company_name="Elm"),
    ]
    names = ["Yew", "Oak", None, "Ash", "Yew", "", "Ash"]
    feed_df = make_dataframe(
        spark,
        POSTING_FEED,
        [
            make_feed_record(n, "a", at(1), company_name=name)
            for n, name in enumerate(names)
        ],
    )
    merges.init_company_dimension(
        company_dimension(make_dataframe(spark, RAW_POSTINGS, existing_postings)),
        target,
    )
    for batch_filter in ("record_id < 2", "record_id >= 2", "true"):
        merges.add_new_companies(feed_df.filter(batch_filter), target)
    assert values(target.read(), "company_id", "company_name", "first_record_id") == [
        ("C1", "Elm", None),
        ("C2", "Oak", None),
        ("C3", "Yew", 0),
        ("C4", "Ash", 3),
        ("C5", "", 5),
    ]


def test_incremental_star_keys_are_stable_across_partial_failed_and_retried_updates(
    spark, monkeypatch, tmp_path
):
    def failing_check(_):
        raise CheckFailed

    star = IncrementalStarSchema(Warehouse(spark, str(tmp_path)))
    star.start(
        make_dataframe(
            spark,
            RAW_POSTINGS,
            [make_posting(posting_id, job_title_short="chef") for posting_id in "ab"],
        )
    )
    updates = [
        (None, 6, "zoologist"),
        ("a", 6, "actor"),
        ("b", 5, "baker"),
        ("c", 1, "baker"),
    ]
    records = [
        make_feed_record(n, posting_id, at(day), job_title_short=role)
        for n, (posting_id, day, role) in enumerate(updates)
    ]
    with monkeypatch.context() as patch, pytest.raises(CheckFailed):
        patch.setattr(star, "_check", failing_check)
        star.update(make_dataframe(spark, POSTING_FEED, records[:2]))
    assert values(star.read(), "job_id", "role") == [("a", "chef"), ("b", "chef")]
    star.update(make_dataframe(spark, POSTING_FEED, records))
    actual = values(star.read(), "job_id", "role_id", "role", "location_id")
    assert actual == [
        ("a", "R3", "actor", "L1"),
        ("b", "R1", "chef", "L1"),
        ("c", "R4", "baker", "L1"),
    ]
    assert values(star.quarantine.read(), "record_id") == [0]


def test_timelines_match_hand_computed_values(spark):
    observations = [
        ("a", 1, 10),
        ("b", 1, 1e39),
        ("a", 2, 10),
        ("b", 2, 31),
        ("c", 4, 40),
        ("a", 4, 10),
    ]
    records = [
        make_feed_record(n, posting_id, at(day), **make_salary_fields(salary))
        for n, (posting_id, day, salary) in enumerate(observations)
    ]
    feed_df = make_dataframe(spark, POSTING_FEED, records)
    dates = {n: date(2026, 10, n) for n in range(1, 5)}
    salaries = values(
        timelines.salary_by_role_over_time(feed_df),
        "load_day",
        "postings",
        "average_salary",
    )
    assert salaries == [(dates[1], 2, 5e38), (dates[2], 2, 21), (dates[4], 3, 27)]
    churn = values(
        compute_churn(feed_df), "load_day", "added", "removed", "changed", "unchanged"
    )
    assert churn == [
        (dates[1], 2, 0, 0, 0),
        (dates[2], 0, 0, 1, 1),
        (dates[4], 1, 1, 0, 1),
    ]
    open_counts = values(
        timelines.count_open_adverts(feed_df),
        "open_day",
        "open_adverts",
        "opened",
        "closed",
    )
    assert open_counts == [
        (dates[1], 2, 2, 0),
        (dates[2], 2, 0, 1),
        (dates[3], 1, 0, 0),
        (dates[4], 2, 1, 2),
    ]

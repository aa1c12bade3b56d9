"""Tests for detecting conflicting records with the same ID. All postings are synthetic."""

import re
from datetime import date

import pytest

from hireloom.quality.loads import find_conflicting_duplicates
from hireloom.session import session_settings
from hireloom.settings import ROWS_PER_SHARD
from hireloom.sources.datasets import POSTING_FEED
from tests.builders import at, make_feed_record, make_dataframe
from tests.comparing import assert_same_rows, get_executed_plan

FEED = [
    *[make_feed_record(1, "copies", at(1), title="a")] * 3,
    make_feed_record(2, "two days", at(1), title="a"),
    make_feed_record(3, "two days", at(2), title="b"),
    make_feed_record(4, None, at(1), title="a"),
    make_feed_record(5, None, at(1), title="b"),
    *[make_feed_record(7, "", at(1, 23), job_title_short="baker", description="")] * 2,
    *[make_feed_record(6, "", at(1))] * 2,
    make_feed_record(8, "equal pay", at(1), salary_min=0.0, salary_max=float("nan")),
    make_feed_record(9, "equal pay", at(1), salary_min=-0.0, salary_max=float("nan")),
    *(
        make_feed_record(10, "reused number", at(1), redirect_url=url)
        for url in ["a", "A", "a"]
    ),
    *(
        make_feed_record(None, "no number", None, location=location)
        for location in ["a", "a "]
    ),
    *(
        make_feed_record(
            100 + n % 30, "hot", at(1), job_title_short="chef", salary_min=float(n % 30)
        )
        for n in range(60)
    ),
]


@pytest.mark.parametrize(
    "shard_rows",
    [ROWS_PER_SHARD.default, 20, 1],
    ids=["no hot id", "one hot id", "all hot"],
)
def test_conflict_detection_handles_nulls_duplicates_and_empty_strings(
    spark, shard_rows
):
    day = date(2026, 10, 1)
    expected = [
        (day, "", 2, 6, None, ["job_title_short", "description"]),
        (day, "reused number", 2, 10, None, ["redirect_url"]),
        (None, "no number", 2, None, None, ["location"]),
        (day, "hot", 30, 100, "chef", ["salary_min"]),
    ]
    with session_settings(spark, {ROWS_PER_SHARD.key: str(shard_rows)}):
        assert_same_rows(
            find_conflicting_duplicates(
                make_dataframe(spark, POSTING_FEED, FEED)
            ).collect(),
            expected,
        )
        assert (
            find_conflicting_duplicates(
                make_dataframe(spark, POSTING_FEED, [])
            ).collect()
            == []
        )


def test_records_are_shuffled_and_sorted_once(spark):
    plan = get_executed_plan(
        find_conflicting_duplicates(make_dataframe(spark, POSTING_FEED, FEED))
    )
    assert (plan.count("Exchange "), plan.count("Sort [")) == (1, 1)


def test_hot_key_is_aggregated_map_side_and_bypasses_the_window(spark, large_plans):
    plan = get_executed_plan(
        find_conflicting_duplicates(make_dataframe(spark, POSTING_FEED, FEED))
    )
    assert plan.count("Window [") == 1
    assert re.search(r"(?s)Window \[.*Filter isnull\(_shards.*HashAggregate", plan)

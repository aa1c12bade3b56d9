"""Tests for the generic operators against plain Python implementations, on inputs with nulls, ties and key skew."""

import random
from collections import Counter, defaultdict
from itertools import groupby, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from hireloom.functions.text import digest
from hireloom.operators.components import connected_components
from hireloom.operators.dedupe import keep_first, keep_last_per_key
from hireloom.operators.lookup import Lookup
from hireloom.operators.numbering import positions_in_groups, with_position
from hireloom.operators.percentiles import exact_percentiles
from hireloom.operators.periods import value_periods
from hireloom.operators.ranking import top_k
from hireloom.operators.spelling import one_edit_edges
from hireloom.session import session_settings
from hireloom.settings import BROADCAST_BYTES
from hireloom.storage.scratch import materialize
from tests.brute_force import find_connected_components, one_edit_apart
from tests.builders import at
from tests.comparing import assert_same_rows, get_executed_plan

KEYS = ["hot", "hot", "hot", "a", "b", "", None]


@pytest.fixture(scope="module")
def numbers():
    """Return (key, number, value) tuples with unique numbers and many duplicate values."""
    rng = random.Random(1)
    amounts = [None, 0.0, -5.0, 1e-9, 30_000.0, 30_000.0, 1e15]
    return [
        (
            rng.choice(KEYS),
            number,
            rng.choice([*amounts, rng.uniform(29_900, 30_100), rng.uniform(-1e6, 1e6)]),
        )
        for number in [-(2**63), 2**63 - 1, *rng.sample(range(10_000), 600)]
    ]


@pytest.fixture(scope="module")
def table(spark, numbers):
    return materialize(
        spark.createDataFrame(numbers, "key string, number bigint, value double")
    )


def group_by_key(rows):
    """Group rows by their first field, with each group sorted by the second."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1]):
        groups[row[0]].append(row)
    return groups.values()


def test_deduplication_keeps_first_or_last_row_per_key(table, numbers):
    assert_same_rows(
        keep_first(table, ["key"], ["number"]).collect(),
        (rows[0] for rows in group_by_key(numbers)),
    )
    assert_same_rows(
        keep_last_per_key(table, ["key"], ["number"]).collect(),
        (rows[-1] for rows in group_by_key(numbers)),
    )


def test_row_numbers_are_consecutive_across_partitions_with_nulls_last(
    large_plans, table, numbers
):
    sorted_rows = sorted(numbers, key=lambda row: (row[0] is None, row[0], row[1]))
    numbered_df = with_position(table, ["key", "number"], "position", start=10)
    assert_same_rows(
        numbered_df.collect(),
        ((*row, position) for position, row in enumerate(sorted_rows, 10)),
    )
    assert len(numbered_df.inputFiles()) > 1


def test_positions_in_groups_ignores_duplicates(large_plans, table, numbers):
    expected = [
        (*row[:2], position)
        for rows in group_by_key(numbers)
        for position, row in enumerate(rows, 1)
    ]
    numbered_df = positions_in_groups(table.union(table), ["key"], "number", "position")
    assert_same_rows(
        numbered_df.select("key", "number", "position").collect(), expected
    )


@pytest.mark.parametrize(
    ("broadcast_bytes", "hot_key_counts"), [(BROADCAST_BYTES.default, 0), (-1, 1)]
)
def test_group_offsets_are_computed_in_one_pass(
    spark, large_plans, table, passes, broadcast_bytes, hot_key_counts
):
    with session_settings(spark, {BROADCAST_BYTES.key: str(broadcast_bytes)}):
        numbered_df = positions_in_groups(table, ["key"], "number", "position")
    _, sorted_files, *_ = passes
    assert len(sorted_files) > 1
    assert sorted_files < set(numbered_df.inputFiles())
    assert passes.count(sorted_files) == 1 + hot_key_counts


def test_positions_in_groups_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (None, None, "x"),
        (None, None, "x"),
        (None, 7, None),
        ("", 7, ""),
        ("", 7, "other"),
        ("", 9, ""),
    ]
    df = spark.createDataFrame(rows, "key string, number bigint, text string")
    numbered_df = positions_in_groups(df, ["key"], "number", "position")
    assert numbered_df.dtypes == [*df.dtypes, ("position", "bigint")]
    assert_same_rows(
        numbered_df.drop("text").collect(),
        [(None, 7, 1), (None, None, 2), ("", 7, 1), ("", 9, 2)],
    )
    assert (
        positions_in_groups(df.filter("false"), ["key"], "number", "position").collect()
        == []
    )


def test_top_k(large_plans, table, numbers):
    expected = [
        (*row, rank)
        for rows in group_by_key(numbers)
        for rank, row in enumerate(rows[:3], 1)
    ]
    assert_same_rows(top_k(table, ["key"], ["number"], 3, "rank").collect(), expected)


def test_exact_percentiles(large_plans, table, numbers):
    quantiles = {"least": 0.0, "p10": 0.1, "p50": 0.5, "p75": 0.75, "most": 1.0}
    expected = []
    for rows in group_by_key(numbers):
        non_null_values = [value for _, _, value in rows if value is not None]
        expected.append(
            (
                rows[0][0],
                len(non_null_values),
                *np.quantile(non_null_values, list(quantiles.values())).tolist(),
            )
        )
    assert_same_rows(
        exact_percentiles(table, ["key"], "value", quantiles).collect(), expected
    )


def test_hot_key_periods_are_merged_across_minute_buckets(spark, large_plans):
    rng = random.Random(2)
    observations = [
        (
            key,
            at(1, 0, rng.randrange(12), rng.randrange(8)),
            arrival,
            rng.choice([None, "x", "x", "x", "y"]),
        )
        for arrival, key in enumerate(["hot"] * 200 + ["calm"] * 15 + ["once"])
    ]
    expected = []
    for rows in group_by_key(observations):
        deduplicated = [
            next(same_time) for _, same_time in groupby(rows, key=lambda row: row[1])
        ]
        starts = [
            next(same_value)
            for _, same_value in groupby(deduplicated, key=lambda row: row[3])
        ]
        ends = [*(start[1] for start in starts[1:]), None]
        expected += [
            (row[0], n, row[3], row[1], end)
            for n, (row, end) in enumerate(zip(starts, ends, strict=True), 1)
        ]
    rows = spark.createDataFrame(
        observations, "id string, seen timestamp_ntz, arrival int, value string"
    )
    periods_df = value_periods(rows, "id", "seen", "arrival", ["value"])
    assert_same_rows(
        periods_df.select(
            "id", "version", "state.value", "valid_from", "valid_to"
        ).collect(),
        expected,
    )


class TestLookup:
    LABELS = [
        ("hot", "first"),
        ("hot", "second"),
        ("a", "third"),
        (None, "fourth"),
        ("unused", "fifth"),
    ]

    @pytest.fixture
    def labels(self, spark):
        return materialize(
            spark.createDataFrame(self.LABELS, "key string, label string")
        )

    @pytest.mark.parametrize("nulls_match", [False, True])
    def test_salted_join_matches_unsalted_join(
        self, large_plans, table, labels, numbers, nulls_match
    ):
        def get_labels(key):
            return [
                label
                for lookup_key, label in self.LABELS
                if lookup_key == key and (nulls_match or key is not None)
            ]

        lookup = Lookup(labels, ["key"], nulls_match)
        expected = [
            (*row, label) for row in numbers for label in get_labels(row[0]) or [None]
        ]
        assert_same_rows(lookup.join(table).collect(), expected)
        assert_same_rows(
            lookup.join(table, "left_semi").collect(),
            (row for row in numbers if get_labels(row[0])),
        )
        assert_same_rows(
            lookup.join(table, "left_anti").collect(),
            (row for row in numbers if not get_labels(row[0])),
        )

    def test_small_table_is_broadcast_without_shuffle(self, table, labels):
        plan = get_executed_plan(Lookup(labels, ["key"]).join(table))
        assert "BroadcastHashJoin" in plan
        assert "Exchange hashpartitioning" not in plan

    def test_hot_key_is_distributed_across_partitions(self, large_plans, table, labels):
        joined_df = (
            Lookup(labels, ["key"])
            .join(table, spread_by="number")
            .withColumn("task", F.spark_partition_id())
        )
        rows_per_partition = Counter(
            row.task for row in joined_df.collect() if row.key == "hot"
        )
        assert max(rows_per_partition.values()) < rows_per_partition.total() / 2


def group_by_component(components_df):
    groups = defaultdict(list)
    for node, component in components_df.collect():
        groups[component].append(node)
    return sorted(map(sorted, groups.values()))


@pytest.mark.parametrize("contracted", [False, True])
def test_connected_components_on_chain_star_and_isolated_edges(
    request, spark, contracted
):
    if contracted:
        request.getfixturevalue("large_plans")
    chain = random.Random(3).sample(range(60), 60)
    edges = {
        *zip(chain, chain[1:], strict=False),
        *((100, spoke) for spoke in range(101, 130)),
        (201, 200),
        (200, 201),
    }
    nodes = sorted({node for edge in edges for node in edge})
    expected = find_connected_components(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    components_df = connected_components(
        spark.createDataFrame([*edges, (300, 300)], "left bigint, right bigint")
    )
    assert group_by_component(components_df) == sorted(expected)


def test_one_edit_edges_yield_same_components_as_brute_force(spark):
    vocabulary = [
        "".join(letters)
        for length in range(3, 8)
        for letters in product("ab\U0001f35e", repeat=length)
    ]
    words = random.Random(4).sample(vocabulary, 150)
    words_df = spark.createDataFrame([(word,) for word in words], "word string")
    word_by_hash = dict(words_df.select(digest("word"), "word").collect())
    edges = {
        frozenset(map(word_by_hash.get, edge))
        for edge in one_edit_edges(words_df, "word").collect()
    }
    components = find_connected_components(words, lambda a, b: {a, b} in edges)
    assert sorted(components) == sorted(
        find_connected_components(words, one_edit_apart)
    )
    assert 1 < len(components) < len(words)

from collections import Counter

import numpy as np
import pytest

from hireloom.llm.mixing import (
    apply_mix,
    pivotal_sample,
    plan_mix,
    assign_cyclic_weights,
)
from tests.comparing import values
from tests.llm.corpus import documents, make_edge_case_rows


def weights(spark, **by_source):
    return spark.createDataFrame(list(by_source.items()), "source string, weight int")


def test_pivotal_sampling_conserves_mass_and_is_unbiased():
    capacity = np.array([10, 20, 50, 7, 100, 0, 4])
    mass = np.array([3, 15, 10, 1, 60, 0, 4])
    rng = np.random.default_rng(0)
    outcomes = np.array([pivotal_sample(mass, capacity, rng) for _ in range(4000)])
    assert (outcomes.sum(axis=1) == mass.sum()).all()
    assert (((outcomes > 0) & (outcomes < capacity)).sum(axis=1) <= 1).all()
    assert (np.abs(outcomes.mean(axis=0) - mass) <= 0.03 * capacity).all()


def test_deep_sampling_tree_meets_targets_regardless_of_partitioning(spark):
    rows = [
        (doc_id, "w " * (1 + doc_id % 20), "hot" if doc_id % 4 else "cold")
        for doc_id in range(600)
    ]
    weights_df = weights(spark, hot=3, cold=2)
    plan_df = plan_mix(
        documents(spark, rows), weights_df, volume=1.1, max_copies=3, fan_in=8
    )
    totals = plan_df.groupBy("source", "target").sum("taken").collect()
    assert {source: target for source, target, _ in totals} == pytest.approx(
        {"hot": 4158, "cold": 2772}
    )
    assert all(abs(sampled_size - target) <= 10 for _, target, sampled_size in totals)
    assert set(values(plan_df, "source", "copies")) == {
        ("hot", 0),
        ("hot", 1),
        ("cold", 2),
        ("cold", 3),
    }
    shuffled_df = documents(spark, rows[::-1]).repartition(5)
    assert values(
        plan_mix(shuffled_df, weights_df, volume=1.1, max_copies=3, fan_in=8)
    ) == values(plan_df)


@pytest.mark.parametrize(
    ("volume", "targets"),
    [
        (1.5, [20, 80, 230, 0, 0]),
        (5, [20, 80, 300, 0, 0]),
        (0.1, [11, 22 / 3, 11 / 3, 0, 0]),
    ],
)
def test_redistributes_excess_until_no_target_exceeds_its_cap(spark, volume, targets):
    docs_df = documents(
        spark,
        [
            (0, "w " * size, source)
            for source, size in zip("abcde", (10, 40, 150, 10, 10), strict=True)
        ],
    )
    plan_df = plan_mix(
        docs_df, weights(spark, a=3, b=2, c=1, d=-1), volume, max_copies=2
    )
    assert [
        target for _, target in values(plan_df, "source", "target")
    ] == pytest.approx(targets)


def test_replicates_edge_case_rows_according_to_plan(spark, large_plans):
    rows = [
        (*row, (None, "b", "B", "é")[(row[0] or 0) % 4])
        for row in make_edge_case_rows()
    ] + [(99, None, "wordless")]
    docs_df = documents(spark, rows, clashing=["size", "copies", "row", "copy", "a.b"])
    weights_df = assign_cyclic_weights(docs_df, (3, 1, 2))
    assert values(weights_df) == [
        ("B", 3),
        ("b", 1),
        ("wordless", 2),
        ("é", 3),
        (None, 1),
    ]
    plan_df = plan_mix(docs_df, weights_df, volume=1.5, max_copies=2)
    expected_sizes = Counter()
    expected_counts = Counter()
    copies = {(row.doc_id, row.source): row.copies for row in plan_df.collect()}
    for doc_id, text, source in rows:
        expected_sizes[doc_id, source] += len((text or "").encode().split())
        expected_counts[doc_id, text, source] += copies[doc_id, source]
    assert {
        (row.doc_id, row.source): row.size for row in plan_df.collect()
    } == expected_sizes
    assert set(copies.values()) <= {0, 1, 2}
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(values(mixed_df, "doc_id", "text", "source")) == expected_counts


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert apply_mix(
        docs_df,
        plan_mix(
            docs_df, assign_cyclic_weights(docs_df, (1,)), volume=1.5, max_copies=2
        ),
    ).isEmpty()

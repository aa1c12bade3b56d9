"""Tests for the physical plan properties that determine whether a query scales."""

import re
from functools import partial

import pytest
from pyspark.sql.functions import spark_partition_id

from hireloom.catalogue import all_queries
from hireloom.learning.pay_index import pay_indices
from hireloom.marts.salaries import corrected_by_location
from hireloom.models.staging import read_staged
from hireloom.quality.loads import generate_term_pairs
from hireloom.sources.datasets import RAW_POSTINGS
from tests.builders import make_salary_fields, make_posting, write_tables
from tests.comparing import get_executed_plan


@pytest.fixture
def plan_of(spark, awkward_dir):
    return lambda name: get_executed_plan(all_queries()[name](spark, awkward_dir))


@pytest.mark.parametrize(
    "name",
    [
        "average_salary_by_location",
        "salary_anomalies",
        "pending_searches",
        "salary_mart_history",
    ],
)
def test_unused_large_text_columns_are_pruned(large_plans, plan_of, name):
    read_schemas = re.findall(r"ReadSchema: (.*)", plan_of(name))
    assert read_schemas
    assert not re.search("description|content|body", " ".join(read_schemas))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("stage_posting_flags", 0),
        ("dedupe_keep_first", 1),
        ("pending_searches", 1),
        ("pages_to_refetch", 1),
    ],
)
def test_shuffle_counts(plan_of, name, shuffles):
    assert plan_of(name).count("Exchange ") == shuffles


@pytest.mark.parametrize(
    ("name", "step"),
    [
        ("dedupe_keep_first", "partial_min_by"),
        ("top_paid_postings", "WindowGroupLimit .* Partial"),
        ("search_coverage", r"PushedFilters: .*EqualTo\(page,0\)"),
    ],
)
def test_rows_are_reduced_before_the_first_shuffle(plan_of, name, step):
    assert re.search(step, plan_of(name).rpartition("Exchange ")[2])


@pytest.mark.parametrize(
    "name", ["landing_file_audit", "load_rejections", "search_result_cap"]
)
def test_json_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


@pytest.mark.parametrize(
    "name",
    ["salary_percentiles_by_role", "top_hiring_companies", "search_term_overlap"],
)
def test_plan_has_no_single_partition_exchange_or_cross_join(
    large_plans, plan_of, name
):
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan_of(name))


@pytest.mark.parametrize(
    "job",
    [corrected_by_location, partial(pay_indices, sweeps=1)],
    ids=["locations", "indices"],
)
def test_skewed_location_key_is_salted(spark, large_plans, tmp_path, job):
    postings = [
        make_posting(
            n,
            job_title_short=f"role {n}",
            location="Leeds, Yorkshire",
            **make_salary_fields(100),
        )
        for n in range(100)
    ]
    result_df = job(read_staged(spark, write_tables(tmp_path, raw_postings=postings)))
    plan = get_executed_plan(result_df)
    assert re.search(r"hashpartitioning\((city|region)#\d+, _salt", plan)
    assert "Window" not in plan
    assert result_df.filter("postings = 1").count() == 100


def test_read_spread_repartitions_only_tables_too_small_to_use_all_cores(
    spark, tmp_path
):
    num_cores = spark.sparkContext.defaultParallelism
    postings = [make_posting(posting_id) for posting_id in range(num_cores)]
    for num_files in {1, num_cores}:
        data_dir = write_tables(
            tmp_path / str(num_files), num_files, raw_postings=postings
        )
        assert (
            "Exchange" in get_executed_plan(RAW_POSTINGS.read_spread(spark, data_dir))
        ) == (2 * num_files < num_cores)


def test_pairs_from_large_term_set_are_distributed_across_partitions(spark):
    terms_df = spark.sql(
        "SELECT 1 AS adverts, sort_array(transform(sequence(1, 2000), n -> string(n))) AS terms"
    )
    pairs_per_partition = [
        count
        for _, count in generate_term_pairs(terms_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(pairs_per_partition) == 1_999_000
    assert max(pairs_per_partition) < sum(pairs_per_partition) / 4

"""Tests that sketches stay within their error bounds on edge cases and on inputs that exceed their capacity."""

from collections import defaultdict

import pytest

from hireloom.functions.expected_sql import MIDPOINT
from hireloom.marts import queries
from hireloom.marts.estimates import QUANTILES
from hireloom.sources.datasets import POSTING_FEED
from tests.builders import write_tables
from tests.comparing import fetch_sql_rows


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write a feed with a long tail of companies, plus some on either side of the 0.5% frequency threshold."""
    data_dir = write_tables(tmp_path_factory.mktemp("crowded"))
    feed_df = spark.range(200_000, numPartitions=6).selectExpr(
        "id AS record_id",
        "string(id div 2) AS id",
        "if(id % 3 = 0, NULL, 'gb') AS country",
        "timestampadd(DAY, id % 11, TIMESTAMP_NTZ '2026-10-01') AS load_date",
        "if(id % 1000 < 100, 'Big ' || int(sqrt(id % 1000)), 'Small ' || id) AS company_name",
        "pow(id % 50021, 2) AS salary_min",
        "0D AS salary_max",
    )
    feed_df.to(POSTING_FEED.schema).write.mode("append").parquet(
        POSTING_FEED.path(data_dir)
    )
    return data_dir


@pytest.fixture(params=["crowded_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_market_size(spark, data_dir):
    exact_sql = """
        SELECT country, date_trunc('week', load_date)::DATE AS week_start, count(*) AS rows_read,
               count(DISTINCT id) AS adverts, count(DISTINCT company_name) AS companies
        FROM posting_feed GROUP BY GROUPING SETS ((country, week_start), (country))
    """
    expected = {
        (row["country"], row["week_start"]): (
            row["rows_read"],
            *(pytest.approx(row[name], rel=0.05) for name in ("adverts", "companies")),
        )
        for row in fetch_sql_rows(exact_sql, data_dir)
    }
    assert {
        row[:2]: row[2:]
        for row in queries.approx_market_size(spark, data_dir).collect()
    } == expected


def test_salary_quantiles(spark, data_dir):
    exact_sql = f"SELECT DISTINCT record_id, country, job_title_short, {MIDPOINT} AS salary FROM posting_feed"
    salaries_by_group = defaultdict(list)
    for row in fetch_sql_rows(f"{exact_sql} WHERE salary IS NOT NULL", data_dir):
        salaries_by_group[row["country"], row["job_title_short"]].append(row["salary"])
    for estimate in queries.approx_salary_quantiles(spark, data_dir).collect():
        salaries = salaries_by_group.pop((estimate.country, estimate.role))
        assert estimate.records == len(salaries)
        for name, fraction in QUANTILES.items():
            quantile = estimate[name]
            assert quantile in salaries
            assert sum(salary < quantile for salary in salaries) <= (
                fraction + 0.01
            ) * len(salaries)
            assert sum(salary <= quantile for salary in salaries) >= (
                fraction - 0.01
            ) * len(salaries)
    assert not salaries_by_group


def test_frequent_companies(spark, large_plans, data_dir):
    exact_sql = "SELECT company_name, count(*) FROM posting_feed WHERE company_name IS NOT NULL GROUP BY ALL"
    counts = dict(row.values() for row in fetch_sql_rows(exact_sql, data_dir))
    total = sum(counts.values())
    estimates = queries.approx_frequent_companies(spark, data_dir).collect()
    assert {row.company_name for row in estimates} >= {
        name for name, count in counts.items() if count >= 0.005 * total
    }
    for name, estimated_rows, total_rows in estimates:
        assert counts[name] >= 0.004 * total
        assert abs(estimated_rows - counts[name]) <= 0.001 * total
        assert total_rows == total

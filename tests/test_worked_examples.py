"""Test report queries on a small synthetic dataset against hand-calculated results."""

from datetime import date

import pytest

from hireloom.catalogue import all_queries
from tests.builders import (
    at,
    make_feed_record,
    make_salary_fields,
    make_posting,
    write_tables,
)
from tests.comparing import assert_same_rows

BAKER = {"job_title_short": "baker", "location": "Ashby, North"}

POSTINGS = [
    make_posting(
        1,
        **BAKER,
        job_posted_date=at(5),
        salary_min=10.0,
        salary_max=15.0,
        description="Remote oven"
    ),
    make_posting(
        2,
        **BAKER,
        job_posted_date=at(11),
        **make_salary_fields(20),
        description="Oven, oven!"
    ),
    make_posting(3, **BAKER, job_posted_date=at(19), salary_min=5.0),
    make_posting(
        4,
        job_title_short="chef",
        location="Brill, North",
        **make_salary_fields(40),
        description="hybrid"
    ),
]

FEED = [
    make_feed_record(record_id, "a", at(day), job_posted_date=at(1))
    for record_id, day in enumerate([3, 3, 4, 9])
]

EXPECTED_RESULTS = {
    "salary_range_by_role": [
        ("baker", 3, 2, 17.0, 5.0, 20.0),
        ("chef", 1, 1, 40.0, 40.0, 40.0),
    ],
    "hiring_trends_monthly": [("baker", date(2026, 10, 1), 3), ("chef", None, 1)],
    "remote_jobs_by_role_region": [
        *(("baker", "North", is_remote, 1, 1 / 3) for is_remote in (True, False, None)),
        ("chef", "North", True, 1, 1.0),
    ],
    "hiring_growth_weekly": [
        ("baker", date(2026, 10, 5), 2, None, 2.0),
        ("baker", date(2026, 10, 12), 0, 0.0, 1.0),
        ("baker", date(2026, 10, 19), 1, None, 1.0),
    ],
    "salary_cube": [
        (role_level + level, role, region, contract, posting_count, avg_salary)
        for role_level, role, posting_count, avg_salary in [
            (0, "baker", 3, 17.0),
            (0, "chef", 1, 40.0),
            (4, None, 4, 24.0),
        ]
        for level, region, contract in [
            (0, "North", "n/a"),
            (1, "North", None),
            (2, None, "n/a"),
            (3, None, None),
        ]
    ],
    "role_keywords": [
        ("baker", 1, "oven", 2, 1.0, 2 / 3),
        ("baker", 2, "oven oven", 1, 0.5, 1 / 3),
        ("baker", 3, "remote", 1, 0.5, 1 / 3),
        ("baker", 4, "remote oven", 1, 0.5, 1 / 3),
        ("chef", 1, "hybrid", 1, 1.0, 1 / 3),
    ],
    "advert_lifetimes": [("a", date(2026, 10, 3), date(2026, 10, 9), 3, 7, 4, 2)],
}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_query_matches_hand_calculated_result(spark, tmp_path, name):
    data_dir = write_tables(tmp_path, raw_postings=POSTINGS, posting_feed=FEED)
    assert_same_rows(
        all_queries()[name](spark, data_dir).collect(), EXPECTED_RESULTS[name]
    )

"""Tests for entity matching against brute-force pairwise reference implementations."""

import re
from collections import Counter

import pytest

from hireloom.matching import queries
from hireloom.matching.job_families import title_families
from hireloom.matching.reposts import vacancies
from hireloom.matching.places import resolve_posting_locations
from hireloom.sources.datasets import RAW_POSTINGS
from tests.brute_force import find_connected_components, one_edit_apart
from tests.builders import at, make_dataframe, make_posting
from tests.comparing import assert_same_rows, fetch_sql_rows, values


@pytest.fixture(
    params=[["awkward_dir"], ["awkward_dir", "large_plans"], ["empty_dir"]],
    ids="-".join,
)
def data_dir(request):
    directory, *_ = map(request.getfixturevalue, request.param)
    return directory


def is_repost(first, second):
    match_keys = [["description"], ["company_name", "title", "location"]]
    return any(
        all(first[column] and first[column] == second[column] for column in columns)
        for columns in match_keys
    )


def test_repost_clusters(spark, data_dir):
    expected = []
    for cluster in find_connected_components(
        fetch_sql_rows("FROM raw_postings", data_dir), is_repost
    ):
        ids = [posting["id"] for posting in cluster]
        first_posted = min(
            filter(None, (posting["job_posted_date"] for posting in cluster)),
            default=None,
        )
        expected += [
            (posting_id, min(ids), len(ids), first_posted) for posting_id in ids
        ]
    assert_same_rows(queries.repost_clusters(spark, data_dir).collect(), expected)


def test_vacancy_trends(spark, data_dir):
    posting_counts = Counter()
    repost_counts = Counter()
    postings_sql = "SELECT *, date_trunc('month', job_posted_date)::DATE AS month FROM raw_postings"
    for cluster in find_connected_components(
        fetch_sql_rows(f"{postings_sql} ORDER BY job_posted_date, id", data_dir),
        is_repost,
    ):
        group_keys = [
            (posting["job_title_short"], posting["month"])
            for posting in cluster
            if posting["month"]
        ]
        posting_counts.update(group_keys)
        repost_counts.update(group_keys[1:])
    expected = [
        (*key, count, repost_counts[key], count - repost_counts[key])
        for key, count in posting_counts.items()
    ]
    assert_same_rows(
        queries.vacancy_trends_monthly(spark, data_dir).collect(), expected
    )


def test_transitive_matches_on_alternating_keys_form_one_vacancy(spark):
    shared_fields = {"company_name": "Oak", "location": "Ashby"}
    chain = [
        make_posting(
            n,
            description=f"text {n // 2}",
            title=f"title {(n + 1) // 2}",
            **shared_fields,
        )
        for n in range(2, 300)
    ]
    chain[-1]["job_posted_date"] = at(3)
    vacancies_df = vacancies(make_dataframe(spark, RAW_POSTINGS, chain))
    assert values(vacancies_df.drop("id")) == [("10", len(chain), at(3))] * len(chain)


def test_company_name_clusters(spark, data_dir):
    def normalize_name(name):
        words = re.findall(r"[^\W_]+", name.lower())
        return " ".join(
            words[:-1]
            if words[1:] and words[-1] in ("ltd", "limited", "plc", "inc", "co")
            else words
        )

    def is_match(*names):
        shorter, longer = sorted(map(normalize_name, names), key=len)
        return shorter == longer != "" or (
            len(shorter) >= 8 and one_edit_apart(shorter, longer)
        )

    company_rows = fetch_sql_rows(
        "SELECT company_name FROM raw_postings WHERE company_name IS NOT NULL", data_dir
    )
    posting_counts = Counter(row["company_name"] for row in company_rows)
    expected = []
    for names in find_connected_components(sorted(posting_counts), is_match):
        cluster_summary = (
            max(names, key=posting_counts.get),
            len(names),
            sum(map(posting_counts.get, names)),
        )
        expected += [(name, *cluster_summary) for name in names]
    assert_same_rows(queries.company_name_clusters(spark, data_dir).collect(), expected)


def test_every_title_gets_exactly_one_family(spark, data_dir):
    title_counts = fetch_sql_rows(
        "SELECT title, count(*) FROM raw_postings WHERE title IS NOT NULL GROUP BY ALL",
        data_dir,
    )
    families_df = queries.discover_job_families(spark, data_dir).filter(
        "family IS NOT NULL"
    )
    assert_same_rows(
        families_df.select("title", "postings").collect(),
        (row.values() for row in title_counts),
    )


def test_job_families_ignore_seniority_and_title_modifiers(spark):
    expected_families = {
        "Data Engineer": "data engineer",
        " DATA  ENGINEER II": "data engineer",
        "Senior Data Engineer - Marine (Remote)": "data engineer",
        "Data Analyst": "data analyst",
        "Urgent: junior data analyst": "data analyst",
        "Lead": "lead",
        "Health and Safety Compliance Officer": "health and safety compliance officer",
        "Senior Health and Safety Compliance Officer (Nights)": "health and safety compliance officer",
        "Urgent Health and Safety Compliance Officer wanted": "health and safety compliance officer",
    }
    postings_df = make_dataframe(
        spark,
        RAW_POSTINGS,
        [make_posting(n, title=title) for n, title in enumerate(expected_families)],
    )
    assert (
        dict(values(title_families(postings_df), "title", "family"))
        == expected_families
    )


def test_specific_titles_are_not_merged_into_generic_family(spark):
    titles = 4 * ["Engineer"] + 3 * [
        "Data Engineer",
        "Civil Engineer",
        "Software Engineer",
        "Big Data Engineer",
    ]
    titles += ["Sound Engineer"]
    postings_df = make_dataframe(
        spark,
        RAW_POSTINGS,
        [make_posting(n, title=title) for n, title in enumerate(titles)],
    )
    assert dict(values(title_families(postings_df), "title", "family")) == {
        title: title.lower() for title in titles
    }


def test_locations_resolve_to_most_frequent_match(spark):
    raw_locations = 2 * ["Ashby, North"] + [
        "ASHBY ,north",
        "Ashby, South",
        "ashby",
        "Quay, Ashby,, South",
        "Elm",
        ",",
    ]
    postings_df = make_dataframe(
        spark,
        RAW_POSTINGS,
        [
            make_posting(n, location=location)
            for n, location in enumerate(raw_locations)
        ],
    )
    assert values(resolve_posting_locations(postings_df)) == [
        (",", None, None, 1, 0),
        ("ASHBY ,north", "Ashby", "North", 1, 1),
        ("Ashby, North", "Ashby", "North", 2, 1),
        ("Ashby, South", "Ashby", "South", 1, 1),
        ("Elm", None, None, 1, 0),
        ("Quay, Ashby,, South", "Ashby", "South", 1, 1),
        ("ashby", "Ashby", "North", 1, 2),
    ]


def test_job_families_match_held_out_search_terms(spark, sample_dir):
    postings_df = RAW_POSTINGS.read(spark, sample_dir).join(
        queries.discover_job_families(spark, sample_dir), "title"
    )
    substring_match_rate, exact_match_rate, family_count, title_count = (
        postings_df.selectExpr(
            "avg(int(contains(job_title_short, family)))",
            "avg(int(job_title_short = family))",
            "count(DISTINCT family)",
            "count(DISTINCT title)",
        ).first()
    )
    assert exact_match_rate > 0.65
    assert substring_match_rate > 0.8
    assert family_count < title_count / 10

"""Unit tests for column expressions, using literal inputs."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from hireloom.functions import dates, salary, text
from hireloom.sources.documents import with_parsed_json
from hireloom.sources.schemas import TEXT, nullable_struct


def evaluate_column(spark, column, inputs, schema="value string"):
    """Evaluate a column expression on each input and return the results in order."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    return [
        result
        for (result,) in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def test_midpoints(spark):
    ranges = [
        (10.0, 21.0),
        (-10.0, -21.0),
        (2.0, 3.0),
        (7.0, None),
        (None, 9.0),
        (None, None),
    ]
    schema = "salary_min double, salary_max double"
    assert evaluate_column(spark, salary.midpoint(), ranges, schema) == [
        16,
        -16,
        3,
        None,
        None,
        None,
    ]
    assert evaluate_column(spark, salary.tolerant_midpoint(), ranges, schema) == [
        15.5,
        -15.5,
        2.5,
        7,
        9,
        None,
    ]


def test_extracts_city_and_region(spark):
    cases = {
        " Ashby ,  North ": ("Ashby", "North"),
        "Ashby": ("Ashby", ""),
        "Old Town, Ashby, North": ("Old Town", "Ashby"),
        "Ashby,\tNorth": ("Ashby", "\tNorth"),
        ",": ("", ""),
        "": ("", ""),
        None: (None, None),
    }
    assert evaluate_column(
        spark, F.struct(text.extract_city("value"), text.extract_region("value")), cases
    ) == list(cases.values())


def test_remote_flag_matches_case_insensitive_regex(spark):
    descriptions = [
        *[
            "Work REMOTELY",
            "no remote",
            "Hybrid",
            "hybrıd",
            "HYBRİD",
            "hybri\u0307d",
            "hybr",
        ],
        *[
            "wor\u212a from home",
            "work-from-home",
            "work  from home",
            "",
            "é" * 30_000 + " Remote",
        ],
    ]
    expected = [
        bool(re.search("|".join(text.REMOTE_KEYWORDS), value, re.IGNORECASE))
        for value in descriptions
    ]
    assert evaluate_column(
        spark, text.mentions_remote_work("value"), [*descriptions, None]
    ) == [*expected, None]


def test_landing_file_name_from_search_terms(spark):
    file_name = text.landing_file_name(
        text.clean_title("title"), text.clean_country("country")
    )
    searches = [(" Data Engineer\u00a0\n", "\u2003GB "), ("a\tb", "gb"), ("", "")]
    expected = ["DataEngineer_GB.json", "a\tb_gb.json", "_.json"]
    assert (
        evaluate_column(spark, file_name, searches, "title string, country string")
        == expected
    )


def test_parse_iso_preserves_local_time(spark):
    cases = {
        "2026-03-08T02:30:00Z": datetime(2026, 3, 8, 2, 30),
        "2026-09-01T23:59:59-11:30": datetime(2026, 9, 1, 23, 59, 59),
        "2026-09-01T10:00:00.25Z": datetime(2026, 9, 1, 10, 0, 0, 250_000),
        "2026-02-30T10:00:00Z": None,
        "2026-09-01T24:30:00Z": None,
        "2026-09-01": None,
        "": None,
    }
    assert evaluate_column(spark, dates.parse_iso("value"), cases) == list(
        cases.values()
    )


def test_date_parts_at_year_boundary(spark):
    date_parts = F.struct(
        dates.date_key("value"), dates.week_start("value"), dates.month_start("value")
    )
    actual = evaluate_column(
        spark, date_parts, [datetime(2027, 1, 3, 23, 59)], "value timestamp_ntz"
    )
    assert actual == [("20270103", date(2026, 12, 28), date(2027, 1, 1))]


def test_row_hash_distinguishes_column_boundaries_and_nulls(spark):
    pairs = [("a", "bc"), ("ab", "c"), ("", None), (None, ""), (None, None), ("", "")]
    hashes = evaluate_column(
        spark,
        F.hex(text.row_hash("first", "second")),
        pairs,
        "first string, second string",
    )
    assert len(set(hashes)) == len(pairs)


@pytest.mark.parametrize(
    ("texts", "is_whole"),
    [
        (['{"name": "x"}', ' \n{"other": [1, {}]}\n', "{}"], True),
        # Intentionally malformed or non-object JSON.
        (
            [
                "",
                "null",
                "[]",
                '[{"name": "x"}]',
                '{"name": "x"',
                '{"name": "x"} x',
                "{},{}",
                "{'name': 'x'}",
            ],
            False,
        ),
    ],
)
def test_json_parsing_accepts_only_a_single_valid_object(spark, texts, is_whole):
    df = spark.createDataFrame([(content,) for content in texts], "content string")
    parsed_rows = with_parsed_json(
        df, "content", nullable_struct(name=TEXT), "document"
    ).collect()
    assert [row.document is not None for row in parsed_rows] == [is_whole] * len(texts)

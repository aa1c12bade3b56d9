"""Tests for writing search API replies to landing files and reading the landing folder."""

import json

import pytest

from hireloom.errors import JobFailed
from hireloom.extraction.land import LandingSummary, land_replies
from hireloom.extraction.searches import filter_replies
from hireloom.sources.datasets import API_REPLIES, LANDING_FILES
from hireloom.sources.landing_folder import LandingFolder
from hireloom.storage.table import Table
from tests.builders import make_dataframe, make_landing_file, reply
from tests.comparing import values


@pytest.fixture
def report(spark, tmp_path):
    return Table(spark, str(tmp_path / "report"))


@pytest.fixture
def land(spark, tmp_path, report):
    def run(replies, **options):
        folder = LandingFolder(spark, str(tmp_path / "landing"))
        return land_replies(
            make_dataframe(spark, API_REPLIES, replies), folder, report, **options
        )

    return run


def read_landing_files(tmp_path):
    folder = tmp_path / "landing"
    files = (path for path in folder.rglob("*") if path.is_file())
    return {
        str(path.relative_to(folder)): json.loads(path.read_text("utf-8"))
        for path in files
    }


def test_landing_file_preserves_all_job_fields_and_page_order(land, tmp_path):
    jobs = [
        {
            "id": 7,
            "title": 'Pâtissier "日本"',
            "salary_min": 0.1,
            "company": None,
            "extra": {"tags": [1, "a", None]},
        },
        {"id": "7", "huge": 12345678901234567890123, "flag": True},
        {},
    ]
    land(
        [
            reply(1, 0, 51, jobs[:1]),
            reply(3, 2, 51, jobs[2:]),
            reply(2, 1, 51, jobs[:2]),
        ]
    )
    assert read_landing_files(tmp_path) == {
        "1/baker_gb.json": {"job_title_short": "baker", "country": "gb", "jobs": jobs}
    }


def test_rerun_overwrites_only_files_with_the_same_path(land, tmp_path):
    land(
        [
            reply(1, 0),
            reply(2, 1, results=[{"id": "old"}]),
            reply(3, 0, count=0, run_id=2),
        ]
    )
    land([reply(4, 0), reply(5, 1, results=[{"id": "new"}])])
    jobs_by_path = {
        path: envelope["jobs"]
        for path, envelope in read_landing_files(tmp_path).items()
    }
    assert jobs_by_path == {"1/baker_gb.json": [{"id": "new"}], "2/baker_gb.json": []}


def test_non_ascii_file_name_is_preserved_on_overwrite(land, tmp_path):
    (tmp_path / "landing" / "1").mkdir(parents=True)
    (tmp_path / "landing" / "1" / "pâtissier_gb.json").write_text("{}")
    land([reply(1, 0, count=0, job_title="pâtissier")])
    assert {
        path: envelope["jobs"]
        for path, envelope in read_landing_files(tmp_path).items()
    } == {"1/pâtissier_gb.json": []}


@pytest.mark.parametrize(
    ("countries", "titles", "chosen"),
    [
        ([" gb"], None, [1, 3]),
        (None, ["c++dev"], [3]),
        (["de"], ["baker"], [2]),
        ([], None, []),
    ],
)
def test_replies_are_filtered_by_normalized_country_and_title(
    spark, countries, titles, chosen
):
    replies_df = make_dataframe(
        spark,
        API_REPLIES,
        [reply(1, 0), reply(2, 0, country="de"), reply(3, 0, job_title="c++ dev\t")],
    )
    assert values(filter_replies(replies_df, countries, titles), "request_id") == chosen


def test_failed_pages_are_treated_as_empty_but_missing_pages_block_landing(
    land, report, tmp_path
):
    with_failed_page = [
        reply(1, 0, 51),
        reply(2, 1, status_code=500),
        reply(3, 2, results=[{"id": "1"}]),
    ]
    with_missing_page = [reply(4, 0, 51, run_id=2), reply(5, 2, run_id=2)]
    assert land(with_failed_page + with_missing_page) == LandingSummary(
        landed_searches=1, unlanded_searches=1, failed_replies=1
    )
    assert values(report.read()) == [
        ("1/baker_gb.json", True, [1], []),
        ("2/baker_gb.json", False, [], [1]),
    ]
    assert list(read_landing_files(tmp_path)) == ["1/baker_gb.json"]


def test_page_cap_is_configurable(land, tmp_path):
    land([reply(page, page, 999, [{"id": page}]) for page in range(5)], page_cap=2)
    assert read_landing_files(tmp_path)["1/baker_gb.json"]["jobs"] == [
        {"id": 1},
        {"id": 2},
    ]


def test_prevents_path_traversal_via_search_terms(land, tmp_path):
    land([reply(1, 0, count=0, job_title="../../escape")])
    assert [path.parent for path in tmp_path.rglob("*escape*")] == [
        tmp_path / "landing" / "1"
    ]


def test_arbitrary_file_names_and_contents_round_trip(spark):
    names = [
        "a.json",
        "A.json",
        ".net.json",
        "_x.json",
        "c++ 100%25.json",
        "a/b?[*].json",
        "é" * 300,
        "a:b\t.txt",
    ]
    files = [make_landing_file(f"3/{name}", content=name) for name in names] + [
        make_landing_file("-4/empty.json", content="")
    ]
    archive_df = make_dataframe(spark, LANDING_FILES, files)
    columns = ["file_path", "run_id", "file_name", "content"]
    assert values(LandingFolder.unpack(archive_df).read(), *columns) == values(
        archive_df, *columns
    )


def test_flat_folder_read_skips_hidden_and_non_json_files(spark, tmp_path):
    for name in ["baker_gb.json", ".draft.json", "_SUCCESS", "notes.txt"]:
        (tmp_path / name).write_text("{}")
    assert values(
        LandingFolder(spark, str(tmp_path)).read(), "file_path", "run_id"
    ) == [("baker_gb.json", None)]


def test_missing_landing_folder_raises(spark, tmp_path):
    with pytest.raises(JobFailed, match="does not exist"):
        LandingFolder(spark, str(tmp_path / "mistyped")).read()

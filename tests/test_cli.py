"""End-to-end CLI tests, from search API replies to data marts."""

import pytest

from hireloom.catalogue import all_queries
from hireloom.cli import main
from hireloom.plans.extras import EXTRA_MODELS
from tests.builders import (
    at,
    make_feed_record,
    make_landing_file,
    make_salary_fields,
    make_posting,
    reply,
    write_tables,
)

JOB = {
    "id": 1,
    "created": "2026-10-01T09:00:00Z",
    "location": {"display_name": "Ashby, North"},
    **make_salary_fields(30_000),
}
BAKER = {
    "job_title_short": "baker",
    "title": "Baker",
    "company_name": "Oak",
    **make_salary_fields(20_000),
}


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that resolves folder options under ``tmp_path`` and returns (exit status, output)."""
    write_tables(
        tmp_path / "data",
        api_replies=[reply(1, 0), reply(2, 1, results=[JOB])],
        landing_files=[make_landing_file("2/chef_gb.json", [{"id": 9}])],
        posting_feed=[
            make_feed_record(1, "2", at(6), company_name="Elm"),
            make_feed_record(2, "2", at(7)),
        ],
        raw_postings=[
            make_posting(day, job_posted_date=at(day), **BAKER) for day in (1, 2)
        ],
    )

    def run_command(command, folders=""):
        options = [f"--{name}={tmp_path / name}" for name in folders.split()]
        return main([*command.split(), *options]), "".join(capsys.readouterr())

    return run_command


def succeeded(result, *expected_output):
    status, output = result
    return status == 0 and all(text in output for text in expected_output)


def test_pipeline_step_by_step(run):
    assert succeeded(run("land", "data landing report"), "landed_searches=1")
    assert succeeded(run("preview", "landing"), "Ashby, North")
    assert succeeded(
        run("load --stamp 2026-10-05", "landing warehouse"), "rows_loaded=1"
    )
    assert succeeded(run("build", "warehouse"), "fact_postings")
    assert succeeded(run("test", "warehouse"), "all tests passed")
    assert succeeded(run("stream --job fact-lookup", "data warehouse output"), "2 rows")

    assert succeeded(run("merge", "data warehouse"), "has 2 rows")
    status, output = run("test", "warehouse")
    assert status == 1
    assert "FAIL  postings_kept" in output


def test_full_refresh(run):
    assert succeeded(run("refresh", "data landing warehouse"))
    assert succeeded(
        run("show --model average_salary_by_location", "warehouse"), "North", "30000.0"
    )
    assert succeeded(run("describe", "warehouse"), "week_number")
    assert succeeded(
        run("resume --refresh-id nightly", "landing warehouse"),
        "fact_postings: published by attempt 1",
    )


def test_selective_refresh_and_incremental_update(run):
    assert succeeded(
        run("land --countries de", "data landing report"), "landed_searches=0"
    )
    assert succeeded(
        run("refresh-chosen --titles baker", "data landing warehouse"),
        "baker_gb.json",
        "added",
    )
    assert succeeded(run("finish-build", "warehouse"), "built: nothing")
    assert succeeded(run("load-current", "landing warehouse"), "rows_loaded=1")
    assert succeeded(run("update-star", "data warehouse"), "has 2 rows")


def test_alternative_load_and_maintenance_commands(run):
    assert succeeded(run("refresh-mirror", "data landing warehouse"))
    assert succeeded(run("restore", "data landing"))
    assert succeeded(run("load-mirror", "landing warehouse"), "rows_loaded=2")
    assert succeeded(run("load-strict", "landing warehouse"), "loaded")
    assert succeeded(run("compact", "landing warehouse"), "has 2 rows")
    assert succeeded(
        run("backfill --first-day 2026-10-07", "data warehouse"), "has 1 rows"
    )
    assert succeeded(run("export", "data output"))


def test_builds_extra_tables_in_attached_warehouse(run):
    assert succeeded(run("attach", "data warehouse"), "has 2 rows")
    assert not succeeded(run("attach", "data warehouse"))
    assert succeeded(run("build", "warehouse"))
    assert succeeded(
        run("build-extras", "warehouse"), *(model.name for model in EXTRA_MODELS)
    )
    assert succeeded(
        run("build-extras --select dim_company", "warehouse"),
        "dim_company, fact_one_row_per_posting",
    )
    assert succeeded(run("show --model dim_company", "warehouse"), "C1", "Oak")
    assert succeeded(run("company-keys", "data warehouse"), "has 2 rows")
    assert succeeded(run("history", "data warehouse"), "has 1 rows")


@pytest.mark.parametrize(
    ("command", "folders", "report"),
    [
        (
            "train-salary --test-from 2026-10-02",
            "warehouse output",
            "of the median: 0.0",
        ),
        (
            "train-roles --test-from 2026-10-02",
            "warehouse output",
            "test accuracy: 1.0",
        ),
        ("backtest --months 2026-11-01", "warehouse", "2026-11-01"),
    ],
)
def test_training(run, command, folders, report):
    run("attach", "data warehouse")
    assert succeeded(run(command, folders), report)


def test_queries_by_name(run):
    assert succeeded(run("list"), *all_queries())
    assert succeeded(run("query --name advert_lifetimes", "data"), "2026-10-06")


@pytest.mark.parametrize(
    ("command", "folders", "complaint"),
    [
        ("load", "landing warehouse", "does not exist"),
        ("build", "warehouse", "model stage_postings failed"),
        ("stream --job upsert-latest", "output", "needs --data"),
    ],
)
def test_failures_set_the_exit_status(run, command, folders, complaint):
    status, output = run(command, folders)
    assert status == 1
    assert complaint in output

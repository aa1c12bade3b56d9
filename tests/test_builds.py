"""Tests for building, rebuilding, validating and resuming the star schema."""

from dataclasses import replace

import pytest

from hireloom.errors import JobFailed, NotPublished, JobInterrupted
from hireloom.plans import refresh, star
from hireloom.plans.dictionary import build_data_dictionary
from hireloom.plans.refresh import STEPS, ResumableRefresh
from hireloom.quality.star_tests import run_star_tests
from hireloom.sources.datasets import API_REPLIES, LANDING_FILES, RAW_POSTINGS
from hireloom.sources.landing_folder import LandingFolder
from hireloom.storage.warehouse import RAW_TABLE, Warehouse
from tests.builders import (
    at,
    make_dataframe,
    make_landing_file,
    make_salary_fields,
    make_posting,
)
from tests.comparing import values

POSTINGS = [
    make_posting(
        1,
        job_title_short="baker",
        location="Ashby, North",
        job_posted_date=at(3),
        **make_salary_fields(100)
    ),
    make_posting(
        2,
        job_title_short="baker",
        location="Brill, South",
        job_posted_date=at(1),
        **make_salary_fields(400)
    ),
    make_posting(
        3, job_title_short="chef", location="Ashby, South", job_posted_date=at(2)
    ),
    make_posting(4, **make_salary_fields(900)),
]

TABLES = [star.STAGING, star.ROLES, star.LOCATIONS, star.DATES, star.FACT]


@pytest.fixture
def warehouse(spark, tmp_path):
    star_warehouse = Warehouse(spark, str(tmp_path))
    star_warehouse.table(RAW_TABLE).replace(
        make_dataframe(spark, RAW_POSTINGS, POSTINGS)
    )
    star.build_star(star_warehouse).raise_on_failure()
    return star_warehouse


def get_table_versions(warehouse):
    return [warehouse.table(relation).current().number for relation in TABLES]


def test_marts_are_sorted_views_counting_postings_once_per_city_region(
    spark, warehouse
):
    assert (
        spark.catalog.getTable(warehouse.catalog_name(star.SALARY_BY_ROLE)).tableType
        == "VIEW"
    )
    assert warehouse.read_view(star.SALARY_BY_ROLE).collect() == [
        ("chef", None),
        (None, 900),
        ("baker", 200),
    ]
    assert warehouse.read_view(star.SALARY_BY_LOCATION).take(2) == [
        ("baker", "South", 250),
        ("baker", "North", 100),
    ]
    assert [row.day_name for row in warehouse.read_table(star.DATES).collect()] == [
        "Thu",
        "Fri",
        "Sat",
    ]


def test_data_dictionary_describes_every_stored_column(warehouse):
    expected = []
    for model in star.STAR_MODELS:
        model_df = model.read(warehouse)
        rows = model_df.collect()
        model_metadata = (
            model.name,
            model.materialization,
            list(model.inputs),
            len(rows),
        )
        for position, (name, dtype) in enumerate(model_df.dtypes, start=1):
            expected.append(
                (
                    *model_metadata,
                    position,
                    name,
                    dtype,
                    sum(row[name] is None for row in rows),
                )
            )
    assert values(build_data_dictionary(warehouse)) == sorted(expected)


def test_selective_build_reads_unselected_models_from_storage(spark, warehouse):
    warehouse.table(RAW_TABLE).replace(
        make_dataframe(spark, RAW_POSTINGS, POSTINGS[:1])
    )
    star.build_star(warehouse, "dim_dates").raise_on_failure()
    assert get_table_versions(warehouse) == [1, 1, 1, 2, 2]
    assert warehouse.read_table(star.FACT).count() == 6

    star.build_star(warehouse, "").raise_on_failure()
    assert get_table_versions(warehouse) == [2, 2, 2, 3, 3]
    assert values(warehouse.read_view(star.SALARY_BY_ROLE)) == [("baker", 100)]


def test_build_scans_staging_once_for_dimensions_and_once_for_fact(warehouse, passes):
    star.build_star(warehouse).raise_on_failure()
    staging_files = set(warehouse.read_table(star.STAGING).inputFiles())
    assert sum(staging_files <= files for files in passes) == 2


@pytest.mark.parametrize(
    "postings",
    [
        [],
        POSTINGS[:3],
        POSTINGS[3:],
        [*POSTINGS, *POSTINGS, make_posting(5, job_title_short="", location="")],
    ],
    ids=["no postings", "no nulls", "only nulls", "repeated and blank"],
)
def test_dimensions_built_together_match_standalone_builds(spark, tmp_path, postings):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.table(RAW_TABLE).replace(make_dataframe(spark, RAW_POSTINGS, postings))
    star.build_models(warehouse, star.STAR_MODELS[:4]).raise_on_failure()
    for model in star.STAR_MODELS[1:4]:
        actual_df = model.read(warehouse)
        expected_df = model.transform(warehouse.read_table(star.STAGING))
        assert (actual_df.dtypes, values(actual_df)) == (
            expected_df.dtypes,
            values(expected_df),
        )


def test_missing_staging_column_fails_only_the_dependent_dimension(warehouse):
    staging = warehouse.table(star.STAGING)
    staging.replace(staging.read().drop("job_posted_date"))
    report = star.build_models(warehouse, star.STAR_MODELS[1:])
    assert (sorted(report.built), list(report.failed)) == (
        ["dim_location", "dim_roles"],
        ["dim_dates"],
    )


def test_models_downstream_of_a_failure_are_skipped(warehouse):
    models = [
        (
            replace(model, transform=lambda df: df.select("absent"))
            if model.relation == star.DATES
            else model
        )
        for model in star.STAR_MODELS
    ]
    report = star.build_models(warehouse, models)
    assert list(report.failed) == ["dim_dates"]
    assert set(report.skipped) == {
        "fact_postings",
        "average_salary_by_role",
        "average_salary_by_location",
    }
    with pytest.raises(JobFailed, match="dim_dates"):
        report.raise_on_failure()
    assert get_table_versions(warehouse) == [2, 2, 2, 1, 1]


def test_marts_stay_consistent_while_rebuild_reassigns_surrogate_keys(spark, warehouse):
    def interrupt_at_fact(step):
        if step == "fact_postings":
            raise JobInterrupted

    marts = [star.SALARY_BY_ROLE, star.SALARY_BY_LOCATION]
    by_role, by_location = (values(warehouse.read_view(mart)) for mart in marts)
    new_posting = make_posting(
        5, job_title_short="actor", location="Abbey, East", **make_salary_fields(7)
    )
    warehouse.table(RAW_TABLE).replace(
        make_dataframe(spark, RAW_POSTINGS, [*POSTINGS, new_posting])
    )
    with pytest.raises(JobInterrupted):
        star.build_models(warehouse, star.STAR_MODELS, before_publish=interrupt_at_fact)
    reopened = Warehouse(spark, warehouse.root, name="during_rebuild")
    assert [values(spark.table(warehouse.catalog_name(mart))) for mart in marts] == [
        by_role,
        by_location,
    ]
    assert [values(reopened.read_view(mart)) for mart in marts] == [
        by_role,
        by_location,
    ]

    star.finish_build(reopened).raise_on_failure()
    assert get_table_versions(warehouse) == [2] * len(TABLES)
    assert values(warehouse.read_view(star.SALARY_BY_ROLE)) == [("actor", 7), *by_role]
    assert values(warehouse.read_view(star.SALARY_BY_LOCATION)) == [
        ("actor", "East", 7),
        *by_location,
    ]
    assert star.finish_build(reopened).built == []


def test_unknown_model_raises():
    with pytest.raises(JobFailed, match="unknown model"):
        star.get_downstream_models("dim_weather")


def test_star_tests_detect_injected_data_errors(warehouse):
    fact = warehouse.table(star.FACT)
    roles = warehouse.table(star.ROLES)
    fact.replace(fact.read().filter("job_id != '2'"))
    roles.replace(roles.read().selectExpr("'R1' AS role_id", "role"))
    assert dict(values(run_star_tests(warehouse), "test_name", "failures")) == {
        "fact_job_id_unique": 2,
        "fact_role_present": 1,
        "fact_location_present": 1,
        "fact_date_present": 1,
        "locations_used": 2,
        "postings_kept": 1,
        "fact_keys_resolve": 2,
        "dimension_keys_unique": 2,
    }


def test_refresh_skips_build_after_failed_load(spark, monkeypatch, tmp_path):
    def failing_load(*_):
        raise JobFailed("no room")

    monkeypatch.setattr(refresh, "load_raw", failing_load)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing = LandingFolder(spark, str(tmp_path / "landing"))
    with pytest.raises(JobFailed, match="no room"):
        refresh.refresh_warehouse(
            make_dataframe(spark, API_REPLIES, []), landing, warehouse, at(5)
        )
    assert warehouse.table(star.STAGING).current() is None


@pytest.mark.parametrize(
    "stop_during", ["load_raw_snapshot", "dim_location", "average_salary_by_location"]
)
def test_interrupted_refresh_resumes_from_persisted_state(spark, tmp_path, stop_during):
    def interrupt(step):
        if step == stop_during:
            raise JobInterrupted

    jobs = [
        {
            "id": 1,
            "location": {"display_name": "Ashby, North"},
            **make_salary_fields(100),
        }
    ]
    landing = LandingFolder.unpack(
        make_dataframe(spark, LANDING_FILES, [make_landing_file("1/a.json", jobs)])
    )
    first_attempt = ResumableRefresh(Warehouse(spark, str(tmp_path)), "nightly")
    with pytest.raises(JobInterrupted):
        first_attempt.run(landing, at(5), interrupt)
    finished_steps = first_attempt.finished_steps()
    assert stop_during not in finished_steps
    with pytest.raises(NotPublished):
        first_attempt.warehouse.read_view(star.SALARY_BY_LOCATION)

    second_attempt = ResumableRefresh(Warehouse(spark, str(tmp_path)), "nightly")
    second_attempt.run(landing, at(5))
    assert second_attempt.finished_steps() == {
        step: 1 if step in finished_steps else 2 for step in STEPS
    }
    assert get_table_versions(second_attempt.warehouse) == [1] * len(TABLES)
    assert values(second_attempt.warehouse.read_view(star.SALARY_BY_LOCATION)) == [
        ("baker", "North", 100)
    ]


def test_finished_step_is_invalidated_when_its_input_is_replaced(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))

    def publish_and_get_finished_steps(relation, **labels):
        warehouse.table(relation).replace(spark.range(1), labels=labels)
        return ResumableRefresh(warehouse, "nightly").finished_steps()

    publish_and_get_finished_steps(RAW_TABLE, refresh="nightly", attempt=1)
    assert (
        len(publish_and_get_finished_steps(star.STAGING, refresh="nightly", attempt=1))
        == 2
    )
    assert publish_and_get_finished_steps(RAW_TABLE) == {}
    assert publish_and_get_finished_steps(RAW_TABLE, refresh="nightly", attempt=2) == {
        "load_raw_snapshot": 2
    }

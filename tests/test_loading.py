"""Tests for what the load jobs write, quarantine and leave unchanged. The malformed files are synthetic."""

import re

import pytest

from hireloom.errors import CheckFailed
from hireloom.loading import export, legacy, snapshot
from hireloom.loading.compaction import compact_landing
from hireloom.loading.envelopes import explode_jobs, posting_columns
from hireloom.loading.snapshot import (
    QUARANTINE_TABLE,
    LoadSummary,
    load_current,
    load_mirror,
    load_raw,
)
from hireloom.loading.strict import (
    RUN_IDS_PER_PARTITION,
    load_runs_strictly,
    read_snapshot,
)
from hireloom.session import session_settings
from hireloom.sources.datasets import LANDING_FILES, POSTING_FEED
from hireloom.sources.landing_folder import LandingFolder
from hireloom.storage.table import Table
from hireloom.storage.warehouse import RAW_TABLE, Warehouse
from tests.builders import at, make_dataframe, make_landing_file
from tests.comparing import assert_same_rows, get_executed_plan, values

MIXED_FILES = [
    make_landing_file(
        "10/baker_gb.json",
        [{"id": 1, "created": "soon"}, {"id": "1", "salary_min": 16777217}, {}],
    ),
    make_landing_file("9/chef_gb.json", [{"id": 1}, {"id": 2}], role="chef"),
    make_landing_file("9/cut_gb.json", content='{"jobs": [{"id": 3}'),
    make_landing_file("9/none_gb.json", content='{"jobs": null}'),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def mixed_files(spark):
    return make_dataframe(spark, LANDING_FILES, MIXED_FILES)


def test_load_deduplicates_jobs_and_quarantines_invalid_records(warehouse, mixed_files):
    summary = load_raw(mixed_files, warehouse, at(5))
    assert summary == LoadSummary(
        rows_loaded=2, repeats_dropped=1, quarantined_files=2, quarantined_jobs=2
    )
    loaded_rows = values(
        warehouse.read_table(RAW_TABLE),
        "id",
        "job_title_short",
        "salary_min",
        "load_date",
    )
    assert loaded_rows == [("1", "baker", 16777217, at(5)), ("2", "chef", None, at(5))]
    assert values(
        warehouse.read_table(QUARANTINE_TABLE), "file_path", "position", "reason"
    ) == [
        ("10/baker_gb.json", 0, "bad_date"),
        ("10/baker_gb.json", 2, "null_id"),
        ("9/cut_gb.json", None, "malformed"),
        ("9/none_gb.json", None, "no_jobs"),
    ]


def test_quarantine_write_skips_valid_jobs_via_partition_pruning(
    monkeypatch, warehouse, mixed_files
):
    written_dfs, original_replace = {}, Table.replace

    def spy_replace(table, df, *args, **kwargs):
        written_dfs[table.path] = df
        original_replace(table, df, *args, **kwargs)

    monkeypatch.setattr(Table, "replace", spy_replace)
    load_raw(mixed_files, warehouse, at(5))
    plan = get_executed_plan(written_dfs[warehouse.table(QUARANTINE_TABLE).path])
    assert re.search(r"DataFilters: \[\].*PartitionFilters: \[\w", plan)


@pytest.mark.parametrize(("own_cost", "scratch_files"), [(None, 2), ("4m", 50)])
def test_small_landing_files_share_a_task(
    spark, warehouse, passes, own_cost, scratch_files
):
    files = [
        make_landing_file(f"1/{job_id}.json", [{"id": job_id}]) for job_id in range(200)
    ]
    landing = LandingFolder.unpack(make_dataframe(spark, LANDING_FILES, files))
    open_cost_key = "spark.sql.files.openCostInBytes"
    settings = {
        "spark.sql.files.maxPartitionBytes": "16m",
        "spark.sql.files.minPartitionNum": "1",
    }
    with session_settings(
        spark, settings | ({open_cost_key: own_cost} if own_cost else {})
    ):
        assert load_raw(landing.read(), warehouse, at(5)).rows_loaded == 200
        assert spark.conf.get(open_cost_key, None) == own_cost
    assert (
        len(
            {path for input_files in passes for path in input_files if "/step-" in path}
        )
        == scratch_files
    )


def test_deduplication_input_preserves_parse_partition_count(
    monkeypatch, spark, warehouse
):
    dedup_inputs = []
    partition_counts = []
    original_keep_first = snapshot.keep_first

    def spy_keep_first(jobs_df, *args):
        dedup_inputs.append(jobs_df)
        return original_keep_first(jobs_df, *args)

    monkeypatch.setattr(snapshot, "keep_first", spy_keep_first)
    files_df = make_dataframe(
        spark,
        LANDING_FILES,
        [
            make_landing_file(f"1/{job_id}.json", [{"id": job_id}])
            for job_id in range(30)
        ],
    )
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        repartitioned_df = files_df.repartition(3, "file_path")
        load_raw(
            repartitioned_df,
            warehouse,
            at(5),
            check=lambda _: partition_counts.append(
                dedup_inputs[0].rdd.getNumPartitions()
            ),
        )
    assert partition_counts == [3]


@pytest.mark.parametrize(
    ("files", "counts"),
    [
        ([], (0, 0, 0, 0)),
        (MIXED_FILES[1:2], (2, 0, 0, 0)),
        (MIXED_FILES[2:], (0, 0, 2, 0)),
        (
            [
                *MIXED_FILES,
                *MIXED_FILES,
                make_landing_file("9/null_gb.json", content=None),
            ],
            (2, 4, 5, 4),
        ),
    ],
    ids=["no files", "all sound", "all faulty", "repeated and null"],
)
def test_quarantine_matches_rows_that_fail_validation(spark, warehouse, files, counts):
    files = make_dataframe(spark, LANDING_FILES, files)
    assert load_raw(files, warehouse, at(5)) == LoadSummary(*counts)
    quarantine_df = warehouse.read_table(QUARANTINE_TABLE)
    invalid_df = snapshot.validate_jobs(files).filter("reason IS NOT NULL")
    assert quarantine_df.dtypes == invalid_df.dtypes
    assert_same_rows(quarantine_df.collect(), invalid_df.collect())


def test_load_overwrites_entire_table(spark, warehouse, mixed_files):
    load_mirror(
        make_dataframe(
            spark, LANDING_FILES, [make_landing_file("1/a.json", [{"id": "gone"}])]
        ),
        warehouse,
    )
    load_mirror(mixed_files, warehouse)
    assert values(warehouse.read_table(RAW_TABLE), "id", "salary_min") == [
        ("1", 16777216),
        ("2", None),
    ]


@pytest.mark.parametrize(
    "faulty_step", [lambda df, *_: df, lambda df, *_: df.filter("id = '2'")]
)
def test_load_with_duplicate_or_missing_rows_is_not_published(
    monkeypatch, warehouse, mixed_files, faulty_step
):
    load_raw(mixed_files, warehouse, at(5))
    monkeypatch.setattr(snapshot, "keep_first", faulty_step)
    with pytest.raises(CheckFailed):
        load_raw(mixed_files, warehouse, at(6))
    assert values(warehouse.read_table(RAW_TABLE), "id", "load_date") == [
        ("1", at(5)),
        ("2", at(5)),
    ]


def test_strict_load_overwrites_only_snapshots_of_valid_runs(spark, warehouse):
    snapshots_table = warehouse.table("raw.snapshots")
    violations_table = warehouse.table("raw.offenders")
    other_partition_run_id = 5 * RUN_IDS_PER_PARTITION

    def load_runs(jobs_by_run, load_date):
        files = [
            make_landing_file(f"{run_id}/a.json", jobs)
            for run_id, jobs in jobs_by_run.items()
        ]
        return load_runs_strictly(
            make_dataframe(spark, LANDING_FILES, files),
            snapshots_table,
            violations_table,
            load_date,
        )

    load_runs(
        {run_id: [{"id": "old"}] for run_id in (1, 2, 3, 4, other_partition_run_id)},
        at(1),
    )
    duplicate_jobs = [{"id": "new", "title": "first"}, {"id": "new", "title": "second"}]
    run_status_df = load_runs(
        {1: duplicate_jobs, 2: [{"id": "new"}, {}], 3: [], other_partition_run_id: []},
        at(2),
    )

    assert values(run_status_df.filter("status = 'refused'"), "run_id") == [2]
    assert values(violations_table.read(), "file_path", "null_ids") == [("2/a.json", 1)]
    stored_rows = values(snapshots_table.read(), "run_id", "id", "load_date")
    assert stored_rows == [(1, "new", at(2)), (2, "old", at(1)), (4, "old", at(1))]
    assert values(read_snapshot(snapshots_table, 1), "id", "title") == [
        ("new", "first")
    ]

    files_before = set(snapshots_table.read().inputFiles())
    load_runs({5: [{"id": "next"}]}, at(3))
    assert files_before < set(snapshots_table.read().inputFiles())


def test_load_current_drops_delisted_postings_and_updates_salaries(spark, warehouse):
    files = [
        make_landing_file(
            "1/a.json",
            [{"id": "delisted"}, {"id": "revised", "salary_min": 10}],
            landed_at=at(1),
        ),
        make_landing_file(
            "2/a.json", [{"id": "revised", "salary_min": 20}], landed_at=at(2)
        ),
        make_landing_file("3/a.json", content="", landed_at=at(3)),
        make_landing_file(
            "1/b.json", [{"id": "revised", "salary_min": 30}, {"id": "kept"}]
        ),
    ]
    assert (
        load_current(
            make_dataframe(spark, LANDING_FILES, files), warehouse, at(5)
        ).quarantined_files
        == 1
    )
    assert values(warehouse.read_table(RAW_TABLE), "id", "salary_min") == [
        ("kept", None),
        ("revised", 20),
    ]


def test_compaction_partitions_by_country_and_skips_newer_malformed_files(
    spark, warehouse
):
    files = [
        make_landing_file("1/a.json", [{"id": "stale"}], landed_at=at(1)),
        make_landing_file(
            "2/a.json", [{"id": "fresh", "description": "whole"}], landed_at=at(2)
        ),
        make_landing_file("3/a.json", content="", landed_at=at(3)),
        make_landing_file("1/b.json", [{"id": "other"}], country="de"),
    ]
    target_table = warehouse.table("raw.current")
    report_table = warehouse.table("raw.unreadable")
    compact_landing(
        make_dataframe(
            spark, LANDING_FILES, [make_landing_file("1/c.json", [{}], country="fr")]
        ),
        target_table,
        report_table,
    )
    compact_landing(
        make_dataframe(spark, LANDING_FILES, files), target_table, report_table
    )
    assert values(target_table.read(), "country", "id", "description") == [
        ("de", "other", None),
        ("gb", "fresh", "whole"),
    ]
    assert {path.split("/")[-2] for path in target_table.read().inputFiles()} == {
        "country=de",
        "country=gb",
    }
    assert values(report_table.read()) == [("3/a.json", "malformed")]


def test_flattening_reports_unreadable_files(warehouse, mixed_files):
    report_table = warehouse.table("raw.unreadable")
    assert values(legacy.flatten_records(mixed_files, report_table), "job_id") == [
        "1",
        "1",
        "1",
        "2",
        None,
    ]
    assert values(report_table.read()) == [
        ("9/cut_gb.json", "malformed"),
        ("9/none_gb.json", "no_jobs"),
    ]


def test_export_round_trip_preserves_all_fields(spark, awkward_dir, tmp_path):
    feed_df = POSTING_FEED.read(spark, awkward_dir)
    export_dir = str(tmp_path / "export")
    export.export_envelopes(feed_df, export_dir, size=7)
    reloaded_df = explode_jobs(export.read_envelopes(spark, export_dir)).select(
        "country", *posting_columns()
    )
    assert_same_rows(
        reloaded_df.collect(), feed_df.distinct().select(reloaded_df.columns).collect()
    )

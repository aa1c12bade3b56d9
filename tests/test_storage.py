"""Tests for tables, the warehouse and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from hireloom.errors import CheckFailed, JobFailed, NotPublished
from hireloom.loading.checks import check_one_row_per_id, check_primary_key
from hireloom.storage.scratch import CHECKPOINT_SETTING, materialize, scratch_folder
from hireloom.storage.table import Table
from hireloom.storage.warehouse import Warehouse
from tests.comparing import values


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


def test_table_is_unreadable_until_published(spark, table):
    with pytest.raises(NotPublished):
        table.read()
    table.create_if_absent(spark.range(0).schema)
    assert values(table.read()) == []


def test_table_can_be_overwritten_by_query_that_reads_it(spark, table):
    table.replace(spark.range(3))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    table.append(spark.range(1))
    assert values(table.read()) == [0, 10, 11, 12]


def test_failed_writes_and_checks_preserve_existing_rows(spark, table):
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('lost')) AS id")
        )
    with pytest.raises(CheckFailed):
        table.replace(spark.range(4).selectExpr("id % 2 AS id"), check_primary_key)
    assert values(table.read()) == [0, 1]


def test_concurrent_write_conflict_fails_later_commit(spark, table):
    with pytest.raises(JobFailed, match="another job"):
        table.replace(
            spark.range(1),
            check=lambda _: Table(spark, table.path).replace(spark.range(5, 6)),
        )
    assert values(table.read()) == [5]
    assert len(table.unused_folders()) == 1


def test_partition_overwrite_preserves_other_partitions(spark, table):
    table.replace(
        spark.range(6).withColumn("part", F.col("id") % 3), partition_by="part"
    )
    table.replace_partitions(
        spark.range(30, 31).withColumn("part", F.col("id") % 3),
        "part",
        lambda part: part != "2",
    )
    assert values(table.read()) == [(2, 2), (5, 2), (30, 0)]


@pytest.mark.parametrize(
    ("ids", "expected_rows", "complaint"),
    [
        (["1", None], None, "null id"),
        (["1", "1"], None, "repeat"),
        (["1", "2"], 3, "2 rows were written"),
    ],
)
def test_primary_key_check(spark, ids, expected_rows, complaint):
    with pytest.raises(CheckFailed, match=complaint):
        check_primary_key(
            spark.createDataFrame([(row_id,) for row_id in ids], "id string"),
            "id",
            expected_rows,
        )


def test_row_count_check_validates_each_group(spark):
    source_df = spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b")], "day int, id string"
    )
    check_one_row_per_id(source_df.distinct(), source_df, ["day"])
    with pytest.raises(CheckFailed):
        check_one_row_per_id(source_df.filter("day = 1"), source_df, ["day"])


def test_views_reflect_table_updates_and_persist_across_catalogs(spark, tmp_path):
    root = str(tmp_path / "it's a warehouse")
    warehouse = Warehouse(spark, root)
    warehouse.table("raw.numbers").replace(spark.range(3))
    warehouse.publish_view(
        "marts.total",
        "SELECT sum(id) AS total FROM {numbers}",
        {"numbers": "raw.numbers"},
    )
    assert values(spark.table(f"{warehouse.name}_marts.total")) == [3]

    warehouse.table("raw.numbers").replace(spark.range(5))
    assert values(warehouse.read_view("marts.total")) == [10]
    assert values(Warehouse(spark, root, name="reopened").read_view("marts.total")) == [
        10
    ]


def test_warehouse_reads_appended_and_partitioned_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    df = spark.range(1).withColumn("part", F.lit(7))
    warehouse.table("history.partitioned").replace(df, partition_by="part")
    warehouse.table("history.appended").replace(df)
    warehouse.table("history.appended").append(df)
    assert values(warehouse.read_table("history.partitioned")) == [(0, 7)]
    assert values(warehouse.read_table("history.appended")) == [(0, 7), (0, 7)]


def test_scratch_files_are_written_to_session_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get(CHECKPOINT_SETTING)).as_uri()
    assert all(
        path.startswith(checkpoint_uri)
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(JobFailed, match=CHECKPOINT_SETTING):
        scratch_folder(cluster_session, "step")

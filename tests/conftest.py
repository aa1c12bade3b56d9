import os
from pathlib import Path

import pytest

from hireloom.session import build_session, session_settings
from tests.awkward_data import write_edge_case_tables
from tests.builders import LARGE_SCALE_CONF, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # A time zone with daylight saving and a half-hour offset exposes time-zone-dependent results.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.driver.memory": "4g",
        # Tests run many plans once each, so full JIT optimization would cost more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def large_plans(spark):
    with session_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture
def passes(spark, monkeypatch):
    """Record the set of input files for each Parquet write and each collect that the test runs."""
    input_file_sets = []
    dataframe_cls = type(spark.range(0))
    writer_cls = type(spark.range(0).write)
    original_collect = dataframe_cls.collect
    original_parquet = writer_cls.parquet

    def spy_collect(df):
        input_file_sets.append(set(df.inputFiles()))
        return original_collect(df)

    def spy_parquet(writer, *args, **options):
        input_file_sets.append(set(writer._df.inputFiles()))
        return original_parquet(writer, *args, **options)

    monkeypatch.setattr(dataframe_cls, "collect", spy_collect)
    monkeypatch.setattr(writer_cls, "parquet", spy_parquet)
    return input_file_sets


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))

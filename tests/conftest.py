"""Shared test fixtures. Input tables are located through the TEST_DATA_DIR environment variable."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tallyforge.session import build_local_session
from tallyforge.sources.tables import create_small_dataframe
from tallyforge.workspace import CHECKPOINT_SETTING
from tests.support import physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_local_session(
        cores=8,
        memory="8g",
        settings={CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared"))},
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def wide_spark(spark: SparkSession) -> SparkSession:
    """Return a session with automatic broadcast joins and partition coalescing disabled, to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "5")
    return session


@pytest.fixture
def table(wide_spark: SparkSession) -> Callable[[str, Iterable[Sequence]], DataFrame]:
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda schema, rows: create_small_dataframe(wide_spark, rows, schema)


@pytest.fixture
def folder(tmp_path) -> str:
    """Return the path of an empty temporary directory."""
    return str(tmp_path)


@pytest.fixture
def stored_plans(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Capture the physical plan of every checkpoint and Parquet write during the test."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_checkpoint = dataframe_cls.checkpoint

    def recording_write(writer: DataFrameWriter, *args, **options) -> None:
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **options)

    def recording_checkpoint(df: DataFrame) -> DataFrame:
        plans.append(physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording_write)
    monkeypatch.setattr(dataframe_cls, "checkpoint", recording_checkpoint)
    return plans

"""Shared fixtures for the Spark session and input datasets."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from hirelens.folders import ManagedFolder
from hirelens.session import build_session
from hirelens.sources.inputs import Inputs
from hirelens.sources.store import PostingStore
from hirelens.sources.warehouse import Warehouse
from tests.tables import LOOKUP_TABLES, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), LOOKUP_TABLES)


@pytest.fixture
def make_inputs(spark, tmp_path_factory):
    """Build input tables from rows, using the default lookup tables unless overridden."""

    def make_reader(**tables) -> Inputs:
        return Inputs(
            spark,
            write_tables(
                tmp_path_factory.mktemp("inputs"), {**LOOKUP_TABLES, **tables}
            ),
        )

    return make_reader


@pytest.fixture
def store(spark, tmp_path) -> PostingStore:
    return PostingStore(spark, str(tmp_path / "store"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def settings(spark):
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(values: dict[str, str]) -> None:
        for key, value in values.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stopping(monkeypatch):
    """Return a context manager that crashes a job just before or just after its next commit.

    Cleanup is disabled to simulate a killed process.
    """
    original_rename = ManagedFolder.rename

    @contextmanager
    def crash_on_commit(after_commit: bool = False) -> Iterator[None]:
        def failing_rename(folder: ManagedFolder, path: str) -> None:
            if after_commit:
                original_rename(folder, path)
            raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(ManagedFolder, "rename", failing_rename)
            patch.setattr(ManagedFolder, "remove", lambda folder: None)
            yield

    return crash_on_commit

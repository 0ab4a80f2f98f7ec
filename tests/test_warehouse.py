"""Tests that warehouse commits are atomic, ordered and append-only."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from hirelens.scratch import create_scratch_dir, get_shared_dir
from hirelens.sources.warehouse import Table
from tests.comparing import collect_sorted_tuples

LOG_TABLE = Table("log", "k bigint, v string")
PARTITIONED_TABLE = Table("by_value", "k bigint, v string", partition_by=("v",))
KEYED_TABLE = Table("latest", "k bigint, v string", key=("k",))


@pytest.fixture
def rows(spark):
    return lambda *pairs: spark.createDataFrame(pairs, LOG_TABLE.schema)


def test_unwritten_table_is_empty_with_declared_schema(warehouse):
    assert warehouse.read(LOG_TABLE).dtypes == [("k", "bigint"), ("v", "string")]
    assert warehouse.read(LOG_TABLE).isEmpty()


def test_failed_commit_rolls_back_and_removes_staged_files(warehouse, rows):
    with pytest.raises(InterruptedError), warehouse.commit("first") as commit:
        commit.append(LOG_TABLE, commit.spool(rows((1, "a"))))
        assert warehouse.read(LOG_TABLE).isEmpty()
        raise InterruptedError
    assert not warehouse.has_commit("first")
    assert not list(Path(warehouse.path).iterdir())


def test_concurrent_writer_that_commits_last_fails(warehouse, rows):
    with pytest.raises(
        Py4JJavaError, match="already exists"
    ), warehouse.commit() as slow_commit:
        slow_commit.append(LOG_TABLE, rows((1, "slow")))
        with warehouse.commit() as quick_commit:
            quick_commit.append(LOG_TABLE, rows((1, "quick")))
    assert collect_sorted_tuples(warehouse.read(LOG_TABLE)) == [(1, "quick")]


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert create_scratch_dir(spark, "test").path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))

"""Tests for store transactions and scratch directory handling."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, floor

from chatloom.operators.incremental import upsert
from chatloom.sources.scratch import (
    CHECKPOINT_DIR,
    materialize,
    scratch_scope,
    get_checkpoint_dir,
)
from chatloom.sources.store import Store
from tests.support import collect_sorted_rows


def ids(df) -> list[int]:
    return [row_id for (row_id,) in collect_sorted_rows(df)]


def test_transactions_are_atomic_and_isolated(spark, output_dir):
    output = Store(spark, output_dir)
    with output.transaction() as store:
        store.replace("a", spark.range(2))
    initial_snapshot = output.snapshot()

    with pytest.raises(ConnectionError), output.transaction() as store:
        store.replace("a", spark.range(5))
        raise ConnectionError
    with output.transaction() as store:
        store.append("a", spark.range(2, 3))
        store.replace("b", store.read("a"))
        assert list(output.snapshot()) == ["a"]

    assert ids(output.read("a")) == ids(output.read("b")) == [0, 1, 2]
    assert ids(initial_snapshot.read("a")) == [0, 1]


def test_concurrent_write_conflict_fails_later_commit(spark, output_dir):
    output = Store(spark, output_dir)
    with pytest.raises(FileExistsError), output.transaction() as slow_writer:
        slow_writer.replace("a", spark.range(1))
        with output.transaction() as fast_writer:
            fast_writer.replace("a", spark.range(2))
    assert ids(output.read("a")) == [0, 1]


def test_returns_latest_published_version(spark, output_dir):
    output = Store(spark, output_dir)
    for version in range(12):
        assert output.version() == version
        output.publish(output.snapshot(), version + 1)


def test_compaction_merges_folders_and_preserves_rows(spark, output_dir):
    output = Store(spark, output_dir)
    with output.transaction() as store:
        store.append("a", spark.range(2))
        store.append("a", spark.range(2, 3))
    assert output.unused_folders() == []

    with output.transaction() as store:
        store.compact("a")
    [folder] = store.folders("a")
    assert ids(spark.read.parquet(folder)) == [0, 1, 2]
    assert len(output.unused_folders()) == 2


def test_upsert_rewrites_only_affected_partitions_as_plain_parquet(spark, output_dir):
    partition_col = floor(col("id") / 10).alias("decade")
    with Store(spark, output_dir).transaction() as store:
        upsert(store, "a", partition_col, ["id"], spark.range(5, 35, 5))
        initial_folders = set(store.folders("a"))
        upsert(
            store,
            "a",
            partition_col,
            ["id"],
            spark.range(15, 17),
            outdated=spark.range(30, 31),
        )
    assert ids(spark.read.parquet(*store.folders("a"))) == [5, 10, 15, 16, 20, 25]
    unchanged_folders = initial_folders & set(store.folders("a"))
    assert {Path(folder).name for folder in unchanged_folders} == {
        "decade=0",
        "decade=2",
    }


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        files = [
            Path(urlparse(file).path)
            for file in materialize(spark.range(3)).inputFiles()
        ]
        assert files and all(
            file.is_relative_to(spark.conf.get(CHECKPOINT_DIR)) for file in files
        )
    assert not any(file.exists() for file in files)
    assert ids(unscoped_df) == [0, 1, 2]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))

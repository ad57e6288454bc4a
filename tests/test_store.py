"""Tests for store commits, partitioned tables and the shared checkpoint directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from rxshelf.scratch import checkpoint_dir
from rxshelf.sources import partitioned
from rxshelf.sources.changes import delete, upsert
from rxshelf.sources.dataset import Dataset
from rxshelf.sources.partitioned import PartitionedTable
from tests.support import values


def make_range_df(spark, start, end, text="old"):
    return spark.range(start, end, 1, 1).withColumn("text", F.lit(text))


def test_failed_transaction_leaves_tables_unchanged(spark, store):
    with store.transaction() as tx:
        tx.append("a", make_range_df(spark, 0, 3))
    with pytest.raises(ZeroDivisionError), store.transaction() as tx:
        tx.replace("a", make_range_df(spark, 5, 6))
        tx.append("b", make_range_df(spark, 0, 1))
        assert tx.read("a").count() == 1 and store.read("a").count() == 3
        raise ZeroDivisionError
    assert store.snapshot().names == ["a"] and store.read("a").count() == 3
    assert len(store.unused_folders()) == 2


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, store):
    with store.transaction() as tx:
        tx.append("a", make_range_df(spark, 0, 5))
    snapshot_df = store.read("a")
    with store.transaction() as tx:
        tx.replace("a", tx.read("a").where("id > 2"))
    assert (snapshot_df.count(), store.read("a").count()) == (5, 2)


def test_second_concurrent_commit_fails(store):
    with pytest.raises(FileExistsError), store.transaction() as outer_tx:
        with store.transaction() as inner_tx:
            inner_tx.marks["writer"] = "quick"
        outer_tx.marks["writer"] = "slow"
    assert store.snapshot().marks == {"writer": "quick"}


def test_commit_history_is_complete_and_skips_noop_transactions(store):
    for version in range(1, 20):
        for _ in range(2):
            with store.transaction() as tx:
                tx.marks["number"] = version
        assert store.commits() == version
    assert store.snapshot(7).marks == {"number": 7}


@pytest.mark.parametrize("n_files", [2, 40])
def test_manifest_size_is_independent_of_file_count(spark, store, n_files):
    with store.transaction() as tx:
        tx.append("a", spark.range(0, 40, 1, n_files).withColumn("text", F.lit("old")))
    with store.transaction() as tx:
        upsert(tx, "a", make_range_df(spark, 38, 42, "new"), "id")
        delete(tx, "a", spark.range(2))
        assert not upsert(tx, "a", make_range_df(spark, 0, 0), "id")
    expected = [(n, "new" if n >= 38 else "old") for n in range(2, 42)]
    assert sorted(values(store.read("a"))) == expected
    assert len(store.snapshot().paths("a")) == 1 and len(store.unused_folders()) == 2


def test_partitioned_table_reads_and_rewrites_only_matching_partitions(spark, store):
    table = PartitionedTable("totals", "id long, units long", part="id div 10")
    with store.transaction() as tx:
        table.create(tx, spark.range(40).selectExpr("id", "1L units"))
        initial_paths = set(tx.paths("totals"))
        table.add(tx, spark.range(9, 20).selectExpr("id", "-1L units"), ["id"])
        table.put(tx, spark.range(2), spark.range(1).selectExpr("id", "7L units"))
    snapshot = store.snapshot()
    assert len(initial_paths & set(snapshot.paths("totals"))) == 2
    assert sorted(snapshot.parts("totals")) == ["0", "2", "3"]
    assert sorted(values(table.read(snapshot, spark.range(3)))) == [(0, 7), (2, 1)]
    assert all(
        "/part=0/" in file for file in table.read(snapshot, spark.range(3)).inputFiles()
    )
    assert len(store.unused_folders()) == 1


def test_append_compacts_partition_at_directory_limit(spark, store, monkeypatch):
    monkeypatch.setattr(partitioned, "MAX_FOLDERS_PER_PART", 2)
    table = PartitionedTable("log", "id long", part="id div 10")
    dir_counts = []
    with store.transaction() as tx:
        table.create(tx)
        for row_id in range(5):
            table.append(tx, spark.range(row_id, row_id + 1))
            dir_counts.append(len(tx.paths("log")))
    assert dir_counts == [1, 2, 1, 2, 1] and sorted(
        values(store.read("log"), "id")
    ) == [*range(5)]


def test_schema_evolution_adds_columns_but_rejects_type_changes(spark, store):
    with store.transaction() as tx:
        tx.append("a", spark.range(1))
        tx.append("a", make_range_df(spark, 1, 2))
        with pytest.raises(TypeError, match="text"):
            tx.append("a", make_range_df(spark, 2, 3, text=7))
    assert sorted(values(store.read("a"))) == [(0, None), (1, "old")]


def test_registering_external_data_preserves_partition_column(spark, store, tmp_path):
    df = make_range_df(spark, 0, 3)
    df.write.partitionBy("text").parquet(str(tmp_path / "given"))
    with store.transaction() as tx:
        tx.adopt("a", df.schema, str(tmp_path / "given"))
        delete(tx, "a", spark.range(1))
    assert sorted(values(store.read("a"))) == [(1, "old"), (2, "old")]


def test_missing_table_error_includes_table_name(spark, store, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table medicines"):
        store.tables()
    with pytest.raises(FileNotFoundError, match="table medicines not found"):
        Dataset(spark, str(tmp_path)).tables()


class FakeSparkContext:
    """Minimal SparkContext stub for testing checkpoint directory resolution."""

    def __init__(self, master):
        self.master, self.folder = master, None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, path):
        self.folder = path


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    unconfigured_spark = SimpleNamespace(sparkContext=FakeSparkContext(master), conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_dir(unconfigured_spark)
    configured_spark = SimpleNamespace(
        sparkContext=FakeSparkContext(master), conf={"spark.checkpoint.dir": "/nfs"}
    )
    assert checkpoint_dir(configured_spark) == "/nfs"


def test_local_mode_uses_default_checkpoint_dir():
    assert "rxshelf-" in checkpoint_dir(
        SimpleNamespace(sparkContext=FakeSparkContext("local"), conf={})
    )

"""Tests for table storage: overwrites, publishing, batch commits and upserts."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from loanbook.errors import InputError
from loanbook.sources import folders, scratch
from loanbook.sources.batches import BatchedTable, KeyedTable
from loanbook.sources.tables import (
    Destination,
    publish_table,
    replace_table,
    scan_table,
    create_small_df,
)
from tests.support import assert_same_rows, physical_plan

SCHEMA = "id bigint, label string"


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_df(spark, values, SCHEMA)


def crash_before_commit(monkeypatch, write_fn):
    """Run `write_fn`, simulating a crash between writing the data files and creating the commit marker."""

    def fail_commit(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(folders, "create_file", fail_commit)
        write_fn()


def test_replace_table_removes_stale_partitions(rows, tmp_path, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    replace_table(rows((1, "old"), (2, "both")), str(tmp_path), ["label"])
    assert_same_rows(
        replace_table(rows((3, "both"), (4, None)), str(tmp_path), ["label"]),
        [(3, "both"), (4, None)],
    )
    assert replace_table(rows(), str(tmp_path), ["label"]).isEmpty()


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"})
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 100 = 0, 'rare', 'hot') AS label"
    )
    replace_table(skewed_df, str(tmp_path), ["label"])
    assert len(list(tmp_path.glob("label=hot/*.parquet"))) >= 4


@pytest.mark.parametrize("data_source", ["json", "orc", "parquet"])
def test_publish_table_overwrites_destination(rows, tmp_path, data_source):
    destination = Destination(data_source, str(tmp_path), {"compression": "none"})
    values = [(1, None), (2, ""), (3, ' a "b"\r\n\\ 🙂 ')]
    publish_table(rows((9, "earlier")), destination)
    assert_same_rows(publish_table(rows(*values), destination), values)


def test_publish_table_warns_without_destination(rows, caplog):
    assert publish_table(rows(), None) is None
    assert "No destination" in caplog.text


def test_scan_table_does_not_shuffle_small_tables(spark, tmp_path):
    spark.range(0, 1_000, numPartitions=1).write.parquet(str(tmp_path / "one.parquet"))
    assert "Exchange" not in physical_plan(scan_table(spark, str(tmp_path), "one"))


def test_batch_writes_are_atomic_and_safe_to_retry(spark, rows, tmp_path, monkeypatch):
    table = BatchedTable(spark, str(tmp_path), SCHEMA, partition_by=["label"])
    assert table.read().isEmpty()
    table.append(rows((1, "a")))
    crash_before_commit(monkeypatch, lambda: table.append(rows((2, "lost"))))
    assert_same_rows(table.read(), [(1, "a")])
    table.append(rows((2, "b")))
    table.append(rows((2, "replayed")), batch=1)
    table.append(rows())
    assert_same_rows(table.read(), [(1, "a"), (2, "b")])
    assert table.read_last().isEmpty()
    crash_before_commit(monkeypatch, lambda: table.replace(rows((3, "lost"))))
    assert_same_rows(table.read(), [(1, "a"), (2, "b")])
    table.replace(rows((3, "c")))
    assert_same_rows(table.read(with_batch=True), [(3, "c", 3)])
    assert table.superseded() == [table.folder(batch_id) for batch_id in range(3)]


def test_merge_writes_only_upserted_rows_until_compaction(
    spark, rows, tmp_path, monkeypatch
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "id")
    table.merge(spark.range(5_000).selectExpr("id", "md5(string(id)) AS label"))
    table.merge(rows((1, "first"), (-1, "new")))
    crash_before_commit(monkeypatch, lambda: table.merge(rows((1, "lost"))))
    assert_same_rows(table.read().filter("id IN (1, -1)"), [(1, "first"), (-1, "new")])
    table.merge(rows((1, None)))
    assert table.superseded() == []

    before_compaction = table.read().collect()
    assert len(before_compaction) == 5_001 and (1, None) in before_compaction
    table.compact()
    assert_same_rows(table.read(), before_compaction)
    assert "Join" not in physical_plan(table.read())
    assert len(table.superseded()) == 3 and all(
        Path(batch_dir).exists() for batch_dir in table.superseded()
    )


def test_large_merge_triggers_immediate_compaction(spark, rows, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, "id")
    table.merge(rows((1, "a")))
    table.merge(rows((1, "b"), (2, "c")))
    assert table.superseded()
    assert_same_rows(table.read(), [(1, "b"), (2, "c")])


def test_temporary_table_uses_configured_checkpoint_dir(
    spark, rows, tmp_path, monkeypatch
):
    original_get = spark.conf.get
    overrides = {scratch.CHECKPOINT_DIR_CONF: str(tmp_path)}
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda key, *default: overrides.get(key) or original_get(key, *default),
    )
    assert all(
        str(tmp_path) in path
        for path in scratch.temporary_table(rows((1, "a"))).inputFiles()
    )


def test_materialize_with_cleanup_removes_only_intermediate_tables(spark, rows):
    existing_df = scratch.temporary_table(rows((1, "a")))
    temp_dfs = []

    def compute():
        temp_dfs.append(scratch.temporary_table(existing_df))
        return temp_dfs[0]

    result_df = scratch.materialize_with_cleanup(compute)
    assert [
        folders.exists(spark, df.inputFiles()[0])
        for df in (existing_df, *temp_dfs, result_df)
    ] == [True, False, True]
    assert_same_rows(result_df, existing_df)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))

"""Tests for scratch tables and table sets."""

from pathlib import Path
from unittest import mock

import pytest

from citeweave.operators.keyed import KeyedTable
from citeweave.storage.files import FileSlice, OwnFolder, published_folder
from citeweave.storage.merged import MergedTable
from citeweave.storage.scratch import scratch_scope, shared_folder, write_snapshot
from citeweave.storage.tables import TableSet, write_tables
from tests.comparing import to_multiset


def test_snapshot_is_written_to_checkpoint_dir_and_reports_metrics(spark):
    snapshot = write_snapshot(spark.range(10), total="sum(id)")
    assert (snapshot.count, snapshot.figures["total"], snapshot.rows.count()) == (
        10,
        45,
        10,
    )
    assert Path(snapshot.folder.path).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )
    snapshot.discard()
    assert not Path(snapshot.folder.path).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(mock_spark)


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer = write_snapshot(spark.range(1))
    with scratch_scope(spark):
        inner = write_snapshot(spark.range(1))
    assert Path(outer.folder.path).exists() and not Path(inner.folder.path).exists()


def test_assemble_avoids_copying_whole_files_when_concat_is_supported(spark, tmp_path):
    staging = OwnFolder(spark, f"{tmp_path}/draft")
    staging._files = staging._files.getRawFileSystem()
    staging.write(f"{staging.path}/a", [",1"])
    staging.write(f"{staging.path}/b", [",2"])
    parts = [
        "[",
        FileSlice(f"{staging.path}/a", 2, 1),
        FileSlice(f"{staging.path}/b", 2),
        "",
        "]",
    ]
    staging.assemble(f"{tmp_path}/whole", parts)
    assert (tmp_path / "whole").read_text() == "[1,2]" and not staging.exists(
        f"{staging.path}/b"
    )


def test_publish_replaces_output_only_on_success_and_keeps_previous_version(
    spark, tmp_path
):
    for name in ("first", "second"):
        with published_folder(spark, f"{tmp_path}/out") as staging:
            staging.write(f"{staging.path}/{name}", ["text"])
    with pytest.raises(KeyboardInterrupt), published_folder(
        spark, f"{tmp_path}/out"
    ) as staging:
        staging.write(f"{staging.path}/third", ["text"])
        raise KeyboardInterrupt
    dir_by_file = {
        path.name: path.relative_to(tmp_path).parts[0]
        for path in tmp_path.rglob("[fst]*")
    }
    assert dir_by_file == {"first": "_superseded", "second": "out"}


def test_failed_transaction_rolls_back_all_tables(spark, tmp_path):
    tables = write_tables(str(tmp_path), first=spark.range(1), second=spark.range(2))
    with pytest.raises(KeyboardInterrupt), tables.transaction():
        tables.replace("first", spark.range(5))
        raise KeyboardInterrupt
    for table_set in (tables, TableSet(spark, str(tmp_path))):
        assert (table_set.read("first").count(), table_set.read("second").count()) == (
            1,
            2,
        )


def test_finds_latest_commit_for_any_history_length(spark, tmp_path):
    for batch_id in range(18):
        tables = TableSet(spark, str(tmp_path))
        assert tables.last_batch == batch_id - 1
        with tables.transaction(batch_id):
            pass


def test_stale_writer_cannot_commit(spark, tmp_path):
    stale_writer = TableSet(spark, str(tmp_path))
    write_tables(str(tmp_path), numbers=spark.range(3))
    with pytest.raises(FileExistsError), stale_writer.transaction():
        stale_writer.replace("numbers", spark.range(1))
    assert stale_writer.read("numbers").count() == 3


def test_merged_table_compaction_preserves_data(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("citeweave.storage.tables.MAX_APPENDS", 2)
    counts = MergedTable(
        "counts",
        "id bigint, n bigint",
        lambda df: df.groupBy("id").sum("n").toDF("id", "n"),
    )
    tables = TableSet(spark, str(tmp_path))
    assert counts.read(tables).collect() == []
    for size in (1, 2, 3, 3):
        with tables.transaction():
            counts.add(tables, spark.range(size).selectExpr("id", "1L AS n"))
    assert to_multiset(counts.read(tables)) == to_multiset([(0, 4), (1, 3), (2, 2)])
    assert len(tables.folders("counts")) <= 2


def test_log_compaction_limits_folder_count_without_rewriting_oldest(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("citeweave.storage.tables.MAX_APPENDS", 3)
    history = []
    for row_id in range(13):
        tables = TableSet(spark, str(tmp_path))
        with tables.transaction():
            tables.append("log", spark.range(row_id, row_id + 1, numPartitions=1))
        history.append(tables.folders("log"))
    assert list(map(len, history)) == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2, 3, 2, 3]
    assert history[-1][0] == history[8][0]
    assert to_multiset(tables.read("log")) == to_multiset(spark.range(13))


def test_keyed_table_upserts_deletes_and_reinserts_across_compactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("citeweave.operators.keyed.MAX_VERSION", 2)
    notes = KeyedTable("notes", ("id",))
    tables = TableSet(spark, str(tmp_path))
    expected = [(None, "no key"), (1, "first"), (1, "second"), (2, "other")]
    with tables.transaction():
        notes.replace(tables, spark.createDataFrame(expected, "id bigint, note string"))
    for key, note in [
        (1, "revised"),
        (2, None),
        (3, "added"),
        (2, "revived"),
        (1, None),
    ]:
        with tables.transaction():
            notes.merge(
                tables,
                spark.createDataFrame([(key, note)], "id bigint, note string"),
                "note IS NULL",
            )
        expected = [row for row in expected if row[0] != key] + (
            [(key, note)] if note else []
        )
        assert to_multiset(notes.read(tables)) == to_multiset(expected)
    assert len(tables.folders("notes")) <= 3

"""Tests for table writes under failures and replays, and for scratch storage locations."""

from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from cartlake.operators.keyed import latest_per_key
from cartlake.storage import scratch
from cartlake.storage.files import Folder
from cartlake.storage.tables import KeyedTable, Table
from tests.support import assert_rows, make_df


def numbers(spark, *values):
    return make_df(spark, [(value,) for value in values], "n int").coalesce(1)


def test_create_append_and_overwrite(spark, tmp_path):
    table = Table(spark, tmp_path)
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    assert_rows(Table(spark, tmp_path, "n int").read(), [])

    table.create(numbers(spark, 1))
    with pytest.raises(FileExistsError):
        table.create(numbers(spark, 9))
    assert_rows(table.append(numbers(spark, 1, 2)), [(1,), (2,)])
    table.overwrite(table.read().selectExpr("n * 10 AS n"))
    assert_rows(Table(spark, tmp_path).read(), [(10,), (10,), (20,)])
    assert_rows(table.read(before=1), [(1,)])


def test_replayed_version_replaces_previous_write(spark, tmp_path):
    table = Table(spark, tmp_path)
    for version, value in [(0, 1), (1, 2), (1, 3), (2, 4)]:
        table.append(numbers(spark, value), version)
    assert_rows(table.read(), [(1,), (3,), (4,)])
    assert [Path(path).name for path in table.obsolete_paths()] == [
        "v0000000001-0-changes"
    ]
    with pytest.raises(ValueError, match="new checkpoint"):
        table.append(numbers(spark, 5), 0)


def test_amend_and_rewrite_do_not_consume_next_stream_version(spark, tmp_path):
    table = Table(spark, tmp_path)
    for value in (1, 2):
        table.append(numbers(spark, value), 0)
    for value in (3, 4):
        table.amend(numbers(spark, value))
    table.append(numbers(spark, 5), 1)
    assert_rows(spark.sql(f"SELECT * FROM {table.relation()}"), zip([2, 3, 4, 5]))
    table.rewrite(table.read().where("n > 3"))
    table.append(numbers(spark, 6), 2)
    assert_rows(table.read(), zip([4, 5, 6]))


def test_read_ignores_failed_and_uncommitted_writes(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.overwrite(numbers(spark, 1))
    with pytest.raises(Exception, match="lost executor"):
        table.overwrite(
            spark.range(4).select(raise_error("lost executor").cast("int").alias("n"))
        )
    no_marker_writer = numbers(spark, 2).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(str(tmp_path / "v0000000001-1-snapshot"))
    assert_rows(table.read(), [(1,)])
    table.append(numbers(spark, 3))
    assert_rows(table.read(), [(1,), (3,)])


def test_read_ignores_uncommitted_write_when_version_is_skipped(spark, tmp_path):
    table = Table(spark, tmp_path)
    table.append(numbers(spark, 1), 0)
    no_marker_writer = numbers(spark, 2).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    no_marker_writer.parquet(str(tmp_path / "v0000000001-0-changes"))
    table.append(numbers(spark, 3), 2)
    no_marker_writer.parquet(str(tmp_path / "v0000000002-2-snapshot"))
    table.append(numbers(spark, 4), 3)
    assert_rows(table.read(), zip([1, 3, 4]))


def test_read_checks_success_marker_of_latest_batch_only(spark, tmp_path, monkeypatch):
    for value in range(5):
        Table(spark, tmp_path).append(numbers(spark, value))
    checked_paths, original_has = [], Folder.has
    monkeypatch.setattr(
        Folder,
        "has",
        lambda folder, name: checked_paths.append(name) or original_has(folder, name),
    )
    assert_rows(Table(spark, tmp_path).read(), zip(range(5)))
    assert checked_paths == ["v0000000004-0-changes/_SUCCESS"]


def test_upsert_compacts_only_when_changes_exceed_snapshot_size(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, lambda df: latest_per_key(df, ["key"]))
    for version, row in enumerate([("a", 5), ("a", 3), ("b", 1), ("b", 2), ("c", 1)]):
        table.upsert(make_df(spark, [row], "key string, n int").coalesce(1), version)
    commit_types = [path.name.split("-")[-1] for path in sorted(tmp_path.iterdir())]
    assert commit_types == ["snapshot", "changes", "changes", "snapshot", "changes"]
    assert_rows(table.read(before=3), [("a", 5), ("b", 1)])
    assert_rows(table.read(only=lambda df: df.where("key = 'b'")), [("b", 2)])

    table.compact()
    assert len(table.read().inputFiles()) == 1
    assert_rows(table.read(), [("a", 5), ("b", 2), ("c", 1)])


def test_scratch_tables_use_shared_checkpoint_dir(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    materialized_df = scratch.materialize(numbers(spark, 1), "numbers")
    assert [str(tmp_path) in path for path in materialized_df.inputFiles()] == [True]


def test_scratch_context_cleans_up_only_its_own_directory(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    materialized_df = scratch.materialize(numbers(spark, 1), "numbers")
    with pytest.raises(RuntimeError), scratch.Scratch(
        spark, "numbers"
    ) as scratch_context:
        assert_rows(scratch_context.keep(numbers(spark, 2)), [(2,)])
        assert len(list(tmp_path.iterdir())) == 2
        raise RuntimeError("the batch failed")
    assert len(list(tmp_path.iterdir())) == 1
    assert_rows(materialized_df, [(1,)])


def test_scratch_requires_checkpoint_dir_on_cluster(spark, settings, monkeypatch):
    settings(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": False,
            "spark.checkpoint.dir": "",
        }
    )
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.Scratch(spark, "numbers")

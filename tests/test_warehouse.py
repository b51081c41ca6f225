"""Tests for idempotent writes, scratch storage and session helpers."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import lit
from salesmart.session import default_settings, create_local_df, run_concurrently
from salesmart.sources import storage
from salesmart.sources.warehouse import IncompleteTableError, Warehouse
from salesmart.tables import Table
from tests.support import SimulatedFailure, interrupted, collect_sorted_rows, settings

SCHEMA = "value string, part int"
LOG_TABLE = Table("log", SCHEMA, appended=True)
PARTITIONED_TABLE = Table("parts", SCHEMA, ("part",))


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA)


def test_replayed_batch_is_not_appended_twice(warehouse, rows):
    assert collect_sorted_rows(warehouse.read(LOG_TABLE)) == []
    for batch_id, value in [("one", "a"), ("two", "b"), ("two", "c")]:
        warehouse.append(LOG_TABLE, rows((value, 1)), batch_id)
    assert collect_sorted_rows(warehouse.read(LOG_TABLE)) == [("a", 1), ("c", 1)]
    assert warehouse.table_names() == ["log"]


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(spark, warehouse, rows):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        warehouse.overwrite(PARTITIONED_TABLE, rows(("a", 1)))
        warehouse.overwrite(PARTITIONED_TABLE, rows(("b", 2)))
    assert collect_sorted_rows(warehouse.read(PARTITIONED_TABLE)) == [("b", 2)]


def test_interrupted_rewrite_recovers_from_journal(spark, warehouse, rows):
    stored_df = warehouse.overwrite(PARTITIONED_TABLE, rows(("moves", 1), ("stays", 3)))
    moved_df = stored_df.filter("part = 1").withColumn("part", lit(2))
    with interrupted("swap_files", PARTITIONED_TABLE), pytest.raises(SimulatedFailure):
        warehouse.rewrite(PARTITIONED_TABLE, moved_df, [(1,), (2,)])

    restarted_warehouse = Warehouse(spark, warehouse.root)
    with pytest.raises(IncompleteTableError):
        restarted_warehouse.read(PARTITIONED_TABLE)
    restarted_warehouse.recover(PARTITIONED_TABLE)
    assert collect_sorted_rows(restarted_warehouse.read(PARTITIONED_TABLE)) == [
        ("moves", 2),
        ("stays", 3),
    ]


def test_scratch_uses_checkpoint_dir_and_removes_only_short_lived_dirs(
    spark, rows, tmp_path
):
    (tmp_path / "foreign").mkdir()
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            materialized_df = storage.materialize(rows(("a", 1)))
            dirs_before = set(tmp_path.iterdir())
            with storage.short_lived_scratch(spark):
                (scratch_dir,) = run_concurrently(
                    spark, lambda: storage.create_scratch_folder(spark)
                )
                assert (
                    Path(scratch_dir).parent == tmp_path and Path(scratch_dir).is_dir()
                )
    assert set(tmp_path.iterdir()) == dirs_before and len(dirs_before) == 2
    assert collect_sorted_rows(materialized_df) == [("a", 1)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(mock_spark)


def test_default_settings_preserve_user_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with default_settings(spark, {configured_key: 3, unset_key: 5}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


def test_rewrite_interrupted_at_any_move_recovers_without_file_loss(
    warehouse, rows, monkeypatch
):
    original_move = storage.move
    for completed_moves in range(4):
        warehouse.overwrite(PARTITIONED_TABLE, rows(("goes", 1), ("old", 2)))
        old_files = {
            file.name
            for file in Path(warehouse.path(PARTITIONED_TABLE)).rglob("*.parquet")
        }
        move_fns = iter(
            [original_move] * completed_moves + [Mock(side_effect=SimulatedFailure)]
        )
        with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
            patch.setattr(
                storage,
                "move",
                lambda *paths, move_fns=move_fns: next(move_fns)(*paths),
            )
            warehouse.rewrite(
                PARTITIONED_TABLE, rows(("new", 2), ("added", 3)), [(1,), (2,)]
            )
        warehouse.recover(PARTITIONED_TABLE)

        assert collect_sorted_rows(warehouse.read(PARTITIONED_TABLE)) == [
            ("added", 3),
            ("new", 2),
        ]
        assert not Path(warehouse.path(PARTITIONED_TABLE), "part=1").exists()
        assert old_files <= {
            file.name for file in Path(warehouse.root).rglob("*.parquet")
        }

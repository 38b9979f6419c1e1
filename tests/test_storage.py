"""Read consistency tests for tables and appended parts after committed, failed and retried writes."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lockstep.operators.frames import create_small_dataframe
from lockstep.queries.common import reopen_warehouse
from lockstep.scratch import Scratch, is_local_mode
from lockstep.sources.table import MAX_PATCHES
from lockstep.sources.warehouse import Warehouse
from tests.support import collect_by_id, values


def make_df(spark, **values_by_id):
    rows = [{"id": key, "n": value} for key, value in values_by_id.items()]
    return create_small_dataframe(spark, rows, "id string, n int")


def test_replacing_table_from_itself_preserves_seed_data(spark, tmp_path):
    seed_path = str(tmp_path / "seed")
    make_df(spark, a=1).write.parquet(seed_path)
    table = Warehouse(spark, str(tmp_path / "warehouse"), {"t": seed_path}).table("t")
    original_df = table.read()
    for _ in range(2):
        table.replace(table.read().withColumn("n", F.col("n") + 1))
    assert collect_by_id(table.read(), "n") == {"a": 3}
    assert collect_by_id(original_df, "n") == {"a": 1}


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("t")
    table.replace(make_df(spark, a=1, b=2))
    failing_expr = F.when(F.col("id") == "b", F.raise_error("stopped")).otherwise(0)
    with pytest.raises(PySparkException, match="stopped"):
        table.replace(table.read().withColumn("n", failing_expr))
    assert collect_by_id(table.read(), "n") == {"a": 1, "b": 2}


def test_files_without_success_marker_are_ignored(spark, warehouse, tmp_path):
    table = warehouse.table("t")
    table.replace(make_df(spark, a=1))
    table.replace(make_df(spark, a=2))
    max(tmp_path.rglob("_SUCCESS")).unlink()
    assert collect_by_id(reopen_warehouse(warehouse).table("t").read(), "n") == {"a": 1}
    table.patch(make_df(spark, b=3))
    assert collect_by_id(table.read(), "n") == {"a": 1, "b": 3}


@pytest.mark.parametrize(("share", "rewritten"), [(0.1, True), (1000, False)])
def test_latest_patch_wins_and_patches_are_compacted_at_limit(
    spark, warehouse, monkeypatch, share, rewritten
):
    monkeypatch.setattr("lockstep.sources.table.REWRITE_SHARE", share)
    table = warehouse.table("t")
    table.replace(make_df(spark, a=0, b=0), unique=True)
    for patch_no in range(1, MAX_PATCHES + 1):
        assert table.superseded() == []
        table.patch(
            make_df(spark, b=-patch_no, **{f"c{patch_no}": None}).withColumn(
                "_note", F.col("n")
            )
        )
        if patch_no in (1, 11, MAX_PATCHES):
            inserted = {f"c{i + 1}": None for i in range(patch_no)}
            assert collect_by_id(table.read(), "n") == {
                "a": 0,
                "b": -patch_no,
                **inserted,
            }
    assert len(table.superseded()) == MAX_PATCHES + rewritten
    reopened = reopen_warehouse(warehouse).table("t")
    assert reopened.is_unique
    assert reopened.read().columns == ["id", "n"]
    assert collect_by_id(reopened.read("_note int"), "_note")["b"] == -MAX_PATCHES


def test_appending_same_part_is_idempotent(spark, warehouse):
    parts = warehouse.parts("log")
    for label in ("1", "2", "2"):
        parts.add(label, make_df(spark, a=int(label)))
    assert values(parts.read("n int")) == {(1,): 1, (2,): 1}


def test_scratch_cleans_up_only_its_own_directory(spark, scratch):
    other_df = scratch.keep(make_df(spark, a=1))
    with Scratch(spark) as inner_scratch:
        [file_uri, *_] = inner_scratch.keep(make_df(spark, a=2)).inputFiles()
    assert not Path(file_uri.removeprefix("file://")).parents[1].exists()
    assert collect_by_id(other_df, "n") == {"a": 1}


def test_cluster_mode_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        is_local_mode(spark, "test")

"""Tests for store versioning, compaction and scratch storage."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest

from peerlake import Store, open_tables
from peerlake.plans.upkeep import store_contents, stored_table
from peerlake.sources import store as store_module
from peerlake.sources.scratch import materialize, scratch_scope, get_shared_folder
from peerlake.sources.store import Upsert
from tests.support import assert_same_rows, to_tuples


def test_file_rewritten_by_delete_is_listed_as_unused(spark, target):
    store = Store(spark, target)
    store.commit(replace={"numbers": spark.range(10, numPartitions=2)})
    store.commit(delete={"numbers": spark.range(1)})
    assert_same_rows(store.read("numbers"), spark.range(1, 10))
    (unused,) = [
        path
        for path, used_by in to_tuples(store_contents(spark, target))
        if not used_by
    ]
    assert_same_rows(spark.read.parquet(unused), spark.range(5))


def test_second_concurrent_writer_fails_to_commit(spark, target):
    first_writer = Store(spark, target)
    second_writer = Store(spark, target)
    first_writer.commit(replace={"numbers": spark.range(1)})
    with pytest.raises(FileExistsError):
        second_writer.commit(replace={"numbers": spark.range(5)})
    assert Store(spark, target).read("numbers").count() == 1


def test_compaction_preserves_rows_and_limits_folder_count(spark, target, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_UPSERT_PARTS", 3)
    monkeypatch.setattr(store_module, "MAX_APPEND_PARTS", 4)
    for step in range(8):
        df = spark.range(step, step + 2).selectExpr("id", f"nullif({step}, 7) AS step")
        Store(spark, target).commit(
            append={"log": df}, upsert={"latest": Upsert(df, ["id"])}
        )
    store = Store(spark, target)
    assert_same_rows(
        store.read("latest"), [(n, n) for n in range(7)] + [(7, None), (8, None)]
    )
    assert store.read("log").count() == 16
    assert (
        len(store.files["latest"].folders) <= 3 and len(store.files["log"].folders) <= 4
    )


def test_copied_store_reads_from_new_location(spark, tmp_path, target):
    Store(spark, target).commit(replace={"numbers": spark.range(3)})
    copy_path = shutil.copytree(target, tmp_path / "a copy")
    numbers_df = Store(spark, copy_path).read("numbers")
    assert numbers_df.count() == 3 and all(
        "copy" in uri for uri in numbers_df.inputFiles()
    )


def test_missing_source_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_tables(spark, str(tmp_path / "nowhere"))


def test_scratch_scope_removes_only_its_own_tables(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    unscoped = get_input_paths(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped = get_input_paths(materialize(spark.range(3)))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(path.is_relative_to(checkpoint_dir) for path in unscoped + scoped)
    assert all(path.exists() for path in unscoped) and not any(
        path.exists() for path in scoped
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_delete_with_pending_upserts_preserves_unaffected_files(spark, target):
    store = Store(spark, target)
    store.commit(
        replace={"scores": spark.range(0, 40, 1, 4).selectExpr("id", "0L AS points")}
    )
    for points in (1, 2):
        updates_df = spark.range(points, 5).selectExpr("id", f"{points}L AS points")
        store.commit(upsert={"scores": Upsert(updates_df, ["id"])})
    store.commit(delete={"scores": spark.range(4, 7)})
    expected = {n: 0 for n in range(40) if n not in (4, 5, 6)} | {1: 1, 2: 2, 3: 2}
    assert sorted(Store(spark, target).read("scores").collect()) == list(
        expected.items()
    )
    assert len(store.files["scores"].dropped) == 1

    store.commit(delete={"scores": spark.range(2, 3).toDF("points")})
    assert sorted(store.read("scores").collect()) == [
        row for row in expected.items() if row[1] < 2
    ]

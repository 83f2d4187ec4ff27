"""Tests for atomic table updates and for the shared location and cleanup of scratch storage."""

from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from closequarters.sources.scratch import get_checkpoint_root, scratch_scope, stage
from closequarters.sources.store import Store
from tests.fleets import make_dataframe

MONDAY = date(2021, 12, 6)
TUESDAY = date(2021, 12, 7)


@pytest.fixture
def table(spark):
    return lambda *rows: make_dataframe(
        spark, rows, "id bigint, value string, day date"
    )


@pytest.fixture
def store(spark, tmp_path, table):
    store = Store(spark, str(tmp_path / "odd [name]"))
    with store.update(step=1) as update:
        update.replace(
            "t", table((1, "old", MONDAY), (2, "old", TUESDAY), (3, "old", None)), "day"
        )
    return store


def content(store, table_name="t"):
    return sorted(
        (row["id"], row["value"])
        for row in Store(store.spark, store.path).read(table_name).collect()
    )


def test_upsert_writes_only_incoming_rows(store, table):
    folders_before = store.folders("t")
    with store.update() as update:
        update.upsert("t", table((3, "new", None), (4, "new", TUESDAY)), ["id"], "day")
        assert update.read_written("t").count() == 2
    assert content(store) == [(1, "old"), (2, "old"), (3, "new"), (4, "new")]
    assert set(folders_before) < set(store.folders("t"))


@pytest.mark.parametrize("by_date", ["day", None])
def test_key_can_be_deleted_and_reinserted_across_compactions(
    spark, tmp_path, table, monkeypatch, by_date
):
    monkeypatch.setattr("closequarters.sources.store.MAX_FOLDERS", 3)
    store = Store(spark, str(tmp_path))
    with store.update() as update:
        update.append("t", table((2, "kept", MONDAY)), by_date)
    for values in ("a", "b", "", "", "c", "d", ""):
        with store.update() as update:
            updates_df = table(*[(1, value, MONDAY) for value in values])
            update.upsert(
                "t", updates_df, ["id"], by_date, stale=table((1, None, MONDAY))
            )
        assert content(store) == [*[(1, value) for value in values], (2, "kept")]
        assert len(store.folders("t")) <= 3


def test_replace_with_empty_dataframe_preserves_columns(store, table):
    with store.update() as update:
        update.replace("t", table(), "day")
    assert (content(store), store.dates("t")) == ([], [])
    assert store.read("t").columns == ["id", "value", "day"]


def test_repeated_appends_are_compacted(store, table, monkeypatch):
    monkeypatch.setattr("closequarters.sources.store.MAX_FOLDERS", 2)
    for row_id in (4, 5):
        with store.update() as update:
            update.append("t", table((row_id, "new", MONDAY)), "day")
    assert [row_id for row_id, _ in content(store)] == [1, 2, 3, 4, 5]
    assert len(store.folders("t", [MONDAY])) == 1


def test_interrupted_update_leaves_tables_unchanged(spark, store, table):
    rows_before = content(store)
    with pytest.raises(InterruptedError), store.update(step=2) as update:
        update.append("t", table((9, "lost", MONDAY)), "day")
        update.append("other", table((9, "lost", MONDAY)))
        raise InterruptedError
    for reader in (store, Store(spark, store.path)):
        assert (content(reader), reader.progress, reader.has("other")) == (
            rows_before,
            {"step": 1},
            False,
        )


def test_conflicting_commit_from_second_writer_is_rejected(spark, store, table):
    second_writer = Store(spark, store.path)
    with store.update() as update:
        update.replace("t", table((1, "first", MONDAY)))
    with pytest.raises(FileExistsError), second_writer.update() as update:
        update.replace("t", table((1, "second", MONDAY)))
    assert content(store) == [(1, "first")]


def test_superseded_folders_are_listed_as_unused_but_not_deleted(
    store, table, monkeypatch
):
    (superseded_folder,) = store.folders("t", [MONDAY])
    monkeypatch.setattr("closequarters.sources.store.MAX_FOLDERS", 2)
    for row_id in (4, 5):
        with store.update() as update:
            update.append("t", table((row_id, "new", MONDAY)), "day")
    assert store.unused_folders()[0] == superseded_folder
    assert len(store.unused_folders()) == 2
    assert Path(superseded_folder.removeprefix("file:")).exists()


def test_scratch_tables_are_staged_in_checkpoint_dir_and_deleted_on_scope_exit(spark):
    outer_scope_df = stage(spark.range(3), "lasting")
    with scratch_scope():
        staged_file = Path(
            urlparse(stage(spark.range(3), "passing").inputFiles()[0]).path
        )
        assert staged_file.exists() and staged_file.is_relative_to(
            urlparse(get_checkpoint_root(spark)).path
        )
    assert not staged_file.parent.exists()
    assert outer_scope_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=fake_context))

from pathlib import Path
from types import SimpleNamespace

import pytest

from staymart.session import RUNTIME_DEFAULTS, apply_runtime_defaults, create_literal_df
from staymart.storage.scratch import CHECKPOINT_SETTING, get_checkpoint_dir
from staymart.storage.store import ConcurrentWriteError, TableStore
from staymart.storage.table import Partition, Table

NOTES = Table(
    "notes",
    {"id": "bigint", "text": "string"},
    key=("id",),
    partition=Partition("tens", "int(id div 10)"),
)


@pytest.fixture
def notes(spark):
    return lambda *rows: create_literal_df(spark, NOTES.columns, rows)


@pytest.fixture
def store(spark, store_dir, notes):
    store = TableStore(spark, store_dir)
    with store.publishing() as draft:
        draft.replace(NOTES, notes((1, "a"), (2, "b"), (11, "c")))
    return store


def content(df):
    return sorted(map(tuple, df.collect()))


def files(df, partition):
    return {path for path in df.inputFiles() if f"tens={partition}" in path}


def test_draft_is_isolated_until_published_and_old_versions_stay_readable(store, notes):
    with store.publishing() as draft:
        draft.replace(NOTES, notes((5, "new")))
        draft.state["mark"] = 1
        assert content(draft.read(NOTES)) == [(5, "new")]
        assert store.latest().read(NOTES).count() == 3 and not store.latest().state
    assert content(store.latest().read(NOTES)) == [
        (5, "new")
    ] and store.latest().state == {"mark": 1}
    assert store.at(1).read(NOTES).count() == 3


def test_concurrent_write_rejects_second_commit(store, notes):
    with pytest.raises(ConcurrentWriteError), store.publishing() as stale_draft:
        stale_draft.append(NOTES, notes((3, "slower")))
        with store.publishing() as concurrent_draft:
            concurrent_draft.append(NOTES, notes((4, "faster")))
    assert content(store.latest().changes_since(store.at(1), NOTES)) == [(4, "faster")]


def test_latest_returns_highest_version(store):
    for version in range(2, 20):
        with store.publishing():
            pass
        assert store.latest().version == version


def test_upsert_rewrites_only_partitions_with_updated_rows(store, notes):
    before = store.latest()
    with store.publishing() as draft:
        draft.upsert(NOTES, notes((2, "changed"), (12, "new"), (21, "new")))
    after = store.latest()
    assert content(after.read(NOTES)) == [
        (1, "a"),
        (2, "changed"),
        (11, "c"),
        (12, "new"),
        (21, "new"),
    ]
    assert content(after.changes_since(before, NOTES)) == [
        (2, "changed"),
        (12, "new"),
        (21, "new"),
    ]
    assert files(before.read(NOTES), 1) < files(after.read(NOTES), 1)
    assert not after.extends(before, NOTES)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_append_new_skips_existing_and_duplicate_keys(
    store, notes, settings, broadcast_limit
):
    with settings(
        {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ), store.publishing() as draft:
        assert content(
            draft.append_new(NOTES, notes((1, "again"), (3, "d"), (3, "d"))).read()
        ) == [(3, "d")]
        assert content(
            draft.read_matching(NOTES, notes((1, ""), (3, ""), (3, ""), (9, "")))
        ) == [(1, "a"), (3, "d")]
        assert content(draft.read_matching(NOTES, notes())) == []
        assert content(draft.read(NOTES)) == [(1, "a"), (2, "b"), (3, "d"), (11, "c")]


def test_compaction_merges_fragmented_partitions_and_preserves_rows(store, notes):
    with store.publishing() as draft:
        for key in (3, 4):
            draft.append(NOTES, notes((key, "more")))
        fragmented_df = draft.read(NOTES)
        draft.compact(NOTES, max_folders=2)
    compacted_df = store.latest().read(NOTES)
    assert content(compacted_df) == content(fragmented_df)
    assert (len(files(fragmented_df, 0)), len(files(compacted_df, 0))) == (3, 1)
    assert files(compacted_df, 1) == files(fragmented_df, 1)


def test_unused_folders_are_exactly_those_unreferenced_by_retained_versions(
    store, notes
):
    def list_parquet_files(folders):
        return {
            path.name + path.parent.name
            for folder in folders
            for path in Path(folder).rglob("*.parquet")
        }

    with pytest.raises(OSError), store.publishing() as draft:
        draft.append(NOTES, notes((3, "never published")))
        raise OSError("stopped by the test")
    with store.publishing() as draft:
        draft.upsert(NOTES, notes((2, "changed")))
    for versions in ([2], [1, 2]):
        referenced = [
            Path(path)
            for version in versions
            for path in store.at(version).read(NOTES).inputFiles()
        ]
        retained = list_parquet_files([store.folder.location]) - list_parquet_files(
            store.unused_folders(len(versions))
        )
        assert retained == {path.name + path.parent.name for path in referenced}
    assert len(store.unused_folders()) == 2


def test_scratch_store_uses_configured_checkpoint_dir(spark):
    assert TableStore(spark).folder.location.startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_runtime_defaults_do_not_override_user_settings(spark, settings):
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    assert spark.conf.get(key) == RUNTIME_DEFAULTS[key]
    with settings({key: "false"}):
        apply_runtime_defaults(spark)
        assert spark.conf.get(key) == "false"

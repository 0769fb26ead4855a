"""Tests for the versioned table store and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfwright.errors import CatalogError, ConcurrentCommitError, VersionNotFoundError
from shelfwright.sources.catalog_store import CatalogStore
from shelfwright.sources.scratch import create_scratch_dir
from shelfwright.sources.store import EMPTY_VERSION, Store, Table
from tests.support import to_sorted_tuples


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


def test_rows_are_invisible_until_committed(spark, store):
    staged_table = store.write("numbers", spark.range(2))

    assert store.latest() == EMPTY_VERSION
    with pytest.raises(VersionNotFoundError):
        store.read("numbers")
    store.commit(EMPTY_VERSION.successor({"numbers": staged_table}))
    assert to_sorted_tuples(store.read("numbers")) == [(0,), (1,)]


def test_table_can_be_overwritten_from_itself_and_restored(spark, store):
    store.publish(
        "numbers", store.publish("numbers", spark.range(1)).selectExpr("id + 5 as id")
    )
    assert to_sorted_tuples(store.read("numbers")) == [(5,)]

    store.restore(store.version(1))

    assert to_sorted_tuples(store.read("numbers")) == [(0,)]
    assert to_sorted_tuples(store.read("numbers", store.version(2))) == [(5,)]
    assert [version.notes for version in store.history()] == [
        {"restored_from": 1},
        {},
        {},
    ]


def test_compaction_preserves_rows_and_metadata_and_leaves_old_dirs_unreferenced(
    spark, store
):
    partitioned_table = store.write_by(
        "numbers", spark.range(3).selectExpr("id", "id as label"), "label"
    )
    store.commit(
        EMPTY_VERSION.successor(
            {
                "numbers": partitioned_table.part(1).appended_to(
                    partitioned_table.part(0)
                )
            },
            batch_id=4,
        )
    )
    uncommitted_table = store.write("numbers", spark.range(9))

    compacted_version = store.compact()

    assert (
        len(compacted_version.tables["numbers"].folders),
        compacted_version.notes,
    ) == (1, {"batch_id": 4})
    assert to_sorted_tuples(store.read("numbers")) == [(0,), (1,)]
    assert store.compact() == compacted_version
    assert store.unneeded_folders(keep_versions=2) == store.addresses(uncommitted_table)
    assert len(store.unneeded_folders(keep_versions=1)) == 2


def test_restore_and_adopt_raise_on_missing_data_files(spark, store):
    expired_version = EMPTY_VERSION.successor(
        {"numbers": Table(spark.range(1).schema.jsonValue(), ["data/long-gone"])}
    )

    with pytest.raises(CatalogError, match="long-gone"):
        store.restore(expired_version)
    with pytest.raises(CatalogError, match="mistyped"):
        CatalogStore(spark, store.location).adopt(f"{store.location}/mistyped")
    assert store.latest() == EMPTY_VERSION


def test_stale_commit_raises_concurrent_commit_error(spark, store):
    stale_version = store.latest().successor(
        {"numbers": store.write("numbers", spark.range(1))}
    )
    store.publish("numbers", spark.range(7, 8))

    with pytest.raises(ConcurrentCommitError):
        store.commit(stale_version)
    assert to_sorted_tuples(store.read("numbers")) == [(7,)]


@pytest.mark.parametrize(
    "damaged", ["versions", "versions/0000000001.json", "versions/0000000002.json"]
)
def test_corrupt_store_is_not_treated_as_empty(store, damaged):
    path = Path(store.location) / damaged
    path.parent.mkdir(parents=True)
    path.write_text("made-up damage")

    with pytest.raises((NotADirectoryError, ValueError, VersionNotFoundError)):
        store.latest()


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    scratch_dir = create_scratch_dir(spark, "test")
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert create_scratch_dir(spark, "test").startswith(checkpoint_dir)
    assert create_scratch_dir(spark, "test") != scratch_dir


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(CatalogError, match="spark.checkpoint.dir"):
        create_scratch_dir(cluster_session, "test")

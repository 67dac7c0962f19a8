import shutil
from random import Random

import pytest

from tests.support.rows import to_multiset, create_df, collect_tuples
from wardhouse.errors import ConcurrentCommitError
from wardhouse.schema.table import Layout, Table
from wardhouse.sources import store as store_module
from wardhouse.sources.store import MAX_PATCHES, Store

THINGS = Table(
    "things",
    {"id": "bigint", "name": "string", "year": "int"},
    has_surrogate_key=True,
    layout=Layout(folders_by="year", cluster_by=("year",), sort_by=("id",)),
)
ROWS = [(1, "a", 2024), (2, None, 2024), (3, "c", 2025)]


@pytest.fixture
def write(spark, store):
    """Return a helper that writes tuples to the ``things`` table in a single transaction."""

    def commit(operation, rows, removed_ids=None, target_store=store):
        txn = target_store.begin()
        write_kwargs = (
            {"removed": create_df(spark, "id bigint", zip(removed_ids))}
            if removed_ids is not None
            else {}
        )
        getattr(txn, operation)(THINGS, create_df(spark, THINGS, rows), **write_kwargs)
        return txn.commit(operation)

    return commit


def test_writes_are_isolated_until_commit(spark, store, write):
    assert store.latest().read(THINGS).count() == 0
    write("replace", ROWS)
    txn = store.begin()
    txn.replace(THINGS, create_df(spark, THINGS, []))
    assert txn["things"].count() == 0
    assert to_multiset(store.latest()["things"]) == to_multiset(ROWS)
    assert txn.commit("empty", note="gone").properties == {"note": "gone"}
    assert store.latest()["things"].dtypes == list(THINGS.types.items())
    assert to_multiset(store.at(1)["things"]) == to_multiset(ROWS)


def test_rejects_conflicting_concurrent_commit(spark, store, write):
    stale_txn = store.begin()
    stale_txn.replace(THINGS, create_df(spark, THINGS, []))
    write("replace", ROWS)
    with pytest.raises(ConcurrentCommitError):
        stale_txn.commit("too late")
    assert to_multiset(store.latest()["things"]) == to_multiset(ROWS)


def test_patches_upsert_and_delete_by_key_and_are_compacted(write):
    random, expected = Random(3), {row[0]: row for row in ROWS}
    write("replace", ROWS)
    for step in range(MAX_PATCHES + 2):
        rows = [
            (key, f"v{step}", random.choice([2024, 2025]))
            for key in random.sample(range(1, 9), 2)
        ]
        removed_ids = random.sample(range(1, 9), 2)
        expected = {
            key: row for key, row in expected.items() if key not in removed_ids
        } | {row[0]: row for row in rows}
        snapshot = write("patch", rows, removed_ids)
        assert to_multiset(snapshot["things"]) == to_multiset(expected.values())
    assert len(snapshot.stored["things"].patches) == 1


def test_empty_patch_is_noop(write):
    assert write("replace", ROWS).stored == write("patch", [], removed_ids=[]).stored


def test_appended_folders_are_compacted(write, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    for row in ROWS:
        snapshot = write("append", [row])
    assert to_multiset(snapshot["things"]) == to_multiset(ROWS)
    assert len(snapshot.stored["things"].folders) == 2


def test_changes_since_is_unaffected_by_table_rewrite(write):
    initial = write("replace", ROWS)
    write("patch", [(1, "a", 2024), (4, "d", 2025)], removed_ids=[3])
    patched = write("patch", [(2, "b", 2024)])
    rewritten = write("replace", collect_tuples(patched["things"]))
    for snapshot in (patched, rewritten):
        changes_df = snapshot.changes_since(initial, THINGS)
        assert dict(collect_tuples(changes_df, "id", "action")) == {
            2: "updated",
            3: "removed",
            4: "inserted",
        }
    assert rewritten.changes_since(rewritten, THINGS).count() == 0


def test_surrogate_key_high_water_mark_never_decreases(write):
    write("replace", ROWS)
    assert write("replace", ROWS[:1]).highest_key(THINGS) == 3


def test_branch_is_isolated_from_source_store(spark, store, write, tmp_path):
    branch = Store(spark, str(tmp_path / "a branch"))
    write("replace", ROWS)
    branch.branch_from(write("patch", [], removed_ids=[1]))
    assert to_multiset(
        write("patch", [], removed_ids=[2], target_store=branch)["things"]
    ) == to_multiset(ROWS[2:])
    assert to_multiset(store.latest()["things"]) == to_multiset(ROWS[1:])
    with pytest.raises(ValueError, match="not empty"):
        branch.branch_from(store.latest())


def test_copied_store_reads_from_new_location(spark, write, tmp_path):
    write("replace", ROWS)
    shutil.copytree(tmp_path / "store", tmp_path / "copy")
    copied_df = Store(spark, str(tmp_path / "copy")).latest()["things"]
    assert to_multiset(copied_df) == to_multiset(ROWS)
    assert all("/copy/" in path for path in copied_df.inputFiles())


def test_each_version_records_written_row_counts(write):
    assert write("replace", ROWS).rows_written == {"things": 3}
    assert write("patch", ROWS[:1]).rows_written == {"things": 1}


@pytest.mark.parametrize(
    "keys",
    [
        [],
        [None],
        [5, 5, 70_000, None],
        range(0, 10**8, 10**4),
        [-(2**63), 2**63 - 1, 3],
    ],
    ids=["none", "null", "few", "scattered", "extreme"],
)
def test_range_lookup_returns_exactly_the_matching_keys(spark, store, keys):
    table = Table("numbers", {"id": "bigint"}, layout=Layout.for_search("id"))
    stored_keys = {None, -(2**63), 2**63 - 1, *range(100_000)}
    txn = store.begin()
    txn.replace(table, create_df(spark, table, zip(stored_keys)))
    txn.patch(
        table,
        create_df(spark, table, [(10**6,)]),
        removed=create_df(spark, table, [(70_000,)]),
    )
    expected = (stored_keys | {10**6}) - {70_000} & set(keys)
    assert to_multiset(
        txn.read(table, only=create_df(spark, table, zip(keys)))
    ) == to_multiset(zip(expected))

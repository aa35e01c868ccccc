from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from monthfold import Store
from tests.support import to_multiset, read_store_contents, create_df


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, "key string, n int", values)


def data_folders(store):
    return sorted(Path(store.path, "data").iterdir())


def test_release_is_not_visible_to_readers_until_committed(store, rows):
    store.replace("a", rows(("old", 1)))
    before = read_store_contents(store)
    with store.release() as release:
        release.replace("a", rows(("new", 1)))
        release.replace("b", release.read("a"))
        assert release.read("b").collect() == [("new", 1)]
        assert read_store_contents(store) == before
    assert read_store_contents(store) == {"a": {("new", 1): 1}, "b": {("new", 1): 1}}


def test_snapshot_stays_readable_after_later_releases(store, rows):
    store.replace("a", rows(("old", 1)))
    snapshot = store.snapshot()
    store.replace("a", rows(("new", 1)))
    assert snapshot.read("a").collect() == [("old", 1)]
    assert len(store.superseded()) == 1


def test_replace_partitions_overwrites_single_period_write(store, rows):
    june, july = date(2023, 6, 1), date(2023, 7, 1)
    with store.release() as release:
        release.replace("a", rows((str(june), 1)), june)
        release.append("a", rows((str(july), 1)), july)
    with store.release() as release:
        release.replace_partitions("a", rows((str(june), 2)), "key", [june])
    assert read_store_contents(store) == {"a": {(str(june), 2): 1, (str(july), 1): 1}}
    assert len(store.superseded()) == 1


def test_failed_write_rolls_back_release_and_leaves_no_orphan_files(store, rows):
    store.replace("a", rows(("old", 1)))
    contents_before = read_store_contents(store)
    folders_before = data_folders(store)
    with pytest.raises(PySparkException, match="on purpose"), store.release(
        {"m": 1}
    ) as release:
        release.replace("a", rows(("new", 1)))
        release.replace(
            "b", store.spark.range(1).filter(F.raise_error("on purpose").isNull())
        )
    assert (
        read_store_contents(store),
        data_folders(store),
        store.snapshot().marks,
    ) == (contents_before, folders_before, {})


def test_aborted_release_leaves_no_snapshot_or_data_files(store, rows):
    with store.release({"m": 1}) as release:
        release.replace("a", rows(("x", 1)))
        release.read("a")
        release.withdraw()
    assert (store.snapshot().number, data_folders(store)) == (0, [])


def test_release_is_rejected_after_concurrent_commit(spark, store, rows):
    with pytest.raises(FileExistsError), store.release() as stale_release:
        stale_release.replace("a", rows(("slow", 1)))
        Store(spark, store.path).replace("a", rows(("fast", 1)))
    assert store.read("a").collect() == [("fast", 1)]


@pytest.mark.parametrize("by", [None, "key"])
def test_replace_with_empty_df_clears_table_and_preserves_schema(store, rows, by):
    for df in (rows(("x", 1)), rows()):
        with store.release() as release:
            release.replace("a", df, by)
    assert store.read("a").dtypes == [("key", "string"), ("n", "int")]
    assert store.read("a").isEmpty()


def test_reading_unpublished_table_fails(store):
    with pytest.raises(KeyError, match="nope"):
        store.read("nope")


def test_append_rejects_schema_mismatch(store, rows):
    store.replace("a", rows(("x", 1)))
    with pytest.raises(ValueError, match="do not fit"), store.release() as release:
        release.append("a", rows(("y", 2)).drop("n"))


def test_replace_partitions_overwrites_or_clears_only_listed_partitions(store, rows):
    with store.release() as release:
        old_df = rows(("06/2023", 1), ("kept", 1), (None, 1), ("emptied", 1))
        release.replace("a", old_df, by="key")
    with store.release() as release:
        new_df = rows(("06/2023", 2), (None, 2), ("not listed", 2))
        release.replace_partitions("a", new_df, "key", ["06/2023", None, "emptied"])
    assert to_multiset(store.read("a")) == to_multiset(
        [("06/2023", 2), (None, 2), ("kept", 1)]
    )
    assert len(store.superseded()) == 4


def test_upsert_writes_only_changed_rows_and_compacts_within_max_parts(store, rows):
    expected = {}
    for n in range(7):
        updates = {"always": n, f"key {n % 3}": n}
        expected |= updates
        with store.release() as release:
            release.upsert("a", rows(*updates.items()), ["key"], max_parts=4)
        parts = store.snapshot().table("a").parts
        assert len(parts) <= 4
        assert (
            store.spark.read.parquet(f"{store.path}/data/{parts[-1].folder}").count()
            == 2
        )
        assert to_multiset(store.read("a")) == to_multiset(list(expected.items()))


def test_compaction_keeps_rows_and_partitions(store, rows):
    for n in range(3):
        with store.release() as release:
            release.append("a", rows(("every", n), (f"only {n}", n)), by="key")
    before = read_store_contents(store)
    with store.release() as release:
        release.compact("a")
    assert read_store_contents(store) == before
    assert len(store.snapshot().table("a").parts) == 4
    assert store.snapshot().stored("a", ["every"]).count() == 3


def test_keyed_table_is_read_and_compacted_per_partition(store, rows):
    for updates in (
        [("a1", 0), ("a2", 0), ("b1", 0)],
        [("a1", 1), ("b1", 1)],
        [("a1", 2)],
        [],
    ):
        with store.release() as release:
            release.upsert(
                "t", rows(*updates), ["key"], F.left("key", F.lit(1)), max_parts=3
            )
    snapshot = store.snapshot()
    assert sorted(part.partition for part in snapshot.table("t").parts) == [
        "a",
        "b",
        "b",
    ]
    assert to_multiset(snapshot.read("t")) == to_multiset(
        [("a1", 2), ("a2", 0), ("b1", 1)]
    )
    assert snapshot.stored("t", ["b"]).collect() == [("b1", 1)]


@pytest.mark.parametrize("first, then", [(None, "key"), ("key", None)])
def test_mixing_partitioned_and_unpartitioned_appends_fails(store, rows, first, then):
    with store.release() as release:
        release.append("a", rows((None, 1)), first)
        release.append("a", rows((None, 2)), first)
        release.compact("a")
    with pytest.raises(
        ValueError, match="a store of its own"
    ), store.release() as release:
        release.append("a", rows(("y", 3)), then)
    assert read_store_contents(store) == {"a": to_multiset([(None, 1), (None, 2)])}


def test_tombstone_hides_key_before_and_after_compaction(store, rows):
    with store.release() as release:
        for updates_df in (rows(("x", 1), ("y", 1)), rows(("x", 0))):
            release.upsert("a", updates_df.withColumn("there", F.col("n") > 0), ["key"])
        release.replace("a", replace(release.table("a"), alive="there"))
    assert store.read("a").collect() == [("y", 1)]
    with store.release() as release:
        release.compact("a")
    assert store.read("a").collect() == [("y", 1)]

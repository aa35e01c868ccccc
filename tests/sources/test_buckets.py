from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from monthfold.settings import BUCKET_ROWS
from monthfold.sources.buckets import BucketedTable
from tests.support import (
    to_multiset,
    list_table_files,
    files_in_other_buckets,
    physical_plan,
    unreadable,
)

TABLE = BucketedTable("t", "id")


@pytest.fixture
def rows(spark):
    return lambda start, end, n: spark.range(start, end, numPartitions=1).withColumn(
        "n", F.lit(n)
    )


def test_lookup_upsert_and_compaction_skip_other_buckets(store, rows):
    with store.release() as release:
        TABLE.load(release, rows(0, 100, 0))
    other_files = files_in_other_buckets(store, TABLE, 7)
    with unreadable(other_files), store.release() as release:
        for n in range(1, 14):
            TABLE.upsert(release, rows(7, 8, n))
        int_key_df = rows(7, 8, 0).withColumn("id", F.col("id").cast("int"))
        assert TABLE.find(release, int_key_df).collect() == [(7, 13)]
    assert len(
        store.snapshot().table("t").layers
    ) < 12 and other_files < list_table_files(store, "t")
    assert to_multiset(store.read("t"), "n") == {(0,): 99, (13,): 1}


def test_bulk_upsert_merges_immediately_into_one_file_per_bucket(store, rows):
    with store.release() as release:
        TABLE.load(release, rows(0, 1000, 0))
        TABLE.upsert(release, rows(900, 1100, 1).repartition(5))
    assert len(list_table_files(store, "t")) == 8 and to_multiset(
        store.read("t"), "n"
    ) == {(0,): 900, (1,): 200}


def test_bucket_count_scales_with_table_size(store, rows, configure):
    configure({BUCKET_ROWS.key: 10})
    bucket_counts = []
    with store.release() as release:
        TABLE.load(release, rows(0, 0, 0))
        for n in range(1, 6):
            TABLE.upsert(release, rows(40 * n - 50, 40 * n, n))
            bucket_counts.append(TABLE.buckets(release))
    assert bucket_counts == [8, 10, 10, 10, 22]
    assert to_multiset(store.read("t"), "n") == {
        (1,): 40,
        (2,): 40,
        (3,): 40,
        (4,): 40,
        (5,): 50,
    }
    assert TABLE.find(store.snapshot(), rows(190, 210, 0)).count() == 10


def test_key_predicate_matches_at_most_one_row_group_per_bucket(store, rows, configure):
    configure({"parquet.block.size": 4096})
    with store.release() as release:
        TABLE.load(
            release, rows(0, 20_000, 0).withColumn("id", F.col("id") * 7919 % 20_000)
        )
    for path in list_table_files(store, "t"):
        footer = pq.read_metadata(path)
        key_stats = [
            footer.row_group(i).column(0).statistics
            for i in range(footer.num_row_groups)
        ]
        assert len(key_stats) > 2 and all(a.max < b.min for a, b in pairwise(key_stats))

    with store.release() as release:
        TABLE.upsert(release, rows(7, 8, 1))
    filtered_df = store.read("t").filter("id = 7")
    assert physical_plan(filtered_df).count(
        "EqualTo(id,7)"
    ) >= 2 and filtered_df.collect() == [(7, 1)]


def test_lookup_of_out_of_range_keys_skips_existing_row_groups(store, rows):
    with store.release() as release:
        TABLE.load(release, rows(0, 100, 0))
    with unreadable(
        list_table_files(store, "t"), keep_footers=True
    ), store.release() as release:
        TABLE.upsert(release, rows(100, 110, 1))
        assert to_multiset(TABLE.find(release, rows(105, 200, 0))) == to_multiset(
            rows(105, 110, 1)
        )
        assert TABLE.find(
            release, rows(0, 1, 0).withColumn("id", F.lit(None))
        ).isEmpty()


def test_missing_or_unbucketed_table_is_bucketed_on_first_upsert(store, rows):
    with store.release() as release:
        TABLE.upsert(release, rows(0, 3, 0))
    assert TABLE.buckets(release) == 8 and to_multiset(store.read("t")) == to_multiset(
        rows(0, 3, 0)
    )

    store.replace("t", rows(0, 5, 1))
    with store.release() as release:
        assert (
            TABLE.buckets(release) is None
            and TABLE.find(release, rows(4, 6, 0)).count() == 1
        )
        TABLE.upsert(release, rows(4, 6, 2))
    assert TABLE.buckets(release) == 8 and to_multiset(store.read("t"), "n") == {
        (1,): 4,
        (2,): 2,
    }

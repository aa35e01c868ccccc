"""Hash-bucketed tables with a primary key, where an upsert's cost scales with the data it affects.

A batch reads only the buckets containing its keys and writes only its own rows, one file per
bucket. Buckets are compacted independently. The bucket count scales with the table so that each
bucket fits in one task. It is recomputed in a full rewrite on a bulk batch, or when the rows
written since the last load exceed the buckets' target capacity.

Each bucket is sorted by key on load, so Parquet statistics can prune the row groups and pages
outside a batch's key ranges or a simple predicate on the key.
"""

import math
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.operators.keyed import filter_by_batch_keys, anti_join
from monthfold.operators.pruning import build_interval_filter
from monthfold.settings import BUCKET_ROWS
from monthfold.sources.store import Release, Snapshot

_MIN_BUCKETS = 8
# A bulk batch has at least _BULK rows per bucket and at least 1/_BULK of the loaded row count.
_BULK = 16


@dataclass(frozen=True)
class BucketedTable:
    """A hash-bucketed table `name` with an integer primary `key`, usable with any store."""

    name: str
    key: str

    def buckets(self, snapshot: Snapshot) -> int | None:
        """Return the bucket count, or None if the table is not loaded yet or has been replaced."""
        if (
            self._mark not in snapshot.marks
            or None in snapshot.table(self.name).partitions
        ):
            return None
        return snapshot.marks[self._mark]["buckets"]

    def bucket(self, snapshot: Snapshot) -> Column:
        """Return an expression for a row's bucket ID."""
        key_hash = F.xxhash64(F.col(self.key).cast("bigint"))
        return F.pmod(key_hash, snapshot.marks[self._mark]["buckets"]).cast("int")

    def touched(self, snapshot: Snapshot, batch: DataFrame) -> list[int]:
        """Return the distinct bucket IDs of a batch's keys."""
        return [
            row[0] for row in batch.select(self.bucket(snapshot)).distinct().collect()
        ]

    def read(self, snapshot: Snapshot, bucket_ids: Collection[int]) -> DataFrame:
        """Read the given buckets without listing the files of any others."""
        return snapshot.read(snapshot.table(self.name).only(bucket_ids))

    def near(self, snapshot: Snapshot, batch: DataFrame) -> DataFrame:
        """Return the stored rows that may match a batch's keys, pruned by bucket and key range."""
        if not self.buckets(snapshot):
            return snapshot.read(self.name)
        key = F.col(self.key).cast("bigint")
        by_bucket = batch.filter(key.isNotNull()).groupBy(self.bucket(snapshot))
        key_ranges = {
            row[0]: row[1:] for row in by_bucket.agg(F.min(key), F.max(key)).collect()
        }
        return self.read(snapshot, key_ranges).filter(
            build_interval_filter(key, key_ranges.values())
        )

    def find(self, snapshot: Snapshot, batch: DataFrame) -> DataFrame:
        """Return the stored rows that match a batch's keys."""
        return filter_by_batch_keys(self.near(snapshot, batch), batch, [self.key])

    def is_bulk(self, snapshot: Snapshot, row_count: int) -> bool:
        """Return whether a batch of `row_count` rows is a significant fraction of the loaded table.

        Such batches grow with the table, so they should use a shuffle join. Broadcasting would
        save little and would route every batch through the driver.
        """
        layout = snapshot.marks[self._mark]
        return row_count >= max(layout["buckets"] * _BULK, layout["loaded"] / _BULK)

    def load(
        self, release: Release, df: DataFrame, sized_like: DataFrame | None = None
    ) -> None:
        """Overwrite the table with `df`.

        `sized_like`, if given, is counted instead of `df` to choose the number of buckets. It
        should have at least as many rows and be cheaper to count.
        """
        row_count = (df if sized_like is None else sized_like).count()
        num_buckets = max(
            _MIN_BUCKETS, math.ceil(row_count / BUCKET_ROWS.of(df.sparkSession))
        )
        release.marks[self._mark] = {
            "buckets": num_buckets,
            "loaded": row_count,
            "written since": 0,
        }
        bucket = self.bucket(release)
        partitioned = df.repartitionById(num_buckets, bucket)
        # Sorting by bucket first satisfies the writer's required ordering and avoids a second sort.
        release.replace(
            self.name, partitioned.sortWithinPartitions(bucket, self.key), bucket
        )

    def upsert(self, release: Release, batch: DataFrame) -> None:
        """Upsert rows by key. `batch` must have unique keys and should be cheap to read.

        A missing or unbucketed table is loaded into buckets as part of the upsert.
        """
        if not self.buckets(release):
            self._rewrite_with(release, batch)
            return
        layout = release.marks[self._mark]
        row_count = batch.count()
        bucket = self.bucket(release)
        rows_written = layout["written since"] + row_count
        exceeds_capacity = rows_written > layout["buckets"] * BUCKET_ROWS.of(
            batch.sparkSession
        )
        # A bulk batch affects every bucket, so merging on write is cheaper than on every read.
        if exceeds_capacity or self.is_bulk(release, row_count):
            self._rewrite_with(release, batch)
        else:
            release.marks[self._mark] = layout | {"written since": rows_written}
            release.upsert(self.name, batch.repartition(bucket), [self.key], bucket)

    def _rewrite_with(self, release: Release, batch: DataFrame) -> None:
        existing = (
            release.read(self.name) if release.table(self.name) else batch.limit(0)
        )
        merged = anti_join(existing, batch.hint("merge"), [self.key]).unionByName(batch)
        self.load(release, merged, sized_like=existing.unionByName(batch))

    @property
    def _mark(self) -> str:
        return f"layout of {self.name}"

"""The stored order book, deduplicated and partitioned by month so a job reads only its months."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.functions.periods import MONTH_COLUMN, month_of
from monthfold.operators.keyed import unseen
from monthfold.operators.skew import deduplicate_rows, repartition_for_write
from monthfold.sources.store import Release, Snapshot, Store, Table

ORDERS, UNDATED = "orders", "undated"


class OrderBook:
    """A store's `orders` table, populated by incremental deliveries or a full load from files."""

    def __init__(self, store: Store):
        self.store = store

    def read(self, months: Sequence[date] | None = None) -> DataFrame:
        """Read all orders, or only the given months without listing other partitions' files."""
        snapshot = self.store.snapshot()
        table = snapshot.table(ORDERS)
        return snapshot.read(
            ORDERS if table is None or months is None else table.only(months)
        )

    def add(self, delivery: DataFrame) -> DataFrame:
        """Append new orders, routing those without a date to `undated`; return the dated ones."""
        with_month = delivery.withColumn(MONTH_COLUMN, month_of(F.col("fec_orden")))
        partition_key = F.coalesce(F.col(MONTH_COLUMN).cast("string"), F.lit(UNDATED))
        new_orders = deduplicate_rows(with_month, ["id_orden"])
        with self.store.release() as release:
            if release.table(ORDERS):
                # Safe to collect: the partition count is bounded by the number of calendar months.
                partitions = [
                    row[0]
                    for row in with_month.select(partition_key).distinct().collect()
                ]
                new_orders = unseen(
                    new_orders,
                    _read_order_partitions(release, partitions),
                    ["id_orden"],
                )
            staged = release.stage(
                ORDERS,
                repartition_for_write(new_orders, MONTH_COLUMN),
                by=partition_key,
            )
            added = staged.without([UNDATED])
            release.append(ORDERS, added)
            release.append(UNDATED, staged.only([UNDATED]))
            mark_changed(release, added)
        return release.read(added)

    def versions(self) -> dict[date, int]:
        """Map each month to the number of the release that last changed its orders."""
        month_versions = self.store.snapshot().marks.get(ORDERS, {})
        return {
            date.fromisoformat(month): version
            for month, version in month_versions.items()
        }


def mark_changed(release: Release, orders: Table) -> None:
    """Record this release as the latest version of each month partition in `orders`."""
    new_versions = dict.fromkeys(orders.partitions, release.number)
    release.marks[ORDERS] = release.marks.get(ORDERS, {}) | new_versions


def _read_order_partitions(
    snapshot: Snapshot, places: Sequence[str]
) -> DataFrame | None:
    """Read the given partitions (months or `undated`) in one scan; return None if none exist."""
    tables = filter(None, map(snapshot.table, (ORDERS, UNDATED)))
    pruned_table = reduce(Table.followed_by, tables).only(places)
    return snapshot.read(pruned_table) if pruned_table.parts else None

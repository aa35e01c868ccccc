"""Streaming job that awards loyalty points for hotel bills."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from monthfold.operators.totals import add_to_totals
from monthfold.plans.hotel.points import (
    POINTS,
    loyalty_points,
    aggregate_points_by_guest,
)
from monthfold.sources.buckets import BucketedTable
from monthfold.sources.scratch import materialize
from monthfold.sources.store import Release, Store
from monthfold.streaming.runner import publish_batches

BALANCES = "balances"
BALANCES_BY_GUEST = BucketedTable(BALANCES, "id_huesped")

# Required input columns for a bill.
BILL_SCHEMA = """
    month_start date, id_huesped bigint, estadia bigint, name string, total decimal(28,2)"""


def start_loyalty_points_stream(
    bills: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each bill's points to `points` and add them to the guest's row in `balances`.

    A micro-batch reads only its guests' buckets, and each bucket is compacted independently.
    """

    def write_batch(release: Release, points_df: DataFrame) -> None:
        staged = release.stage(POINTS, points_df)
        release.append(POINTS, staged)
        batch_df = release.read(staged)
        existing_df = (
            BALANCES_BY_GUEST.near(release, batch_df)
            if release.table(BALANCES)
            else None
        )
        increments_df = aggregate_points_by_guest(batch_df).select(
            "id_huesped", "bills", "points"
        )
        updates_df = add_to_totals(existing_df, increments_df, ["id_huesped"])
        BALANCES_BY_GUEST.upsert(release, materialize(updates_df))

    return publish_batches(
        loyalty_points(bills), store, "loyalty-points", write_batch, every=every
    )

"""Compute loyalty points per bill and upsert them into a table keyed by guest."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.functions.money import TOTAL_TYPE, apply_rate, strict_sum
from monthfold.functions.periods import MONTH_COLUMN
from monthfold.operators.constraints import find_duplicate_keys
from monthfold.sources.buckets import BucketedTable
from monthfold.sources.scratch import materialize, scratch_scope
from monthfold.sources.store import Store

POINTS, GUEST_POINTS = "points", "guest_points"
POINTS_BY_GUEST = BucketedTable(GUEST_POINTS, "id_huesped")

# A bill earns 150 points per 100,000 of its total, prorated.
POINTS_RATE = Decimal(150) / Decimal(100_000)


def loyalty_points(bills: DataFrame) -> DataFrame:
    """Compute the loyalty points for each bill; null if its total is null."""
    points = apply_rate(F.col("total"), F.lit(POINTS_RATE)).cast("long")
    return bills.select(
        MONTH_COLUMN, "id_huesped", "estadia", "name", "total", points.alias("points")
    )


def aggregate_points_by_guest(points: DataFrame) -> DataFrame:
    """Aggregate bill totals and points by guest. A sum is null if any of its inputs is null."""
    return points.groupBy("id_huesped").agg(
        F.max("name").alias("name"),
        F.count("*").alias("bills"),
        strict_sum("total").cast(TOTAL_TYPE).alias("total"),
        strict_sum("points").alias("points"),
    )


def merge_guest_points(store: Store, points: DataFrame) -> DataFrame:
    """Upsert a run's points, overwriting its guests' previous values, and return the stored table.

    The upsert is idempotent and writes one row per guest, even for guests with multiple bills. The
    table is bucketed by guest, so only the affected buckets are checked for duplicate keys.
    """
    with scratch_scope(), store.release() as release:
        guest_totals = materialize(aggregate_points_by_guest(points))
        POINTS_BY_GUEST.upsert(release, guest_totals)
        affected_df = POINTS_BY_GUEST.read(
            release, POINTS_BY_GUEST.touched(release, guest_totals)
        )
        if not find_duplicate_keys(affected_df, ["id_huesped"]).isEmpty():
            raise ValueError(f"{GUEST_POINTS} holds a guest twice; nothing was merged")
    return release.read(GUEST_POINTS)

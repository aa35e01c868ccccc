"""Streaming commissions and sales totals, with orders deduplicated across micro-batches.

The stream itself only deduplicates. Each micro-batch is priced with the month-end logic, using the
current rates and hot seller keys, and no historical orders are read at startup.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from monthfold.functions.money import TOTAL_TYPE, sum_or_zero
from monthfold.functions.periods import MONTH_COLUMN, month_of
from monthfold.operators.skew import repartition_for_write
from monthfold.operators.totals import add_to_totals
from monthfold.plans.monthly import DETAIL, ERRORS, months_in
from monthfold.plans.sales import commissions
from monthfold.plans.sales.commissions import TOTALS
from monthfold.sources.extracts import Extracts
from monthfold.sources.scratch import materialize
from monthfold.sources.store import Release, Store
from monthfold.streaming.copies import deduplicate_stream
from monthfold.streaming.runner import publish_batches

DAILY_SALES = "daily_sales"
GRAND_TOTAL = "grand_total"
_ERRORS_LOGGED_MARKER = "errors logged"


def follow_commissions(
    orders: DataFrame, source: Extracts, store: Store, every: str | None = None
) -> StreamingQuery:
    """Append each order's allowance and commission to `detail`, and failed lookups to `errors`.

    The `error_id` sequence continues across micro-batches and restarts.
    """

    def write_batch(release: Release, batch_df: DataFrame) -> None:
        detail = release.stage(
            DETAIL, _price_batch(materialize(batch_df, store.spark), source)
        )
        logged_count = release.marks.get(_ERRORS_LOGGED_MARKER, 0)
        errors_df = commissions.JOB.numbered_errors(
            release.read(detail), start=logged_count + 1
        )
        staged_errors = release.stage(ERRORS, errors_df)
        release.append(DETAIL, detail)
        release.append(ERRORS, staged_errors)
        release.marks[_ERRORS_LOGGED_MARKER] = (
            logged_count + release.read(staged_errors).count()
        )

    return publish_batches(
        _distinct_dated_orders(orders), store, "commissions", write_batch, every=every
    )


def follow_seller_totals(
    orders: DataFrame, source: Extracts, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain `totals` per month and seller. A batch reads only its months and upserts changes."""
    key = [MONTH_COLUMN, "run_empleado"]

    def write_batch(release: Release, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df, store.spark)
        existing_df = None
        if release.table(TOTALS):
            existing_df = release.stored(
                TOTALS, months_in(batch_df, month_of(F.col("fec_orden")))
            )
        updates_df = commissions.seller_totals(_price_batch(batch_df, source))
        if existing_df is not None:
            updates_df = add_to_totals(existing_df, materialize(updates_df), key)
        release.upsert(
            TOTALS,
            repartition_for_write(updates_df, MONTH_COLUMN),
            key,
            by=MONTH_COLUMN,
        )

    return publish_batches(
        _distinct_dated_orders(orders), store, "seller-totals", write_batch, every=every
    )


def start_sales_total_stream(
    orders: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain `daily_sales` by order date, and the single-row `grand_total`."""

    def write_batch(release: Release, batch_df: DataFrame) -> None:
        release.replace(DAILY_SALES, batch_df)
        grand_total_df = release.read(DAILY_SALES).agg(
            sum_or_zero("order_count").alias("order_count"),
            F.sum("total").cast(TOTAL_TYPE).alias("total"),
        )
        release.replace(GRAND_TOTAL, grand_total_df)

    daily_df = (
        _deduplicate_orders(orders, "fec_orden", "subtotal")
        .groupBy(F.col("fec_orden").cast("date").alias("sale_day"))
        .agg(
            F.count("*").alias("order_count"),
            F.sum("subtotal").cast(TOTAL_TYPE).alias("total"),
        )
    )
    return publish_batches(
        daily_df, store, "sales-total", write_batch, mode="complete", every=every
    )


def _deduplicate_orders(orders: DataFrame, *columns: str) -> DataFrame:
    return deduplicate_stream(orders.select("id_orden", *columns), "id_orden")


def _distinct_dated_orders(orders: DataFrame) -> DataFrame:
    return _deduplicate_orders(
        orders.filter(F.isnotnull("fec_orden")), *commissions.ORDER_COLUMNS
    )


def _price_batch(batch_df: DataFrame, source: Extracts) -> DataFrame:
    return commissions.price_orders(batch_df, source, keys_like=batch_df)

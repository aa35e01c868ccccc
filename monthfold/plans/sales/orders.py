"""Read, deduplicate and number orders. Rows with the same `id_orden` are duplicates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.functions.periods import MONTH_COLUMN, in_months, month_of
from monthfold.operators.ordered import add_row_numbers
from monthfold.operators.skew import HotKeys, deduplicate_rows, find_hot_duplicate_keys
from monthfold.plans.monthly import months_in
from monthfold.sources.extracts import Extracts


def read_orders_for_months(source: Extracts, months: Sequence[date]) -> DataFrame:
    """Read the orders for the given months, including duplicates.

    Partition pruning applies to an `OrderBook` or an extract partitioned by `month_start`.
    """
    orders = source.table("orden", months)
    if MONTH_COLUMN in orders.columns:
        orders = orders.filter(in_months(F.col(MONTH_COLUMN), months))
    return orders.filter(in_months(F.col("fec_orden"), months))


def list_order_months(source: Extracts) -> list[date]:
    """Return the months that have at least one order."""
    return months_in(source.table("orden"), month_of(F.col("fec_orden")))


def find_hot_order_keys(source: Extracts) -> HotKeys:
    """Find heavily duplicated order keys. Pass them to a job to avoid detecting them again."""
    return find_hot_duplicate_keys(source.table("orden"), ["id_orden"])


def deduplicate_orders(
    orders: DataFrame, *columns: str, hot: HotKeys | None = None
) -> DataFrame:
    """Return one row per order with the given columns, which may include `month_start`.

    Only these columns and `id_orden` are shuffled.
    """
    orders_with_month = orders.withColumn(MONTH_COLUMN, month_of(F.col("fec_orden")))
    return deduplicate_rows(
        orders_with_month.select("id_orden", *columns), ["id_orden"], hot
    )


def number_orders(orders: DataFrame, start: int = 100, step: int = 10) -> DataFrame:
    """Assign each order an `order_number` by order time, nulls last, breaking ties by id."""
    sort_keys = [F.col("fec_orden").asc_nulls_last(), "id_orden"]
    return add_row_numbers(
        deduplicate_orders(orders, "fec_orden"), "order_number", sort_keys, start, step
    )

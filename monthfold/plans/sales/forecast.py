"""Forecast each employee's sales for a future month.

Sales are modelled as order count times order value. Overall order volume is seasonal, and each
employee has a constant share of it and their own average order value until they leave. The
forecast targets the median, which minimizes the expected absolute error.
"""

import math
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.functions.literals import literal_array
from monthfold.functions.money import TOTAL_TYPE, sum_or_zero
from monthfold.functions.periods import MONTH_COLUMN
from monthfold.operators.joins import attach_aggregates, add_scalar_aggregate
from monthfold.plans.sales.orders import deduplicate_orders, read_orders_for_months
from monthfold.plans.seasons import forecast_seasonal
from monthfold.sources.extracts import Extracts
from monthfold.sources.scratch import materialize

# Exponential decay: the weight of a month relative to the following month.
DECAY_FACTOR = 0.9
# Probability that a seller becomes inactive in any given month.
ATTRITION_RATE = 0.03
# Prior weight, in orders, for shrinking an employee's mean order value toward the global mean.
PRIOR_ORDERS = 8
# Cap order amounts at this multiple of the geometric mean, since extreme outliers do not recur.
LARGEST_ORDER = 15
# How far median monthly sales fall below the mean, measured in orders.
MEDIAN_SHORTFALL = 0.5


def forecast_sales(orders: DataFrame, month: date) -> DataFrame:
    """Return a `forecast` per `id_empleado` with sales history, using orders before `month`."""
    history = materialize(
        _aggregate_monthly_activity(orders.filter(F.col("fec_orden") < F.lit(month)))
    )
    # Safe to collect: one row per calendar month.
    monthly_totals = (
        history.groupBy(MONTH_COLUMN).agg(F.sum("orders"), F.sum("sales")).collect()
    )
    volumes = {month_start: count for month_start, count, _ in sorted(monthly_totals)}
    mean_order_value = float(sum(sales for _, _, sales in monthly_totals)) / max(
        1, sum(volumes.values())
    )
    expected_volume = math.exp(
        forecast_seasonal(
            {month_start: math.log(n) for month_start, n in volumes.items()}, month
        )
    )

    weights = [
        math.ceil(1000 * DECAY_FACTOR**age) for age in reversed(range(len(volumes)))
    ]
    weighted_volumes = [
        weight * volume
        for weight, volume in zip(weights, volumes.values(), strict=True)
    ]
    month_index = (
        F.array_position(literal_array([*volumes], "date"), F.col(MONTH_COLUMN)).cast(
            "int"
        )
        - 1
    )
    seller_stats = history.groupBy("id_empleado").agg(
        F.min(month_index).alias("first"),
        F.max(month_index).alias("last"),
        F.sum(
            F.col("orders") * F.get(literal_array(weights, "int"), month_index)
        ).alias("recent"),
        F.sum("orders").alias("orders"),
        F.sum("sales").alias("sales"),
    )

    first_inactive_index = F.col("last") + 1
    order_share = F.col("recent") / _sum_array_slice(
        weighted_volumes, F.col("first"), first_inactive_index
    )
    # The more orders expected since a seller's last sale, the more likely they have left.
    missed_orders = order_share * _sum_array_slice(
        [*volumes.values()], first_inactive_index, F.lit(len(volumes))
    )
    retention_probability = (1 - ATTRITION_RATE) ** (
        len(volumes) - first_inactive_index
    )
    is_active = (
        retention_probability * F.exp(-missed_orders) >= 1 - retention_probability
    )
    smoothed_order_value = (F.col("sales") + PRIOR_ORDERS * mean_order_value) / (
        F.col("orders") + PRIOR_ORDERS
    )
    predicted_orders = F.greatest(
        order_share * expected_volume - MEDIAN_SHORTFALL, F.lit(0.0)
    )
    forecast = F.when(is_active, predicted_orders * smoothed_order_value).otherwise(0.0)
    return seller_stats.select("id_empleado", forecast.alias("forecast"))


def forecast_against_actual(source: Extracts, month: date) -> DataFrame:
    """Return each employee's `actual` sales for `month` and their `forecast` (0 if no history)."""
    orders = deduplicate_orders(
        read_orders_for_months(source, [month]), "id_empleado", "monto_total_boleta"
    )
    employees = source.table("empleado").select("id_empleado")
    actual = F.sum("monto_total_boleta").cast(TOTAL_TYPE)
    return (
        attach_aggregates(employees, orders, ["id_empleado"], actual=actual)
        .join(forecast_sales(source.table("orden"), month), "id_empleado", "left")
        .fillna({"forecast": 0.0})
    )


def _aggregate_monthly_activity(orders: DataFrame) -> DataFrame:
    """Count orders and sum clipped sales per seller and month, using decimals for determinism."""
    unique_orders = deduplicate_orders(
        orders, MONTH_COLUMN, "id_empleado", "monto_total_boleta"
    )
    amount = F.col("monto_total_boleta")
    limit = F.col("limit")
    geometric_mean = F.exp(F.avg(F.log(F.abs(amount)).cast("decimal(8,4)")))
    clipped_amount = (
        F.when(amount > limit, limit).when(amount < -limit, -limit).otherwise(amount)
    )
    return (
        add_scalar_aggregate(
            unique_orders,
            "limit",
            unique_orders,
            (geometric_mean * LARGEST_ORDER).cast(TOTAL_TYPE),
        )
        .groupBy("id_empleado", MONTH_COLUMN)
        .agg(
            F.count("*").alias("orders"),
            sum_or_zero(clipped_amount).cast(TOTAL_TYPE).alias("sales"),
        )
    )


def _sum_array_slice(values: list[int], start: Column, stop: Column) -> Column:
    """Compute `sum(values[start:stop])` for each row."""
    prefix_sums = literal_array([*accumulate(values, initial=0)], "bigint")
    return F.get(prefix_sums, stop) - F.get(prefix_sums, start)

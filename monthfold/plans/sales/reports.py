"""Reports that explain the sales job's results and help to set its rates."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthfold.functions.money import AMOUNT_TYPE, TOTAL_TYPE, null_to_zero, sum_or_zero
from monthfold.functions.periods import MONTH_COLUMN
from monthfold.operators.joins import add_scalar_aggregate
from monthfold.operators.lookups import (
    NO_DATA_FOUND,
    TOO_MANY_ROWS,
    band_lookup,
    key_lookup,
    locate_in_bands,
)
from monthfold.operators.ordered import add_window_aggregates, total
from monthfold.operators.skew import join_skewed
from monthfold.plans.sales.orders import deduplicate_orders, read_orders_for_months
from monthfold.sources.extracts import Extracts
from monthfold.sources.scratch import materialize

# A double has 15 significant decimal digits, so larger amounts can lose cent precision.
_DOUBLE_CENT_PRECISION_LIMIT = 1e13


def reconcile_orders(source: Extracts) -> DataFrame:
    """Summarize all orders by month and by their outcome in the sales job.

    The job silently drops orders with a null date, unknown seller or unknown status. This report
    shows their count and total amount.
    """
    orders = source.table("orden")
    sellers = source.table("empleado").select("id_empleado", "id_status")
    orders_with_seller = join_skewed(
        deduplicate_orders(orders, MONTH_COLUMN, "id_empleado", "subtotal"),
        sellers.withColumn("known", F.lit(True)),
        ["id_empleado"],
        "left",
        keys_like=orders,
    )
    orders_with_rate = key_lookup(
        orders_with_seller,
        source.codes("status"),
        on="id_status",
        value="tasa",
        into="rate",
    )
    outcome = (
        F.when(F.isnull(MONTH_COLUMN), "NO_DATE")
        .when(F.isnull("id_empleado"), "NO_SELLER")
        .when(F.isnull("known"), "UNKNOWN_SELLER")
        .when(F.col("rate_status") == NO_DATA_FOUND, "UNKNOWN_STATUS")
        .when(F.col("rate_status") == TOO_MANY_ROWS, "SEVERAL_STATUSES")
        .when(F.isnull("subtotal"), "NO_AMOUNT")
        .otherwise("OK")
    )
    return orders_with_rate.groupBy(MONTH_COLUMN, outcome.alias("outcome")).agg(
        F.count("*").alias("order_count"),
        sum_or_zero("subtotal").cast(TOTAL_TYPE).alias("amount"),
    )


def compute_band_coverage(orders: DataFrame, bands: DataFrame) -> DataFrame:
    """Summarize the orders in each band, gap and overlap of the allowance table.

    Each range is identified by the nearest lower bound at or below it and its number of `matches`.
    """
    subtotals = deduplicate_orders(orders, "subtotal").select(
        null_to_zero("subtotal").cast(AMOUNT_TYPE).alias("x")
    )
    return (
        locate_in_bands(subtotals, bands, "x")
        .groupBy("floor_edge", "matches")
        .agg(
            F.count("*").alias("order_count"),
            F.min("x").alias("lowest"),
            F.max("x").alias("highest"),
            F.sum("x").cast(TOTAL_TYPE).alias("amount"),
        )
    )


def estimate_subtotal_quantiles(
    orders: DataFrame, percentiles: Sequence[int], rank_error: float = 0.001
) -> DataFrame:
    """Estimate monthly subtotal percentiles using quantile sketches merged across tasks.

    Each result is an actual subtotal from that month. Sketches store doubles, so when an estimate
    is too large for cent precision, a second pass selects among the subtotals that round to it.
    """
    subtotals = deduplicate_orders(orders, MONTH_COLUMN, "subtotal").dropna()
    probabilities = [percentile / 100 for percentile in percentiles]
    subtotal_double = F.col("subtotal").cast("double")
    estimate = F.col("value")
    approx_quantiles = F.percentile_approx(
        subtotal_double, probabilities, round(1 / rank_error)
    )
    monthly_quantiles = subtotals.groupBy(MONTH_COLUMN).agg(
        F.count("*").alias("order_count"),
        F.map_from_arrays(F.lit([*percentiles]), approx_quantiles).alias("quantiles"),
    )
    # One row per calendar month and percentile.
    exploded_df = materialize(
        monthly_quantiles.select(
            "*", F.explode("quantiles").alias("percentile", "value")
        )
    )
    group_keys = [MONTH_COLUMN, "percentile", "order_count"]
    is_imprecise = F.abs(estimate) >= _DOUBLE_CENT_PRECISION_LIMIT
    precise_df = exploded_df.filter(~is_imprecise).select(
        *group_keys, estimate.cast(AMOUNT_TYPE).alias("subtotal")
    )
    if exploded_df.filter(is_imprecise).isEmpty():
        return precise_df

    # At most a few hundred amounts round to one double; all smaller amounts are grouped under null.
    at_or_below_df = subtotals.join(
        F.broadcast(exploded_df.filter(is_imprecise)), MONTH_COLUMN
    ).filter(subtotal_double <= estimate)
    counts = at_or_below_df.groupBy(
        *group_keys, F.when(subtotal_double == estimate, F.col("subtotal")).alias("x")
    ).count()
    ranked_df = counts.withColumn(
        "rank", F.sum("count").over(Window.partitionBy(*group_keys).orderBy("x"))
    )
    candidate = F.when(
        100 * F.col("rank") >= F.col("percentile") * F.col("order_count"), F.col("x")
    )
    return precise_df.union(
        ranked_df.groupBy(*group_keys).agg(F.coalesce(F.min(candidate), F.max("x")))
    )


def build_quantile_bands(orders: DataFrame, num_buckets: int = 1000) -> DataFrame:
    """Build contiguous subtotal bands that split orders into buckets of nearly equal size.

    Tied subtotals share a band, whose bucket number (`part`) is based on the last tied row's rank.
    """
    counts = materialize(
        deduplicate_orders(orders, "subtotal").dropna().groupBy("subtotal").count()
    )
    ranked_df = add_window_aggregates(
        counts, [], ["subtotal"], so_far=total(F.col("count"))
    )
    ranked_df = add_scalar_aggregate(ranked_df, "orders", counts, F.sum("count"))
    bucket = F.expr(f"int((so_far * {num_buckets} - 1) div orders + 1)").alias("part")
    bucket_bounds = ranked_df.groupBy(bucket).agg(F.min("subtotal"), F.max("subtotal"))
    # The unpartitioned window is safe: it has at most one row per bucket.
    upper_bound = F.lead("minimo").over(Window.orderBy("part")) - F.lit(Decimal("0.01"))
    bands = bucket_bounds.toDF("part", "minimo", "maximo")
    return materialize(
        bands.withColumn("maximo", F.coalesce(upper_bound.cast(AMOUNT_TYPE), "maximo"))
    )


def rank_orders(source: Extracts, month: date, num_buckets: int = 1000) -> DataFrame:
    """Assign each order in `month` a quantile bucket (`part`) based on all earlier subtotals.

    Bucket 1 is the lowest. Use this to find orders to review before month-end close. A subtotal
    that is null or outside the historical range gets a null `part` and the status NO_DATA_FOUND.
    """
    bands = build_quantile_bands(
        source.table("orden").filter(F.col("fec_orden") < F.lit(month)), num_buckets
    )
    orders = deduplicate_orders(read_orders_for_months(source, [month]), "subtotal")
    return band_lookup(orders, bands, on="subtotal", value="part", into="part")


def compute_totals_by_load(orders: DataFrame) -> DataFrame:
    """Return the `inserted` order count and running sales `grand_total` for each daily load."""
    daily_totals = (
        deduplicate_orders(orders, "fecha_carga", "subtotal")
        .groupBy("fecha_carga")
        .agg(F.count("*").alias("inserted"), F.sum("subtotal").alias("sold"))
    )
    # The unpartitioned window is safe: it has one row per day, regardless of order volume.
    grand_total = F.sum("sold").over(Window.orderBy("fecha_carga")).cast(TOTAL_TYPE)
    return daily_totals.select(
        "fecha_carga", "inserted", grand_total.alias("grand_total")
    )


def get_top_sellers(detail: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` highest-paid sellers per store, with the store's total for all sellers."""
    seller_totals = materialize(
        detail.dropna(subset="id_tienda")
        .groupBy("id_tienda", "run_empleado")
        .agg(sum_or_zero("total").alias("known_total"))
    )
    # Spark applies the rank limit before the shuffle, so no task sorts all of a store's sellers.
    rank_window = Window.partitionBy("id_tienda").orderBy(
        F.desc("known_total"), "run_empleado"
    )
    top_sellers = seller_totals.withColumn(
        "place", F.row_number().over(rank_window)
    ).filter(F.col("place") <= top_n)
    store_totals = seller_totals.groupBy("id_tienda").agg(
        F.sum("known_total").alias("store_total")
    )
    return top_sellers.join(store_totals, "id_tienda").select(
        "id_tienda", "place", "run_empleado", "known_total", "store_total"
    )

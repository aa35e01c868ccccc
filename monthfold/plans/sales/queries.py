"""Preconfigured sales jobs and reports. Each run publishes to a temporary store."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold.functions.money import sum_or_zero
from monthfold.functions.periods import MONTH_COLUMN, PeriodStyle
from monthfold.operators.joins import attach_aggregates
from monthfold.operators.lookups import failed
from monthfold.plans.monthly import DETAIL, ERRORS, read_latest_detail
from monthfold.plans.sales import commissions, forecast, reports, stores
from monthfold.plans.sales.commissions import TOTALS
from monthfold.plans.sales.orders import number_orders
from monthfold.sources.extracts import Extracts
from monthfold.sources.order_book import OrderBook
from monthfold.sources.store import create_temp_store

PERIOD = "062023"


def order_commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sales job for June 2023 and return each order's allowance and commission."""
    run = commissions.run(
        Extracts(spark, data_dir), create_temp_store(spark, "sales"), PERIOD
    )
    return run.detail.select(*commissions.DETAIL_COLUMNS)


def seller_commission_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the total owed to each seller for June 2023."""
    totals = commissions.seller_totals(_compute_detail(spark, data_dir))
    return create_temp_store(spark, "sales").replace(TOTALS, totals).drop(MONTH_COLUMN)


def order_commission_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the June 2023 error log of lookups that fell back to a default."""
    errors = commissions.JOB.numbered_errors(_compute_detail(spark, data_dir))
    return create_temp_store(spark, "sales").replace(ERRORS, errors).drop(MONTH_COLUMN)


def commission_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a month twice, then an empty month, in one store; count output rows after each run."""
    source = Extracts(spark, data_dir)
    store = create_temp_store(spark, "sales")
    row_counts = []
    for run_number, period in enumerate([PERIOD, PERIOD, "011990"], start=1):
        commissions.run(source, store, period)
        snapshot = store.snapshot()
        for output in (DETAIL, TOTALS, ERRORS):
            labels = map(F.lit, (run_number, period, output))
            row_counts.append(snapshot.read(output).select(*labels, F.count("*")))
    return reduce(DataFrame.union, row_counts).toDF(
        "run", "period", "output", "row_count"
    )


def commission_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill commissions for the full history and aggregate them by month and seller."""
    store = create_temp_store(spark, "sales-history")
    commissions.backfill(Extracts(spark, data_dir), store)
    failure_count = sum(failed(lookup).cast("int") for lookup in commissions.ROUTINES)
    return (
        read_latest_detail(store)
        .groupBy(MONTH_COLUMN, "run_empleado")
        .agg(
            F.count("*").alias("details"),
            sum_or_zero("allowance").alias("allowance"),
            sum_or_zero("commission").alias("commission"),
            F.sum(failure_count).alias("errors"),
        )
    )


def commission_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load orders in two batches, restate the months each affects, and report the changes."""
    source = Extracts(spark, data_dir)
    store = create_temp_store(spark, "sales-history")
    book = OrderBook(create_temp_store(spark, "order-book"))
    join_keys = [MONTH_COLUMN]
    batch_summaries = []
    is_first_batch = F.col("fecha_carga") <= F.lit(date(2023, 7, 3))
    total_owed = F.sum("known_total")
    for batch_number, batch_filter in enumerate(
        [is_first_batch, ~is_first_batch], start=1
    ):
        new_orders = book.add(source.table("orden").filter(batch_filter))
        snapshot_before = store.snapshot()
        months, snapshot_after = (
            commissions.restate_changed_months(source, book, store),
            store.snapshot(),
        )
        totals, errors = (
            snapshot_after.read(snapshot_after.table(name).only(months))
            for name in (TOTALS, ERRORS)
        )
        previous_totals = snapshot_before.stored(TOTALS, months) or totals.limit(0)
        batch_summaries.append(
            new_orders.groupBy(F.lit(batch_number).alias("delivery"), MONTH_COLUMN)
            .agg(F.count("*").alias("new_orders"))
            .transform(attach_aggregates, errors, join_keys, errors=F.count("*"))
            .transform(
                attach_aggregates,
                totals,
                join_keys,
                details=F.sum("details"),
                known_total=total_owed,
            )
            .transform(
                attach_aggregates, previous_totals, join_keys, earlier=total_owed
            )
        )
    difference = (F.col("known_total") - F.col("earlier")).alias("difference")
    metrics = ("new_orders", "details", "errors", "known_total", difference)
    return reduce(DataFrame.union, batch_summaries).select(
        "delivery", MONTH_COLUMN, *metrics
    )


def seller_totals_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add June 2023 to the stored May totals, updating existing sellers only."""
    store = create_temp_store(spark, "seller-totals")
    may_detail = _compute_detail(spark, data_dir, "052023")
    commissions.add_to_seller_totals(
        store, may_detail, batch="052023", insert_missing=True
    )
    opening_totals = store.read(TOTALS).alias("before")
    commissions.add_to_seller_totals(
        store, _compute_detail(spark, data_dir), batch=PERIOD
    )
    return opening_totals.join(
        store.read(TOTALS).alias("after"), "run_empleado"
    ).select(
        "run_empleado",
        F.col("before.total").alias("opening_total"),
        (F.col("after.details") - F.col("before.details")).alias("details_added"),
        F.col("after.total"),
    )


def strict_store_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's store or failed lookup, and whether the table was published."""
    run = stores.publish_orders_with_stores(
        Extracts(spark, data_dir), create_temp_store(spark, "stores")
    )
    return run.detail.drop("id_empleado").withColumn("published", F.lit(run.published))


def assign_order_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all orders chronologically as 100, 110, 120 and so on."""
    numbered_orders = number_orders(Extracts(spark, data_dir).table("orden"))
    return numbered_orders.select("id_orden", "fec_orden", "order_number")


def sales_total_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running sales total per daily load and write the latest as a one-row table."""
    with create_temp_store(spark, "sales-total").release() as release:
        release.replace(
            "loads",
            reports.compute_totals_by_load(Extracts(spark, data_dir).table("orden")),
        )
        loads = release.read("loads")
        latest_total = F.max_by("grand_total", "fecha_carga").alias("grand_total")
        release.replace("grand_total", loads.agg(latest_total))
    return loads


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all orders by month and commission outcome, including exclusion reasons."""
    return reports.reconcile_orders(Extracts(spark, data_dir))


def allowance_band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders in each band, gap and overlap of the allowance table."""
    source = Extracts(spark, data_dir)
    return reports.compute_band_coverage(
        source.table("orden"), source.bands("porcentaje_asignacion_orden")
    )


def order_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of order value, for setting the allowance bands."""
    orders = Extracts(spark, data_dir).table("orden")
    return reports.estimate_subtotal_quantiles(orders, [10, 25, 50, 75, 90, 99])


def order_value_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each June 2023 order to one of 1,000 quantile buckets of earlier order values."""
    return reports.rank_orders(
        Extracts(spark, data_dir), PeriodStyle.COMPACT.parse(PERIOD)
    )


def top_sellers_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three highest-paid sellers per store for June 2023."""
    return reports.get_top_sellers(_compute_detail(spark, data_dir))


def seller_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each employee's July 2023 sales with a forecast based on earlier months."""
    return forecast.forecast_against_actual(Extracts(spark, data_dir), date(2023, 7, 1))


def _compute_detail(
    spark: SparkSession, data_dir: str, period: str = PERIOD
) -> DataFrame:
    return commissions.price_months(
        Extracts(spark, data_dir), [PeriodStyle.COMPACT.parse(period)]
    )

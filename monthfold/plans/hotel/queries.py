"""Entry points for the hotel jobs and reports. All writes go to a temporary store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold.functions.money import TOTAL_TYPE, sum_or_zero
from monthfold.functions.periods import MONTH_COLUMN, PeriodStyle
from monthfold.plans.hotel import billing, points, reports
from monthfold.plans.monthly import ERRORS, read_latest_detail
from monthfold.sources.extracts import Extracts
from monthfold.sources.store import create_temp_store

PERIOD = "08/2023"
MONTHS = [PeriodStyle.SLASHED.parse(PERIOD)]
EXCHANGE_RATE = 840


def guest_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hotel job for August 2023 at an exchange rate of 840 and return all guest bills."""
    run = billing.run(
        Extracts(spark, data_dir),
        create_temp_store(spark, "hotel"),
        EXCHANGE_RATE,
        PERIOD,
    )
    return run.detail.select(*billing.BILL_COLUMNS)


def guest_loyalty_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write the loyalty points for each August 2023 bill."""
    points_df = points.loyalty_points(_compute_bills(spark, data_dir))
    return (
        create_temp_store(spark, "hotel")
        .replace(points.POINTS, points_df)
        .drop(MONTH_COLUMN)
    )


def guest_points_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the August 2023 points into a table keyed by guest, twice to exercise idempotency."""
    store = create_temp_store(spark, "hotel")
    points_df = store.replace(
        points.POINTS, points.loyalty_points(_compute_bills(spark, data_dir))
    )
    points.merge_guest_points(store, points_df)
    return points.merge_guest_points(store, points_df)


def guest_billing_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the error log of failed agency and consumption lookups for the August 2023 bills."""
    errors = billing.JOB.numbered_errors(_compute_bills(spark, data_dir))
    return create_temp_store(spark, "hotel").replace(ERRORS, errors).drop(MONTH_COLUMN)


def guest_billing_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all checkout months and aggregate revenue and discounts by month and agency."""
    store = create_temp_store(spark, "hotel-history")
    billing.backfill(Extracts(spark, data_dir), store, EXCHANGE_RATE)
    amount_columns = ("subtotal", "agency_discount", "total")
    return (
        read_latest_detail(store)
        .groupBy(MONTH_COLUMN, "agency")
        .agg(
            F.count("*").alias("bills"),
            F.count_distinct("id_huesped").alias("guests"),
            *(
                sum_or_zero(name).cast(TOTAL_TYPE).alias(name)
                for name in amount_columns
            ),
        )
    )


def guest_repeat_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find guests charged more than once for tours and consumption in August 2023."""
    return reports.find_repeat_charges(_compute_bills(spark, data_dir))


def reservation_billing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each reservation's lodging charge, or why the hotel job drops or misprices it."""
    return reports.audit_reservations(Extracts(spark, data_dir), EXCHANGE_RATE)


def room_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rooms sold and lodging revenue by night and room class."""
    return reports.summarize_rooms_by_night(Extracts(spark, data_dir))


def tour_revenue_by_agency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tour bookings and revenue by tour and guest agency."""
    return reports.summarize_tours_by_agency(Extracts(spark, data_dir))


def distinct_guests_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct guest counts by checkout month."""
    source = Extracts(spark, data_dir)
    billing.warn_missing_checkouts(source)
    return reports.estimate_distinct_guests(source.table("reserva"))


def _compute_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    return billing.bill_guests(Extracts(spark, data_dir), MONTHS, EXCHANGE_RATE)

"""Predefined runs that span multiple jobs and publish to scratch folders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold.functions.periods import MONTH_COLUMN
from monthfold.operators.joins import union_with_label
from monthfold.plans.close.month_end import JOBS, CloseParameters, close_month
from monthfold.plans.hotel import billing
from monthfold.plans.monthly import ERRORS
from monthfold.plans.payroll import pay
from monthfold.plans.sales import commissions
from monthfold.plans.sales.orders import find_hot_order_keys, list_order_months
from monthfold.sources.extracts import Extracts
from monthfold.sources.scratch import create_scratch_folder
from monthfold.sources.store import create_temp_store

PARAMETERS = CloseParameters(
    sales_period="062023",
    hotel_period="08/2023",
    exchange_rate=840,
    payroll_period="062022",
    payroll_run_day=date(2022, 7, 1),
    marina_period="02-2024",
    marina_run_day=date(2024, 7, 1),
)


def month_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first two jobs of the close, resume with the rest, and return the audit record."""
    source = Extracts(spark, data_dir)
    output_dir = create_scratch_folder(spark, "close").path
    close_month(source, output_dir, PARAMETERS, only=JOBS[:2])
    audit_df = close_month(source, output_dir, PARAMETERS)
    return audit_df.select("job", "output", "published", "row_count")


def backfill_error_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered errors for the full sales, hotel and payroll history in a common schema.

    Each job runs a backfill, a monthly run and a second backfill against its store. All nine runs
    read the same extracts, so the months and hot order keys are computed only once.
    """
    source, error_logs = Extracts(spark, data_dir), {}
    order_months = list_order_months(source)
    checkout_months = billing.list_checkout_months(source)
    skew_options = {"hot": find_hot_order_keys(source)}
    rate_options = {"exchange_rate": PARAMETERS.exchange_rate}
    for name, job, options, months, period, id_column in (
        (
            "sales",
            commissions,
            skew_options,
            order_months,
            PARAMETERS.sales_period,
            "id_orden",
        ),
        (
            "hotel",
            billing,
            rate_options,
            checkout_months,
            PARAMETERS.hotel_period,
            "id_huesped",
        ),
        (
            "payroll",
            pay,
            skew_options,
            order_months,
            PARAMETERS.payroll_period,
            "run_empleado",
        ),
    ):
        store = create_temp_store(spark, f"{name}-history")
        job.backfill(source, store, months=months, **options)
        job.run(source, store, period=period, **options)
        job.backfill(source, store, months=months, **options)
        subject_col = F.col(id_column).cast("string").alias("subject")
        error_logs[name] = store.read(ERRORS).select(
            MONTH_COLUMN, "error_id", subject_col, "routine", "status"
        )
    return union_with_label("job", error_logs)

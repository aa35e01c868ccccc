"""Predefined payroll runs and report queries. Each run publishes to a temporary store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold.functions.periods import MONTH_COLUMN, PeriodStyle, next_month
from monthfold.plans.monthly import ERRORS, read_latest_detail
from monthfold.plans.payroll import pay, reports
from monthfold.plans.payroll.back_pay import compute_back_pay
from monthfold.plans.payroll.ratings import RATINGS, rate_pay
from monthfold.plans.payroll.rules import ALL_EMPLOYEES, WITH_SALES, PayRules
from monthfold.plans.staff.table import apply_changes, filter_active_staff
from monthfold.sources.exports import export_sorted, read_export
from monthfold.sources.extracts import Extracts
from monthfold.sources.store import create_temp_store

PERIOD = "062022"
MONTHS = [PeriodStyle.COMPACT.parse(PERIOD)]


def payroll_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the v1 payroll for June 2022: gross pay for employees with orders in the month."""
    return _run_payroll_job(spark, data_dir, WITH_SALES)


def payroll_all_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the v2 payroll for June 2022: gross pay for every employee."""
    return _run_payroll_job(spark, data_dir, ALL_EMPLOYEES)


def pay_ratings_with_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the v1 payroll's gross pay ratings for June 2022."""
    return _compute_ratings(spark, data_dir, WITH_SALES)


def pay_ratings_all_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the v2 payroll's gross pay ratings for June 2022."""
    return _compute_ratings(spark, data_dir, ALL_EMPLOYEES)


def payroll_with_sales_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the v1 payroll's error log for June 2022, numbered in person id order."""
    errors = pay.job(WITH_SALES).numbered_errors(
        _compute_detail(spark, data_dir, WITH_SALES)
    )
    return (
        create_temp_store(spark, "payroll").replace(ERRORS, errors).drop(MONTH_COLUMN)
    )


def payroll_all_employees_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the v2 payroll's error log for June 2022. It does not depend on sales."""
    source = Extracts(spark, data_dir)
    roster_with_rates = (
        pay.build_roster(source.table("empleado"), MONTHS)
        .transform(pay.with_tenure_rate, source, ALL_EMPLOYEES)
        .transform(pay.with_education_rate, source, ALL_EMPLOYEES)
    )
    errors = pay.job(ALL_EMPLOYEES).numbered_errors(roster_with_rates)
    return (
        create_temp_store(spark, "payroll").replace(ERRORS, errors).drop(MONTH_COLUMN)
    )


def payroll_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the v1 payroll for June 2022 to files sorted by person id, and read it back."""
    export_df = _compute_detail(spark, data_dir, WITH_SALES).select(
        "run_empleado", "name", "gross"
    )
    store = create_temp_store(spark, "payroll")
    export_sorted(store, "export", export_df, order=["run_empleado"])
    return read_export(store, "export")


def payroll_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the v2 payroll for every month in the sales history."""
    store = create_temp_store(spark, "payroll-history")
    pay.backfill(Extracts(spark, data_dir), store)
    columns = (
        MONTH_COLUMN,
        "run_empleado",
        "sales",
        "tenure_allowance",
        "commission",
        "gross",
    )
    return read_latest_detail(store).select(*columns)


def payroll_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the v2 payroll for June 2023 after applying staff changes through that month."""
    source = Extracts(spark, data_dir)
    month = PeriodStyle.COMPACT.parse("062023")
    changes = source.table("empleado_cambio").filter(
        F.col("ts") < F.lit(next_month(month))
    )
    staff = filter_active_staff(apply_changes(source.table("empleado"), changes))
    detail = pay.pay_staff(source.using(empleado=staff), [month])
    return detail.select(
        "id_empleado", "sueldo_base", "sales", *pay.COMPUTED_COMPONENTS, "gross"
    )


def payroll_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return employees whose June 2022 pay differs between payroll versions, with the reason."""
    return reports.compare_versions(Extracts(spark, data_dir), MONTHS)


def payroll_cost_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the v2 payroll for June 2022 by store and seller status, with subtotals."""
    return reports.summarize_cost_by_store(
        _compute_detail(spark, data_dir, ALL_EMPLOYEES)
    )


def seller_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and commission per employee and month over the full history."""
    return reports.monthly_sales(Extracts(spark, data_dir))


def late_order_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return commission owed or overpaid because orders arrived after the month's close."""
    return reports.compute_late_adjustments(Extracts(spark, data_dir))


def payroll_back_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return amounts owed or overpaid per employee for late-arriving staff changes and orders."""
    return compute_back_pay(Extracts(spark, data_dir))


def _compute_detail(spark: SparkSession, data_dir: str, rules: PayRules) -> DataFrame:
    return pay.pay_staff(Extracts(spark, data_dir), MONTHS, rules)


def _run_payroll_job(spark: SparkSession, data_dir: str, rules: PayRules) -> DataFrame:
    run = pay.run(
        Extracts(spark, data_dir),
        create_temp_store(spark, "payroll"),
        PERIOD,
        rules=rules,
    )
    return run.detail.select(*pay.PAY_COLUMNS)


def _compute_ratings(spark: SparkSession, data_dir: str, rules: PayRules) -> DataFrame:
    ratings = rate_pay(_compute_detail(spark, data_dir, rules), rules)
    return (
        create_temp_store(spark, "payroll").replace(RATINGS, ratings).drop(MONTH_COLUMN)
    )

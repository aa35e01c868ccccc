"""The month-end payroll job.

Gross pay is the base salary, fixed meal and transport allowances, and three computed components: a
tenure allowance (a percentage of monthly sales), an education allowance (a percentage of salary),
and a sales commission. The job publishes `detail`, `ratings` and `errors`. A failed tenure or
education lookup defaults to 0 and is logged; sales that do not match exactly one commission band
block publishing the month.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.functions.literals import literal_array
from monthfold.functions.money import (
    TOTAL_TYPE,
    apply_rate,
    net_total,
    null_to_zero,
    percent_to_fraction,
)
from monthfold.functions.periods import MONTH_COLUMN, PeriodStyle, month_and_year
from monthfold.functions.text import full_name, concat_text
from monthfold.operators.joins import attach_aggregates
from monthfold.operators.lookups import band_lookup, key_lookup
from monthfold.operators.skew import HotKeys
from monthfold.plans.monthly import JobRun, MonthlyJob
from monthfold.plans.payroll.ratings import RATINGS, rate_pay
from monthfold.plans.payroll.rules import ALL_EMPLOYEES, PayRules
from monthfold.plans.sales.orders import (
    deduplicate_orders,
    list_order_months,
    read_orders_for_months,
)
from monthfold.sources.extracts import Extracts
from monthfold.sources.store import Store

# The fixed monthly allowances, and the routine names under which failed lookups are logged.
TRANSPORT_ALLOWANCE = 60_000
MEAL_ALLOWANCE = 75_000
ROUTINES = {"tenure_rate": "FN_PCT_ANTI", "education_rate": "FN_PCT_ESC"}

COMPUTED_COMPONENTS = ("tenure_allowance", "education_allowance", "commission")
PAY_COMPONENTS = ("sueldo_base", "meal", "transport", *COMPUTED_COMPONENTS)
PAY_COLUMNS = ("mes", "anno", "run_empleado", "name", *PAY_COMPONENTS, "gross")


def build_roster(
    staff: DataFrame, months: Sequence[date], run_day: date | None = None
) -> DataFrame:
    """Return one row per employee and month, with `run_day`, the as-of date for tenure.

    `run_day` defaults to the first day of the following month.
    """
    roster = staff.withColumn(MONTH_COLUMN, F.explode(literal_array(months, "date")))
    return roster.withColumn(
        "run_day", F.lit(run_day) if run_day else F.add_months(MONTH_COLUMN, 1)
    )


def receipts(orders: DataFrame, *columns: str, hot: HotKeys | None = None) -> DataFrame:
    """Deduplicate orders, keeping the month, seller, receipt total and any extra `columns`."""
    return deduplicate_orders(
        orders, MONTH_COLUMN, "id_empleado", "monto_total_boleta", *columns, hot=hot
    )


def with_sales(
    rows: DataFrame,
    orders: DataFrame,
    sellers_only: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add each employee's monthly order count (`orders`) and total `sales`, defaulting to 0."""
    return attach_aggregates(
        rows,
        receipts(orders, hot=hot),
        ["id_empleado", MONTH_COLUMN],
        active_only=sellers_only,
        orders=F.count("*"),
        sales=F.sum("monto_total_boleta").cast(TOTAL_TYPE),
    )


def with_tenure_rate(rows: DataFrame, source: Extracts, rules: PayRules) -> DataFrame:
    """Add `years` of service and `tenure_rate`, which is 0 unless exactly one band matches."""
    years = rules.years_of_service(F.col("fecha_contrato"), F.col("run_day"))
    return band_lookup(
        rows.withColumn("years", years),
        source.bands("porcentaje_antiguedad"),
        on="years",
        value=percent_to_fraction(F.col("tasa")),
        into="tenure_rate",
        default=0,
    )


def with_education_rate(
    rows: DataFrame, source: Extracts, rules: PayRules
) -> DataFrame:
    """Add the `education_rate` for `cod_escolaridad`; 0 unless there is exactly one match."""
    return key_lookup(
        rows,
        source.codes("porcentaje_escolaridad"),
        on="cod_escolaridad",
        value=percent_to_fraction(F.col("tasa")),
        into="education_rate",
        default=0,
        through=source.table("empleado") if rules.exclusive_education else None,
    )


def with_commission(
    rows: DataFrame,
    source: Extracts,
    rules: PayRules = ALL_EMPLOYEES,
    on: str = "sales",
    into: str = "commission",
) -> DataFrame:
    """Add the commission by applying the matching band's rate to the full sales amount in `on`.

    The commission is null unless exactly one band matches.
    """
    rate = percent_to_fraction(
        null_to_zero("tasa") if rules.missing_rate_is_zero else F.col("tasa")
    )
    bands = source.bands("porcentaje_comision_venta")
    enriched_df = band_lookup(rows, bands, on=on, value=rate, into="commission_rate")
    return enriched_df.withColumn(
        into, apply_rate(F.col(on), F.col("commission_rate")).cast("long")
    )


def with_pay(
    rows: DataFrame,
    source: Extracts,
    rules: PayRules,
    transport: int = TRANSPORT_ALLOWANCE,
    meal: int = MEAL_ALLOWANCE,
) -> DataFrame:
    """Add all pay components and `gross` to roster rows that already have a `sales` column."""
    tenure_allowance = apply_rate(F.col("sales"), F.col("tenure_rate"))
    education_allowance = apply_rate(F.col("sueldo_base"), F.col("education_rate"))
    allowances = {
        "meal": F.lit(meal),
        "transport": F.lit(transport),
        "tenure_allowance": tenure_allowance,
        "education_allowance": education_allowance,
    }
    return (
        rows.transform(with_tenure_rate, source, rules)
        .transform(with_education_rate, source, rules)
        .transform(with_commission, source, rules)
        .withColumns({name: value.cast("long") for name, value in allowances.items()})
        .withColumn("gross", net_total(PAY_COMPONENTS).cast(TOTAL_TYPE))
    )


def pay_staff(
    source: Extracts,
    months: Sequence[date],
    rules: PayRules = ALL_EMPLOYEES,
    *,
    transport: int = TRANSPORT_ALLOWANCE,
    meal: int = MEAL_ALLOWANCE,
    run_day: date | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute the payroll detail for the given months. For `hot`, see `find_hot_order_keys`."""
    supporting_columns = ["id_empleado", "id_tienda", "id_status", "sales", "years"]
    status_columns = [f"{lookup}_status" for lookup in (*ROUTINES, "commission_rate")]
    return (
        build_roster(source.table("empleado"), months, run_day)
        .withColumn("name", full_name("nombre", "paterno", "materno"))
        .transform(
            with_sales, read_orders_for_months(source, months), rules.sellers_only, hot
        )
        .transform(with_pay, source, rules, transport, meal)
        .withColumns(month_and_year(F.col(MONTH_COLUMN)))
        .select(*PAY_COLUMNS, MONTH_COLUMN, *supporting_columns, *status_columns)
    )


def job(rules: PayRules) -> MonthlyJob:
    """Build the payroll job definition for the given rules."""
    return MonthlyJob(
        RATINGS,
        partial(rate_pay, rules=rules),
        error_columns=["run_empleado", "years"],
        routines=ROUTINES,
        errors_in_order=rules.errors_in_order,
        annotate_errors=partial(_with_error_notes, rules=rules),
        strict_lookup="commission_rate",
    )


def run(
    source: Extracts,
    store: Store,
    period: str,
    transport: int = TRANSPORT_ALLOWANCE,
    meal: int = MEAL_ALLOWANCE,
    run_day: date | None = None,
    rules: PayRules = ALL_EMPLOYEES,
    *,
    marks: Mapping[str, object] | None = None,
    hot: HotKeys | None = None,
) -> JobRun:
    """Run the payroll for `period` (MMYYYY), overwriting the previous run's outputs."""
    month = PeriodStyle.COMPACT.parse(period)
    detail = pay_staff(
        source, [month], rules, transport=transport, meal=meal, run_day=run_day, hot=hot
    )
    return job(rules).refresh(store, detail, month, marks)


def backfill(
    source: Extracts,
    store: Store,
    months: Sequence[date] | None = None,
    transport: int = TRANSPORT_ALLOWANCE,
    meal: int = MEAL_ALLOWANCE,
    rules: PayRules = ALL_EMPLOYEES,
    *,
    hot: HotKeys | None = None,
    **options,
) -> list[date]:
    """Backfill `months`, defaulting to the full sales history; see `MonthlyJob.backfill`."""
    compute_detail = partial(
        pay_staff, source, rules=rules, transport=transport, meal=meal, hot=hot
    )
    months = list_order_months(source) if months is None else months
    return job(rules).backfill(store, compute_detail, months, **options)


def _with_error_notes(errors: DataFrame, rules: PayRules) -> DataFrame:
    if rules.tenure_note:
        note = F.format_string(rules.tenure_note, concat_text(F.col("years")))
        is_tenure_error = F.col("routine") == ROUTINES["tenure_rate"]
        errors = errors.withColumn("note", F.when(is_tenure_error, note))
    return errors.drop("years")

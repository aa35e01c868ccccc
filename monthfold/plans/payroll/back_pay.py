"""Retroactive pay adjustments for staff changes and orders that arrived after a month's close.

Each month's payroll is computed twice: `paid` uses only the data loaded by the close, and `due`
includes late-arriving data. Both are computed on the same rows, and only where their inputs differ.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthfold.functions.money import TOTAL_TYPE, null_to_zero
from monthfold.functions.periods import MONTH_COLUMN, month_of
from monthfold.operators.joins import attach_aggregates
from monthfold.operators.statements import holds
from monthfold.plans.payroll import pay
from monthfold.plans.payroll.reports import CLOSING_DAY
from monthfold.plans.payroll.rules import ALL_EMPLOYEES
from monthfold.plans.sales.orders import list_order_months, read_orders_for_months
from monthfold.plans.staff.feed import read_changes
from monthfold.sources.extracts import Extracts

_PAYROLLS = ("paid", "due")


def compute_back_pay(
    source: Extracts,
    months: Sequence[date] | None = None,
    *,
    closing_day: int = CLOSING_DAY,
    transport: int = pay.TRANSPORT_ALLOWANCE,
    meal: int = pay.MEAL_ALLOWANCE,
) -> DataFrame:
    """Return each employee and month where gross pay due differs from gross paid, with the reason.

    `months` defaults to all months in the sales history. Each month closes at the end of
    `closing_day` of the following month. `adjustment` is the amount owed: negative if overpaid and
    null if either gross is null. `balance` is the employee's running total of non-null adjustments.
    """
    months = list_order_months(source) if months is None else months
    # The earliest month that was still open when the row was loaded.
    first_open_month = month_of(F.col("fecha_carga") - closing_day)
    amount = F.col("monto_total_boleta")
    df = attach_aggregates(
        _build_monthly_roster(source, months, first_open_month),
        pay.receipts(read_orders_for_months(source, months), "fecha_carga"),
        ["id_empleado", MONTH_COLUMN],
        paid_sales=F.sum(F.when(first_open_month <= F.col(MONTH_COLUMN), amount)).cast(
            TOTAL_TYPE
        ),
        due_sales=F.sum(amount).cast(TOTAL_TYPE),
    )
    df = df.filter(F.col("paid_present") | F.col("due_present"))
    df = df.filter(
        _paid_differs_from_due("present")
        | _paid_differs_from_due("salary")
        | _paid_differs_from_due("sales")
    )
    for payroll in _PAYROLLS:
        inputs = {
            "sueldo_base": F.col(f"{payroll}_salary"),
            "sales": F.col(f"{payroll}_sales"),
        }
        pay_df = pay.with_pay(
            df.withColumns(inputs), source, ALL_EMPLOYEES, transport, meal
        )
        gross = (
            F.when(F.col(f"{payroll}_present"), F.col("gross"))
            .otherwise(0)
            .cast(TOTAL_TYPE)
        )
        df = pay_df.select(*df.columns, gross.alias(f"{payroll}_gross"))

    reason = (
        F.when(~F.col("paid_present"), "NOT_PAID")
        .when(~F.col("due_present"), "NOT_DUE")
        .when(_paid_differs_from_due("salary"), "SALARY")
        .otherwise("SALES")
    )
    adjustment = (F.col("due_gross") - F.col("paid_gross")).cast(TOTAL_TYPE)
    # Each window partition has at most one row per month.
    running_total = F.sum(adjustment).over(
        Window.partitionBy("id_empleado").orderBy(MONTH_COLUMN)
    )
    return df.filter(
        _paid_differs_from_due("present") | _paid_differs_from_due("gross")
    ).select(
        MONTH_COLUMN,
        "id_empleado",
        reason.alias("reason"),
        "paid_gross",
        "due_gross",
        adjustment.alias("adjustment"),
        null_to_zero(running_total).cast(TOTAL_TYPE).alias("balance"),
    )


def _paid_differs_from_due(suffix: str) -> Column:
    return ~F.equal_null(f"paid_{suffix}", f"due_{suffix}")


def _build_monthly_roster(
    source: Extracts, months: Sequence[date], first_open_month: Column
) -> DataFrame:
    """Build a monthly roster of everyone ever employed, with active status and salary per payroll.

    Each change has an effective month. Only the latest change per payroll and effective month is
    kept, so an employee's history array is bounded by the number of months, not of changes.
    """
    due_from = month_of(F.col("ts"))
    effective_months = F.create_map(
        F.lit("due"), due_from, F.lit("paid"), F.greatest(due_from, first_open_month)
    )
    state = F.struct("seq", "present", "sueldo_base").alias("state")
    histories = (
        read_changes(source.table("empleado_cambio"), "fecha_carga")
        .select(
            "id_empleado", state, F.explode(effective_months).alias("payroll", "since")
        )
        .groupBy("id_empleado", "payroll", "since")
        .agg(F.max("state").alias("state"))
        .groupBy("id_empleado")
        .agg(F.collect_list(F.struct("state", "payroll", "since")).alias("history"))
    )
    initial_staff = source.table("empleado").select(
        "id_empleado", "fecha_contrato", "cod_escolaridad", "sueldo_base"
    )
    employees = initial_staff.withColumn("present", F.lit(True)).join(
        histories, "id_empleado", "full"
    )

    def get_effective_state(payroll: str) -> Column:
        effective_changes = F.filter(
            "history",
            lambda c: (c.payroll == payroll) & (c.since <= F.col(MONTH_COLUMN)),
        )
        return F.array_max(effective_changes)["state"]

    roster = pay.build_roster(employees, months).withColumns(
        {name: get_effective_state(name) for name in _PAYROLLS}
    )
    for payroll in _PAYROLLS:
        effective_state = F.col(payroll)
        salary = F.when(effective_state.isNull(), F.col("sueldo_base")).otherwise(
            effective_state["sueldo_base"]
        )
        is_active = F.coalesce(effective_state["present"], holds("present"))
        roster = roster.withColumns(
            {f"{payroll}_salary": salary, f"{payroll}_present": is_active}
        )
    return roster.drop("history", "present", "sueldo_base", *_PAYROLLS)

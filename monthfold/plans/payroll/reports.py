"""Payroll and sales commission reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.functions.money import TOTAL_TYPE, sum_or_zero
from monthfold.functions.periods import MONTH_COLUMN, PeriodStyle
from monthfold.operators.joins import union_with_label
from monthfold.plans.payroll import pay
from monthfold.plans.payroll.rules import ALL_EMPLOYEES, WITH_SALES, PayRules
from monthfold.plans.sales.orders import read_orders_for_months
from monthfold.sources.extracts import Extracts

# A month is closed at the end of this day of the following month.
CLOSING_DAY = 3


def monthly_sales(source: Extracts, rules: PayRules = ALL_EMPLOYEES) -> DataFrame:
    """Return the receipt count, sales and commission for each employee and month with orders."""
    monthly_totals = (
        pay.receipts(_read_dated_orders(source))
        .groupBy("id_empleado", MONTH_COLUMN)
        .agg(
            F.count("monto_total_boleta").alias("receipts"),
            sum_or_zero("monto_total_boleta").cast(TOTAL_TYPE).alias("sales"),
        )
    )
    period = PeriodStyle.COMPACT.to_text(F.col(MONTH_COLUMN))
    return pay.with_commission(
        _with_person_id(monthly_totals, source), source, rules
    ).select("run_empleado", period.alias("period"), "receipts", "sales", "commission")


def compute_late_adjustments(source: Extracts) -> DataFrame:
    """Compute commission owed or overpaid for orders loaded after their month was closed.

    One rate applies to the whole month, so a late order can change the commission on other orders.
    """
    is_late = F.col("fecha_carga") > F.date_add(F.last_day(MONTH_COLUMN), CLOSING_DAY)
    amount = F.col("monto_total_boleta")
    monthly_totals = (
        pay.receipts(_read_dated_orders(source), "fecha_carga")
        .groupBy("id_empleado", MONTH_COLUMN)
        .agg(
            F.count_if(is_late).alias("late_orders"),
            sum_or_zero(F.when(~is_late, amount))
            .cast(TOTAL_TYPE)
            .alias("closed_sales"),
            sum_or_zero(amount).cast(TOTAL_TYPE).alias("final_sales"),
        )
    )
    return (
        _with_person_id(monthly_totals.filter(F.col("late_orders") > 0), source)
        .transform(pay.with_commission, source, on="closed_sales", into="paid")
        .transform(pay.with_commission, source, on="final_sales", into="due")
        .withColumn("adjustment", F.col("due") - F.col("paid"))
        .select(
            "run_empleado",
            MONTH_COLUMN,
            "late_orders",
            "closed_sales",
            "final_sales",
            "adjustment",
        )
    )


def compare_versions(source: Extracts, months: Sequence[date]) -> DataFrame:
    """Return employees whose pay differs between the v1 and v2 rules, with the changed components.

    Both versions are computed on the same rows, so sales are aggregated once and the two results
    do not need to be joined.
    """
    roster = pay.build_roster(source.table("empleado"), months)
    df = pay.with_sales(roster, read_orders_for_months(source, months))
    for version, rules in (("old", WITH_SALES), ("new", ALL_EMPLOYEES)):
        pay_df = pay.with_pay(df, source, rules)
        df = pay_df.select(
            *df.columns, F.struct(*pay.COMPUTED_COMPONENTS, "gross").alias(version)
        )

    old = F.col("old")
    new = F.col("new")
    in_old_payroll = F.col("orders") > 0
    labels = zip(
        pay.COMPUTED_COMPONENTS, ("TENURE", "EDUCATION", "COMMISSION"), strict=True
    )
    changed_labels = [
        F.when(~old[component].eqNullSafe(new[component]), label)
        for component, label in labels
    ]
    return (
        df.select(
            "run_empleado",
            F.when(in_old_payroll, F.concat_ws(",", *changed_labels))
            .otherwise("ADDED")
            .alias("reason"),
            F.when(in_old_payroll, old["gross"]).alias("old_gross"),
            new["gross"].alias("new_gross"),
        )
        .filter(F.col("reason") != "")
        .withColumn(
            "difference", (F.col("new_gross") - F.col("old_gross")).cast(TOTAL_TYPE)
        )
    )


def summarize_cost_by_store(detail: DataFrame) -> DataFrame:
    """Aggregate payroll cost by store and seller status, with store subtotals and a grand total."""
    by_status = detail.groupBy("id_tienda", "id_status").agg(
        F.count("*").alias("employees"),
        F.count_if(F.isnull("gross")).alias("without_gross"),
        F.sum("commission").alias("commission"),
        F.sum("gross").alias("gross"),
    )
    sum_exprs = [sum_or_zero(name).alias(name) for name in by_status.columns[2:]]
    # Unlike a rollup, this gives a grand total even for an empty payroll.
    grouping_sets = {
        "STATUS": ["id_tienda", "id_status"],
        "STORE": ["id_tienda"],
        "ALL": [],
    }
    totals = {
        scope: by_status.groupBy(*keys).agg(*sum_exprs)
        for scope, keys in grouping_sets.items()
    }
    return union_with_label("scope", totals).withColumn(
        "gross", F.col("gross").cast(TOTAL_TYPE)
    )


def _read_dated_orders(source: Extracts) -> DataFrame:
    return source.table("orden").filter(F.isnotnull("fec_orden"))


def _with_person_id(df: DataFrame, source: Extracts) -> DataFrame:
    employees = source.table("empleado").select("id_empleado", "run_empleado")
    return df.join(employees, "id_empleado")

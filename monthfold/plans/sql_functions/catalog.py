"""Register the jobs' calculations as temporary SQL functions.

Each function reads a view built by the same code that the job uses. Functions are defined in SQL,
so Spark rewrites a call as a join with that view instead of evaluating it row by row, and arguments
may be columns.

A call's outcome is OK, DEFAULTED (the job would use a default and log it) or FAILED (the job would
abort). A failed call fails its statement. Each function has a non-raising variant, such as
`tenure_rate_call`, that returns both the `outcome` and the `value`.

A function cannot write to a log. When registered as `traced`, it returns a struct of its `value`
and any `fallbacks`, which `call_log.run_logged` unpacks.

Functions that read orders can be restricted to specific `months`. They then scan only those months,
and a call for any other month fails instead of silently matching no rows.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.functions.money import TOTAL_TYPE, sum_or_zero
from monthfold.functions.periods import MONTH_COLUMN, PeriodStyle
from monthfold.operators.lookups import NO_DATA_FOUND, OK, TOO_MANY_ROWS, failed
from monthfold.plans.hotel import billing
from monthfold.plans.marina.readings import member_totals
from monthfold.plans.marina.summary import compute_period_totals
from monthfold.plans.payroll import pay
from monthfold.plans.payroll.rules import ALL_EMPLOYEES, PayRules
from monthfold.plans.sales import commissions
from monthfold.plans.sales.orders import deduplicate_orders, read_orders_for_months
from monthfold.sources.extracts import Extracts

DEFAULTED, FAILED = "DEFAULTED", "FAILED"
FALLBACKS_SCHEMA = "array<struct<routine:string,status:string>>"


class _FallbackLogSpec(NamedTuple):
    """Which fallbacks a function logs, and the `routine` name to log them under.

    If the key does not match exactly one row, that failure is logged, followed by the statuses in
    `afterwards`. Otherwise, any failure of the `lookup` that populated the matched row is logged.
    """

    routine: str
    lookup: str | None = None
    afterwards: Sequence[str] = ()


def register_sales_functions(
    source: Extracts, months: Sequence[date] | None = None, *, traced: bool = False
) -> None:
    """Register the sales SQL functions. Periods are formatted as MMYYYY.

    Defines `status_rate(id_status)`, `store_address(id_tienda)` and
    `order_allowance(period, id_empleado, id_orden)`. If no order matches all three arguments, the
    allowance is calculated on a subtotal of 0.
    """
    define = partial(_define_lookup_function, traced=traced)
    routines = commissions.ROUTINES
    bands = source.bands("porcentaje_asignacion_orden")
    orders = deduplicate_orders(
        _read_orders(source, months), MONTH_COLUMN, "id_empleado", "subtotal"
    )
    zero_subtotal_statuses = []
    if traced:
        zero_subtotal_df = commissions.with_allowance(
            _create_zero_row(source, "subtotal"), bands
        )
        zero_subtotal_statuses = [zero_subtotal_df.first().allowance_rate_status]
    define(
        "order_allowance",
        _with_period(commissions.with_allowance(orders, bands)),
        ["period", "id_empleado", "id_orden"],
        "allowance",
        unmatched=(DEFAULTED, 0),
        outcome=F.when(failed("allowance_rate"), DEFAULTED),
        months=months,
        logged=_FallbackLogSpec(
            routines["allowance_rate"], "allowance_rate", zero_subtotal_statuses
        ),
    )
    for name, table, value_col, default, lookup in (
        (
            "status_rate",
            "status",
            "tasa",
            commissions.DEFAULT_COMMISSION_RATE,
            "commission_rate",
        ),
        ("store_address", "tienda", "nombre", commissions.DEFAULT_STORE, "store"),
    ):
        log_spec = _FallbackLogSpec(routines[lookup])
        define(
            name,
            source.codes(table),
            ["codigo"],
            value_col,
            (DEFAULTED, default),
            logged=log_spec,
        )


def register_hotel_functions(source: Extracts, *, traced: bool = False) -> None:
    """Register the hotel SQL functions. Amounts are in dollars.

    Defines `agency_name(id_agencia)`, `tour_charges(id_huesped)`, `guest_consumption(id_huesped)`
    and `consumption_discount(id_huesped)`. For a known guest, `guest_figures(id_huesped)` returns
    the last three together using a single join.
    """
    define = partial(_define_lookup_function, traced=traced)
    routines = billing.ROUTINES
    charges = billing.with_consumption(
        billing.with_tour_charges(source.table("huesped"), source)
    )
    guests = billing.with_consumption_discount(charges, source.bands("tramos_consumos"))
    guests = guests.withColumn(
        "figures", F.struct("tours", "consumption", "consumption_discount")
    )
    key = ["id_huesped"]
    agency_fallback = (DEFAULTED, billing.DEFAULT_AGENCY)
    consumption_outcome = F.when(failed("consumption"), DEFAULTED)
    discount_outcome = F.when(failed("discount_rate"), FAILED)
    log_spec = _FallbackLogSpec(routines["agency"])
    define(
        "agency_name",
        source.codes("agencia"),
        ["codigo"],
        "nombre",
        agency_fallback,
        logged=log_spec,
    )
    define("tour_charges", guests, key, "tours")

    define = partial(
        define, logged=_FallbackLogSpec(routines["consumption"], "consumption")
    )
    define(
        "guest_consumption",
        guests,
        key,
        "consumption",
        (DEFAULTED, 0),
        consumption_outcome,
    )
    define(
        "consumption_discount",
        guests,
        key,
        "consumption_discount",
        (DEFAULTED, 0),
        discount_outcome,
    )
    define("guest_figures", guests, key, "figures", (FAILED, None))


def register_payroll_functions(
    source: Extracts,
    run_day: date,
    rules: PayRules = ALL_EMPLOYEES,
    months: Sequence[date] | None = None,
    employee: str = "run_empleado",
    *,
    traced: bool = False,
) -> None:
    """Register the payroll SQL functions. Periods are formatted as MMYYYY.

    Defines `education_rate(cod_escolaridad)`, `tenure_rate(employee)` (which fails for an unknown
    employee), `monthly_sales(employee, period)` and `sales_commission(employee, period)`. If
    `rules.sellers_only` is set, the last two fail when the employee has no orders in the month.
    `employee` is the key column that callers use to identify an employee.
    """
    define = partial(_define_lookup_function, traced=traced)

    def define_rate(
        name: str, rows: DataFrame, key: str, unmatched: tuple[str, object]
    ) -> None:
        outcome = F.when(failed(name), DEFAULTED)
        log_spec = _FallbackLogSpec(pay.ROUTINES[name], name)
        define(name, rows, [key], name, unmatched, outcome, logged=log_spec)

    staff = source.table("empleado").withColumn("run_day", F.lit(run_day))
    define_rate(
        "tenure_rate",
        pay.with_tenure_rate(staff, source, rules),
        employee,
        (FAILED, None),
    )

    codes = source.codes("porcentaje_escolaridad").select(
        F.col("codigo").alias("cod_escolaridad")
    )
    rates = pay.with_education_rate(codes.distinct(), source, rules)
    define_rate("education_rate", rates, "cod_escolaridad", (DEFAULTED, 0))

    sales = (
        pay.receipts(_read_orders(source, months))
        .groupBy("id_empleado", MONTH_COLUMN)
        .agg(sum_or_zero("monto_total_boleta").cast(TOTAL_TYPE).alias("sales"))
        .join(staff, "id_empleado")
        .transform(_with_period)
    )
    sales_fallback = commission_fallback = (FAILED, None)
    if not rules.sellers_only:
        zero_sales = pay.with_commission(
            _create_zero_row(source, "sales"), source, rules
        ).first()
        sales_fallback = (OK, 0)
        commission_fallback = (
            OK if zero_sales.commission_rate_status == OK else FAILED,
            zero_sales.commission,
        )
    key = [employee, "period"]
    commission_df = pay.with_commission(sales, source, rules)
    commission_outcome = F.when(failed("commission_rate"), FAILED)
    define("monthly_sales", sales, key, "sales", sales_fallback, months=months)
    define(
        "sales_commission",
        commission_df,
        key,
        "commission",
        commission_fallback,
        commission_outcome,
        months,
    )


def register_marina_functions(source: Extracts) -> None:
    """Register the marina SQL functions.

    Defines `berth_count(rut_socio)`, `member_consumption(rut_socio, periodo)` and
    `period_mean(periodo)`.
    """
    berths = (
        source.table("amarre").groupBy("rut_socio").agg(F.count("*").alias("berths"))
    )
    totals = member_totals(source)
    _define_lookup_function("berth_count", berths, ["rut_socio"], "berths")
    _define_lookup_function(
        "member_consumption", totals, ["rut_socio", "periodo"], "consumption"
    )
    _define_lookup_function(
        "period_mean", compute_period_totals(totals), ["periodo"], "mean_reading"
    )


def _read_orders(source: Extracts, months: Sequence[date] | None) -> DataFrame:
    return (
        source.table("orden")
        if months is None
        else read_orders_for_months(source, months)
    )


def _create_zero_row(source: Extracts, column: str) -> DataFrame:
    return source.spark.range(1, numPartitions=1).select(F.lit(0).alias(column))


def _with_period(rows: DataFrame) -> DataFrame:
    return rows.withColumn("period", PeriodStyle.COMPACT.to_text(F.col(MONTH_COLUMN)))


def _define_lookup_function(
    name: str,
    rows: DataFrame,
    key: Sequence[str],
    value: str,
    unmatched: tuple[str, object] = (OK, 0),
    outcome: Column | None = None,
    months: Sequence[date] | None = None,
    *,
    logged: _FallbackLogSpec | None = None,
    traced: bool = False,
) -> None:
    """Define `name(key...)` to look up `value` by key, along with its non-raising `_call` variant.

    `unmatched` is the (outcome, value) pair used when the key does not match exactly one row.
    `outcome` gives the outcome of a matched row and defaults to OK.
    """
    view, dtypes = f"{name}_rows", dict(rows.dtypes)
    row_outcome = F.lit(OK) if outcome is None else outcome.otherwise(OK)
    status = F.col(f"{logged.lookup}_status") if logged and logged.lookup else F.lit(OK)
    lookup_df = rows.select(
        *key, value, row_outcome.alias("outcome"), status.alias("status")
    )
    lookup_df.createOrReplaceTempView(view)
    outcome_sql = f"if(count(*) = 1, max(outcome), '{unmatched[0]}')"
    value_sql = f"if(count(*) = 1, max({value}), {_to_sql_literal(unmatched[1])})"
    checked_sql = f"if({outcome_sql} = '{FAILED}', raise_error('A call of {name} failed'), {value_sql})"
    return_spec = (
        dtypes[value],
        checked_sql if outcome is not None or FAILED in unmatched else value_sql,
    )
    if traced:
        return_spec = (
            f"struct<value {return_spec[0]}, fallbacks {FALLBACKS_SCHEMA}>",
            f"named_struct('value', {return_spec[1]}, 'fallbacks', {_fallbacks(logged)})",
        )
    non_raising_sql = f"named_struct('outcome', {outcome_sql}, 'value', {value_sql})"

    arguments = ", ".join(f"given_{column} {dtypes[column]}" for column in key)
    key_predicate = " AND ".join(f"{column} = given_{column}" for column in key)
    for function_name, return_type, select_expr in (
        (name, *return_spec),
        (
            f"{name}_call",
            f"struct<outcome string, value {dtypes[value]}>",
            non_raising_sql,
        ),
    ):
        body = f"(SELECT {select_expr} FROM {view} WHERE {key_predicate})"
        if months is not None:
            periods = ", ".join(
                f"'{month.month:02d}{month.year:04d}'" for month in months
            )
            error_sql = f"raise_error('{name} is not registered for the period ' || given_period)"
            body = f"if(NOT array_contains(array({periods}), given_period), {error_sql}, {body})"
        rows.sparkSession.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {function_name}({arguments}) "
            f"RETURNS {return_type} RETURN {body}"
        )


def _fallbacks(logged: _FallbackLogSpec | None) -> str:
    """Return SQL that lists a call's failed lookups by aggregating the rows matching its key."""
    if logged is None:
        return f"CAST(array() AS {FALLBACKS_SCHEMA})"
    error_status = f"if(count(*) = 0, '{NO_DATA_FOUND}', '{TOO_MANY_ROWS}')"
    unmatched = ", ".join([error_status, *map(_to_sql_literal, logged.afterwards)])
    statuses = f"array_remove(if(count(*) = 1, array(max(status)), array({unmatched})), '{OK}')"
    entries = (
        f"arrays_zip(array_repeat('{logged.routine}', size({statuses})), {statuses})"
    )
    return f"CAST({entries} AS {FALLBACKS_SCHEMA})"


def _to_sql_literal(value: object) -> str:
    if isinstance(value, str):
        return repr(value)
    return "NULL" if value is None else str(value)

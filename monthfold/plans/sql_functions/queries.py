"""Analyst-style SQL queries that call the registered functions."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from monthfold.plans.payroll.rules import ALL_EMPLOYEES
from monthfold.plans.sql_functions import call_log, catalog
from monthfold.sources.extracts import Extracts
from monthfold.sources.store import create_temp_store

_JUNE_PAYROLL = dict(
    run_day=date(2022, 7, 1), months=[date(2022, 6, 1)], employee="id_empleado"
)


def member_figures_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's berths and consumption with the mean reading, January to April 2024."""
    source = Extracts(spark, data_dir)
    catalog.register_marina_functions(source)
    periods = "'01-2024', '02-2024', '03-2024', '04-2024'"
    # Compute the mean once per period to avoid shuffling members on a key with only four values.
    # The filters remove no rows, but Spark pushes them down through the calls to the readings scan.
    return spark.sql(
        f"""
        WITH means AS (
            SELECT periodo, period_mean(periodo) AS period_mean
            FROM explode(array({periods})) AS periods(periodo) WHERE periodo IN ({periods})),
        holders AS (SELECT rut_socio, berth_count(rut_socio) AS berths FROM {{members}}),
        monthly AS (SELECT *, explode(array({periods})) AS periodo FROM holders)
        SELECT /*+ BROADCAST(means) */ rut_socio, periodo, berths,
               member_consumption(rut_socio, periodo) AS consumption, period_mean
        FROM monthly JOIN means USING (periodo)
        WHERE periodo IN ({periods})
        """,
        members=source.table("socio"),
    )


def order_figures_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's status rate, store and total order allowances for June 2023."""
    source = Extracts(spark, data_dir)
    catalog.register_sales_functions(source, months=[date(2023, 6, 1)])
    return spark.sql(
        """
        WITH june AS (
            SELECT DISTINCT id_orden, id_empleado FROM {orders}
            WHERE fec_orden >= DATE '2023-06-01' AND fec_orden < DATE '2023-07-01'),
        priced AS (
            SELECT *, order_allowance('062023', id_empleado, id_orden) AS allowance FROM june),
        earned AS (SELECT id_empleado, sum(allowance) AS allowances FROM priced GROUP BY 1)
        SELECT run_empleado, status_rate(id_status) AS rate, store_address(id_tienda) AS store,
               allowances
        FROM earned JOIN {staff} USING (id_empleado)
        """,
        orders=source.table("orden"),
        staff=source.table("empleado"),
    )


def guest_figures_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each guest's agency, plus tours, consumption and consumption discount in dollars."""
    source = Extracts(spark, data_dir)
    catalog.register_hotel_functions(source)
    return spark.sql(
        """
        SELECT id_huesped, agency_name(id_agencia) AS agency, figures.*
        FROM (SELECT id_huesped, id_agencia, guest_figures(id_huesped) AS figures FROM {guests})
        """,
        guests=source.table("huesped"),
    )


def employee_figures_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's tenure and education rates, and June 2022 sales and commission."""
    source = Extracts(spark, data_dir)
    catalog.register_payroll_functions(source, **_JUNE_PAYROLL)
    return spark.sql(
        """
        SELECT run_empleado, tenure_rate(id_empleado) AS tenure_rate,
               education_rate(cod_escolaridad) AS education_rate,
               monthly_sales(id_empleado, '062022') AS sales,
               sales_commission_call(id_empleado, '062022').value AS commission
        FROM {staff}
        """,
        staff=source.table("empleado"),
    )


def strict_function_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome and value of each sales, tenure and allowance call.

    Sales and tenure are looked up for every employee ID in the staff or orders table. Each order's
    allowance is looked up for its load month, which may differ from its order month.
    """
    source = Extracts(spark, data_dir)
    catalog.register_sales_functions(source)
    strict_rules = replace(ALL_EMPLOYEES, sellers_only=True)
    catalog.register_payroll_functions(source, rules=strict_rules, **_JUNE_PAYROLL)
    return spark.sql(
        """
        WITH people(id) AS (
            SELECT id_empleado FROM {staff}
            UNION SELECT id_empleado FROM {orders} WHERE id_empleado IS NOT NULL),
        loads(id, seller, period) AS (
            SELECT DISTINCT id_orden, id_empleado, date_format(fecha_carga, 'MMyyyy')
            FROM {orders}),
        personal AS (
            SELECT id, monthly_sales_call(id, '062022') AS sales, tenure_rate_call(id) AS tenure
            FROM people),
        calls(id, routine, result) AS (
            SELECT id, explode(map('FN_VENTAS', sales, 'FN_PCT_ANTI', tenure)) FROM personal
            UNION ALL SELECT id, 'FN_ASIG', order_allowance_call(period, seller, id) FROM loads)
        SELECT routine, id AS subject_id, result.outcome,
               CAST(result.value AS DECIMAL(36, 8)) AS value
        FROM calls
        """,
        staff=source.table("empleado"),
        orders=source.table("orden"),
    )


def function_fallback_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one logged statement each on orders, staff and guests, and return the fallback log.

    Each order's allowance is looked up for its load month, which may differ from its order month.
    """
    source = Extracts(spark, data_dir)
    store = create_temp_store(spark, "calls")
    catalog.register_sales_functions(source, traced=True)
    catalog.register_payroll_functions(source, traced=True, **_JUNE_PAYROLL)
    catalog.register_hotel_functions(source, traced=True)
    call_log.run_logged(
        store,
        """
        SELECT id_orden, order_allowance(period, id_empleado, id_orden) AS allowance
        FROM (SELECT DISTINCT id_orden, id_empleado, date_format(fecha_carga, 'MMyyyy') AS period
              FROM {orders})
        """,
        subject="id_orden",
        orders=source.table("orden"),
    )
    call_log.run_logged(
        store,
        """
        SELECT id_empleado, status_rate(id_status) AS rate, store_address(id_tienda) AS store,
               tenure_rate(id_empleado) AS tenure, education_rate(cod_escolaridad) AS education
        FROM {staff}
        """,
        subject="id_empleado",
        staff=source.table("empleado"),
    )
    call_log.run_logged(
        store,
        """
        SELECT id_huesped, agency_name(id_agencia) AS agency,
               guest_consumption(id_huesped) AS consumption
        FROM {guests}
        """,
        subject="id_huesped",
        guests=source.table("huesped"),
    )
    log = store.read(call_log.LOG)
    return log.select("error_id", "statement", "routine", "subject_id", "status")

"""DuckDB SQL reference implementations of the payroll queries."""

from monthfold.plans.sql import (
    band_matches_sql,
    code_matches_sql,
    match_status,
    single_match_sql,
    rounded_product_sql,
    whole_months_sql,
)
from monthfold.plans.staff.sql import CHANGES, staff_after_changes

_RECEIPTS = """(
SELECT DISTINCT *, date_trunc('month', fec_orden)::DATE AS month_start
FROM orden WHERE fec_orden IS NOT NULL)"""

_TENURE = band_matches_sql("porcentaje_antiguedad", "years")
_EDUCATION = code_matches_sql("porcentaje_escolaridad", "e.cod_escolaridad")
_UNSHARED_EDUCATION = """
FROM catalogo JOIN empleado holder ON holder.cod_escolaridad = codigo
WHERE tabla = 'porcentaje_escolaridad' AND codigo = e.cod_escolaridad"""


def _commission_sql(sales: str, rate: str = "coalesce(tasa, 0)") -> str:
    band = band_matches_sql("porcentaje_comision_venta", sales)
    return f"{rounded_product_sql(sales, single_match_sql(f'{rate} * 0.01', band))}::BIGINT"


def _build_payroll_sql(
    months_sql: str,
    staff_sql: str = "empleado",
    first_version: bool = False,
    loaded: str = "true",
) -> str:
    tenure_months = whole_months_sql(
        "fecha_contrato", "(month_start + INTERVAL 1 MONTH)::DATE"
    )
    education_sql = _UNSHARED_EDUCATION if first_version else _EDUCATION
    receipts_sql = f"""FROM {_RECEIPTS} r
               WHERE r.id_empleado = s.id_empleado AND r.month_start = m.month_start AND {loaded}"""
    return f"""(
SELECT *, {rounded_product_sql("sales", "tenure_rate")}::BIGINT AS tenure_allowance,
       {rounded_product_sql("sueldo_base", "education_rate")}::BIGINT AS education_allowance,
       (sueldo_base + meal + transport + tenure_allowance + education_allowance
        + commission)::DECIMAL(28,2) AS gross
FROM (
    SELECT *, strftime(month_start, '%m') AS mes, strftime(month_start, '%Y') AS anno,
           concat(nombre, ' ', paterno, ' ', materno) AS name,
           75000::BIGINT AS meal, 60000::BIGINT AS transport,
           {single_match_sql("tasa * 0.01", _TENURE, "0")} AS tenure_rate,
           {single_match_sql("tasa * 0.01", education_sql, "0")} AS education_rate,
           {_commission_sql("sales", "tasa") if first_version else _commission_sql("sales")} AS commission,
           {match_status(_TENURE)} AS tenure_status, {match_status(education_sql)} AS education_status
    FROM (
        SELECT *, (SELECT coalesce(sum(monto_total_boleta), 0) {receipts_sql})::DECIMAL(28,2) AS sales,
               {"round" if first_version else "trunc"}({tenure_months} / 12)::BIGINT AS years
        FROM ({months_sql}) m(month_start), {staff_sql} s
        WHERE {f"EXISTS ({receipts_sql})" if first_version else "true"}) e))"""


def _build_ratings_sql(
    payroll_sql: str, template: str, levels: tuple[str, str, str]
) -> str:
    return f"""
SELECT mes, anno, run_empleado, gross,
       printf('{template}', rtrim(rtrim(gross::VARCHAR, '0'), '.'),
              CASE WHEN gross BETWEEN 400000 AND 700000 THEN '{levels[0]}'
                   WHEN gross BETWEEN 700001 AND 900000 THEN '{levels[1]}'
                   WHEN gross > 900000 THEN '{levels[2]}' END) AS rating
FROM {payroll_sql} WHERE rating IS NOT NULL"""


def _build_errors_sql(payroll_sql: str) -> str:
    return f"""(
FROM (SELECT month_start, run_empleado, years, unnest(['FN_PCT_ANTI', 'FN_PCT_ESC']) AS routine,
             unnest([tenure_status, education_status]) AS status
      FROM {payroll_sql})
WHERE status <> 'OK')"""


PAYROLL_V1 = _build_payroll_sql("SELECT DATE '2022-06-01'", first_version=True)
PAYROLL_V2 = _build_payroll_sql("SELECT DATE '2022-06-01'")
_COLUMNS = """mes, anno, run_empleado, name, sueldo_base, meal, transport, tenure_allowance,
              education_allowance, commission, gross"""

PAYROLL_WITH_SALES = f"SELECT {_COLUMNS} FROM {PAYROLL_V1}"

PAYROLL_ALL_EMPLOYEES = f"SELECT {_COLUMNS} FROM {PAYROLL_V2}"

PAY_RATINGS_WITH_SALES = _build_ratings_sql(
    PAYROLL_V1,
    "Total haberes: %s. Califica como empleado con salario %s.",
    ("bajo", "medio", "alto"),
)

PAY_RATINGS_ALL_EMPLOYEES = _build_ratings_sql(
    PAYROLL_V2,
    "Total de haberes %sCalifica como empleado con salario %s.",
    ("bajo promedio", "promedio", "SOBRE promedio"),
)

PAYROLL_WITH_SALES_ERRORS = f"""
SELECT row_number() OVER (ORDER BY run_empleado, routine) AS error_id, run_empleado, routine, status
FROM {_build_errors_sql(PAYROLL_V1)}"""

UNNUMBERED_PAYROLL_ERRORS = f"""
SELECT run_empleado, routine, status,
       CASE WHEN routine = 'FN_PCT_ANTI' THEN concat(
           'Error en la FN_PCT_ANTI al obtener el % asociado a ', years, ' anios de antiguedad.')
       END AS note
FROM {_build_errors_sql(PAYROLL_V2)}"""

PAY_HISTORY = _build_payroll_sql(
    f"SELECT month_start FROM {_RECEIPTS} UNION SELECT DATE '2022-06-01'"
)

MONTHLY_PAYROLL_ERRORS = f"FROM {_build_errors_sql(PAY_HISTORY)}"

PAYROLL_SORTED_EXPORT = f"""
SELECT row_number() OVER (ORDER BY run_empleado) AS line_number, run_empleado, name, gross
FROM {PAYROLL_V1}"""

PAYROLL_BACKFILL = f"""
SELECT month_start, run_empleado, sales, tenure_allowance, commission, gross
FROM {_build_payroll_sql(f"SELECT DISTINCT month_start FROM {_RECEIPTS}")}"""

_CHANGED_STAFF = f"""(
SELECT changed.*, paterno, materno, fecha_contrato, cod_escolaridad
FROM ({staff_after_changes("ts < '2023-07-01'")}) changed LEFT JOIN empleado USING (id_empleado))"""

PAYROLL_AFTER_CHANGES = f"""
SELECT id_empleado, sueldo_base, sales, tenure_allowance, education_allowance, commission, gross
FROM {_build_payroll_sql("SELECT DATE '2023-06-01'", _CHANGED_STAFF)}"""

PAYROLL_VERSION_DIFF = f"""
SELECT n.run_empleado,
       CASE WHEN o.run_empleado IS NULL THEN 'ADDED' ELSE concat_ws(',',
           CASE WHEN o.tenure_allowance IS DISTINCT FROM n.tenure_allowance THEN 'TENURE' END,
           CASE WHEN o.education_allowance IS DISTINCT FROM n.education_allowance
                THEN 'EDUCATION' END,
           CASE WHEN o.commission IS DISTINCT FROM n.commission THEN 'COMMISSION' END)
       END AS reason,
       o.gross AS old_gross, n.gross AS new_gross, (n.gross - o.gross)::DECIMAL(28,2) AS difference
FROM {PAYROLL_V2} n LEFT JOIN {PAYROLL_V1} o ON o.run_empleado = n.run_empleado
WHERE reason <> ''"""

PAYROLL_COST_BY_STORE = f"""
SELECT CASE grouping(id_tienda, id_status) WHEN 0 THEN 'STATUS' WHEN 1 THEN 'STORE'
            ELSE 'ALL' END AS scope,
       id_tienda, id_status, count(*) AS employees, count(*) - count(gross) AS without_gross,
       coalesce(sum(commission), 0)::BIGINT AS commission,
       coalesce(sum(gross), 0)::DECIMAL(28,2) AS gross
FROM {PAYROLL_V2} GROUP BY ROLLUP (id_tienda, id_status)"""

SELLER_MONTHLY_SALES = f"""
SELECT *, {_commission_sql("sales")} AS commission
FROM (SELECT run_empleado, strftime(month_start, '%m%Y') AS period,
             count(monto_total_boleta) AS receipts,
             coalesce(sum(monto_total_boleta), 0)::DECIMAL(28,2) AS sales
      FROM {_RECEIPTS} JOIN empleado USING (id_empleado) GROUP BY ALL)"""

LATE_ORDER_ADJUSTMENTS = f"""
SELECT *, {_commission_sql("final_sales")} - {_commission_sql("closed_sales")} AS adjustment
FROM (SELECT run_empleado, month_start, count(*) FILTER (late) AS late_orders,
             coalesce(sum(monto_total_boleta) FILTER (NOT late), 0)::DECIMAL(28,2) AS closed_sales,
             coalesce(sum(monto_total_boleta), 0)::DECIMAL(28,2) AS final_sales
      FROM (SELECT *, fecha_carga > month_start + INTERVAL 1 MONTH + INTERVAL 2 DAY AS late
            FROM {_RECEIPTS})
      JOIN empleado USING (id_empleado) GROUP BY ALL)
WHERE late_orders > 0"""


def _build_pay_history_sql(loaded: str) -> str:
    """Build SQL for every month's payroll from orders and changes matching the `loaded` predicate."""
    latest_changes_sql = f"""
        FROM {CHANGES} WHERE ts < m.month_start + INTERVAL 1 MONTH AND {loaded}
        QUALIFY seq = max(seq) OVER (PARTITION BY id_empleado)"""
    staff_sql = f"""LATERAL (
        SELECT id_empleado, nombre, paterno, materno, fecha_contrato, cod_escolaridad,
               if(op IS NULL, sueldo_base, salary) AS sueldo_base
        FROM (SELECT id_empleado FROM empleado UNION SELECT id_empleado FROM empleado_cambio)
        LEFT JOIN empleado e USING (id_empleado) LEFT JOIN ({latest_changes_sql}) USING (id_empleado)
        WHERE coalesce(op <> 'D', e.id_empleado IS NOT NULL))"""
    return _build_payroll_sql(
        f"SELECT DISTINCT month_start FROM {_RECEIPTS}", staff_sql, loaded=loaded
    )


PAYROLL_BACK_PAY = f"""
SELECT *, coalesce(sum(adjustment) OVER (PARTITION BY id_empleado ORDER BY month_start),
                   0)::DECIMAL(28,2) AS balance
FROM (
    SELECT month_start, id_empleado,
           CASE WHEN paid.id_empleado IS NULL THEN 'NOT_PAID'
                WHEN due.id_empleado IS NULL THEN 'NOT_DUE'
                WHEN paid.sueldo_base IS DISTINCT FROM due.sueldo_base THEN 'SALARY'
                ELSE 'SALES' END AS reason,
           if(reason = 'NOT_PAID', 0, paid.gross)::DECIMAL(28,2) AS paid_gross,
           if(reason = 'NOT_DUE', 0, due.gross)::DECIMAL(28,2) AS due_gross,
           (due_gross - paid_gross)::DECIMAL(28,2) AS adjustment
    FROM {_build_pay_history_sql("fecha_carga <= m.month_start + INTERVAL 1 MONTH + INTERVAL 2 DAY")} paid
    FULL JOIN {_build_pay_history_sql("true")} due USING (month_start, id_empleado))
WHERE reason LIKE 'NOT%' OR paid_gross IS DISTINCT FROM due_gross"""

"""DuckDB equivalents of the SQL function queries, written without the registered functions."""

from monthfold.plans.hotel.sql import GUESTS
from monthfold.plans.marina.sql import summaries
from monthfold.plans.payroll.sql import PAYROLL_V2
from monthfold.plans.sales.sql import ORDERS
from monthfold.plans.sql import (
    band_matches_sql,
    code_matches_sql,
    match_status,
    single_match_sql,
    rounded_product_sql,
)

MEMBER_FIGURES = f"""
SELECT rut_socio, periodo, berths, consumption, period_mean
FROM {summaries("VALUES ('01-2024'), ('02-2024'), ('03-2024'), ('04-2024')")}"""

_ALLOWANCE_BAND = band_matches_sql("porcentaje_asignacion_orden", "x")
_ALLOWANCE_RATE = single_match_sql("tasa", _ALLOWANCE_BAND, "0")
_STORE = code_matches_sql("tienda", "id_tienda")

ORDER_FIGURES = f"""
SELECT run_empleado, {single_match_sql("tasa", code_matches_sql("status", "id_status"), "0.03")} AS rate,
       {single_match_sql("nombre", _STORE, "'NO HAY TIENDA REGISTRADA'")} AS store, allowances
FROM (SELECT id_empleado, sum({rounded_product_sql("x", _ALLOWANCE_RATE)})::BIGINT AS allowances
      FROM (SELECT *, coalesce(subtotal, 0) AS x FROM {ORDERS})
      WHERE strftime(fec_orden, '%m%Y') = '062023' GROUP BY id_empleado)
JOIN empleado USING (id_empleado)"""

GUEST_FIGURES = (
    f"SELECT id_huesped, agency, tours, consumption, consumption_discount FROM {GUESTS}"
)

EMPLOYEE_FIGURES = f"""
SELECT run_empleado, tenure_rate, education_rate, sales, commission FROM {PAYROLL_V2}"""

STRICT_FUNCTION_CALLS = f"""
WITH people AS (
    SELECT id_empleado, tenure_rate, tenure_status,
           CASE WHEN id_empleado IN (SELECT id_empleado FROM orden
                                     WHERE strftime(fec_orden, '%m%Y') = '062022')
                THEN sales END AS sold
    FROM (SELECT id_empleado FROM empleado UNION SELECT id_empleado FROM orden)
    LEFT JOIN {PAYROLL_V2} USING (id_empleado) WHERE id_empleado IS NOT NULL),
orders AS (
    SELECT id_orden, {rounded_product_sql("x", _ALLOWANCE_RATE)} AS allowance,
           id_empleado IS NOT NULL AND last_day(fec_orden) = last_day(fecha_carga)
               AND {match_status(_ALLOWANCE_BAND)} = 'OK' AS matched
    FROM (SELECT *, coalesce(subtotal, 0) AS x FROM {ORDERS}))
SELECT 'FN_VENTAS' AS routine, id_empleado AS subject_id,
       if(sold IS NULL, 'FAILED', 'OK') AS outcome, sold::DECIMAL(36,8) AS value
FROM people
UNION ALL
SELECT 'FN_PCT_ANTI', id_empleado,
       if(tenure_status IS NULL, 'FAILED', if(tenure_status = 'OK', 'OK', 'DEFAULTED')), tenure_rate
FROM people
UNION ALL
SELECT 'FN_ASIG', id_orden, if(matched, 'OK', 'DEFAULTED'), if(matched, allowance::BIGINT, 0)
FROM orders"""

UNNUMBERED_FALLBACKS = f"""
WITH orders AS (
    SELECT id_orden,
           id_empleado IS NOT NULL AND last_day(fec_orden) = last_day(fecha_carga) AS found,
           if(found, coalesce(subtotal, 0), 0) AS x
    FROM {ORDERS}),
lookups(statement, routine, subject_id, status) AS (
    SELECT 1, 'PKG_ASIG', id_orden,
           unnest([if(found, 'OK', 'NO_DATA_FOUND'), {match_status(_ALLOWANCE_BAND)}])
    FROM orders
    UNION ALL
    SELECT 2, unnest(['FN_PCT_COM', 'FN_TIENDA', 'FN_PCT_ANTI', 'FN_PCT_ESC']), id_empleado,
           unnest([{match_status(code_matches_sql("status", "id_status"))}, {match_status(_STORE)},
                   tenure_status, education_status])
    FROM {PAYROLL_V2}
    UNION ALL
    SELECT 3, unnest(['FN_AGENCIA', 'FN_CONSUMOS']), id_huesped,
           unnest([{match_status(code_matches_sql("agencia", "id_agencia"))},
                   {match_status("FROM unnest(consumos)")}])
    FROM huesped)
FROM lookups WHERE status <> 'OK'"""

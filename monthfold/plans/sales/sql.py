"""DuckDB reference queries for the sales jobs and reports."""

from monthfold.plans.sql import (
    band_matches_sql,
    code_matches_sql,
    match_status,
    single_match_sql,
    rounded_product_sql,
    strict_sum,
)

ORDERS = "(SELECT DISTINCT * FROM orden)"

_BAND = band_matches_sql("porcentaje_asignacion_orden", "coalesce(o.subtotal, 0)")
_STATUS = code_matches_sql("status", "e.id_status")
_STORE = code_matches_sql("tienda", "e.id_tienda")

PRICED_ORDERS = f"""(
SELECT *, allowance + commission AS total,
       (band_status <> 'OK')::INT + (rate_status <> 'OK')::INT
       + (store_status <> 'OK')::INT AS errors
FROM (
    SELECT date_trunc('month', o.fec_orden)::DATE AS month_start,
           strftime(o.fec_orden, '%m') AS mes, strftime(o.fec_orden, '%Y') AS anno,
           o.id_orden, o.fec_orden, e.run_empleado, e.id_tienda, e.id_status,
           e.nombre AS seller_name, s.nombre AS status_name,
           {single_match_sql("nombre", _STORE, "'NO HAY TIENDA REGISTRADA'")} AS store,
           {rounded_product_sql("coalesce(o.subtotal, 0)", single_match_sql("tasa", _BAND, "0"))}::BIGINT
               AS allowance,
           {rounded_product_sql("o.subtotal", single_match_sql("tasa", _STATUS, "0.03"))}::BIGINT AS commission,
           {match_status(_BAND)} AS band_status,
           {match_status(_STATUS)} AS rate_status,
           {match_status(_STORE)} AS store_status
    FROM {ORDERS} o
    JOIN empleado e USING (id_empleado)
    JOIN catalogo s ON s.tabla = 'status' AND s.codigo = e.id_status
    WHERE o.fec_orden IS NOT NULL))"""

MONTHLY_SELLER_TOTALS = f"""
SELECT month_start, run_empleado, count(*) AS details, ({strict_sum("total")})::BIGINT AS total,
       coalesce(sum(total), 0)::BIGINT AS known_total
FROM {PRICED_ORDERS} GROUP BY ALL"""

ORDER_COMMISSIONS = f"""
SELECT mes, anno, id_orden, fec_orden, run_empleado, seller_name, status_name, store,
       allowance, commission, total
FROM {PRICED_ORDERS} WHERE month_start = '2023-06-01'"""

SELLER_COMMISSION_TOTALS = f"""
SELECT * EXCLUDE (month_start) FROM ({MONTHLY_SELLER_TOTALS}) WHERE month_start = '2023-06-01'"""

_LOOKUPS = f"""
SELECT month_start, id_orden,
       unnest(['PKG_ASIG', 'FN_PCT_COM', 'FN_TIENDA']) AS routine,
       unnest([band_status, rate_status, store_status]) AS status
FROM {PRICED_ORDERS}"""

MONTHLY_COMMISSION_ERRORS = f"FROM ({_LOOKUPS}) WHERE status <> 'OK'"

UNNUMBERED_COMMISSION_ERRORS = f"""
SELECT * EXCLUDE (month_start) FROM ({MONTHLY_COMMISSION_ERRORS})
WHERE month_start = '2023-06-01'"""

COMMISSION_REFRESH = f"""
UNPIVOT (
    SELECT run, period, count(id_orden) AS detail, count(DISTINCT run_empleado) AS totals,
           coalesce(sum(errors), 0)::BIGINT AS errors
    FROM (VALUES (1, '062023'), (2, '062023'), (3, '011990')) runs(run, period)
    LEFT JOIN {PRICED_ORDERS} ON mes || anno = period
    GROUP BY run, period)
ON detail, totals, errors INTO NAME output VALUE row_count"""

COMMISSION_BACKFILL = f"""
SELECT month_start, run_empleado, count(*) AS details,
       coalesce(sum(allowance), 0)::BIGINT AS allowance,
       coalesce(sum(commission), 0)::BIGINT AS commission, sum(errors)::BIGINT AS errors
FROM {PRICED_ORDERS} GROUP BY ALL"""

SELLER_TOTALS_INCREMENT = f"""
WITH totals AS ({MONTHLY_SELLER_TOTALS})
SELECT may.run_empleado, may.total AS opening_total, coalesce(june.details, 0) AS details_added,
       may.total + CASE WHEN june.details IS NULL THEN 0 ELSE june.total END AS total
FROM totals may
LEFT JOIN totals june ON june.run_empleado = may.run_empleado AND june.month_start = '2023-06-01'
WHERE may.month_start = '2023-05-01'"""

STRICT_STORE_LOOKUP = f"""
SELECT id_orden, store,
       CASE WHEN no_seller THEN 'SELLER' WHEN status <> 'OK' THEN 'STORE' END AS failed_lookup,
       status, bool_and(status = 'OK') OVER () AS published
FROM (SELECT o.id_orden, e.id_empleado IS NULL AS no_seller,
             {single_match_sql("nombre", _STORE)} AS store, {match_status(_STORE)} AS status
      FROM {ORDERS} o LEFT JOIN empleado e ON e.id_empleado = o.id_empleado)"""

ASSIGN_ORDER_NUMBERS = f"""
SELECT id_orden, fec_orden,
       90 + 10 * row_number() OVER (ORDER BY fec_orden NULLS LAST, id_orden) AS order_number
FROM {ORDERS}"""

SALES_TOTAL_BY_LOAD = f"""
SELECT fecha_carga, count(*) AS inserted,
       (sum(sum(subtotal)) OVER (ORDER BY fecha_carga))::DECIMAL(28,2) AS grand_total
FROM {ORDERS} GROUP BY fecha_carga"""

ORDER_RECONCILIATION = f"""
SELECT month_start, outcome, count(*) AS order_count,
       coalesce(sum(subtotal), 0)::DECIMAL(28,2) AS amount
FROM (
    SELECT date_trunc('month', o.fec_orden)::DATE AS month_start, o.subtotal,
           CASE WHEN o.fec_orden IS NULL THEN 'NO_DATE'
                WHEN o.id_empleado IS NULL THEN 'NO_SELLER'
                WHEN e.id_empleado IS NULL THEN 'UNKNOWN_SELLER'
                WHEN (SELECT count(*) {_STATUS}) = 0 THEN 'UNKNOWN_STATUS'
                WHEN (SELECT count(*) {_STATUS}) > 1 THEN 'SEVERAL_STATUSES'
                WHEN o.subtotal IS NULL THEN 'NO_AMOUNT' ELSE 'OK' END AS outcome
    FROM {ORDERS} o LEFT JOIN empleado e ON e.id_empleado = o.id_empleado)
GROUP BY ALL"""

ALLOWANCE_BAND_COVERAGE = f"""
SELECT floor_edge, matches, count(*) AS order_count, min(x) AS lowest, max(x) AS highest,
       sum(x)::DECIMAL(28,2) AS amount
FROM (
    SELECT coalesce(o.subtotal, 0) AS x, (SELECT count(*) {_BAND})::INT AS matches,
           (SELECT max(minimo) FROM tramo WHERE tabla = 'porcentaje_asignacion_orden'
            AND minimo <= coalesce(o.subtotal, 0)) AS floor_edge
    FROM {ORDERS} o)
GROUP BY ALL"""

TOP_SELLERS_BY_STORE = f"""
SELECT id_tienda,
       row_number() OVER (PARTITION BY id_tienda ORDER BY known_total DESC, run_empleado)::INT
           AS place,
       run_empleado, known_total,
       sum(known_total) OVER (PARTITION BY id_tienda)::BIGINT AS store_total
FROM ({SELLER_COMMISSION_TOTALS}) JOIN empleado USING (run_empleado)
WHERE id_tienda IS NOT NULL QUALIFY place <= 3"""

COMMISSION_RESTATEMENT = f"""
WITH delivered AS (
    SELECT if(fecha_carga <= '2023-07-03', 1, 2) AS delivery,
           date_trunc('month', o.fec_orden)::DATE AS month_start,
           count(DISTINCT id_orden) AS new_orders, count(p.id_orden) AS details,
           coalesce(sum(errors), 0) AS errors, coalesce(sum(total), 0)::BIGINT AS difference
    FROM {ORDERS} o LEFT JOIN {PRICED_ORDERS} p USING (id_orden)
    WHERE o.fec_orden IS NOT NULL GROUP BY 1, 2)
SELECT delivery, month_start, new_orders, (sum(details) OVER so_far)::BIGINT AS details,
       (sum(errors) OVER so_far)::BIGINT AS errors,
       (sum(difference) OVER so_far)::BIGINT AS known_total, difference
FROM delivered WINDOW so_far AS (PARTITION BY month_start ORDER BY delivery)"""

ORDER_VALUE_RANKS = f"""
WITH earlier AS (
    SELECT DISTINCT subtotal AS reached, max(subtotal) OVER () AS highest,
           (count(*) OVER (ORDER BY subtotal) * 1000 - 1) // count(*) OVER () + 1 AS thousandth
    FROM {ORDERS} WHERE fec_orden < '2023-06-01' AND subtotal IS NOT NULL)
SELECT id_orden, subtotal, CASE WHEN subtotal <= highest THEN thousandth END::INT AS part,
       if(part IS NULL, 'NO_DATA_FOUND', 'OK') AS part_status
FROM {ORDERS} ASOF LEFT JOIN earlier ON subtotal >= reached
WHERE strftime(fec_orden, '%m%Y') = '062023'"""

"""DuckDB reference SQL for the expected output of the streams after processing a full extract."""

from monthfold.plans.marina.sql import COMPLETE_ROWS, CONSUMPTION_BAND, READINGS
from monthfold.plans.sales.sql import MONTHLY_SELLER_TOTALS, ORDERS, PRICED_ORDERS
from monthfold.plans.sql import single_match_sql
from monthfold.plans.staff.sql import CHANGES, EMPLOYEE_CHANGES_APPLY

STREAM_ORDER_COMMISSIONS = f"""
SELECT mes, anno, id_orden, run_empleado, store, allowance, commission, total
FROM {PRICED_ORDERS}"""

STREAM_SELLER_TOTALS = MONTHLY_SELLER_TOTALS

STREAM_SALES_TOTAL = f"""
SELECT CASE grouping(sale_day) WHEN 0 THEN 'DAY' ELSE 'ALL' END AS scope, sale_day,
       count(*) AS order_count, sum(subtotal)::DECIMAL(28,2) AS total
FROM (SELECT fec_orden::DATE AS sale_day, subtotal FROM {ORDERS}) GROUP BY ROLLUP (sale_day)"""

STREAM_EMPLOYEE_AUDIT = f"""
WITH changes AS (FROM {CHANGES})
SELECT audit_table, seq, ts, id_empleado, nombre, old_salary, new_salary, note
FROM (SELECT 'log_insercion_empleados' AS audit_table, seq, ts, despues.nombre
      FROM changes WHERE op = 'I'
      UNION ALL BY NAME
      SELECT 'log_salarios' AS audit_table, seq, ts, antes.nombre,
             antes.sueldo_base AS old_salary, despues.sueldo_base AS new_salary
      FROM changes WHERE op = 'U'
      UNION ALL BY NAME
      SELECT 'auditoria_empleados' AS audit_table, seq, ts, id_empleado,
             'Se actualizó información de empleado' AS note
      FROM changes WHERE op = 'U'
      UNION ALL BY NAME
      SELECT 'log_eliminacion_empleados' AS audit_table, seq, ts, antes.nombre
      FROM changes WHERE op = 'D'
      UNION ALL BY NAME
      SELECT 'empleados_eliminados' AS audit_table, seq, ts, id_empleado, antes.nombre
      FROM changes WHERE op = 'D')"""

STREAM_EMPLOYEE_TABLE = EMPLOYEE_CHANGES_APPLY

STREAM_HEADCOUNT = f"""
SELECT (SELECT count(*) FROM ({EMPLOYEE_CHANGES_APPLY})) AS headcount,
       count(*) FILTER (op = 'I') AS inserts, count(*) FILTER (op = 'D') AS deletes
FROM {CHANGES}"""

STREAM_SALARY_BILL = f"""
SELECT count(sueldo_base) AS salaried, coalesce(sum(sueldo_base), 0)::DECIMAL(28,2) AS total
FROM ({EMPLOYEE_CHANGES_APPLY})"""

STREAM_MEMBER_CONSUMPTION = f"""
SELECT *, {single_match_sql("etiqueta", CONSUMPTION_BAND)} AS rating
FROM (SELECT sent.rut_socio, sent.periodo, count(kept.used) AS readings,
             count(*) - count(kept.used) AS refused, sum(kept.used)::DECIMAL(28,2) AS consumption
      FROM {COMPLETE_ROWS} sent LEFT JOIN {READINGS} kept USING (id_lectura) GROUP BY ALL)"""

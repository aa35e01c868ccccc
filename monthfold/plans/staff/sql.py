"""Reference implementations of the staff queries in DuckDB SQL."""

CHANGES = """(
SELECT DISTINCT *,
       CASE WHEN op = 'I' AND despues.sueldo_base < 1000 THEN 1000
            ELSE despues.sueldo_base END::DECIMAL(18,2) AS salary
FROM empleado_cambio WHERE op IN ('I', 'U', 'D'))"""


def staff_after_changes(condition: str) -> str:
    """Return SQL for the staff table after applying the changes that match `condition`."""
    return f"""
WITH counted AS (FROM {CHANGES} WHERE {condition})
SELECT id_empleado, nombre, sueldo_base, NULL::BIGINT AS last_seq
FROM empleado WHERE id_empleado NOT IN (SELECT id_empleado FROM counted)
UNION ALL
SELECT id_empleado, despues.nombre, salary, seq FROM counted c
WHERE op <> 'D' AND seq = (SELECT max(seq) FROM counted WHERE id_empleado = c.id_empleado)"""


EMPLOYEE_CHANGES_APPLY = staff_after_changes("true")

STAFF_NET_CHANGES = f"""
SELECT id_empleado,
       CASE WHEN o.id_empleado IS NULL THEN 'I' WHEN n.id_empleado IS NULL THEN 'D'
            ELSE 'U' END AS op,
       o.nombre AS old_name, n.nombre AS new_name,
       o.sueldo_base AS old_salary, n.sueldo_base AS new_salary
FROM empleado o FULL JOIN ({EMPLOYEE_CHANGES_APPLY}) n USING (id_empleado)
WHERE op <> 'U' OR old_name IS DISTINCT FROM new_name OR old_salary IS DISTINCT FROM new_salary"""

EMPLOYEE_UPDATE_AUDIT = f"""
SELECT seq, id_empleado, antes.nombre AS old_name, antes.sueldo_base AS old_salary,
       despues.sueldo_base AS new_salary, ts AS changed_at,
       'Se actualizó información de empleado' AS note
FROM {CHANGES} WHERE op = 'U'"""

EMPLOYEE_HIRE_INTAKE = f"""
SELECT seq, id_empleado, despues.nombre AS nombre, salary AS sueldo_base,
       coalesce(despues.sueldo_base < 1000, false) AS raised, ts AS hired_at
FROM {CHANGES} WHERE op = 'I'"""

EMPLOYEE_LEAVER_ARCHIVE = f"""
SELECT seq, id_empleado, antes.nombre AS nombre, ts AS deleted_at FROM {CHANGES} WHERE op = 'D'"""

TEAM_VIEW_INSERT = f"""
WITH hires AS (FROM {CHANGES} WHERE op = 'I' AND id_equipo IS NOT NULL)
SELECT 'equipos' AS target, id_equipo AS row_id, nombre_equipo AS name, id_equipo
FROM hires QUALIFY seq = min(seq) OVER (PARTITION BY id_equipo)
UNION ALL
SELECT 'jugadores', id_empleado, despues.nombre, id_equipo
FROM hires QUALIFY seq = min(seq) OVER (PARTITION BY id_empleado)"""

SALARY_UPDATE_WHERE = """
SELECT id_empleado, sueldo_base AS old_salary,
       CASE WHEN matched THEN round(sueldo_base::DECIMAL(26,2) * 1.045)
            ELSE sueldo_base END::DECIMAL(18,2) AS new_salary, matched
FROM (SELECT *, (sueldo_base < 400000
                 AND year(fecha_contrato) BETWEEN 2010 AND 2020) IS TRUE AS matched
      FROM empleado)"""

UNPAID_EMPLOYEE_DELETE = """
SELECT id_empleado, nombre, sueldo_base,
       CASE WHEN sueldo_base = 0 THEN 'DELETED' ELSE 'KEPT' END AS outcome,
       (SELECT count(*) FROM empleado WHERE sueldo_base IS DISTINCT FROM 0) AS headcount
FROM empleado"""

_BEFORE_2023 = "seq < ALL (SELECT seq FROM empleado_cambio WHERE ts >= '2023-01-01')"

STAFF_STATEMENT_AUDIT = f"""
WITH halfway AS (
    SELECT *, CASE WHEN sueldo_base < 400000 THEN sueldo_base END AS old_salary,
           round(old_salary::DECIMAL(26,2) * 1.045)::DECIMAL(18,2) AS new_salary,
           coalesce(new_salary, sueldo_base) AS pay
    FROM ({staff_after_changes(_BEFORE_2023)})),
later AS (
    FROM {CHANGES} WHERE NOT ({_BEFORE_2023})
    QUALIFY seq = max(seq) OVER (PARTITION BY id_empleado)),
people AS (
    SELECT id_empleado, count(*) FILTER (op = 'U') AS updates, count(*) FILTER (op = 'D') AS deletes
    FROM (SELECT id_empleado, op FROM {CHANGES} UNION ALL SELECT id_empleado, NULL FROM empleado)
    GROUP BY id_empleado)
SELECT id_empleado,
       coalesce(l.op <> 'D', h.id_empleado IS NOT NULL AND pay IS DISTINCT FROM 0) AS present,
       if(present, if(l.op IS NULL, h.nombre, l.despues.nombre), NULL) AS nombre,
       if(present, if(l.op IS NULL, pay, l.salary), NULL) AS sueldo_base, old_salary, new_salary,
       updates + (old_salary IS NOT NULL)::INT AS updates_logged,
       deletes + (pay IS NOT DISTINCT FROM 0)::INT AS deletions_logged
FROM people LEFT JOIN halfway h USING (id_empleado) LEFT JOIN later l USING (id_empleado)"""

STAFF_MERGES_BY_DELIVERY = " UNION ALL ".join(
    f"""
SELECT {delivery_number} AS delivery,
       (SELECT count(*) FROM ({staff_after_changes(f"fecha_carga <= '{cutoff}'")})) AS headcount,
       count(*) FILTER (op = 'I') AS hires, count(*) FILTER (op = 'U') AS updates,
       count(*) FILTER (op = 'D') AS departures
FROM {CHANGES} WHERE fecha_carga <= '{cutoff}'"""
    for delivery_number, cutoff in enumerate(
        ["2022-12-31", "2023-06-30", "2023-07-07", "9999-12-31"], start=1
    )
)

HEADCOUNT_BY_STATEMENT = f"""
WITH steps AS (
    SELECT id_sentencia, op,
           (op <> 'D')::INT - coalesce(
               lag(op <> 'D') OVER (PARTITION BY id_empleado ORDER BY id_sentencia, seq),
               id_empleado IN (SELECT id_empleado FROM empleado))::INT AS growth
    FROM {CHANGES})
SELECT id_sentencia, count(*) FILTER (op = 'I') AS inserts, count(*) FILTER (op = 'D') AS deletes,
       ((SELECT count(*) FROM empleado)
        + sum(sum(growth)) OVER (ORDER BY id_sentencia))::BIGINT AS headcount
FROM steps GROUP BY id_sentencia QUALIFY inserts + deletes > 0"""

CHANGE_FEED_BREAKS = f"""
WITH states AS (
    SELECT c.*, p.seq AS previous_seq,
           coalesce(p.op <> 'D', e.id_empleado IS NOT NULL) AS present,
           CASE WHEN p.seq IS NULL THEN e.nombre ELSE p.despues.nombre END AS name_was,
           CASE WHEN p.seq IS NULL THEN e.sueldo_base ELSE p.despues.sueldo_base END AS salary_was
    FROM {CHANGES} c
    ASOF LEFT JOIN {CHANGES} p ON p.id_empleado = c.id_empleado AND c.seq > p.seq
    LEFT JOIN empleado e ON e.id_empleado = c.id_empleado)
SELECT seq, id_empleado,
       CASE WHEN op = 'I' THEN CASE WHEN present THEN 'INSERT_OF_PRESENT' END
            WHEN NOT present THEN 'CHANGE_OF_ABSENT'
            WHEN antes.nombre IS DISTINCT FROM name_was
              OR antes.sueldo_base IS DISTINCT FROM salary_was THEN 'STALE_OLD_ROW' END AS problem,
       previous_seq
FROM states WHERE problem IS NOT NULL"""

SALARY_HISTORY = f"""
WITH events AS (
    SELECT id_empleado, row_number() OVER (PARTITION BY id_empleado ORDER BY seq) AS turn,
           op, ts, salary
    FROM {CHANGES}
    UNION ALL SELECT id_empleado, 0, 'I', NULL, sueldo_base FROM empleado),
openings AS (
    FROM events e WHERE op <> 'D' AND NOT EXISTS (
        FROM events p WHERE p.id_empleado = e.id_empleado AND p.turn = e.turn - 1
        AND p.op <> 'D' AND p.salary IS NOT DISTINCT FROM e.salary))
SELECT id_empleado,
       row_number() OVER (PARTITION BY id_empleado ORDER BY turn)::INT AS version_number,
       salary AS sueldo_base, ts AS valid_from,
       (SELECT arg_min(n.ts, n.turn) FROM events n WHERE n.id_empleado = o.id_empleado
        AND n.turn > o.turn AND (n.op = 'D' OR n.salary IS DISTINCT FROM o.salary)) AS valid_to
FROM openings o"""

ORDERS_AFTER_LEAVING = f"""
SELECT id_orden, o.id_empleado, fec_orden, subtotal, ts AS left_at
FROM (SELECT DISTINCT * FROM orden) o
JOIN {CHANGES} c ON c.id_empleado = o.id_empleado AND ts <= fec_orden
QUALIFY row_number() OVER (PARTITION BY id_orden ORDER BY ts DESC, seq DESC) = 1 AND op = 'D'"""

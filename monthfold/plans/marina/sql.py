"""DuckDB SQL equivalents of the marina queries."""

from monthfold.plans.sql import (
    band_matches_sql,
    parse_date_sql,
    match_status,
    single_match_sql,
    whole_months_sql,
)

COMPLETE_ROWS = """(
SELECT *, consumo_agua + consumo_luz AS used FROM consumo WHERE COLUMNS(*) IS NOT NULL)"""

_KEY = "numero_amarre, rut_socio, periodo"
_BY_KEY = f"PARTITION BY {_KEY}"

READINGS = (
    f"(FROM {COMPLETE_ROWS} QUALIFY id_lectura = min(id_lectura) OVER ({_BY_KEY}))"
)

_VALID_PERIOD = "regexp_full_match(periodo, '(0[1-9]|1[0-2])-[0-9]{4}')"
_PERIODS = f"SELECT DISTINCT periodo FROM {COMPLETE_ROWS} WHERE {_VALID_PERIOD}"
_MONTH = "try_strptime(periodo, '%m-%Y')::DATE"
_BERTH_COUNT = "(SELECT count(*) FROM amarre a WHERE a.rut_socio = s.rut_socio)"

CONSUMPTION_BAND = band_matches_sql("rango_consumo", "consumption")


def summaries(periods_sql: str) -> str:
    """Build a subquery that summarizes every member for each period returned by `periods_sql`."""
    return f"""(
WITH readings AS MATERIALIZED (FROM {READINGS})
SELECT *, coalesce(period_use::DOUBLE / period_readings, 0) AS period_mean,
       CASE sign(consumption * period_readings - coalesce(period_use, 0))
            WHEN 1 THEN 'Mayor al promedio' WHEN -1 THEN 'Menor al promedio'
            ELSE 'Igual al promedio' END AS relation,
       {single_match_sql("etiqueta", CONSUMPTION_BAND)} AS rating,
       {match_status(CONSUMPTION_BAND)} AS status
FROM (
    SELECT rut_socio, periodo, {_BERTH_COUNT} AS berths,
           trunc({whole_months_sql("fecha_ingreso", "DATE '2024-07-01'")} / 12)::BIGINT AS tenure,
           (SELECT count(DISTINCT matricula) FROM embarcacion b
            WHERE b.rut_socio = s.rut_socio) AS boats,
           (SELECT coalesce(sum(used), 0) FROM readings r
            WHERE r.rut_socio = s.rut_socio AND r.periodo = p.periodo
           )::DECIMAL(28,2) AS consumption,
           (SELECT sum(used) FROM readings r WHERE r.periodo = p.periodo) AS period_use,
           (SELECT count(*) FROM readings r WHERE r.periodo = p.periodo) AS period_readings
    FROM socio s, ({periods_sql}) p(periodo)))"""


FEBRUARY_SUMMARIES = summaries("SELECT '02-2024'")

MEMBER_SUMMARY = f"""
SELECT rut_socio, periodo, tenure, boats, berths, consumption, relation FROM {FEBRUARY_SUMMARIES}"""

MEMBER_RATINGS = (
    f"SELECT rut_socio, periodo, consumption, rating, status FROM {FEBRUARY_SUMMARIES}"
)

REPEATED_SUMMARIES = f"""
SELECT rut_socio, periodo, 'batch' AS run_user,
       'Resumen socio ' || rut_socio || ' en el periodo 02-2024 ya ha sido emitido' AS description
FROM {FEBRUARY_SUMMARIES} QUALIFY bool_and(tenure IS NOT NULL AND rating IS NOT NULL) OVER ()"""

MEMBER_SUMMARY_BACKFILL = f"""
SELECT periodo, mean_reading, count(*) FILTER (relation = 'Mayor al promedio') AS above_mean,
       count(rut_socio) FILTER (tenure IS NULL OR rating IS NULL) AS failures,
       CASE WHEN failures = 0 THEN count(rut_socio) ELSE 0 END AS stored
FROM (SELECT periodo, avg(used) AS mean_reading FROM {READINGS} WHERE {_VALID_PERIOD} GROUP BY ALL)
LEFT JOIN {summaries(_PERIODS)} USING (periodo) GROUP BY periodo, mean_reading"""


def _build_load_outcome_sql(
    table: str, key: str, order_by: str, violation_cases: str
) -> str:
    return f"""
    SELECT *, '{table}' AS table_name, coalesce(fault, CASE
        WHEN row_number() OVER (PARTITION BY fault, {key} ORDER BY {order_by}) = 1 THEN 'LOADED'
        ELSE 'DUPLICATE' END) AS outcome
    FROM (SELECT *, CASE {violation_cases} END AS fault FROM {table})"""


def _foreign_key_violation_sql(column: str, parent_table: str) -> str:
    parent_keys_sql = f"SELECT {column} FROM {parent_table} WHERE outcome = 'LOADED'"
    return f"({column}::VARCHAR <> '' AND {column} NOT IN ({parent_keys_sql}))"


_MEMBER_VIOLATIONS = """
    WHEN coalesce(rut_socio, '') = '' THEN 'REQUIRED'
    WHEN len(rut_socio) > 12 OR len(nombre_socio) > 50 OR len(apellido_socio) > 50
      OR len(direccion_socio) > 50 OR len(telefono_socio) > 10 THEN 'WIDTH'"""
_BOAT_VIOLATIONS = f"""
    WHEN coalesce(matricula, '') = '' THEN 'REQUIRED'
    WHEN len(matricula) > 7 OR len(nombre_embarcacion) > 50 OR len(tipo_embarcacion) > 50
      OR len(rut_socio) > 12 THEN 'WIDTH'
    WHEN {_foreign_key_violation_sql("rut_socio", "members")} THEN 'ORPHAN'"""
_BERTH_VIOLATIONS = f"""
    WHEN numero_amarre IS NULL THEN 'REQUIRED'
    WHEN len(mantenimiento) > 2 OR len(letra_zona) > 2 OR len(rut_socio) > 12
      OR len(matricula) > 7 THEN 'WIDTH'
    WHEN (fecha_asignacion <> '' AND {parse_date_sql("fecha_asignacion")} IS NULL)
      OR (fecha_compra <> '' AND {parse_date_sql("fecha_compra")} IS NULL) THEN 'DATE'
    WHEN {_foreign_key_violation_sql("rut_socio", "members")} OR {_foreign_key_violation_sql("matricula", "boats")}
      OR (letra_zona <> '' AND letra_zona NOT IN (SELECT codigo FROM catalogo WHERE tabla = 'zona'))
    THEN 'ORPHAN'"""
_READING_VIOLATIONS = f"""
    WHEN numero_amarre IS NULL OR coalesce(rut_socio, '') = '' OR coalesce(periodo, '') = ''
      OR consumo_agua IS NULL OR consumo_luz IS NULL THEN 'REQUIRED'
    WHEN len(rut_socio) > 12 OR len(periodo) > 7 THEN 'WIDTH'
    WHEN {_foreign_key_violation_sql("rut_socio", "members")} OR {_foreign_key_violation_sql("numero_amarre", "berths")}
    THEN 'ORPHAN'"""

MARINA_LOAD = f"""
WITH members AS ({_build_load_outcome_sql("socio", "rut_socio", "rut_socio", _MEMBER_VIOLATIONS)}),
boats AS ({_build_load_outcome_sql("embarcacion", "matricula", "matricula", _BOAT_VIOLATIONS)}),
berths AS ({_build_load_outcome_sql("amarre", "numero_amarre", "numero_amarre", _BERTH_VIOLATIONS)}),
readings AS ({_build_load_outcome_sql("consumo", _KEY, "id_lectura", _READING_VIOLATIONS)})
SELECT table_name, outcome, count(*) AS row_count
FROM (FROM members UNION ALL BY NAME FROM boats
      UNION ALL BY NAME FROM berths UNION ALL BY NAME FROM readings)
GROUP BY ALL"""

READING_INSERT_NEW = f"""
SELECT id_lectura,
       CASE WHEN stored_id IS NOT NULL THEN 'ALREADY_STORED' WHEN id_lectura = first_id
            THEN 'INSERTED' ELSE 'REPEATED_IN_BATCH' END AS outcome,
       coalesce(stored_id, first_id) AS kept_id
FROM (SELECT *, min(id_lectura) OVER ({_BY_KEY}) AS first_id,
             min(id_lectura) FILTER (fecha_carga < '2023-09-15') OVER ({_BY_KEY}) AS stored_id
      FROM {COMPLETE_ROWS})
WHERE fecha_carga >= '2023-09-15'"""

READING_CORRECTIONS_UPSERT = f"""
SELECT numero_amarre, rut_socio, periodo, id_lectura, consumo_agua, consumo_luz,
       count(*) OVER ({_BY_KEY}) AS versions,
       (used - first_value(used) OVER ({_BY_KEY} ORDER BY id_lectura))::DECIMAL(28,2) AS correction
FROM {COMPLETE_ROWS} QUALIFY id_lectura = max(id_lectura) OVER ({_BY_KEY})"""

_BERTH_BAND = band_matches_sql("rango_embarcacion", "berths")

BERTH_COUNT_CLASSES = f"""
SELECT *, {single_match_sql("etiqueta", _BERTH_BAND, "'SIN RANGO'")} AS berth_class,
       {match_status(_BERTH_BAND)} AS status
FROM (SELECT rut_socio, {_BERTH_COUNT} AS berths FROM socio s)"""

BERTH_DATES_PARSE = f"""
SELECT numero_amarre, {parse_date_sql("fecha_asignacion")} AS assigned,
       {parse_date_sql("fecha_compra")} AS bought,
       ((trim(fecha_asignacion, ' ') <> '' AND assigned IS NULL) IS TRUE)::INT
       + ((trim(fecha_compra, ' ') <> '' AND bought IS NULL) IS TRUE)::INT AS invalid_texts,
       try_strptime(strftime(assigned, '2021-%m-%d'), '%Y-%m-%d')::DATE AS rebased
FROM amarre"""

ZONE_CONSUMPTION = f"""
SELECT letra_zona, periodo, count(*) AS readings, sum(consumo_agua)::DECIMAL(28,2) AS water,
       sum(consumo_luz)::DECIMAL(28,2) AS power, sum(used)::DOUBLE / count(*) AS mean_reading,
       count(*) FILTER (above) AS above_period_mean
FROM (SELECT *, used * count(*) OVER period > sum(used) OVER period AS above
      FROM {READINGS} WINDOW period AS (PARTITION BY periodo))
LEFT JOIN amarre USING (numero_amarre) GROUP BY ALL"""

MISSING_READINGS = f"""
SELECT numero_amarre, (read_in + INTERVAL 1 MONTH)::DATE AS first_missing,
       (read_next - INTERVAL 1 MONTH)::DATE AS last_missing,
       (date_diff('month', read_in, read_next) - 1)::INT AS months
FROM (SELECT numero_amarre, {_MONTH} AS read_in,
             lead(read_in) OVER (PARTITION BY numero_amarre ORDER BY read_in) AS read_next
      FROM {COMPLETE_ROWS} WHERE {_VALID_PERIOD})
WHERE months > 0"""

MEMBER_RATING_MOVES = f"""
WITH rated AS (
    SELECT rut_socio, periodo, {_MONTH} AS first_day, coalesce(rating, 'SIN RANGO') AS rating
    FROM {summaries(_PERIODS)})
SELECT later.periodo, earlier.rating AS previous_rating, later.rating, count(*) AS members
FROM rated later JOIN rated earlier
ON earlier.rut_socio = later.rut_socio AND earlier.first_day + INTERVAL 1 MONTH = later.first_day
GROUP BY ALL"""

MEMBER_SHARING_GROUPS = f"""
WITH RECURSIVE lent AS (
    SELECT DISTINCT a.rut_socio AS one, b.rut_socio AS other
    FROM amarre a JOIN embarcacion b USING (matricula)
    WHERE one IN (SELECT rut_socio FROM socio) AND other IN (SELECT rut_socio FROM socio)),
links AS (SELECT one, other FROM lent UNION ALL SELECT other, one FROM lent),
reach AS (
    SELECT rut_socio, rut_socio AS reached FROM socio
    UNION SELECT rut_socio, other FROM reach JOIN links ON one = reached)
SELECT reach.rut_socio, min(reached) AS group_id, count(*) AS group_size,
       sum(consumption)::DECIMAL(28,2) AS group_consumption
FROM reach JOIN {FEBRUARY_SUMMARIES} figures ON figures.rut_socio = reached GROUP BY ALL"""

"""DuckDB reference queries for the data quality checks."""

DUPLICATE_KEYS = """
SELECT *, count(*) AS row_count
FROM (SELECT 'orden' AS table_name, id_orden::VARCHAR AS key_1, NULL AS key_2, NULL AS key_3
      FROM orden
      UNION ALL SELECT 'embarcacion', matricula, NULL, NULL FROM embarcacion
      WHERE matricula IS NOT NULL
      UNION ALL SELECT 'consumo', numero_amarre::VARCHAR, rut_socio, periodo FROM consumo
      WHERE numero_amarre IS NOT NULL AND rut_socio IS NOT NULL AND periodo IS NOT NULL
      UNION ALL SELECT 'catalogo', tabla, codigo, NULL FROM catalogo)
GROUP BY ALL HAVING count(*) > 1"""

_ZONES = "(SELECT codigo AS letra_zona FROM catalogo WHERE tabla = 'zona')"

ORPHAN_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS missing_value,
           count(*) AS row_count
    FROM {child} c
    WHERE {column}::VARCHAR <> '' AND NOT EXISTS (FROM {parent} p WHERE p.{column} = c.{column})
    GROUP BY ALL"""
    for child, column, parent in [
        ("embarcacion", "rut_socio", "socio"),
        ("amarre", "rut_socio", "socio"),
        ("amarre", "matricula", "embarcacion"),
        ("amarre", "letra_zona", _ZONES),
        ("consumo", "rut_socio", "socio"),
        ("consumo", "numero_amarre", "amarre"),
        ("orden", "id_empleado", "empleado"),
        ("reserva", "id_huesped", "huesped"),
    ]
)

MISSING_REQUIRED_VALUES = " UNION ALL ".join(
    f"""
    SELECT id_lectura, '{column}' AS column_name FROM consumo
    WHERE coalesce({column}::VARCHAR, '') = ''"""
    for column in [
        "numero_amarre",
        "rut_socio",
        "periodo",
        "consumo_agua",
        "consumo_luz",
    ]
)

OVERLONG_TEXT = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {first_column}::VARCHAR AS row_key, '{column}' AS column_name,
           {width} AS declared_width, length({column})::INT AS actual_length
    FROM {table} WHERE length({column}) > {width}"""
    for table, first_column, column, width in [
        ("socio", "rut_socio", "rut_socio", 12),
        ("socio", "rut_socio", "nombre_socio", 50),
        ("socio", "rut_socio", "apellido_socio", 50),
        ("socio", "rut_socio", "direccion_socio", 50),
        ("socio", "rut_socio", "telefono_socio", 10),
        ("embarcacion", "matricula", "matricula", 7),
        ("embarcacion", "matricula", "nombre_embarcacion", 50),
        ("embarcacion", "matricula", "tipo_embarcacion", 50),
        ("embarcacion", "matricula", "rut_socio", 12),
        ("amarre", "numero_amarre", "mantenimiento", 2),
        ("amarre", "numero_amarre", "letra_zona", 2),
        ("amarre", "numero_amarre", "rut_socio", 12),
        ("amarre", "numero_amarre", "matricula", 7),
        ("consumo", "id_lectura", "rut_socio", 12),
        ("consumo", "id_lectura", "periodo", 7),
    ]
)

FAULTY_LOOKUP_CODES = """
SELECT *, (SELECT count(*) FROM catalogo c
           WHERE c.tabla = used.tabla AND c.codigo = used.codigo) AS matches
FROM (
    SELECT *, count(*) AS uses
    FROM (SELECT 'status' AS tabla, id_status AS codigo FROM empleado
          UNION ALL SELECT 'tienda', id_tienda FROM empleado
          UNION ALL SELECT 'porcentaje_escolaridad', cod_escolaridad FROM empleado
          UNION ALL SELECT 'agencia', id_agencia FROM huesped
          UNION ALL SELECT 'tour', unnest(tours).id_tour FROM huesped
          UNION ALL SELECT 'habitacion', unnest(habitaciones) FROM reserva
          UNION ALL SELECT 'zona', letra_zona FROM amarre)
    WHERE codigo IS NOT NULL GROUP BY ALL) used
WHERE matches <> 1"""

"""Explicit schemas for the source extracts. Schemas are never inferred from the files."""

_STAFF_IMAGE = "struct<nombre: string, sueldo_base: decimal(18,2)>"

SCHEMAS = {
    "orden": """
        id_orden bigint, fec_orden timestamp_ntz, id_empleado bigint, subtotal decimal(18,2),
        monto_total_boleta decimal(18,2), glosa string, fecha_carga date""",
    "empleado": """
        id_empleado bigint, run_empleado string, nombre string, paterno string, materno string,
        sueldo_base decimal(18,2), fecha_contrato date, cod_escolaridad string,
        id_status string, id_tienda string""",
    "empleado_cambio": f"""
        seq bigint, id_sentencia bigint, op string, ts timestamp_ntz, id_empleado bigint,
        antes {_STAFF_IMAGE}, despues {_STAFF_IMAGE},
        id_equipo bigint, nombre_equipo string, fecha_carga date""",
    "credito_cambio": """
        seq bigint, sentencia int, ts timestamp_ntz, customer_id bigint,
        credit_limit decimal(18,2)""",
    "huesped": """
        id_huesped bigint, nom_huesped string, appat_huesped string, apmat_huesped string,
        id_agencia string, tours array<struct<id_tour: string, num_personas: bigint>>,
        consumos array<decimal(18,2)>""",
    "reserva": """
        id_reserva bigint, id_huesped bigint, ingreso date, estadia bigint,
        habitaciones array<string>""",
    "socio": """
        rut_socio string, nombre_socio string, apellido_socio string, direccion_socio string,
        telefono_socio string, fecha_ingreso date""",
    "embarcacion": """
        matricula string, nombre_embarcacion string, tipo_embarcacion string,
        dimensiones decimal(18,2), rut_socio string""",
    "amarre": """
        numero_amarre bigint, lectura_agua decimal(18,2), lectura_luz decimal(18,2),
        mantenimiento string, fecha_asignacion string, fecha_compra string, letra_zona string,
        rut_socio string, matricula string""",
    "consumo": """
        id_lectura bigint, numero_amarre bigint, rut_socio string, periodo string,
        consumo_agua decimal(18,2), consumo_luz decimal(18,2), fecha_carga date""",
    "catalogo": """
        codigo string, tabla string, nombre string, tasa decimal(9,6), valor decimal(18,2),
        valor_minibar decimal(18,2)""",
    "tramo": """
        id_rango bigint, tabla string, minimo decimal(18,2), maximo decimal(18,2),
        tasa decimal(9,6), etiqueta string""",
}

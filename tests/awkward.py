"""Small edge-case extracts that share only their guaranteed constraints with the real ones.

All names, ids and malformed text are synthetic. Values come from short lists, so ties, duplicates
and band boundaries are common. Each fact table is skewed: one key has about a third of its rows.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import bands, codes

NAMES = [
    "Ana",
    "ana ",
    "",
    " ",
    "Íñigo",
    "I\u0301n\u0303igo",
    'a "b", c\\',
    "🙂" * 51,
    None,
]
MEMBERS = ["1-9", "1-9 ", "", "x" * 13, "🙂", "～", *(f"{n}-K" for n in range(20))]
BOATS = [None, "", "TOO-LONG", *(f"B{n}" for n in range(22))]
PERIODS = ["11-2022", "03-2023", "12-2023", "01-2024", "02-2024", "03-2024"]
BAD_PERIODS = [None, "", "2-2024", "13-2023", "02-2024 ", "02-2024\n"]
DAY_TEXTS = [
    "6-3-2011",
    " 06-03-2011 ",
    "29-2-2020",
    "1-1-0001",
    "10-10-1582",
    "",
    None,
]
BAD_DAY_TEXTS = [
    "29-2-2021",
    "1-1-0000",
    "  ",
    "1-1-2020\n",
    "١-1-2020",
    "1-1-20",
    "0-1-2020",
]
STAFF_IDS = [-3, 0, *range(1, 25), 2**62]


def parse_amounts(text):
    return [None if token == "null" else Decimal(token) for token in text.split()]


SALARIES = parse_amounts(
    "null 0 -5 999.99 1000 265000 264999.5 399999.99 565000.5 765000 900000"
)
SUBTOTALS = parse_amounts(
    "null 0 -10 10 100 100.5 101 150 200 250 1010 5000 99999999999.99"
)


def generate_edge_case_tables(seed):
    """Return a mapping from table name to randomly generated rows."""
    rng = random.Random(seed)
    tables = {
        **_build_rate_tables(),
        **_sales(rng),
        **_generate_change_tables(rng),
        **_generate_hotel_tables(rng),
        **_generate_marina_tables(rng),
    }
    for name in ("orden", "empleado_cambio", "credito_cambio", "embarcacion"):
        tables[name] += rng.choices(tables[name], k=15) + tables[name][:1] * 20
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _skewed_choice(rng, hot, others):
    return hot if rng.random() < 0.35 else rng.choice(others)


def _build_rate_tables():
    half, tiny = Decimal("0.5"), Decimal("0.000001")
    catalog = [
        *codes(
            "status",
            "nombre tasa",
            ("A", "a", half),
            ("B", None, None),
            ("C", "c", tiny),
        ),
        *codes(
            "status", "nombre tasa", ("C", "c", tiny), ("", "blank", Decimal("0.145"))
        ),
        *codes(
            "tienda", "nombre", ("A", "one"), ("B", None), ("C", "two"), ("C", "three")
        ),
        *codes(
            "porcentaje_escolaridad",
            "tasa",
            ("A", half),
            ("B", None),
            ("C", 1),
            ("C", 1),
        ),
        *codes("porcentaje_escolaridad", "tasa", ("only", Decimal("12.345678"))),
        *codes(
            "agencia",
            "nombre",
            ("A", "VIAJES ALBERTI"),
            ("B", None),
            ("", "VIAJES ENIGMA"),
        ),
        *codes("agencia", "nombre", ("C", "VIAJES ENIGMA"), ("C", "VIAJES ENIGMA")),
        *codes(
            "tour", "valor", ("A", Decimal("4.25")), ("B", None), ("C", 3), ("C", None)
        ),
        *codes("habitacion", "valor valor_minibar", ("A", 10, half), ("B", 7, None)),
        *codes(
            "habitacion",
            "valor valor_minibar",
            ("C", 1, 2),
            ("C", 1, 2),
            ("C", None, 2),
        ),
        *codes("zona", "nombre", ("A", "north"), ("B", None), ("C", "x"), ("C", "y")),
    ]
    ranges = [
        *bands(
            "porcentaje_asignacion_orden",
            "tasa",
            (0, 100, Decimal("0.145")),
            (101, 200, half),
        ),
        *bands(
            "porcentaje_asignacion_orden", "tasa", (200, 300, None), (2000, 1000, half)
        ),
        *bands(
            "porcentaje_comision_venta",
            "tasa",
            (-100, -1, None),
            (0, 300, Decimal("2.5")),
        ),
        *bands(
            "porcentaje_comision_venta", "tasa", (250, 5000, tiny), (6000, 10**15, 11)
        ),
        *bands(
            "porcentaje_antiguedad",
            "tasa",
            (-1, -1, 9),
            (1, 2, half),
            (2, 3, 4),
            (5, 9, None),
        ),
        *bands(
            "tramos_consumos",
            "tasa",
            (0, 10, None),
            (100, 200, half),
            (200, 9000, tiny),
        ),
        *bands(
            "rango_consumo",
            "etiqueta",
            (0, 100, "low"),
            (101, 300, "mid"),
            (300, 400, None),
        ),
        *bands("rango_consumo", "etiqueta", (401, 10**9, "high")),
        *bands("rango_embarcacion", "etiqueta", (1, 2, None), (2, 3, "M"), (9, 9, "G")),
    ]
    return {
        "catalogo": catalog,
        "tramo": [{"id_rango": n, **b} for n, b in enumerate(ranges)],
    }


def _random_code(rng):
    return rng.choice(["A", "A", "A", "B", "C", "", "a", "A ", None])


def _sales(rng):
    hire_dates = [
        date(2021, 1, 1),
        date(2021, 1, 2),
        date(2020, 12, 31),
        date(2021, 7, 1),
        None,
    ]
    hire_dates += [
        date(2020, 2, 29),
        date(2023, 1, 1),
        date(2023, 7, 1),
        date(2015, 6, 30),
    ]
    staff = [
        {
            "id_empleado": employee_id,
            "run_empleado": f"{rng.choice(['', 'Z', 'é', '🙂', chr(0xFF5E)])}{employee_id}",
            **{name: rng.choice(NAMES) for name in ("nombre", "paterno", "materno")},
            "sueldo_base": rng.choice(SALARIES),
            "fecha_contrato": rng.choice(hire_dates),
            "cod_escolaridad": "only" if employee_id == 1 else _random_code(rng),
            "id_status": _random_code(rng),
            "id_tienda": _random_code(rng),
        }
        for employee_id in STAFF_IDS
    ]
    month_starts = [datetime(2022, 6, 1), datetime(2022, 7, 1), datetime(2023, 6, 1)]
    month_starts += [datetime(2023, 7, 1), datetime(1990, 1, 1)]
    timestamps = [
        start + timedelta(microseconds=offset)
        for start in month_starts
        for offset in (-1, 0, 123456)
    ]
    notes = [
        "NULL",
        "\\N",
        '""',
        "a\r\nb",
        "\r",
        "\n",
        "\ta\t",
        "#",
        "\ufeff",
        "\0",
        '\\"',
        *NAMES,
    ]
    load_dates = [
        date(2022, 7, 3),
        date(2022, 7, 4),
        date(2023, 1, 1),
        date(2023, 3, 31),
    ]
    orders = [
        {
            "id_orden": order_id,
            "fec_orden": rng.choice([None, *timestamps]),
            "id_empleado": _skewed_choice(rng, 1, [None, 99, *STAFF_IDS]),
            "subtotal": rng.choice(SUBTOTALS),
            "monto_total_boleta": rng.choice(SUBTOTALS),
            "glosa": rng.choice(notes),
            "fecha_carga": rng.choice([*load_dates, date(2023, 7, 4)]),
        }
        for order_id in range(-5, 400)
    ]
    return {"empleado": staff, "orden": orders}


def _generate_change_tables(rng):
    def random_row_image():
        values = {"nombre": rng.choice(NAMES), "sueldo_base": rng.choice(SALARIES[:6])}
        return rng.choice(
            [values, values, values, {"nombre": None, "sueldo_base": None}, None]
        )

    timestamps = [
        datetime(2022, 6, 1),
        datetime(2022, 7, 1, 0, 0, 0, 1),
        datetime(2023, 7, 1),
    ]
    staff_changes = [
        {
            "seq": n * 7,
            "id_sentencia": rng.randrange(-2, 40),
            "op": rng.choice(["I", "I", "U", "U", "U", "D", "D", "d", "X", ""]),
            "ts": rng.choice(timestamps),
            "id_empleado": _skewed_choice(rng, 1, [97, 98, 99, *STAFF_IDS[:20]]),
            "antes": random_row_image(),
            "despues": random_row_image(),
            "id_equipo": rng.choice([None, 1, 2, 3]),
            "nombre_equipo": rng.choice(NAMES),
            "fecha_carga": date(2023, 1, rng.randint(1, 5)),
        }
        for n in range(-10, 150)
    ]
    requests = [
        {
            "seq": seq,
            "sentencia": rng.choice([-1, 0, 2, 3, 10]),
            "ts": timestamps[0],
            "customer_id": _skewed_choice(rng, 1, range(25)),
            "credit_limit": rng.choice(
                parse_amounts("null 0 -1 9.99 50 250 251 1300 9000 90000")
            ),
        }
        for seq in range(100)
    ]
    return {"empleado_cambio": staff_changes, "credito_cambio": requests}


def _generate_hotel_tables(rng):
    def random_array(make_element):
        return rng.choice(
            [None, *([make_element() for _ in range(n)] for n in (0, 1, 1, 1, 2, 4))]
        )

    def random_tour():
        booking = {
            "id_tour": _random_code(rng),
            "num_personas": rng.choice([None, -1, 1, 3]),
        }
        return rng.choice([booking, booking, booking, None])

    guests = [
        {
            "id_huesped": guest_id,
            **{
                f"{part}_huesped": rng.choice(NAMES)
                for part in ("nom", "appat", "apmat")
            },
            "id_agencia": _random_code(rng),
            "tours": random_array(random_tour),
            "consumos": random_array(lambda: rng.choice(SUBTOTALS)),
        }
        for guest_id in range(30)
    ]
    arrival_dates = [
        None,
        date(2023, 7, 31),
        date(2023, 8, 1),
        date(2023, 8, 30),
        date(2023, 9, 1),
    ]
    reservations = [
        {
            "id_reserva": reservation_id,
            "id_huesped": _skewed_choice(rng, 1, [None, 99, *range(30)]),
            "ingreso": rng.choice(arrival_dates),
            "estadia": rng.choice([None, -1, 0, 1, 1, 2, 2, 366, 367]),
            "habitaciones": random_array(lambda: _random_code(rng)),
        }
        for reservation_id in range(400)
    ]
    return {"huesped": guests, "reserva": reservations}


def _generate_marina_tables(rng):
    def random_member():
        return _skewed_choice(rng, "1-K", [None, "unknown", *MEMBERS])

    def random_date_string():
        return rng.choice(DAY_TEXTS * 4 + BAD_DAY_TEXTS)

    membership_dates = [
        date(2000, 7, 1),
        date(2000, 7, 2),
        date(2025, 7, 1),
        date(2025, 6, 30),
        None,
    ]
    meter_readings = parse_amounts("null 0 0.5 -20 25 25 50 50 75 150")
    return {
        "socio": [
            {
                "rut_socio": rut,
                "nombre_socio": rng.choice(NAMES),
                "fecha_ingreso": rng.choice(membership_dates),
            }
            for rut in MEMBERS
        ],
        "embarcacion": [
            {
                "matricula": rng.choice(BOATS),
                "nombre_embarcacion": rng.choice(NAMES),
                "rut_socio": random_member(),
            }
            for _ in range(30)
        ],
        "amarre": [
            {
                "numero_amarre": berth_number,
                "mantenimiento": rng.choice(
                    ["si", "no", "sí", "", None] * 3 + ["si\u0301"]
                ),
                "fecha_asignacion": random_date_string(),
                "fecha_compra": random_date_string(),
                "letra_zona": _random_code(rng),
                "rut_socio": random_member(),
                "matricula": rng.choice(BOATS),
            }
            for berth_number in range(50)
        ],
        "consumo": [
            {
                "id_lectura": n * 3,
                "numero_amarre": _skewed_choice(rng, 1, [None, 99, *range(50)]),
                "rut_socio": random_member(),
                "periodo": rng.choice(PERIODS * 4 + BAD_PERIODS),
                "consumo_agua": rng.choice(meter_readings),
                "consumo_luz": rng.choice(meter_readings),
                "fecha_carga": date(2023, 9, rng.randint(14, 16)),
            }
            for n in range(-5, 350)
        ],
    }

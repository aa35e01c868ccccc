"""Small synthetic test cases shared by several test modules."""

import random
from datetime import datetime
from decimal import Decimal

from tests.support import bands, codes, records

READING_COLUMNS = "id_lectura numero_amarre rut_socio periodo consumo_agua consumo_luz"
REQUEST_COLUMNS = "seq sentencia customer_id credit_limit"

ORDERS = records(
    "id_orden fec_orden id_empleado subtotal",
    (100, datetime(2023, 6, 1), 1, 10010),
    (100, datetime(2023, 6, 1), 1, 10010),
    (101, datetime(2023, 6, 30, 23, 59, 59), 1, 30000),
    (102, datetime(2023, 6, 15), 2, None),
    (103, datetime(2023, 7, 1), 1, 5000),
    (104, datetime(2023, 6, 10), 3, 5000),
)
STATIC_TABLES = {
    "empleado": records(
        "id_empleado run_empleado id_tienda id_status",
        (1, "1-9", "10", "1"),
        (2, "2-7", "99", "1"),
        (3, "3-5", "10", "9"),
    ),
    "catalogo": [
        *codes("status", "nombre tasa", ("1", "SENIOR", Decimal("0.02"))),
        *codes("tienda", "nombre", ("10", "Main St 1")),
    ],
    "tramo": bands("porcentaje_asignacion_orden", "tasa", (0, 20000, Decimal("0.05"))),
}


def random_requests(seed, statements=range(-1, 7)):
    rng = random.Random(seed)
    limits = [None, 0, -4, 2, 9, 11, 40, 60, 250, 300, 5000]
    rows = [
        (seq, rng.choice(statements), rng.randrange(6), rng.choice(limits))
        for seq in range(45)
    ]
    return rows + rows[:5]


def reference_replay(rows):
    """Each customer's limit, last statement, last verdict and times capped; and each cap."""
    customers, caps = {}, {}
    for statement_id in sorted({row[1] for row in rows}):
        requested = {
            row[2]: row[3]
            for row in sorted(rows, key=lambda r: r[0])
            if row[1] == statement_id
        }
        limits = {
            customer: state[0] for customer, state in customers.items()
        } | requested
        positive_limits = [limit for limit in limits.values() if limit and limit > 0]
        cap = 5 * min(positive_limits) if positive_limits and statement_id > 0 else None
        capped_customers = {
            customer
            for customer, limit in requested.items()
            if cap and limit and limit > cap
        }
        for customer, limit in requested.items():
            is_capped = customer in capped_customers
            times_capped = customers.get(customer, [0])[-1]
            customers[customer] = (
                cap if is_capped else limit,
                statement_id,
                is_capped,
                times_capped + is_capped,
            )
        caps[statement_id] = (cap, len(capped_customers))
    return customers, caps

from datetime import date, datetime
from decimal import Decimal

import pytest

from monthfold.plans.payroll import pay
from monthfold.plans.payroll.back_pay import compute_back_pay
from monthfold.plans.payroll.ratings import rate_pay
from monthfold.plans.payroll.rules import WITH_SALES
from monthfold.streaming.payroll import PAY_SCHEMA
from tests.support import to_multiset, bands, codes, create_df, records

PAYROLL = {
    "empleado": records(
        "id_empleado run_empleado sueldo_base fecha_contrato cod_escolaridad",
        (1, "A", 500000, date(2016, 11, 1), "1"),
        (2, "B", 200000, date(2022, 3, 1), "1"),
        (3, "C", 800000, date(2020, 7, 1), "2"),
    ),
    "orden": records(
        "id_orden id_empleado fec_orden monto_total_boleta",
        (1, 1, datetime(2022, 6, 1), 600000),
        (2, 1, datetime(2022, 6, 30), 400000),
        (2, 1, datetime(2022, 6, 30), 400000),
        (3, 2, datetime(2022, 6, 15), 100000),
        (4, 3, datetime(2022, 5, 31), 50000),
    ),
    "catalogo": codes("porcentaje_escolaridad", "tasa", ("1", 3), ("2", 5)),
}
BANDS = [
    *bands("porcentaje_antiguedad", "tasa", (1, 5, 4), (6, 10, 6)),
    *bands("porcentaje_comision_venta", "tasa", (0, 499999, 5), (500000, 9999999, 10)),
]
PAY_COLUMNS = (
    "run_empleado",
    "tenure_allowance",
    "education_allowance",
    "commission",
    "gross",
)


@pytest.fixture
def source(extracts):
    return extracts(tramo=BANDS, **PAYROLL)


def test_v1_rules_match_hand_calculated_values(source, store, any_size):
    assert pay.run(
        source, store, "062022", 60000, 75000, date(2022, 7, 1), WITH_SALES
    ).published

    assert to_multiset(store.read("detail"), *PAY_COLUMNS) == to_multiset(
        [("A", 60000, 0, 100000, 795000), ("B", 0, 0, 5000, 340000)]
    )
    assert store.read("ratings").select("run_empleado", "rating").collect() == [
        ("A", "Total haberes: 795000. Califica como empleado con salario medio.")
    ]
    assert sorted(store.read("errors").drop("month_start").collect()) == [
        (1, "A", "FN_PCT_ESC", "TOO_MANY_ROWS"),
        (2, "B", "FN_PCT_ANTI", "NO_DATA_FOUND"),
        (3, "B", "FN_PCT_ESC", "TOO_MANY_ROWS"),
    ]


def test_v2_rules_match_hand_calculated_values(source, store):
    assert pay.run(source, store, "062022").published

    assert to_multiset(store.read("detail"), *PAY_COLUMNS) == to_multiset(
        [
            ("A", 40000, 15000, 100000, 790000),
            ("B", 0, 6000, 5000, 346000),
            ("C", 0, 40000, 0, 975000),
        ]
    )
    assert {row.rating for row in store.read("ratings").collect()} == {
        "Total de haberes 790000Califica como empleado con salario promedio.",
        "Total de haberes 975000Califica como empleado con salario SOBRE promedio.",
    }
    assert store.read("errors").select("run_empleado", "note").collect() == [
        (
            "B",
            "Error en la FN_PCT_ANTI al obtener el % asociado a 0 anios de antiguedad.",
        )
    ]


def test_allowances_and_run_day_are_configurable(source, store):
    run = pay.run(
        source, store, "062022", transport=1, meal=2, run_day=date(2023, 3, 1)
    )
    row = run.detail.filter("run_empleado = 'B'").first()
    assert (row.transport, row.meal, row.tenure_allowance, row.gross) == (
        1,
        2,
        4000,
        215003,
    )


def test_sales_above_highest_band_block_only_affected_month(extracts, store):
    source = extracts(tramo=BANDS[:-1], **PAYROLL)
    assert not pay.run(source, store, "062022").published
    assert store.snapshot().names == []

    assert pay.backfill(source, store) == [date(2022, 6, 1)]
    for table in ("detail", "ratings", "errors"):
        assert set(to_multiset(store.read(table), "month_start")) == {
            (date(2022, 5, 1),)
        }


def test_pay_ratings_handle_band_boundaries_and_gaps(spark):
    levels = {
        "400000": "bajo",
        "400000.5": "bajo",
        "700001": "medio",
        "900000": "medio",
    }
    levels["900000.01"] = "alto"
    amounts = [*map(Decimal, [*levels, "399999", "700000.5"]), None]
    ratings_df = rate_pay(
        create_df(spark, PAY_SCHEMA, [{"gross": gross} for gross in amounts]),
        WITH_SALES,
    )
    assert [row.rating for row in ratings_df.collect()] == [
        f"Total haberes: {gross}. Califica como empleado con salario {level}."
        for gross, level in levels.items()
    ]


def test_back_pay_matches_hand_calculated_values(extracts, any_size):
    june_ts = datetime(2022, 6, 20)
    cutoff_date = date(2022, 7, 3)
    late_date = date(2022, 7, 4)
    orders = records(
        "id_orden id_empleado fec_orden monto_total_boleta fecha_carga",
        *[(1, 1, june_ts, 1000, late_date)] * 2,
        (2, 1, june_ts, 2000, cutoff_date),
        (3, 1, datetime(2022, 7, 9), -100, date(2022, 9, 1)),
    )
    changes = records(
        "seq op id_empleado despues ts fecha_carga",
        (1, "U", 2, ("b", 300000), june_ts, date(2022, 8, 4)),
        (2, "D", 3, None, june_ts, late_date),
        (3, "I", 4, ("d", 5), june_ts, late_date),
        (5, "I", 5, ("e", 7000), june_ts, cutoff_date),
        (4, "I", 5, ("outranked", 9000), june_ts, late_date),
    )
    source = extracts(
        tramo=BANDS, **PAYROLL | {"orden": orders, "empleado_cambio": changes}
    )
    june, july = date(2022, 6, 1), date(2022, 7, 1)
    assert sorted(compute_back_pay(source).collect()) == [
        (june, 1, "SALES", 650180, 650270, 90, 90),
        (june, 2, "SALARY", 341000, 444000, 103000, 103000),
        (june, 3, "NOT_DUE", 975000, 0, -975000, -975000),
        (june, 4, "NOT_PAID", 0, 136000, 136000, 136000),
        (july, 1, "SALES", 650000, None, None, 90),
        (july, 2, "SALARY", 341000, 444000, 103000, 206000),
    ]

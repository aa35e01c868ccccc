"""Tests for reports, using small synthetic datasets with hand-calculated expected results."""

from datetime import date, datetime

from monthfold.plans.marina import queries as marina
from monthfold.plans.payroll import queries as payroll
from monthfold.plans.sales.reports import get_top_sellers
from monthfold.plans.staff.queries import orders_after_leaving
from tests.cases import READING_COLUMNS
from tests.plans.test_payroll import BANDS, PAYROLL
from tests.support import to_multiset, bands, create_df, records

CHANGE_COLUMNS = "seq op ts id_empleado despues"


def result(query, source):
    return to_multiset(query(source.spark, source.folder))


def test_order_loaded_after_cutoff_can_raise_monthly_commission_band(extracts):
    orders = records(
        "id_orden id_empleado fec_orden monto_total_boleta fecha_carga",
        (1, 1, datetime(2022, 6, 30), 400000, date(2022, 7, 3)),
        (2, 1, datetime(2022, 6, 1), 100000, date(2022, 7, 4)),
        (2, 1, datetime(2022, 6, 1), 100000, date(2022, 7, 4)),
        (3, 2, datetime(2022, 6, 1), 100000, date(2022, 7, 3)),
    )
    source = extracts(tramo=BANDS, **PAYROLL | {"orden": orders})
    # 10% of 500,000 is due, and 5% of 400,000 was paid.
    expected = ("A", date(2022, 6, 1), 1, 400000, 500000, 30000)
    assert result(payroll.late_order_adjustments, source) == to_multiset([expected])


def test_payroll_applies_changes_through_last_second_of_month(extracts):
    changes = records(
        CHANGE_COLUMNS,
        (1, "D", datetime(2023, 1, 1), 2, None),
        (2, "I", datetime(2023, 2, 1), 4, ("d", 10)),
        (3, "U", datetime(2023, 6, 30, 23, 59, 59), 1, ("a", 600000)),
        (4, "D", datetime(2023, 7, 1), 3, None),
    )
    source = extracts(tramo=BANDS, empleado_cambio=changes, **PAYROLL)
    assert result(payroll.payroll_after_changes, source) == to_multiset(
        [
            (1, 600000, 0, 0, 18000, 0, 753000),
            (3, 800000, 0, 0, 40000, 0, 975000),
            (4, 1000, 0, 0, 0, 0, 136000),
        ]
    )


def test_payroll_version_diff_reports_reasons(extracts):
    assert result(
        payroll.payroll_version_diff, extracts(tramo=BANDS, **PAYROLL)
    ) == to_multiset(
        [
            ("A", "TENURE,EDUCATION", 795000, 790000, -5000),
            ("B", "EDUCATION", 340000, 346000, 6000),
            ("C", "ADDED", None, 975000, None),
        ]
    )


def test_top_sellers_breaks_ties_by_person_id_and_totals_all_store_sellers(spark):
    rows = [("S", "d", 5), ("S", "d", 5), ("S", "c", 7), ("S", "b", 7), ("S", "a", 1)]
    rows += [("T", "e", None), (None, "f", 99)]
    detail_df = create_df(
        spark, "id_tienda string, run_empleado string, total bigint", rows
    )
    assert to_multiset(get_top_sellers(detail_df)) == to_multiset(
        [
            ("S", 1, "d", 10, 25),
            ("S", 2, "b", 7, 25),
            ("S", 3, "c", 7, 25),
            ("T", 1, "e", 0, 0),
        ]
    )


def test_orders_after_leaving_covers_interval_from_deletion_to_rehire(extracts):
    days = [datetime(2023, 1, day) for day in range(1, 6)]
    changes = records(
        CHANGE_COLUMNS, (1, "D", days[1], 1, None), (2, "I", days[3], 1, ("a", 1))
    )
    orders = records(
        "id_orden id_empleado fec_orden", *((n, 1, day) for n, day in enumerate(days))
    )
    source = extracts(empleado_cambio=changes, orden=orders * 2)
    expected = [(n, 1, days[n], None, days[1]) for n in (1, 2)]
    assert result(orders_after_leaving, source) == to_multiset(expected)


def test_reading_gap_spans_year_boundary_and_ignores_invalid_readings(extracts):
    water_by_period = {
        "11-2023": 1,
        "12-2023": None,
        "1-2024": 1,
        "02-2024": 1,
        "03-2024": 1,
    }
    rows = [
        (n, 7, "A", period, water, 1)
        for n, (period, water) in enumerate(water_by_period.items())
    ]
    source = extracts(consumo=records(READING_COLUMNS, *rows))
    gap = (7, date(2023, 12, 1), date(2024, 1, 1), 2)
    assert result(marina.missing_readings, source) == to_multiset([gap])


def test_rating_transitions_treat_missing_member_readings_as_zero(extracts):
    readings = [
        ("A", "12-2023", 5),
        ("A", "01-2024", 15),
        ("B", "12-2023", 99),
        ("A", "03-2024", 1),
    ]
    source = extracts(
        socio=records("rut_socio", "A", "B", "C", "D"),
        consumo=records(
            READING_COLUMNS, *((n, 7, *row, 0) for n, row in enumerate(readings))
        ),
        tramo=bands("rango_consumo", "etiqueta", (0, 10, "low"), (11, 20, "high")),
    )
    transitions = [
        ("low", "high", 1),
        (marina.reports.UNCLASSIFIED, "low", 1),
        ("low", "low", 2),
    ]
    assert result(marina.member_rating_moves, source) == to_multiset(
        [("01-2024", *row) for row in transitions]
    )


def test_zone_consumption_counts_readings_strictly_above_overall_mean(extracts):
    readings = [(1, 4, 6), (2, 10, 20), (9, 15, 5), (1, 500, 500)]
    rows = [
        (n, berth, "A", "01-2024", *usage) for n, (berth, *usage) in enumerate(readings)
    ]
    source = extracts(
        amarre=records("numero_amarre letra_zona", (1, "N"), (2, "N")),
        consumo=records(READING_COLUMNS, *rows),
    )
    assert result(marina.zone_consumption, source) == to_multiset(
        [("N", "01-2024", 2, 14, 26, 20.0, 1), (None, "01-2024", 1, 15, 5, 20.0, 0)]
    )

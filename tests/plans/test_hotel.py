from datetime import date
from decimal import Decimal

import pytest

from monthfold.plans.hotel import billing, points, reports
from monthfold.plans.monthly import read_latest_detail
from monthfold.settings import INLINE_CODES
from tests.support import (
    to_multiset,
    bands,
    codes,
    read_store_contents,
    create_df,
    files_in_other_buckets,
    records,
    unreadable,
)

AUGUST = date(2023, 8, 1)
SEPTEMBER = date(2023, 9, 1)

HOTEL = {
    "huesped": records(
        "id_huesped nom_huesped appat_huesped apmat_huesped id_agencia tours consumos",
        (1, "A", "B", "C", "7", [("1", 2)], [405]),
        (2, "D", None, "F", None, None, []),
    ),
    "reserva": records(
        "id_reserva id_huesped ingreso estadia habitaciones",
        (1, 1, date(2023, 7, 30), 3, ["1"]),
        (2, 2, date(2023, 8, 5), 1, ["1", "unknown"]),
        (3, 2, date(2023, 8, 10), 2, ["1"]),
        (4, 1, date(2023, 8, 30), 2, ["1"]),
        (5, 1, date(2023, 8, 1), 2**62, ["1"]),
    ),
    "catalogo": [
        *codes("habitacion", "valor valor_minibar", ("1", 100, 10)),
        *codes("agencia", "nombre", ("7", "VIAJES ALBERTI")),
        *codes("tour", "valor", ("1", 45)),
    ],
}
BANDS = bands("tramos_consumos", "tasa", (0, 100, None), (101, 1000, Decimal("0.05")))


@pytest.fixture
def source(extracts):
    return extracts(tramo=BANDS, **HOTEL)


@pytest.fixture
def no_band_for_zero(extracts):
    return extracts(tramo=BANDS[1:], **HOTEL)


@pytest.mark.parametrize("inline_codes", [0, 256])
def test_monthly_run_matches_hand_calculated_values(
    source, store, any_size, configure, inline_codes
):
    configure({INLINE_CODES.key: inline_codes})
    assert billing.run(source, store, 840, "08/2023").published

    assert to_multiset(store.read("detail"), *billing.BILL_COLUMNS) == to_multiset(
        [
            (
                1,
                3,
                "A B C",
                "VIAJES ALBERTI",
                277200,
                340200,
                75600,
                693000,
                16800,
                69720,
                606480,
            ),
            (2, 1, "D  F", "NO POSEE AGENCIA", 92400, 0, 0, 92400, 0, 0, 92400),
            (2, 2, "D  F", "NO POSEE AGENCIA", 184800, 0, 0, 184800, 0, 0, 184800),
        ]
    )
    assert to_multiset(store.read("points"), "id_huesped", "points") == to_multiset(
        [(1, 910), (2, 139), (2, 277)]
    )
    assert to_multiset(store.read("errors"), "id_huesped", "routine", "status") == {
        (2, "FN_AGENCIA", "NO_DATA_FOUND"): 2,
        (2, "FN_CONSUMOS", "NO_DATA_FOUND"): 2,
    }


def test_missing_consumption_band_preserves_previous_run(
    source, no_band_for_zero, store, caplog
):
    billing.run(source, store, 840, "09/2023")
    before = read_store_contents(store)

    run = billing.run(no_band_for_zero, store, 840, "08/2023")

    assert (
        not run.published
        and run.problem.startswith("2 row(s)")
        and run.problem in caplog.text
    )
    assert to_multiset(run.detail, "total") == {(606480,): 1, (None,): 2}
    assert read_store_contents(store) == before and store.superseded() == []


def test_withheld_month_is_published_after_bands_are_fixed(
    source, no_band_for_zero, store
):
    assert billing.backfill(no_band_for_zero, store, 840) == [AUGUST]
    for table in ("detail", "points"):
        assert to_multiset(store.read(table), "month_start") == {(SEPTEMBER,): 1}
    assert to_multiset(read_latest_detail(store), "month_start") == {
        (AUGUST,): 3,
        (SEPTEMBER,): 1,
    }

    assert billing.backfill(source, store, 840) == []
    assert to_multiset(store.read("points"), "month_start") == {
        (AUGUST,): 3,
        (SEPTEMBER,): 1,
    }
    assert store.read("withheld").isEmpty()


def test_failed_rerun_preserves_published_month(source, no_band_for_zero, store):
    billing.backfill(source, store, 840)
    before = read_store_contents(store, "detail", "points", "errors")
    assert billing.backfill(no_band_for_zero, store, 840, [AUGUST], rerun=True) == [
        AUGUST
    ]
    assert read_store_contents(store, "detail", "points", "errors") == before


def test_reports_handle_out_of_range_stay_length(source):
    nightly_df = reports.summarize_rooms_by_night(source)
    assert to_multiset(nightly_df, "rooms", "revenue") == {(1, 110): 3 + 1 + 2 + 2}
    monthly_df = reports.estimate_distinct_guests(source.table("reserva"))
    assert to_multiset(monthly_df) == to_multiset(
        [(AUGUST, 3, 2, 2), (SEPTEMBER, 1, 1, 2)]
    )


def test_audit_covers_all_reservations_and_reports_missing_checkout(
    source, store, caplog
):
    billing.backfill(source, store, 840)
    assert "1 reservation(s) have no checkout" in caplog.text
    assert to_multiset(reports.audit_reservations(source, 840)) == to_multiset(
        [
            (1, AUGUST, "OK", 277200),
            (2, AUGUST, "MISPRICED", 92400),
            (3, AUGUST, "OK", 184800),
            (4, SEPTEMBER, "OK", 184800),
            (5, None, "NO_CHECKOUT", None),
        ]
    )


def test_points_merge_aggregates_per_guest_and_is_idempotent(source, store):
    points_df = points.loyalty_points(billing.bill_guests(source, [AUGUST], 840))
    for _ in range(2):
        merged_df = points.merge_guest_points(store, points_df)
        assert to_multiset(merged_df) == to_multiset(
            [(1, "A B C", 1, 606480, 910), (2, "D  F", 2, 277200, 416)]
        )


def test_points_merge_reads_only_affected_buckets_and_detects_duplicates(spark, store):
    def create_points_df(*guest_ids):
        schema = "id_huesped bigint, name string, total decimal(28,2), points bigint"
        return create_df(
            spark,
            schema,
            [(guest_id, "A", 1000, len(guest_ids)) for guest_id in guest_ids],
        )

    points.merge_guest_points(store, create_points_df(*range(50)))
    with unreadable(files_in_other_buckets(store, points.POINTS_BY_GUEST, 7)):
        points.merge_guest_points(store, create_points_df(7))
    merged_df = store.read(points.GUEST_POINTS)
    assert to_multiset(merged_df, "points") == {(50,): 49, (1,): 1}

    store.replace(points.GUEST_POINTS, merged_df.union(merged_df))
    with pytest.raises(ValueError, match="holds a guest twice"):
        points.merge_guest_points(store, create_points_df(7))

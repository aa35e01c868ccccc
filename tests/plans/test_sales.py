from datetime import date, datetime
from decimal import Decimal
from unittest.mock import Mock

import pytest

from monthfold import OrderBook, Store
from monthfold.operators import skew
from monthfold.plans.sales import commissions, reports, stores
from monthfold.settings import TASK_BYTES
from monthfold.sources import order_book
from tests.cases import STATIC_TABLES, ORDERS
from tests.support import (
    to_multiset,
    read_store_contents,
    list_table_files,
    create_df,
    max_task_row_share,
)

JUNE, JULY = date(2023, 6, 1), date(2023, 7, 1)


@pytest.fixture
def source(extracts):
    return extracts(orden=ORDERS, **STATIC_TABLES)


def test_monthly_run_matches_hand_calculated_values(source, store, any_size):
    assert commissions.run(source, store, "062023").published

    detail_df = store.read("detail")
    assert to_multiset(
        detail_df, "id_orden", "store", "allowance", "commission", "total"
    ) == to_multiset(
        [
            (100, "Main St 1", 501, 200, 701),
            (101, "Main St 1", 0, 600, 600),
            (102, "NO HAY TIENDA REGISTRADA", 0, None, None),
        ]
    )
    assert to_multiset(store.read("totals")) == to_multiset(
        [(JUNE, "1-9", 2, 1301, 1301), (JUNE, "2-7", 1, None, 0)]
    )
    assert to_multiset(
        store.read("errors"), "id_orden", "routine", "status"
    ) == to_multiset(
        [(101, "PKG_ASIG", "NO_DATA_FOUND"), (102, "FN_TIENDA", "NO_DATA_FOUND")]
    )


def test_duplicate_status_code_duplicates_order_at_default_rate(extracts, store):
    tables = {
        **STATIC_TABLES,
        "catalogo": STATIC_TABLES["catalogo"] + STATIC_TABLES["catalogo"][:1],
    }
    commissions.run(extracts(orden=ORDERS[:1], **tables), store, "062023")
    assert to_multiset(store.read("detail"), "commission") == {(300,): 2}
    assert to_multiset(store.read("errors"), "routine", "status") == {
        ("FN_PCT_COM", "TOO_MANY_ROWS"): 2
    }


def test_rerun_adds_no_rows_and_empty_month_clears_tables(source, store):
    counts = []
    for period in ("062023", "062023", "011990"):
        commissions.run(source, store, period)
        counts.append([rows.total() for rows in read_store_contents(store).values()])
    assert counts == [[3, 2, 2], [3, 2, 2], [0, 0, 0]]


def test_interrupted_backfill_resumes_from_first_incomplete_month(
    spark, source, store, tmp_path
):
    passes = []

    def fail_on_second_pass(months):
        passes.append(months)
        if len(passes) == 2:
            raise InterruptedError
        return commissions.price_months(source, months)

    with pytest.raises(InterruptedError):
        commissions.JOB.backfill(
            store, fail_on_second_pass, [JUNE, JULY], months_per_pass=1
        )
    commissions.JOB.backfill(
        store, fail_on_second_pass, [JUNE, JULY], months_per_pass=1
    )

    baseline_store = Store(spark, tmp_path / "uninterrupted")
    commissions.backfill(source, baseline_store)
    assert passes == [[JUNE], [JULY], [JULY]]
    assert read_store_contents(store) == read_store_contents(baseline_store)


def test_rerun_overwrites_only_requested_month(source, extracts, store):
    commissions.backfill(source, store)
    commissions.backfill(
        extracts(orden=ORDERS[:1], **STATIC_TABLES), store, [JUNE], rerun=True
    )
    assert to_multiset(store.read("detail"), "month_start", "id_orden") == to_multiset(
        [(JUNE, 100), (JULY, 103)]
    )
    assert store.read("errors").isEmpty()


def test_late_order_restates_only_affected_month_once(spark, source, store, tmp_path):
    book = OrderBook(Store(spark, tmp_path / "book"))
    restatements = []
    late_orders = [*ORDERS[:3], {"id_orden": 200}]
    for batch in (ORDERS[2:], late_orders, late_orders):
        book.add(create_df(spark, "orden", batch))
        months = commissions.restate_changed_months(source, book, store)
        restatements.append(
            (months, store.snapshot().table("detail").only([JULY]).parts)
        )

    assert [months for months, _ in restatements] == [[JUNE, JULY], [JUNE], []]
    assert len({july_parts for _, july_parts in restatements}) == 1
    assert to_multiset(store.read("detail"), "id_orden") == to_multiset(
        [(100,), (101,), (102,), (103,)]
    )
    assert (book.read().count(), book.store.read("undated").count()) == (5, 1)


def test_restatement_republishes_months_overwritten_by_another_run(
    source, extracts, store
):
    book = OrderBook(Store(store.spark, f"{store.path}-book"))
    stale_source = extracts(orden=ORDERS[:1], **STATIC_TABLES)
    book.add(source.table("orden"))
    commissions.restate_changed_months(source, book, store)
    expected = read_store_contents(store, "detail", "totals")

    commissions.run(stale_source, store, "062023")
    assert commissions.restate_changed_months(source, book, store) == [JUNE, JULY]
    commissions.backfill(stale_source, store, [JUNE], rerun=True)
    assert commissions.restate_changed_months(source, book, store) == [JUNE]
    assert read_store_contents(store, "detail", "totals") == expected


def test_handles_sentinel_dates_and_amounts(extracts, store):
    max_amount = Decimal("9999999999999999.99")
    orders = [
        {"id_orden": n, "fec_orden": order_ts, "id_empleado": 1, "subtotal": max_amount}
        for n, order_ts in enumerate([datetime.min, datetime.max])
    ]
    source = extracts(orden=orders, **STATIC_TABLES)
    commissions.backfill(source, store)
    assert to_multiset(store.read("detail"), "mes", "anno") == to_multiset(
        [("01", "0001"), ("12", "9999")]
    )
    quantiles_df = reports.estimate_subtotal_quantiles(source.table("orden"), [50])
    assert to_multiset(quantiles_df, "subtotal") == {(max_amount,): 2}


@pytest.mark.parametrize("step", ["0.01", "1000.05"])
def test_quantiles_return_actual_subtotals_beyond_double_precision(extracts, step):
    amounts = [Decimal("1234567890123456.05") + n * Decimal(step) for n in range(9)]
    orders = [
        ORDERS[0] | {"id_orden": n, "subtotal": amount}
        for n, amount in enumerate(amounts)
    ]
    source = extracts(orden=orders)
    quantiles_df = reports.estimate_subtotal_quantiles(
        source.table("orden"), [10, 25, 50, 75, 99]
    )
    assert to_multiset(quantiles_df, "subtotal") == to_multiset(
        [(amount,) for amount in amounts[::2]]
    )


def test_batch_is_applied_once_and_updates_only_existing_sellers(source, store):
    june_df, july_df = (
        commissions.price_months(source, [month]) for month in (JUNE, JULY)
    )
    commissions.add_to_seller_totals(store, july_df, "july", insert_missing=True)
    for _ in range(2):
        commissions.add_to_seller_totals(store, june_df, "june")
        assert store.read("totals").collect() == [("1-9", 3, 1651, 1651)]


def test_failed_store_lookup_preserves_published_table(source, extracts, store):
    assert stores.publish_orders_with_stores(
        extracts(orden=ORDERS[:3], **STATIC_TABLES), store
    ).published
    before = read_store_contents(store)

    run = stores.publish_orders_with_stores(source, store)

    assert "1 seller" in run.problem
    failed_df = run.detail.filter("status <> 'OK'")
    assert to_multiset(failed_df, "id_orden", "failed_lookup") == {(102, "STORE"): 1}
    assert read_store_contents(store) == before


def test_large_batch_is_written_in_small_tasks(extracts, store, configure, any_size):
    orders = [
        {"id_orden": n, "fec_orden": datetime(2023, 6 + n % 2, 9)} for n in range(2000)
    ]
    book, existing_files = OrderBook(store), set()
    configure({TASK_BYTES.key: 400})
    for batch in (orders[:1000] * 2, orders[500:]):
        assert book.add(extracts(orden=batch).table("orden")).count() == 1000
        assert (
            max_task_row_share(list_table_files(store, "orders") - existing_files) < 0.1
        )
        existing_files = list_table_files(store, "orders")
    assert to_multiset(book.read(), "id_orden") == to_multiset(
        [(n,) for n in range(2000)]
    )


def test_restatement_skips_hot_key_scan_of_order_book(
    spark, source, store, tmp_path, configure, monkeypatch
):
    overrides = [
        {"glosa": ""},
        {"subtotal": None},
        {"id_orden": None},
        {"id_empleado": None},
    ]
    book = OrderBook(Store(spark, tmp_path / "book"))
    book.add(
        create_df(
            spark, "orden", [*ORDERS, *(ORDERS[0] | override for override in overrides)]
        )
    )
    configure({TASK_BYTES.key: 400})
    monkeypatch.setattr(
        skew, "pieces_per_key", scan_spy := Mock(wraps=skew.pieces_per_key)
    )

    assert commissions.restate_changed_months(source, book, store) == [JUNE, JULY]

    assert to_multiset(store.read("detail"), "id_orden", "total") == to_multiset(
        [(100, 701), (100, None), (None, 701), (101, 600), (102, None), (103, 350)]
    )
    scan_spy.assert_not_called()


def test_batch_is_deduplicated_against_dated_and_undated_orders_in_one_join(
    spark, store, any_size, monkeypatch
):
    book = OrderBook(store)
    incomplete_orders = [{"id_orden": 200}, ORDERS[0] | {"id_orden": None}]
    book.add(create_df(spark, "orden", [*ORDERS, *incomplete_orders]))
    # Order 103 is stored in the July partition, which this batch does not touch.
    redated_order = ORDERS[0] | {"id_orden": 103}
    batch = [
        ORDERS[0],
        redated_order,
        *incomplete_orders,
        {"id_orden": 101},
        {"id_orden": 201},
    ]
    monkeypatch.setattr(order_book, "unseen", join_spy := Mock(wraps=order_book.unseen))

    added_df = book.add(create_df(spark, "orden", batch * 2))

    assert to_multiset(added_df, "id_orden") == to_multiset([(103,), (None,)])
    assert to_multiset(store.read("undated"), "id_orden") == to_multiset(
        [(200,), (201,)]
    )
    assert book.add(create_df(spark, "orden", [])).isEmpty()
    assert [call.args[1] is not None for call in join_spy.call_args_list] == [
        True,
        False,
    ]

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from monthfold.plans.payroll.rules import WITH_SALES
from monthfold.plans.sql_functions import catalog
from monthfold.plans.sql_functions.call_log import run_logged
from tests.cases import STATIC_TABLES, ORDERS
from tests.plans import test_hotel, test_payroll
from tests.support import to_multiset, bands, codes

RUN_DAY = date(2022, 7, 1)


@pytest.fixture
def select(spark):
    return lambda *calls: tuple(spark.sql(f"SELECT {', '.join(calls)}").first())


@pytest.fixture
def payroll(extracts):
    return extracts(tramo=test_payroll.BANDS, **test_payroll.PAYROLL)


def test_missing_sales_raise_under_v1_rules_and_return_zero_under_v2(payroll, select):
    catalog.register_payroll_functions(payroll, RUN_DAY, WITH_SALES)
    assert select("monthly_sales('A', '062022')", "tenure_rate('A')") == (
        1000000,
        Decimal("0.06"),
    )
    assert select("monthly_sales_call('C', '062022')") == (("FAILED", None),)
    for call in ("monthly_sales('C', '062022')", "sales_commission('C', '062022')"):
        with pytest.raises(PySparkException, match="A call of .* failed"):
            select(call)

    catalog.register_payroll_functions(payroll, RUN_DAY)
    assert select(
        "monthly_sales('C', '062022')", "sales_commission('C', '062022')"
    ) == (0, 0)


def test_unknown_employee_fails_entire_statement(spark, payroll, select):
    catalog.register_payroll_functions(payroll, RUN_DAY)
    assert select("tenure_rate_call('B')") == (("DEFAULTED", 0),)
    with pytest.raises(PySparkException, match="A call of tenure_rate failed"):
        spark.sql(
            "SELECT tenure_rate(col) FROM explode(array('A', 'nobody'))"
        ).collect()


def test_unregistered_month_raises_instead_of_returning_zero(payroll, select):
    catalog.register_payroll_functions(payroll, RUN_DAY, months=[date(2022, 6, 1)])
    with pytest.raises(PySparkException, match="not registered for the period 052022"):
        select("monthly_sales('C', '052022')")


def test_order_allowance_requires_matching_month_and_seller(extracts, select):
    catalog.register_sales_functions(extracts(orden=ORDERS, **STATIC_TABLES))
    arguments = [
        "'062023', 1, 100",
        "'072023', 1, 100",
        "'062023', 2, 100",
        "'062023', 1, NULL",
    ]
    assert select(*(f"order_allowance({args})" for args in arguments)) == (501, 0, 0, 0)


def test_guest_figures_matches_individual_functions(extracts, select):
    catalog.register_hotel_functions(
        extracts(tramo=test_hotel.BANDS, **test_hotel.HOTEL)
    )
    individual_results = select(
        "tour_charges(1)", "guest_consumption(1)", "consumption_discount(1)"
    )
    assert (individual_results,) == select("guest_figures(1)") == ((90, 405, 20),)
    assert select("guest_consumption_call(2)", "tour_charges(99)") == (
        ("DEFAULTED", 0),
        0,
    )


def test_run_logged_returns_defaults_and_logs_each_failure_once(spark, extracts, store):
    duplicate_codes = codes("tienda", "nombre", ("20", "Here"), ("20", "There"))
    bands_without_zero = bands(
        "porcentaje_asignacion_orden", "tasa", (1, 20000, Decimal("0.05"))
    )
    source = extracts(
        orden=ORDERS,
        catalogo=STATIC_TABLES["catalogo"] + duplicate_codes,
        tramo=bands_without_zero,
    )
    catalog.register_sales_functions(source, traced=True)

    allowances_sql = (
        "SELECT id, order_allowance(:period, 1, id) AS allowance FROM {ids}"
    )
    allowances_df = run_logged(
        store, allowances_sql, "id", {"period": "062023"}, ids=spark.range(99, 102)
    )
    assert (
        to_multiset(allowances_df)
        == to_multiset(allowances_df)
        == to_multiset([(99, 0), (100, 501), (101, 0)])
    )
    initial_entries = {*store.read("fallbacks").collect()}
    addresses_sql = (
        "SELECT pos, store_address(col) FROM posexplode(array('10', '20', NULL))"
    )
    addresses = [
        address
        for _, address in sorted(run_logged(store, addresses_sql, "pos").collect())
    ]
    assert addresses == ["Main St 1", *["NO HAY TIENDA REGISTRADA"] * 2]

    fallbacks_df = store.read("fallbacks")
    assert to_multiset(
        fallbacks_df, "statement", "routine", "subject_id", "status"
    ) == {
        (1, "PKG_ASIG", 99, "NO_DATA_FOUND"): 2,
        (1, "PKG_ASIG", 101, "NO_DATA_FOUND"): 1,
        (2, "FN_TIENDA", 1, "TOO_MANY_ROWS"): 1,
        (2, "FN_TIENDA", 2, "NO_DATA_FOUND"): 1,
    }
    entries = sorted(fallbacks_df.collect())
    assert [entry.error_id for entry in entries] == [1, 2, 3, 4, 5] and {
        *entries[:3]
    } == initial_entries


def test_failed_or_untraced_statement_leaves_store_unchanged(payroll, store):
    catalog.register_payroll_functions(payroll, RUN_DAY)
    with pytest.raises(ValueError, match="registered as traced"):
        run_logged(store, "SELECT 1 AS id, tenure_rate('B') AS rate", "id")
    catalog.register_payroll_functions(payroll, RUN_DAY, traced=True)
    with pytest.raises(PySparkException, match="DATATYPE_MISMATCH"):
        run_logged(store, "SELECT 1 AS id, 100 * tenure_rate('B') AS rate", "id")
    with pytest.raises(PySparkException, match="A call of tenure_rate failed"):
        run_logged(
            store, "SELECT 1 AS id, tenure_rate('B') AS a, tenure_rate('?') AS b", "id"
        )
    assert store.snapshot().number == 0 and not store.superseded()

"""Test approximate results and forecasts against error bounds and held-out months."""

import math
from bisect import bisect_left, bisect_right
from datetime import date, datetime
from decimal import Decimal
from itertools import combinations, pairwise
from statistics import fmean, pvariance

import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from monthfold import Extracts
from monthfold.plans.hotel.queries import distinct_guests_by_month
from monthfold.plans.marina import band_fit, estimates
from monthfold.plans.marina import queries as marina
from monthfold.plans.marina.sql import READINGS
from monthfold.plans.sales import forecast
from monthfold.plans.sales.queries import order_amount_quantiles, seller_sales_forecast
from monthfold.plans.sales.sql import ORDERS
from monthfold.plans.seasons import forecast_seasonal
from tests.awkward import generate_edge_case_tables
from tests.cases import READING_COLUMNS
from tests.support import assert_matches_sql, to_multiset, create_df, records, run_sql


def test_subtotal_quantiles_have_rank_error_within_half_percent(spark, folder):
    sql = f"""SELECT date_trunc('month', fec_orden)::DATE, list(subtotal ORDER BY subtotal)
              FROM {ORDERS} WHERE fec_orden IS NOT NULL AND subtotal IS NOT NULL GROUP BY ALL"""
    subtotals_by_month = dict(run_sql(folder, sql)[1])
    rows = order_amount_quantiles(spark, folder).collect()

    assert len(rows) == 6 * len(subtotals_by_month)
    for month, percentile, count, subtotal in rows:
        values = subtotals_by_month[month]
        quantile = percentile / 100
        assert count == len(values) and subtotal in values
        assert bisect_left(values, subtotal) <= (quantile + 0.005) * count + 1
        assert bisect_right(values, subtotal) >= (quantile - 0.005) * count - 1


def test_distinct_guest_counts_are_within_five_percent(spark, folder):
    sql = """SELECT date_trunc('month', ingreso + estadia::INT)::DATE AS m, list(id_huesped)
             FROM reserva WHERE m IS NOT NULL AND id_huesped IS NOT NULL GROUP BY ALL ORDER BY m"""
    rows = sorted(distinct_guests_by_month(spark, folder).collect())
    seen = set()
    for row, (month, guests) in zip(rows, run_sql(folder, sql)[1], strict=True):
        seen.update(guests)
        assert row[:2] == (month, len(guests))
        assert row[2:] == pytest.approx((len(set(guests)), len(seen)), rel=0.05, abs=2)


def test_forecast_applies_seasonality_and_trend():
    series = {date(2022, 6, 1): 10, date(2022, 7, 1): 4, date(2023, 6, 1): 11}
    assert forecast_seasonal(series, date(2023, 7, 1)) == 5
    assert forecast_seasonal(series, date(2023, 9, 1)) == 11
    assert forecast_seasonal({}, date(2023, 7, 1)) == 0


def monthly_sales_sql(month):
    return f"""SELECT id_empleado, (SELECT coalesce(sum(monto_total_boleta), 0) FROM {ORDERS} o
                   WHERE o.id_empleado = e.id_empleado
                   AND date_trunc('month', fec_orden) = '{month}') AS actual FROM empleado e"""


@pytest.mark.parametrize("held_out", [5, 6, 7])
def test_forecast_outperforms_naive_baseline(spark, sample_dir, held_out):
    last_month = dict(
        run_sql(sample_dir, monthly_sales_sql(date(2023, held_out - 1, 1)))[1]
    )
    source = Extracts(spark, sample_dir)
    rows = forecast.forecast_against_actual(source, date(2023, held_out, 1)).collect()
    mae = fmean(abs(float(row.actual) - row.forecast) for row in rows)
    assert mae <= 0.9 * fmean(
        abs(row.actual - last_month[row.id_empleado]) for row in rows
    )


def test_every_employee_has_finite_forecast(spark, folder):
    forecast_df = seller_sales_forecast(spark, folder)
    assert_matches_sql(
        forecast_df.drop("forecast"), folder, monthly_sales_sql(date(2023, 7, 1))
    )
    assert all(math.isfinite(row.forecast) for row in forecast_df.collect())


def test_future_orders_do_not_affect_forecast(spark):
    orders = generate_edge_case_tables(seed=3)["orden"]
    cutoff = datetime(2023, 7, 1)
    past_orders = [
        row for row in orders if row["fec_orden"] and row["fec_orden"] < cutoff
    ]
    with_future, without_future = (
        to_multiset(
            forecast.forecast_sales(create_df(spark, "orden", rows), cutoff.date())
        )
        for rows in (orders, past_orders)
    )
    assert with_future == without_future


def test_reading_estimates_halve_median_baseline_error(spark, sample_dir):
    sql = f"""SELECT median(used) FROM {READINGS} WHERE regexp_full_match(periodo, '..-....')
              AND try_strptime(periodo, '%m-%Y') < '2024-03-01'"""
    [(median,)] = run_sql(sample_dir, sql)[1]
    rows = marina.reading_estimates(spark, sample_dir).collect()
    mae = fmean(abs(float(row.actual) - row.estimate) for row in rows)
    assert mae <= 0.5 * fmean(abs(row.actual - median) for row in rows)


def test_readings_and_unread_berths_have_finite_non_negative_estimates(spark, folder):
    march_sql = f"FROM {READINGS} WHERE periodo = '03-2024'"
    expected = {
        marina.reading_estimates: f"SELECT id_lectura, numero_amarre, used AS actual {march_sql}",
        marina.unread_berth_estimates: f"""
            SELECT numero_amarre, rut_socio FROM amarre
            WHERE rut_socio <> '' AND numero_amarre NOT IN (SELECT numero_amarre {march_sql})""",
    }
    for query, sql in expected.items():
        result_df = query(spark, folder)
        assert_matches_sql(result_df.drop("estimate"), folder, sql)
        assert all(0 <= row.estimate < math.inf for row in result_df.collect())


@pytest.mark.parametrize("use_from_march_on", [0, 100_000])
def test_estimates_ignore_outliers_and_data_from_target_month_onward(
    extracts, use_from_march_on
):
    baseline = {1: 100, 2: 100, 3: 400}
    history = [
        (n, period, usage)
        for n, usage in baseline.items()
        for period in ("01-2024", "02-2024")
    ]
    history += [(1, "12-2023", 100), (2, "12-2023", 100), (3, "12-2023", 90_000)]
    held_out = [
        (n, p, use_from_march_on) for n in (1, 3, 4, 5) for p in ("03-2024", "04-2024")
    ]
    rows = [
        (i, n, "A", period, usage, 0)
        for i, (n, period, usage) in enumerate(history + held_out)
    ]
    source = extracts(
        consumo=records(READING_COLUMNS, *rows),
        amarre=records(
            "numero_amarre letra_zona", (1, "small"), (3, "large"), (4, "large")
        ),
    )
    result_df = estimates.estimate_readings(source, "03-2024").select(
        "numero_amarre", "estimate"
    )
    assert dict(result_df.collect()) == pytest.approx({1: 100, 3: 400, 4: 400, 5: 100})


@pytest.mark.parametrize("query", [seller_sales_forecast, marina.reading_estimates])
def test_estimates_are_identical_regardless_of_partitioning(
    spark, sample_dir, configure, query
):
    expected = set(query(spark, sample_dir).collect())
    configure(
        {
            "spark.sql.shuffle.partitions": 13,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    assert set(query(spark, sample_dir).collect()) == expected


def squared_error(groups):
    return sum(
        pvariance([math.log(value) for value in group]) * len(group) for group in groups
    )


@given(cents=st.lists(st.integers(-5, 40) | st.integers(1, 10**9), max_size=14))
@example(cents=[10**7 + step for step in (0, 1, 2, 50, 51, 52, 90, 91)] + [10**16])
@example(cents=[100, 2202640, 2202650, 2237000, 10**8])
@example(cents=[10**6, 10**6, 10**6 + 1])
def test_fitted_range_error_is_within_ten_percent_of_optimal(spark, cents):
    amounts = [Decimal(value) / 100 for value in cents]
    totals_df = create_df(
        spark, "total decimal(28,2)", [(amount,) for amount in amounts]
    )
    positive = sorted(amount for amount in amounts if amount > 0)

    fitted = sorted(band_fit.fit_ranges(totals_df, 4).collect())

    groups = [
        [value for value in positive if row.lowest <= value <= row.highest]
        for row in fitted
    ]
    assert len(fitted) == min(4, len(set(positive))) and sum(groups, []) == positive
    assert fitted == [(n, g[0], g[-1], len(g)) for n, g in enumerate(groups, start=1)]
    for split_points in combinations(range(1, len(positive)), 3):
        candidate_groups = [
            positive[a:b] for a, b in pairwise([0, *split_points, len(positive)])
        ]
        assert squared_error(groups) <= 1.1 * squared_error(candidate_groups)


def test_fitted_bands_cover_all_positive_monthly_totals(spark, folder):
    sql = f"SELECT sum(used) AS total FROM {READINGS} GROUP BY rut_socio, periodo HAVING total > 0"
    totals = [total for (total,) in run_sql(folder, sql)[1]]
    fitted_bands = sorted(marina.consumption_band_fit(spark, folder).collect())
    assert len(fitted_bands) == 4 and sum(band.totals for band in fitted_bands) == len(
        totals
    )
    for band in fitted_bands:
        assert band.totals == sum(
            band.lowest <= total <= band.highest for total in totals
        )

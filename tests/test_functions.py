from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from monthfold.functions import dates, labels, money, periods, text
from monthfold.functions.periods import PeriodStyle
from tests.support import create_df

X = "x"


@pytest.fixture
def check(spark):
    """Assert that an expression over column `x` returns the expected value for each input."""

    def assert_expression(data_type, expression, expected):
        df = create_df(spark, f"x {data_type}", [(value,) for value in expected])
        assert dict(df.select(X, expression).collect()) == expected

    return assert_expression


@given(
    st.lists(
        st.tuples(
            st.decimals(-(10**15), 10**15, places=2), st.decimals(-999, 999, places=6)
        ),
        min_size=20,
    )
)
def test_percentage_is_applied_exactly_and_rounded_once(spark, pairs):
    df = create_df(spark, "amount decimal(28,2), rate decimal(9,6)", pairs)
    result = money.apply_rate(F.col("amount"), money.percent_to_fraction(F.col("rate")))
    with localcontext(prec=60):
        for amount, rate, actual in df.select("*", result).collect():
            assert actual == (amount * rate / 100).quantize(1, ROUND_HALF_UP)


def test_apply_rate_rounds_half_away_from_zero(check):
    result = money.apply_rate(F.col(X), F.lit(Decimal("0.145")))
    check("decimal(18,2)", result, {100: 15, -100: -15, 300: 44, 10: 1, None: None})


def test_apply_rate_avoids_double_rounding(check):
    result = money.apply_rate(
        F.col(X), money.percent_to_fraction(F.lit(Decimal("50.505050")))
    )
    check("decimal(28,2)", result, {Decimal("0.99"): 0})


def test_strict_sum_propagates_nulls_and_sum_or_zero_ignores_them(spark):
    df = create_df(
        spark, "k int, x long", [(1, 2), (1, 3), (2, 2), (2, None), (3, None)]
    )
    sums_df = df.groupBy("k").agg(money.strict_sum(X), money.sum_or_zero(X))
    assert sorted(sums_df.collect()) == [(1, 5, 5), (2, None, 2), (3, None, 0)]


def test_net_total_propagates_nulls(spark):
    df = create_df(
        spark, "a int, b int, c int", [(5, 2, 1), (5, None, 1), (5, 2, None)]
    )
    totals_df = df.select(money.net_total(["a", "b"], ["c"]))
    assert [row[0] for row in totals_df.collect()] == [6, None, None]


def test_currency_conversion_keeps_cents(spark):
    df = create_df(spark, "a decimal(18,2), b decimal(18,2)", [(Decimal("1.25"), 7)])
    converted_df = money.convert_currency(df, ["a"], Decimal("840.2"))
    assert converted_df.collect() == [(Decimal("1050.25"), 7)]


@pytest.mark.parametrize(
    "style, period", list(zip(PeriodStyle, ["062023", "06/2023", "06-2023"]))
)
def test_period_style_round_trips(check, style, period):
    assert style.parse(period) == date(2023, 6, 1)
    check("date", style.to_text(F.col(X)), {date(2023, 6, 30): period})
    check("string", style.to_month(F.col(X)), {period: date(2023, 6, 1)})


@pytest.mark.parametrize(
    "period", ["2-2024", "13-2023", "00-2023", "02/2024", "02-2024\n", ""]
)
def test_malformed_periods_are_rejected(check, period):
    with pytest.raises(ValueError, match="MM-YYYY"):
        PeriodStyle.DASHED.parse(period)
    check("string", PeriodStyle.DASHED.to_month(F.col(X)), {period: None})


def test_in_months_uses_half_open_intervals(check):
    months = [date(2023, 12, 1), date(2024, 1, 1), date(2024, 3, 1)]
    expected = {
        datetime(2023, 11, 30, 23, 59, 59, 999999): False,
        datetime(2023, 12, 1): True,
        datetime(2024, 1, 31, 23, 59, 59, 999999): True,
        datetime(2024, 2, 1): False,
        datetime(2024, 3, 15): True,
        None: None,
    }
    check("timestamp_ntz", periods.in_months(F.col(X), months), expected)


def test_parse_date_accepts_only_valid_day_month_year_dates(check):
    valid = {
        "6-3-2011": date(2011, 3, 6),
        " 06-03-2011 ": date(2011, 3, 6),
        "1-1-0001": date.min,
    }
    invalid = [
        "29-2-2021",
        "1-1-0000",
        "3-8-17",
        "2018-03-17",
        "1-1-2020\n",
        "١-1-2020",
        "",
        None,
    ]
    check("string", dates.parse_date(F.col(X)), valid | dict.fromkeys(invalid))


def test_leap_day_shifted_to_non_leap_year_is_null(check):
    shifted_date = dates.same_day_years_ago(F.col(X), date(2024, 7, 1), 3)
    check(
        "date",
        shifted_date,
        {date(2020, 2, 29): None, date(2000, 10, 12): date(2021, 10, 12)},
    )


def test_add_days_returns_null_on_overflow(check):
    shifted_date = dates.add_days(F.lit(date(2023, 7, 30)), F.col(X))
    check("long", shifted_date, {3: date(2023, 8, 2), -30: date(2023, 6, 30)})
    check("long", shifted_date, {2**63 - 1: None, 2**32: None})


@pytest.mark.parametrize("zone", ["UTC", "America/Santiago", "Pacific/Kiritimati"])
def test_years_of_service_are_truncated_or_rounded_in_any_time_zone(
    check, configure, zone
):
    configure({"spark.sql.session.timeZone": zone})
    as_of = F.lit(date(2022, 7, 1))
    service_years = F.struct(
        dates.completed_years(F.col(X), as_of), dates.nearest_years(F.col(X), as_of)
    )
    expected = {
        date(2021, 7, 1): (1, 1),
        date(2021, 7, 2): (0, 1),
        date(2022, 1, 1): (0, 1),
        date(2022, 1, 2): (0, 0),
        date(2022, 12, 31): (0, 0),
        date(2023, 1, 1): (0, -1),
        date(2023, 7, 1): (-1, -1),
        None: (None, None),
    }
    check("date", service_years, expected)


def test_full_name_keeps_separators_for_null_parts(spark):
    df = create_df(
        spark, "a string, b string, c string", [("D", None, "F"), (None, None, None)]
    )
    assert df.select(text.full_name("a", "b", "c")).collect() == [("D  F",), ("  ",)]


def test_format_plain_number_strips_only_trailing_fractional_zeros(check):
    expected = ["795000", "400000.5", "100.05", "0", "-10"]
    check(
        "decimal(28,2)",
        text.format_plain_number(F.col(X)),
        {Decimal(n): n for n in expected},
    )
    check("long", text.format_plain_number(F.col(X)), {1000: "1000"})


def test_map_values_requires_exact_match(check):
    mapped = labels.map_values(F.col(X), {"A": 1, "B": 2}, default=0)
    check("string", mapped, {"A": 1, "B": 2, "a": 0, "A ": 0, None: 0})


def test_compare_label_treats_null_as_equal(check):
    label = labels.compare_label(
        F.col(X), F.lit(5), above="up", below="down", equal="same"
    )
    check("int", label, {6: "up", 4: "down", 5: "same", None: "same"})


def test_classify_returns_null_below_or_between_levels(check):
    levels = [labels.Level(4, 7, "low"), labels.Level(8, 9, "mid")]
    expected = {
        3: None,
        4: "low",
        7: "low",
        7.5: None,
        8: "mid",
        9: "mid",
        9.5: "top",
        None: None,
    }
    check("double", labels.classify(F.col(X), levels, beyond="top"), expected)

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from monthfold.operators.error_log import collect_lookup_errors
from monthfold.operators.lookups import (
    band_lookup,
    key_lookup,
    list_lookup,
    locate_in_bands,
)
from monthfold.settings import INLINE_BANDS, SEARCHED_BANDS
from tests.support import to_multiset, create_df, physical_plan

BAND_SCHEMA = "minimo decimal(18,2), maximo decimal(18,2), label string"


@pytest.fixture(params=["inline", "searched", "swept"])
def either_band_strategy(request, configure):
    if request.param != "inline":
        configure({INLINE_BANDS.key: -1})
    if request.param == "swept":
        configure({SEARCHED_BANDS.key: 0})


def test_key_lookup_requires_exactly_one_match(spark, any_size):
    entries = [("one", "found"), ("twice", "same"), ("twice", "same"), ("blank", None)]
    lookup_df = create_df(spark, "codigo string, name string", entries)
    codes = ["one", "twice", "blank", "One", None]
    df = create_df(spark, "code string", [(code,) for code in codes * 5])

    result_df = key_lookup(
        df, lookup_df, on="code", value="name", into="name", default="default"
    )

    expected = [
        ("one", "found", "OK"),
        ("twice", "default", "TOO_MANY_ROWS"),
        ("blank", None, "OK"),
        ("One", "default", "NO_DATA_FOUND"),
        (None, "default", "NO_DATA_FOUND"),
    ]
    assert to_multiset(result_df) == to_multiset(expected * 5)


def test_lookup_through_intermediate_table_fails_on_duplicate_key(spark, any_size):
    lookup_df = create_df(
        spark, "codigo string, rate int", [("own", 1), ("shared", 2), ("unused", 3)]
    )
    bridge_df = create_df(spark, "code string", [("own",), ("shared",), ("shared",)])
    df = lookup_df.selectExpr("codigo AS code")

    result_df = key_lookup(
        df, lookup_df, on="code", value="rate", into="r", default=0, through=bridge_df
    )

    assert to_multiset(result_df) == to_multiset(
        [
            ("own", 1, "OK"),
            ("shared", 0, "TOO_MANY_ROWS"),
            ("unused", 0, "NO_DATA_FOUND"),
        ]
    )


def test_list_lookup_requires_exactly_one_element(spark):
    df = create_df(
        spark, "items array<int>", [([7],), ([None],), ([7, 7],), ([],), (None,)]
    )
    result_df = list_lookup(df, "items", into="item", default=0).drop("items")
    expected = [
        (7, "OK"),
        (None, "OK"),
        (0, "TOO_MANY_ROWS"),
        *[(0, "NO_DATA_FOUND")] * 2,
    ]
    assert result_df.collect() == expected


def test_band_lookup_fails_in_gaps_and_overlaps(spark, either_band_strategy):
    bands_df = create_df(
        spark, BAND_SCHEMA, [(1, 3, "A"), (3, 5, "B"), (8, 10, "it's"), (20, 20, None)]
    )
    df = create_df(spark, "x long", [(x,) for x in (1, 5, 8, 20, 3, 0, 6, 11, None)])

    result_df = band_lookup(
        df, bands_df, on="x", value="label", into="label", default="?"
    )

    hits = [(1, "A", "OK"), (5, "B", "OK"), (8, "it's", "OK"), (20, None, "OK")]
    misses = [(x, "?", "NO_DATA_FOUND") for x in (0, 6, 11, None)]
    assert to_multiset(result_df) == to_multiset(
        [*hits, (3, "?", "TOO_MANY_ROWS"), *misses]
    )


@given(bounds=st.lists(st.tuples(st.integers(-4, 4), st.integers(-4, 4)), max_size=6))
def test_band_lookup_matches_linear_scan(spark, either_band_strategy, bounds):
    bands_df = create_df(
        spark, BAND_SCHEMA, [(low, high, f"{low}..{high}") for low, high in bounds]
    )
    values_df = spark.range(-10, 11).selectExpr("CAST(id / 2 AS DECIMAL(18,2)) AS x")

    located_df = locate_in_bands(values_df, bands_df, "x")
    rows = band_lookup(
        located_df, bands_df, on="x", value="label", into="match"
    ).collect()

    assert len(rows) == 21
    for row in rows:
        matching_labels = [
            f"{low}..{high}" for low, high in bounds if low <= row.x <= high
        ]
        assert row.matches == len(matching_labels)
        assert row.floor_edge == max(
            (low for low, _ in bounds if low <= row.x), default=None
        )
        assert row.match == (matching_labels[0] if len(matching_labels) == 1 else None)


def test_lookups_preserve_existing_columns(spark, either_band_strategy):
    df = create_df(spark, "match string, x int", [("mine", 2)])
    bands_df = create_df(spark, BAND_SCHEMA, [(1, 3, "A")])
    banded_df = band_lookup(df, bands_df, on="x", value="label", into="a")
    result_df = key_lookup(
        banded_df, bands_df, on="a", key="label", value="maximo", into="b"
    )
    assert result_df.columns == ["match", "x", "a", "a_status", "b", "b_status"]
    assert result_df.collect() == [("mine", 2, "A", "OK", 3, "OK")]


def test_small_band_table_avoids_join_and_shuffle(spark):
    bands_df = create_df(spark, BAND_SCHEMA, [(1, 3, "A")])
    plan = physical_plan(
        band_lookup(spark.range(9), bands_df, on="id", value="label", into="label")
    )
    assert "Join" not in plan and "Exchange" not in plan


def test_large_band_table_avoids_shuffle_and_matches_sweep_strategy(spark, configure):
    rng = random.Random(0)
    bounds = [
        (10 * n, 10 * n + rng.choice([-1, 0, 4, 9, 10, 25])) for n in range(10_000)
    ]
    bands_df = create_df(
        spark,
        BAND_SCHEMA,
        [(low, high, f"{low}..{high}") for low, high in bounds + bounds[:9]],
    )
    values_df = spark.range(-9, 201_000, 7).selectExpr(
        "CAST(nullif(id, 5) / 2 AS DECIMAL(18,2)) AS x"
    )

    def run_lookup():
        located_df = locate_in_bands(values_df, bands_df, "x")
        return band_lookup(located_df, bands_df, on="x", value="label", into="match")

    search_df = run_lookup()
    assert "Join" not in (plan := physical_plan(search_df)) and "Exchange" not in plan
    configure({SEARCHED_BANDS.key: 0})
    assert (
        to_multiset(search_df) == to_multiset(run_lookup())
        and len(to_multiset(search_df, "match_status")) == 3
    )


def test_error_log_has_one_entry_per_failed_lookup(spark):
    statuses = [
        (1, "OK", "OK"),
        (2, "OK", "NO_DATA_FOUND"),
        (3, "TOO_MANY_ROWS", "NO_DATA_FOUND"),
    ]
    df = create_df(spark, "id int, a_status string, b_status string", statuses)
    assert to_multiset(
        collect_lookup_errors(df, ["id"], {"a": "A", "b": "B"})
    ) == to_multiset(
        [
            (2, "B", "NO_DATA_FOUND"),
            (3, "A", "TOO_MANY_ROWS"),
            (3, "B", "NO_DATA_FOUND"),
        ]
    )

"""Lookups that require exactly one match.

A lookup fails on zero or multiple matches, even if the matches have the same value. A single
match with a null value succeeds. Each lookup preserves the row count and adds two columns: `into`
with the matched value or default, and `<into>_status` with the lookup status. The calling job
decides whether a failure is logged or blocks publication.
"""

import operator
from collections import defaultdict
from collections.abc import Callable
from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from monthfold.functions.literals import literal_array
from monthfold.functions.money import null_to_zero
from monthfold.operators.ordered import (
    add_row_numbers,
    previous,
    add_window_aggregates,
    total,
)
from monthfold.operators.skew import join_skewed
from monthfold.settings import INLINE_BANDS, SEARCHED_BANDS

OK = "OK"
NO_DATA_FOUND = "NO_DATA_FOUND"
TOO_MANY_ROWS = "TOO_MANY_ROWS"

# A boundary pairs a bound with the comparison satisfied by values before it. Bands are inclusive:
# a value is in a band when it is not < the lower bound and is <= the upper bound.
_Boundary = tuple[Decimal, str]
_LOWER, _UPPER = "<", "<="


def failed(lookup: str) -> Column:
    """Return a boolean column that is true where the lookup for the named column failed."""
    return F.col(f"{lookup}_status") != OK


def key_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    *,
    on: str,
    value: Column | str,
    into: str,
    key: str = "codigo",
    default: object = None,
    through: DataFrame | None = None,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Look up `value` in the row of `lookup_df` whose `key` equals the column `on`.

    If `through` is given, match against the join of `lookup_df` and `through`, where each joined
    row counts as a match. Per-key counts are multiplied to avoid materializing the row-level join.
    """
    lookup_by_key_df = lookup_df.groupBy(F.col(key).alias(on)).agg(
        F.count("*").alias("_matches"), F.max(value).alias("_match")
    )
    match_counts_df = lookup_by_key_df
    if through is not None:
        through_counts_df = through.groupBy(on).agg(F.count("*").alias("sharers"))
        match_counts_df = lookup_by_key_df.join(through_counts_df, on).select(
            on, (F.col("_matches") * F.col("sharers")).alias("_matches"), "_match"
        )
    joined_df = join_skewed(
        df,
        match_counts_df,
        [on],
        "left",
        keys_like=keys_like,
        no_larger_than=lookup_by_key_df,
    )
    return _resolve_matches(df, joined_df, into, default)


def list_lookup(
    df: DataFrame, array_col: str, *, into: str, default: object = None
) -> DataFrame:
    """Resolve a lookup from an array column of matches, requiring exactly one element."""
    matched_df = df.withColumns(
        {"_matches": F.size(array_col), "_match": F.get(array_col, 0)}
    )
    return _resolve_matches(df, matched_df, into, default)


def band_lookup(
    df: DataFrame,
    bands: DataFrame,
    *,
    on: str,
    value: Column | str,
    into: str,
    default: object = None,
) -> DataFrame:
    """Look up `value` in the band where `minimo <= on <= maximo`. Nulls match no band."""
    return _resolve_matches(df, _match_bands(df, bands, on, value), into, default)


def locate_in_bands(df: DataFrame, bands: DataFrame, on: str) -> DataFrame:
    """Match the column `on` against bands that may overlap or have gaps.

    Adds `floor_edge`, the greatest lower bound at or below the value, and `matches`, the number
    of bands that contain the value.
    """
    result_cols = [F.col(f"_{name}").alias(name) for name in ("floor_edge", "matches")]
    return _match_bands(df, bands, on, "minimo").select(*df.columns, *result_cols)


def _match_bands(
    df: DataFrame, bands: DataFrame, on: str, value: Column | str
) -> DataFrame:
    bands = bands.select("minimo", "maximo", value).toDF("minimo", "maximo", "_match")
    bands = bands.dropna(subset=["minimo", "maximo"])
    inline_limit, search_limit = (
        setting.of(df.sparkSession) for setting in (INLINE_BANDS, SEARCHED_BANDS)
    )
    band_rows = bands.take(max(inline_limit, search_limit) + 1)
    if len(band_rows) <= inline_limit:
        return _match_bands_inline(
            df, bands, band_rows, partial(_interval_index_by_case, on)
        )
    if len(band_rows) <= search_limit:
        return _match_bands_inline(
            df, bands, band_rows, partial(_interval_index_by_binary_search, on, bands)
        )
    return _match_by_sweep(df, bands, on)


def _match_bands_inline(
    df: DataFrame,
    bands: DataFrame,
    band_rows: list[Row],
    interval_index_fn: Callable[[list[_Boundary]], Column],
) -> DataFrame:
    """Match a bounded number of bands in a projection, avoiding a join or shuffle.

    The band boundaries split the number line into intervals, each with a precomputed result.
    Given the sorted boundaries, `interval_index_fn` returns the number that precede a row's value.
    """
    band_starts = defaultdict(dict)
    band_ends = defaultdict(list)
    for band_id, (low, high, match) in enumerate(band_rows):
        band_starts[low, _LOWER].update({band_id: match} if low <= high else {})
        band_ends[high, _UPPER].append(band_id)
    boundaries = sorted({*band_starts, *band_ends})
    active_bands = {}
    interval_results = [(0, None, None)]
    for boundary in boundaries:
        active_bands |= band_starts.get(boundary, {})
        for band_id in band_ends.get(boundary, ()):
            active_bands.pop(band_id, None)
        floor_edge = boundary[0] if boundary in band_starts else interval_results[-1][2]
        interval_results.append(
            (len(active_bands), next(reversed(active_bands.values()), None), floor_edge)
        )

    band_types = dict(bands.dtypes)
    result_types = {
        "_matches": "int",
        "_match": band_types["_match"],
        "_floor_edge": band_types["minimo"],
    }
    result_cols = {
        name: F.get(literal_array(values, dtype), "_stretch")
        for (name, dtype), values in zip(result_types.items(), zip(*interval_results))
    }
    return (
        df.withColumn("_stretch", interval_index_fn(boundaries))
        .withColumns(result_cols)
        .drop("_stretch")
    )


def _interval_index_by_case(on: str, cuts: list[_Boundary]) -> Column:
    """Find the interval index with a CASE expression that tests a few boundaries in order."""
    when_clauses = (
        f"WHEN `{on}` {op} {bound} THEN {index}"
        for index, (bound, op) in enumerate(cuts)
    )
    return F.expr(
        f"CASE WHEN `{on}` IS NULL THEN 0 {' '.join(when_clauses)} ELSE {len(cuts)} END"
    )


def _interval_index_by_binary_search(
    on: str, bands: DataFrame, cuts: list[_Boundary]
) -> Column:
    """Find the interval index by binary searching the lower and upper bounds separately."""

    def count_preceding_bounds(
        side: str, bound_col: str, precedes: Callable[[Column, Column], Column]
    ) -> Column:
        bounds = [bound for bound, bound_side in cuts if bound_side == side]
        sorted_bounds = literal_array(bounds, dict(bands.dtypes)[bound_col])
        steps = literal_array(
            [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "int"
        )

        def advance(count: Column, step: Column) -> Column:
            bound = F.get(sorted_bounds, count + step - 1)
            return F.when(precedes(bound, F.col(on)), count + step).otherwise(count)

        return F.aggregate(steps, F.lit(0), advance)

    return count_preceding_bounds(
        _LOWER, "minimo", operator.le
    ) + count_preceding_bounds(_UPPER, "maximo", operator.lt)


def _match_by_sweep(df: DataFrame, bands: DataFrame, on: str) -> DataFrame:
    """Match any number of bands with a sweep line over their bounds and the distinct values.

    The running count of band starts minus band ends gives each value's match count. The same
    running sum over band IDs gives the matching band's ID when there is exactly one match.
    """
    bands = add_row_numbers(bands, "band")
    weight = (F.col("minimo") <= F.col("maximo")).cast("long")

    def build_events(
        source_df: DataFrame,
        position_col: str,
        event_type: int,
        delta: Column,
        band_id: Column,
    ) -> DataFrame:
        return source_df.select(
            position_col, F.lit(event_type), delta, delta * band_id
        ).toDF("x", "turn", "step", "tag")

    start_event, query_event, end_event = range(3)
    sweep_df = add_window_aggregates(
        build_events(bands, "minimo", start_event, weight, F.col("band"))
        .union(
            build_events(
                df.select(on).dropna().distinct(), on, query_event, F.lit(0), F.lit(0)
            )
        )
        .union(build_events(bands, "maximo", end_event, -weight, F.col("band"))),
        key=[],
        order=["x", "turn"],
        _matches=total(F.col("step")),
        tags=total(F.col("tag")),
        _floor_edge=previous(F.when(F.col("turn") == start_event, F.col("x"))),
    )
    match_counts_df = sweep_df.filter(F.col("turn") == query_event).select(
        F.col("x").cast(df.schema[on].dataType).alias(on),
        F.col("_matches").cast("int"),
        F.when(F.col("_matches") == 1, F.col("tags")).alias("band"),
        F.col("_floor_edge").cast(bands.schema["minimo"].dataType),
    )
    matches_df = join_skewed(
        match_counts_df, bands.select("band", "_match"), ["band"], "left"
    ).drop("band")
    return join_skewed(df, matches_df, [on], "left").withColumn(
        "_matches", null_to_zero("_matches")
    )


def _resolve_matches(
    df: DataFrame, matched_df: DataFrame, into: str, default: object
) -> DataFrame:
    match_count = F.col("_matches")
    default_value = F.lit(default).cast(matched_df.schema["_match"].dataType)
    status = (
        F.when(match_count == 1, OK)
        .when(match_count > 1, TOO_MANY_ROWS)
        .otherwise(NO_DATA_FOUND)
    )
    resolved_value = F.when(match_count == 1, F.col("_match")).otherwise(default_value)
    result_cols = {into: resolved_value, f"{into}_status": status}
    return matched_df.withColumns(result_cols).select(
        *dict.fromkeys([*df.columns, *result_cols])
    )

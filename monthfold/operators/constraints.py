"""Primary key, not-null, length and foreign key constraints, which file formats do not enforce.

The `find_*` functions return violations. `check_constraints` assigns each row a load outcome.
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.functions.dates import parse_date
from monthfold.functions.text import empty_to_null
from monthfold.operators.ordered import add_window_aggregates, total
from monthfold.operators.skew import is_broadcastable, join_skewed
from monthfold.sources.scratch import materialize

LOADED = "LOADED"


@dataclass(frozen=True)
class Constraints:
    """The constraints that a table's rows must satisfy."""

    key: Sequence[str]
    required: Sequence[str] = ()
    widths: Mapping[str, int] = field(default_factory=dict)
    # Date columns ingested as day-month-year strings.
    days: Sequence[str] = ()
    # Maps each foreign key column to its parent table.
    parents: Mapping[str, str] = field(default_factory=dict)
    # Ordering column that determines which row came first among duplicates of a key.
    arrival: str | None = None


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each duplicated key with its `row_count`. Keys containing a null are ignored."""
    key_counts = (
        df.dropna(subset=[*key]).groupBy(*key).agg(F.count("*").alias("row_count"))
    )
    return key_counts.filter(F.col("row_count") > 1)


def find_orphan_keys(
    child: DataFrame, column: str, parent_keys: DataFrame
) -> DataFrame:
    """Return each orphaned foreign key as the string `missing_value`, with its `row_count`.

    Nulls and empty strings are allowed.
    """
    foreign_keys = empty_strings_to_null(child.select(column)).dropna()
    key_counts = foreign_keys.groupBy(column).agg(F.count("*").alias("row_count"))
    orphans = key_counts.join(parent_keys.toDF(column).distinct(), column, "left_anti")
    return orphans.select(
        F.col(column).cast("string").alias("missing_value"), "row_count"
    )


def find_missing_values(
    df: DataFrame, row_key: str, required: Sequence[str]
) -> DataFrame:
    """Return `row_key` and `column_name` for each required value that is null or empty."""
    null_flags = [F.col(name).isNull().alias(name) for name in required]
    incomplete = empty_strings_to_null(df).filter(
        _any_of(F.col(name).isNull() for name in required)
    )
    return (
        incomplete.unpivot(row_key, null_flags, "column_name", "gone")
        .filter("gone")
        .drop("gone")
    )


def find_overlong_values(
    df: DataFrame, row_key: str, widths: Mapping[str, int]
) -> DataFrame:
    """Report overlong strings with their declared width and actual length in code points."""
    length_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(width).alias("declared_width"),
            F.length(name).alias("actual_length"),
        )
        for name, width in widths.items()
    ]
    lengths = df.filter(_exceeds_max_length(widths)).select(
        row_key, F.inline(F.array(*length_structs))
    )
    return lengths.filter(F.col("actual_length") > F.col("declared_width"))


def empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns({name: empty_to_null(F.col(name)) for name in string_cols})


def check_constraints(
    df: DataFrame, rules: Constraints, parent_keys: Mapping[str, DataFrame]
) -> DataFrame:
    """Add an `outcome` column with the first rule each row violates, or `LOADED` if it is valid.

    Rules are evaluated in the order REQUIRED, WIDTH, DATE, ORPHAN, DUPLICATE, so a row rejected
    for another reason never causes a valid row to be marked as a duplicate. `parent_keys` maps
    each parent table to a single-column DataFrame of its distinct keys.
    """
    flagged = cleaned = empty_strings_to_null(df)
    for column, parent in rules.parents.items():
        flagged = _flag_orphans(
            flagged, cleaned.select(column), parent_keys[parent].toDF(column)
        )

    missing_required = _any_of(F.isnull(name) for name in (*rules.key, *rules.required))
    invalid_date = _any_of(
        F.isnotnull(name) & parse_date(F.col(name)).isNull() for name in rules.days
    )
    is_orphan = _any_of(F.col(f"_orphan_{name}") for name in rules.parents)
    violation = (
        F.when(missing_required, "REQUIRED")
        .when(_exceeds_max_length(rules.widths), "WIDTH")
        .when(invalid_date, "DATE")
        .when(is_orphan, "ORPHAN")
    )
    ranked = add_window_aggregates(
        flagged.select(*df.columns, violation.alias("_fault")),
        rules.key,
        ["_fault", *([rules.arrival] if rules.arrival else df.columns)],
        keys_like=cleaned,
        _rank=total(F.lit(1)),
    )
    outcome = F.coalesce(
        "_fault", F.when(F.col("_rank") > 1, "DUPLICATE"), F.lit(LOADED)
    )
    return ranked.select(*df.columns, outcome.alias("outcome"))


def _flag_orphans(
    df: DataFrame, foreign_keys: DataFrame, parent_keys: DataFrame
) -> DataFrame:
    [column] = parent_keys.columns
    if is_broadcastable(parent_keys):
        lookup = parent_keys
        is_orphan = F.isnotnull(column) & F.isnull("_listed")
    else:
        # Orphans are usually rare, so finding them first avoids shuffling `df` per foreign key.
        lookup = materialize(
            foreign_keys.dropna().distinct().join(parent_keys, column, "left_anti")
        )
        is_orphan = F.isnotnull("_listed")
    flagged_keys = lookup.withColumn("_listed", F.lit(True))
    joined = join_skewed(df, flagged_keys, [column], "left", keys_like=foreign_keys)
    return joined.withColumn(f"_orphan_{column}", is_orphan).drop("_listed")


def _exceeds_max_length(widths: Mapping[str, int]) -> Column:
    return _any_of(F.length(name) > width for name, width in widths.items())


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))

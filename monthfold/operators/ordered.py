"""Order-dependent operations that avoid moving a whole table or hot key into a single task.

Rows are range-partitioned into consecutive slices. Each slice is processed independently and then
adjusted using a summary of the preceding slices, which has one row per slice.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from monthfold.functions.literals import literal_array
from monthfold.operators.skew import pieces_per_key
from monthfold.sources.scratch import materialize

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


@dataclass(frozen=True)
class WindowAggregate:
    """A window aggregate computed over the ordered rows of each key.

    `across` aggregates the other rows of a window. It is also applied across a key's slices once
    `summary` has reduced each slice to one value. `finish` combines the current row's value with
    the within-slice and cross-slice results.
    """

    value: Column
    across: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column], Column]
    finish: Callable[[Column, Column, Column], Column]


def total(value: Column) -> WindowAggregate:
    """Build a running sum that includes the current row and is null until the first non-null value."""

    def sum_terms(*terms: Column) -> Column:
        current, within_slice, cross_slice = (
            F.coalesce(term, F.lit(0)) for term in terms
        )
        return F.when(
            F.coalesce(*terms).isNotNull(), current + within_slice + cross_slice
        )

    return WindowAggregate(
        value,
        lambda v, window: F.sum(v).over(_preceding_rows_frame(window)),
        F.sum,
        sum_terms,
    )


def lowest(value: Column) -> WindowAggregate:
    """Build a running minimum that includes the current row."""
    return WindowAggregate(
        value,
        lambda v, window: F.min(v).over(_preceding_rows_frame(window)),
        F.min,
        F.least,
    )


def previous(value: Column) -> WindowAggregate:
    """Build an aggregate that returns the last non-null value before the current row."""
    return WindowAggregate(
        value,
        lambda v, window: F.last(v, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        lambda v: F.max_by(v, F.when(v.isNotNull(), F.col("_place"))),
        lambda current, within_slice, cross_slice: F.coalesce(
            within_slice, cross_slice
        ),
    )


def lead_value(value: Column) -> WindowAggregate:
    """Build an aggregate that returns the next row's value. Only a key's first value may be null."""
    return WindowAggregate(
        value,
        lambda v, window: F.lead(v).over(window),
        lambda v: F.min_by(v, "_place"),
        lambda current, within_slice, cross_slice: F.coalesce(
            within_slice, cross_slice
        ),
    )


def add_window_aggregates(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    *,
    keys_like: DataFrame | None = None,
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add one column per aggregate, computed over each key's rows in ascending order, nulls first.

    Non-skewed keys use a regular window. Hot keys are range-partitioned, as is the whole table when
    `key` is empty. `keys_like` is a cheaper DataFrame to sample for hot keys.
    """
    values_df = rows.withColumns(
        {f"_own_{name}": agg.value for name, agg in aggregates.items()}
    )
    if not key:
        result_df = _aggregate_sliced(values_df, key, order, aggregates)
    elif (
        num_splits := pieces_per_key(rows if keys_like is None else keys_like, key)
    ) is None:
        result_df = _aggregate_unsliced(values_df, key, order, aggregates)
    else:
        regular_df = _aggregate_unsliced(
            values_df.filter(num_splits == 1), key, order, aggregates
        )
        skewed_df = _aggregate_sliced(
            values_df.filter(num_splits > 1), key, order, aggregates
        )
        result_df = regular_df.unionByName(skewed_df.select(*regular_df.columns))
    return result_df.select(*rows.columns, *aggregates)


def add_row_numbers(
    rows: DataFrame,
    into: str,
    order: Sequence[Column | str] = (),
    start: int = 1,
    step: int = 1,
) -> DataFrame:
    """Prepend a column of gapless row numbers: `start`, `start + step` and so on.

    Rows are numbered by `order`. If it is empty, the order is arbitrary and no shuffle is needed.
    """
    indexed_df = _place(_range_partition_and_sort(rows, order) if order else rows)
    # Collects only one count per task that wrote a slice.
    slice_sizes = dict(indexed_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (slice_sizes.get(i, 0) for i in range(max(slice_sizes, default=0))), initial=0
    )
    global_index = literal_array([*offsets], "bigint")[F.col("_slice")] + F.col(
        "_place"
    )
    return indexed_df.select((start + step * global_index).alias(into), *rows.columns)


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _range_partition_and_sort(
    rows: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    # Break ties by source partition ID so that long runs of equal rows can also be split.
    sort_cols = [*order, "_origin"]
    partitioned_df = rows.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(*sort_cols)
    return partitioned_df.sortWithinPartitions(*sort_cols).drop("_origin")


def _place(rows: DataFrame) -> DataFrame:
    """Materialize each row's partition ID and row index so they stay stable after executor loss."""
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return materialize(
        rows.withColumns({"_slice": F.spark_partition_id(), "_place": row_index})
    )


def _aggregate_unsliced(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, WindowAggregate],
) -> DataFrame:
    window = Window.partitionBy(*key).orderBy(*order)
    return _finalize_aggregates(rows, window, aggregates, lambda name: F.lit(None))


def _aggregate_sliced(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    aggregates: dict[str, WindowAggregate],
) -> DataFrame:
    group_key = F.struct(*key) if key else F.lit(True)
    indexed_df = _place(
        _range_partition_and_sort(rows, [*key, *order]).withColumn("_group", group_key)
    )
    summaries_df = indexed_df.groupBy("_group", "_slice").agg(
        *(
            agg.summary(F.col(f"_own_{name}")).alias(name)
            for name, agg in aggregates.items()
        )
    )
    cross_slice_window = Window.partitionBy("_group").orderBy("_slice")
    cross_slice_df = summaries_df.select(
        "_group",
        "_slice",
        *(
            agg.across(F.col(name), cross_slice_window).alias(f"_far_{name}")
            for name, agg in aggregates.items()
        ),
    )
    # Safe to broadcast: rows are sorted by key, so the summary count is at most slices plus hot keys.
    joined_df = indexed_df.join(F.broadcast(cross_slice_df), ["_group", "_slice"])
    window = Window.partitionBy("_group", "_slice").orderBy("_place")
    return _finalize_aggregates(
        joined_df, window, aggregates, lambda name: F.col(f"_far_{name}")
    )


def _finalize_aggregates(
    rows: DataFrame,
    window: WindowSpec,
    aggregates: dict[str, WindowAggregate],
    get_cross_slice: Callable[[str], Column],
) -> DataFrame:
    result_cols = {}
    for name, agg in aggregates.items():
        current = F.col(f"_own_{name}")
        result_cols[name] = agg.finish(
            current, agg.across(current, window), get_cross_slice(name)
        )
    return rows.withColumns(result_cols)

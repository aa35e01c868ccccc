import random

import pytest
from pyspark.sql import functions as F

from monthfold.operators.asof import as_of_join
from monthfold.operators.ordered import (
    lead_value,
    lowest,
    add_row_numbers,
    previous,
    add_window_aggregates,
    total,
)
from monthfold.settings import HOT_KEY_ROWS
from tests.support import to_multiset, create_df, physical_plan


@pytest.fixture
def events():
    """Return (key, unique position, value) rows with long runs of null values on the hot key."""
    rng = random.Random(3)
    keys = ["hot"] * 8 + [None] * 3 + [*"abcde"]
    rows = [(rng.choice(keys), n, rng.choice([None, -2, 1, 5])) for n in range(200)]
    rows = [
        (key, n, None if n < 30 or 70 < n < 150 else value) for key, n, value in rows
    ]
    return rng.sample([*rows, ("alone", 200, 4)], 201)


def reference_running_aggregates(events, same_key):
    for key, position, value in events:
        partition = sorted((n, v) for k, n, v in events if same_key(k, key))
        preceding_values = [v for n, v in partition if n < position and v is not None]
        frame_values = preceding_values + [value] * (value is not None)
        yield (
            *(key, position, value),
            sum(frame_values) if frame_values else None,
            min(frame_values, default=None),
            preceding_values[-1] if preceding_values else None,
            next((n for n, _ in partition if n > position), None),
        )


@pytest.mark.parametrize("key", [["key"], []], ids=["per key", "whole table"])
def test_window_aggregates_match_reference(spark, events, any_size, key):
    value = F.col("value")
    result_df = add_window_aggregates(
        create_df(spark, "key string, position int, value long", events),
        key,
        ["position"],
        sum=total(value),
        least=lowest(value),
        last=previous(value),
        next=lead_value(F.col("position")),
    )
    assert to_multiset(result_df) == to_multiset(
        list(reference_running_aggregates(events, lambda a, b: not key or a == b))
    )


def test_hot_key_with_identical_rows_is_split_across_partitions(
    spark, as_if_large, configure
):
    configure({HOT_KEY_ROWS.key: 50})
    duplicates_df = spark.range(4000, numPartitions=8).selectExpr(
        "'hot' AS key", "1 AS position"
    )
    ranked_df = add_window_aggregates(
        duplicates_df, ["key"], ["position"], rank=total(F.lit(1))
    )
    rows = ranked_df.select("rank", F.spark_partition_id().alias("task")).collect()
    assert sorted(row.rank for row in rows) == list(range(1, 4001))
    assert max(to_multiset([(row.task,) for row in rows]).values()) <= 2000


@pytest.mark.parametrize("partitions", [1, 5, 40])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(
    spark, any_size, partitions
):
    values = [None, *range(30)]
    df = create_df(spark, "x int", [(value,) for value in values]).repartition(
        partitions
    )
    numbered_df = add_row_numbers(
        df, "n", [F.col("x").desc_nulls_last()], start=100, step=10
    )
    assert to_multiset(numbered_df) == to_multiset(
        list(zip(range(100, 410, 10), reversed(values), strict=True))
    )
    assert "SinglePartition" not in physical_plan(numbered_df)


@pytest.mark.parametrize("count", [0, 3, 100])
def test_unordered_row_numbers_are_consecutive_with_empty_partitions(spark, count):
    numbered_df = add_row_numbers(spark.range(count, numPartitions=9), "n")
    assert sorted(row.n for row in numbered_df.collect()) == list(range(1, count + 1))


def test_as_of_join_matches_linear_scan_of_history(spark, any_size):
    rng = random.Random(5)
    keys = [1, 1, 1, 2, 3, None]
    times = [None, *range(8)]
    facts = [(n, rng.choice([4, *keys]), rng.choice(times)) for n in range(80)]
    history = [(rng.choice(keys), rng.choice(times), seq) for seq in range(25)]

    joined_df = as_of_join(
        create_df(spark, "id int, key int, at int", facts),
        create_df(spark, "key int, since int, seq int", history),
        key="key",
        at="at",
        since="since",
        tie="seq",
        into="state",
    )

    def get_state_as_of(key, at):
        versions = [
            row[1:] for row in history if row[0] == key and None not in (*row, at)
        ]
        return max((version for version in versions if version[0] <= at), default=None)

    assert to_multiset(joined_df) == to_multiset(
        [(n, key, at, get_state_as_of(key, at)) for n, key, at in facts]
    )

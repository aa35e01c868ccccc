import pytest
from pyspark.sql import functions as F

from monthfold.operators.keyed import filter_by_batch_keys, prefilter_by_keys, unseen
from monthfold.operators.pruning import (
    apply_bloom_filter,
    build_batch_range_filter,
    build_interval_filter,
)
from monthfold.operators.statements import classify_inserts
from monthfold.settings import BLOOM_BYTES, BROADCAST_BYTES
from monthfold.sources.scratch import materialize
from tests.support import to_multiset, create_df, physical_plan

KEY = ["berth", "period"]


@pytest.fixture
def readings(spark, configure):
    """Disable broadcast joins and return a factory that builds keyed DataFrames from ID ranges."""
    configure({BROADCAST_BYTES.key: -1, "spark.sql.autoBroadcastJoinThreshold": -1})
    columns = ["id div 12 AS berth", "string(id % 12) AS period", "id"]
    return lambda *range_args: materialize(
        spark.range(*range_args).selectExpr(*columns)
    )


@pytest.mark.parametrize(
    "values",
    [
        [],
        [None],
        [5],
        [-7, -1, 0, 1, None],
        [-(2**63), 0, 2**63 - 1],
        [n**3 for n in range(99)],
    ],
)
def test_range_filter_covers_all_non_null_values(spark, values):
    batch_df = create_df(spark, "seq bigint", [(value,) for value in values])
    assert to_multiset(
        batch_df.filter(build_batch_range_filter(batch_df, "seq"))
    ) == to_multiset(batch_df.dropna())


def test_range_filter_uses_separate_ranges_for_outliers(spark):
    batch_df = spark.range(99_000, 100_000).union(spark.range(17, 90_000, 30_000))
    assert (
        spark.range(200_000).filter(build_batch_range_filter(batch_df, "id")).count()
        == 1003
    )
    assert (
        spark.range(200_000)
        .filter(build_batch_range_filter(batch_df, "id", at_most=1))
        .count()
        == 99_983
    )


def test_interval_filter_merges_overlaps_then_smallest_gaps(spark):
    def get_covered_ids(max_intervals):
        intervals = [(40, 41), (0, 9), (2, 3), (9, 11), (15, 15), (40, 41)]
        filtered_df = spark.range(50).filter(
            build_interval_filter(F.col("id"), intervals, max_intervals)
        )
        return {row.id for row in filtered_df.collect()}

    assert get_covered_ids(16) == {*range(12), 15, 40, 41}
    assert get_covered_ids(2) == {*range(16), 40, 41}


def test_medium_batch_prefilters_candidates_before_shuffle(readings):
    stored_df = readings(200_000)
    batch_df = readings(100_000, 300_000, 20)
    candidates_df = prefilter_by_keys(stored_df, batch_df, KEY)
    ids = {row.id for row in candidates_df.collect()}
    assert ids >= {*range(100_000, 200_000, 20)} and len(ids) < 5000 + 600
    # The only shuffle is the one that builds the Bloom filter.
    assert "Exchange" not in physical_plan(candidates_df).split("BroadcastExchange")[0]


def test_results_match_with_large_small_and_no_bloom_filter(readings, configure):
    stored_df = readings(20_000)
    batch_df = readings(10_000, 30_000, 20)
    batch_df = batch_df.union(batch_df.withColumn("id", -F.col("id")))
    results = []
    candidate_counts = []
    for bloom_bytes in (2**20, 2**10, 2**6):
        configure({BLOOM_BYTES.key: bloom_bytes})
        matched_df = filter_by_batch_keys(stored_df, batch_df, KEY)
        new_df = unseen(batch_df, stored_df, KEY)
        results.append(
            [
                to_multiset(matched_df),
                to_multiset(new_df),
                to_multiset(classify_inserts(batch_df, stored_df, KEY, "id")),
            ]
        )
        candidate_counts.append(prefilter_by_keys(stored_df, batch_df, KEY).count())
    assert results[0] == results[1] == results[2]
    assert (
        500 <= candidate_counts[0] < candidate_counts[1] < candidate_counts[2] == 20_000
    )


def test_bloom_filter_handles_mixed_key_types_and_empty_key_set(spark):
    keys_df = spark.range(0, 1000, 10).select(F.col("id").cast("int"))
    assert to_multiset(apply_bloom_filter(spark.range(1000), keys_df)) >= to_multiset(
        keys_df
    )
    assert apply_bloom_filter(spark.range(1000), keys_df.limit(0)).isEmpty()

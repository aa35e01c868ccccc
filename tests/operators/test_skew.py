import pytest
from pyspark.sql import functions as F

from monthfold.operators.keyed import prefilter_by_keys, unseen
from monthfold.operators.skew import (
    deduplicate_rows,
    is_broadcastable,
    join_skewed,
    pieces_per_key,
    estimate_num_tasks,
)
from monthfold.settings import BROADCAST_BYTES, HOT_KEY_ROWS, TASK_BYTES
from tests.support import to_multiset, physical_plan


@pytest.fixture
def facts(spark):
    """Return 3,000 skewed rows: a third have key 7, and some have null or unmatched keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 10 <> 1 THEN id % 700 END AS key"
    return spark.range(3000, numPartitions=4).selectExpr("id", key_expr)


@pytest.fixture
def entities(spark):
    keys_df = spark.range(600).union(spark.range(7, 8))
    return keys_df.selectExpr("CAST(id AS INT) AS key", "concat('e', id) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(facts, entities, any_size, how):
    assert to_multiset(join_skewed(facts, entities, ["key"], how)) == to_multiset(
        facts.join(entities, "key", how)
    )


def test_skew_join_rejects_full_outer_join(facts, entities):
    with pytest.raises(ValueError, match="full"):
        join_skewed(facts, entities, ["key"], "full")


def test_broadcasts_only_tables_within_threshold(spark, facts, entities, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    assert is_broadcastable(entities) and not is_broadcastable(spark.range(10**10))
    assert "BroadcastHashJoin" in physical_plan(join_skewed(facts, entities, ["key"]))
    configure({BROADCAST_BYTES.key: 100})
    assert "Broadcast" not in physical_plan(join_skewed(facts, entities, ["key"]))


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["different", "copies"]
)
def test_hot_key_rows_are_distributed_across_partitions(
    facts, entities, as_if_large, columns
):
    joined_df = join_skewed(facts.select(*columns), entities, ["key"], "left_semi")
    key_partitions = joined_df.select("key", F.spark_partition_id()).collect()
    assert len({partition_id for key, partition_id in key_partitions if key == 7}) > 1


def test_salting_supports_map_columns(facts, entities, as_if_large):
    tagged_df = facts.withColumn("tags", F.create_map("id", "id"))
    assert (
        join_skewed(tagged_df, entities, ["key"]).count()
        == facts.join(entities, "key").count()
    )


def test_hot_keys_are_split_in_proportion_to_row_count(facts, configure):
    configure({HOT_KEY_ROWS.key: 50})
    num_splits = pieces_per_key(facts, ["key"])
    assert dict(facts.filter(num_splits > 1).select("key", num_splits).collect()) == {
        7: 21,
        None: 4,
    }
    configure({HOT_KEY_ROWS.key: 10_000})
    assert pieces_per_key(facts, ["key"]) is None


def test_small_batch_prefilters_large_table_before_shuffle(spark, configure):
    configure({BROADCAST_BYTES.key: 1000, "spark.sql.autoBroadcastJoinThreshold": -1})
    stored_df = spark.range(100_000)
    batch_df = spark.range(99_998, 100_002)
    assert "hashpartitioning" not in physical_plan(
        prefilter_by_keys(stored_df, batch_df, ["id"])
    )
    assert prefilter_by_keys(stored_df, batch_df, ["id"]).count() == 2
    assert to_multiset(unseen(batch_df, stored_df, ["id"])) == to_multiset(
        [(100_000,), (100_001,)]
    )


def test_task_count_scales_with_input_file_size(spark, facts, store, configure):
    stored_df = store.replace("facts", facts)
    assert estimate_num_tasks(stored_df) is None
    configure({TASK_BYTES.key: 1})
    assert estimate_num_tasks(
        stored_df.join(stored_df, "key")
    ) == 2 * estimate_num_tasks(stored_df)
    assert estimate_num_tasks(spark.createDataFrame([(1,)], "id int")) is None


def test_deduplication_uses_estimated_task_count(facts, store, configure, any_size):
    stored_df = store.replace("facts", facts.selectExpr("key", "id % 2 AS variant"))
    configure({TASK_BYTES.key: 500})
    deduplicated_df = deduplicate_rows(stored_df, ["key"])
    assert deduplicated_df.rdd.getNumPartitions() == estimate_num_tasks(stored_df)
    assert to_multiset(deduplicated_df) == to_multiset(stored_df.distinct())

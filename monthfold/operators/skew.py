"""Size estimation and hot-key handling shared by all skew-prone joins and windows."""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.functions.literals import literal_map
from monthfold.settings import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    SCATTERED_WRITE_TASKS,
    SHUFFLE_PARTITIONS,
    TASK_BYTES,
)

# Expected number of sampled rows for a key right at the hot-key threshold.
_HOT_KEY_SAMPLE_HITS = 50
# A key's splits are hash-partitioned; this many per partition gives an even distribution.
_SPLITS_PER_PARTITION = 4
# Spark's default size for a source without size statistics, such as a database.
_UNKNOWN_BYTES = 2**63 - 1


@dataclass(frozen=True)
class HotKeys:
    """Result of hot-key detection: `pieces` is the split count per key, or None if no key is hot.

    The result is also valid for any subset of the table's rows, so it can be reused across jobs.
    """

    pieces: Column | None = None


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, which is derived from source file sizes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size is within the broadcast threshold."""
    return estimate_size_bytes(rows) <= BROADCAST_BYTES.of(rows.sparkSession)


def estimate_num_tasks(rows: DataFrame) -> int | None:
    """Estimate the task count from source file sizes, or return None if Spark's default suffices.

    Adaptive query execution (AQE) sizes tasks by compressed input, coalescing down to one per core.
    Rows take many times that space in a hash table or sort, especially after joins widen them.
    """
    spark = rows.sparkSession
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    # Sum the leaf sizes, since the whole-plan estimate multiplies the sizes of joined tables.
    sources = map(leaves.apply, range(leaves.size()))
    sizes = (
        int(s.stats().sizeInBytes())
        for s in sources
        if s.nodeName() == "LogicalRelation"
    )
    tasks = math.ceil(
        sum(size for size in sizes if size < _UNKNOWN_BYTES) / TASK_BYTES.of(spark)
    )
    min_parallelism = min(
        spark.sparkContext.defaultParallelism, SHUFFLE_PARTITIONS.of(spark)
    )
    return tasks if tasks > min_parallelism else None


def pieces_per_key(rows: DataFrame, key: Sequence[str]) -> Column | None:
    """Return the split count for each row's key (1 unless it is hot), or None if no key is hot.

    Hot keys are detected by sampling. They only affect how rows are distributed across tasks, so
    misclassifying a key does not change any result.
    """
    threshold = HOT_KEY_ROWS.of(rows.sparkSession)
    max_splits = _SPLITS_PER_PARTITION * SHUFFLE_PARTITIONS.of(rows.sparkSession)
    fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / threshold)
    key_hash = F.xxhash64(*key)
    key_loads_df = (
        rows.select(*key)
        .sample(fraction, seed=0)
        .groupBy(key_hash.alias("key"))
        .agg((F.count("*") / (fraction * threshold)).alias("load"))
    )
    # Any key outside the top `max_splits` has fewer rows than one split of an average partition.
    hot_keys = (
        key_loads_df.filter(F.col("load") > 1).orderBy(F.desc("load")).take(max_splits)
    )
    if not hot_keys:
        return None
    splits_by_hash = {row.key: min(math.ceil(row.load), max_splits) for row in hot_keys}
    hot_key_splits = literal_map(splits_by_hash, "bigint", "int")[key_hash]
    return F.when(key_hash.isin([*splits_by_hash]), hot_key_splits).otherwise(1)


def join_skewed(
    fact_df: DataFrame,
    dim_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
    no_larger_than: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join a potentially skewed fact table to a dimension table with few rows per join key.

    A small `dim_df` is broadcast. Otherwise both sides are shuffled, with each hot key's fact rows
    salted and its dimension rows replicated for every salt value.

    `keys_like` is a cheaper DataFrame to sample for hot keys, such as the facts before
    deduplication. `no_larger_than` is a DataFrame known to bound the size of `dim_df`, for when
    Spark cannot estimate it. `tasks` is the minimum number of tasks for a shuffle join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat the entity rows of hot keys")
    if is_broadcastable(dim_df if no_larger_than is None else no_larger_than):
        return fact_df.join(F.broadcast(dim_df), [*on], how)

    num_splits = pieces_per_key(fact_df if keys_like is None else keys_like, on)
    if num_splits is None:
        return _shuffle_join(fact_df, dim_df, on, how, tasks)

    # Cast to a common type, since equal keys of different types hash differently.
    key_schema = fact_df.select(*on).union(dim_df.select(*on)).schema
    key_casts = {
        field.name: F.col(field.name).cast(field.dataType) for field in key_schema
    }
    hashable_cols = [
        name for name, dtype in fact_df.dtypes if not re.search("map<|variant", dtype)
    ]
    # The salt is deterministic across task retries; the partition ID spreads out duplicate rows.
    salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), num_splits)
    all_salts = F.explode(F.sequence(F.lit(0), num_splits - 1))
    salted_df = fact_df.withColumns(key_casts).withColumn("_salt", salt)
    replicated_df = dim_df.withColumns(key_casts).withColumn("_salt", all_salts)
    return _shuffle_join(salted_df, replicated_df, [*on, "_salt"], how, tasks).drop(
        "_salt"
    )


def find_hot_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> HotKeys:
    """Find the hot keys that `deduplicate_rows` must deduplicate first. Small tables are skipped."""
    return HotKeys(pieces_per_key(rows, key) if estimate_num_tasks(rows) else None)


def deduplicate_rows(
    rows: DataFrame, key: Sequence[str], hot: HotKeys | None = None
) -> DataFrame:
    """Remove exact duplicate rows, keeping task size bounded as the table grows.

    Rows are repartitioned by `key`, which few distinct rows should share. Hot keys are deduplicated
    first so that their duplicates do not all land in one task. Detecting those keys requires a
    scan unless they are passed as `hot`.
    """
    tasks = estimate_num_tasks(rows)
    if tasks is None:
        return rows.distinct()
    if (num_splits := (hot or find_hot_duplicate_keys(rows, key)).pieces) is not None:
        rows = rows.filter(num_splits == 1).union(
            rows.filter(num_splits > 1).distinct()
        )
    return rows.repartition(tasks, *key).distinct()


def repartition_for_write(
    rows: DataFrame, period: Column | str, is_large: bool = False
) -> DataFrame:
    """Rebalance rows, if needed, before a write partitioned by period or bucket.

    Otherwise every task sorts its rows by period and writes a small file for each. Avoiding that
    is worth a shuffle when there are many tasks, or when the table `is_large` for its current task
    count. Requires AQE, which splits each period into as many tasks as its size needs.
    """
    spark = rows.sparkSession
    tasks = max(SHUFFLE_PARTITIONS.of(spark), estimate_num_tasks(rows) or 0)
    has_many_tasks = tasks > SCATTERED_WRITE_TASKS.of(spark)
    aqe_enabled = spark.conf.get("spark.sql.adaptive.enabled").lower() == "true"
    return (
        rows.hint("rebalance", period)
        if (has_many_tasks or is_large) and aqe_enabled
        else rows
    )


def _shuffle_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str,
    tasks: int | None,
) -> DataFrame:
    if tasks is not None:
        left_df = left_df.repartition(tasks, *on)
        right_df = right_df.repartition(tasks, *on)
    return left_df.join(right_df, [*on], how)

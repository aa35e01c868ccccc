"""Range and Bloom filters built from a batch's keys to prune a stored table before a join.

Both allow false positives but never false negatives.
"""

import math
from collections.abc import Collection
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.settings import BLOOM_BYTES
from monthfold.sources.scratch import materialize

_NUM_BINS = 4096

# Each Bloom filter block has eight 64-bit words, and a key sets one bit in each word.
_WORDS, _BLOCK_BYTES = 8, 64
# The false positive rate is 1 in 1,000 at the target keys per block and 1 in 3 at the maximum.
_KEYS_PER_BLOCK, _MOST_KEYS_PER_BLOCK = 32, 128


def build_batch_range_filter(
    batch_df: DataFrame, column: str, at_most: int = 16
) -> Column:
    """Build a predicate of up to `at_most` ranges covering every value in a batch's integer column.

    Ranges are split at the widest gaps so that a few outliers do not make them overly broad.
    Predicate pushdown can use them to skip row groups in a table appended in that column's order.
    """
    value = F.col(column)
    min_value, max_value = batch_df.agg(F.min(value), F.max(value)).first()
    if min_value is None:
        return F.lit(False)
    bin_id = F.call_function(
        "div", value, F.lit((max_value - min_value) // _NUM_BINS + 1)
    )
    bin_bounds_df = (
        batch_df.filter(value.isNotNull())
        .groupBy(bin_id)
        .agg(F.min(value), F.max(value))
    )
    return build_interval_filter(
        value, [(low, high) for _, low, high in bin_bounds_df.collect()], at_most
    )


def build_interval_filter(
    value: Column, intervals: Collection[tuple[int, int]], at_most: int = 16
) -> Column:
    """Build a predicate of up to `at_most` ranges covering the given intervals, which may overlap."""
    predicate = F.lit(False)
    if not intervals:
        return predicate
    lower_bounds, upper_bounds = zip(*sorted(intervals))
    running_max = [*accumulate(upper_bounds, max)]
    gaps = sorted(
        (running_max[i - 1] - lower_bounds[i], i) for i in range(1, len(lower_bounds))
    )
    split_indices = sorted(i for overlap, i in gaps[: at_most - 1] if overlap < 0)
    for start, end in pairwise([0, *split_indices, len(lower_bounds)]):
        predicate |= value.between(lower_bounds[start], running_max[end - 1])
    return predicate


def apply_bloom_filter(stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter `stored_df` to the rows that may match `keys_df`, without shuffling it.

    Uses a split-block Bloom filter (Putze et al., 2007) with two bytes per key: a table of blocks
    built by an aggregation and probed by a broadcast join. If there are too many keys for the
    configured filter size, all stored rows are returned.
    """
    # Cast to a common type, since equal keys of different types hash differently.
    key_schema = stored_df.select(*keys_df.columns).union(keys_df).schema
    key_hash = F.xxhash64(
        *(F.col(field.name).cast(field.dataType) for field in key_schema)
    )
    hashes_df = materialize(keys_df.select(key_hash.alias("_fingerprint")))
    [num_keys] = hashes_df.agg(F.approx_count_distinct("_fingerprint")).first()
    max_blocks = BLOOM_BYTES.of(stored_df.sparkSession) // _BLOCK_BYTES
    if num_keys >= max_blocks * _MOST_KEYS_PER_BLOCK:
        return stored_df

    num_blocks = min(math.ceil((num_keys + 1) / _KEYS_PER_BLOCK), max_blocks)
    block_id = F.pmod(F.xxhash64("_fingerprint"), num_blocks)
    bit_masks = {
        f"_word{n}": F.expr(f"1L << int(_fingerprint >> {6 * n} & 63)")
        for n in range(_WORDS)
    }
    word_aggs = (F.bit_or(mask).alias(word) for word, mask in bit_masks.items())
    bloom_df = hashes_df.groupBy(block_id.alias("_block")).agg(*word_aggs)

    might_contain = block_id == F.col("_block")
    for word, mask in bit_masks.items():
        might_contain &= F.col(word).bitwiseAND(mask) != 0
    probe_df = stored_df.withColumn("_fingerprint", key_hash)
    return probe_df.join(F.broadcast(bloom_df), might_contain, "left_semi").drop(
        "_fingerprint"
    )

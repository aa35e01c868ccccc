"""Deduplication and filtering joins on primary keys, which are assumed to be non-null."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.operators.pruning import apply_bloom_filter
from monthfold.operators.skew import estimate_size_bytes, is_broadcastable


def first_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the lowest `order_by` per key. Tied rows must be exact duplicates."""
    return _select_row_per_key(df, key, order_by, F.min_by)


def last_per_key(df: DataFrame, key: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest `order_by` per key. Tied rows must be exact duplicates."""
    return _select_row_per_key(df, key, order_by, F.max_by)


def semi_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other`."""
    return df.join(other.select(*key), [*key], "left_semi").select(*df.columns)


def anti_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `other`."""
    return df.join(other.select(*key), [*key], "left_anti").select(*df.columns)


def prefilter_by_keys(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prune a large stored table at scan time to the rows that may match a smaller batch.

    Uses a broadcast semi join for small batches and a Bloom filter for larger ones. Only the
    remaining rows need to be shuffled for a join with the batch.
    """
    batch_keys = batch.select(*key)
    if is_broadcastable(stored):
        return stored
    if is_broadcastable(batch_keys):
        return semi_join(stored, F.broadcast(batch_keys), key)
    if estimate_size_bytes(batch_keys) < estimate_size_bytes(stored):
        return apply_bloom_filter(stored, batch_keys)
    return stored


def filter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key is in `batch`, shuffling at most the candidate matches."""
    batch_keys = batch.select(*key)
    if is_broadcastable(batch_keys):
        return semi_join(stored, F.broadcast(batch_keys), key)
    return semi_join(prefilter_by_keys(stored, batch, key), batch_keys.distinct(), key)


def unseen(batch: DataFrame, stored: DataFrame | None, key: Sequence[str]) -> DataFrame:
    """Return the batch rows whose key is not in `stored`, or all rows if `stored` is None."""
    if stored is None:
        return batch
    return anti_join(batch, prefilter_by_keys(stored.select(*key), batch, key), key)


def _select_row_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: str,
    agg_func: Callable[[str, str], Column],
) -> DataFrame:
    # Unlike a ranking window, partial aggregation reduces hot keys before the shuffle.
    aggregates = [
        agg_func(name, order_by).alias(name) for name in df.columns if name not in key
    ]
    return df.groupBy(*key).agg(*aggregates).select(*df.columns)

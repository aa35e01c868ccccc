"""Incremental totals, updated from each new batch without re-aggregating the full history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.operators.keyed import prefilter_by_keys


def add_to_totals(
    totals_df: DataFrame | None,
    increments_df: DataFrame,
    key: Sequence[str],
    insert_missing: bool = True,
) -> DataFrame:
    """Add a batch's amounts to the stored totals and return only the affected rows.

    `increments_df` has one row per key, and every non-key column is an amount. A null amount makes
    the total permanently null. New keys are included only if `insert_missing` is true.
    """
    if totals_df is None:
        return increments_df if insert_missing else increments_df.filter("false")
    amount_types = {
        name: dtype for name, dtype in increments_df.dtypes if name not in key
    }
    stored_df = prefilter_by_keys(totals_df, increments_df, key).select(
        *key, F.struct(*amount_types).alias("_stored")
    )
    old_totals = F.col("_stored")
    new_totals = {
        name: (
            F.col(name) + F.when(old_totals.isNull(), 0).otherwise(old_totals[name])
        ).cast(dtype)
        for name, dtype in amount_types.items()
    }
    joined_df = increments_df.join(
        stored_df, [*key], "left" if insert_missing else "inner"
    )
    return joined_df.withColumns(new_totals).select(*increments_df.columns)

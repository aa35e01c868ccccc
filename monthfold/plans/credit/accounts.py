"""Stored customer accounts, updated one statement at a time subject to the credit cap.

The cap depends on the minimum positive limit across the table, which a statement may itself raise.
The minimum is therefore maintained at two levels: customers are hash-bucketed, and `minima` stores
each bucket's minimum positive limit. A bucket is rescanned for its next smallest limit only when a
statement replaces its minimum; all other stored minima are reused. A statement's limits are
published only with its cap applied.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.functions.money import AMOUNT_TYPE, TOTAL_TYPE, null_to_zero
from monthfold.operators.keyed import prefilter_by_keys, anti_join
from monthfold.operators.skew import join_skewed
from monthfold.operators.statements import holds, update_where
from monthfold.plans.credit.cap import (
    CAP_FACTOR,
    CUSTOMERS,
    KEY,
    capped_limit,
    build_initial_customers,
)
from monthfold.sources.buckets import BucketedTable
from monthfold.sources.scratch import materialize, scratch_scope
from monthfold.sources.store import Release, Store

ACCOUNTS = BucketedTable(CUSTOMERS, *KEY)
MINIMA = "minima"
CUSTOMER_SCHEMA = "customer_id bigint, credit_limit decimal(18,2), times_capped bigint"
_REPLACED_LIMIT_COLUMN = "_replaced_limit"


def initialize_accounts(store: Store, customers_df: DataFrame | None = None) -> None:
    """Load the initial customers, uncapped and with any extra columns, or create an empty table.

    If the store already has customers, they are kept instead.
    """
    if ACCOUNTS.buckets(store.snapshot()):
        return
    with store.release() as release:
        if customers_df is None or release.table(CUSTOMERS):
            release.create(CUSTOMERS, CUSTOMER_SCHEMA)
            customers_df = release.read(CUSTOMERS)
        credit_limit = F.col("credit_limit").cast(AMOUNT_TYPE)
        if "times_capped" not in customers_df.columns:
            customers_df = customers_df.withColumn(
                "times_capped", F.lit(0).cast("long")
            )
        ACCOUNTS.load(release, customers_df.withColumn("credit_limit", credit_limit))
        release.replace(
            MINIMA, _get_min_limit_per_bucket(release, release.read(CUSTOMERS))
        )


def update_accounts(
    store: Store,
    condition: Column,
    assignments: Mapping[str, Column],
    customer_ids_df: DataFrame | None = None,
) -> Decimal | None:
    """Update the stored customers matching a condition and return the cap, if any.

    The cap applies to every matched row, even if the assignments leave its limit unchanged.
    `customer_ids_df` restricts the update to those `customer_id`s, so only their buckets are read.
    """
    if "customer_id" in assignments:
        raise ValueError("customer_id is the key and cannot be assigned")
    initialize_accounts(store)
    with scratch_scope(), store.release() as release:
        customers_df = (
            release.read(CUSTOMERS)
            if customer_ids_df is None
            else ACCOUNTS.find(release, customer_ids_df)
        )
        changes_df = update_where(customers_df, condition, assignments).changes
        updates_df = changes_df.select(
            "despues.*", F.col("antes.credit_limit").alias(_REPLACED_LIMIT_COLUMN)
        )
        return _upsert_limits(release, materialize(updates_df), enforce=True)


def apply_requests(
    release: Release, requests_df: DataFrame, enforce: bool = True
) -> Decimal | None:
    """Upsert the requested limits as a single statement and return the cap, if any."""
    requested_df = materialize(
        build_initial_customers(requests_df).drop("times_capped")
    )
    pruned_df = ACCOUNTS.near(release, requested_df)
    is_bulk = ACCOUNTS.is_bulk(release, requested_df.count())
    candidates_df = (
        pruned_df.hint("merge")
        if is_bulk
        else prefilter_by_keys(pruned_df, requested_df, KEY)
    )
    stored_df = candidates_df.withColumnRenamed("credit_limit", _REPLACED_LIMIT_COLUMN)
    updates_df = requested_df.join(stored_df, KEY, "left").select(
        *pruned_df.columns, _REPLACED_LIMIT_COLUMN
    )
    return _upsert_limits(release, materialize(updates_df), enforce)


def _upsert_limits(
    release: Release, updates_df: DataFrame, enforce: bool
) -> Decimal | None:
    """Cap and upsert full customer rows, each of which must include the limit it replaces."""
    unchanged_minima_df = _get_unchanged_min_limits(release, updates_df).withColumn(
        "asked", F.lit(False)
    )
    minima_df = materialize(
        unchanged_minima_df.union(
            _get_min_limit_per_bucket(release, updates_df).withColumn(
                "asked", F.lit(True)
            )
        )
    )
    [cap] = (
        minima_df.agg(F.min("credit_limit") * CAP_FACTOR).first() if enforce else [None]
    )

    cap_col = F.lit(cap).cast(TOTAL_TYPE)
    original_buckets = ACCOUNTS.buckets(release)
    exceeds_cap = holds(F.col("credit_limit") > cap_col)
    times_capped = null_to_zero("times_capped") + exceeds_cap.cast("long")
    capped_cols = {
        "credit_limit": capped_limit(exceeds_cap, cap_col),
        "times_capped": times_capped,
    }
    ACCOUNTS.upsert(
        release, updates_df.withColumns(capped_cols).drop(_REPLACED_LIMIT_COLUMN)
    )
    if ACCOUNTS.buckets(release) == original_buckets:
        # Capping is monotonic, so capping the minimum requested limit gives the minimum written limit.
        min_limit = F.min(capped_limit(F.col("asked") & exceeds_cap, cap_col))
        minima_df = minima_df.groupBy("bucket").agg(min_limit.alias("credit_limit"))
    else:
        minima_df = _get_min_limit_per_bucket(release, release.read(CUSTOMERS))
    release.replace(MINIMA, minima_df)
    return cap


def _get_unchanged_min_limits(release: Release, updates_df: DataFrame) -> DataFrame:
    """Return the minimum positive limit per bucket, excluding the customers being updated."""
    minima_df = release.read(MINIMA)
    replaced_minima_df = _get_min_limit_per_bucket(
        release,
        updates_df.select(*KEY, F.col(_REPLACED_LIMIT_COLUMN).alias("credit_limit")),
    )
    stale_buckets = [
        row.bucket
        for row in replaced_minima_df.join(
            minima_df, minima_df.columns, "left_semi"
        ).collect()
    ]
    if not stale_buckets:
        return minima_df
    rescanned_df = ACCOUNTS.read(release, stale_buckets)
    if ACCOUNTS.is_bulk(release, updates_df.count()):
        unchanged_df = anti_join(rescanned_df, updates_df.hint("merge"), KEY)
    else:
        unchanged_df = join_skewed(
            rescanned_df,
            updates_df.select(*KEY),
            KEY,
            "left_anti",
            keys_like=updates_df,
        )
    return _get_min_limit_per_bucket(release, unchanged_df).union(
        minima_df.filter(~F.col("bucket").isin(stale_buckets))
    )


def _get_min_limit_per_bucket(release: Release, customers_df: DataFrame) -> DataFrame:
    """Return the minimum positive `credit_limit` for each `bucket` that has one."""
    positive_df = customers_df.filter(F.col("credit_limit") > 0)
    by_bucket = positive_df.groupBy(ACCOUNTS.bucket(release).alias("bucket"))
    return by_bucket.agg(F.min("credit_limit").alias("credit_limit"))

"""Enrich orders with their store address, publishing only if every lookup succeeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.operators.lookups import failed, key_lookup
from monthfold.plans.monthly import JobRun
from monthfold.plans.sales.commissions import with_store
from monthfold.plans.sales.orders import deduplicate_orders
from monthfold.sources.extracts import Extracts
from monthfold.sources.store import Store

ORDERS_WITH_STORES = "orders_with_stores"


def lookup_seller_store(df: DataFrame, source: Extracts) -> DataFrame:
    """Look up the seller by `id_empleado`, then their `store`, with no default for either.

    `failed_lookup` identifies the first lookup that failed, and `status` gives the reason.
    """
    with_seller_df = key_lookup(
        df,
        source.table("empleado"),
        on="id_empleado",
        key="id_empleado",
        value="id_tienda",
        into="id_tienda",
        keys_like=source.table("orden"),
    )
    enriched_df = with_store(with_seller_df, source.codes("tienda"), default=None)
    seller_lookup_failed = failed("id_tienda")
    status = F.when(seller_lookup_failed, F.col("id_tienda_status")).otherwise(
        F.col("store_status")
    )
    failed_lookup = F.when(seller_lookup_failed, "SELLER").when(
        failed("store"), "STORE"
    )
    return enriched_df.select(
        *df.columns,
        "store",
        failed_lookup.alias("failed_lookup"),
        status.alias("status"),
    )


def publish_orders_with_stores(source: Extracts, store: Store) -> JobRun:
    """Overwrite the stored orders if all lookups succeed; otherwise only report the failures."""
    orders = source.table("orden")
    enriched_df = lookup_seller_store(deduplicate_orders(orders, "id_empleado"), source)
    # Both lookups depend only on the seller, so check distinct sellers to avoid shuffling orders.
    sellers = lookup_seller_store(orders.select("id_empleado").distinct(), source)
    if failure_count := sellers.dropna(subset="failed_lookup").count():
        return JobRun.refused(
            enriched_df, f"the orders of {failure_count} seller id(s) have no one store"
        )
    return JobRun(store.replace(ORDERS_WITH_STORES, enriched_df))

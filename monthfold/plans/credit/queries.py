"""Entry points for the credit cap queries. Each query writes to a temporary store."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold.plans.credit import accounts, cap
from monthfold.sources.extracts import Extracts
from monthfold.sources.scratch import materialize
from monthfold.sources.store import create_temp_store


def credit_cap_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all change requests to the initial table as a single statement, enforcing the cap."""
    requests = Extracts(spark, data_dir).table("credito_cambio")
    is_initial = F.col("sentencia") <= 0
    initial_df = materialize(cap.build_initial_customers(requests.filter(is_initial)))
    customers = cap.apply_statement(initial_df, requests.filter(~is_initial))
    return create_temp_store(spark, "credit").replace(
        cap.CUSTOMERS, customers.drop("times_capped")
    )


def credit_cap_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the statements in order, recomputing the cap from the updated limits each time."""
    requests = Extracts(spark, data_dir).table("credito_cambio")
    return cap.replay_statements(create_temp_store(spark, "credit"), requests)


def credit_cap_by_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cap applied to each statement, if any, and the number of limits it capped."""
    store = create_temp_store(spark, "credit")
    cap.replay_statements(store, Extracts(spark, data_dir).table("credito_cambio"))
    return store.read(cap.CAPS)


def credit_conditional_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run four conditional updates on the stored limits, enforcing the resulting cap on each."""
    latest_df = cap.build_initial_customers(
        Extracts(spark, data_dir).table("credito_cambio")
    )
    store = create_temp_store(spark, "credit")
    limit = F.col("credit_limit")
    zero_matches = F.lit(0).cast("long").alias("times_matched")
    initial_df = materialize(
        latest_df.select(
            "customer_id", limit.alias("opening_limit"), limit, zero_matches
        )
    )
    accounts.initialize_accounts(store, initial_df)

    first_customer = initial_df.select("customer_id").orderBy("customer_id").limit(1)
    for condition, new_limit, target_keys in (
        (F.lit(True), F.lit(12000), first_customer),
        (limit.between(0, 5000), F.round(limit * F.lit(Decimal("1.5")), 2), None),
        (limit < 0, F.lit(500), None),
        (limit >= 12000, F.lit(12000), None),
    ):
        assignments = {
            "credit_limit": new_limit,
            "times_matched": F.col("times_matched") + 1,
        }
        accounts.update_accounts(store, condition, assignments, target_keys)
    return store.read(cap.CUSTOMERS)

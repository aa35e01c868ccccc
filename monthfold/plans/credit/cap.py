"""Credit cap calculation and enforcement.

After each statement, the limits it set are capped at five times the minimum positive limit across
the table. Other limits are left unchanged, however high, and no cap applies if no limit is positive.
Statements numbered 0 or less form the initial load and are not capped. Within a statement, only
each customer's request with the highest `seq` is applied.
"""

from collections.abc import Iterator, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from monthfold.functions.literals import literal_map
from monthfold.functions.money import AMOUNT_TYPE, TOTAL_TYPE
from monthfold.operators.joins import add_scalar_aggregate
from monthfold.operators.keyed import last_per_key
from monthfold.operators.skew import join_skewed
from monthfold.operators.statements import holds
from monthfold.sources.scratch import materialize, scratch_scope
from monthfold.sources.store import Store

CAP_FACTOR = 5

CUSTOMERS, CAPS = "customers", "caps"
KEY = ["customer_id"]


def build_initial_customers(requests_df: DataFrame) -> DataFrame:
    """Build uncapped customer rows from the latest request for each customer."""
    latest_df = last_per_key(requests_df, KEY, "seq")
    return latest_df.select(
        "customer_id", "credit_limit", F.lit(0).cast("long").alias("times_capped")
    )


def apply_statement(customers_df: DataFrame, requests_df: DataFrame) -> DataFrame:
    """Apply one statement and return all customers with `changed` and `capped` flags."""
    requested_df = materialize(
        build_initial_customers(requests_df).drop("times_capped")
    )
    credit_limit = F.col("credit_limit")
    unmatched_df = join_skewed(
        customers_df,
        requested_df.select(*KEY),
        KEY,
        "left_anti",
        keys_like=requested_df,
    )
    unchanged_df = unmatched_df.select(
        *requested_df.columns, F.lit(False).alias("changed")
    )
    limits_df = unchanged_df.union(requested_df.withColumn("changed", F.lit(True)))
    with_cap_df = add_scalar_aggregate(
        limits_df,
        "cap",
        limits_df.filter(credit_limit > 0),
        F.min(credit_limit) * CAP_FACTOR,
    )
    effective_cap_df = with_cap_df.withColumn(
        "cap", F.when(F.col("changed"), F.col("cap"))
    )
    return _apply_cap(effective_cap_df).drop("cap")


def iter_statement_batches(
    requests_df: DataFrame, batch_size: int = 128
) -> Iterator[list[int]]:
    """Yield the distinct statement IDs in ascending order, in batches of at most `batch_size`."""
    statement_ids_df = requests_df.select("sentencia").distinct().orderBy("sentencia")
    page = statement_ids_df.take(batch_size + 1)
    while len(page) > batch_size:
        yield [row.sentencia for row in page[:-1]]
        page = statement_ids_df.filter(F.col("sentencia") >= page[-1].sentencia).take(
            batch_size + 1
        )
    yield [row.sentencia for row in page]


def replay_statements(
    store: Store, requests_df: DataFrame, statements_per_pass: int = 128
) -> DataFrame:
    """Apply all statements in order and publish the final `customers` and per-statement `caps`.

    Each cap depends on the earlier ones, but the table does not need rewriting for each statement.
    A limit is valid from the statement that sets it until the one that replaces it, and only the
    minimum limit for each validity interval can determine a cap. A single pass finds those minima,
    the caps are derived from them, and a projection applies the caps.
    """
    with scratch_scope(), store.release() as release:
        customers_df = None
        for statement_ids in iter_statement_batches(requests_df, statements_per_pass):
            history_df = _replay_batch(customers_df, requests_df, statement_ids)
            by_statement = history_df.filter(
                F.col("sentencia").isin(statement_ids)
            ).groupBy("sentencia", "cap")
            write_table = release.replace if customers_df is None else release.append
            write_table(
                CAPS, by_statement.agg(F.count_if("capped").alias("capped_rows"))
            )
            customers_df = history_df.filter(F.isnull("replaced_by")).drop(
                "replaced_by", "cap"
            )
        release.replace(
            CUSTOMERS, customers_df.withColumnRenamed("sentencia", "last_sentencia")
        )
    return release.read(CUSTOMERS)


def _replay_batch(
    customers_df: DataFrame | None, requests_df: DataFrame, statement_ids: Sequence[int]
) -> DataFrame:
    """Return every limit in effect at any point during these statements, with caps applied."""
    in_batch = F.col("sentencia").isin(statement_ids)
    limits_df = last_per_key(
        requests_df.filter(in_batch), ["customer_id", "sentencia"], "seq"
    ).select(
        "customer_id", "credit_limit", "sentencia", F.lit(False).alias("was_capped")
    )
    if customers_df is not None:
        limits_df = limits_df.unionByName(
            customers_df.withColumnRenamed("capped", "was_capped")
        )
    # After deduplication, each customer has at most one row per statement in the batch.
    customer_window = Window.partitionBy("customer_id").orderBy("sentencia")
    history_df = materialize(
        limits_df.withColumn("replaced_by", F.lead("sentencia").over(customer_window))
    )

    # Safe to collect: at most one row per pair of statements, regardless of the customer count.
    intervals_df = (
        history_df.filter(F.col("credit_limit") > 0)
        .groupBy(F.when(in_batch, F.col("sentencia")).alias("set_by"), "replaced_by")
        .agg(F.min("credit_limit").alias("smallest"))
    )
    caps = literal_map(
        _compute_caps(statement_ids, intervals_df.collect()), "int", TOTAL_TYPE
    )
    capped_df = _apply_cap(history_df.withColumn("cap", caps[F.col("sentencia")]))
    return capped_df.withColumn("capped", F.col("capped") | F.col("was_capped")).drop(
        "was_capped"
    )


def _compute_caps(
    statement_ids: Sequence[int], intervals: Sequence[Row]
) -> dict[int, Decimal]:
    caps: dict[int, Decimal] = {}
    for statement_id in statement_ids:
        active_limits = [
            min(interval.smallest, caps.get(interval.set_by, interval.smallest))
            for interval in intervals
            if (interval.set_by is None or interval.set_by <= statement_id)
            and (interval.replaced_by is None or interval.replaced_by > statement_id)
        ]
        if statement_id > 0 and active_limits:
            caps[statement_id] = CAP_FACTOR * min(active_limits)
    return caps


def capped_limit(exceeds_cap: Column, cap: Column) -> Column:
    """Return `cap` where `exceeds_cap` is true, and the row's credit limit otherwise."""
    # Avoid `least`, which would replace a null limit with the cap.
    return F.when(exceeds_cap, cap).otherwise(F.col("credit_limit")).cast(AMOUNT_TYPE)


def _apply_cap(limits_df: DataFrame) -> DataFrame:
    exceeds_cap = holds(F.col("credit_limit") > F.col("cap"))
    return limits_df.withColumns(
        {"credit_limit": capped_limit(exceeds_cap, F.col("cap")), "capped": exceeds_cap}
    )

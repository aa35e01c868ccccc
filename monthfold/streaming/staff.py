"""Streaming jobs that maintain the staff table, audit trail and totals from the CDC feed.

Change events may arrive late, duplicated or out of order. The state keeps each employee's highest
`seq`, even after a delete, so an older event never overwrites a newer one or restores a deleted
employee. The staff extract in `source` is the initial snapshot, taken before the first change.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from monthfold.functions.money import (
    TOTAL_TYPE,
    null_to_zero,
    percent_to_fraction,
    sum_or_zero,
)
from monthfold.operators.statements import DELETE, INSERT
from monthfold.plans.staff.audit import build_audit_entries, audit_tables
from monthfold.plans.staff.feed import read_changes
from monthfold.plans.staff.table import (
    HEADCOUNT,
    STAFF_STATE_TABLE,
    latest_state,
    initialize_for_stream,
)
from monthfold.sources.extracts import Extracts
from monthfold.sources.inbox import Inbox
from monthfold.sources.scratch import materialize
from monthfold.sources.store import Release, Store
from monthfold.streaming.copies import deduplicate_stream
from monthfold.streaming.differences import compute_signed_deltas
from monthfold.streaming.runner import publish_batches

SALARY_BILL = "salary_bill"

_INITIAL_STAFF_SCHEMA = "id_empleado bigint, sueldo_base decimal(18,2)"
_INITIAL_SEQ = -(2**63)


def start_audit_stream(
    feed: DataFrame, store: Store, every: str | None = None
) -> StreamingQuery:
    """Deduplicate change events and append each to the audit tables for its operation."""

    def write_batch(release: Release, batch_df: DataFrame) -> None:
        for table, audit_df in audit_tables(materialize(batch_df)).items():
            release.append(table, audit_df)

    deduplicated = deduplicate_stream(build_audit_entries(feed), "seq")
    return publish_batches(deduplicated, store, "staff-audit", write_batch, every=every)


def follow_staff(
    feed: DataFrame, source: Extracts, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain `everyone`, the table of current and deleted employees.

    Each micro-batch upserts only the changed employees, and reads at most a bucket that it compacts.
    """

    def write_batch(release: Release, batch_df: DataFrame) -> None:
        STAFF_STATE_TABLE.upsert(release, materialize(batch_df, store.spark))

    initialize_for_stream(store, source.table("empleado"))
    return publish_batches(
        latest_state(feed), store, "staff", write_batch, mode="update", every=every
    )


def follow_headcount(
    feed: DataFrame, source: Extracts, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the single-row `headcount` table, including running insert and delete counts.

    Inserts minus deletes would drift if events were lost. Instead, the streaming state tracks which
    employees are present, and each micro-batch adjusts the count by its deltas to that state. The
    stored row is the only table data that a batch reads.
    """
    deltas = _compute_staff_deltas(feed, source, store, headcount=F.col("present"))
    op = F.col("op")
    deduplicated = deduplicate_stream(
        feed.filter(op.isin(INSERT, DELETE)).select("seq", "op"), "seq"
    )
    op_counts = deduplicated.select(
        (op == INSERT).cast("long"), (op == DELETE).cast("long")
    )
    increments = deltas.unionByName(
        op_counts.toDF("inserts", "deletes"), allowMissingColumns=True
    )
    return publish_batches(
        increments, store, "headcount", partial(_update_totals, HEADCOUNT), every=every
    )


def follow_salary_bill(
    feed: DataFrame, source: Extracts, store: Store, every: str | None = None
) -> StreamingQuery:
    """Maintain the single-row `salary_bill` table: the `salaried` count and the salary `total`.

    An event's before image may be stale, so the deltas come from the streaming state instead.
    """
    salary = F.when(F.col("present"), F.col("sueldo_base"))
    # The state sums integers. Split each salary in two so that even the largest cannot overflow.
    salary_parts = {
        "millions": F.call_function("div", null_to_zero(salary), F.lit(10**6)),
        "cents": null_to_zero(salary) % 10**6 * 100,
    }
    deltas = _compute_staff_deltas(
        feed, source, store, salaried=salary.isNotNull(), **salary_parts
    )
    total = F.col("millions").cast("decimal(19)") * 10**6 + percent_to_fraction(
        F.col("cents")
    )
    increments = deltas.select("salaried", total.cast(TOTAL_TYPE).alias("total"))
    return publish_batches(
        increments,
        store,
        "salary-bill",
        partial(_update_totals, SALARY_BILL),
        every=every,
    )


def _compute_staff_deltas(
    feed: DataFrame, source: Extracts, store: Store, **metrics: Column
) -> DataFrame:
    """Return a stream of signed deltas for metrics derived from `present` and `sueldo_base`.

    The initial snapshot is ingested once, with the lowest `seq` so that any change supersedes it.
    """
    snapshot_inbox = Inbox(store.spark, f"{store.path}/opening")
    schema = StructType.fromDDL(_INITIAL_STAFF_SCHEMA)
    if snapshot_inbox.is_empty():
        snapshot_inbox.deliver(source.table("empleado").to(schema))
    initial_columns = {"seq": F.lit(_INITIAL_SEQ), "present": F.lit(True)}
    versions = snapshot_inbox.stream(_INITIAL_STAFF_SCHEMA).withColumns(initial_columns)
    versions = versions.union(read_changes(feed).select(*versions.columns))
    return compute_signed_deltas(
        versions.withColumns(metrics), "id_empleado", "seq", [*metrics]
    )


def _update_totals(table: str, release: Release, terms: DataFrame) -> None:
    """Add a micro-batch's increments (`terms`) to the running totals in a single-row table."""
    if (stored := release.stored(table)) is not None:
        terms = terms.unionByName(stored)
    sums = (sum_or_zero(name).cast(dtype).alias(name) for name, dtype in terms.dtypes)
    release.replace(table, terms.agg(*sums))

"""The audit trail of the staff table. Every entry includes the `seq` and `ts` of its change."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.operators.keyed import unseen
from monthfold.operators.pruning import build_batch_range_filter
from monthfold.operators.skew import is_broadcastable
from monthfold.operators.statements import DELETE, INSERT, OPERATIONS, UPDATE
from monthfold.plans.staff.feed import read_changes
from monthfold.sources.scratch import materialize
from monthfold.sources.store import Release

# The note written to every entry in the update log.
UPDATE_NOTE = "Se actualizó información de empleado"

# Maps each audit table to the operation it records and the columns it stores.
LOGS = {
    "log_insercion_empleados": (INSERT, ["nombre"]),
    "log_salarios": (UPDATE, ["nombre", "old_salary", "new_salary"]),
    "auditoria_empleados": (UPDATE, ["id_empleado", "note"]),
    "log_eliminacion_empleados": (DELETE, ["nombre"]),
    "empleados_eliminados": (DELETE, ["id_empleado", "nombre"]),
}
# New hires and their starting salaries.
HIRES = {"hires": (INSERT, ["id_empleado", "nombre", "sueldo_base", "raised"])}


def build_audit_entries(feed: DataFrame) -> DataFrame:
    """Return each change with all columns needed by the audit tables, without deduplicating.

    Inserts are logged under the new name; updates and deletes use the old name.
    """
    op = F.col("op")
    return (
        read_changes(feed)
        .withColumn(
            "nombre", F.when(op == INSERT, F.col("nombre")).otherwise(F.col("old_name"))
        )
        .withColumn("note", F.when(op == UPDATE, UPDATE_NOTE))
        .drop("id_sentencia", "old_name", "present")
    )


def audit_tables(
    entries: DataFrame, ops: Sequence[str] = OPERATIONS
) -> dict[str, DataFrame]:
    """Route deduplicated entries to each audit table that records one of the given operations."""
    return {
        table: entries.filter(F.col("op") == op).select("seq", "ts", *columns)
        for table, (op, columns) in (LOGS | HIRES).items()
        if op in ops
    }


def audit_changes(
    release: Release, feed: DataFrame, ops: Sequence[str] = OPERATIONS
) -> DataFrame:
    """Idempotently log the changes matching `ops` and return all their audit entries.

    Entries are written sorted by `seq`, so each row group covers a narrow `seq` range.
    """
    deduped = build_audit_entries(feed.filter(F.col("op").isin([*ops]))).distinct()
    sorted_df = (
        deduped.sortWithinPartitions("seq")
        if is_broadcastable(feed)
        else deduped.orderBy("seq")
    )
    entries = materialize(sorted_df)
    # An operation's tables are always written together, so checking one per operation is enough.
    table_by_op = {op: table for table, (op, _) in LOGS.items() if op in ops}
    for table, df in audit_tables(
        filter_unlogged_changes(release, entries, table_by_op.values()), ops
    ).items():
        release.append(table, df)
    return entries


def filter_unlogged_changes(
    release: Release, batch: DataFrame, log_tables: Iterable[str]
) -> DataFrame:
    """Return the rows in `batch` whose `seq` is not in any of the log tables.

    Only row groups overlapping the batch's `seq` ranges are read, so new changes read none.
    """
    logged_seqs = [
        df.select("seq") for df in map(release.stored, log_tables) if df is not None
    ]
    if not logged_seqs:
        return batch
    seqs_in_range = reduce(DataFrame.union, logged_seqs).filter(
        build_batch_range_filter(batch, "seq")
    )
    return materialize(unseen(batch, seqs_in_range, ["seq"]))

"""Insert, update and delete statements implemented as DataFrame transformations.

Inputs are never modified. Updates and deletes also return a change feed for downstream rules: one
record per affected row with `op`, the before image (`antes`) and the after image (`despues`).
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.operators.keyed import first_per_key, prefilter_by_keys
from monthfold.operators.ordered import lowest, add_window_aggregates, total

INSERT, UPDATE, DELETE = "I", "U", "D"
OPERATIONS = (INSERT, UPDATE, DELETE)

INSERTED = "INSERTED"
ALREADY_STORED = "ALREADY_STORED"
REPEATED_IN_BATCH = "REPEATED_IN_BATCH"


class StatementResult(NamedTuple):
    """The resulting table and change feed of a statement."""

    table: DataFrame
    changes: DataFrame


class TargetTable(NamedTuple):
    """A base table of a joined view, with its key and a mapping from its columns to view columns."""

    key: Sequence[str]
    columns: Mapping[str, str]


def holds(condition: Column | str) -> Column:
    """Treat a null condition as false, matching SQL WHERE semantics."""
    return F.coalesce(condition, F.lit(False))


def update_where(
    df: DataFrame, condition: Column, assignments: Mapping[str, Column]
) -> StatementResult:
    """Update rows matching the condition. All assignments are evaluated against the original row."""
    typed_values = {
        name: value.cast(df.schema[name].dataType)
        for name, value in assignments.items()
    }
    updated_df = df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in typed_values.items()
        }
    )
    after_image = F.struct(
        *(typed_values.get(name, F.col(name)).alias(name) for name in df.columns)
    )
    return StatementResult(
        updated_df, _build_change_records(df.filter(condition), UPDATE, after_image)
    )


def delete_where(df: DataFrame, condition: Column | None = None) -> StatementResult:
    """Delete rows matching the condition, or all rows if no condition is given."""
    should_delete = F.lit(True) if condition is None else condition
    null_row = F.lit(None).cast(df.schema)
    # Select deleted rows with the raw condition; wrapping it in `holds` prevents predicate pushdown.
    return StatementResult(
        df.filter(~holds(should_delete)),
        _build_change_records(df.filter(should_delete), DELETE, null_row),
    )


def compute_change_feed(
    old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Compute the minimal change feed between two snapshots of a keyed table."""
    values = F.struct(*(name for name in old_df.columns if name not in key))
    before_df = old_df.select(*key, values.alias("antes"))
    after_df = new_df.select(*key, values.alias("despues"))
    op = (
        F.when(F.isnull("antes"), INSERT)
        .when(F.isnull("despues"), DELETE)
        .otherwise(UPDATE)
    )
    changed_df = before_df.join(after_df, [*key], "full").filter(
        ~F.equal_null("antes", "despues")
    )
    return changed_df.select(*key, op.alias("op"), "antes", "despues")


def classify_inserts(
    batch_df: DataFrame, stored_df: DataFrame | None, key: Sequence[str], order: str
) -> DataFrame:
    """Classify batch rows as inserts or duplicates. Only the first row of each new key is an insert.

    Returns every batch row with its `outcome` and with `kept`, the `order` value of the row
    retained for its key.
    """
    combined_df = batch_df.withColumn("_incoming", F.lit(True))
    if stored_df is not None:
        existing_df = stored_df.select(
            *(name for name in stored_df.columns if name in (*key, order))
        )
        existing_df = prefilter_by_keys(existing_df, batch_df, key).withColumn(
            "_incoming", F.lit(False)
        )
        combined_df = combined_df.unionByName(existing_df, allowMissingColumns=True)
    sort_cols = ["_incoming", order]
    ranked_df = add_window_aggregates(
        combined_df,
        key,
        sort_cols,
        _rank=total(F.lit(1)),
        _first=lowest(F.struct(*sort_cols)),
    )
    outcome = (
        F.when(F.col("_rank") == 1, INSERTED)
        .when(F.col("_first._incoming"), REPEATED_IN_BATCH)
        .otherwise(ALREADY_STORED)
    )
    return ranked_df.filter("_incoming").select(
        *batch_df.columns,
        outcome.alias("outcome"),
        F.col("_first")[order].alias("kept")
    )


def split_insert(
    view_df: DataFrame, order: str, targets: Mapping[str, TargetTable]
) -> dict[str, DataFrame]:
    """Route rows inserted through a joined view to its base tables, keeping the first row per key."""
    inserts_by_table = {}
    for name, target in targets.items():
        columns = [
            F.col(view_col).alias(target_col)
            for target_col, view_col in target.columns.items()
        ]
        projected_df = view_df.select(order, *columns)
        inserts_by_table[name] = first_per_key(projected_df, target.key, order).drop(
            order
        )
    return inserts_by_table


def _build_change_records(
    affected_df: DataFrame, op: str, after_image: Column
) -> DataFrame:
    before_image = F.struct(*affected_df.columns)
    return affected_df.select(
        F.lit(op).alias("op"), before_image.alias("antes"), after_image.alias("despues")
    )

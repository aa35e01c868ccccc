"""Reports derived from each employee's ordered change history.

The initial snapshot row is prepended to the employee's changes, and each change is paired with the
previous row. Duplicates are then adjacent, so they can be dropped without an extra shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthfold.operators.asof import as_of_join
from monthfold.operators.ordered import (
    lead_value,
    previous,
    add_window_aggregates,
    total,
)
from monthfold.operators.skew import join_skewed
from monthfold.operators.statements import DELETE, INSERT, holds
from monthfold.plans.staff.feed import read_changes
from monthfold.sources.scratch import materialize


def find_feed_gaps(staff: DataFrame, feed: DataFrame) -> DataFrame:
    """Return changes that are inconsistent with the previous state, indicating a lost change."""
    transitions = _with_previous_state(staff, feed, ["nombre", "new_salary"])
    before = F.col("before")
    is_insert = F.col("op") == INSERT
    same_name = F.col("old_name").eqNullSafe(before["nombre"])
    same_salary = F.col("old_salary").eqNullSafe(before["new_salary"])
    problem = (
        F.when(is_insert & F.col("was_present"), "INSERT_OF_PRESENT")
        .when(~is_insert & ~F.col("was_present"), "CHANGE_OF_ABSENT")
        .when(~is_insert & ~(same_name & same_salary), "STALE_OLD_ROW")
    )
    return transitions.select(
        "seq",
        "id_empleado",
        problem.alias("problem"),
        before["seq"].alias("previous_seq"),
    ).filter(F.isnotnull("problem"))


def build_salary_history(staff: DataFrame, feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 salary history. Open-ended validity bounds are null."""
    is_present = F.col("present")
    was_present = F.col("was_present")
    salary_changed = ~F.col("sueldo_base").eqNullSafe(F.col("before.sueldo_base"))
    version_boundaries = (
        _with_previous_state(staff, feed, ["sueldo_base"])
        .filter((is_present != was_present) | (is_present & salary_changed))
        .select("id_empleado", "seq", "ts", "sueldo_base", "present")
    )
    versions = add_window_aggregates(
        version_boundaries,
        ["id_empleado"],
        ["seq"],
        keys_like=feed,
        version_number=total(is_present.cast("int")),
        valid_to=lead_value(F.col("ts")),
    )
    return versions.filter(is_present).select(
        "id_empleado",
        F.col("version_number").cast("int"),
        "sueldo_base",
        F.col("ts").alias("valid_from"),
        "valid_to",
    )


def headcounts(staff: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the `headcount` after each statement. The initial count has a null `id_sentencia`."""
    headcount_delta = F.col("present").cast("int") - F.col("was_present").cast("int")
    statements = (
        _with_previous_state(staff, feed, order=["id_sentencia", "seq"])
        .groupBy("id_sentencia")
        .agg(
            F.count_if(F.col("op") == INSERT).alias("inserts"),
            F.count_if(F.col("op") == DELETE).alias("deletes"),
            F.sum(headcount_delta).alias("growth"),
        )
        .transform(materialize)
    )
    running_totals = add_window_aggregates(
        statements, [], ["id_sentencia"], headcount=total(F.col("growth"))
    )
    return running_totals.drop("growth")


def find_orders_after_termination(orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Return orders whose employee's latest change as of the order date was a delete."""
    changes = read_changes(feed).select("id_empleado", "seq", "ts", "present")
    # Only orders between an employee's first deletion and last reactivation can qualify. Filter to
    # these few candidates first, so the orders table is scanned once and only they are sorted.
    deleted_ts, active_ts = (
        F.when(F.col("present") == flag, F.col("ts")) for flag in (False, True)
    )
    inactive_ranges = changes.groupBy("id_empleado").agg(
        F.min(deleted_ts).alias("first_left"),
        F.when(F.max(active_ts) > F.max(deleted_ts), F.max(active_ts)).alias("back_by"),
    )
    terminated_staff = materialize(inactive_ranges.filter(F.isnotnull("first_left")))
    columns = ("id_orden", "id_empleado", "fec_orden", "subtotal")
    order_date = F.col("fec_orden")
    candidate_orders = (
        join_skewed(orders.select(*columns), terminated_staff, ["id_empleado"])
        .filter(
            (order_date >= F.col("first_left")) & ~holds(order_date >= F.col("back_by"))
        )
        .select(*columns)
    )
    orders_with_state = as_of_join(
        materialize(candidate_orders.distinct()),
        changes,
        key="id_empleado",
        at="fec_orden",
        since="ts",
        tie="seq",
        into="state",
    )
    return orders_with_state.filter(~F.col("state.present")).select(
        *columns, F.col("state.ts").alias("left_at")
    )


def _with_previous_state(
    staff: DataFrame,
    feed: DataFrame,
    lag_cols: Sequence[str] = (),
    order: Sequence[str] = ("seq",),
) -> DataFrame:
    """Return initial rows and deduplicated changes with the lagged `before` and `was_present`."""
    initial_staff = staff.select("id_empleado", "nombre", "sueldo_base").withColumns(
        {"new_salary": F.col("sueldo_base"), "present": F.lit(True)}
    )
    events = read_changes(feed).unionByName(initial_staff, allowMissingColumns=True)
    before = previous(F.struct("seq", "present", *lag_cols))
    lagged = add_window_aggregates(
        events, ["id_empleado"], order, keys_like=feed, before=before
    )
    deduped = lagged.filter(~holds(F.col("seq") == F.col("before.seq")))
    return deduped.withColumn("was_present", holds(F.col("before.present")))

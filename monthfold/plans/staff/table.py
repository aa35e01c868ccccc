"""The stored staff table, maintained by change feed merges and direct DML statements.

Merges and statements share one state table, write the same audit tables and refresh the headcount.
Rows affected by a statement are also logged in `changes` with their `release` number. They have no
`seq`, which only the feed assigns, and remain in effect until a newer feed change overwrites them.

The table is hash-bucketed. After the initial load, only changed rows are upserted into their
buckets; deletes are tombstones with `present` set to false. The headcount is updated incrementally.
"""

from collections.abc import Callable, Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthfold.functions.literals import literal_dataframe
from monthfold.functions.money import sum_or_zero
from monthfold.operators.error_log import add_audit_columns
from monthfold.operators.keyed import last_per_key, unseen
from monthfold.operators.statements import (
    DELETE,
    INSERT,
    UPDATE,
    StatementResult,
    TargetTable,
    delete_where,
    holds,
    split_insert,
    update_where,
)
from monthfold.plans.monthly import JobRun
from monthfold.plans.staff.audit import (
    build_audit_entries,
    audit_tables,
    audit_changes,
    filter_unlogged_changes,
)
from monthfold.plans.staff.feed import (
    MINIMUM_SALARY,
    is_known_op,
    is_underpaid_hire,
    read_changes,
)
from monthfold.sources.buckets import BucketedTable
from monthfold.sources.schemas import SCHEMAS
from monthfold.sources.scratch import materialize, scratch_scope
from monthfold.sources.store import Release, Store

STAFF = "staff"
CHANGES = "changes"
HEADCOUNT = "headcount"
UNKNOWN_OPS = "unknown_ops"
# Active staff plus tombstones for former employees, so that late, older changes are ignored.
STAFF_STATE = "everyone"
STAFF_STATE_TABLE = BucketedTable(STAFF_STATE, "id_empleado")
_STREAM_MANAGED_MARKER = "kept by a stream"

STATE_COLUMNS = ("nombre", "sueldo_base", "last_seq", "present")

# The two base tables of the team view.
TEAM_VIEW = {
    "equipos": TargetTable(
        ["id_equipo"], {"id_equipo": "id_equipo", "nombre_equipo": "nombre_equipo"}
    ),
    "jugadores": TargetTable(
        ["id_jugador"],
        {
            "id_jugador": "id_empleado",
            "nombre_jugador": "despues.nombre",
            "id_equipo": "id_equipo",
        },
    ),
}


def initial_state(staff: DataFrame) -> DataFrame:
    """Add default `last_seq` and `present` columns to a staff table that does not have them yet."""
    defaults = {"last_seq": F.lit(None).cast("long"), "present": F.lit(True)}
    missing = {
        name: value for name, value in defaults.items() if name not in staff.columns
    }
    return staff.withColumns(missing)


def latest_state(feed: DataFrame) -> DataFrame:
    """Return each employee's state from their latest change, which supersedes all earlier ones."""
    changes = read_changes(feed).withColumnRenamed("seq", "last_seq")
    return last_per_key(
        changes.select("id_empleado", *STATE_COLUMNS), ["id_empleado"], "last_seq"
    )


def apply_changes(staff: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge a change feed into a staff table. Deleted rows remain, with `present` set to false.

    A change applies only if it is newer than the row's `last_seq`, so duplicate or late changes
    can safely be merged into the result. Columns that are not in the feed keep their values.
    """
    return _merge_latest_changes(initial_state(staff), latest_state(feed)).drop(
        "changed"
    )


def filter_active_staff(state: DataFrame) -> DataFrame:
    """Return the active employees, without the `present` column."""
    return state.filter("present").drop("present")


def headcount(staff: DataFrame) -> DataFrame:
    """Return the employee count as a single-row DataFrame."""
    return staff.agg(F.count("*").alias("headcount"))


def merge_feed(store: Store, opening: DataFrame, feed: DataFrame) -> DataFrame:
    """Merge a feed into the stored staff, or `opening` on the first run, and return the new staff.

    The audit tables and headcount are published in the same release, and changes with an unknown
    operation are quarantined. The merge is idempotent. After the first run, it reads only the
    buckets of the employees in the feed.
    """
    with scratch_scope(), store.release() as release:
        if release.table(STAFF_STATE):
            _open(release, opening)
            latest = materialize(latest_state(feed))
            existing = STAFF_STATE_TABLE.find(release, latest).withColumn(
                "was_present", F.col("present")
            )
            changed = materialize(
                _merge_latest_changes(existing, latest).filter("changed")
            )
        else:
            all_ids = opening.select("id_empleado").union(feed.select("id_empleado"))
            STAFF_STATE_TABLE.load(
                release, apply_changes(opening, feed), sized_like=all_ids
            )
            changed = None
        unknown_ops = feed.filter(~is_known_op()).distinct()
        release.append(
            UNKNOWN_OPS, filter_unlogged_changes(release, unknown_ops, [UNKNOWN_OPS])
        )
        audit_changes(release, feed)
        _publish_staff(release, changed)
    return release.read(STAFF)


def initialize_staff(store: Store, opening: DataFrame) -> None:
    """Write the initial staff, headcount and empty audit tables, unless already initialized."""
    with store.release() as release:
        _open(release, opening)


def initialize_for_stream(store: Store, opening: DataFrame) -> None:
    """Initialize the state table with a stream as its only writer.

    The stream's state would not reflect changes made by other writers.
    """
    with store.release({_STREAM_MANAGED_MARKER: True}) as release:
        if release.table(STAFF):
            raise ValueError(
                "merges or statements keep this staff table; give the stream its own"
            )
        if STAFF_STATE_TABLE.buckets(release):
            release.withdraw()
        else:
            STAFF_STATE_TABLE.load(
                release,
                _read_staff_state(release, opening).select(
                    "id_empleado", *STATE_COLUMNS
                ),
            )


def insert_staff(
    store: Store, opening: DataFrame, hires: DataFrame, at: datetime | None = None
) -> JobRun:
    """Atomically insert rows into the stored staff, initialized from `opening` on the first run.

    `hires` has `id_empleado` and any other staff columns; omitted columns are null. Salaries are
    raised to the minimum, and each hire is logged with timestamp `at` (default: now). A null,
    duplicate or already active ID rejects the statement, and the result gives the reason. A former
    employee's ID may be reused.
    """
    with scratch_scope(), store.release() as release:
        _open(release, opening)
        schema = release.read(STAFF).schema.toNullable()
        if invalid_columns := set(hires.columns) - (set(schema.names) - {"last_seq"}):
            raise ValueError(
                f"a hire cannot be given {', '.join(sorted(invalid_columns))}"
            )
        incoming = materialize(hires.to(schema).drop("last_seq"))
        matched = STAFF_STATE_TABLE.find(release, incoming)
        existing = materialize(matched.select("id_empleado", "last_seq", "present"))
        ids = incoming.select("id_empleado").union(
            existing.filter("present").select("id_empleado")
        )
        key_violations = (
            ids.groupBy("id_empleado")
            .count()
            .filter("count > 1 OR id_empleado IS NULL")
        )
        if violation_count := key_violations.count():
            release.withdraw()
            return JobRun.refused(
                hires, f"{violation_count} id(s) are null, repeated or on the staff"
            )
        # A rehired employee keeps `last_seq`, so that older feed changes are still ignored.
        new_rows = incoming.join(existing.drop("present"), "id_empleado", "left")
        images = F.lit(None).cast(schema).alias("antes"), F.struct(*schema.names).alias(
            "despues"
        )
        return JobRun(_commit_changes(release, INSERT, new_rows.select(*images), at))


def update_staff(
    store: Store,
    opening: DataFrame,
    condition: Column,
    assignments: Mapping[str, Column],
    at: datetime | None = None,
    among: DataFrame | None = None,
) -> StatementResult:
    """Update matching rows of the stored staff, initialized from `opening` on the first run.

    Changes are logged with timestamp `at` (default: now). `among` restricts the statement to a
    DataFrame of IDs, so that only their buckets are read.
    """
    if "id_empleado" in assignments:
        raise ValueError(
            "id_empleado ties an employee to the feed and cannot be assigned"
        )
    return _run_statement(
        store,
        opening,
        UPDATE,
        lambda staff: update_where(staff, condition, assignments),
        at,
        among,
    )


def delete_staff(
    store: Store,
    opening: DataFrame,
    condition: Column | None = None,
    at: datetime | None = None,
    among: DataFrame | None = None,
) -> StatementResult:
    """Delete matching rows from the stored staff. See `update_staff` for the shared parameters."""
    return _run_statement(
        store, opening, DELETE, lambda df: delete_where(df, condition), at, among
    )


def insert_through_team_view(store: Store, feed: DataFrame) -> None:
    """Insert team and player rows for hires that have a team, skipping existing keys."""
    view_rows = feed.filter((F.col("op") == INSERT) & F.isnotnull("id_equipo"))
    with store.release() as release:
        for name, df in split_insert(view_rows, "seq", TEAM_VIEW).items():
            release.append(name, unseen(df, release.stored(name), TEAM_VIEW[name].key))


def _merge_latest_changes(state: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply each employee's latest change if it is newer, and flag those rows as `changed`."""
    change = F.col("change")
    is_newer = F.coalesce(change["last_seq"] > F.col("last_seq"), change.isNotNull())
    merged = {
        name: F.when(is_newer, change[name]).otherwise(F.col(name))
        for name in STATE_COLUMNS
    }
    changes = latest.select("id_empleado", F.struct(*STATE_COLUMNS).alias("change"))
    joined = state.join(changes, "id_empleado", "full")
    return joined.withColumns(merged | {"changed": is_newer}).drop("change")


def _run_statement(
    store: Store,
    opening: DataFrame,
    op: str,
    statement: Callable[[DataFrame], StatementResult],
    at: datetime | None,
    among: DataFrame | None,
) -> StatementResult:
    with scratch_scope(), store.release() as release:
        _open(release, opening)
        staff = (
            release.read(STAFF)
            if among is None
            else filter_active_staff(STAFF_STATE_TABLE.find(release, among))
        )
        changes = _commit_changes(release, op, statement(staff).changes, at)
    return StatementResult(release.read(STAFF), changes)


def _commit_changes(
    release: Release, op: str, images: DataFrame, at: datetime | None
) -> DataFrame:
    """Log, audit and apply a statement's before (`antes`) and after (`despues`) row images."""
    image = F.col("antes" if op == DELETE else "despues")
    change_records = add_audit_columns(images, at=at).select(
        F.lit(release.number).alias("release"),
        F.lit(op).alias("op"),
        F.col("logged_at").alias("ts"),
        image["id_empleado"].alias("id_empleado"),
        "antes",
        "despues",
    )
    staged = release.stage(CHANGES, change_records)
    release.append(CHANGES, staged)
    changes = release.read(staged)
    null_long = F.lit(None).cast("long")
    feed = changes.withColumns({"seq": null_long, "id_sentencia": null_long})
    for table, entries in audit_tables(build_audit_entries(feed), [op]).items():
        release.append(table, entries)

    salary = F.when(is_underpaid_hire(), MINIMUM_SALARY).otherwise(image["sueldo_base"])
    changed = changes.select(
        image.withField("sueldo_base", salary).alias("row")
    ).select("row.*")
    presence_flags = {
        "was_present": F.lit(op != INSERT),
        "present": F.lit(op != DELETE),
    }
    _publish_staff(release, changed.withColumns(presence_flags))
    return changes


def _open(release: Release, opening: DataFrame) -> None:
    if _STREAM_MANAGED_MARKER in release.marks:
        raise ValueError(
            "a stream keeps this staff table; send changes through its feed"
        )
    if STAFF_STATE_TABLE.buckets(release):
        return
    STAFF_STATE_TABLE.load(release, _read_staff_state(release, opening))
    empty_feed = literal_dataframe(opening.sparkSession, [], SCHEMAS["empleado_cambio"])
    for table, entries in audit_tables(build_audit_entries(empty_feed)).items():
        release.create(table, entries.schema.simpleString())
    _publish_staff(release)


def _read_staff_state(release: Release, opening: DataFrame) -> DataFrame:
    return (
        release.read(STAFF_STATE)
        if release.table(STAFF_STATE)
        else initial_state(opening)
    )


def _publish_staff(release: Release, changed: DataFrame | None = None) -> None:
    """Publish the active employees as `staff` and refresh the headcount.

    If `changed` is given, only those rows are upserted, and their `was_present` flag is used to
    update the headcount incrementally.
    """
    if changed is None:
        new_headcount = headcount(filter_active_staff(release.read(STAFF_STATE)))
    else:
        STAFF_STATE_TABLE.upsert(
            release, changed.select(release.table(STAFF_STATE).schema.names)
        )
        deltas = changed.select(
            F.col("present").cast("long") - holds("was_present").cast("long")
        )
        headcount_with_deltas = release.read(HEADCOUNT).union(deltas)
        new_headcount = headcount_with_deltas.agg(
            sum_or_zero("headcount").alias("headcount")
        )
    release.replace(HEADCOUNT, new_headcount)
    release.replace(STAFF, replace(release.table(STAFF_STATE), alive="present"))

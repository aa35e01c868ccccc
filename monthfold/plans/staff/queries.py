"""Preconfigured runs of the staff jobs and reports. Each run publishes to a temporary store."""

from datetime import date, timedelta
from decimal import Decimal
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from monthfold.functions.money import apply_rate, null_to_zero
from monthfold.operators.joins import attach_aggregates, add_scalar_aggregate
from monthfold.operators.statements import DELETE, INSERT, UPDATE, compute_change_feed
from monthfold.plans.staff import audit, history, table
from monthfold.sources.extracts import Extracts
from monthfold.sources.store import create_temp_store

LOW_SALARY = 400_000
DELIVERY_DAYS = [date(2022, 12, 31), date(2023, 6, 30), date(2023, 7, 7)]


def employee_changes_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change feed into the staff table and update its audit tables and headcount."""
    staff = table.merge_feed(
        create_temp_store(spark, "staff"), *_load_staff_and_feed(spark, data_dir)
    )
    return staff.select("id_empleado", "nombre", "sueldo_base", "last_seq")


def employee_update_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log every update with the old name and the salary before and after."""
    return (
        _run_audit(spark, data_dir, UPDATE)
        .select(
            "seq", "id_empleado", "nombre", "old_salary", "new_salary", "ts", "note"
        )
        .withColumnsRenamed({"nombre": "old_name", "ts": "changed_at"})
    )


def employee_hire_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and log every hire, enforcing the minimum salary."""
    return _run_audit(spark, data_dir, INSERT).select(
        "seq",
        "id_empleado",
        "nombre",
        "sueldo_base",
        "raised",
        F.col("ts").alias("hired_at"),
    )


def employee_leaver_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the employee ID, name and timestamp of every deletion."""
    deletions = _run_audit(spark, data_dir, DELETE)
    return deletions.select(
        "seq", "id_empleado", "nombre", F.col("ts").alias("deleted_at")
    )


def team_view_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route hires inserted through the team view to the team and player tables, and return both."""
    store = create_temp_store(spark, "teams")
    table.insert_through_team_view(
        store, Extracts(spark, data_dir).table("empleado_cambio")
    )
    teams, players = map(store.snapshot().read, table.TEAM_VIEW)
    return (
        teams.select(F.lit("equipos"), "id_equipo", "nombre_equipo", "id_equipo")
        .toDF("target", "row_id", "name", "id_equipo")
        .union(
            players.select(
                F.lit("jugadores"), "id_jugador", "nombre_jugador", "id_equipo"
            )
        )
    )


def salary_update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a 4.5% raise to employees hired from 2010 to 2020 who earn under 400,000."""
    salary = F.col("sueldo_base")
    hired_in_range = F.col("fecha_contrato").between(
        date(2010, 1, 1), date(2020, 12, 31)
    )
    staff, changes = table.update_staff(
        create_temp_store(spark, "staff"),
        Extracts(spark, data_dir).table("empleado"),
        (salary < LOW_SALARY) & hired_in_range,
        _salary_raise_assignments(),
    )
    old_salaries = changes.select(
        "antes.id_empleado", "op", F.col("antes.sueldo_base").alias("was")
    )
    return staff.join(old_salaries, "id_empleado", "left").select(
        "id_empleado",
        F.coalesce("was", salary).alias("old_salary"),
        salary.alias("new_salary"),
        F.isnotnull("op").alias("matched"),
    )


def unpaid_employee_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete zero-salary employees and return every employee's outcome with the new headcount."""
    store = create_temp_store(spark, "staff")
    staff = Extracts(spark, data_dir).table("empleado")
    remaining_staff, changes = table.delete_staff(
        store, staff, F.col("sueldo_base") == 0
    )
    deleted_staff = changes.select("antes.*", F.lit("DELETED").alias("outcome"))
    all_staff = remaining_staff.withColumn("outcome", F.lit("KEPT")).unionByName(
        deleted_staff
    )
    report = all_staff.select("id_empleado", "nombre", "sueldo_base", "outcome")
    return add_scalar_aggregate(
        report, "headcount", store.read(table.HEADCOUNT), F.max("headcount")
    )


def staff_statement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pre-2023 changes, raise low salaries, delete zero-salary staff, then merge the rest.

    Returns each employee's final state, salary before and after the raise, and audit entry counts.
    """
    (initial_staff, feed), store = _load_staff_and_feed(
        spark, data_dir
    ), create_temp_store(spark, "staff")
    [cutoff_seq] = (
        feed.filter(F.col("ts") >= F.lit(date(2023, 1, 1))).agg(F.min("seq")).first()
    )
    before_cutoff = F.lit(True) if cutoff_seq is None else F.col("seq") < cutoff_seq
    salary = F.col("sueldo_base")
    table.merge_feed(store, initial_staff, feed.filter(before_cutoff))
    _, raises = table.update_staff(
        store, initial_staff, salary < LOW_SALARY, _salary_raise_assignments()
    )
    table.delete_staff(store, initial_staff, salary == 0)
    table.merge_feed(store, initial_staff, feed.filter(~before_cutoff))

    snapshot = store.snapshot()
    join_keys = ["id_empleado"]
    salary_changes = raises.select(
        *join_keys, "antes.sueldo_base", "despues.sueldo_base"
    )
    is_present = F.col("present")
    final_cols = (
        F.when(is_present, F.col(name)).alias(name)
        for name in ("nombre", "sueldo_base")
    )
    updates, deletions = map(
        snapshot.read, ("auditoria_empleados", "empleados_eliminados")
    )
    return (
        snapshot.read(table.STAFF_STATE)
        .select(*join_keys, "present", *final_cols)
        .join(
            salary_changes.toDF(*join_keys, "old_salary", "new_salary"),
            join_keys,
            "left",
        )
        .transform(attach_aggregates, updates, join_keys, updates_logged=F.count("*"))
        .transform(
            attach_aggregates, deletions, join_keys, deletions_logged=F.count("*")
        )
    )


def staff_merges_by_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed in four batches, each overlapping the previous batch by one week.

    Returns the stored headcount and the logged hire, update and departure counts after each batch.
    """
    (initial_staff, feed), store = _load_staff_and_feed(
        spark, data_dir
    ), create_temp_store(spark, "staff")
    log_tables = {
        "hires": "hires",
        "updates": "log_salarios",
        "departures": "empleados_eliminados",
    }
    load_date = F.col("fecha_carga")
    batch_metrics = []
    for batch_id, (start_date, end_date) in enumerate(
        pairwise([None, *DELIVERY_DAYS, None]), start=1
    ):
        batch = (
            feed.filter(load_date > start_date - timedelta(weeks=1))
            if start_date
            else feed
        )
        table.merge_feed(
            store,
            initial_staff,
            batch.filter(load_date <= end_date) if end_date else batch,
        )
        snapshot = store.snapshot()
        metrics_df = snapshot.read(table.HEADCOUNT).select(
            F.lit(batch_id).alias("delivery"), "headcount"
        )
        for metric, log_table in log_tables.items():
            metrics_df = add_scalar_aggregate(
                metrics_df, metric, snapshot.read(log_table), F.count("*")
            )
        batch_metrics.append(metrics_df)
    return reduce(DataFrame.union, batch_metrics)


def headcount_by_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headcount after each statement that inserts or deletes, and store the latest."""
    counts = history.headcounts(*_load_staff_and_feed(spark, data_dir))
    is_initial = F.isnull("id_sentencia")
    has_insert_or_delete = F.col("inserts") + F.col("deletes") > 0
    latest = F.max(F.struct("id_sentencia", "headcount"))["headcount"]
    latest_df = counts.filter(is_initial | has_insert_or_delete).agg(
        null_to_zero(latest).alias("headcount")
    )
    create_temp_store(spark, "staff").replace(table.HEADCOUNT, latest_df)
    return counts.filter(has_insert_or_delete)


def change_feed_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return changes whose before image is inconsistent with the previous state."""
    return history.find_feed_gaps(*_load_staff_and_feed(spark, data_dir))


def staff_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the feed to at most one net change per employee, with old and new values."""
    staff, feed = _load_staff_and_feed(spark, data_dir)
    initial_staff = staff.select("id_empleado", "nombre", "sueldo_base")
    final_staff = table.filter_active_staff(table.apply_changes(initial_staff, feed))
    return compute_change_feed(initial_staff, final_staff, ["id_empleado"]).select(
        "id_empleado",
        "op",
        F.col("antes.nombre").alias("old_name"),
        F.col("despues.nombre").alias("new_name"),
        F.col("antes.sueldo_base").alias("old_salary"),
        F.col("despues.sueldo_base").alias("new_salary"),
    )


def salary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's salaries with their validity periods."""
    return history.build_salary_history(*_load_staff_and_feed(spark, data_dir))


def orders_after_leaving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that would earn commission for an employee deleted as of the order date."""
    source = Extracts(spark, data_dir)
    return history.find_orders_after_termination(
        source.table("orden"), source.table("empleado_cambio")
    )


def _salary_raise_assignments() -> dict[str, Column]:
    return {"sueldo_base": apply_rate(F.col("sueldo_base"), F.lit(Decimal("1.045")))}


def _load_staff_and_feed(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    source = Extracts(spark, data_dir)
    return source.table("empleado"), source.table("empleado_cambio")


def _run_audit(spark: SparkSession, data_dir: str, op: str) -> DataFrame:
    feed = Extracts(spark, data_dir).table("empleado_cambio")
    with create_temp_store(spark, "staff").release() as release:
        return audit.audit_changes(release, feed, [op])

"""Streaming queries that process all available data in an extract and return the stored result."""

from pyspark.sql import DataFrame, SparkSession

from monthfold.operators.joins import union_with_label
from monthfold.plans.monthly import DETAIL, ERRORS
from monthfold.plans.sales.commissions import TOTALS
from monthfold.plans.staff.audit import LOGS
from monthfold.plans.staff.table import STAFF_STATE, HEADCOUNT, filter_active_staff
from monthfold.sources.extracts import Extracts
from monthfold.sources.store import create_temp_store
from monthfold.streaming import marina, sales, staff


def stream_order_commissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders and return the allowance and commission for each dated order."""
    source = Extracts(spark, data_dir)
    store = create_temp_store(spark, "sales-stream")
    sales.follow_commissions(source.stream("orden"), source, store).awaitTermination()
    return store.read(DETAIL).select(
        "mes",
        "anno",
        "id_orden",
        "run_empleado",
        "store",
        "allowance",
        "commission",
        "total",
    )


def stream_order_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders and return the numbered error log of failed lookups."""
    source = Extracts(spark, data_dir)
    store = create_temp_store(spark, "sales-stream")
    sales.follow_commissions(source.stream("orden"), source, store).awaitTermination()
    return store.read(ERRORS)


def stream_seller_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders and return each seller's commission total per month."""
    source = Extracts(spark, data_dir)
    store = create_temp_store(spark, "sales-stream")
    sales.follow_seller_totals(source.stream("orden"), source, store).awaitTermination()
    return store.read(TOTALS)


def stream_sales_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream orders and return daily sales and the grand total."""
    source = Extracts(spark, data_dir)
    store = create_temp_store(spark, "sales-stream")
    sales.start_sales_total_stream(source.stream("orden"), store).awaitTermination()
    daily_df, grand_total_df = map(
        store.snapshot().read, (sales.DAILY_SALES, sales.GRAND_TOTAL)
    )
    return union_with_label("scope", {"DAY": daily_df, "ALL": grand_total_df})


def stream_employee_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staff changes and return the union of all five audit tables."""
    source = Extracts(spark, data_dir)
    store = create_temp_store(spark, "staff-stream")
    staff.start_audit_stream(source.stream("empleado_cambio"), store).awaitTermination()
    snapshot = store.snapshot()
    return union_with_label(
        "audit_table", {name: snapshot.read(name) for name in LOGS}
    ).select(
        "audit_table",
        "seq",
        "ts",
        "id_empleado",
        "nombre",
        "old_salary",
        "new_salary",
        "note",
    )


def stream_employee_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staff changes and return the resulting table of active staff."""
    source = Extracts(spark, data_dir)
    store = create_temp_store(spark, "staff-stream")
    staff.follow_staff(
        source.stream("empleado_cambio"), source, store
    ).awaitTermination()
    return filter_active_staff(store.read(STAFF_STATE))


def stream_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream staff changes and return the headcount as a single row."""
    source = Extracts(spark, data_dir)
    store = create_temp_store(spark, "staff-stream")
    staff.follow_headcount(
        source.stream("empleado_cambio"), source, store
    ).awaitTermination()
    return store.read(HEADCOUNT)


def stream_salary_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream hires, raises and departures and return total base salary as a single row."""
    source = Extracts(spark, data_dir)
    store = create_temp_store(spark, "staff-stream")
    staff.follow_salary_bill(
        source.stream("empleado_cambio"), source, store
    ).awaitTermination()
    return store.read(staff.SALARY_BILL)


def stream_member_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings and return each member's consumption and rating per period."""
    source = Extracts(spark, data_dir)
    store = create_temp_store(spark, "marina-stream")
    marina.follow_consumption(
        source.stream("consumo"), source, store
    ).awaitTermination()
    return store.read(marina.MEMBER_TOTALS)

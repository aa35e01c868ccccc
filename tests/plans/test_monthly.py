"""Tests for monthly runs and backfills that share a store."""

from dataclasses import replace
from datetime import date, datetime
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from monthfold import Extracts, Store
from monthfold.functions.periods import PeriodStyle
from monthfold.operators import skew
from monthfold.plans.close.queries import backfill_error_log
from monthfold.plans.hotel import billing
from monthfold.plans.payroll import pay
from monthfold.plans.sales import commissions, orders
from monthfold.settings import HOT_KEY_ROWS, TASK_BYTES
from tests.cases import STATIC_TABLES, ORDERS
from tests.support import (
    to_multiset,
    read_store_contents,
    list_table_files,
    max_task_row_share,
)

MONTHS = [date(2023, month, 1) for month in (5, 6, 7)]
JOBS = {
    "sales": (commissions, {}, PeriodStyle.COMPACT),
    "hotel": (billing, {"exchange_rate": 840}, PeriodStyle.SLASHED),
    "payroll": (pay, {}, PeriodStyle.COMPACT),
}


@pytest.mark.parametrize("name", JOBS)
def test_backfill_restores_history_overwritten_by_monthly_run(
    spark, sample_dir, store, name
):
    (job, options, style), source = JOBS[name], Extracts(spark, sample_dir)
    backfill = partial(job.backfill, source, store, **options)
    june = style.parse(period := f"06{style.value}2023")

    def read_outputs():
        snapshot = store.snapshot()
        tables = {
            table: to_multiset(snapshot.read(table).drop("error_id"))
            for table in snapshot.names
        }
        return tables, to_multiset(snapshot.read("errors"), "month_start", "error_id")

    assert backfill() == []
    history = read_outputs()
    assert job.run(source, store, period=period, **options).published
    assert set(to_multiset(store.read("detail"), "month_start")) == {(june,)}

    assert backfill() == [] and read_outputs() == history
    assert backfill(months=[june], rerun=True) == [] and read_outputs() == history


def test_large_sales_backfill_is_written_in_small_tasks(
    spark, sample_dir, store, configure
):
    source = Extracts(spark, sample_dir)
    expected = to_multiset(commissions.price_months(source, MONTHS))
    configure({TASK_BYTES.key: 100_000, "spark.sql.shuffle.partitions": 2})

    commissions.backfill(source, store, MONTHS)

    assert max_task_row_share(list_table_files(store, "detail")) < 0.25
    assert to_multiset(store.read("detail")) == expected


@pytest.mark.parametrize("name", ["hotel", "payroll"])
def test_large_backfill_is_repartitioned_by_month(
    spark, sample_dir, configure, tmp_path, name
):
    (job, options, _), source = JOBS[name], Extracts(spark, sample_dir)
    small_store, large_store = (
        Store(spark, tmp_path / size) for size in ("small", "large")
    )
    job.backfill(source, small_store, months=MONTHS, **options)
    configure({TASK_BYTES.key: 5000 if name == "hotel" else 60_000})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})

    job.backfill(source, large_store, months=MONTHS, **options)

    files = list_table_files(large_store, "detail")
    assert len(files) == len(MONTHS) and max_task_row_share(files) < 1
    assert read_store_contents(large_store, "detail") == read_store_contents(
        small_store, "detail"
    )


def test_backfill_extracts_each_error_from_detail_once(
    spark, extracts, store, any_size
):
    out_of_range_orders = [
        ORDERS[0] | {"id_orden": n, "subtotal": -1} for n in (None, 5, 4, 3, 2, 1)
    ]
    july_order = out_of_range_orders[1] | {"fec_orden": datetime(2023, 7, 1)}
    source = extracts(orden=[*out_of_range_orders, july_order], **STATIC_TABLES)
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(
        lambda routine: call_count.add(1) or True, "boolean"
    ).asNondeterministic()
    job = replace(
        commissions.JOB,
        annotate_errors=lambda errors_df: errors_df.filter(counting_udf("routine")),
    )

    job.backfill(store, partial(commissions.price_months, source), MONTHS)

    june_errors = [
        (MONTHS[1], *entry) for entry in enumerate([None, 1, 2, 3, 4, 5], start=1)
    ]
    logged_errors = to_multiset(
        store.read("errors"), "month_start", "error_id", "id_orden"
    )
    assert logged_errors == to_multiset([*june_errors, (MONTHS[2], 1, 5)])
    assert call_count.value == 7


def test_error_log_backfill_scans_for_months_and_hot_keys_once(
    spark, extracts, configure, monkeypatch
):
    source = extracts(orden=ORDERS, **STATIC_TABLES)
    configure({TASK_BYTES.key: 200})
    spy_targets = [
        (orders, "months_in"),
        (billing, "months_in"),
        (skew, "pieces_per_key"),
    ]
    for module, name in spy_targets:
        monkeypatch.setattr(module, name, Mock(wraps=getattr(module, name)))

    errors_df = backfill_error_log(spark, source.folder)

    assert to_multiset(
        errors_df.filter("job = 'sales'"), "error_id", "subject"
    ) == to_multiset([(1, "101"), (2, "102")])
    assert [getattr(module, name).call_count for module, name in spy_targets] == [
        1,
        1,
        1,
    ]


@pytest.mark.parametrize("compute", [commissions.price_months, pay.pay_staff])
def test_hot_order_keys_are_reusable_across_months(extracts, configure, compute):
    overrides = [
        {"id_orden": None},
        {"subtotal": None},
        {"glosa": ""},
        {"id_empleado": None},
    ]
    edge_case_orders = [
        ORDERS[0] | override for override in [*overrides, {"fec_orden": None}]
    ]
    source = extracts(orden=[*ORDERS, *edge_case_orders * 20], **STATIC_TABLES)
    month_selections = [MONTHS, MONTHS[2:], []]
    expected = [to_multiset(compute(source, months)) for months in month_selections]
    configure({TASK_BYTES.key: 200, HOT_KEY_ROWS.key: 10})

    hot_keys = orders.find_hot_order_keys(source)

    assert set(
        to_multiset(source.table("orden").filter(hot_keys.pieces > 1), "id_orden")
    ) == {(100,), (None,)}
    assert [
        to_multiset(compute(source, months, hot=hot_keys))
        for months in month_selections
    ] == expected
    assert orders.find_hot_order_keys(extracts()).pieces is None

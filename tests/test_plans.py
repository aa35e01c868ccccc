"""Query plan tests covering table scans, broadcasts and single-task bottlenecks."""

import re
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from monthfold import Extracts, Store
from monthfold.functions.periods import month_of
from monthfold.plans.hotel.billing import bill_guests, read_reservations_by_checkout
from monthfold.plans.marina.summary import summarize_members
from monthfold.plans.payroll.pay import pay_staff
from monthfold.plans.payroll.rules import WITH_SALES
from monthfold.plans.sales.commissions import backfill, price_months
from monthfold.plans.sql_functions import queries as functions
from monthfold.plans.staff.history import find_feed_gaps
from monthfold.settings import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    SCATTERED_WRITE_TASKS,
    TASK_BYTES,
)
from tests.support import (
    to_multiset,
    read_store_contents,
    deliver,
    list_table_files,
    max_task_row_share,
    physical_plan,
    unreadable,
)

JUNE = [date(2023, 6, 1)]

JOBS = {
    "sales": lambda source: price_months(source, JUNE),
    "hotel": lambda source: bill_guests(source, JUNE, 840),
    "payroll": lambda source: pay_staff(source, JUNE, WITH_SALES),
    "marina": lambda source: summarize_members(source, ["06-2023"], JUNE[0]),
    "breaks": lambda source: find_feed_gaps(
        source.table("empleado"), source.table("empleado_cambio")
    ),
    "functions": lambda source: functions.member_figures_in_sql(
        source.spark, source.folder
    ),
}


@pytest.fixture
def source(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": 2000})
    return Extracts(spark, sample_dir)


def find_table_scans(df, table):
    return [
        line for line in physical_plan(df).splitlines() if f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize("job", JOBS)
def test_plan_has_no_python_udf_cross_join_or_single_partition(source, job):
    plan = physical_plan(JOBS[job](source))
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("job", ["sales", "hotel", "payroll"])
def test_broadcasts_respect_size_thresholds(source, configure, job):
    configure({BROADCAST_BYTES.key: -1, "spark.sql.autoBroadcastJoinThreshold": -1})
    assert "Broadcast" not in physical_plan(JOBS[job](source))


@pytest.mark.parametrize("job", ["sales", "payroll"])
def test_orders_are_scanned_once_with_month_pushdown_and_column_pruning(source, job):
    [scan] = find_table_scans(JOBS[job](source), "orden")
    assert "GreaterThanOrEqual(fec_orden,2023-06-01" in scan
    assert "LessThan(fec_orden,2023-07-01" in scan
    assert "glosa" not in scan


@pytest.mark.parametrize("job, pushed", [("marina", "EqualTo"), ("functions", "In")])
def test_period_filter_is_pushed_down_to_readings_scans(source, job, pushed):
    scans = find_table_scans(JOBS[job](source), "consumo")
    assert scans and all(f"{pushed}(periodo" in scan for scan in scans)


@pytest.mark.parametrize(
    "query, year",
    [(functions.order_figures_in_sql, 2023), (functions.employee_figures_in_sql, 2022)],
)
def test_month_filter_is_pushed_down_to_all_order_scans_in_sql_functions(
    source, query, year
):
    scans = find_table_scans(query(source.spark, source.folder), "orden")
    bounds = (
        f"GreaterThanOrEqual(fec_orden,{year}-06-01",
        f"LessThan(fec_orden,{year}-07-01",
    )
    assert scans and all(bound in scan for scan in scans for bound in bounds)


def test_guests_are_scanned_once_for_billing_and_once_more_for_all_metrics(source):
    assert len(find_table_scans(JOBS["hotel"](source), "huesped")) == 1
    assert (
        len(
            find_table_scans(
                functions.guest_figures_in_sql(source.spark, source.folder), "huesped"
            )
        )
        == 2
    )


def test_checkout_month_filter_is_pushed_down_to_reservations_scan(source):
    [scan] = find_table_scans(JOBS["hotel"](source), "reserva")
    assert "Or(GreaterThanOrEqual(ingreso,2023-05-01),GreaterThan(estadia,31))" in scan
    assert "Or(LessThan(ingreso,2023-07-01),LessThan(estadia,0))" in scan


def test_sorted_reservations_scan_skips_files_that_cannot_match_checkout_month(
    spark, tmp_path
):
    days = [date(2022, 1, 1) + timedelta(n) for n in range(900)]
    stays = [(day, nights) for day in days for nights in (0, 1, 6, 20, None)]
    stays += [
        (date(2022, 2, 1), 500),
        (date(2024, 3, 1), -250),
        (date(2023, 5, 31), 2**63 - 1),
    ]
    rows_by_month = defaultdict(list)
    folder = tmp_path / "reserva.parquet"
    for day, nights in stays:
        rows_by_month[f"{day:%Y-%m}"].append({"ingreso": day, "estadia": nights})
    for rows in rows_by_month.values():
        deliver(folder, "reserva", rows)

    required_months = ["2022-02", "2023-05", "2023-06", "2024-03"]
    files = zip(rows_by_month, sorted(folder.iterdir()))
    with unreadable(
        [file for month, file in files if month not in required_months],
        keep_footers=True,
    ):
        actual = to_multiset(
            read_reservations_by_checkout(Extracts(spark, tmp_path), JUNE),
            "ingreso",
            "estadia",
        )
    june_ordinals = range(JUNE[0].toordinal(), JUNE[0].toordinal() + 30)
    non_null_stays = [(day, nights) for day, nights in stays if nights is not None]
    assert actual == to_multiset(
        [(day, n) for day, n in non_null_stays if day.toordinal() + n in june_ordinals]
    )


def test_orders_partitioned_by_month_use_partition_pruning(spark, source, tmp_path):
    orders_df = source.table("orden").withColumn(
        "month_start", month_of(F.col("fec_orden"))
    )
    orders_df.write.partitionBy("month_start").parquet(f"{tmp_path}/orden.parquet")

    priced_df = price_months(
        source.using(orden=Extracts(spark, tmp_path).table("orden")), JUNE
    )

    [scan] = find_table_scans(priced_df, "orden")
    assert re.search(r"PartitionFilters: \[[^]]*2023-06-01", scan)
    assert to_multiset(priced_df) == to_multiset(price_months(source, JUNE))


def test_backfill_with_many_tasks_writes_few_files(spark, source, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    file_counts, contents = {}, {}
    for threshold in (7, 8):
        configure({SCATTERED_WRITE_TASKS.key: threshold})
        store = Store(spark, tmp_path / str(threshold))
        backfill(source, store, [date(2023, 5, 1), *JUNE])
        file_counts[threshold], contents[threshold] = len(
            store.read("detail").inputFiles()
        ), read_store_contents(store)
    assert file_counts == {7: 2, 8: 16} and contents[7] == contents[8]


@pytest.mark.parametrize("hot_key_rows", [50, 50_000])
def test_backfill_tasks_stay_small_with_seller_shuffle_join(
    source, store, configure, hot_key_rows
):
    expected = to_multiset(price_months(source, JUNE))
    configure({BROADCAST_BYTES.key: 8000, "spark.sql.autoBroadcastJoinThreshold": -1})
    configure({TASK_BYTES.key: 20_000, HOT_KEY_ROWS.key: hot_key_rows})
    configure({"spark.sql.shuffle.partitions": 2})
    assert "SortMergeJoin [id_empleado" in physical_plan(price_months(source, JUNE))

    backfill(source, store, JUNE)

    assert max_task_row_share(list_table_files(store, "detail")) < 0.4
    assert to_multiset(store.read("detail")) == expected


def test_override_of_unknown_extract_is_rejected(spark, source):
    with pytest.raises(ValueError, match="orders"):
        source.using(orders=spark.range(1))

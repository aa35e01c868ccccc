"""Streaming tests covering out-of-order and duplicate input, restarts and micro-batch replay."""

import os
import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from monthfold import Extracts, Store
from monthfold.plans.credit.accounts import ACCOUNTS
from monthfold.plans.sales import commissions
from monthfold.plans.sales.sql import MONTHLY_COMMISSION_ERRORS
from monthfold.plans.staff.audit import LOGS
from monthfold.plans.staff.table import delete_staff, filter_active_staff, merge_feed
from monthfold.sources.folders import Folder
from monthfold.sources.inbox import Inbox
from monthfold.sources.schemas import SCHEMAS
from monthfold.streaming import credit, hotel, marina, payroll, sales, sql, staff
from monthfold.streaming.differences import compute_signed_deltas
from monthfold.streaming.runner import publish_batches
from tests.awkward import generate_edge_case_tables
from tests.cases import (
    STATIC_TABLES,
    ORDERS,
    READING_COLUMNS,
    REQUEST_COLUMNS,
    random_requests,
    reference_replay,
)
from tests.support import (
    assert_matches_sql,
    to_multiset,
    bands,
    read_store_contents,
    deliver,
    list_table_files,
    create_df,
    files_in_other_buckets,
    records,
    unreadable,
)

TABLES = generate_edge_case_tables(seed=1)


def split_into_thirds(rows):
    third = len(rows) // 3
    return [rows[:third], rows[third : 2 * third], rows[2 * third :]]


@pytest.fixture
def source(spark, awkward_dir):
    return Extracts(spark, awkward_dir)


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Restart a stream for each input batch, crashing it right after it publishes the second."""
    landing_dir = tmp_path / "landing"
    original_create_text = Folder.create_text

    def publish_and_crash(folder, name, content):
        marks_before = Store(spark, Path(folder.path).parent).snapshot().marks
        original_create_text(folder, name, content)
        if Store(spark, Path(folder.path).parent).snapshot().marks != marks_before:
            raise InterruptedError("crash for the test")

    def run_job(schema, batches, start_query):
        for batch_index, rows in enumerate(batches):
            deliver(landing_dir, schema, rows)
            stream_df = spark.readStream.schema(SCHEMAS.get(schema, schema)).parquet(
                str(landing_dir)
            )
            if batch_index == 1:
                with monkeypatch.context() as patch:
                    patch.setattr(Folder, "create_text", publish_and_crash)
                    with pytest.raises(
                        StreamingQueryException, match="crash for the test"
                    ):
                        start_query(stream_df).awaitTermination()
            start_query(stream_df).awaitTermination()

    return run_job


@pytest.fixture
def many_bands(extracts):
    """Return the edge-case tables with 200 extra allowance bands, too many for a CASE expression."""
    rows = [(n * 500, n * 500 + 480 + n % 50, Decimal(n) / 1000) for n in range(200)]
    extra_bands = bands("porcentaje_asignacion_orden", "tasa", *rows)
    return extracts(**TABLES | {"tramo": TABLES["tramo"] + extra_bands})


@pytest.mark.parametrize("tables", ["source", "many_bands"])
def test_commissions_match_sql_with_stable_sequential_error_ids(
    request, run, store, tables
):
    source = request.getfixturevalue(tables)
    error_snapshots = [set()]

    def start_query(orders_df):
        if "errors" in store.snapshot().names:
            error_snapshots.append({*store.read("errors").collect()})
        return sales.follow_commissions(orders_df, source, store)

    run("orden", split_into_thirds(TABLES["orden"]), start_query)
    columns = "mes anno id_orden run_empleado store allowance commission total".split()
    detail_df = store.read("detail").select(columns)
    errors_df = store.read("errors")
    assert_matches_sql(detail_df, source.folder, sql.STREAM_ORDER_COMMISSIONS)
    assert_matches_sql(
        errors_df.drop("error_id"), source.folder, MONTHLY_COMMISSION_ERRORS
    )
    entries = sorted(errors_df.collect())
    assert [entry.error_id for entry in entries] == [*range(1, len(entries) + 1)]
    assert all(snapshot == {*entries[: len(snapshot)]} for snapshot in error_snapshots)


def test_seller_totals_match_sql(run, source, store, as_if_large):
    run(
        "orden",
        split_into_thirds(TABLES["orden"]),
        lambda df: sales.follow_seller_totals(df, source, store),
    )
    assert_matches_sql(store.read("totals"), source.folder, sql.STREAM_SELLER_TOTALS)


def test_seller_totals_support_many_bands(many_bands, store):
    sales.follow_seller_totals(
        many_bands.stream("orden"), many_bands, store
    ).awaitTermination()
    assert_matches_sql(
        store.read("totals"), many_bands.folder, sql.STREAM_SELLER_TOTALS
    )


def test_seller_skew_after_stream_start_is_spread_across_tasks(
    spark, extracts, store, as_if_large
):
    source = extracts(**STATIC_TABLES)
    # The stub lacks the order columns, so any query on the static orders table would fail.
    static_source = source.using(orden=spark.range(0))
    query = sales.follow_commissions(
        source.stream("orden"), static_source, store, every="0 seconds"
    )
    try:
        query.processAllAvailable()
        skewed_orders = [ORDERS[0] | {"id_orden": n} for n in range(200)]
        single_partition_df = create_df(spark, "orden", skewed_orders).coalesce(1)
        single_partition_df.write.parquet(f"{source.folder}/orden.parquet", "append")
        query.processAllAvailable()
    finally:
        query.stop()
    rows_per_task = to_multiset(store.read("detail"), "_metadata.file_path")
    assert rows_per_task.total() == 200 and max(rows_per_task.values()) < 100


def test_sales_totals_match_sql(run, source, store):
    run(
        "orden",
        split_into_thirds(TABLES["orden"]),
        lambda df: sales.start_sales_total_stream(df, store),
    )
    from_clause = f"FROM ({sql.STREAM_SALES_TOTAL}) WHERE scope ="
    daily_df = store.read("daily_sales")
    grand_total_df = store.read("grand_total")
    assert_matches_sql(
        daily_df, source.folder, f"SELECT * EXCLUDE (scope) {from_clause} 'DAY'"
    )
    assert_matches_sql(
        grand_total_df, source.folder, f"SELECT order_count, total {from_clause} 'ALL'"
    )


def test_new_file_with_old_modification_time_is_processed(extracts, store):
    source = extracts(orden=[{"id_orden": 1, "subtotal": 1}])
    folder = Path(source.folder, "orden.parquet")
    sales.start_sales_total_stream(source.stream("orden"), store).awaitTermination()

    deliver(folder, "orden", [{"id_orden": 2, "subtotal": 10}])
    os.utime(max(folder.iterdir()), (10**9, 10**9))
    sales.start_sales_total_stream(source.stream("orden"), store).awaitTermination()

    assert store.read("grand_total").collect() == [(2, 11)]


def test_backlog_is_processed_in_size_limited_batches(source, store):
    query = sales.start_sales_total_stream(
        source.stream("orden", bytes_per_batch=1), store
    )
    query.awaitTermination()
    assert store.snapshot().number == 3
    assert any(
        "rocksdb" in name for name in query.lastProgress.stateOperators[0].customMetrics
    )


def test_audit_tables_match_batch_job(spark, run, source, store, tmp_path, any_size):
    batches = split_into_thirds(TABLES["empleado_cambio"])
    run("empleado_cambio", batches, lambda df: staff.start_audit_stream(df, store))
    batch_store = Store(spark, tmp_path / "batch")
    merge_feed(batch_store, source.table("empleado"), source.table("empleado_cambio"))
    assert read_store_contents(store, *LOGS) == read_store_contents(batch_store, *LOGS)


def test_staff_table_matches_sql(run, source, store):
    batches = split_into_thirds(TABLES["empleado_cambio"])
    run("empleado_cambio", batches, lambda df: staff.follow_staff(df, source, store))
    assert_matches_sql(
        filter_active_staff(store.read("everyone")),
        source.folder,
        sql.STREAM_EMPLOYEE_TABLE,
    )


def test_headcount_matches_sql(run, source, store):
    batches = split_into_thirds(TABLES["empleado_cambio"])
    run(
        "empleado_cambio", batches, lambda df: staff.follow_headcount(df, source, store)
    )
    assert_matches_sql(store.read("headcount"), source.folder, sql.STREAM_HEADCOUNT)


def test_salary_bill_matches_sql(run, extracts, store):
    max_salary = {"sueldo_base": Decimal("9999999999999999.99")}
    salary_updates = [(-n, "U", n, max_salary) for n in range(900, 920)]
    changes = TABLES["empleado_cambio"] + records(
        "seq op id_empleado despues", *salary_updates
    )
    source = extracts(empleado=TABLES["empleado"], empleado_cambio=changes)
    run(
        "empleado_cambio",
        split_into_thirds(changes),
        lambda df: staff.follow_salary_bill(df, source, store),
    )
    assert_matches_sql(store.read("salary_bill"), source.folder, sql.STREAM_SALARY_BILL)


def test_headcount_batch_reads_only_stored_count(run, extracts, store):
    source = extracts(empleado=records("id_empleado", (1,), (2,), (1000,)))

    def run_headcount_batch(*changes):
        batches = [records("seq op id_empleado", *changes)]
        run(
            "empleado_cambio",
            batches,
            lambda df: staff.follow_headcount(df, source, store),
        )
        return store.read("headcount").first()

    assert run_headcount_batch() == (3, 0, 0)
    assert run_headcount_batch((5, "D", 1), (6, "I", 2), (7, "U", 3)) == (3, 1, 1)
    all_files = {
        *Path(store.path).rglob("part-*.parquet"),
        *Path(source.folder).glob("*/part-*"),
    }
    with unreadable(all_files - list_table_files(store, "headcount")):
        assert run_headcount_batch(
            (4, "I", 1), (5, "D", 1), (8, "D", 1000), (9, "D", 4)
        ) == (2, 2, 3)


def test_signed_deltas_sum_to_latest_version_totals(run, store):
    rng = random.Random(0)
    keys = [0] * 50 + [*range(-300, 900, 37), 2**62]
    rows = [(rng.choice(keys), n, rng.randint(-9, 9), n % 2 == 0) for n in range(300)]
    latest_by_key = {key: measures for key, _, *measures in rows}

    def start_query(versions_df):
        deltas_df = compute_signed_deltas(
            versions_df, "key", "version", ["amount", "flag"]
        )
        return publish_batches(
            deltas_df, store, "moves", lambda release, df: release.append("moves", df)
        )

    batches = split_into_thirds(rng.sample(rows * 2, 600))
    run("key bigint, version int, amount int, flag boolean", batches, start_query)
    assert [*store.read("moves").groupBy().sum().first()] == [
        *map(sum, zip(*latest_by_key.values()))
    ]


def test_staff_table_rejects_mixing_streaming_and_dml_writes(source, store, tmp_path):
    initial_df = source.table("empleado")
    changes_df = source.stream("empleado_cambio")
    staff.follow_staff(changes_df, source, store).awaitTermination()
    with pytest.raises(ValueError, match="a stream keeps this staff table"):
        delete_staff(store, initial_df)
    delete_staff(dml_store := Store(store.spark, tmp_path / "other"), initial_df)
    with pytest.raises(ValueError, match="give the stream its own"):
        staff.follow_staff(changes_df, source, dml_store)


def test_backfill_rerun_rejects_store_with_streamed_commissions(extracts, store):
    source = extracts(orden=ORDERS, **STATIC_TABLES)
    sales.follow_commissions(source.stream("orden"), source, store).awaitTermination()
    before = read_store_contents(store)
    with pytest.raises(ValueError, match="a store of its own"):
        commissions.backfill(source, store, [date(2023, 6, 1)], rerun=True)
    assert read_store_contents(store) == before


def test_member_consumption_accounts_for_every_row_in_any_order(
    run, source, store, any_size
):
    rows = random.Random(0).sample(TABLES["consumo"], len(TABLES["consumo"]))
    run(
        "consumo",
        split_into_thirds(rows),
        lambda df: marina.follow_consumption(df, source, store),
    )
    assert_matches_sql(
        store.read("member_totals"), source.folder, sql.STREAM_MEMBER_CONSUMPTION
    )
    output_tables = read_store_contents(
        store, "readings", "refused", "incomplete"
    ).values()
    ids = sorted(row[0] for table in output_tables for row in table.elements())
    assert ids == sorted(row["id_lectura"] for row in rows)


def test_earlier_reading_replaces_stored_one_without_scanning_other_periods(
    run, source, store
):
    def process_readings(*rows):
        readings = records(READING_COLUMNS, *rows)
        run(
            "consumo",
            [readings],
            lambda df: marina.follow_consumption(df, source, store),
        )

    process_readings((2, 7, "A", "02-2024", 90, 9), (3, 7, "A", "01-2024", 1, 1))
    with unreadable(Path(store.path).glob("data/*/slot=01-2024/*.parquet")):
        process_readings((1, 7, "A", "02-2024", 4, 6))
    totals_df = store.read("member_totals").select(
        "periodo", "readings", "refused", "consumption"
    )
    assert to_multiset(totals_df) == to_multiset(
        [("01-2024", 1, 0, 2), ("02-2024", 1, 1, 10)]
    )
    rejected_df = store.read("refused").select("id_lectura", "outcome", "kept_id")
    assert rejected_df.collect() == [(2, "DISPLACED", 1)]


def test_keeps_first_summary_and_logs_duplicates(run, extracts, store):
    source = extracts(tramo=bands("rango_consumo", "etiqueta", (0, 10, "low")))
    batches = [
        [("A", "01-2024", 9), ("A", "01-2024", 1)],
        [("A", "01-2024", 2), ("A", "02-2024", 99)],
        [("A", "02-2024", 3), ("B", "02-2024", 4)],
    ]
    run(
        marina.SUMMARY_SCHEMA,
        batches,
        lambda df: marina.start_summaries_stream(df, source, store),
    )

    expected = [
        ("A", "01-2024", 9, "low"),
        ("A", "02-2024", 99, None),
        ("B", "02-2024", 4, "low"),
    ]
    assert to_multiset(store.read("ratings")) == to_multiset(expected)
    assert to_multiset(store.read("summaries")) == to_multiset(
        [row[:3] for row in expected]
    )
    assert to_multiset(store.read("unrated"), "consumption", "rating_status") == {
        (99, "NO_DATA_FOUND"): 1
    }
    assert to_multiset(store.read("errors"), "error_id", "periodo") == to_multiset(
        [(1, "01-2024"), (2, "01-2024"), (3, "02-2024")]
    )


def test_loyalty_balances_accumulate_and_propagate_nulls(run, store):
    totals = [[(1, 92400), (2, None)], [(1, 184800), (2, 1000)], [(1, -1000), (3, 0)]]
    batches = [records("id_huesped total", *bills) for bills in totals]
    run(
        hotel.BILL_SCHEMA,
        batches,
        lambda df: hotel.start_loyalty_points_stream(df, store),
    )
    assert to_multiset(store.read("balances")) == to_multiset(
        [(1, 3, 139 + 277 - 2), (2, 2, None), (3, 1, 0)]
    )
    assert store.read("points").count() == 6


def test_balance_update_reads_only_affected_guest_bucket(run, store):
    def award_points(*guest_ids):
        batches = [
            records(
                "id_huesped total", *((guest_id, 100_000) for guest_id in guest_ids)
            )
        ]
        run(
            hotel.BILL_SCHEMA,
            batches,
            lambda df: hotel.start_loyalty_points_stream(df, store),
        )

    award_points()
    award_points(*range(50))
    with unreadable(files_in_other_buckets(store, hotel.BALANCES_BY_GUEST, 7)):
        award_points(7, 7)
    assert to_multiset(store.read("balances"), "bills", "points") == {
        (1, 150): 49,
        (3, 450): 1,
    }


def test_pay_ratings(run, store):
    month = (date(2022, 6, 1), "06", "2022")
    batches = [[(*month, "A", 400000)], [(*month, "B", 900001), (*month, "C", 1)], []]
    run(
        payroll.PAY_SCHEMA,
        batches,
        lambda df: payroll.start_pay_ratings_stream(df, store),
    )
    assert sorted(row.rating for row in store.read("ratings").collect()) == [
        "Total de haberes 400000Califica como empleado con salario bajo promedio.",
        "Total de haberes 900001Califica como empleado con salario SOBRE promedio.",
    ]


def test_credit_statements_apply_in_order_within_and_across_batches(run, store):
    rows = random_requests(seed=7, statements=range(5))
    groups = ([0], [1], [2, 3, 4])
    batches = [
        records(REQUEST_COLUMNS, *(row for row in rows if row[1] in group))
        for group in groups
    ]
    run("credito_cambio", batches, lambda df: credit.start_credit_cap_stream(df, store))
    customers, _ = reference_replay(rows)
    expected = [(customer, state[0], state[3]) for customer, state in customers.items()]
    assert to_multiset(store.read("customers")) == to_multiset(expected)


def test_single_row_credit_statement_writes_one_row(spark, run, store):
    initial_load = records(REQUEST_COLUMNS, *((n, 0, n, 100 + n) for n in range(50)))
    for statement in (initial_load, records(REQUEST_COLUMNS, (50, 1, 7, 9000))):
        run(
            "credito_cambio",
            [statement],
            lambda df: credit.start_credit_cap_stream(df, store),
        )
    latest_part = store.snapshot().table("customers").parts[-1]
    assert spark.read.parquet(f"{store.path}/data/{latest_part.folder}").collect() == [
        (7, 500, 1)
    ]
    assert store.read("customers").count() == 50


def test_repeated_single_row_statements_read_only_one_bucket_and_minimums(
    spark, store, tmp_path
):
    # Customer 0 starts with the lowest limit, then updates move it above and below the others.
    rows = [(n, 0, n, 100 + n) for n in range(50)]
    rows += [(50 + n, n, 0, [3, 9000, None, 50, 501][n % 5]) for n in range(1, 31)]
    inbox = Inbox(spark, tmp_path / "inbox")
    inbox.deliver(
        create_df(spark, "credito_cambio", records(REQUEST_COLUMNS, *rows[:50]))
    )
    query = credit.start_credit_cap_stream(
        inbox.stream(SCHEMAS["credito_cambio"]), store, "0 seconds"
    )
    try:
        query.processAllAvailable()
        with unreadable(files_in_other_buckets(store, ACCOUNTS, 0)):
            for row in rows[50:]:
                inbox.deliver(
                    create_df(spark, "credito_cambio", records(REQUEST_COLUMNS, row))
                )
                while store.snapshot().marks["last statement"] < row[1]:
                    query.processAllAvailable()
    finally:
        query.stop()
    expected = [
        (n, state[0], state[3]) for n, state in reference_replay(rows)[0].items()
    ]
    assert (
        to_multiset(store.read("customers")) == to_multiset(expected)
        and (0, 3, 6) in expected
    )


def test_credit_statement_split_across_batches_fails_stream(run, store):
    def process_partial_statement(seq):
        rows = records(REQUEST_COLUMNS, (seq, 1, seq, 100))
        run(
            "credito_cambio",
            [rows],
            lambda df: credit.start_credit_cap_stream(df, store),
        )

    process_partial_statement(1)
    with pytest.raises(StreamingQueryException, match="statement 1 arrived after"):
        process_partial_statement(2)
    assert store.read("customers").count() == 1


def test_stream_fails_when_store_is_ahead_of_checkpoint(run, store):
    with store.release({"last batch of pay-ratings": 5}):
        pass
    with pytest.raises(StreamingQueryException, match="older than its stored tables"):
        run(
            payroll.PAY_SCHEMA,
            [[]],
            lambda df: payroll.start_pay_ratings_stream(df, store),
        )

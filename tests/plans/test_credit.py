import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from monthfold.plans.credit import accounts, cap
from monthfold.settings import BUCKET_ROWS
from tests.cases import REQUEST_COLUMNS, random_requests, reference_replay
from tests.support import (
    to_multiset,
    read_store_contents,
    list_table_files,
    create_df,
    files_in_other_buckets,
    physical_plan,
    records,
    unreadable,
)


def limits_after_statement(spark, initial_limits, changes):
    def build_requests(limits):
        rows = [
            (seq, 0, customer, limit) for seq, (customer, limit) in enumerate(limits)
        ]
        return create_df(spark, "credito_cambio", records(REQUEST_COLUMNS, *rows))

    customers_df = cap.apply_statement(
        cap.build_initial_customers(build_requests(initial_limits)),
        build_requests(changes),
    )
    return dict(customers_df.select("customer_id", "credit_limit").collect())


def test_only_changed_limits_are_capped(spark):
    initial_limits = [(1, 3000), (2, 1000), (3, 0), (4, 9000), (5, None)]
    assert limits_after_statement(spark, initial_limits, [(1, 12000)]) == dict(
        initial_limits
    ) | {1: 5000}


def test_cap_is_computed_from_post_statement_state(spark):
    changes = [(1, 1), (1, 100), (2, 9000), (3, None)]
    assert limits_after_statement(spark, [(1, 10), (3, 7)], changes) == {
        1: 100,
        2: 500,
        3: None,
    }


def test_no_cap_applies_without_positive_limit(spark):
    assert limits_after_statement(spark, [(1, 0)], [(2, -5), (3, None)]) == {
        1: 0,
        2: -5,
        3: None,
    }


@pytest.mark.parametrize(
    "seed, statements_per_pass", [(1, 128), (2, 128), (3, 3), (4, 4)]
)
def test_replay_matches_sequential_execution(spark, store, seed, statements_per_pass):
    rows = random_requests(seed)
    customers, caps = reference_replay(rows)

    requests_df = create_df(spark, "credito_cambio", records(REQUEST_COLUMNS, *rows))
    replayed_df = cap.replay_statements(store, requests_df, statements_per_pass)

    assert to_multiset(replayed_df) == to_multiset(
        [(customer, *state[:3]) for customer, state in customers.items()]
    )
    assert to_multiset(store.read("caps")) == to_multiset(
        [(statement_id, *entry) for statement_id, entry in caps.items()]
    )


@pytest.fixture
def limit(spark):
    return F.col("credit_limit")


@pytest.fixture
def opened(spark, store):
    limits = [(1, 3000), (2, 1000), (3, 0), (4, 9000), (5, None)]
    customers_df = create_df(
        spark, "customer_id bigint, credit_limit decimal(18,2)", limits
    )
    accounts.initialize_accounts(
        store, customers_df.withColumn("region", F.lit("north"))
    )
    return store


def read_credit_limits(store):
    return dict(store.read("customers").select("customer_id", "credit_limit").collect())


def test_update_caps_matched_rows_regardless_of_assigned_columns(opened, limit):
    assert (
        accounts.update_accounts(opened, limit == 3000, {"credit_limit": F.lit(12000)})
        == 5000
    )
    assert read_credit_limits(opened) == {1: 5000, 2: 1000, 3: 0, 4: 9000, 5: None}
    accounts.update_accounts(opened, limit > 4000, {"region": F.lit("south")})
    updated_df = opened.read("customers").filter("region = 'south'")
    assert to_multiset(updated_df) == to_multiset(
        [(1, 5000, "south", 1), (4, 5000, "south", 1)]
    )


def test_cap_tracks_minimum_and_clears_when_no_positive_limits_remain(
    spark, opened, limit
):
    keys_df = spark.range(2, 3).toDF("customer_id")
    with unreadable(files_in_other_buckets(opened, accounts.ACCOUNTS, 2)):
        new_cap = accounts.update_accounts(
            opened, limit > 0, {"credit_limit": limit * 99}, keys_df
        )
    assert new_cap == read_credit_limits(opened)[2] == 15000
    assert accounts.update_accounts(opened, limit > 0, {"credit_limit": -limit}) is None
    assert opened.read("minima").isEmpty()


def test_failed_or_no_op_statement_leaves_store_unchanged(opened, limit):
    before = read_store_contents(opened)
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        accounts.update_accounts(opened, F.lit(True), {"credit_limit": 1 / limit})
    with pytest.raises(ValueError, match="is the key"):
        accounts.update_accounts(opened, F.lit(True), {"customer_id": F.lit(1)})
    accounts.update_accounts(
        opened, F.lit(None).cast("boolean"), {"credit_limit": F.lit(1)}
    )
    accounts.initialize_accounts(opened, opened.read("customers").limit(1))
    assert read_store_contents(opened) == before


def test_replay_over_existing_accounts_leaves_no_stale_minimum(spark, opened, limit):
    requests = records(REQUEST_COLUMNS, (1, 0, 1, 7), (2, 0, 9, 99))
    cap.replay_statements(opened, create_df(spark, "credito_cambio", requests))
    assert accounts.update_accounts(opened, limit > 7, {}) == 35
    assert read_credit_limits(opened) == {1: 7, 9: 35}


def test_bucket_minima_remain_correct_as_bucket_count_grows(
    spark, store, configure, limit
):
    configure({BUCKET_ROWS.key: 1})
    rows = [
        (seq, n, seq % 14, requested)
        for seq, n, _, requested in random_requests(5, range(4))
    ]
    requests_df = create_df(spark, "credito_cambio", records(REQUEST_COLUMNS, *rows))
    customers, caps = reference_replay(rows)

    accounts.initialize_accounts(store)
    for statement_id, (expected, _) in caps.items():
        with store.release() as release:
            statement_df = requests_df.filter(F.col("sentencia") == statement_id)
            assert (
                accounts.apply_requests(release, statement_df, enforce=statement_id > 0)
                == expected
            )

    assert accounts.ACCOUNTS.buckets(release) > 8
    assert to_multiset(store.read("customers")) == to_multiset(
        [(n, s[0], s[3]) for n, s in customers.items()]
    )
    by_bucket = (
        store.read("customers")
        .filter(limit > 0)
        .groupBy(accounts.ACCOUNTS.bucket(release))
    )
    assert to_multiset(store.read("minima")) == to_multiset(by_bucket.agg(F.min(limit)))


def test_bucket_is_scanned_only_when_its_minimum_is_replaced(spark, store, limit):
    customers_df = spark.range(1, 101).selectExpr(
        "id AS customer_id", "id + 99 AS credit_limit"
    )
    accounts.initialize_accounts(store, customers_df)
    initial_files = list_table_files(store, "customers")
    is_new_customer = F.col("customer_id") == 500
    with store.release() as release:
        insert_df = create_df(
            spark, "credito_cambio", records(REQUEST_COLUMNS, (1, 1, 500, 300))
        )
        accounts.apply_requests(release, insert_df)

    with unreadable(initial_files, keep_footers=True):
        assert (
            accounts.update_accounts(
                store, is_new_customer, {"credit_limit": limit * 9}
            )
            == 500
        )
        assert (
            accounts.update_accounts(store, is_new_customer, {"credit_limit": F.lit(2)})
            == 10
        )
    assert (
        accounts.update_accounts(store, is_new_customer, {"credit_limit": F.lit(999)})
        == 500
    )
    assert read_credit_limits(store)[500] == 500


def test_minimum_is_unchanged_until_all_tied_rows_are_updated(spark, store, any_size):
    customers_df = spark.range(40).selectExpr("id AS customer_id", "10 AS credit_limit")
    accounts.initialize_accounts(store, customers_df)
    is_last_customer = F.col("customer_id") == 39
    assignments = {"credit_limit": F.lit(1000)}
    assert accounts.update_accounts(store, ~is_last_customer, assignments) == 50
    assert accounts.update_accounts(store, is_last_customer, assignments) == 250
    assert read_credit_limits(store) == dict.fromkeys(range(39), 50) | {39: 250}


def test_bulk_statement_does_not_broadcast_customers(spark, store, monkeypatch):
    customers_df = spark.range(1000).selectExpr(
        "id AS customer_id", "id + 1 AS credit_limit"
    )
    accounts.initialize_accounts(store, customers_df)
    upsert_ids = [*range(200), 1000]
    requests_df = create_df(
        spark,
        "credito_cambio",
        records(REQUEST_COLUMNS, *((n, 1, n, 9000) for n in upsert_ids)),
    )
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        plans.append(physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    with store.release() as release:
        assert accounts.apply_requests(release, requests_df) == 1005

    assert plans and not any("BroadcastHashJoin [customer_id" in plan for plan in plans)
    assert read_credit_limits(store) == {n: n + 1 for n in range(1000)} | dict.fromkeys(
        upsert_ids, 1005
    )

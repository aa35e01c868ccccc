from datetime import date

import pytest

from monthfold import Store
from monthfold.cli import main
from monthfold.plans.hotel.billing import BILL_COLUMNS
from monthfold.plans.hotel.sql import GUEST_BILLING
from monthfold.sources.inbox import Inbox
from monthfold.sources.order_files import CSV_DIALECT
from monthfold.streaming import hotel, marina, payroll
from tests.cases import STATIC_TABLES, ORDERS, REQUEST_COLUMNS
from tests.support import (
    assert_matches_sql,
    list_table_files,
    create_df,
    records,
    read_parquet_rows,
    unreadable,
)


@pytest.fixture
def run(extracts, store):
    """Run a command on extracts that are valid for sales but lack payroll and marina bands."""
    member = {"rut_socio": "A", "fecha_ingreso": date(2000, 1, 1)}
    folder = extracts(orden=ORDERS, socio=[member], **STATIC_TABLES).folder
    return lambda command: main(
        [*command.split(), "--input", folder, "--store", store.path]
    )


@pytest.mark.parametrize(
    "command, table, rows",
    [
        ("sales --period 062023", "detail", 3),
        ("hotel --period 08/2023 --exchange-rate 840.5", "points", 0),
        ("sales-backfill", "detail", 4),
        ("sales-backfill --rerun 07-2023", "detail", 1),
        ("hotel-backfill --exchange-rate 840", "detail", 0),
        ("marina-backfill", "summaries", 0),
        ("load staff-changes", "staff", 3),
        ("load credit-changes", "customers", 0),
        ("query duplicate_keys", "duplicate_keys", 1),
        ("follow sales", "grand_total", 1),
    ],
)
def test_command_publishes_tables(run, store, command, table, rows):
    assert run(command) == 0
    assert store.read(table).count() == rows


@pytest.mark.parametrize(
    "command",
    [
        "payroll --period 062023 --rules with-sales",
        "payroll-backfill",
        "marina --period 06-2023",
        "close --period 06-2023 --exchange-rate 840 --only marina",
    ],
)
def test_blocked_publish_returns_exit_code_one(run, command):
    assert run(command) == 1


@pytest.mark.parametrize(
    "command",
    ["sales --period 2023-06", "hotel --period 08/2023 --exchange-rate nan", "load x"],
)
def test_invalid_arguments_are_rejected_before_execution(run, command):
    with pytest.raises(SystemExit, match="2"):
        run(command)


@pytest.mark.parametrize("command", ["sales --period 062023", "follow audit"])
def test_missing_input_is_reported(store, tmp_path, caplog, command):
    assert (
        main([*command.split(), "--input", f"{tmp_path}/none", "--store", store.path])
        == 2
    )
    assert "Path does not exist" in caplog.text


def test_misnamed_column_is_reported_instead_of_read_as_null(
    spark, store, tmp_path, caplog
):
    orders_df = create_df(spark, "orden", ORDERS).withColumnsRenamed(
        {"subtotal": "net", "glosa": "GLOSA"}
    )
    orders_df.write.parquet(f"{tmp_path}/orden.parquet")
    (tmp_path / "consumo.parquet").mkdir()
    assert (
        main(["follow", "sales", "--input", str(tmp_path), "--store", store.path]) == 2
    )
    assert caplog.messages[-1] == "The extracts lack the columns orden.subtotal"
    assert store.snapshot().names == []


@pytest.mark.parametrize(
    "stream, schema, row, table",
    [
        (
            "credit-cap",
            "credito_cambio",
            {"seq": 1, "sentencia": 0, "customer_id": 1},
            "customers",
        ),
        ("points", hotel.BILL_SCHEMA, {"id_huesped": 1, "total": 1000}, "balances"),
        ("pay-ratings", payroll.PAY_SCHEMA, {"gross": 500000}, "ratings"),
        (
            "summaries",
            marina.SUMMARY_SCHEMA,
            {"rut_socio": "A", "periodo": "01-2024"},
            "summaries",
        ),
    ],
)
def test_stream_ingests_rows_from_inbox(
    spark, run, store, tmp_path, stream, schema, row, table
):
    Inbox(spark, tmp_path / "inbox").deliver(create_df(spark, schema, [row]))
    assert run(f"follow {stream} --inbox {tmp_path}/inbox") == 0
    assert store.read(table).count() == 1


@pytest.mark.parametrize("what", ["orders", "order-files"])
def test_monthly_close_reads_only_its_order_book_partition(
    spark, run, store, tmp_path, what
):
    input_dir = tmp_path / "files"
    book_dir = tmp_path / "book"
    orders_df = create_df(spark, "orden", ORDERS)
    assert run(f"sales --period 062023 --order-book {book_dir}") == 2
    if what == "orders":
        orders_df.write.parquet(f"{input_dir}/orden.parquet")
    else:
        orders_df.write.options(**CSV_DIALECT).csv(str(input_dir))
    assert (
        main(["load", what, "--input", str(input_dir), "--store", str(book_dir)]) == 0
    )

    with unreadable(book_dir.glob("data/*/slot=2023-07-01/*.parquet")):
        assert run(f"sales --period 062023 --order-book {book_dir}") == 0
    assert store.read("detail").count() == 3
    assert run(f"sales-restate --order-book {book_dir}") == 0
    assert store.read("detail").count() == 4


def test_monthly_billing_skips_most_loaded_reservation_files(
    sample_dir, store, configure
):
    reservation_store = Store(store.spark, f"{store.path}-reservations")
    command = f"hotel --period 08/2023 --exchange-rate 840 --input {sample_dir} --store {store.path}"
    assert main([*command.split(), "--reservations", reservation_store.path]) == 2
    configure({"spark.sql.files.maxRecordsPerFile": 200})
    assert (
        main(
            [
                "load",
                "reservations",
                "--input",
                sample_dir,
                "--store",
                reservation_store.path,
            ]
        )
        == 0
    )

    def is_skippable(stay):
        is_short_stay = stay["estadia"] is not None and 0 <= stay["estadia"] <= 7
        return is_short_stay and not date(2023, 7, 25) <= (
            stay["ingreso"] or date.min
        ) < date(2023, 9, 1)

    files = list_table_files(reservation_store, "reservations")
    skippable_files = [
        file for file in files if all(map(is_skippable, read_parquet_rows([file])))
    ]
    with unreadable(skippable_files, keep_footers=True):
        assert main([*command.split(), "--reservations", reservation_store.path]) == 0
    assert len(skippable_files) > len(files) / 2
    assert_matches_sql(
        store.read("detail").select(*BILL_COLUMNS), sample_dir, GUEST_BILLING
    )


def test_show_lists_and_prints_tables(spark, store, capsys):
    store.replace("numbers", spark.range(41, 43))
    exit_codes = [
        main(["show", "--store", store.path, *table])
        for table in ([], ["numbers"], ["x"])
    ]
    stdout = capsys.readouterr().out
    assert exit_codes == [0, 0, 1] and "tables: numbers" in stdout and "|42 |" in stdout


def test_dml_commands_modify_staff_and_reject_duplicate_insert(
    spark, run, store, tmp_path
):
    create_df(spark, "id_empleado int, sueldo_base int", [(4, 5)]).write.parquet(
        f"{tmp_path}/hires"
    )
    assert [run(f"hire --rows {tmp_path}/hires") for _ in range(2)] == [0, 1]
    assert (
        run("update-staff --where id_empleado>3 --set sueldo_base sueldo_base*2") == 0
    )
    assert run("delete-staff --where id_empleado<3") == 0
    assert dict(store.read("staff")["id_empleado", "sueldo_base"].collect()) == {
        3: None,
        4: 2000,
    }


def test_update_credit_enforces_cap_on_loaded_customers(extracts, store):
    folder = extracts(
        credito_cambio=records(REQUEST_COLUMNS, (1, 0, 1, 10), (2, 0, 2, 20))
    ).folder
    update = "update-credit --where customer_id=2 --set credit_limit 999"
    path_args = ["--input", folder, "--store", store.path]
    exit_codes = [
        main([*command.split(), *path_args])
        for command in (update, "load credit-changes", update)
    ]
    assert exit_codes == [1, 0, 0]
    assert dict(store.read("customers")["customer_id", "credit_limit"].collect()) == {
        1: 10,
        2: 50,
    }


def test_sql_command_stores_result_and_logs_fallbacks(extracts, store):
    statement = "SELECT id_empleado, store_address(id_tienda) AS store FROM {empleado}"
    options = f"--functions sales --subject id_empleado --input {extracts(**STATIC_TABLES).folder}"
    assert main(["sql", statement, *options.split(), "--store", store.path]) == 0
    assert store.read("result").count() == 3
    assert store.read("fallbacks")["routine", "subject_id"].collect() == [
        ("FN_TIENDA", 2)
    ]

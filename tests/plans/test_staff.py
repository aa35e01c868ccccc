from datetime import datetime

import pytest
from pyspark.sql import functions as F

from monthfold.plans.staff import audit, history, table
from tests.awkward import generate_edge_case_tables
from tests.support import (
    to_multiset,
    read_store_contents,
    list_table_files,
    create_df,
    files_in_other_buckets,
    records,
    read_parquet_rows,
    unreadable,
)

NOON = datetime(2023, 1, 1, 12)


@pytest.fixture
def staff(spark):
    rows = records(
        "id_empleado nombre sueldo_base", (1, "a", 500), (2, "b", 0), (3, "c", None)
    )
    return create_df(spark, "empleado", [row | {"id_tienda": "T"} for row in rows])


@pytest.fixture
def feed(spark):
    def build_feed(*changes):
        rows = records("seq op id_empleado antes despues", *changes)
        return create_df(spark, "empleado_cambio", [row | {"ts": NOON} for row in rows])

    return build_feed


def test_minimum_salary_applies_only_to_inserts(store, staff, feed):
    hires = [
        (n, "I", n, None, ("h", pay))
        for n, pay in enumerate([999, 1000, 1001, None], 10)
    ]
    merged_df = table.merge_feed(
        store, staff, feed(*hires, (20, "U", 1, None, ("a", 5)))
    )
    salaries = dict(merged_df.select("id_empleado", "sueldo_base").collect())
    assert salaries == {1: 5, 2: 0, 3: None, 10: 1000, 11: 1000, 12: 1001, 13: None}
    assert to_multiset(store.read("hires"), "raised") == {(True,): 1, (False,): 3}


def test_merge_populates_audit_logs_and_is_idempotent(store, staff, feed):
    name_update = (1, "U", 1, ("a", 500), ("z", 500))
    changes_df = feed(
        name_update,
        name_update,
        (2, "D", 2, ("b", 0), None),
        (3, "I", 4, None, ("d", 2000)),
        (4, "?", 3, None, None),
    )
    table.merge_feed(store, staff, changes_df)
    first_run = read_store_contents(store)
    table.merge_feed(store, staff, changes_df)

    assert read_store_contents(store) == first_run
    assert to_multiset(
        store.read("staff"), "nombre", "id_tienda", "last_seq"
    ) == to_multiset([("z", "T", 1), ("c", "T", None), ("d", None, 3)])
    assert list(first_run["headcount"]) == [(3,)]
    assert list(first_run["log_salarios"]) == [(1, NOON, "a", 500, 500)]
    assert list(first_run["auditoria_empleados"]) == [
        (1, NOON, 1, "Se actualizó información de empleado")
    ]
    assert list(first_run["log_eliminacion_empleados"]) == [(2, NOON, "b")]
    assert list(first_run["empleados_eliminados"]) == [(2, NOON, 2, "b")]
    assert list(first_run["log_insercion_empleados"]) == [(3, NOON, "d")]
    assert to_multiset(store.read("unknown_ops"), "seq") == {(4,): 1}


def test_late_update_does_not_restore_deleted_employee(store, staff, feed):
    table.merge_feed(store, staff, feed((9, "D", 1, None, None)))
    merged_df = table.merge_feed(store, staff, feed((8, "U", 1, None, ("late", 1))))
    assert to_multiset(merged_df, "id_empleado") == to_multiset([(2,), (3,)])
    assert store.read("log_salarios").count() == 1


def test_delete_is_idempotent_and_removes_all_rows_without_condition(store, staff):
    outcomes = []
    for condition in (F.col("sueldo_base") == 0, F.col("sueldo_base") == 0, None):
        staff, changes_df = table.delete_staff(store, staff, condition)
        outcomes.append(
            (staff.count(), changes_df.count(), store.read("headcount").first()[0])
        )
    assert outcomes == [(2, 1, 2), (2, 0, 2), (0, 2, 0)]


def test_update_persists_table_and_change_records(store, staff):
    table.update_staff(
        store, staff, F.col("sueldo_base") > 0, {"sueldo_base": F.lit(7)}
    )
    other_columns_df = store.read("staff").drop("sueldo_base", "last_seq")
    assert to_multiset(other_columns_df) == to_multiset(staff.drop("sueldo_base"))
    changes_df = store.read("changes").select(
        "op", "antes.sueldo_base", "despues.sueldo_base"
    )
    assert changes_df.collect() == [("U", 500, 7)]


def test_dml_changes_are_audited_once_and_preserved_by_later_merges(store, staff, feed):
    first_batch = [
        (1, "U", 1, ("a", 500), ("a", 600)),
        (2, "U", 2, ("b", 0), ("b2", 0)),
    ]
    salary = F.col("sueldo_base")
    table.merge_feed(store, staff, feed(*first_batch))
    table.update_staff(store, staff, salary > 0, {"sueldo_base": salary + 1}, at=NOON)
    table.delete_staff(store, staff, salary == 0, at=NOON)
    merged_df = table.merge_feed(
        store, staff, feed(*first_batch, (3, "I", 4, None, ("d", 2000)))
    )

    assert to_multiset(merged_df, "id_empleado", "sueldo_base") == to_multiset(
        [(1, 601), (3, None), (4, 2000)]
    )
    assert store.read("headcount").collect() == [(3,)]
    assert to_multiset(store.read("log_salarios")) == to_multiset(
        [(1, NOON, "a", 500, 600), (2, NOON, "b", 0, 0), (None, NOON, "a", 600, 601)]
    )
    assert store.read("empleados_eliminados").collect() == [(None, NOON, 2, "b2")]
    stored_changes = to_multiset(store.read("changes"), "op", "id_empleado", "ts")
    assert stored_changes == to_multiset([("U", 1, NOON), ("D", 2, NOON)])


def test_newer_feed_change_overrides_dml_change(store, staff, feed):
    table.delete_staff(store, staff)
    merged_df = table.merge_feed(store, staff, feed((1, "I", 2, None, ("back", 5000))))
    assert to_multiset(merged_df, "nombre", "id_tienda") == {("back", "T"): 1}


@pytest.fixture
def hires(spark):
    return lambda *rows: create_df(
        spark, "id_empleado int, nombre string, sueldo_base int", rows
    )


def test_insert_applies_minimum_salary_logs_hires_and_updates_headcount(
    store, staff, hires
):
    hires_df = hires((4, "d", 999), (5, "e", None), (6, None, 1001))
    assert table.insert_staff(store, staff, hires_df, at=NOON).published
    salaries = dict(store.read("staff").select("id_empleado", "sueldo_base").collect())
    assert salaries == {1: 500, 2: 0, 3: None, 4: 1000, 5: None, 6: 1001}
    assert store.read("headcount").collect() == [(6,)]
    expected_log = [(None, NOON, name) for name in ("d", "e", None)]
    assert to_multiset(store.read("log_insercion_empleados")) == to_multiset(
        expected_log
    )
    assert to_multiset(store.read("hires").filter("raised"), "id_empleado") == {(4,): 1}


@pytest.mark.parametrize(
    "clash", [(1, "stored", 1), (4, "twice", 1), (None, "no id", 1)]
)
def test_duplicate_or_null_id_rejects_entire_insert(store, staff, hires, clash, caplog):
    table.initialize_staff(store, staff)
    before = store.snapshot().number, store.superseded()
    result = table.insert_staff(store, staff, hires((4, "d", 2000), clash))
    assert result.problem.startswith("1 id(s)") and result.problem in caplog.text
    assert (store.snapshot().number, store.superseded()) == before


def test_insert_rejects_unknown_columns(store, staff, hires):
    with pytest.raises(ValueError, match="cannot be given bonus"):
        table.insert_staff(store, staff, hires().withColumn("bonus", F.lit(1)))


def test_deleted_employee_can_be_reinserted_and_stale_changes_ignored(
    store, staff, feed, hires
):
    table.merge_feed(store, staff, feed((9, "D", 1, None, None)))
    assert table.insert_staff(store, staff, hires((1, "back", 5000))).published
    merged_df = table.merge_feed(
        store, staff, feed((8, "D", 1, None, None), (10, "D", 2, None, None))
    )
    assert to_multiset(merged_df, "nombre", "id_tienda") == to_multiset(
        [("back", None), ("c", "T")]
    )
    assert store.read("headcount").collect() == [(2,)]


@pytest.fixture
def many(spark):
    rows = records("id_empleado sueldo_base", *((n, 1000 + n) for n in range(100)))
    return create_df(spark, "empleado", rows)


def test_single_row_dml_writes_one_row_and_preserves_existing_files(store, many):
    def capture_written_rows(statement, *args):
        before = list_table_files(store, "staff")
        statement(store, many, *args)
        assert before < (after := list_table_files(store, "staff"))
        assert store.read("headcount").first()[0] == store.read("staff").count()
        return [
            (row["sueldo_base"], row["present"])
            for row in read_parquet_rows(after - before)
        ]

    table.initialize_staff(store, many)
    salary = F.col("sueldo_base")
    assert capture_written_rows(
        table.update_staff, salary == 1007, {"sueldo_base": F.lit(5)}
    ) == [(5, True)]
    assert capture_written_rows(table.delete_staff, salary == 1008) == [(1008, False)]
    assert store.read("staff").count() == 99


def test_changes_to_existing_employee_read_only_matching_bucket(
    spark, store, many, feed
):
    table.initialize_staff(store, many)
    keys_df = spark.range(7, 8).toDF("id_empleado")
    salary = F.col("sueldo_base")
    with unreadable(files_in_other_buckets(store, table.STAFF_STATE_TABLE, 7)):
        table.merge_feed(store, many, feed((1, "U", 7, None, ("x", 2000))))
        table.update_staff(
            store, many, salary > 0, {"sueldo_base": salary + 1}, among=keys_df
        )
        _, changes_df = table.delete_staff(store, many, among=keys_df)
    assert changes_df.select("antes.sueldo_base").collect() == [(2001,)]
    assert store.read("headcount").first()[0] == store.read("staff").count() == 99


def test_dml_on_new_employee_skips_existing_row_groups(store, many, hires):
    table.initialize_staff(store, many)
    is_new_employee = F.col("id_empleado") == 500
    with unreadable(list_table_files(store, "staff"), keep_footers=True):
        assert table.insert_staff(store, many, hires((500, "new", 5))).published
        table.update_staff(store, many, is_new_employee, {"nombre": F.lit("renamed")})
        _, changes_df = table.delete_staff(store, many, is_new_employee)
    assert changes_df.select("antes.nombre", "antes.sueldo_base").collect() == [
        ("renamed", 1000)
    ]
    assert store.read("headcount").first()[0] == store.read("staff").count() == 100


def test_audit_skips_unrelated_row_groups_and_deduplicates_changes(store, feed):
    def audit_and_list_files(seq_numbers):
        changes_df = feed(*((n, "IUD"[n % 3], n, None, None) for n in seq_numbers))
        with store.release() as release:
            audit.audit_changes(release, changes_df)
        return {path for log in release.names for path in list_table_files(store, log)}

    first_batch_files = audit_and_list_files(range(0, 100, 2))
    second_batch_files = audit_and_list_files(range(100, 200)) - first_batch_files
    with unreadable(first_batch_files | second_batch_files, keep_footers=True):
        audit_and_list_files(range(200, 300))
    with unreadable(second_batch_files, keep_footers=True):
        audit_and_list_files([50, 51, *range(290, 310)])
    audited_seqs = [*range(0, 100, 2), 51, *range(100, 310)]
    for log, (op, _) in (audit.LOGS | audit.HIRES).items():
        assert to_multiset(store.read(log), "seq") == to_multiset(
            [(n,) for n in audited_seqs if "IUD"[n % 3] == op]
        )


class TestAgainstApplyingChangesOneByOne:
    @pytest.fixture(autouse=True)
    def tables(self, spark, any_size):
        tables = generate_edge_case_tables(seed=2)
        self.opening = {row["id_empleado"]: row for row in tables["empleado"]}
        valid_changes = {
            row["seq"]: row
            for row in tables["empleado_cambio"]
            if row["op"] in [*"IUD"]
        }
        self.changes = [valid_changes[seq] for seq in sorted(valid_changes)]
        self.frames = [
            create_df(spark, name, tables[name])
            for name in ("empleado", "empleado_cambio")
        ]

    def test_salary_versions(self):
        versions_by_id = {
            emp_id: [[row["sueldo_base"], None, None]]
            for emp_id, row in self.opening.items()
        }
        for change in self.changes:
            versions = versions_by_id.setdefault(change["id_empleado"], [])
            current = versions[-1] if versions and versions[-1][2] is None else None
            salary = (change["despues"] or {}).get("sueldo_base")
            if change["op"] == "I" and salary is not None:
                salary = max(salary, 1000)
            if change["op"] != "D" and current and current[0] == salary:
                continue
            if current:
                current[2] = change["ts"]
            if change["op"] != "D":
                versions.append([salary, change["ts"], None])
        expected = [
            (emp_id, i, *v)
            for emp_id, versions in versions_by_id.items()
            for i, v in enumerate(versions, start=1)
        ]
        assert to_multiset(history.build_salary_history(*self.frames)) == to_multiset(
            expected
        )

    def test_headcounts(self):
        active_ids = set(self.opening)
        expected = {None: len(active_ids)}
        for change in sorted(self.changes, key=lambda row: row["id_sentencia"]):
            (active_ids.discard if change["op"] == "D" else active_ids.add)(
                change["id_empleado"]
            )
            expected[change["id_sentencia"]] = len(active_ids)
        counts_df = history.headcounts(*self.frames)
        assert to_multiset(counts_df, "id_sentencia", "headcount") == to_multiset(
            list(expected.items())
        )

    def test_feed_gaps(self):
        def get_row_image(row):
            return (row or {}).get("nombre"), (row or {}).get("sueldo_base")

        states = {emp_id: get_row_image(row) for emp_id, row in self.opening.items()}
        expected = []
        for change in self.changes:
            state = states.pop(change["id_empleado"], None)
            if change["op"] == "I" and state:
                expected.append((change["seq"], "INSERT_OF_PRESENT"))
            if change["op"] != "I" and state != get_row_image(change["antes"]):
                expected.append(
                    (change["seq"], "STALE_OLD_ROW" if state else "CHANGE_OF_ABSENT")
                )
            if change["op"] != "D":
                states[change["id_empleado"]] = get_row_image(change["despues"])
        assert to_multiset(
            history.find_feed_gaps(*self.frames), "seq", "problem"
        ) == to_multiset(expected)


def test_team_view_insert_is_idempotent_and_keeps_existing_team_name(spark, store):
    columns = "seq op id_empleado despues id_equipo nombre_equipo"
    hires = records(
        columns, (1, "I", 1, ("a", 1), 7, "Reds"), (2, "I", 2, ("b", 1), 7, "REDS")
    )
    for rows in (hires[:1], hires[1:], hires):
        table.insert_through_team_view(store, create_df(spark, "empleado_cambio", rows))
    assert read_store_contents(store) == {
        "equipos": to_multiset([(7, "Reds")]),
        "jugadores": to_multiset([(1, "a", 7), (2, "b", 7)]),
    }

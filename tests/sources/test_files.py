"""All CSV and JSON data in these tests is synthetic, including the malformed records."""

import json
from datetime import date, datetime
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from monthfold.sources import appends, change_files, exports, order_files
from tests.support import to_multiset, read_store_contents, create_df, records

HEADER = "id_orden,fec_orden,id_empleado,subtotal,monto_total_boleta,glosa,fecha_carga"


def load_csv(store, folder, *lines, ending="\n"):
    (folder / "orders.csv").write_bytes(ending.join(lines).encode())
    order_files.load_orders(
        store, order_files.read_order_files(store.spark, f"{folder}/*.csv")
    )


def test_csv_load_preserves_notes_and_partitions_by_month(store, tmp_path):
    quoted = '1,30-06-2023 23:59:59.000001,7,1.50,2,"a ""b"", \\\r\n c ",01-07-2023'
    plain = [
        "2,01-07-2023 00:00:00,7,,,NULL,01-07-2023",
        '3,01-07-2023 00:00:00,7,,,"",01-07-2023',
    ]
    load_csv(store, tmp_path, HEADER, quoted, quoted, *plain)

    assert to_multiset(
        store.read("orders"), "id_orden", "fec_orden", "glosa"
    ) == to_multiset(
        [
            (1, datetime(2023, 6, 30, 23, 59, 59, 1), 'a "b", \\\r\n c '),
            (2, datetime(2023, 7, 1), "NULL"),
            (3, datetime(2023, 7, 1), None),
        ]
    )
    assert store.snapshot().stored("orders", [date(2023, 7, 1)]).count() == 2


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    special_chars = '",\\\n\r \ta\0\ufeff🙂#'
    notes = list(
        enumerate(
            "".join(chars)
            for n in (1, 2, 3)
            for chars in product(special_chars, repeat=n)
        )
    )
    orders_df = create_df(spark, "orden", records("id_orden glosa", *notes))
    orders_df.write.options(**order_files.CSV_DIALECT).csv(f"{tmp_path}/csv")
    reloaded_df = order_files.read_order_files(spark, f"{tmp_path}/csv")
    assert to_multiset(reloaded_df, "id_orden", "glosa") == to_multiset(notes)


def test_csv_load_accepts_crlf_endings_and_unpadded_dates(store, tmp_path):
    load_csv(
        store,
        tmp_path,
        HEADER,
        "1,9-5-2021 08:00:00.5,7,1,1,,9-5-2021",
        "",
        ending="\r\n",
    )
    assert to_multiset(store.read("orders"), "fec_orden", "fecha_carga") == {
        (datetime(2021, 5, 9, 8, 0, 0, 500000), date(2021, 5, 9)): 1
    }


def test_invalid_csv_records_are_quarantined_with_reason(store, tmp_path):
    malformed = ["4,31-02-2023 00:00:00,7,1,1,,01-07-2023", "5,cut off"]
    incomplete = ["1,,7,1,1,,01-07-2023", "2,01-07-2023 00:00:00,,1,1,,01-07-2023"]
    load_csv(store, tmp_path, HEADER, *malformed, *incomplete)

    assert store.read("orders").isEmpty()
    assert to_multiset(store.read("quarantine"), "reason", "raw_text") == to_multiset(
        [
            ("NO_DATE", None),
            ("NO_SELLER", None),
            *(("UNREADABLE", line) for line in malformed),
        ]
    )


def test_csv_header_mismatch_fails_and_preserves_previous_load(store, tmp_path):
    record = "1,01-07-2023 00:00:00,7,1,1,,01-07-2023"
    load_csv(store, tmp_path, HEADER, record)
    before = read_store_contents(store)
    with pytest.raises(Exception, match="header does not conform"):
        load_csv(store, tmp_path, HEADER.replace("subtotal", "net"), record)
    assert read_store_contents(store) == before


def test_change_records_are_loaded_or_quarantined_with_raw_text(store, tmp_path):
    def make_line(seq, op, **row_images):
        return json.dumps(
            dict(seq=seq, op=op, ts="2023-01-01T00:00", id_empleado=1, **row_images)
        )

    valid = [
        make_line(1, "I", despues={}),
        make_line(2, "U", antes={}, despues={}),
        make_line(3, "D", antes={}),
    ]
    invalid = [
        make_line(4, "U", despues={}),
        make_line(5, "i", despues={}),
        make_line(None, "D", antes={}),
    ]
    malformed = ['{"seq":', '{"seq":', '{"seq": "many"}', "[]"]
    (tmp_path / "feed.jsonl").write_text("\n".join(valid * 2 + invalid + malformed))

    lines_df = change_files.read_change_lines(store.spark, f"{tmp_path}/feed.jsonl")
    change_files.load_changes(store, lines_df)

    assert to_multiset(store.read("changes"), "seq") == to_multiset([(1,), (2,), (3,)])
    assert to_multiset(store.read("quarantine"), "outcome", "raw_text") == to_multiset(
        [
            *(("INVALID", text) for text in invalid),
            *(("UNREADABLE", text) for text in malformed),
        ]
    )


def test_append_by_position_column_list_or_query_preserves_existing_rows(spark, store):
    store.create({"t": "id bigint, name string"})
    appends.append_rows(
        store, "t", create_df(spark, "name int, id string", [(1, "by position")])
    )
    appends.append_rows(
        store, "t", create_df(spark, "x string", [("by list",)]), ["name"]
    )
    query = "SELECT id, :text FROM {ids} WHERE id > :above"
    appends.append_query(
        store, "t", query, {"text": "by query", "above": 2}, ids=spark.range(4)
    )
    assert to_multiset(store.read("t")) == to_multiset(
        [(1, "by position"), (None, "by list"), (3, "by query")]
    )


@pytest.mark.parametrize(
    "selection, columns, error",
    [
        ("1", None, "expected 2 columns"),
        ("1, 'a'", ["id"], "expected 1 columns"),
        ("1", ["nope"], "no column nope"),
        ("1, 2", ["id", "id"], "listed twice"),
        ("'text', 'a'", None, "id"),
    ],
)
def test_append_rejects_incompatible_batch(spark, store, selection, columns, error):
    store.create({"t": "id bigint, name string"})
    with pytest.raises((ValueError, PySparkException), match=error):
        appends.append_rows(store, "t", spark.sql(f"SELECT {selection}"), columns)
    assert store.read("t").isEmpty()


def test_export_is_globally_sorted_in_code_point_order(spark, store):
    names = sorted(["", " ", "Z", "a", "é", "～", "🙂", *map(str, range(60))]) + [None]
    df = create_df(spark, "name string", [(name,) for name in reversed(names)])

    exports.export_sorted(store, "export", df, ["name"], files=4)

    files = sorted(Path(store.path).rglob("part-*.parquet"))
    assert len(files) == 4
    assert [
        name for file in files for name in pq.read_table(file)["name"].to_pylist()
    ] == names
    assert sorted(exports.read_export(store, "export").collect()) == list(
        enumerate(names, start=1)
    )

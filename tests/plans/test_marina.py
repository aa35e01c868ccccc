from datetime import date, datetime
from pathlib import Path

import pytest

from monthfold.plans.marina import load, readings, summary
from monthfold.plans.sql_functions.catalog import register_marina_functions
from tests.cases import READING_COLUMNS
from tests.support import (
    to_multiset,
    bands,
    codes,
    read_store_contents,
    create_df,
    records,
    unreadable,
)

RUN_DAY = date(2024, 7, 1)
PERIODS = ["01-2024", "02-2024", "03-2024"]

# Worked example from FIXTURES.md section 1: member join dates, each berth's owner and its water
# and power consumption for the three periods, and the rating bands.
JOIN_DATES = {
    "4697572": date(2000, 10, 12),
    "4545958": date(2000, 9, 9),
    "4585539": date(2000, 1, 8),
    "4674391": date(2000, 5, 9),
    "4634678": date(2000, 5, 9),
}
BERTHS = {
    1: ("4697572", [(10, 150), (20, 110), (7, 90)]),
    2: ("4545958", [(40, 180), (30, 100), (17, 190)]),
    3: ("4585539", [(4, 18), (3, 10), (7, 19)]),
    4: ("4674391", [(45, 230), (35, 120), (70, 90)]),
    5: ("4634678", [(50, 280), (60, 200), (70, 290)]),
    6: ("4545958", [(14, 80), (13, 101), (17, 99)]),
    7: ("4634678", [(60, 150), (90, 190), (70, 200)]),
}
BANDS = [
    (0, 300, "NORMAL"),
    (301, 500, "EXCESO"),
    (501, 800, "SUPER EXCESO"),
    (801, 1500, "SOBRE CONSUMO"),
]


@pytest.fixture
def marina(extracts):
    def build_source(join_dates=JOIN_DATES, rating_bands=BANDS):
        rows = [
            (berth * 10 + n, berth, member, PERIODS[n], *usage)
            for berth, (member, history) in BERTHS.items()
            for n, usage in enumerate(history)
        ]
        return extracts(
            socio=records("rut_socio fecha_ingreso", *join_dates.items()),
            embarcacion=[
                {"matricula": member, "rut_socio": member} for member in JOIN_DATES
            ],
            amarre=[
                {"numero_amarre": n, "rut_socio": berth[0]}
                for n, berth in BERTHS.items()
            ],
            consumo=records(READING_COLUMNS, *rows),
            tramo=bands("rango_consumo", "etiqueta", *rating_bands),
        )

    return build_source


def test_period_summary_matches_hand_calculated_values(marina, store, any_size):
    assert summary.run(marina(), store, "02-2024", RUN_DAY).published

    # 155 is above the mean per reading (154.57) but below the mean per member.
    assert to_multiset(store.read("summaries").drop("periodo")) == to_multiset(
        [
            ("4697572", 23, 1, 1, 130, "Menor al promedio"),
            ("4545958", 23, 1, 2, 244, "Mayor al promedio"),
            ("4585539", 24, 1, 1, 13, "Menor al promedio"),
            ("4674391", 24, 1, 1, 155, "Mayor al promedio"),
            ("4634678", 24, 1, 2, 540, "Mayor al promedio"),
        ]
    )
    assert to_multiset(store.read("ratings"), "rating") == {
        ("NORMAL",): 4,
        ("SUPER EXCESO",): 1,
    }
    assert store.read("errors").isEmpty()


def test_summarizes_periods_with_and_without_readings(marina):
    rows = summary.summarize_members(
        marina(), ["01-2024", "03-2024", "04-2024"], RUN_DAY
    ).collect()
    metrics = {
        (r.periodo, r.rut_socio): (r.consumption, r.relation[:5], r.rating)
        for r in rows
    }
    assert [metrics["01-2024", member] for member in JOIN_DATES] == [
        (160, "Menor", "NORMAL"),
        (314, "Mayor", "EXCESO"),
        (22, "Menor", "NORMAL"),
        (275, "Mayor", "NORMAL"),
        (540, "Mayor", "SUPER EXCESO"),
    ]
    assert [metrics["03-2024", member][0] for member in JOIN_DATES] == [
        97,
        323,
        26,
        160,
        630,
    ]
    assert {metrics["04-2024", member] for member in JOIN_DATES} == {
        (0, "Igual", "NORMAL")
    }


def test_rerun_logs_duplicates_and_inserts_only_new_members(marina, store):
    summary.run(marina(), store, "02-2024", RUN_DAY)
    before = read_store_contents(store, "summaries", "ratings")
    updated_source = marina({**JOIN_DATES, "new": RUN_DAY})

    for _ in range(2):
        summary.run(updated_source, store, "02-2024", date(2030, 1, 1), user="batch")

    for table, rows in read_store_contents(store, "summaries", "ratings").items():
        assert rows >= before[table] and [row[0] for row in rows - before[table]] == [
            "new"
        ]
    errors_df = store.read("errors")
    assert sorted(row.error_id for row in errors_df.collect()) == list(range(1, 12))
    assert errors_df.filter("rut_socio = 'new'").select(
        "run_user", "description"
    ).collect() == [
        ("batch", "Resumen socio new en el periodo 02-2024 ya ha sido emitido")
    ]


def test_null_join_date_blocks_publishing(marina, store):
    run = summary.run(marina({**JOIN_DATES, "new": None}), store, "02-2024", RUN_DAY)
    assert run.problem.startswith("1 member") and run.detail.count() == 6
    assert store.snapshot().names == []


def test_backfill_reports_skips_and_retries_failed_period(marina, store):
    assert summary.backfill(marina(rating_bands=[(0, 600, "OK")]), store, RUN_DAY) == [
        "03-2024"
    ]
    assert to_multiset(store.read("failures"), "rut_socio", "periodo") == {
        ("4634678", "03-2024"): 1
    }
    assert to_multiset(store.read("ratings"), "periodo") == {
        ("01-2024",): 5,
        ("02-2024",): 5,
    }

    assert summary.backfill(marina(), store, RUN_DAY) == []
    assert to_multiset(store.read("summaries"), "periodo") == {
        (period,): 5 for period in PERIODS
    }
    assert to_multiset(store.read("periods"), "failures") == {(0,): 3}
    assert store.read("failures").isEmpty() and store.read("errors").isEmpty()


def test_ratings_are_replaced_only_if_new_bands_cover_all_members(marina, store):
    summary.run(marina(), store, "02-2024", RUN_DAY)
    before = read_store_contents(store)
    assert not summary.store_ratings(
        marina(rating_bands=BANDS[:1]), store, "02-2024"
    ).published
    assert read_store_contents(store) == before
    assert summary.store_ratings(
        marina(rating_bands=[(0, 999, "ANY")]), store, "02-2024"
    ).published
    assert to_multiset(store.read("ratings"), "rating") == {("ANY",): 5}


def test_sql_functions_accept_literals_and_unknown_values(spark, marina):
    register_marina_functions(marina())
    calls = """berth_count('4634678'), berth_count(NULL),
               member_consumption('4545958', '02-2024'), member_consumption('4545958', '2-2024'),
               period_mean('02-2024'), period_mean('04-2024')"""
    assert spark.sql(f"SELECT {calls}").first() == (2, 0, 244, 0, 1082 / 7, 0)


def test_parent_rejection_cascades_to_child_rows(extracts, store):
    source = extracts(
        socio=records("rut_socio telefono_socio", ("A", ""), ("B", "12345678901")),
        embarcacion=records("matricula rut_socio", ("a", "A"), ("a", "A"), ("b", "B")),
        amarre=records(
            "numero_amarre matricula letra_zona fecha_compra",
            (1, "a", "Z", "9-5-2021"),
            (2, "b", "Z", ""),
            (3, None, None, "soon"),
        ),
        consumo=records(
            READING_COLUMNS, (1, 1, "A", "01-2024", 1, 1), (2, 2, "A", "01-2024", 1, 1)
        ),
        catalogo=codes("zona", "nombre", ("Z", "north")),
    )
    load.load(source, store)
    first_load = read_store_contents(store)
    load.load(source, store)

    assert read_store_contents(store) == first_load
    assert [first_load[table].total() for table in load.TABLE_CONSTRAINTS] == [
        1,
        1,
        1,
        1,
    ]
    assert store.read("amarre").first().fecha_compra == date(2021, 5, 9)
    assert store.read("socio").first().telefono_socio is None
    assert to_multiset(
        store.read("amarre_rejected"), "outcome", "fecha_compra_text"
    ) == to_multiset([("ORPHAN", None), ("DATE", "soon")])
    assert to_multiset(store.read("consumo_rejected"), "id_lectura", "outcome") == {
        (2, "ORPHAN"): 1
    }


def batch(spark, *rows):
    """Create a DataFrame of one member's readings from (id, berth, period, water) tuples."""
    full_rows = [(n, berth, "A", period, water, 0) for n, berth, period, water in rows]
    return create_df(spark, "consumo", records(READING_COLUMNS, *full_rows))


def test_replayed_batch_inserts_nothing_and_logs_duplicates(spark, store):
    duplicate_rows = [(2, 1, "01-2024", 5), (1, 1, "01-2024", 6)]
    batch_df = batch(spark, *duplicate_rows, (3, 1, "?", 7), (4, 2, "?", None))
    for _ in range(2):
        with store.release() as release:
            readings.insert_readings(
                release, batch_df, user="clerk", at=datetime(2024, 2, 1, 8)
            )
        assert to_multiset(store.read("readings"), "id_lectura") == to_multiset(
            [(1,), (3,)]
        )
    assert to_multiset(store.read("refused"), "outcome", "run_user", "logged_at") == {
        ("REPEATED_IN_BATCH", "clerk", datetime(2024, 2, 1, 8)): 1,
        ("ALREADY_STORED", "clerk", datetime(2024, 2, 1, 8)): 3,
    }


def test_merge_corrections_handles_late_duplicate_and_overlapping_batches(spark, store):
    first, second, third = (
        (n, 1, "01-2024", water) for n, water in ((1, 10), (2, 99), (3, 14))
    )
    for rows in ([second, third], [first, second], [first, second]):
        readings.merge_corrections(store, batch(spark, *rows))
    merged_df = store.read("corrected").select(
        "id_lectura", "consumo_agua", "versions", "correction"
    )
    assert merged_df.collect() == [(3, 14, 3, 4)]


def test_merge_corrections_reads_only_affected_partitions(spark, store):
    def merge(*rows):
        readings.merge_corrections(
            store, create_df(spark, "consumo", records(READING_COLUMNS, *rows))
        )

    merge((1, 7, "A", "01-2024", 1, 1), (2, 7, "A", "02-2024", 1, 1))
    with unreadable(Path(store.path).glob("data/*/slot=01-2024/*.parquet")):
        merge((3, 7, "A", "02-2024", 5, 1))
    assert to_multiset(
        store.read("corrected"), "id_lectura", "correction"
    ) == to_multiset([(1, 0), (3, 4)])

from monthfold.operators import constraints
from monthfold.operators.constraints import Constraints
from tests.support import to_multiset, create_df


def test_duplicate_key_check_ignores_nulls_but_not_empty_strings(spark):
    df = create_df(
        spark, "a string, b int", [("", 1), (None, 1), ("x", None)] * 2 + [("x", 1)]
    )
    assert constraints.find_duplicate_keys(df, ["a", "b"]).collect() == [("", 1, 2)]


def test_null_and_empty_foreign_keys_are_not_orphans(spark):
    child_df = create_df(
        spark, "code string", [("a",), ("A",), ("A",), (" ",), ("",), (None,)]
    )
    parent_df = create_df(spark, "id string", [("a",), ("a",), (None,)])
    assert to_multiset(
        constraints.find_orphan_keys(child_df, "code", parent_df)
    ) == to_multiset([("A", 2), (" ", 1)])


def test_zero_and_spaces_are_not_missing(spark):
    df = create_df(
        spark, "id int, n int, t string", [(1, 0, " "), (2, None, ""), (3, 1, None)]
    )
    missing_df = constraints.find_missing_values(df, "id", ["n", "t"])
    assert to_multiset(missing_df) == to_multiset([(2, "n"), (2, "t"), (3, "t")])


def test_length_check_counts_code_points(spark):
    df = create_df(
        spark, "id int, t string", [(1, "🙂🙂"), (2, "si\u0301"), (3, "no "), (4, None)]
    )
    overlong_df = constraints.find_overlong_values(df, "id", {"t": 2})
    assert to_multiset(overlong_df) == to_multiset([(2, "t", 2, 3), (3, "t", 2, 3)])


def test_reports_first_violated_constraint_per_row(spark, any_size):
    expected = [
        (1, None, "bad", "nobody", "REQUIRED"),
        (2, "wide", "bad", "nobody", "WIDTH"),
        (3, "k", "31-2-2020", "nobody", "DATE"),
        (4, "k", "1-2-2020", "nobody", "ORPHAN"),
        (5, "k", None, "known", "LOADED"),
        *((n, "k", None, None, "DUPLICATE") for n in range(6, 20)),
        (20, "j", " 1-2-2020", None, "LOADED"),
    ]
    rows = [
        tuple("" if value is None else value for value in row[:-1]) for row in expected
    ]
    rules = Constraints(
        key=["key"],
        widths={"key": 3},
        days=["day"],
        parents={"owner": "people"},
        arrival="id",
    )
    checked_df = constraints.check_constraints(
        create_df(spark, "id int, key string, day string, owner string", rows[::-1]),
        rules,
        {"people": create_df(spark, "name string", [("known",)])},
    )
    assert to_multiset(checked_df) == to_multiset(expected)

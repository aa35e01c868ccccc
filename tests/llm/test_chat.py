import json
import random

import pytest
from pyspark.sql import functions as F

from monthfold.llm import queries
from monthfold.llm.chat import TOOL_CALLS_TYPE, format_chats
from monthfold.llm.json_schema import conforms
from tests.llm.support import EDGE_CASE_TEXTS, index_by_id
from tests.support import create_df, physical_plan

# All chat turns and tools in this module are synthetic.
MESSAGE_SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, "
    f"tool_calls {TOOL_CALLS_TYPE}, tool_call_id string"
)
TOOLS = {
    "any": {},
    "add": {"required": ["a"], "properties": {"a": {"type": "integer"}}},
}


def call(call_id, *depends_on, name="any", arguments="{}"):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": [*depends_on],
    }


def asks(turn, *calls):
    return turn, "assistant", None, [*calls], None


def tool_result(turn, call_id, text="done"):
    return turn, "tool", text, None, call_id


def calls_with_results(*calls):
    return [asks(0, *calls), *(tool_result(1, tool_call["id"]) for tool_call in calls)]


def text_message(turn, role, text):
    return turn, role, text, None, None


def table(spark, conversations):
    rows = [(conv_id, *row) for conv_id, rows in conversations.items() for row in rows]
    random.Random(0).shuffle(rows)
    return create_df(spark, MESSAGE_SCHEMA, rows).repartition(3)


def canonical_json(value):
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def test_formats_sorted_calls_followed_by_results_as_canonical_json(spark):
    raw_arguments = '{ "z": [1.50, null, {"y": true, "x": "é\\n"}], "a": 2 }'
    rows = [
        text_message(0, "user", 'Add "these"'),
        asks(
            1,
            call("second", "first"),
            call("first", name="add", arguments=raw_arguments),
        ),
        tool_result(2, "second", "b"),
        text_message(3, "user", "Well?"),
        tool_result(4, "first", "a"),
    ]
    calls = [
        {"id": "first", "name": "add", "arguments": json.loads(raw_arguments)},
        {"id": "second", "name": "any", "arguments": {}},
    ]
    expected = [
        {"role": "user", "content": 'Add "these"'},
        {"role": "assistant", "content": "", "tool_calls": calls},
        {"role": "tool", "content": "a", "tool_call_id": "first", "name": "add"},
        {"role": "tool", "content": "b", "tool_call_id": "second", "name": "any"},
        {"role": "user", "content": "Well?"},
    ]
    records = format_chats(table(spark, {7: rows * 2}), TOOLS)
    assert records.collect() == [
        (7, 0, 5, 2, 2, [], canonical_json({"messages": expected}))
    ]
    assert "Python" not in physical_plan(records)


def test_reports_every_problem_without_dropping_messages(spark, any_size):
    cases = {
        "unknown_role": [
            text_message(0, None, "hello"),
            text_message(0, "narrator", "hello"),
        ],
        "missing_turn": [text_message(None, "user", "hello")],
        "unknown_tool": calls_with_results(
            call("a", name="other"), call("b", name=None)
        ),
        "invalid_arguments": calls_with_results(
            call("a", name="add", arguments='{"a": "1"}')
        ),
        "malformed_arguments": calls_with_results(
            call("a", arguments="{"), call("b", arguments=None)
        ),
        "duplicate_call": [*calls_with_results(call("a")), asks(2, call("a"))],
        "duplicate_result": [
            *calls_with_results(call("a")),
            *(tool_result(2, "a", str(n)) for n in range(20)),
        ],
        "unanswered_call": [asks(0, call("a"), call(None))],
        "orphan_result": [tool_result(0, "a"), tool_result(1, None)],
        "early_result": [tool_result(0, "a"), asks(1, call("a"))],
        "unknown_dependency": calls_with_results(call("a", "nowhere")),
        "forward_dependency": [
            *calls_with_results(call("a", "b")),
            asks(2, call("b", "a")),
            tool_result(3, "b"),
        ],
        "cyclic_dependency": calls_with_results(
            call("a", "b"), call("b", "a"), call("c")
        ),
    }
    rows = index_by_id(
        format_chats(table(spark, dict(enumerate(cases.values()))), TOOLS), "conv_id"
    )
    for conv_id, (problem, messages) in enumerate(cases.items()):
        assert rows[conv_id].problems == [problem]
        assert len(json.loads(rows[conv_id].json)["messages"]) == len(messages)


def test_sorts_random_call_graphs_topologically(spark):
    rng, graphs = random.Random(0), {}
    for conv_id in range(30):
        call_ids = [f"c{n}" for n in range(rng.randint(1, 12))]
        calls = [
            call(c, *rng.sample(call_ids[:n], min(n, 2)))
            for n, c in enumerate(call_ids)
        ]
        graphs[conv_id] = rng.sample(calls, len(calls))
    conversations = {n: calls_with_results(*calls) for n, calls in graphs.items()}
    for row in format_chats(table(spark, conversations), TOOLS).collect():
        assistant_message, *results = json.loads(row.json)["messages"]
        order = [tool_call["id"] for tool_call in assistant_message["tool_calls"]]
        assert [
            result["tool_call_id"] for result in results
        ] == order and not row.problems
        for tool_call in graphs[row.conv_id]:
            assert all(
                order.index(dep) < order.index(tool_call["id"])
                for dep in tool_call["depends_on"]
            )


def test_splits_large_conversation_into_bounded_records(spark, as_if_large):
    texts = [*EDGE_CASE_TEXTS[:-1], *map(str, range(300))]
    input_df = table(
        spark, {None: [text_message(n, "user", text) for n, text in enumerate(texts)]}
    )
    conflicting_columns = {name: F.lit(0) for name in ("at", "json", "position")}
    input_df = input_df.drop("tool_calls", "tool_call_id").withColumns(
        conflicting_columns
    )
    records = (
        format_chats(input_df, {}, record_bytes=1000)
        .orderBy("first_position")
        .collect()
    )
    assert len(records) > 5 and all(len(record.json) < 1200 for record in records)
    contents = [
        m["content"] for record in records for m in json.loads(record.json)["messages"]
    ]
    assert contents == [text or "" for text in texts]
    assert format_chats(input_df.limit(0), TOOLS).collect() == []


def random_conversation(rng):
    """Return synthetic turns with late, out-of-order tool results, and the expected messages."""
    turns, expected, pending = [], [], []
    for step in range(12):
        turns.append(
            text_message(len(turns), "user", text := rng.choice(EDGE_CASE_TEXTS[:-1]))
        )
        expected.append({"role": "user", "content": text or ""})
        ids = [f"{step}-{n}" for n in range(rng.randint(1, 3))]
        chain = [
            call(call_id, *ids[:n], arguments=f'{{"n": {n}e0}}')
            for n, call_id in enumerate(ids)
        ]
        turns.append(asks(len(turns), *rng.sample(chain, len(chain))))
        calls = [
            {"id": call_id, "name": "any", "arguments": {"n": n}}
            for n, call_id in enumerate(ids)
        ]
        expected.append({"role": "assistant", "content": "", "tool_calls": calls})
        result = {"role": "tool", "content": "done", "name": "any"}
        expected += [result | {"tool_call_id": call_id} for call_id in ids]
        pending = rng.sample(pending + ids, len(pending + ids))
        while pending and (step == 11 or rng.random() < 0.6):
            turns.append(tool_result(len(turns), pending.pop()))
    turns.append(text_message(len(turns), "user", EDGE_CASE_TEXTS[-1] * 10))
    return turns, [*expected, {"role": "user", "content": EDGE_CASE_TEXTS[-1] * 10}]


@pytest.mark.parametrize("record_bytes", [None, 150])
def test_records_match_expected_messages_and_keep_calls_with_results(
    spark, record_bytes
):
    cases = {
        conv_id: random_conversation(random.Random(conv_id)) for conv_id in range(8)
    }
    input_df = table(spark, {conv_id: turns for conv_id, (turns, _) in cases.items()})
    records = sorted(format_chats(input_df, TOOLS, record_bytes).collect())
    for conv_id, (_, expected) in cases.items():
        conv_records = [record for record in records if record.conv_id == conv_id]
        chunks = [json.loads(record.json)["messages"] for record in conv_records]
        assert canonical_json(sum(chunks, [])) == canonical_json(expected)
        assert all(record.n_calls == record.n_answered for record in conv_records)
        middle_flags = [["continued", "to_be_continued"]] * (len(conv_records) - 2)
        expected_flags = (
            [["to_be_continued"], *middle_flags, ["continued"]]
            if record_bytes
            else [[]]
        )
        assert [record.problems for record in conv_records] == expected_flags


def test_numbers_are_canonicalized_or_flagged_as_inexact(spark):
    forms_by_canonical = {
        "1": ["1", "1.0", "1e0", "10E-1", "0.001e+3", "1." + "0" * 50],
        "-1200": ["-1.2e3", "-1200.00"],
        "12.5": ["1.25e1", "1250e-2"],
        "0.0015": ["1.5e-3", "0.00150"],
        "0": ["-0", "-0.0", "0e99999999999"],
        "1.0E50": ["1e50", "1" + "0" * 50],
        '["1e0 \\" 2e1",true,20]': ['["1e0 \\" 2e1", true, 2e1]'],
        None: ["1e400", "1e-400", "1e99999999999", "123456" * 7, "0." + "123456" * 7],
    }
    cases = [
        (raw, canonical)
        for canonical, forms in forms_by_canonical.items()
        for raw in forms
    ]
    conversations = {
        n: calls_with_results(call("a", arguments=f"[{raw}]"))
        for n, (raw, _) in enumerate(cases)
    }
    for row in format_chats(table(spark, conversations), TOOLS).collect():
        raw, canonical = cases[row.conv_id]
        expected = (
            f'"arguments":[{canonical}]' if canonical else f'"raw_arguments":"[{raw}]"'
        )
        assert expected in row.json and row.problems == (
            [] if canonical else ["inexact_number"]
        )


@pytest.mark.parametrize(
    "schema, good, bad",
    [
        ({"type": "integer", "minimum": 1}, [1, 2.0], [0, 1.5, "1", True, None]),
        (
            {"type": ["string", "null"], "maxLength": 2, "pattern": "^é"},
            ["é😀", None],
            ["éab", "a", 1],
        ),
        ({"enum": ["a", 1, None]}, ["a", 1, None], ["A", "1", [1]]),
        (
            {"items": {"type": "boolean"}, "minItems": 1},
            [[True], "other"],
            [[], [1], [True, None]],
        ),
        (
            {"anyOf": [{"type": "array"}, {"exclusiveMaximum": 0, "type": "number"}]},
            [[], -1],
            [0, {}],
        ),
        (
            {
                "required": ["a.b"],
                "properties": {"a.b": {"required": ["c"]}},
                "additionalProperties": False,
            },
            [{"a.b": {"c": None}}, {"a.b": None}],
            [{}, {"a.b": {}}, {"a.b": 1, "d": 1}],
        ),
        (
            {"properties": {"a": {"type": "string"}}},
            [{}, {"a": ""}],
            [{"a": None}, {"a": 1}],
        ),
        ({"const": {"a": 1, "b": None}}, [{"b": None, "a": 1.0}], [{"a": 1}, None]),
        (
            {"oneOf": [{"type": "integer"}, {"minimum": 2}]},
            [1, 2.5, "a", None],
            [3, 1.5],
        ),
        (
            {"allOf": [{"minimum": 1}, {"not": {"enum": [2, None]}}]},
            [1, 3, []],
            [0, 2, None],
        ),
        (
            {"if": {"type": "string"}, "then": {"minLength": 1}, "else": False},
            ["a"],
            ["", 1],
        ),
        (
            {"minProperties": 1, "maxProperties": 1},
            [{"a": 1}, []],
            [{}, {"a": 1, "b": 2}],
        ),
        (
            {"uniqueItems": True},
            [[], [1, "1", None]],
            [[1, 1.0], [None, None], [{}, {}]],
        ),
        (
            {"prefixItems": [{"type": "string"}], "items": {"type": "null"}},
            [[], ["a"], ["a", None]],
            [[None], ["a", "b"]],
        ),
        (
            {
                "$defs": {"day": {"type": "integer", "maximum": 31}},
                "properties": {
                    "from": {"$ref": "#/$defs/day"},
                    "to": {"$ref": "#/$defs/day"},
                },
            },
            [{"from": 1, "to": 31}],
            [{"from": "1"}, {"to": 32}],
        ),
    ],
)
def test_validates_values_against_json_schema(spark, schema, good, bad):
    input_df = create_df(
        spark, "text string", [(json.dumps(value),) for value in good + bad]
    )
    results = input_df.select(conforms(F.parse_json("text"), schema)).collect()
    assert [row[0] for row in results] == [True] * len(good) + [False] * len(bad)


@pytest.mark.parametrize(
    "schema, reason",
    [
        ({"items": {"unevaluatedItems": False}}, "unevaluatedItems"),
        ({"properties": {"next": {"$ref": "#"}}}, "recursive"),
        ({"$ref": "#/$defs/missing"}, "not a part"),
        ({"$ref": "other.json"}, "not a part"),
    ],
)
def test_rejects_unsupported_json_schema(spark, schema, reason):
    with pytest.raises(ValueError, match=reason):
        conforms(F.parse_json(F.lit("1")), schema)


def test_round_trip_preserves_plain_sample_conversations(spark, sample_dir):
    input_df = queries.read_table(spark, sample_dir, "conversations")
    expected = {}
    for row in input_df.orderBy("turn").collect():
        expected.setdefault(row.conv_id, []).append(
            {"role": row.role, "content": row.text}
        )
    actual = {row.conv_id: row.json for row in format_chats(input_df, TOOLS).collect()}
    assert actual == {
        conv_id: canonical_json({"messages": rows})
        for conv_id, rows in expected.items()
    }

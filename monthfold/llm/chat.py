"""Chat logs with tool calls as canonical JSON training records, with built-in functions only.

Calls and results are hash-joined on their identifier. A message's calls are put in topological
order, and each result moves up behind the message that asked for it, in the order of the calls.
Messages otherwise keep the order of their turns, so every call comes after all that it depends on.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthfold.llm.json_numbers import parse_json_lossless
from monthfold.llm.json_schema import conforms
from monthfold.operators.ordered import lead_value, add_window_aggregates, total
from monthfold.operators.skew import is_broadcastable, join_skewed
from monthfold.operators.statements import holds
from monthfold.sources.scratch import materialize

TOOL_CALLS_TYPE = (
    "array<struct<id string, name string, arguments string, depends_on array<string>>>"
)
_ROLES = ["system", "user", "assistant", "tool"]


def format_chats(
    messages: DataFrame,
    tools: Mapping[str, Mapping],
    record_bytes: int | None = 8 * 1024 * 1024,
) -> DataFrame:
    """One record per conversation: `conv_id`, `first_position`, counts, `problems` and `json`.

    A conversation that is longer than `record_bytes` goes on in further records, so none is ever
    gathered whole; None keeps each in one. Such records have the problems to_be_continued and
    continued. Calls always share a record with their results. See `link_messages` for the input and
    the other problems.
    """
    linked = link_messages(messages, tools)
    record = F.lit(0)
    if record_bytes is not None:
        # An exchange has one message, and at most one more for each of that message's calls.
        start = F.min("offset").over(Window.partitionBy("conv_id", "exchange"))
        record = F.floor(start / record_bytes)
    in_order = F.sort_array(F.collect_list(F.struct("position", "json")))["json"]
    cut = _problem_names(
        continued=F.min("position") > 0, to_be_continued=~F.bool_or("is_last")
    )
    records = linked.withColumn("record", record).groupBy("conv_id", "record")
    return records.agg(
        F.min("position").alias("first_position"),
        F.count("*").alias("n_messages"),
        F.sum("n_calls").alias("n_calls"),
        F.count_if("is_answer").alias("n_answered"),
        F.sort_array(F.array_union(F.flatten(F.collect_list("problems")), cut)).alias(
            "problems"
        ),
        F.concat(
            F.lit('{"messages":['), F.array_join(in_order, ","), F.lit("]}")
        ).alias("json"),
    ).drop("record")


def link_messages(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """One row per distinct message, with its `position`, byte `offset`, `problems` and `json`.

    `messages` has `conv_id`, `turn`, `role` and `text`, and may have `tool_calls`, of the type
    `TOOL_CALLS`, and the `tool_call_id` that a tool's message answers. Other columns are ignored.
    `tools` maps a tool's name to the JSON Schema of its arguments. The JSON has sorted keys, no
    white space, one spelling for each number, and arguments as objects. A message shares the number
    of its `exchange` with the results of its calls. Nothing is dropped for a problem:

    - unknown_role, missing_turn: such a message goes last in its turn, or in its conversation.
    - unknown_tool, invalid_arguments.
    - malformed_arguments, and inexact_number, which would lose digits: kept as `raw_arguments`.
    - duplicate_call, duplicate_result: an identifier belongs to its first call and first result.
    - unanswered_call, orphan_result, and early_result, which was logged before its call.
    - unknown_dependency, forward_dependency on a later message, cyclic_dependency.

    A null text is empty, repeated rows count once, and messages of one turn are ordered by role and
    then by a hash. Rows without a `conv_id` form one conversation. A text of any length stays
    whole, and an empty table gives no rows.
    """
    tidy = materialize(_normalize_messages(messages))
    is_result = holds(F.col("role") == "tool")
    has_calls = F.size("tool_calls") > 0
    calls = materialize(_explode_tool_calls(tidy.filter(has_calls)))
    results = tidy.filter(is_result).withColumn("key", _call_key("tool_call_id"))

    ends = calls.select(
        "key", F.struct("at", "turn", "name").alias("call")
    ).unionByName(
        results.select("key", F.col("at").alias("result")), allowMissingColumns=True
    )
    links = materialize(
        ends.filter(F.col("key.id").isNotNull())
        .groupBy("key")
        .agg(F.min("call").alias("call"), F.min("result").alias("result"))
    )
    answers = _hash_join(results, links).drop("key")
    linked = tidy.filter(~is_result).unionByName(answers, allowMissingColumns=True)
    checked = linked.filter(has_calls).join(
        _validate_tool_calls(calls, links, tools), "at"
    )
    rendered = _serialize_messages(
        linked.filter(~has_calls).unionByName(checked, allowMissingColumns=True)
    )

    size = F.octet_length("json")
    so_far = {
        "position": total(F.lit(1)),
        "offset": total(size),
        "exchange": total((~F.col("is_answer")).cast("int")),
        "next": lead_value(F.lit(True)),
    }
    placed = add_window_aggregates(
        rendered, ["conv_id"], ["order"], keys_like=tidy, **so_far
    )
    before = {"position": F.col("position") - 1, "offset": F.col("offset") - size}
    return placed.withColumns(before | {"is_last": F.isnull("next")}).drop(
        "order", "next"
    )


def _normalize_messages(messages: DataFrame) -> DataFrame:
    """The distinct messages, each with `at`, which identifies and orders it in its conversation."""

    def optional(name: str, kind: str) -> Column:
        return (F.col(name) if name in messages.columns else F.lit(None)).cast(kind)

    calls = F.array_compact(optional("tool_calls", TOOL_CALLS_TYPE))
    distinct = messages.select(
        *("conv_id", "turn", "role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(calls, F.array()).alias("tool_calls"),
        optional("tool_call_id", "string").alias("tool_call_id"),
    ).distinct()
    at = F.struct(
        F.col("turn").isNull().alias("late"),
        "turn",
        (
            -F.coalesce(F.array_position(F.lit(_ROLES[::-1]), F.col("role")), F.lit(0))
        ).alias("role"),
        F.unhex(F.md5(F.to_json(F.struct(*distinct.columns)))).alias("digest"),
    )
    return distinct.withColumn("at", at).drop("turn")


def _call_key(identifier: str) -> Column:
    return F.struct("conv_id", F.col(identifier).alias("id"))


def _explode_tool_calls(messages: DataFrame) -> DataFrame:
    """One row per call, with its `key` and its `turn` among the calls of its message."""
    ordered = messages.withColumn("sorted", _topological_sort(F.col("tool_calls")))
    calls = ordered.select("*", F.posexplode("tool_calls").alias("given", "call"))
    rank = F.nullif(F.array_position("sorted", F.col("call.id")), F.lit(0))
    turn = F.struct(rank.isNull().alias("unsorted"), rank.alias("rank"), "given")
    return calls.select("conv_id", "at", turn.alias("turn"), "call.*").withColumn(
        "key", _call_key("id")
    )


def _topological_sort(calls: Column) -> Column:
    """The ids of a message's calls by Kahn's method, without those in or behind a cycle."""

    def release(state: Column, _: Column) -> Column:
        waiting = F.array_except(F.array_compact(calls["id"]), state["done"])
        free = F.filter(
            calls, lambda call: ~holds(F.arrays_overlap(call["depends_on"], waiting))
        )
        done = F.array_union(state["done"], free["id"])
        moved = F.struct(
            done.alias("done"), (F.size(done) > F.size(state["done"])).alias("moving")
        )
        return F.when(state["moving"], moved).otherwise(state)

    start = F.struct(
        F.array().cast("array<string>").alias("done"), F.lit(True).alias("moving")
    )
    return F.aggregate(calls, start, release)["done"]


def _hash_join(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Attach the first `call` and first `result` that have each row's `key`."""
    built = links if is_broadcastable(links) else links.hint("shuffle_hash")
    return join_skewed(rows, built, ["key"], "left")


def _validate_tool_calls(
    calls: DataFrame, links: DataFrame, tools: Mapping[str, Mapping]
) -> DataFrame:
    """Per message, `at`: its `calls` in order, ready to serialise, and their problems."""
    parsed = F.col("parsed")
    name = F.col("name")
    call = F.col("call")
    verdicts = (
        F.when(name == tool, conforms(parsed, schema)) for tool, schema in tools.items()
    )
    valid = F.coalesce(*verdicts, F.lit(None).cast("boolean"))
    checked = _hash_join(calls, links).withColumn(
        "parsed", parse_json_lossless(F.col("arguments"))
    )
    well_formed = F.try_parse_json("arguments").isNotNull()
    own = checked.select(
        "at",
        F.struct("turn", "id", "name", "arguments").alias("entry"),
        _problem_names(
            unknown_tool=~holds(name.isin([*tools])),
            malformed_arguments=parsed.isNull() & ~well_formed,
            inexact_number=parsed.isNull() & well_formed,
            invalid_arguments=parsed.isNotNull() & ~valid,
            duplicate_call=(F.col("at") != call["at"])
            | (F.col("turn") != call["turn"]),
            unanswered_call=F.col("result").isNull(),
            cyclic_dependency=F.col("id").isNotNull() & F.col("turn.unsorted"),
        ).alias("problems"),
    )
    needs = calls.select("conv_id", "at", F.explode("depends_on").alias("id"))
    needed = _hash_join(needs.select("at", _call_key("id").alias("key")), links)
    broken = _problem_names(
        unknown_dependency=call.isNull(), forward_dependency=call["at"] > F.col("at")
    )
    inherited = needed.select("at", broken.alias("problems")).filter(
        F.size("problems") > 0
    )

    def canonical(entry: Column) -> Column:
        # A variant keeps the fields of every object sorted by name.
        arguments = parse_json_lossless(entry["arguments"])
        raw = F.when(arguments.isNull(), entry["arguments"])
        named = (entry[field].alias(field) for field in ("id", "name"))
        return F.struct(
            arguments.alias("arguments"), *named, raw.alias("raw_arguments")
        )

    # These lists are no longer than those of the message's own row.
    return (
        own.unionByName(inherited, allowMissingColumns=True)
        .groupBy("at")
        .agg(
            F.transform(F.sort_array(F.collect_list("entry")), canonical).alias(
                "calls"
            ),
            F.flatten(F.collect_set("problems")).alias("call_problems"),
        )
    )


def _serialize_messages(messages: DataFrame) -> DataFrame:
    """Linked messages as JSON, with their problems and the `order` in which they belong."""
    at, call = F.col("at"), F.col("call")
    problems = _problem_names(
        unknown_role=~holds(F.col("role").isin(_ROLES)),
        missing_turn=at["late"],
        orphan_result=(F.col("role") == "tool") & call.isNull(),
        early_result=at < call["at"],
        duplicate_result=at != F.col("result"),
    )
    fields_by_name = F.struct(
        F.col("text").alias("content"),
        call["name"].alias("name"),
        "role",
        "tool_call_id",
        F.col("calls").alias("tool_calls"),
    )
    # Repeated results, of which there may be any number, follow all the first ones.
    repeated = call.isNotNull() & (at != F.col("result"))
    return messages.select(
        "conv_id",
        F.struct(F.coalesce(call["at"], at), repeated, call["turn"], at).alias("order"),
        F.size("tool_calls").alias("n_calls"),
        (call.isNotNull() & (at == F.col("result"))).alias("is_answer"),
        F.array_union(problems, F.coalesce("call_problems", F.array())).alias(
            "problems"
        ),
        F.to_json(fields_by_name, {"ignoreNullFields": "true"}).alias("json"),
    )


def _problem_names(**problems: Column) -> Column:
    """The names of the conditions that hold."""
    return F.array_compact(
        F.array(*(F.when(found, name) for name, found in problems.items()))
    )

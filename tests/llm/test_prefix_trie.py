import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from monthfold.llm import prefix_trie as trie_module
from monthfold.llm import queries, sql
from monthfold.llm.fingerprints import FingerprintMonoid
from monthfold.llm.prefix_trie import NODE_KEY, build_prefix_trie, with_end_digests
from tests.llm.support import EDGE_CASE_TEXTS, run_corpus_sql
from tests.support import to_multiset, create_df

# All chat turns in this module are synthetic test data.
TURN_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FORK_SCHEMA = "conv_id bigint, base_id bigint, head_turns bigint"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expand_conversations(turns, forks):
    originals = defaultdict(list)
    normalized = (
        (c, t is not None, t or 0, role or "", text or "") for c, t, role, text in turns
    )
    for conv_id, _, _, role, text in sorted(
        row for row in normalized if row[0] is not None
    ):
        originals[conv_id].append((role, text))
    expanded = dict(originals)
    for conv_id, base_id, head_turns in forks:
        expanded[conv_id] = (
            originals.get(base_id, [])[:head_turns] + originals[conv_id][head_turns:]
        )
    return expanded


def reference_trie(turns, forks=()):
    """Build the expected trie rows by expanding every conversation and enumerating its prefixes."""
    expanded = expand_conversations(turns, forks)
    members = defaultdict(list)
    for conv_id in sorted(expanded):
        for depth in range(len(expanded[conv_id]) + 1):
            members[tuple(expanded[conv_id][:depth])].append(conv_id)

    def count_saved_words(node):
        words = re.findall(r"[^\x20\x09-\x0D]+", node[-1][1] if node else "")
        return (len(members[node]) - 1) * len(words)

    parents = [node[:-1] for node in members if node]
    rows = []
    for node, ids in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        terminal_ids = ",".join(str(n) for n in ids if len(expanded[n]) == len(node))
        node_fields = (
            members[node[:-1]][0] if node else None,
            len(ids),
            parents.count(node),
        )
        subtree_stats = (
            len({*subtree} - {*parents}),
            sum(map(count_saved_words, subtree)),
        )
        rows.append(
            (ids[0], len(node), *node_fields, *subtree_stats, sha256(terminal_ids))
        )
    return to_multiset(rows)


def random_chats(seed, conversations=60):
    rng = random.Random(seed)
    texts = ["hi", "hi", "hi there", "a b\tc", "", None]
    turns = [
        (
            conv_id,
            rng.choice([n, n, n, 0, None]),
            rng.choice(["user", "user", None]),
            text,
        )
        for conv_id in range(-5, conversations)
        for n, text in enumerate(rng.choices(texts, k=rng.randint(1, 5)))
    ]
    forked_ids = rng.sample(range(-5, conversations), conversations // 2)
    forks = [(n, rng.choice([0, 0, 7, n, 999]), rng.randrange(7)) for n in forked_ids]
    return turns + turns[:5], forks


def trie(spark, turns, forks=None, ids_at_a_time=512, **options):
    turns_df = create_df(spark, TURN_SCHEMA, turns).repartition(3)
    result = build_prefix_trie(
        turns_df, forks and create_df(spark, FORK_SCHEMA, forks), **options
    )
    return to_multiset(with_end_digests(result, ids_at_a_time))


def test_fingerprints_form_non_commutative_monoid(spark):
    monoid = FingerprintMonoid()
    a, b, c = (monoid.of_item(F.col("id") + n) for n in range(3))
    multiply = monoid.product
    identity = monoid.identity()
    pairs_df = spark.range(50).withColumns({"ab": multiply(a, b), "bc": multiply(b, c)})
    laws = [
        multiply(F.col("ab"), c) == multiply(a, F.col("bc")),
        (multiply(identity, a) == a) & (multiply(a, identity) == a),
        F.col("ab") != multiply(b, a),
    ]
    assert to_multiset(pairs_df.select(laws)) == {(True, True, True): 50}


def test_trie_matches_manual_calculation(spark):
    turns = [
        (1, 0, "system", "be very brief"),
        (1, 1, "user", "hi"),
        (2, 0, "user", "skipped"),
    ]
    turns += [
        (2, 1, "user", "bye"),
        (10, 0, "system", "be very brief"),
        (9, 0, "user", "gone"),
    ]
    actual = trie(spark, turns, [(2, 1, 1), (9, 1, 1)])
    expected = [
        (1, 0, None, 4, 1, 2, 9, ""),
        (1, 1, 1, 4, 2, 2, 9, "9,10"),
        (1, 2, 1, 1, 0, 1, 0, "1"),
        (2, 2, 1, 1, 0, 1, 0, "2"),
    ]
    assert actual == to_multiset([(*row, sha256(ids)) for *row, ids in expected])


def test_random_forks_match_expanded_conversations(spark):
    turns, forks = random_chats(seed=0)
    assert trie(spark, turns, forks) == reference_trie(turns, forks)


def test_conversations_can_be_reconstructed_from_terminal_nodes(spark):
    turns, forks = random_chats(seed=2)
    result = build_prefix_trie(
        create_df(spark, TURN_SCHEMA, turns), create_df(spark, FORK_SCHEMA, forks)
    )
    nodes = result.nodes.join(result.last_turns, NODE_KEY).collect()
    nodes_by_key = {(row.conv_id, row.depth): row for row in nodes}

    def reconstruct_path(conv_id, depth):
        if depth == 0:
            return []
        node = nodes_by_key[conv_id, depth]
        return [
            *reconstruct_path(node.parent_conv_id, depth - 1),
            (node.role, node.text),
        ]

    reconstructed = [
        (row.member_id, reconstruct_path(row.conv_id, row.depth))
        for row in result.endings.collect()
    ]
    assert sorted(reconstructed) == sorted(expand_conversations(turns, forks).items())
    assert len(nodes) == len(nodes_by_key)


def test_handles_skew_from_long_conversation_and_many_duplicates(spark, as_if_large):
    turns, forks = random_chats(seed=1, conversations=20)
    turns += [(0, 10 + n // 2, "user", f"more {n % 7}") for n in range(150)]
    turns += [
        (n, turn, "user", "the same") for n in range(90, 190) for turn in range(2)
    ]
    forks += [(90, 0, 100)]
    assert trie(spark, turns, forks, ids_at_a_time=4) == reference_trie(turns, forks)


def test_detects_hash_collisions_and_retries_with_wider_fingerprints(
    spark, monkeypatch
):
    check_results = []
    verify = trie_module._last_turns_agree

    def verify_spy(*tables):
        check_results.append(verify(*tables))
        return check_results[-1]

    monkeypatch.setattr(trie_module, "_last_turns_agree", verify_spy)
    turns = [
        (n, turn, "user", f"text {n // 2} {turn}")
        for n in range(80)
        for turn in range(2)
    ]
    assert trie(
        spark, turns, fingerprints=FingerprintMonoid(lanes=1, prime=251)
    ) == reference_trie(turns)
    assert not check_results[0]


def test_handles_edge_case_rows_invalid_forks_and_conflicting_columns(spark):
    turns = [
        (n, t, "user", text)
        for n in (1, 2, None)
        for t, text in enumerate(EDGE_CASE_TEXTS)
    ]
    turns += [(3, 0, "ab", "c"), (4, 0, "a", "bc"), (5, 0, "user", "x" * 30_000 + "y")]
    turns += [(6, 0, "user", "x" * 30_000 + "z"), (7, 0, "user", "turnless")]
    forks = [
        (3, 1, None),
        (4, 1, -2),
        (7, None, 1),
        (2, 1, 3),
        (2, 5, 1),
        (8, 1, 2),
        (None, 1, 1),
    ]
    conflicting_columns = {
        name: F.lit("clash") for name in ("depth", "position", "reference", "length")
    }
    input_dfs = create_df(spark, TURN_SCHEMA, turns), create_df(
        spark, FORK_SCHEMA, forks
    )
    result_df = with_end_digests(
        build_prefix_trie(*(df.withColumns(conflicting_columns) for df in input_dfs))
    )
    assert to_multiset(result_df) == reference_trie(turns, [(7, None, 1), (2, 1, 3)])


def test_empty_input_returns_no_root_node(spark):
    assert not trie(spark, [])


def test_sample_conversation_trie_matches_reference_sql(spark, sample_dir):
    columns, expected = run_corpus_sql(sample_dir, sql.PREFIX_TRIE)
    result_df = with_end_digests(
        build_prefix_trie(queries.read_table(spark, sample_dir, "conversations"))
    )
    assert result_df.columns == columns and to_multiset(result_df) == to_multiset(
        expected
    )

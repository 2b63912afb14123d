"""Test the conversation trie against a dictionary of all prefixes. The chat turns are synthetic."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from squadlake.llm import prefix_trie
from squadlake.llm.jobs import conversation_prefixes
from squadlake.llm.prefix_trie import build_prefix_trie
from squadlake.llm.zfast import ZFastTrie, two_fattest
from tests.llm.support import read_sample_rows, to_sorted_tuples, add_colliding_columns

COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


def expected_nodes(
    conversations: dict[int | None, list[tuple[str, str]]],
) -> list[tuple]:
    conv_ids_by_node = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])] |= {tuple(turns[: depth + 1])} - {
                tuple(turns[:depth])
            }
    leaf_counts, saved_tokens, rows = {}, {}, []

    def get_non_null_ids(node: tuple) -> list[int]:
        return sorted(
            conv_id for conv_id in conv_ids_by_node[node] if conv_id is not None
        )

    for node in sorted(conv_ids_by_node, key=len, reverse=True):
        leaf_counts[node] = sum(leaf_counts[child] for child in children[node]) or 1
        node_savings = (
            (len(conv_ids_by_node[node]) - 1) * len(node[-1][1]) if node else 0
        )
        saved_tokens[node] = node_savings + sum(
            saved_tokens[child] for child in children[node]
        )
        ending_ids = ",".join(
            str(c) for c in get_non_null_ids(node) if len(conversations[c]) == len(node)
        )
        rows.append(
            (
                min(get_non_null_ids(node), default=None),
                len(node),
                min(get_non_null_ids(node[:-1]), default=None) if node else None,
                *(
                    len(conv_ids_by_node[node]),
                    len(children[node]),
                    leaf_counts[node],
                    saved_tokens[node],
                ),
                hashlib.sha256(ending_ids.encode()).hexdigest(),
            )
        )
    return rows


def create_turns_df(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return add_colliding_columns(spark.createDataFrame(rows, schema))


def generate_conversations() -> dict:
    rng = random.Random(1)
    messages = ["hi", "", "why not", "é😀"]
    random_convs = {
        n * 40_000
        - 10
        ** 6: [
            (rng.choice(["user", "user", ""]), rng.choice(messages))
            for _ in range(rng.randint(0, 7))
        ]
        for n in range(150)
    }
    duplicate_convs = dict.fromkeys(
        range(1, 100), [("system", "be brief"), ("user", "hi")]
    )
    long_convs = {
        n: [("user", str(turn)) for turn in range(n)] for n in (101, 170, 300)
    }
    edge_cases = {
        400: [("ab", "c")],
        401: [("a", "bc")],
        402: [("user", "x" * 200_000)],
    }
    return (
        random_convs
        | duplicate_convs
        | long_convs
        | edge_cases
        | {None: [("user", "hi"), ("user", "nameless")]}
    )


@pytest.mark.parametrize("batch_turns", [60, 2**15])
def test_nodes_match_brute_force_prefixes(spark, batch_turns):
    conversations = generate_conversations()
    rows = [
        (conv_id, 3 * n - 5 if n else None, role or None, text or None)
        for conv_id, turns in conversations.items()
        for n, (role, text) in enumerate(turns)
    ]
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in [*conversations, 1]], "conv_id long"
    )
    trie = build_prefix_trie(create_turns_df(spark, rows[::-1]), ids_df, batch_turns)
    nodes_df = trie.with_ending_digests().select(*COLUMNS)
    assert to_sorted_tuples(nodes_df) == to_sorted_tuples(expected_nodes(conversations))
    node_turns_df = trie.nodes.join(trie.node_turns(), "node").select(
        "conv_id", "depth", "role", "text"
    )
    node_turns = node_turns_df.collect()
    assert len(node_turns) == trie.nodes.count() - 1
    assert all(
        conversations[conv_id][depth - 1] == tuple(turn)
        for conv_id, depth, *turn in node_turns
    )


def test_task_size_stays_bounded_for_skewed_prefix(spark, monkeypatch):
    rows = [
        (n, turn, "user", text)
        for n in range(3000)
        for turn, text in enumerate(["hello", "same" if n % 2 else str(n)])
    ]
    pass_results = []
    original_grow = prefix_trie._grow
    monkeypatch.setattr(
        prefix_trie,
        "_grow",
        lambda *args: pass_results.append(original_grow(*args)) or pass_results[-1],
    )
    trie = build_prefix_trie(create_turns_df(spark, rows), batch_turns=300)
    assert len(pass_results) == 2
    sizes = [
        tries_df.selectExpr("max(size(flatten(nodes.edge)))").first()[0]
        for tries_df, _ in pass_results
    ]
    assert max(sizes) <= 300
    first_turn_nodes = trie.nodes.filter("depth = 1").select(*COLUMNS[:-1]).collect()
    assert first_turn_nodes == [(0, 1, 0, 3000, 1501, 1501, 2999 * 5 + 1499 * 4)]


def test_tied_and_duplicate_turns_sort_deterministically_and_empty_input_has_no_nodes(
    spark,
):
    tied_turns = [(0, "user", "a"), (0, "user", "b"), (0, "user", "b")]
    rows = [
        *((1, *turn) for turn in tied_turns),
        *((2, *turn) for turn in tied_turns[::-1]),
    ]
    nodes_df = build_prefix_trie(create_turns_df(spark, rows)).nodes
    assert to_sorted_tuples(nodes_df.select("depth", "n_convs")) == [
        (depth, 2) for depth in range(4)
    ]
    assert (
        build_prefix_trie(create_turns_df(spark, [])).with_ending_digests().collect()
        == []
    )


def test_job_matches_reference_on_sample_conversations(spark, sample_dir):
    conversations = defaultdict(list)
    columns = ("conv_id", "turn", "role", "text")
    for conv_id, _, *turn in sorted(
        read_sample_rows(sample_dir, "conversations", columns)
    ):
        conversations[conv_id].append(tuple(turn))
    nodes_df = conversation_prefixes(spark, sample_dir).select(*COLUMNS)
    assert to_sorted_tuples(nodes_df) == to_sorted_tuples(expected_nodes(conversations))


@given(
    st.lists(st.text("ab", min_size=1, max_size=40), max_size=20),
    st.text("ab", max_size=40),
)
def test_fat_binary_search_finds_longest_common_prefix(texts, query):
    def get_prefixes(text: str) -> list[bytes]:
        return [text[: n + 1].encode() for n in range(len(text))]

    trie = ZFastTrie()
    for text in texts:
        trie.insert(0, get_prefixes(text), [1] * len(text))
    stored_prefixes = {prefix for text in texts for prefix in get_prefixes(text)}
    assert sorted(prefix for node in trie.nodes for prefix in node.edge) == sorted(
        stored_prefixes
    )
    assert trie.exit_of(get_prefixes(query))[1] == len(
        stored_prefixes.intersection(get_prefixes(query))
    )


def test_two_fattest_returns_number_with_most_trailing_zeros():
    for low, high in ((low, high) for high in range(70) for low in range(high)):
        assert two_fattest(low, high) == max(
            range(low + 1, high + 1), key=lambda n: n & -n
        )

"""Build a prefix trie over conversation turns and compute the savings from shared prefixes.

The trie is a tree of small z-fast tries, built iteratively. All pending conversations under the
same prefix form a *branch*. Each pass builds one trie per branch from a batch of bounded size.
The remaining conversations of an oversized (``crowded``) branch are split across many tasks, which
look up each one's exit node in that trie; those that exit on the same turn form a branch of the
next pass. Batches are sampled by hash, so they include any widely shared prefix, and each pass
shrinks branches by a factor of about the batch size.

The compressed edges are then expanded into one node per turn, in reverse pass order, and each trie
propagates its totals to the parent node it is attached to.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby
from operator import attrgetter, itemgetter

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.llm.corpus import stored
from squadlake.llm.workers import map_rows
from squadlake.llm.zfast import Node, ZFastTrie, least
from squadlake.operators.frames import union_by_name
from squadlake.operators.keys import KeySet, fits_broadcast
from squadlake.session import checkpointed_with_totals

BATCH_TURNS = 2**15

_ROOT_HASH = bytes(16)
_BYTES_PER_TURN = 128

# IDs that differ only in this many low bits are sorted and serialized in the same task.
_ID_RANGE_BITS = 16

_POSITION_COLUMNS = ("branch", "owner", "above", "depth")
_POSITION_SCHEMA = "branch binary, owner binary, above binary, depth long"
_PATHS_SCHEMA = (
    "conv_id long, path array<binary>, sizes array<long>, turns array<binary>"
)
_PENDING_SCHEMA = (
    f"{_POSITION_SCHEMA}, conv_id long, path array<binary>, sizes array<long>"
)
_TRIES_SCHEMA = f"""{_POSITION_SCHEMA}, crowded boolean, nodes array<struct<top int, above binary,
    edge array<binary>, sizes array<long>, n_ending long, least_ending long>>"""
_COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_NODES_SCHEMA = f"""node binary, parent binary, owner binary, bears_tries boolean, depth long,
    conv_id long, parent_conv_id long, {", ".join(f"{name} long" for name in _COUNT_COLUMNS)}"""


@dataclass
class _SubtreeTotals:
    """Aggregates for the subtree rooted at a prefix."""

    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0

    def add(self, other: _SubtreeTotals, children: int) -> None:
        self.conv_id = least(self.conv_id, other.conv_id)
        self.n_convs += other.n_convs
        self.n_children += children
        self.n_leaves += other.n_leaves
        self.saved_tokens += other.saved_tokens


def _hash_prefixes(conversations: Iterator[dict]) -> Iterator[dict]:
    for conv in conversations:
        path = accumulate(
            conv["turns"],
            lambda a, b: xxhash.xxh3_128_digest(a + b),
            initial=_ROOT_HASH,
        )
        yield conv | {"path": list(path), "sizes": [0, *conv["sizes"]]}


def _build_batch_tries(batches: Iterator[dict]) -> Iterator[dict]:
    for batch in batches:
        trie = ZFastTrie()
        for member in batch.pop("members"):
            trie.insert(member["conv_id"], member["path"], member["sizes"])
        yield batch | {"nodes": list(map(vars, trie.nodes))}


def _locate_paths(portions: Iterator[dict]) -> Iterator[dict]:
    for chunk in portions:
        trie = ZFastTrie(Node(**node) for node in chunk["nodes"])
        for member in chunk["members"]:
            path, (_, prefix_len) = member["path"], trie.exit_of(member["path"])
            yield {
                "branch": path[prefix_len] if prefix_len < len(path) else None,
                "owner": chunk["branch"],
                "above": path[prefix_len - 1],
                "depth": chunk["depth"] + prefix_len,
                "conv_id": member["conv_id"],
                "path": path[prefix_len:],
                "sizes": member["sizes"][prefix_len:],
            }


def _expand_edges(trie: dict) -> Iterator[dict]:
    subtrie_totals = {
        row.pop("above"): _SubtreeTotals(**row) for row in trie["hanging"] or ()
    }
    totals = defaultdict(_SubtreeTotals, subtrie_totals)
    positions = []
    for node in sorted((Node(**node) for node in trie["nodes"]), key=attrgetter("top"))[
        ::-1
    ]:
        totals[node.edge[-1]].add(
            _SubtreeTotals(node.least_ending, node.n_ending), children=0
        )
        for i in reversed(range(len(node.edge))):
            prefix = node.edge[i]
            parent = node.edge[i - 1] if i else node.above
            node_totals = totals[prefix]
            node_totals.n_leaves += not node_totals.n_children
            node_totals.saved_tokens += (node_totals.n_convs - 1) * node.sizes[i]
            totals[parent].add(node_totals, children=1)
            positions.append((prefix, parent, trie["depth"] + node.top + i))
    for prefix, parent, depth in positions:
        if parent:
            parent_fields = {"parent": parent, "parent_conv_id": totals[parent].conv_id}
        else:
            parent_fields = {"parent": trie["above"], "owner": trie["owner"]}
        node_fields = {
            "node": prefix,
            "depth": depth,
            "bears_tries": prefix in subtrie_totals,
        }
        yield node_fields | parent_fields | vars(totals[prefix])


def _digest_id_ranges(ranges: Iterator[dict]) -> Iterator[dict]:
    for node, node_ranges in groupby(ranges, itemgetter("node")):
        digest = hashlib.sha256()
        for i, ids in enumerate(map(itemgetter("ids"), node_ranges)):
            digest.update(f"{',' if i else ''}{ids}".encode())
        yield {"node": node, "ends_sha256": digest.hexdigest()}


def _hash_turns(turns: DataFrame) -> DataFrame:
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    digest = F.unhex(
        F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text))
    )
    return turns.select(
        F.col("conv_id").cast("long"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        digest.alias("digest"),
    )


def _paths(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Compute each conversation's prefix hashes, starting at the root, without shuffling text."""
    step = F.struct(
        "turn", "role", "digest", F.length("text").cast("long").alias("size")
    )
    steps = turns.select("conv_id", step.alias("step"))
    conv_id_dfs = (
        [] if conv_ids is None else [conv_ids.select(F.col("conv_id").cast("long"))]
    )
    ordered_turns = (
        union_by_name([steps, *conv_id_dfs])
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .selectExpr("conv_id", "steps.digest AS turns", "steps.size AS sizes")
    )
    return stored(map_rows(ordered_turns, _hash_prefixes, _PATHS_SCHEMA))


def _grow(waiting: DataFrame, batch_turns: int) -> tuple[DataFrame, DataFrame | None]:
    """Run one pass: build a trie per branch and find the exit nodes of unbatched conversations."""
    waiting = waiting.withColumn("draw", F.xxhash64("conv_id", "branch"))
    branch_sizes = waiting.groupBy("branch").agg(
        F.sum(F.size("path")).alias("load"), F.min("draw").alias("first_draw")
    )
    oversized = KeySet(branch_sizes.filter(F.col("load") > batch_turns), ["branch"])
    waiting = waiting.join(oversized.rows, "branch", "left")
    in_batch = F.expr(
        f"load IS NULL OR draw = first_draw OR pmod(draw, load) < {batch_turns}"
    )
    members = F.collect_list(F.struct("conv_id", "path", "sizes")).alias("members")
    batches = waiting.filter(in_batch).groupBy(
        *_POSITION_COLUMNS, F.expr("load IS NOT NULL AS crowded")
    )
    tries, totals = checkpointed_with_totals(
        map_rows(batches.agg(members), _build_batch_tries, _TRIES_SCHEMA),
        stored,
        turns=F.expr("sum(IF(crowded, size(flatten(nodes.edge)), 0))"),
    )
    if oversized.is_empty:
        return tries, None
    chunk_id = F.expr(f"pmod(draw, load) DIV {batch_turns} AS portion")
    chunks = waiting.filter(~in_batch).groupBy("branch", chunk_id).agg(members)
    lookup_tries = tries.filter("crowded").select("branch", "depth", "nodes")
    if fits_broadcast(totals["turns"] * _BYTES_PER_TURN):
        lookup_tries = F.broadcast(lookup_tries)
    return tries, stored(
        map_rows(chunks.join(lookup_tries, "branch"), _locate_paths, _PENDING_SCHEMA)
    )


def _expand_tries(
    tries: DataFrame, located: DataFrame | None, child_nodes: DataFrame | None
) -> DataFrame:
    """Expand one pass's tries into nodes, rolling up totals from the next pass's nodes."""
    if located is None:
        tries = tries.withColumn("hanging", F.lit(None).cast("boolean"))
    else:
        ended_convs = located.filter("branch IS NULL").selectExpr(
            "owner", "above", "conv_id", "1L AS n_convs"
        )
        subtrie_roots = child_nodes.filter("owner IS NOT NULL").withColumns(
            {"above": F.col("parent"), "n_children": F.lit(1)}
        )
        sums = (F.zeroifnull(F.sum(name)).alias(name) for name in _COUNT_COLUMNS)
        subtrie_totals = (
            union_by_name([ended_convs, subtrie_roots])
            .groupBy("owner", "above")
            .agg(F.min("conv_id").alias("conv_id"), *sums)
            .groupBy(F.col("owner").alias("branch"))
            .agg(
                F.collect_list(F.struct("above", "conv_id", *_COUNT_COLUMNS)).alias(
                    "hanging"
                )
            )
        )
        tries = tries.join(subtrie_totals, "branch", "left")
    return stored(
        map_rows(
            tries,
            lambda rows: (node for row in rows for node in _expand_edges(row)),
            _NODES_SCHEMA,
        )
    )


@dataclass(frozen=True)
class PrefixTrie:
    """A prefix trie over a set of conversations.

    ``nodes`` has one row per distinct prefix of turns, with the root at ``depth`` 0. Each row holds
    the prefix hash ``node`` and its ``parent`` hash; the minimum ``conv_id`` and count ``n_convs``
    of the conversations with that prefix; ``parent_conv_id``; ``n_children``; and the subtree
    totals ``n_leaves`` and ``saved_tokens`` (code points that need not be stored or computed
    again). ``endings`` maps each ``conv_id`` to its terminal ``node``.
    """

    nodes: DataFrame
    _paths: DataFrame
    _turns: DataFrame

    @property
    def endings(self) -> DataFrame:
        return self._paths.select("conv_id", F.element_at("path", -1).alias("node"))

    def node_turns(self) -> DataFrame:
        """Return the ``role`` and ``text`` of the last turn of each non-root ``node``."""
        steps = F.arrays_zip(F.slice("path", 2, F.size("turns")).alias("node"), "turns")
        node_digests = (
            self._paths.select(F.inline(steps)).toDF("node", "digest").distinct()
        )
        turn_texts = self._turns.select("digest", "role", "text").distinct()
        return node_digests.join(turn_texts, "digest").drop("digest")

    def with_ending_digests(self) -> DataFrame:
        """Add ``ends_sha256``, the hash of the sorted, comma-joined IDs that end at each node.

        IDs are sorted and serialized in bounded ranges. The hash cannot be parallelized, so all of
        a node's ranges are streamed through a single task.
        """
        ranges = (
            self.endings.filter("conv_id IS NOT NULL")
            .groupBy("node", F.shiftright("conv_id", _ID_RANGE_BITS).alias("range"))
            .agg(F.expr("array_join(sort_array(collect_list(conv_id)), ',') AS ids"))
            .repartition("node")
            .sortWithinPartitions("node", "range")
        )
        digests = map_rows(ranges, _digest_id_ranges, "node binary, ends_sha256 string")
        empty_digest = hashlib.sha256().hexdigest()
        return self.nodes.join(digests, "node", "left").fillna(
            empty_digest, ["ends_sha256"]
        )


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, batch_turns: int = BATCH_TURNS
) -> PrefixTrie:
    """Build the trie from ``conv_id``, ``turn``, ``role`` and ``text``; no other column is read.

    Pass ``conv_ids``, with a ``conv_id`` column, to also count conversations that have no turns.
    Turns are ordered by ``turn`` (nulls first), then by role and text hash; duplicate rows count as
    separate turns. A null role or text is treated as empty. Rows with a null ID form a single
    conversation, which is counted but never reported by ID. With no conversations, the trie has no
    nodes, not even a root.

    ``batch_turns`` bounds per-task memory and does not affect the result. In addition, a task needs
    about 300 bytes per turn of its longest conversation, regardless of text length.
    """
    if batch_turns < 1:
        raise ValueError("a batch must have room for a turn")
    turns = _hash_turns(turns)
    paths = _paths(turns, conv_ids)
    located = paths.selectExpr(
        *(
            "path[0] AS branch",
            "binary(NULL) AS owner",
            "binary(NULL) AS above",
            "0L AS depth",
        ),
        *("conv_id", "path", "sizes"),
    )
    passes = []
    while located is not None:
        tries, located = _grow(located.filter("branch IS NOT NULL"), batch_turns)
        passes.append((tries, located))
    layers = []
    for tries, located in reversed(passes):
        layers.append(_expand_tries(tries, located, layers[-1] if layers else None))
    nodes = union_by_name(layers)
    subtrie_parents = KeySet(
        nodes.filter("bears_tries").selectExpr("node AS parent", "conv_id AS bearer")
    )
    nodes = nodes.join(subtrie_parents.rows, "parent", "left").selectExpr(
        *("node", "parent", "conv_id", "depth"),
        "coalesce(parent_conv_id, bearer) AS parent_conv_id",
        *_COUNT_COLUMNS,
    )
    return PrefixTrie(nodes, paths, turns)

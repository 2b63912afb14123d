"""A z-fast trie (Belazzougui, Boldi and Vigna, "Dynamic z-fast tries", 2010).

A sequence is represented by its *path*: the hashes of its prefixes of length 1, 2 and so on.
Non-branching chains are compacted into one node, which spans the lengths from ``top``, exclusive,
to ``extent``. Each node is indexed by its *handle*: the prefix whose length is the two-fattest
number in that span. A binary search that always probes two-fattest lengths hits exactly these
handles, so it finds where a path of length n exits the trie in O(log n) lookups.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Sequence
from dataclasses import dataclass


def two_fattest(low: int, high: int) -> int:
    """Return the number in ``(low, high]`` that is divisible by the largest power of two."""
    return high & -1 << (low ^ high).bit_length() - 1


def least(*ids: int | None) -> int | None:
    """Return the smallest non-null id, or ``None`` if there is none."""
    return min((x for x in ids if x is not None), default=None)


@dataclass
class Node:
    """A compacted node: the prefix hashes on its ``edge`` and the ``sizes`` of their last symbols.

    ``above`` is the hash of the prefix preceding the edge. ``n_ending`` counts the paths that end
    at the extent, and ``least_ending`` is the smallest of their ids.
    """

    top: int
    above: bytes | None
    edge: list[bytes]
    sizes: list[int]
    n_ending: int = 0
    least_ending: int | None = None

    @property
    def extent(self) -> int:
        return self.top + len(self.edge)

    @property
    def handle(self) -> bytes:
        return self.edge[two_fattest(self.top, self.extent) - self.top - 1]

    def shared_with(self, path: Sequence[bytes]) -> int:
        """Return the length of the longest common prefix with a path that reaches this node."""
        lengths = range(self.top, min(self.extent, len(path)))
        n_matched = bisect_left(
            lengths, True, key=lambda n: path[n] != self.edge[n - self.top]
        )
        return self.top + n_matched


class ZFastTrie:
    """A compacted trie over paths, optionally restored from the ``nodes`` of an existing one."""

    def __init__(self, nodes: Iterable[Node] = ()) -> None:
        self._by_handle: dict[bytes, Node] = {}
        self._by_first_prefix: dict[bytes, Node] = {}
        for node in nodes:
            self._enter(node)

    @property
    def nodes(self) -> list[Node]:
        return list(self._by_first_prefix.values())

    def _enter(self, node: Node) -> Node:
        self._by_handle[node.handle] = self._by_first_prefix[node.edge[0]] = node
        return node

    def exit_of(self, path: Sequence[bytes]) -> tuple[Node | None, int]:
        """Return the node where a path ends or exits the trie, and the common prefix length."""
        last_matched, low, high = None, 0, len(path)
        while low < high:
            length = two_fattest(low, high)
            if (node := self._by_handle.get(path[length - 1])) is None:
                high = length - 1
            elif node.extent <= len(path) and path[node.extent - 1] == node.edge[-1]:
                last_matched, low = node, node.extent
            else:
                return node, node.shared_with(path)
        # If the path exits a node before its handle, the search above finds only the parent.
        if low < len(path) and (node := self._by_first_prefix.get(path[low])):
            return node, node.shared_with(path)
        return last_matched, low

    def insert(self, path_id: int | None, path: list[bytes], sizes: list[int]) -> None:
        """Insert a non-empty path, splitting its exit node if needed."""
        node, prefix_len = self.exit_of(path)
        if node and prefix_len < node.extent:
            split_at = prefix_len - node.top
            parent = Node(
                node.top, node.above, node.edge[:split_at], node.sizes[:split_at]
            )
            node.top, node.above = prefix_len, parent.edge[-1]
            node.edge, node.sizes = node.edge[split_at:], node.sizes[split_at:]
            # The old handle is still the handle of the half containing it, so no entry goes stale.
            self._enter(node)
            node = self._enter(parent)
        if prefix_len < len(path):
            parent_hash = path[prefix_len - 1] if prefix_len else None
            node = self._enter(
                Node(prefix_len, parent_hash, path[prefix_len:], sizes[prefix_len:])
            )
        node.n_ending += 1
        node.least_ending = least(node.least_ending, path_id)

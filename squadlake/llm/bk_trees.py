"""Vectorized BK-trees over 64-bit fingerprints (Burkhard and Keller, 1973).

A tree is stored as three parallel lists with one entry per node: ``fingerprints``, ``parents``
(the parent's index) and ``edges`` (the Hamming distance to that parent). Siblings always have
distinct distances. The root is the first node and is its own parent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from squadlake.llm.arrays import (
    to_list_array,
    flatten_list_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    slice_by_weight,
)

# Probes are batched so that a batch's worst-case number of node visits stays within this limit.
_MAX_VISITS = 2**19

# Used to pack a parent index and a distance (0 to 64) into a single sort key.
_NUM_DISTANCES = 65


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def grow_trees(shards: pa.RecordBatch) -> pa.RecordBatch:
    """Build a BK-tree from each row's distinct ``fingerprints``, adding ``parents`` and ``edges``."""
    values, sizes = flatten_list_array(shards["fingerprints"])
    roots = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
    parents = roots.copy()
    edges = np.zeros(len(values), np.int8)
    pending = np.flatnonzero(roots != np.arange(len(values)))
    while len(pending):
        edges[pending] = _hamming_distance(values[pending], values[parents[pending]])
        edge_keys = parents[pending] * _NUM_DISTANCES + edges[pending]
        _, first_index, inverse = np.unique(
            edge_keys, return_index=True, return_inverse=True
        )
        children = pending[first_index[inverse]]
        has_collision = children != pending
        pending = pending[has_collision]
        parents[pending] = children[has_collision]
    shards = shards.append_column(
        "parents", to_list_array((parents - roots).astype(np.int32), sizes)
    )
    return shards.append_column("edges", to_list_array(edges, sizes))


def search_trees(
    batch: pa.RecordBatch, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches pairing each row's ``probes`` with its tree's nodes within ``radius``.

    By the triangle inequality, a probe at distance d from a node can only match in subtrees with
    edges from d - radius to d + radius, so all other subtrees are pruned.
    """
    values, sizes = flatten_list_array(batch["fingerprints"])
    roots = lengths_to_offsets(sizes)[:-1]
    edges, _ = flatten_list_array(batch["edges"])
    edge_keys = (
        flatten_list_array(batch["parents"])[0] + np.repeat(roots, sizes)
    ) * _NUM_DISTANCES + edges
    children = np.flatnonzero(edges)
    children = children[np.argsort(edge_keys[children])]
    edge_keys = edge_keys[children]
    all_probes, probe_counts = flatten_list_array(batch["probes"])
    tree_ids = owners(probe_counts)
    for probe_slice in slice_by_weight(sizes[tree_ids], _MAX_VISITS):
        probes = all_probes[probe_slice]
        nodes = roots[tree_ids[probe_slice]]
        matches = []
        while len(probes):
            distances = _hamming_distance(probes, values[nodes])
            is_match = distances <= radius
            matches.append(np.stack([probes[is_match], values[nodes[is_match]]]))
            starts = edge_keys.searchsorted(
                nodes * _NUM_DISTANCES + np.maximum(distances - radius, 0)
            )
            stop_keys = nodes * _NUM_DISTANCES + np.minimum(
                distances + radius + 1, _NUM_DISTANCES
            )
            counts = edge_keys.searchsorted(stop_keys) - starts
            probes = np.repeat(probes, counts)
            nodes = children[concat_ranges(starts, counts)]
        yield tuple(np.concatenate(matches, axis=1))

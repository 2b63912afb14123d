"""Test SimHash near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from squadlake.llm import simhash
from squadlake.llm.bk_trees import grow_trees, search_trees
from squadlake.llm.jobs import simhash_components
from squadlake.llm.simhash import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_near_duplicate_edges,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    to_sorted_tuples,
)


def fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", lowercased)
    shingles = [
        " ".join(words[pos : pos + 4])
        for pos in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    bit_counts = [
        int((hashes >> np.uint64(bit) & np.uint64(1)).sum()) for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def find_near_pairs(fingerprints, radius: int) -> set[tuple[int, int]]:
    return {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    }


def groups(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = groups(fingerprints, find_near_pairs(fingerprints, 4))
    docs_with_ids = [
        (doc_id, fp) for doc_id, fp in doc_fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_ids
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]


def generate_boundary_fingerprints() -> list[int]:
    """Generate chains and dense clusters with many pairs just inside or outside the Hamming radius."""
    rng = random.Random(7)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(500):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(
            rng.choice([fingerprints[2], rng.choice(fingerprints)]) ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()


@pytest.mark.parametrize("radius", [0, 4, 64])
def test_bk_tree_search_returns_exactly_the_nodes_within_radius(radius):
    fingerprints = generate_boundary_fingerprints()
    trees = grow_trees(
        pa.record_batch({"fingerprints": [fingerprints[:1], fingerprints[1:]]})
    )
    tree = trees.to_pylist()[1]
    assert len(set(zip(tree["parents"], tree["edges"]))) == len(fingerprints) - 1
    matches = search_trees(
        trees.append_column("probes", pa.array([fingerprints, fingerprints])), radius
    )
    pairs = {pair for left, right in matches for pair in zip(left, right)}
    assert pairs == find_near_pairs(fingerprints, radius)


@pytest.mark.parametrize(
    ("radius", "shard_size", "broadcast_bytes"), [(4, 256, 2**26), (4, 5, 0), (9, 1, 0)]
)
def test_edges_yield_same_connected_components_as_brute_force(
    spark, monkeypatch, radius, shard_size, broadcast_bytes
):
    monkeypatch.setattr(simhash, "MAX_BROADCAST_BYTES", broadcast_bytes)
    fingerprints = generate_boundary_fingerprints()[:: 1 if radius == 4 else 4]
    df = spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    edges = find_near_duplicate_edges(df, radius, shard_size).distinct().collect()
    assert groups(fingerprints, edges) == groups(
        fingerprints, find_near_pairs(fingerprints, radius)
    )


def test_skewed_bucket_is_resplit_without_losing_connectivity(spark, monkeypatch):
    monkeypatch.setattr(simhash, "MAX_STRAYS", 40)
    rng = random.Random(2)
    search_calls = []
    original_search = simhash._search_buckets
    monkeypatch.setattr(
        simhash,
        "_search_buckets",
        lambda *args: search_calls.append(args) or original_search(*args),
    )
    bit_positions = (rng.sample(range(40), rng.randint(1, 9)) for _ in range(900))
    fingerprints = list({sum(1 << bit for bit in bits) for bits in bit_positions})
    edges = find_near_duplicate_edges(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints})), 4, 16
    ).collect()
    assert len(search_calls) > 1 and len(edges) < 6 * len(fingerprints)
    assert groups(fingerprints, edges) == groups(
        fingerprints, find_near_pairs(fingerprints, 4)
    )


def test_clusters_edge_case_rows_and_keeps_one_row_per_cluster(spark):
    rows = [
        (1, generate_text(1, 900)),
        (2, generate_text(1, 900) + " more"),
        (3, "Two WORDS"),
        (4, "two\twords"),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows)
    expected = brute_force_clusters(rows)
    actual = [
        (doc_id, fp % 2**64, cluster_id)
        for doc_id, fp, cluster_id in cluster_near_duplicates(docs_df).collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    representatives = {
        row
        for row, (doc_id, _, cluster_id) in zip(rows, expected)
        if doc_id == cluster_id
    }
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text")
    ) == to_sorted_tuples(representatives)


def test_empty_corpus_has_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_job_matches_reference_on_sample_corpus(spark, sample_dir):
    expected = [
        (doc_id, f"{fp:016x}", cluster_id)
        for doc_id, fp, cluster_id in brute_force_clusters(read_sample_rows(sample_dir))
    ]
    assert to_sorted_tuples(simhash_components(spark, sample_dir)) == to_sorted_tuples(
        expected
    )

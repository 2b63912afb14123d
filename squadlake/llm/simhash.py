"""Near-duplicate clustering using SimHash fingerprints and BK-tree search.

A single tree over all fingerprints would not fit on one machine, and a search at radius 4 would
visit a fixed fraction of it, so the bits are split into blocks. Fingerprints that differ in at most
r bits match in all but r blocks, and therefore share a bucket for some combination of blocks
(Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling", 2007). Each bucket is
partitioned into shards of bounded size with one tree per shard, and a fingerprint probes only the
trees of its own buckets. This partitioning does not reduce recall.

A dense cluster produces an oversized bucket, but is also mostly one connected component. For such
buckets, the first pass probes only two trees per shard. Members of the bucket's largest component
can then skip probing. If too many fingerprints remain outside that component (the ``strays``
column), the bucket is split again by blocks of its remaining bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlake.llm.arrays import to_python_list, flatten_list_array
from squadlake.llm.bk_trees import grow_trees, search_trees
from squadlake.llm.corpus import document_key, to_keyed_rows, stored, text_as_bytes
from squadlake.llm.expressions import constant_array
from squadlake.llm.workers import map_texts, ship_package_to_executors
from squadlake.operators.frames import with_group_totals
from squadlake.operators.graph import connected_components
from squadlake.operators.keys import KeySet
from squadlake.operators.latest import first_per_key
from squadlake.session import checkpointed_with_totals

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SHARD_SIZE = 256
HASH_SEED = 42

# Broadcast the trees if their total size is within this threshold.
MAX_BROADCAST_BYTES = 16 * 2**20

# Maximum fingerprints per bucket that may probe all of its trees. Bounds the work per tree.
MAX_STRAYS = 1024

_SHINGLE_BATCH_SIZE = 2**16
_MAX_BUFFERED_EDGES = 2**18
_TREES_SCHEMA = """bucket long, shard long, mask long, strays long, last_shard long, probing boolean,
    fingerprints array<long>, labels array<long>, parents array<int>, edges array<byte>"""
_NODE_BYTES, _TREE_BYTES = 22, 200


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while hash_batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def _build_block_masks(count: int, radius: int, shard_size: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``radius`` match under at least one.

    More blocks give more masks and smaller buckets. Uses the fewest blocks for which ``count``
    uniformly distributed fingerprints need only one shard per bucket.
    """
    if radius >= 64:
        return [0]
    key_blocks = 1
    while key_blocks < 4 and count > shard_size * 2 ** (
        64 * key_blocks / (radius + key_blocks)
    ):
        key_blocks += 1
    num_blocks = radius + key_blocks
    blocks = [
        sum(1 << bit for bit in range(start, 64, num_blocks))
        for start in range(num_blocks)
    ]
    masks = np.array(
        [sum(subset) for subset in combinations(blocks, key_blocks)], np.uint64
    )
    return masks.view(np.int64).tolist()


def _build_spanning_edges(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Reduce the pairs to at most one edge per fingerprint, preserving connected components."""
    non_loop = left != right
    nodes, edges = np.unique(
        np.stack([left[non_loop], right[non_loop]]), return_inverse=True
    )
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_root = roots != np.arange(len(nodes))
    return np.stack([nodes[non_root], nodes[roots[non_root]]])


def _find_label_edges(rows: pa.RecordBatch, radius: int) -> np.ndarray:
    """Return edges between the labels of the probes and those of their matching tree nodes."""
    values, labels = (
        np.concatenate([flatten_list_array(rows[name])[0] for name in names])
        for names in (("fingerprints", "probes"), ("labels", "probe_labels"))
    )
    values, first_indices = np.unique(values, return_index=True)
    edges = np.hstack(
        [_build_spanning_edges(*pairs) for pairs in search_trees(rows, radius)]
    )
    return labels[first_indices[values.searchsorted(edges)]]


def _find_partition_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's edges, dropping those already implied by the buffered ones."""
    buffered_edges = empty_edges = np.zeros((2, 0), np.int64)
    for batch in batches:
        buffered_edges = _build_spanning_edges(
            *np.hstack([buffered_edges, _find_label_edges(batch, radius)])
        )
        if buffered_edges.shape[1] > _MAX_BUFFERED_EDGES:
            yield pa.record_batch(list(buffered_edges), ["node", "root"])
            buffered_edges = empty_edges
    yield pa.record_batch(list(buffered_edges), ["node", "root"])


def _assign_buckets(entries: DataFrame, labelled: bool) -> DataFrame:
    """Add each entry's ``bucket`` and the bucket statistics ``size``, ``main`` and ``strays``.

    ``main`` is the most frequent label (null if not ``labelled``), and ``strays`` counts the entries
    with any other label. Buckets that already form a single component are dropped.
    """
    entries = entries.withColumn("bucket", F.expr("xxhash64(mask, fingerprint & mask)"))
    if labelled:
        bucket_stats = (
            entries.groupBy("bucket", "label")
            .count()
            .groupBy("bucket")
            .agg(
                F.sum("count").alias("size"),
                F.expr("sum(count) - max(count) AS strays"),
                F.expr("max(struct(count, label)).label AS main"),
            )
        )
    else:
        bucket_stats = (
            entries.groupBy("bucket")
            .count()
            .selectExpr(
                "bucket", "count AS size", "count AS strays", "bigint(NULL) AS main"
            )
        )
    return entries.join(bucket_stats.filter("size > 1 AND strays > 0"), "bucket")


def _split_oversized_buckets(entries: DataFrame, radius: int) -> DataFrame:
    """Explode entries in oversized buckets into one row per block of their unmasked bits."""
    unmasked_bits = "filter(sequence(0, 63), bit -> getbit(mask, bit) = 0)"
    refined_masks = f"""transform(sequence(0, {radius}), block -> aggregate(
        filter({unmasked_bits}, (bit, n) -> n % {radius + 1} = block),
        mask, (bits, bit) -> bits | shiftleft(1L, bit)))"""
    masks = KeySet(
        entries[["mask"]].distinct().selectExpr("mask", f"{refined_masks} AS finer")
    )
    return (
        entries.join(masks.rows, "mask")
        .selectExpr(
            "fingerprint",
            "label",
            f"explode(IF(strays > {MAX_STRAYS}, finer, array(mask))) AS mask",
        )
        .distinct()
    )


def _search_buckets(
    entries: DataFrame, radius: int, shard_size: int
) -> tuple[DataFrame, DataFrame | None]:
    """Run one search pass, returning label edges and the entries of any oversized buckets."""
    probe_shards, main_shards = (
        f"ceil(({n}) / {shard_size})" for n in ("strays", "size - strays")
    )
    shard_id = f"""IF(probing, pmod(xxhash64(fingerprint), {probe_shards}),
        {probe_shards} + pmod(xxhash64(fingerprint), {main_shards}))"""
    shards = (
        entries.selectExpr("*", "label IS DISTINCT FROM main AS probing")
        .selectExpr(
            "*",
            f"{shard_id} AS shard",
            f"{probe_shards} + {main_shards} - 1 AS last_shard",
        )
        .groupBy("bucket", "shard", "mask", "strays", "last_shard", "probing")
        .agg(
            F.sort_array(F.collect_list(F.struct("fingerprint", "label"))).alias(
                "nodes"
            )
        )
        .withColumns(
            {"fingerprints": F.col("nodes.fingerprint"), "labels": F.col("nodes.label")}
        )
        .drop("nodes")
        .repartition("bucket", "shard")
    )
    is_oversized = F.col("strays") > MAX_STRAYS
    trees, totals = checkpointed_with_totals(
        shards.mapInArrow(lambda batches: map(grow_trees, batches), _TREES_SCHEMA),
        stored,
        size=F.sum(F.size("fingerprints") * _NODE_BYTES + _TREE_BYTES),
        crowded=F.count_if(is_oversized),
    )
    # Edges are undirected, so a shard only probes its own tree and later trees in its bucket.
    target_shards = F.when(
        is_oversized, F.expr("array_distinct(array(shard, last_shard))")
    )
    probes = trees.filter("probing").select(
        "bucket",
        F.explode(target_shards.otherwise(F.sequence("shard", "last_shard"))).alias(
            "shard"
        ),
        F.col("fingerprints").alias("probes"),
        F.col("labels").alias("probe_labels"),
    )
    lookup_trees = (
        F.broadcast(trees) if (totals["size"] or 0) <= MAX_BROADCAST_BYTES else trees
    )
    edges = (
        probes.repartition("bucket", "shard")
        .join(lookup_trees, ["bucket", "shard"])
        .mapInArrow(
            lambda batches: _find_partition_edges(batches, radius),
            "node long, root long",
        )
    )
    oversized = trees.filter(is_oversized).select(
        "mask", F.explode("fingerprints").alias("fingerprint")
    )
    return edges, oversized if totals["crowded"] else None


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return ``(node, root)`` edges with the same components as the full near-duplicate graph.

    ``fingerprints`` must have a ``fingerprint`` column of distinct values. The trees are built on
    the executors, then broadcast if their measured size allows and shuffled otherwise.
    """
    ship_package_to_executors(fingerprints.sparkSession)
    masks = constant_array(
        _build_block_masks(fingerprints.count(), radius, shard_size), "long"
    )
    entries = fingerprints.select(
        "fingerprint",
        F.col("fingerprint").alias("label"),
        F.explode(masks).alias("mask"),
    )
    edges, oversized = _search_buckets(
        _assign_buckets(entries, labelled=False), radius, shard_size
    )
    while oversized is not None:
        edges = stored(edges)
        roots = connected_components(edges).toDF("fingerprint", "root")
        entries = oversized.join(roots, "fingerprint", "left")
        entries = entries.withColumn("label", F.coalesce("root", "fingerprint"))
        entries = stored(
            _split_oversized_buckets(
                stored(_assign_buckets(entries, labelled=True)), radius
            )
        )
        new_edges, oversized = _search_buckets(
            _assign_buckets(entries, labelled=True), radius, shard_size
        )
        edges = edges.union(new_edges)
    return edges


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, radius: int, shard_size: int
) -> DataFrame:
    """Return each document's ``key``, ``fingerprint`` and ``class`` (cluster's min fingerprint)."""
    if shingle_words < 1 or radius < 0 or shard_size < 1:
        raise ValueError("shingles and shards cannot be empty, nor a distance negative")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text, shingle_words) for text in to_python_list(texts)],
            pa.int64(),
        )

    fingerprint = map_texts(
        docs.sparkSession, text_as_bytes(), lambda: compute_fingerprints, "long"
    )
    hashed_docs = stored(
        docs.select(document_key().alias("key"), fingerprint.alias("fingerprint"))
    )
    edges = find_near_duplicate_edges(
        stored(hashed_docs.select("fingerprint").distinct()), radius, shard_size
    )
    roots = connected_components(edges.distinct()).withColumnRenamed(
        "node", "fingerprint"
    )
    return hashed_docs.join(roots, "fingerprint", "left").selectExpr(
        "key", "fingerprint", "coalesce(root, fingerprint) AS class"
    )


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each document's ``doc_id``, 64-bit ``fingerprint`` and ``component_id``.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A fingerprint bit is set if it
    is set in more than half of the XXH64 hashes of the text's shingles. A text shorter than one
    shingle is treated as a single shingle, and a null or blank text has fingerprint 0.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    minimum ``doc_id`` in the connected component. It is null only if all of those ids are null.
    Duplicate rows get identical results, and other columns are not read. ``shard_size`` limits the
    tree size and does not affect the result. A task needs memory of about 20 times the size of its
    longest text.
    """
    clusters = stored(
        _cluster_fingerprints(docs, shingle_words, max_distance, shard_size)
    )
    return with_group_totals(
        clusters, ["class"], component_id=F.min("key.doc_id")
    ).select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all columns, per cluster from :func:`cluster_near_duplicates`.

    The row with the lowest id is kept, with nulls last. Ties are broken by text and row hashes.
    """
    sort_key = F.struct(F.col("key.doc_id").isNull(), "key")
    retained_keys = (
        _cluster_fingerprints(docs, shingle_words, max_distance, shard_size)
        .groupBy("class")
        .agg(F.min(sort_key)["key"].alias("key"))
    )
    # With the materialized keys on the left, the join's shuffle is reused to deduplicate rows.
    retained_rows = stored(retained_keys).join(to_keyed_rows(docs), "key")
    return first_per_key(
        retained_rows, ["key"], [F.xxhash64(F.col("row").cast("string"))]
    ).select("row.*")

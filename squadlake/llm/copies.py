"""Group exact and near duplicates with MinHash, so that training can count each text once.

A few edited words move a short text's SimHash far beyond the deduplication radius. Such a near
duplicate still adds no information for a classifier, so the criterion here is looser: two texts
are duplicates if they share most of their word bigrams.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlake.llm.arrays import to_python_list
from squadlake.llm.corpus import stored, text_as_bytes
from squadlake.llm.workers import map_texts
from squadlake.operators.frames import with_group_totals
from squadlake.operators.graph import connected_components

# Minimum estimated Jaccard similarity of word bigrams for two texts to count as duplicates.
_MIN_SIMILARITY = 0.7

_SKETCH_BYTES, _BAND_BYTES = 128, 8
_PAIR_BATCH_SIZE = 2**10
_MINHASH_MULTIPLIERS = np.array(
    [xxhash.xxh3_64_intdigest(bytes([n])) | 1 for n in range(_SKETCH_BYTES)], np.uint64
)


def _compute_minhash(text: bytes) -> bytes:
    words = [b"", *text.lower().split(), b""]
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    bigram_hashes = word_hashes[:-1] * _MINHASH_MULTIPLIERS[0] + word_hashes[1:]
    min_hashes = bigram_hashes[0] * _MINHASH_MULTIPLIERS
    for start in range(0, len(bigram_hashes), _PAIR_BATCH_SIZE):
        permuted = (
            bigram_hashes[start : start + _PAIR_BATCH_SIZE, None] * _MINHASH_MULTIPLIERS
        )
        min_hashes = np.minimum(min_hashes, permuted.min(axis=0))
    # The high bits of a minimum are mostly zero, so keep a middle byte instead.
    return (min_hashes >> np.uint64(32)).astype(np.uint8).tobytes()


def minhash_signature(spark: SparkSession) -> Column:
    """Return a signature of 128 one-byte MinHashes over the word bigrams of ``text``."""

    def compute_signatures(texts: pa.Array) -> pa.Array:
        return pa.array(list(map(_compute_minhash, to_python_list(texts))), pa.binary())

    return map_texts(spark, text_as_bytes(), lambda: compute_signatures, "binary")


def with_duplicate_group(df: DataFrame) -> DataFrame:
    """Replace each row's ``sketch`` with a ``copy_group`` id shared by its duplicates.

    Each signature is compared only with the one that has the smallest node id in its LSH bucket,
    so the cost stays linear in group size. Groups are connected components of similar signatures.
    """
    df = stored(df.withColumn("node", F.xxhash64("sketch")))
    signatures_df = df.select("node", "sketch").distinct()
    band_hashes = (
        F.xxhash64(F.lit(start), F.substring("sketch", start, _BAND_BYTES))
        for start in range(1, _SKETCH_BYTES, _BAND_BYTES)
    )
    bands_df = df.select("node", F.explode(F.array(*band_hashes)).alias("band"))
    matching_positions = F.filter(
        F.sequence(F.lit(1), F.lit(_SKETCH_BYTES)),
        lambda pos: F.substring("sketch", pos, 1) == F.substring("root_sketch", pos, 1),
    )
    edges_df = (
        with_group_totals(bands_df, ["band"], root=F.min("node"))
        .filter("node <> root")
        .select("node", "root")
        .distinct()
        .join(signatures_df.toDF("root", "root_sketch"), "root")
        .join(signatures_df, "node")
        .filter(F.size(matching_positions) >= _MIN_SIMILARITY * _SKETCH_BYTES)
    )
    return (
        df.join(connected_components(edges_df.select("node", "root")), "node", "left")
        .withColumn("copy_group", F.coalesce("root", "node"))
        .drop("sketch", "node", "root")
    )

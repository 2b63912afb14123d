"""Minimizer-based chunking: identical substrings always fall in chunks with the same anchor.

A string's anchor is its minimizer: the minimum hash over its seeds, which are its substrings of a
fixed shorter length (Roberts et al., "Reducing storage requirements for biological sequence
comparison", 2004). It depends only on the string's content, and adjacent windows usually share it.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash

from squadlake.llm.arrays import (
    to_list_array,
    to_struct_array,
    owners,
    concat_ranges,
    find_run_starts,
    unpacked,
)

# Texts are hashed in blocks of this many start positions so the arrays fit in the CPU cache.
_STRIDE = 2**15
_POSITION_BITS = 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

MAX_LENGTH = 2**_POSITION_BITS - _STRIDE
PIECES_SCHEMA = (
    "array<struct<anchor long, digest binary, start int, size int, periodic boolean>>"
)


def _sliding_reduce(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray | int = 0) -> np.ndarray:
    mixed = left * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def _split_at_anchors(
    data: np.ndarray, length: int, seed_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each chunk's start offset, its anchor, and whether the anchor repeats within it."""
    itemsize = data.itemsize
    width = 8 // itemsize if seed_length * itemsize >= 8 else 1
    packed = np.ndarray(
        len(data) - width + 1, f"<u{width * itemsize}", data, strides=itemsize
    )
    hashes = _combine_hashes(
        _sliding_reduce(packed.astype(np.uint64), width, seed_length, _combine_hashes)
    )
    position_mask = np.uint64(2**_POSITION_BITS - 1)
    sort_keys = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    minimizers = _sliding_reduce(sort_keys, 1, length - seed_length + 1, np.minimum)
    boundaries = find_run_starts(minimizers)
    anchors = hashes[minimizers[boundaries] & position_mask]
    run_starts = find_run_starts(anchors)
    if len(run_starts) == len(boundaries):
        return boundaries, anchors, np.zeros(len(boundaries), bool)
    # Periodic text can keep one anchor indefinitely. Fixed-size splits give short, identical chunks.
    max_windows = 4 * (length - seed_length) or 1
    chunk_counts = -(
        -np.diff(boundaries[run_starts], append=len(minimizers)) // max_windows
    )
    run_ids = owners(chunk_counts)
    index_in_run = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    is_periodic = np.diff(run_starts, append=len(boundaries)) > 1
    return (
        boundaries[run_starts[run_ids]] + index_in_run * max_windows,
        anchors[run_starts[run_ids]],
        is_periodic[run_ids],
    )


def pieces_of(
    texts: pa.Array, length: int, seed_length: int, dtype: type = np.uint8
) -> pa.ListArray:
    """Split each text into chunks so that every window of ``length`` symbols is in exactly one.

    A non-``periodic`` chunk contains its anchor's seed only once, so it has no duplicate windows.
    """
    data, offsets = unpacked(texts, dtype)
    anchors = []
    digests = []
    starts = []
    sizes = []
    periodic = []
    chunk_counts = np.zeros(len(texts), np.int64)
    for text_index in np.flatnonzero(np.diff(offsets) >= length):
        text = data[offsets[text_index] : offsets[text_index + 1]]
        for block_start in range(0, len(text) - length + 1, _STRIDE):
            block = text[block_start : block_start + _STRIDE + length - 1]
            chunk_starts, chunk_anchors, is_periodic = _split_at_anchors(
                block, length, seed_length
            )
            chunk_stops = np.append(chunk_starts[1:] + length - 1, len(block))
            byte_slices = map(
                slice,
                (chunk_starts * data.itemsize).tolist(),
                (chunk_stops * data.itemsize).tolist(),
            )
            digests += map(
                xxhash.xxh3_128_digest, map(block.tobytes().__getitem__, byte_slices)
            )
            anchors += chunk_anchors.view(np.int64).tolist()
            starts += (chunk_starts + block_start).tolist()
            sizes += (chunk_stops - chunk_starts).tolist()
            periodic += is_periodic.tolist()
            chunk_counts[text_index] += len(chunk_starts)
    chunks = to_struct_array(
        anchor=pa.array(anchors, pa.int64()),
        digest=pa.array(digests, pa.binary()),
        start=pa.array(starts, pa.int32()),
        size=pa.array(sizes, pa.int32()),
        periodic=pa.array(periodic, pa.bool_()),
    )
    return to_list_array(chunks, chunk_counts)

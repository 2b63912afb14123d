"""Byte-level and word-level text encodings for duplicate substring detection."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from squadlake.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    get_text_buffers,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Alphabet:
    """A symbol dtype (``symbol``) and an optional encoder from texts to symbols (``spell``)."""

    symbol: type
    spell: Callable[[pa.Array], pa.Array] | None = None

    @property
    def width(self) -> int:
        """The size of one symbol in bytes."""
        return np.dtype(self.symbol).itemsize


def _find_word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    return (
        np.flatnonzero(in_word & ~continues_word[:-1]),
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
    )


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each word in full, in 8-byte blocks. Most words fit in a single block."""
    padded = np.append(data, np.zeros(8, np.uint8))
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        excess_bits = (np.maximum(8 - remaining, 0) * 8).view(np.uint64)
        return splitmix64(
            (blocks[positions] << excess_bits)
            + remaining.view(np.uint64) * _HASH_MULTIPLIER
        )

    hashes = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_words] - 1) // 8
    word_ids = np.repeat(long_words, extra_blocks)
    offsets = 8 * concat_ranges(np.ones_like(long_words), extra_blocks)
    np.add.at(
        hashes,
        word_ids,
        hash_blocks(starts[word_ids] + offsets, lengths[word_ids] - offsets),
    )
    return hashes


def word_symbols(texts: pa.Array) -> pa.Array:
    """Split each text on ASCII whitespace and encode it as a sequence of 32-bit word hashes."""
    data, offsets = get_text_buffers(texts)
    starts, stops = _find_word_bounds(data, offsets)
    symbols = _hash_words(data, starts, stops - starts).astype(np.uint32)
    output_offsets = (np.searchsorted(starts, offsets) * symbols.itemsize).astype(
        np.int32
    )
    buffers = [None, pa.py_buffer(output_offsets), pa.py_buffer(symbols)]
    return pa.Array.from_buffers(pa.binary(), len(texts), buffers)


BYTES = Alphabet(np.uint8)
WORDS = Alphabet(np.uint32, word_symbols)

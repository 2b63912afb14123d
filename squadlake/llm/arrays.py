"""Utilities for variable-length lists stored as flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices at which any of the equal-length columns starts a new run of values."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight up to ``limit``. Oversized items get their own."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and list lengths of a numeric Arrow list array."""
    return lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and the text offsets."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def unpacked(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack Arrow binary values into a flat ``dtype`` array and the offset of each value."""
    combined = (
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    )
    data, offsets = get_text_buffers(combined)
    return data.copy().view(dtype), offsets // np.dtype(dtype).itemsize


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values = (values ^ values >> np.uint64(shift)) * np.uint64(multiplier)
    return values ^ values >> np.uint64(31)


def to_python_list(texts: pa.Array) -> list:
    """Convert Arrow strings or bytes to a Python list, several times faster than ``to_pylist``."""
    return texts.to_numpy(zero_copy_only=False).tolist()


class WordCache:
    """Maps words to lists of numbers, calling ``compute_fn`` only on cache misses.

    Words repeat often in natural text, so caching avoids most of the work. The cache is cleared
    once it holds about ``max_bytes``, which affects performance but never the result.
    """

    _ENTRY_BYTES = 128

    def __init__(
        self,
        compute_fn: Callable[[list[str]], pa.ListArray],
        max_bytes: int = 128 * 2**20,
    ) -> None:
        self._compute = compute_fn
        self._max_bytes = max_bytes
        self._forget()

    def _forget(self) -> None:
        self._slots: dict[str, int] = {}
        self._values, _ = flatten_list_array(self._compute([]))
        self._offsets, self._size = np.zeros(1, np.int64), 0

    def _slots_of(self, vocab: pa.Array) -> np.ndarray:
        slots = np.fromiter(
            map(self._slots.get, to_python_list(vocab), repeat(-1)), np.int64
        )
        missing = np.flatnonzero(slots < 0)
        if len(missing):
            uncached = vocab.take(missing)
            words = to_python_list(uncached)
            values, lengths = flatten_list_array(self._compute(words))
            slots[missing] = len(self._slots) + np.arange(len(missing))
            self._slots.update(zip(words, slots[missing].tolist()))
            self._offsets = np.concatenate(
                [self._offsets, len(self._values) + np.cumsum(lengths)]
            )
            self._values = np.concatenate([self._values, values])
            self._size += (
                uncached.nbytes + values.nbytes + self._ENTRY_BYTES * len(words)
            )
        return slots

    def join(self, texts: pa.ListArray) -> pa.ListArray:
        """For each text, given as a list of words, concatenate the words' values in order."""
        if self._size > self._max_bytes:
            self._forget()
        words = texts.flatten().dictionary_encode()
        slots = self._slots_of(words.dictionary)
        indices = words.indices.to_numpy()
        starts = self._offsets[slots]
        lengths = (self._offsets[slots + 1] - starts)[indices]
        text_offsets = lengths_to_offsets(lengths)[
            lengths_to_offsets(np.diff(texts.offsets.to_numpy()))
        ]
        return to_list_array(
            self._values[concat_ranges(starts[indices], lengths)], np.diff(text_offsets)
        )

"""Log-frequency Bloom filters (Talbot and Osborne, "Randomised language modelling", 2007).

Each count is quantised to a *level*: the floor of its logarithm, plus one. A key at level q is
inserted q times, as the events (key, 1) to (key, q). A lookup probes successive events until the
first miss. Levels are never underestimated, and each level of overestimation requires an
additional false positive.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from squadlake.llm.arrays import splitmix64

_HALF_BITS = np.uint64(32)


@dataclass(frozen=True)
class LogFrequencyCode:
    """Encoding for counts. The false positive rate per event is about 0.62 ** ``bits_per_event``."""

    base: float = 2.0
    bits_per_event: int = 10

    def __post_init__(self) -> None:
        if self.base < 1.2 or self.bits_per_event < 2:
            raise ValueError(
                "levels need a base of at least 1.2, and events at least two bits"
            )

    @cached_property
    def _least_counts(self) -> np.ndarray:
        return np.unique(
            np.ceil(self.base ** np.arange(math.log(2**64, self.base) + 1))
        )

    @cached_property
    def _middle_counts(self) -> np.ndarray:
        return np.concatenate(
            [[0], (self._least_counts[:-1] + self._least_counts[1:] - 1) / 2]
        )

    @property
    def _hashes(self) -> int:
        return round(self.bits_per_event * math.log(2))

    def level_of(self, counts: np.ndarray) -> np.ndarray:
        """Quantise counts to levels. Only a count of 0 maps to level 0."""
        return self._least_counts.searchsorted(counts, "right").astype(np.uint8)

    def count_of(self, levels: np.ndarray) -> np.ndarray:
        """Return the midpoint of each level's count range."""
        return self._middle_counts[levels]

    def fill(self, keys: np.ndarray, levels: np.ndarray) -> np.ndarray:
        """Build a filter from distinct keys and their levels, returned as a packed bit array."""
        bits = np.zeros((int(levels.sum()) * self.bits_per_event // 64 + 1) * 64, bool)
        for level in range(1, int(levels.max(initial=0)) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            hashes, multipliers = _event_hashes(keys, level)
            for _ in range(self._hashes):
                bits[_scaled(hashes, np.uint64(len(bits)))] = True
                hashes = hashes * multipliers
        return np.packbits(bits, bitorder="little")

    def probe(self, bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Look up the level of each key in a filter."""
        num_bits = np.uint64(8 * len(bits))
        levels = np.zeros(len(keys), np.uint8)
        active_indices = np.arange(len(keys) if num_bits else 0)
        for level in range(1, len(self._middle_counts)):
            hashes, multipliers = _event_hashes(keys[active_indices], level)
            for _ in range(self._hashes):
                positions = _scaled(hashes, num_bits)
                hits = np.flatnonzero(
                    bits[positions >> 3] >> (positions & 7).astype(np.uint8) & 1
                )
                active_indices = active_indices[hits]
                multipliers = multipliers[hits]
                hashes = hashes[hits] * multipliers
            if not len(active_indices):
                break
            levels[active_indices] = level
        return levels


def _event_hashes(keys: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each event's initial hash and the odd multiplier used to derive subsequent hashes."""
    initial_hashes = splitmix64(
        keys ^ splitmix64(np.array([level], np.uint64))
    ) | np.uint64(1)
    return initial_hashes, splitmix64(initial_hashes) | np.uint64(1)


def _scaled(hashes: np.ndarray, num_bits: np.uint64) -> np.ndarray:
    return ((hashes >> _HALF_BITS) * num_bits >> _HALF_BITS).view(np.int64)

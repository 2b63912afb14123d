"""Find repeated fixed-length substrings in a block of symbols using the Burrows-Wheeler transform.

The longest common prefix (LCP) computation follows Beller, Gog, Ohlebusch and Schnattinger,
"Computing the longest common prefix array based on the Burrows-Wheeler transform" (2013), but
stops early at a threshold.
"""

from __future__ import annotations

import numpy as np

from squadlake.llm.arrays import owners, concat_ranges, find_run_starts

# A sort key must fit two ranks and a position in 63 bits.
MAX_BLOCK_BYTES = 2**21 - 1


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build the suffix array of ``symbols``, sorted by the first ``depth`` symbols of each suffix.

    ``symbols`` must end in a unique zero sentinel. Each pass packs as many ranks from the previous
    pass as fit into a sort key, which at least doubles the sorted prefix length.
    """
    num_symbols = len(symbols)
    position_bits = (num_symbols - 1).bit_length()
    rank = symbols.astype(np.int64)
    prefix_length = 1
    positions = np.arange(num_symbols)
    while True:
        rank_bits = max(int(rank.max()).bit_length(), 1)
        ranks_per_key = (63 - position_bits) // rank_bits
        keys = rank.copy()
        for i in range(1, ranks_per_key):
            keys <<= rank_bits
            keys |= np.roll(rank, -i * prefix_length)
        keys <<= position_bits
        keys |= positions
        keys.sort()
        order = keys & ((1 << position_bits) - 1)
        prefix_length = prefix_length * ranks_per_key
        keys >>= position_bits
        is_new_key = keys[1:] != keys[:-1]
        if prefix_length >= depth or is_new_key.all():
            return order
        rank[order[0]] = 0
        rank[order[1:]] = np.cumsum(is_new_key)


class RunLengthBWT:
    """A run-length encoded Burrows-Wheeler transform that supports backward search."""

    def __init__(self, symbols: np.ndarray, order: np.ndarray) -> None:
        bwt = symbols[order - 1]
        starts = find_run_starts(bwt)
        lengths = np.diff(starts, append=len(order))
        runs_by_symbol = np.argsort(bwt[starts], kind="stable")
        self._run_at = owners(lengths)
        self._starts = starts
        self._stops = starts + lengths
        # LF mapping: a row plus its run's shift is the row of the suffix one symbol earlier.
        self._shift = np.empty_like(starts)
        self._shift[runs_by_symbol] = (
            np.cumsum(lengths[runs_by_symbol]) - self._stops[runs_by_symbol]
        )
        same_symbol_idx = np.flatnonzero(np.diff(bwt[starts[runs_by_symbol]]) == 0)
        prev_runs = runs_by_symbol[same_symbol_idx]
        next_runs = runs_by_symbol[same_symbol_idx + 1]
        self._last_seen = np.zeros_like(starts)
        self._last_seen[next_runs] = self._stops[prev_runs]
        self._next_seen = np.full_like(starts, len(order))
        self._next_seen[prev_runs] = starts[next_runs]

    def extend(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map the disjoint row intervals of strings w to those of all occurring extensions cw."""
        first_run = self._run_at[low]
        last_run = self._run_at[high - 1]
        single_run = np.flatnonzero(first_run == last_run)
        multi_run = np.flatnonzero(first_run != last_run)
        shift = self._shift[first_run[single_run]]
        counts = last_run[multi_run] - first_run[multi_run] + 1
        runs = concat_ranges(first_run[multi_run], counts)
        lows = np.repeat(low[multi_run], counts)
        highs = np.repeat(high[multi_run], counts)
        # A symbol's first run in an interval gives the new lower bound, and its last run the upper.
        lower_idx = np.flatnonzero(self._last_seen[runs] <= lows)
        upper_idx = np.flatnonzero(self._next_seen[runs] >= highs)
        lower_runs = runs[lower_idx]
        upper_runs = runs[upper_idx]
        lows = (
            np.maximum(lows[lower_idx], self._starts[lower_runs])
            + self._shift[lower_runs]
        )
        highs = (
            np.minimum(highs[upper_idx], self._stops[upper_runs])
            + self._shift[upper_runs]
        )
        return (
            np.concatenate([low[single_run] + shift, np.sort(lows)]),
            np.concatenate([high[single_run] + shift, np.sort(highs)]),
        )


def compute_bounded_lcp(
    symbols: np.ndarray, order: np.ndarray, threshold: int
) -> np.ndarray:
    """Compute the LCP length of each sorted suffix and its predecessor, capped at ``threshold``.

    Level n holds the intervals of strings of length n. The row just past the end of one of their
    extensions has an LCP of exactly n, unless an earlier level already set it. Rows that no level
    below the threshold sets have an LCP of at least the threshold.
    """
    bwt = RunLengthBWT(symbols, order)
    lcp = np.full(len(order) + 1, threshold, np.int32)
    lcp[0] = 0
    low, high = np.array([0]), np.array([len(order)])
    for level in range(threshold):
        if not len(low):
            break
        low, high = bwt.extend(low, high)
        unset_idx = np.flatnonzero(lcp[high] == threshold)
        low, high = low[unset_idx], high[unset_idx]
        lcp[high] = level
    return lcp[:-1]


def _dense_rank_symbols(data: np.ndarray) -> np.ndarray:
    """Replace symbols with their dense ranks, starting at 1, and append a zero sentinel."""
    if data.itemsize > 1:
        return np.append(np.unique(data, return_inverse=True)[1] + 1, 0)
    byte_ranks = np.cumsum(np.bincount(data, minlength=256) > 0).astype(np.uint16)
    return np.append(byte_ranks[data], np.uint16(0))


def find_repeat_starts(data: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of positions that start a ``length``-symbol substring occurring at least twice.

    ``counts`` gives the number of occurrences each position represents; zero excludes it.
    """
    if len(data) > MAX_BLOCK_BYTES:
        raise ValueError(
            f"a block holds at most {MAX_BLOCK_BYTES} symbols, not {len(data)}"
        )
    symbols = _dense_rank_symbols(data)
    order = build_suffix_array(symbols, length)
    group_ids = np.cumsum(compute_bounded_lcp(symbols, order, length) < length)
    is_repeated = np.empty(len(symbols), bool)
    is_repeated[order] = (
        np.bincount(group_ids, np.append(counts, 0)[order])[group_ids] >= 2
    )
    return is_repeated[:-1] & (counts > 0)

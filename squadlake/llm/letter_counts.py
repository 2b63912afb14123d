"""Edit-distance candidate filtering using letter-count vectors and Gram matrices.

A substitution changes a word's vector by a squared distance of 2, and an insertion or deletion by
1, so words at a greater distance are more than one edit apart. All pairwise squared distances
between two sets of words are computed with one matrix product, as |a|² + |b|² - 2 a·b.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from squadlake.llm.arrays import owners, find_run_starts

MAX_SQUARED_DISTANCE = 2

# Larger alphabets map several letters to the same column. Collisions never push a distance above
# the bound implied by the edits, so they cause no false negatives.
_COLUMNS = 64

_TILE_ROWS = 128


def _count_letters(words: list[str]) -> np.ndarray:
    code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    alphabet, letter_ids = np.unique(code_points, return_inverse=True)
    width = max(min(len(alphabet), _COLUMNS), 1)
    flat_indices = (
        owners(np.fromiter(map(len, words), np.int64)) * width + letter_ids % width
    )
    return (
        np.bincount(flat_indices, minlength=len(words) * width)
        .reshape(-1, width)
        .astype(np.float64)
    )


def iter_candidate_pairs(
    words: list[str], block_ids: np.ndarray, is_longer: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs for words in the same block that may be one edit apart.

    Words in a block must be contiguous and have one of two consecutive lengths. Pairs where both
    words have the longer length are excluded. Small blocks share one matrix product, while large
    blocks are split across several.
    """
    counts = _count_letters(words)
    squared_norms = np.einsum("ij,ij->i", counts, counts)
    block_ends = np.append(find_run_starts(block_ids)[1:], len(block_ids))
    for start in range(0, len(words), _TILE_ROWS):
        stop = min(start + _TILE_ROWS, len(words))
        rows = slice(start, stop)
        columns = slice(start, block_ends[block_ends.searchsorted(stop)])
        distances = (
            squared_norms[rows, None]
            + squared_norms[columns]
            - 2 * counts[rows] @ counts[columns].T
        )
        left, right = (
            start + indices for indices in np.nonzero(distances <= MAX_SQUARED_DISTANCE)
        )
        is_candidate = (left < right) & (block_ids[left] == block_ids[right])
        is_candidate &= ~(is_longer[left] & is_longer[right])
        yield left[is_candidate], right[is_candidate]

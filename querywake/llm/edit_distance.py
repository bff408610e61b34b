"""Myers' bit-parallel edit distance (1999) between a pattern and its best-matching substring of a text.

Each column of the distance matrix is stored as two bit vectors, marking its positive and negative vertical deltas. The
same bitwise operations handle one long pattern in a Python integer, or many short ones in an array of 64-bit words.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import TypeVar

import numpy as np

Bits = TypeVar("Bits", int, np.ndarray)

WORD_BITS = 64


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``."""
    if pattern in text:
        return 0
    char_masks = defaultdict(int)
    for i, char in enumerate(pattern):
        char_masks[char] |= 1 << i
    deltas = _last_row_deltas(
        (char_masks.get(char, 0) for char in text), (1 << len(pattern)) - 1
    )
    return min(
        accumulate(
            (increment - decrement for increment, decrement in deltas),
            initial=len(pattern),
        )
    )


def batch_substring_distances(
    lengths: np.ndarray, match_masks: Iterable[np.ndarray]
) -> np.ndarray:
    """Compute :func:`substring_distance` for a batch of patterns of 1 to 64 characters, each with its own text.

    ``match_masks`` yields, for each text position, a bitmask per pattern marking where it contains that character.
    """
    distances = lengths.copy()
    min_distances = lengths.copy()
    for increments, decrements in _last_row_deltas(
        match_masks, ~np.uint64(0) >> (WORD_BITS - lengths).astype(np.uint64)
    ):
        distances += increments
        distances -= decrements
        np.minimum(min_distances, distances, out=min_distances)
    return min_distances


def _last_row_deltas(
    match_masks: Iterable[Bits], full_mask: Bits
) -> Iterator[tuple[Bits, Bits]]:
    """For each text character, yield whether the full pattern's distance increases and whether it decreases."""
    vert_pos = full_mask
    vert_neg = full_mask ^ full_mask
    high_bit = full_mask ^ (full_mask >> 1)
    for match_mask in match_masks:
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        yield horiz_pos & high_bit != 0, horiz_neg & high_bit != 0
        horiz_pos = horiz_pos << 1
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask

"""Signatures for the partition-based set similarity join of Deng, Li, Wen and Feng (2015).

Sets are bucketed into size bands, and a pair is compared in the band of the larger set, so the smaller set may also
need signatures for the band above its own. Each band hash-partitions the shingle universe into segments. Similar sets
differ in a bounded number of shingles, so by the pigeonhole principle they cannot differ in more segments than that.

A signature identifies a band, a segment and a subset of that segment. It is a sum of per-shingle weights, so deleting a
shingle is a subtraction. The lowest bit holds the band's parity, and the next is reserved for :data:`DELETED`.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

from querywake.llm.arrays import RaggedArray, lengths_to_offsets, mix64, ragged_arange

# Flag bit that separates the inverted list of sets matching a subset after one deletion from the list of exact matches.
DELETED = 2

_TWO, _HALF = np.uint64(2), np.uint64(32)


@dataclass(frozen=True)
class Signatures:
    """Parallel arrays of each signature's set row index, segment, value, and whether its subset is non-empty."""

    row: np.ndarray
    segment: np.ndarray
    value: np.ndarray
    filled: np.ndarray


@dataclass(frozen=True)
class SegmentScheme:
    """Size bands and segments for matching sets with a Jaccard similarity of at least ``threshold``."""

    threshold: Fraction

    @cached_property
    def tops(self) -> np.ndarray:
        """The maximum set size of each band. Bands are wide enough that similar sets are at most one band apart."""
        growth_factor = max(Fraction(3, 2), 1 / self.threshold)
        upper_bounds = [1]
        while len(upper_bounds) < 2 or upper_bounds[-2] < 2**31:
            upper_bounds.append(int(upper_bounds[-1] * growth_factor) + 1)
        return np.array(upper_bounds)

    def own_band(self, sizes: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.tops, sizes)

    def visits(self, sizes: np.ndarray) -> np.ndarray:
        """Return whether each set can be similar to a set in the next band."""
        return self._largest_partner(sizes) > self.tops[self.own_band(sizes)]

    def max_difference(
        self, sizes: np.ndarray, max_match_size: np.ndarray
    ) -> np.ndarray:
        """Return the maximum symmetric difference between a set and a similar set of size up to ``max_match_size``."""
        ratio = (1 - self.threshold) / (1 + self.threshold)
        return (
            (sizes + np.minimum(max_match_size, self._largest_partner(sizes)))
            * ratio.numerator
            // ratio.denominator
        )

    def segment_count(self, bands: np.ndarray) -> np.ndarray:
        """Return the pigeonhole minimum plus an eighth, so that a set can skip its most frequent segments."""
        min_segments = self.max_difference(self.tops[bands], self.tops[bands]) + 1
        return min_segments + min_segments // 8 + 1

    def signatures(
        self, sets: RaggedArray, bands: np.ndarray
    ) -> tuple[Signatures, Signatures]:
        """Return the exact and one-deletion signatures of every segment. ``sets`` must hold hashes in ascending order."""
        segment_counts = self.segment_count(bands)
        set_indices = sets.owners
        slots = ragged_arange(np.zeros_like(segment_counts), segment_counts)
        segment = (
            (sets.values >> _HALF) * segment_counts.astype(np.uint64)[set_indices]
            >> _HALF
        ).view(np.int64)
        slot = slots.bounds[set_indices] + segment
        weights = (mix64(sets.values) << _TWO).view(np.int64)
        subsets = RaggedArray(
            weights, lengths_to_offsets(np.bincount(slot, minlength=len(slots.values)))
        )

        band = bands[slots.owners]
        values = (
            (mix64(band << 32 | slots.values) << _TWO).view(np.int64)
            + (band & 1)
            + subsets.sums(weights)
        )
        exact_signatures = Signatures(
            slots.owners, slots.values, values, subsets.lengths > 0
        )
        return exact_signatures, Signatures(
            set_indices, segment, values[slot] - weights, subsets.lengths[slot] > 1
        )

    def _largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * self.threshold.denominator // self.threshold.numerator

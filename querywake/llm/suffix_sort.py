"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

Only a sample of suffixes is ranked: the 9 in 64 whose position modulo 64 is in the cover. For any two positions, some
shift below 64 moves both into the sample, so suffixes that share a 64-byte prefix are ordered by one rank comparison,
regardless of the length of their common prefix. The suffix array can then be built one bucket at a time.
"""

from collections.abc import Iterator

import numpy as np

from querywake.llm.arrays import run_start_mask

# A minimum difference cover modulo 64: every residue is the difference of two of its elements.
PERIOD = 64
COVER = (1, 2, 3, 6, 15, 17, 35, 43, 60)

# For each distance, a cover element c such that (c + distance) % PERIOD is also in the cover.
_COVER_BY_DISTANCE = np.array(
    [
        next(c for c in COVER if (c + distance) % PERIOD in COVER)
        for distance in range(PERIOD)
    ]
)
_COVER_INDEX = np.searchsorted(COVER, np.arange(PERIOD))


class SuffixSorter:
    """Sorts any subset of the suffixes of the byte array ``text``."""

    def __init__(self, text: np.ndarray) -> None:
        padded = np.pad(text, (0, PERIOD))
        self._heads = np.ndarray(len(text), f"S{PERIOD}", padded, strides=(1,))
        self._first_words = np.ndarray(len(text), ">u8", padded, strides=(1,))
        self._ranks = self._rank_sample()

    def buckets(
        self, suffixes: np.ndarray, bucket_size: int = 1 << 13
    ) -> Iterator[np.ndarray]:
        """Yield the start positions ``suffixes`` in lexicographic suffix order, in buckets of about ``bucket_size``."""
        keys = self._first_words[suffixes].astype(np.uint64)
        splitters = np.unique(np.sort(keys)[bucket_size::bucket_size])
        bucket_ids = np.searchsorted(splitters, keys).astype(np.int32)
        for bucket_id in range(len(splitters) + 1):
            positions = suffixes[bucket_ids == bucket_id]
            prefixes = self._heads[positions]
            order = np.argsort(prefixes, kind="stable")
            yield self._break_ties(positions[order], run_start_mask(prefixes[order]))

    def _rank_sample(self) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling from 64 bytes, using the fact that the sample is periodic."""
        positions = (np.arange(0, len(self._heads), PERIOD)[:, None] + COVER).ravel()
        prefixes = self._heads[positions[positions < len(self._heads)]]
        order = np.argsort(prefixes, kind="stable")
        ranks = np.empty(len(order), np.int64)
        unresolved = np.arange(len(order))
        is_group_start = run_start_mask(prefixes[order])
        step = len(COVER)
        while len(unresolved):
            ranks[order[unresolved]] = np.maximum.accumulate(
                np.where(is_group_start, unresolved, 0)
            )
            unresolved = unresolved[_tie_mask(is_group_start)]
            tied_samples = order[unresolved]
            keys = (ranks[tied_samples] << 32) + _rank_at(ranks, tied_samples + step)
            key_order = np.argsort(keys, kind="stable")
            order[unresolved], is_group_start, step = (
                tied_samples[key_order],
                run_start_mask(keys[key_order]),
                2 * step,
            )
        return ranks

    def _break_ties(self, order: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
        """Sort every group of suffixes that share a 64-byte prefix, using a quicksort vectorized across groups."""
        rng = np.random.default_rng(0)
        unresolved = np.arange(len(order))
        while (is_tied := _tie_mask(is_group_start)).any():
            unresolved = unresolved[is_tied]
            is_group_start = is_group_start[is_tied]
            positions = order[unresolved]
            group_starts = np.flatnonzero(is_group_start)
            group_sizes = np.diff(group_starts, append=len(unresolved))
            pivots = np.repeat(
                positions[group_starts + rng.integers(group_sizes)], group_sizes
            )
            keys = 3 * np.cumsum(is_group_start) + np.sign(
                self._compare(positions, pivots)
            )
            key_order = np.argsort(keys, kind="stable")
            order[unresolved], is_group_start = positions[key_order], run_start_mask(
                keys[key_order]
            )
        return order

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes that share a 64-byte prefix. The result is negative where ``left`` sorts first."""
        shift = (_COVER_BY_DISTANCE[(right - left) & (PERIOD - 1)] - left) & (
            PERIOD - 1
        )
        return self._sample_rank(left + shift) - self._sample_rank(right + shift)

    def _sample_rank(self, positions: np.ndarray) -> np.ndarray:
        return _rank_at(
            self._ranks,
            positions // PERIOD * len(COVER) + _COVER_INDEX[positions & (PERIOD - 1)],
        )


def find_repeated_starts(
    text: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the ``starts`` whose substring of ``length`` bytes also occurs at another of the ``starts``.

    Suffixes with equal prefixes are adjacent in the suffix array, so each is compared only with its predecessor.
    """
    substrings = np.ndarray(
        len(text), f"S{length}", np.pad(text, (0, length)), strides=(1,)
    )
    is_repeated = np.zeros(len(text), bool)
    order = starts[:0]
    batch_size = max((1 << 22) // length, 1)
    for bucket in SuffixSorter(text).buckets(starts):
        order = np.append(order[-1:], bucket)
        for offset in range(0, len(order), batch_size):
            positions = order[offset : offset + batch_size + 1]
            duplicate_indices = np.flatnonzero(~run_start_mask(substrings[positions]))
            is_repeated[positions[duplicate_indices]] = is_repeated[
                positions[duplicate_indices - 1]
            ] = True
    return is_repeated[starts]


def _tie_mask(is_group_start: np.ndarray) -> np.ndarray:
    return ~(is_group_start & np.roll(is_group_start, -1))


def _rank_at(ranks: np.ndarray, sample_indices: np.ndarray) -> np.ndarray:
    """Look up sample ranks. They are negative past the end of the text, so a suffix sorts before any it is a prefix of."""
    return np.where(
        sample_indices < len(ranks),
        ranks.take(sample_indices, mode="clip"),
        len(ranks) - 1 - sample_indices,
    )

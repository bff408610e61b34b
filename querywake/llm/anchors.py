"""Anchors (minimizers): content-defined keys for the sliding windows of a text.

A window's anchor is the minimum hash among its substrings of length ``anchor_bytes``. Identical windows have the same
anchor regardless of position, and adjacent windows usually share one, so a text has few *runs* of windows.
"""

from dataclasses import dataclass

import numpy as np

from querywake.llm.arrays import RaggedArray, mix64, ragged_arange, run_start_mask

# Maximum windows per run. A repetitive text has a single anchor throughout and would otherwise form one unbounded run.
MAX_RUN_LENGTH = 1024

_CHUNK_SIZE = 1 << 15


@dataclass(frozen=True)
class AnchorRuns:
    """Parallel arrays with one entry per run: text row, first window offset, window count, anchor and anchor count."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


def compute_anchor_runs(
    texts: RaggedArray, window_bytes: int, anchor_bytes: int
) -> AnchorRuns:
    """Group each text's windows into runs that share an anchor. Windows never cross text boundaries."""
    change_offsets, anchors = _find_anchor_changes(
        texts.values, window_bytes, anchor_bytes
    )
    window_counts = np.maximum(texts.lengths - window_bytes + 1, 0)
    row_starts = texts.bounds[:-1]
    row_ends = texts.bounds[:-1] + window_counts
    blocks = ragged_arange(
        np.zeros_like(window_counts), -(-window_counts // MAX_RUN_LENGTH)
    )

    splits = np.sort(
        np.concatenate(
            [change_offsets, row_starts[blocks.owners] + blocks.values * MAX_RUN_LENGTH]
        )
    )
    row = np.searchsorted(texts.bounds, splits, side="right") - 1
    is_valid = run_start_mask(splits) & (splits < row_ends[row])
    splits, row = splits[is_valid], row[is_valid]
    anchor = anchors[np.searchsorted(change_offsets, splits, side="right") - 1]

    run_indices = np.flatnonzero(
        run_start_mask(row, anchor, (splits - row_starts[row]) // MAX_RUN_LENGTH)
    )
    starts = splits[run_indices]
    row = row[run_indices]
    stops = np.minimum(np.append(starts, len(texts.values))[1:], row_ends[row])
    occurrences = np.diff(run_indices, append=len(splits))
    return AnchorRuns(
        row,
        starts - row_starts[row],
        stops - starts,
        mix64(anchor[run_indices]).view(np.int64),
        occurrences,
    )


def _find_anchor_changes(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the minimizer (leftmost on ties) changes position, and its hash at each."""
    change_offsets = [np.empty(0, np.int64)]
    positions = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    offset_mask = np.uint64(0xFFFFFFFF)
    offsets = np.arange(_CHUNK_SIZE + window_bytes, dtype=np.uint64)
    for start in range(0, len(data) - window_bytes + 1, _CHUNK_SIZE):
        hashes = _hash_substrings(
            data[start : start + _CHUNK_SIZE + window_bytes - 1], anchor_bytes
        )
        window_min = hashes & ~offset_mask | offsets[: len(hashes)]
        for shift in _doubling_shifts(1, window_bytes - anchor_bytes + 1):
            window_min = np.minimum(window_min[:-shift], window_min[shift:])
        chunk_changes = np.flatnonzero(run_start_mask(window_min))
        min_offsets = (window_min[chunk_changes] & offset_mask).astype(np.int64)
        change_offsets.append(start + chunk_changes)
        positions.append(start + min_offsets)
        anchors.append(hashes[min_offsets])
    is_new_position = run_start_mask(np.concatenate(positions))
    return (
        np.concatenate(change_offsets)[is_new_position],
        np.concatenate(anchors)[is_new_position],
    )


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    word_size = min(8, 1 << (length.bit_length() - 1))
    hashes = mix64(
        np.ndarray(len(data) - word_size + 1, f"<u{word_size}", data, strides=(1,))
    )
    for shift in _doubling_shifts(word_size, length):
        hashes = (
            hashes[:-shift] * np.uint64(pow(0x9E3779B97F4A7C15, 2 * shift + 1, 2**64))
            + hashes[shift:]
        )
    return hashes


def _doubling_shifts(width: int, target_width: int) -> list[int]:
    """Return the shifts that grow a window from ``width`` to ``target_width``, at most doubling it at each step."""
    shifts = []
    while width < target_width:
        shifts.append(min(width, target_width - width))
        width += shifts[-1]
    return shifts

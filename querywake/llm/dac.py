"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013): variable-length integer encoding with random access.

Level 0 stores the low-order bits of every value, plus a continuation bitmap that flags values with more bits. Those
continue in the next level, indexed by their rank (the number of preceding set bits). A rank directory makes each rank
query a single lookup.

Layout, little-endian: the number of levels (u32); per level, its chunk width and chunk count (u32 each); then per
level, its chunks and, except for the last level, its bitmap and the rank at the start of each 512-bit block (u32 each).
"""

import struct
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from querywake.llm.arrays import lengths_to_offsets

_RANK_BLOCK_SIZE = 512
_BITS_PER_FLAG = 1 + 32 / _RANK_BLOCK_SIZE


def encode(values: np.ndarray) -> bytes:
    """Encode fewer than 2**32 unsigned 32-bit ``values``, using the chunk widths that minimize the output size."""
    widths = _optimal_bit_widths(values)
    header, body = [len(widths)], []
    for level, width in enumerate(widths, start=1):
        header += [width, len(values)]
        body.append(_pack_bits(values & np.uint32(2**width - 1), width))
        if level < len(widths):
            has_more_bits = values >= 2**width
            blocks = np.pad(
                has_more_bits, (0, -len(values) % _RANK_BLOCK_SIZE)
            ).reshape(-1, _RANK_BLOCK_SIZE)
            rank_directory = lengths_to_offsets(np.count_nonzero(blocks, axis=1))[:-1]
            body += [
                np.packbits(has_more_bits, bitorder="little").tobytes(),
                rank_directory.astype("<u4").tobytes(),
            ]
            values = values.compress(has_more_bits) >> np.uint32(width)
    return b"".join([struct.pack(f"<{len(header)}I", *header), *body])


@dataclass(frozen=True)
class _Level:
    width: int
    chunks_at: int
    bitmap_at: int
    directory_at: int


class DacReader:
    """Random-access reader for codes stored at ``offset``. Fetches bytes on demand via ``read_at(size, offset)``."""

    def __init__(self, read_at: Callable[[int, int], bytes], offset: int = 0) -> None:
        self._read_at = read_at
        (num_levels,) = struct.unpack("<I", self._read(4, offset))
        level_headers = list(
            struct.iter_unpack("<II", self._read(8 * num_levels, offset + 4))
        )
        self._count = level_headers[0][1]
        self._levels = []
        offset += 4 + 8 * num_levels
        for width, count in level_headers:
            bitmap_offset = offset + _ceil_div(count, 8) * width
            directory_offset = bitmap_offset + _ceil_div(count, 8)
            self._levels.append(_Level(width, offset, bitmap_offset, directory_offset))
            offset = directory_offset + 4 * _ceil_div(count, _RANK_BLOCK_SIZE)

    def __len__(self) -> int:
        return self._count

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the values in ``[start, stop)``, using at most three reads per level regardless of position."""
        if not 0 <= start <= stop <= self._count:
            raise IndexError(f"{start} to {stop} is not within 0 to {self._count}")
        return self._from_level(0, start, stop)

    def _from_level(self, depth: int, start: int, stop: int) -> np.ndarray:
        if start == stop:
            return np.empty(0, np.uint32)
        level = self._levels[depth]
        first_group = start // 8
        packed = self._read(
            (_ceil_div(stop, 8) - first_group) * level.width,
            level.chunks_at + first_group * level.width,
        )
        values = _unpack_bits(packed, level.width)[start % 8 :][: stop - start]
        if depth + 1 < len(self._levels):
            rank, continued = self._marks(level, start, stop)
            values[continued] |= self._from_level(
                depth + 1, rank, rank + len(continued)
            ) << np.uint32(level.width)
        return values

    def _marks(self, level: _Level, start: int, stop: int) -> tuple[int, np.ndarray]:
        """Return the rank at ``start`` and the positions of set bits in ``[start, stop)``, relative to ``start``."""
        block, bit_offset = divmod(start, _RANK_BLOCK_SIZE)
        (block_rank,) = struct.unpack(
            "<I", self._read(4, level.directory_at + 4 * block)
        )
        first_byte = block * _RANK_BLOCK_SIZE // 8
        bitmap = np.frombuffer(
            self._read(_ceil_div(stop, 8) - first_byte, level.bitmap_at + first_byte),
            np.uint8,
        )
        flags = np.unpackbits(bitmap, bitorder="little").view(bool)
        return block_rank + int(np.count_nonzero(flags[:bit_offset])), np.flatnonzero(
            flags[bit_offset:][: stop - start]
        )

    def _read(self, size: int, offset: int) -> bytes:
        data = self._read_at(size, offset)
        if len(data) < size:
            raise ValueError("The codes end too early")
        return data


def _optimal_bit_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimize encoded size, by dynamic programming over each level's starting bit."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0, [])}
    for low in reversed(range(max_bits)):
        num_chunks = np.count_nonzero(values >= 2**low) if low else len(values)
        best[low] = min(
            (
                num_chunks * (high - low + _BITS_PER_FLAG * (high < max_bits))
                + 64
                + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, max_bits + 1)
        )
    return best[0][1]


def _pack_bits(chunks: np.ndarray, width: int) -> bytes:
    """Bit-pack each group of eight chunks into ``width`` bytes, using one row per group padded for 64-bit writes."""
    chunks = np.pad(chunks, (0, -len(chunks) % 8))
    num_groups = len(chunks) // 8
    buffer = np.zeros((num_groups + 1, width + 8), np.uint8)
    for lane in range(8):
        byte, bit = divmod(lane * width, 8)
        words = np.ndarray(num_groups, "<u8", buffer, byte, (width + 8,))
        words |= chunks[lane::8].astype(np.uint64) << np.uint64(bit)
    return buffer[:num_groups, :width].tobytes()


def _unpack_bits(packed: bytes, width: int) -> np.ndarray:
    num_groups = len(packed) // width
    padded = packed + bytes(8)
    chunks = np.empty(num_groups * 8, np.uint32)
    for lane in range(8):
        byte, bit = divmod(lane * width, 8)
        chunks[lane::8] = np.ndarray(
            num_groups, "<u8", padded, byte, (width,)
        ) >> np.uint64(bit) & np.uint64(2**width - 1)
    return chunks


def _ceil_div(dividend: int, divisor: int) -> int:
    return -(-dividend // divisor)

"""Elias-Fano coding of ascending integers, with random access (Elias, 1974; Vigna, 2013).

For n values up to u, the low log2(u / n) bits are stored verbatim. The high bits are stored in
unary: value i sets bit `high + i` of a vector with at most 3n bits. Reading value i means selecting
the i-th set bit. A rank index with a 32-bit count per 256 bits narrows that search to one block.

Layout, little-endian: number of values (u32), number of blocks (u32), low bits per value (u8), the
number of set bits before each block (u32 each), the blocks, and the low bits.
"""

import struct

import numpy as np

_HEADER = "<IIB"
_BLOCK_BITS = 256
_SELECT_BATCH_SIZE = 2**14


def encode(values: np.ndarray) -> bytes:
    """Encode a non-decreasing sequence of unsigned 64-bit integers."""
    values = np.asarray(values, np.uint64)
    if np.any(values[1:] < values[:-1]):
        raise ValueError("Elias-Fano values must not decrease.")
    if not len(values):
        return struct.pack(_HEADER, 0, 0, 0)
    width = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    low_bits = np.unpackbits(
        values.astype("<u8")[:, None].view(np.uint8), 1, width, "little"
    )
    set_bits = (values >> np.uint64(width)).astype(np.int64) + np.arange(len(values))
    high_bits = np.zeros((set_bits[-1] // _BLOCK_BITS + 1, _BLOCK_BITS), dtype=bool)
    high_bits.flat[set_bits] = True
    counts = high_bits.sum(axis=1)
    parts = (
        (np.cumsum(counts) - counts).astype("<u4"),
        np.packbits(high_bits, bitorder="little"),
        np.packbits(low_bits, bitorder="little"),
    )
    header = struct.pack(_HEADER, len(values), len(counts), width)
    return header + b"".join(part.tobytes() for part in parts)


class EliasFano:
    """Random access to an Elias-Fano sequence without decoding it in full."""

    def __init__(self, encoded: bytes) -> None:
        self._n_values, n_blocks, self._width = struct.unpack_from(_HEADER, encoded)
        data = np.frombuffer(encoded, np.uint8, offset=struct.calcsize(_HEADER))
        counts, blocks, self._low = np.split(
            data, np.cumsum([4, _BLOCK_BITS // 8]) * n_blocks
        )
        self._set_before = counts.view("<u4")
        self._blocks = blocks.reshape(n_blocks, _BLOCK_BITS // 8)

    def __len__(self) -> int:
        return self._n_values

    def _select(self, indices: np.ndarray) -> np.ndarray:
        """Return the position of the i-th set bit for each i in `indices`."""
        block = (
            np.searchsorted(self._set_before, indices.astype(np.uint32), side="right")
            - 1
        )
        bits = np.unpackbits(self._blocks[block], axis=1, bitorder="little")
        n_skip = indices - self._set_before[block]
        return block * _BLOCK_BITS + (
            bits.cumsum(1, dtype=np.int16) > n_skip[:, None]
        ).argmax(1)

    def _values(self, indices: np.ndarray) -> np.ndarray:
        high = (self._select(indices) - indices).astype(np.uint64)
        bit_offsets = indices[:, None] * self._width + np.arange(self._width)
        low_bits = (self._low[bit_offsets >> 3] >> (bit_offsets & 7) & 1).astype(
            np.uint64
        )
        low = (low_bits << np.arange(self._width, dtype=np.uint64)).sum(
            axis=1, dtype=np.uint64
        )
        return high << np.uint64(self._width) | low

    def take(self, indices: np.ndarray | list[int]) -> np.ndarray:
        """Return the values at the given zero-based indices."""
        indices = np.asarray(indices, np.int64)
        if np.any((indices < 0) | (indices >= len(self))):
            raise IndexError(f"There are only {len(self)} values.")
        batches = np.array_split(indices, len(indices) // _SELECT_BATCH_SIZE + 1)
        return np.concatenate([self._values(batch) for batch in batches])

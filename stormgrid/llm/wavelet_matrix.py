"""Wavelet matrix over a shard's token ids (Claude, Navarro and Ordóñez, 2015)."""

from __future__ import annotations

from functools import cached_property

import numpy as np

# Block size in bits. A plane's rank directory stores one count per block.
BLOCK_BITS = 512

# Row n has the first n bits of a block set.
_PREFIX_MASKS = np.packbits(np.tri(BLOCK_BITS, k=-1, dtype=bool), axis=1).view(
    np.uint64
)


class BitPlane:
    """A packed bit vector with constant-time rank and binary-search select."""

    def __init__(self, packed: np.ndarray, length: int) -> None:
        self._blocks = packed.view(np.uint64).reshape(-1, BLOCK_BITS // 64)
        popcounts = np.bitwise_count(self._blocks).sum(axis=1, dtype=np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self._packed = packed
        self.zeros = length - int(popcounts.sum())

    def bits(self, positions: np.ndarray) -> np.ndarray:
        return self._packed[positions >> 3] >> (7 - (positions & 7)) & 1

    def rank(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block_indices, bit_offsets = np.divmod(positions, BLOCK_BITS)
        prefix_counts = np.bitwise_count(
            self._blocks[block_indices] & _PREFIX_MASKS[bit_offsets]
        )
        ones = self._ones_before[block_indices] + prefix_counts.sum(
            axis=-1, dtype=np.int64
        )
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of ``bit`` with the given zero-based ranks."""
        ones = self._ones_before
        block_ranks = ones if bit else np.arange(len(ones)) * BLOCK_BITS - ones
        positions = (np.searchsorted(block_ranks, ranks, side="right") - 1) * BLOCK_BITS
        step = BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def descend(self, bit: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions to the next plane, which orders this plane's zeros before its ones."""
        return bit * self.zeros + self.rank(bit, positions)


class WaveletMatrix:
    """A sequence of ids stored only as bit planes, one per bit, most significant first."""

    def __init__(self, packed: np.ndarray, length: int) -> None:
        self.packed = packed
        self.length = length
        self.depth = len(packed)

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        max_id = int(ids.max(initial=1))
        ids = ids.astype(np.min_scalar_type(max_id))
        packed = np.zeros((max_id.bit_length(), plane_bytes(len(ids))), dtype=np.uint8)
        for plane, shift in zip(packed, reversed(range(len(packed)))):
            bits = ids & (1 << shift) != 0
            plane[: (len(ids) + 7) // 8] = np.packbits(bits)
            ids = np.concatenate([ids.compress(~bits), ids.compress(bits)])
        return cls(packed, len(ids))

    @cached_property
    def _planes(self) -> list[BitPlane]:
        return [BitPlane(plane, self.length) for plane in self.packed]

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the ids at the given positions."""
        ids = np.zeros(len(positions), dtype=np.int64)
        for plane in self._planes:
            bits = plane.bits(positions)
            ids = 2 * ids + bits
            positions = plane.descend(bits, positions)
        return ids

    def rank(self, ids: np.ndarray, stop: int) -> np.ndarray:
        """Count the occurrences of each of ``ids`` before position ``stop``."""
        starts, ends = self._bottom_range(ids, stop)
        return np.where(ids >> self.depth == 0, ends - starts, 0)

    def select(self, token_id: int, ranks: np.ndarray) -> np.ndarray:
        """Return the positions of the occurrences of an id with the given zero-based ranks."""
        positions = self._bottom_range(np.array([token_id]), 0)[0] + ranks
        for shift, plane in enumerate(reversed(self._planes)):
            bit = token_id >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def decode(self) -> np.ndarray:
        """Decode all ids in one pass per plane. Equivalent to ``access`` at every position."""
        ids = np.zeros(self.length, dtype=np.min_scalar_type((1 << self.depth) - 1))
        for shift, plane in enumerate(self.packed[::-1]):
            bits = np.unpackbits(plane, count=self.length).view(bool)
            zero_positions = np.flatnonzero(~bits)
            reordered_ids = np.empty_like(ids)
            reordered_ids[zero_positions] = ids[: len(zero_positions)]
            reordered_ids[np.flatnonzero(bits)] = ids[len(zero_positions) :] | (
                1 << shift
            )
            ids = reordered_ids
        return ids

    def _bottom_range(self, ids: np.ndarray, stop: int) -> np.ndarray:
        bounds = np.array([0, stop]).repeat(len(ids)).reshape(2, len(ids))
        for plane, shift in zip(self._planes, reversed(range(self.depth))):
            bounds = plane.descend(ids >> shift & 1, bounds)
        return bounds


def plane_bytes(length: int) -> int:
    """Return a plane's size in bytes, padded to whole blocks with room for position ``length``."""
    return (length // BLOCK_BITS + 1) * BLOCK_BITS // 8

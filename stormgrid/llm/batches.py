"""Small steps over Arrow batches inside a task: slicing them, and hashing words and windows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Arrays derived from a text take many times its size, so a task works on this much at a time.
SLICE_BYTES = 1 << 20

_ROLLING_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], dtype=np.uint64)


def slice_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive ranges of about ``limit`` bytes. A longer text is never cut."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    return iter_runs((np.cumsum(sizes) - sizes) // limit)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches with about ``limit`` bytes of ``text``.

    Workers outlive their tasks, so at the end the memory that allocators hold on to is given back.
    """
    for batch in batches:
        for part in slice_by_bytes(batch["text"], limit):
            yield batch[part]
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_runs(values: np.ndarray) -> Iterator[slice]:
    """The ranges of equal neighbours."""
    starts = np.flatnonzero(is_run_start(values)).tolist()
    return (slice(start, stop) for start, stop in pairwise([*starts, len(values)]))


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    first = np.ones(len(values), dtype=bool)
    first[1:] = values[1:] != values[:-1]
    return first


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """A stable ``argsort`` of 64-bit integers, but several times faster.

    numpy sorts values far faster than indices, so each index rides in the low bits of its value.
    """
    place_bits = len(values).bit_length()
    steps = (values - values.min(initial=0)).view(np.uint64)
    lost_bits = max(int(steps.max(initial=0)).bit_length() + place_bits - 64, 0)
    steps >>= lost_bits
    steps <<= place_bits
    steps |= np.arange(len(values), dtype=np.uint64)
    steps.sort()
    order = steps.view(np.int64) & ((1 << place_bits) - 1)
    if lost_bits and not is_sorted(almost := values[order]):
        return order[np.argsort(almost, kind="stable")]
    return order


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of 64-bit integers, and each value's place among them."""
    order = slice(None) if is_sorted(values) else stable_argsort(values)
    ranked = values[order]
    places = np.empty(len(values), dtype=np.int32)
    is_new = is_run_start(ranked)
    places[order] = np.cumsum(is_new, dtype=np.int32) - 1
    return ranked.compress(is_new), places


def is_sorted(values: np.ndarray) -> bool:
    return bool((values[1:] >= values[:-1]).all())


def to_python_strings(texts: pa.Array) -> np.ndarray:
    """The texts as Python strings, null as empty."""
    return texts.fill_null("").to_numpy(zero_copy_only=False)


class HashedWords(NamedTuple):
    """The words of several texts as 64-bit hashes; text ``i`` starts at ``offsets[i]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def by_text(self) -> Iterator[np.ndarray]:
        return (
            self.hashes[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def followed_by(self, filler: int, count: int) -> HashedWords:
        """Every text with ``count`` fillers at its end."""
        hashes = np.insert(self.hashes, np.repeat(self.offsets[1:], count), filler)
        return HashedWords(hashes, self.offsets + count * np.arange(len(self.offsets)))


def hash_words(texts: pa.Array) -> HashedWords:
    """Lower-case A to Z, split at ASCII white space, and hash words eight bytes at a time."""
    lower = pc.ascii_lower(texts.fill_null("")).cast(pa.large_binary())
    joined = b" ".join([b"", *lower.to_numpy(zero_copy_only=False), b" " * 8])
    codes = np.frombuffer(joined, np.uint8)
    is_space = (codes == 32) | (codes - 9 < 5)
    starts, ends = (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    eight_at = np.ndarray(len(codes) - 7, "<u8", joined, strides=1)

    def digest(first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        left = stop - first
        own_bytes = eight_at[first] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        return mix64(own_bytes + mix64(left.view(np.uint64)))

    hashes = digest(starts, ends)
    longer = np.flatnonzero(ends - starts > 8)
    further = (ends[longer] - starts[longer] - 1) // 8
    word = np.repeat(longer, further)
    step = np.repeat(np.cumsum(further), further) - np.arange(len(word))
    np.add.at(hashes, word, digest(starts[word] + 8 * step, ends[word]))
    text_ends = np.cumsum(pc.binary_length(lower).to_numpy() + 1)
    return HashedWords(hashes, np.searchsorted(starts, np.append(0, text_ends)))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit values in which every bit depends on all, as in SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def combine_hashes(columns: Iterable[np.ndarray]) -> np.ndarray:
    """One hash per row of several columns of hashes, which depends on their order and number."""
    joint = np.ones(1, dtype=np.uint64)
    for column in columns:
        joint = joint * _ROLLING_HASH_BASE + column
    return mix64(joint)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for every ``width`` consecutive values."""
    count = max(len(hashes) - width + 1, 0)
    return combine_hashes(hashes[shift : shift + count] for shift in range(width))

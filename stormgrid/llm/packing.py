"""Pack documents into training sequences with sum-of-squares bin packing (Csirik et al., 2006)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from stormgrid.llm.batches import split_batches
from stormgrid.llm.tokens import ENCODING_BYTES, ID_TYPE, Encoder

WINDOW_SIZE = 4096

# A task flushes all open windows when it reaches this limit or exhausts its input.
MAX_OPEN_WINDOWS = 4096

# Fraction of padding tolerated to avoid splitting short documents.
PADDING_RATIO = 0.005

# A sequence ID is the partition ID followed by a per-partition counter of this many bits.
_COUNTER_BITS = 33

_PIECE_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")]
    + [("ids", pa.binary()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
)


class Piece(NamedTuple):
    """A contiguous span of token IDs from one document."""

    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, start: int, stop: int) -> Piece:
        stop = min(stop, self.length)
        ids = self.ids[start * ID_TYPE.itemsize : stop * ID_TYPE.itemsize]
        return self._replace(start=self.start + start, length=stop - start, ids=ids)


class SumOfSquaresPacker:
    """Online bin packer. ``counts[h]`` is the number of open windows that hold ``h`` tokens."""

    def __init__(
        self, window: int = WINDOW_SIZE, padding: float = PADDING_RATIO
    ) -> None:
        self.window, self._padding = window, padding
        self.counts = np.zeros(window + 1, dtype=np.int32)
        self._open: dict[int, list[list[Piece]]] = defaultdict(list)
        self._open_count = self._tokens = 0

    def best_level(self, length: int) -> int:
        """Return the fill level at which adding a piece minimizes the sum of squared counts.

        Level 0 is a new window. Empty and full windows are not counted. Ties go to the highest level.
        """
        levels = np.flatnonzero(self.counts[: self.window - length + 1] > 0)[::-1]
        if not len(levels):
            return 0
        new_levels = levels + length
        added_costs = (2 * self.counts[new_levels] + 1) * (new_levels < self.window)
        cost_deltas = added_costs - (2 * self.counts[levels] - 1)
        best_idx = cost_deltas.argmin()
        return (
            int(levels[best_idx])
            if cost_deltas[best_idx] <= 2 * self.counts[length] + 1
            else 0
        )

    def add(self, document: Piece) -> Iterator[list[Piece]]:
        """Add a document, splitting it only if it exceeds a window, and yield any closed windows."""
        self._tokens += document.length
        for start in range(0, document.length, self.window):
            piece = document.part(start, start + self.window)
            yield from self._put(piece, self.best_level(piece.length))
        if self._open_count >= MAX_OPEN_WINDOWS:
            yield from self.close()

    def close(self) -> Iterator[list[Piece]]:
        """Flush and yield all open windows.

        The algorithm leaves gaps for future documents. While padding is excessive and adds up to at
        least one window, the emptiest window is split to fill the largest gaps in the others.
        """
        gaps = self.window - np.arange(self.window + 1)
        while self.counts @ gaps >= max(self.window, self._padding * self._tokens):
            for piece in self._take(self._lowest_level()):
                offset = 0
                while offset < piece.length:
                    level = self._lowest_level()
                    yield from self._put(
                        piece.part(offset, offset + self.window - level), level
                    )
                    offset += self.window - level
        while self._open_count:
            yield self._take(self._lowest_level())
        self._tokens = 0

    def _lowest_level(self) -> int:
        return int((self.counts > 0).argmax())

    def _take(self, level: int) -> list[Piece]:
        self.counts[level] -= 1
        self._open_count -= 1
        return self._open[level].pop()

    def _put(self, piece: Piece, level: int) -> Iterator[list[Piece]]:
        pieces = self._take(level) if level else []
        pieces.append(piece)
        if (new_level := level + piece.length) == self.window:
            yield pieces
        else:
            self.counts[new_level] += 1
            self._open_count += 1
            self._open[new_level].append(pieces)


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    window: int = WINDOW_SIZE,
    padding: float = PADDING_RATIO,
) -> DataFrame:
    """Tokenize ``text`` and pack the token IDs into sequences of at most ``window`` tokens.

    Returns one row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids``
    (little-endian uint32), ``sequence_id`` and ``offset``. Each partition is packed independently,
    without a shuffle and in ``doc_id`` order, so a retried task produces the same sequences.

    Null or empty text encodes to just the end token. Long texts fill whole windows before the
    remainder is packed. Duplicate rows and null IDs are packed like any other row. Empty input
    produces no pieces.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(window, padding)
        sequence_ids = count(TaskContext.get().partitionId() << _COUNTER_BITS)
        for batch in split_batches(batches, ENCODING_BYTES):
            closed_windows = []
            encoded_texts = encoder.encode(batch["text"])
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded_texts):
                length = len(ids) // ID_TYPE.itemsize
                closed_windows += packer.add(Piece(doc_id, 0, length, length, ids))
            yield from _to_piece_batches(closed_windows, sequence_ids)
        yield from _to_piece_batches(packer.close(), sequence_ids)

    sorted_docs = docs.select("doc_id", "text").sortWithinPartitions("doc_id", "text")
    return sorted_docs.mapInArrow(
        pack_partition,
        "doc_id long, start long, length long, doc_tokens long, ids binary, "
        "sequence_id long, offset long",
    )


def build_padded_sequences(
    pieces: DataFrame, window: int = WINDOW_SIZE, pad_id: int = 0
) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and pad to ``window``. ``n_tokens`` excludes padding."""
    ordered_ids = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated = aggregate(ordered_ids, lit(b""), lambda acc, ids: concat(acc, ids))
    pad = lit(np.array(pad_id, ID_TYPE).tobytes())
    padded = call_function("rpad", concatenated, lit(window * ID_TYPE.itemsize), pad)
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), padded.alias("ids")
    )


def _to_piece_batches(
    windows: Iterable[list[Piece]], sequence_ids: Iterator[int]
) -> Iterator[pa.RecordBatch]:
    rows = []
    for pieces, sequence_id in zip(windows, sequence_ids):
        offset = 0
        for piece in pieces:
            rows.append((*piece, sequence_id, offset))
            offset += piece.length
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=_PIECE_SCHEMA)

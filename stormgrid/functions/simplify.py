"""Line simplification that adds no self-crossing.

This is Douglas and Peucker's method (1973), with a shortcut refused if it crosses the rest of its
own line. The recursion has no built-in equivalent, so it runs in numpy on Arrow batches, one
level at a time for many lines together. No rows are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from stormgrid.functions.chunks import apply_in_chunks
from stormgrid.schemas import LINE

# Shortcut-against-segment tests held in memory at once.
_TESTS_PER_CHUNK = 200_000


def simplify_line(line: Column, tolerance: float) -> Column:
    """Drop the vertices within ``tolerance`` of a shortcut. Kept vertices are unchanged."""

    def simplified(lines: pa.Array) -> pa.Array:
        vertices = lines.flatten()
        x, y = (axis.to_numpy(zero_copy_only=False) for axis in vertices.flatten())
        offsets = np.append(0, _vertex_counts(lines).cumsum())
        keep = _compute_keep_mask(x, y, offsets, tolerance)
        kept_offsets = np.append(0, keep.cumsum())[offsets].astype(np.int32)
        return pa.ListArray.from_arrays(
            kept_offsets, vertices.filter(keep), mask=lines.is_null()
        )

    @arrow_udf(LINE)
    def simplify_lines(lines: pa.Array) -> pa.Array:
        return apply_in_chunks(simplified, lines, _vertex_counts(lines))

    return simplify_lines(line)


def _vertex_counts(lines: pa.Array) -> np.ndarray:
    return lines.value_lengths().fill_null(0).to_numpy()


def _compute_keep_mask(
    x: np.ndarray, y: np.ndarray, offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Which vertices stay, for lines laid end to end that begin at ``offsets``."""
    filled = np.diff(offsets) > 0
    heads = offsets[:-1][filled]
    tails = offsets[1:][filled] - 1
    keep = np.zeros(len(x), dtype=bool)
    keep[heads] = keep[tails] = True

    # A span is its first and last vertex, and the first and last vertex of its line.
    spans = np.stack([heads, tails, heads, tails], axis=1)
    while len(spans := spans[spans[:, 1] - spans[:, 0] > 1]):
        pivots, deviations = _find_farthest_vertices(x, y, spans[:, 0], spans[:, 1])
        split = deviations > tolerance
        split[~split] = _shortcuts_cross(x, y, spans[~split])
        keep[pivots[split]] = True
        before, after = spans[split], spans[split]
        before[:, 1] = after[:, 0] = pivots[split]
        spans = np.concatenate([before, after])
    return keep


def _expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Every index of every range, beside the number of the range it belongs to."""
    sizes = stops - starts
    owner = np.repeat(np.arange(len(sizes)), sizes)
    return owner, np.arange(len(owner)) + (stops - sizes.cumsum())[owner]


def _find_farthest_vertices(
    x: np.ndarray, y: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Per span, the earliest inner vertex farthest from its shortcut, and how far that is."""
    span, inner = _expand_ranges(first + 1, last)
    ax, ay = x[first][span], y[first][span]
    dx, dy = x[last][span] - ax, y[last][span] - ay
    px, py = x[inner] - ax, y[inner] - ay
    squared = dx * dx + dy * dy
    share = np.clip((px * dx + py * dy) / np.where(squared > 0, squared, 1), 0, 1)
    distances = np.hypot(px - share * dx, py - share * dy)

    begins = np.flatnonzero(np.diff(span, prepend=-1))
    greatest = np.maximum.reduceat(distances, begins)
    candidates = np.where(distances == greatest[span], inner, len(x))
    return np.minimum.reduceat(candidates, begins), greatest


def _shortcuts_cross(x: np.ndarray, y: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Per span, whether its shortcut crosses a segment of its line outside the span."""

    def side(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
        return np.sign((x[b] - x[a]) * (y[c] - y[a]) - (y[b] - y[a]) * (x[c] - x[a]))

    crosses = np.zeros(len(spans), dtype=bool)
    chunk_of_span = (spans[:, 3] - spans[:, 2]).cumsum() // _TESTS_PER_CHUNK
    for chunk in np.split(
        np.arange(len(spans)), np.flatnonzero(np.diff(chunk_of_span)) + 1
    ):
        first, last, head, tail = spans[chunk].T
        for span, start in (_expand_ranges(head, first), _expand_ranges(last, tail)):
            a, b = first[span], last[span]
            astride = side(a, b, start) * side(a, b, start + 1) < 0
            span, start, a, b = span[astride], start[astride], a[astride], b[astride]
            met = side(start, start + 1, a) * side(start, start + 1, b) < 0
            crosses[chunk[span[met]]] = True
    return crosses

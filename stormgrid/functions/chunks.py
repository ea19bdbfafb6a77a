"""Process Arrow batches of geometries in chunks with a bounded vertex count."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa

# A geometry may have thousands of vertices, and processing it takes many times its size in memory.
_VERTICES_PER_CHUNK = 50_000


def apply_in_chunks(
    func: Callable[[pa.Array], pa.Array],
    geometries: pa.Array,
    vertex_counts: np.ndarray,
) -> pa.Array:
    """Apply an element-wise function in chunks, without splitting any geometry."""
    chunk_ids = (vertex_counts.cumsum() - vertex_counts) // _VERTICES_PER_CHUNK
    bounds = [0, *np.flatnonzero(np.diff(chunk_ids)) + 1, len(geometries)]
    return pa.concat_arrays(
        [func(geometries[start:stop]) for start, stop in pairwise(bounds)]
    )

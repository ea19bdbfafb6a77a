"""Mapbox Vector Tile (MVT) version 2 encoding, vectorized over Arrow batches.

A tile is a short header followed by a body of features and property values. Bodies can be
concatenated, so a dense tile can be encoded by several tasks in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from stormgrid.functions.chunks import apply_in_chunks

# Field numbers of the MVT protobuf messages.
_TILE_LAYER = 3
_LAYER_NAME = 1
_LAYER_FEATURE = 2
_LAYER_KEY = 3
_LAYER_VALUE = 4
_LAYER_EXTENT = 5
_LAYER_VERSION = 15
_FEATURE_TAGS = 2
_FEATURE_TYPE = 3
_FEATURE_GEOMETRY = 4
_VALUE_STRING = 1
# MVT geometry types and command IDs.
_GEOMETRY_TYPES = {"Point": 1, "LineString": 2}
_MOVE_TO, _LINE_TO = 1, 2

# Features encoded per chunk. Encoding takes many times the output size in memory.
_CHUNK_SIZE = 5_000


@dataclass(frozen=True)
class TileEncoder:
    """Encodes the tiles of one layer, whose features have the string properties ``keys``."""

    name: str
    keys: Sequence[str]
    geometry_type: str
    extent: int

    def bodies(
        self, features: pa.Array, value_offsets: np.ndarray, with_header: np.ndarray
    ) -> pa.Array:
        """Encode each list of ``struct<values, shape>`` as a tile body.

        ``values`` holds one string per key, and ``shape`` is the output of ``encode_geometries``.
        ``value_offsets`` counts the values in the preceding bodies of the same tile.
        """
        (values, geometries), body_idx = features.flatten().flatten(), _parent_indices(
            features
        )
        value_idx, value_tables = _dictionary_encode_values(
            values, body_idx, value_offsets
        )
        chunks = [
            slice(start, start + _CHUNK_SIZE)
            for start in range(0, len(body_idx), _CHUNK_SIZE)
        ]
        messages = pa.concat_arrays(
            [self._features(value_idx[chunk], geometries[chunk]) for chunk in chunks]
        )
        bodies = _concat_binary(
            _concat_by_group(messages, body_idx, len(features)), value_tables
        )
        headers = self._headers(pc.binary_length(bodies))
        return _concat_binary(pc.if_else(with_header, headers, b""), bodies)

    def header(self, body_bytes: Column) -> Column:
        """Encode the tile header for bodies with a total size of ``body_bytes``."""

        def encode(sizes: pa.Array) -> pa.Array:
            return self._headers(sizes)

        return arrow_udf(encode, "binary")(body_bytes)

    def _headers(self, body_bytes: pa.Array) -> pa.Array:
        fields = [
            _encode_varint_field(_LAYER_VERSION, 2),
            *_encode_bytes_field(
                _LAYER_NAME, pa.array([self.name], pa.binary())
            ).to_pylist(),
            *_encode_bytes_field(
                _LAYER_KEY, pa.array(self.keys, pa.binary())
            ).to_pylist(),
            _encode_varint_field(_LAYER_EXTENT, self.extent),
        ]
        layer_metadata = b"".join(fields)
        sizes = _encode_varints(body_bytes.to_numpy() + len(layer_metadata))
        return _concat_binary(bytes([_TILE_LAYER << 3 | 2]), sizes, layer_metadata)

    def _features(self, value_idx: np.ndarray, geometries: pa.Array) -> pa.Array:
        """Encode each feature message: its tags (key/value index pairs), type and geometry."""
        feature_idx, key_idx = np.nonzero(value_idx >= 0)
        tags = _encode_varints(
            np.stack([key_idx, value_idx[feature_idx, key_idx]], axis=1).ravel()
        )
        fields = _concat_binary(
            _encode_bytes_field(
                _FEATURE_TAGS,
                _concat_by_group(tags, feature_idx.repeat(2), len(value_idx)),
            ),
            _encode_varint_field(_FEATURE_TYPE, _GEOMETRY_TYPES[self.geometry_type]),
            _encode_bytes_field(_FEATURE_GEOMETRY, geometries),
        )
        return _encode_bytes_field(_LAYER_FEATURE, fields)


def _dictionary_encode_values(
    values: pa.Array, body_idx: np.ndarray, value_offsets: np.ndarray
) -> tuple[np.ndarray, pa.Array]:
    """Return the value index per feature and key (-1 for null) and each body's distinct values."""
    encoded = values.flatten().cast(pa.binary()).dictionary_encode()
    valid_mask = (
        encoded.is_valid().to_numpy(zero_copy_only=False).reshape(len(values), -1)
    )
    body_idx = body_idx.repeat(valid_mask.sum(axis=1))

    order = pc.sort_indices(encoded.dictionary).to_numpy()
    packed_keys = (
        body_idx << 32 | np.argsort(order)[encoded.indices.drop_null().to_numpy()]
    )
    distinct_keys = np.sort(packed_keys)
    distinct_keys = distinct_keys[np.diff(distinct_keys, prepend=-1) > 0]
    entry_body_idx, rank = np.divmod(distinct_keys, 1 << 32)
    offsets = value_offsets - np.searchsorted(
        entry_body_idx, np.arange(len(value_offsets))
    )
    value_idx = np.full(valid_mask.shape, -1)
    value_idx[valid_mask] = (
        np.searchsorted(distinct_keys, packed_keys) + offsets[body_idx]
    )
    entries = _encode_bytes_field(
        _LAYER_VALUE,
        _encode_bytes_field(_VALUE_STRING, encoded.dictionary.take(order[rank])),
    )
    return value_idx, _concat_by_group(entries, entry_body_idx, len(value_offsets))


def encode_geometries(parts: pa.Array) -> pa.Array:
    """Encode each geometry as commands: MoveTo a part's first vertex, then LineTo the rest."""
    lengths = parts.flatten().value_lengths().to_numpy()
    return apply_in_chunks(
        _encode_commands,
        parts,
        np.bincount(_parent_indices(parts), lengths, minlength=len(parts)),
    )


def _encode_commands(parts: pa.Array) -> pa.Array:
    flat_parts = parts.flatten()
    part_idx = _parent_indices(flat_parts)
    feature_idx = _parent_indices(parts)[part_idx]
    points = np.stack(
        [axis.to_numpy() for axis in flat_parts.flatten().flatten()], axis=1
    )
    same_feature = np.diff(feature_idx, prepend=-1) == 0
    deltas = points - np.roll(points, 1, axis=0) * same_feature[:, None]

    lengths = flat_parts.value_lengths().to_numpy()
    vertex_idx = np.arange(len(part_idx)) - (lengths.cumsum() - lengths)[part_idx]
    command = np.where(
        vertex_idx == 0, 1 << 3 | _MOVE_TO, (lengths[part_idx] - 1) << 3 | _LINE_TO
    )
    integers = np.column_stack(
        [command, np.where(deltas < 0, -2 * deltas - 1, 2 * deltas)]
    )
    emit_mask = np.ones(integers.shape, dtype=bool)
    emit_mask[:, 0] = vertex_idx < 2
    return _concat_by_group(
        _encode_varints(integers[emit_mask]),
        feature_idx.repeat(emit_mask.sum(axis=1)),
        len(parts),
    )


def _parent_indices(lists: pa.Array) -> np.ndarray:
    """Return the parent list index of each flattened element."""
    return np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())


def _concat_by_group(
    items: pa.Array, group_ids: np.ndarray, num_groups: int
) -> pa.Array:
    """Concatenate the binary items in each group. ``group_ids`` must be sorted."""
    offsets = np.searchsorted(group_ids, np.arange(num_groups + 1)).astype(np.int32)
    return pc.binary_join(pa.ListArray.from_arrays(offsets, items), b"")


def _concat_binary(*columns: pa.Array | bytes) -> pa.Array:
    return pc.binary_join_element_wise(*columns, b"")


def _encode_varints(values: np.ndarray) -> pa.Array:
    """Encode values as varints: 7 bits per byte, lowest first, with a high continuation bit."""
    shifts = np.arange(0, int(values.max(initial=1)).bit_length(), 7)
    shifted = values.astype(np.int64)[:, None] >> shifts
    emit_mask = (shifted > 0) | (shifts == 0)
    data = (shifted & 0x7F | (shifted > 0x7F) << 7).astype(np.uint8)[emit_mask]
    offsets = np.append(0, emit_mask.sum(axis=1).cumsum()).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(values), buffers)


def _encode_bytes_field(field_number: int, payloads: pa.Array) -> pa.Array:
    sizes = _encode_varints(pc.binary_length(payloads).to_numpy())
    return _concat_binary(bytes([field_number << 3 | 2]), sizes, payloads)


def _encode_varint_field(field_number: int, value: int) -> bytes:
    return bytes([field_number << 3]) + _encode_varints(np.array([value]))[0].as_py()

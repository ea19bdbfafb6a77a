"""Encode tiled features as binary vector tiles, splitting dense tiles across tasks."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from posixpath import dirname

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_distinct,
    exists,
    explode,
    get,
    length,
    lit,
    pmod,
    rint,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from stormgrid.functions.geometry import point
from stormgrid.functions.times import format_iso_timestamp
from stormgrid.functions.vector_tile import TileEncoder, encode_geometries
from stormgrid.operators.joins import skew_join
from stormgrid.operators.tiling import EXTENT, TILE_KEY, tile_lines, tile_points
from stormgrid.schemas import TIMESTAMP, Table
from stormgrid.session import materialize, ensure_parallelism, task_count
from stormgrid.sources.files import resolve_filesystem

# Approximate number of a tile's features encoded per task. Affects parallelism, not tile content.
FEATURES_PER_TASK = 100_000

# A part can be several megabytes, so Arrow batches must be limited by bytes, not by row count.
SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# A task yields a batch of manifest rows each time it has written this many tiles.
_TILES_PER_LISTING = 1_000

_PART_KEY = [*TILE_KEY, "part"]


def encode_tiles(
    layer: DataFrame, table: Table, buffer: int = 0, only: DataFrame | None = None
) -> DataFrame:
    """Encode a public layer's tiles, or just those in ``only``, as parts for ``write_tiles``.

    Rows hold the tile key, ``part``, ``parts``, ``features`` and ``data``. A tile is the concatenated
    data of its parts, so a dense tile can be split across tasks without dropping features.
    """
    encoder = TileEncoder(table.name, table.attributes, table.geometry_type, EXTENT)
    features = _tile_features(layer, table, buffer)
    features = materialize(
        features if only is None else skew_join(features, only, TILE_KEY, "semi")
    )
    body_count = ceil(count("*") / FEATURES_PER_TASK).cast("int")
    dense_tiles = (
        features.groupBy(*TILE_KEY).agg(body_count.alias("bodies")).filter("bodies > 1")
    )

    def encode_unsplit_tiles(rows: DataFrame) -> DataFrame:
        single_part_columns = {"part": lit(0), "parts": lit(1), "values_before": lit(0)}
        return _encode_tile_parts(rows.withColumns(single_part_columns), encoder)

    if dense_tiles.isEmpty():
        return encode_unsplit_tiles(features)
    dense_tiles = materialize(dense_tiles)
    split_parts = _encode_split_tiles(features.join(dense_tiles, TILE_KEY), encoder)
    return encode_unsplit_tiles(
        features.join(dense_tiles, TILE_KEY, "left_anti")
    ).unionByName(split_parts)


def write_tiles(parts: DataFrame, output_dir: str) -> DataFrame:
    """Stream each tile's parts, in order, into one file ``<layer>/<zoom>/<x>/<y>.mvt``.

    Writing is lazy: executors write the files when the result is evaluated, without buffering whole
    tiles. The result is a manifest with one row per tile: ``layer``, the tile key, ``features``,
    ``bytes`` and the ``file`` path relative to ``output_dir``. Evaluate it with
    ``SMALL_ARROW_BATCH_CONF`` set, so that a task holds only a few parts in memory at once.
    """
    key_columns = ["layer", *TILE_KEY]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (filesystem, root), manifest, last_dir = (
            resolve_filesystem(output_dir),
            [],
            None,
        )
        rows = (row for batch in batches for row in batch.to_pylist())
        for tile_key, tile_parts in groupby(rows, itemgetter(*key_columns)):
            tile_path = "/".join(map(str, tile_key)) + ".mvt"
            if dirname(tile_path) != last_dir:
                filesystem.create_dir(f"{root}/{(last_dir := dirname(tile_path))}")
            entry = {
                **dict(zip(key_columns, tile_key)),
                "features": 0,
                "bytes": 0,
                "file": tile_path,
            }
            # Use a unique temporary file, since another task attempt may be writing the same tile.
            temp_path = f"{root}/{tile_path}.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(temp_path) as sink:
                for part in tile_parts:
                    entry["bytes"] += sink.write(part["data"])
                    entry["features"] += part["features"]
            filesystem.move(temp_path, f"{root}/{tile_path}")
            manifest.append(entry)
            if len(manifest) == _TILES_PER_LISTING:
                yield pa.RecordBatch.from_pylist(manifest)
                manifest = []
        if manifest:
            yield pa.RecordBatch.from_pylist(manifest)

    partitioned = parts.repartition(task_count(parts.sparkSession), *key_columns)
    long_fields = ", ".join(f"{name} long" for name in (*TILE_KEY, "features", "bytes"))
    written_tiles = partitioned.sortWithinPartitions(*key_columns, "part").mapInArrow(
        write_partition, f"layer string, {long_fields}, file string"
    )
    return written_tiles.withColumns({name: col(name).cast("int") for name in TILE_KEY})


def read_tile(tile_dir: str, layer: str, zoom: int, x: int, y: int) -> bytes:
    """Read one tile's bytes. A missing file returns empty bytes, which are a valid empty tile."""
    filesystem, root = resolve_filesystem(tile_dir)
    path = f"{root}/{layer}/{zoom}/{x}/{y}.mvt"
    if filesystem.get_file_info(path).type == fs.FileType.NotFound:
        return b""
    with filesystem.open_input_stream(path) as source:
        return source.read()


def _tile_features(layer: DataFrame, table: Table, buffer: int) -> DataFrame:
    """Return one row per tile and feature, with string properties and integer tile coordinates."""
    if table.geometry_type == "Point":
        tiled = tile_points(ensure_parallelism(layer), buffer=buffer)
        shape = array(array(point(col("px"), col("py"))))
    else:
        tiled = tile_lines(layer, table.key, buffer=buffer)
        shape = transform(
            transform("pieces", _round_coordinates), _normalize_line_piece
        )
    values = [
        format_iso_timestamp(name) if table.columns[name] == TIMESTAMP else col(name)
        for name in table.attributes
    ]
    return tiled.select(*TILE_KEY, array(*values).alias("values"), shape.alias("shape"))


def _round_coordinates(piece: Column) -> Column:
    return transform(
        piece, lambda vertex: point(*[rint(vertex[axis]).cast("int") for axis in "xy"])
    )


def _normalize_line_piece(piece: Column) -> Column:
    """Remove consecutive duplicate vertices, which the vector tile format forbids.

    A piece that collapses to a single point is extended to one unit, so that no feature is lost.
    """
    start = piece[0]
    deduplicated = F.filter(
        piece, lambda vertex, index: ~vertex.eqNullSafe(get(piece, index - 1))
    )
    adjacent_x = when(start["x"] < EXTENT, start["x"] + 1).otherwise(start["x"] - 1)
    unit_segment = array(start, point(adjacent_x, start["y"]))
    return when(exists(piece, lambda vertex: vertex != start), deduplicated).otherwise(
        unit_segment
    )


def _encode_tile_parts(features: DataFrame, encoder: TileEncoder) -> DataFrame:
    """Sort feature rows in Spark and encode them into one row per tile part.

    Arrow batches are limited by row count, so with one feature per row a task holds only one batch
    and the current part. With one part per input row, batch size would grow with tile density.
    """
    part_columns = [*_PART_KEY, "parts"]
    feature_columns = ["values", "shape"]

    def encode_shapes(batch: pa.RecordBatch) -> pa.Table:
        feature = pa.StructArray.from_arrays(
            [batch["values"], encode_geometries(batch["shape"])], feature_columns
        )
        rows = pa.Table.from_batches([batch]).drop_columns(feature_columns)
        # Copy the rows, since buffering any original column would keep the batch's shapes in memory.
        return rows.append_column("feature", feature).take(np.arange(len(rows)))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_part(map(encode_shapes, batches)):
            offsets = np.append(_part_start_indices(rows), len(rows))
            features_by_part = pa.ListArray.from_arrays(
                offsets, rows["feature"].combine_chunks()
            )
            rows = rows.drop_columns("feature").take(offsets[:-1])
            is_single_part = rows["parts"].to_numpy() == 1
            data = encoder.bodies(
                features_by_part, rows["values_before"].to_numpy(), is_single_part
            )
            metadata = rows.select(part_columns).append_column(
                "features", pa.array(np.diff(offsets))
            )
            yield from metadata.append_column("data", data).to_batches()

    partitioned = features.select(
        *part_columns, "values_before", *feature_columns
    ).repartition(*_PART_KEY)
    # Spark compares the first sort key fastest, so lead with a hash that distinguishes the parts.
    sorted_features = partitioned.sortWithinPartitions(
        xxhash64(*_PART_KEY), *_PART_KEY, *feature_columns
    )
    int_fields = ", ".join(f"{name} int" for name in part_columns)
    return sorted_features.mapInArrow(
        encode_partition, f"{int_fields}, features long, data binary"
    )


def _part_start_indices(rows: pa.Table) -> np.ndarray:
    """Return the index of each part's first row. The rows of a part must be contiguous."""
    changes = [np.diff(rows[name].to_numpy(), prepend=-1) != 0 for name in _PART_KEY]
    return np.flatnonzero(np.any(changes, axis=0))


def _rebatch_by_part(batches: Iterator[pa.Table]) -> Iterator[pa.Table]:
    """Align batches to part boundaries by buffering each batch's last part until it is complete."""
    buffered = None
    for batch in batches:
        buffered = batch if buffered is None else pa.concat_tables([buffered, batch])
        if last_part_start := _part_start_indices(buffered)[-1]:
            yield buffered[:last_part_start]
            buffered = buffered[last_part_start:]
    if buffered is not None:
        yield buffered


def _encode_split_tiles(features: DataFrame, encoder: TileEncoder) -> DataFrame:
    """Encode dense tiles with a header in part 0 and features hash-partitioned across the rest."""
    part = pmod(F.hash("values"), "bodies") + 1
    bucketed = features.withColumns({"part": part, "parts": col("bodies") + 1})
    preceding_parts = (
        Window.partitionBy(*TILE_KEY)
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    value_offsets = (
        bucketed.select(*TILE_KEY, "part", explode("values").alias("value"))
        .groupBy(*TILE_KEY, "part")
        .agg(count_distinct("value").alias("values"))
        .select(
            *TILE_KEY,
            "part",
            zeroifnull(F.sum("values").over(preceding_parts)).alias("values_before"),
        )
    )
    bodies = materialize(
        _encode_tile_parts(
            skew_join(bucketed, value_offsets, [*TILE_KEY, "part"]), encoder
        )
    )
    headers = bodies.groupBy(*TILE_KEY, "parts").agg(
        lit(0).alias("part"),
        lit(0).alias("features"),
        encoder.header(F.sum(length("data"))).alias("data"),
    )
    return bodies.unionByName(headers)

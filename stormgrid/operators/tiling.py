"""Split point and line layers into a map tile pyramid.

The output has one row per feature and tile. Features are never aggregated into a single row per
tile, because at the lowest zoom levels one tile contains most of a territory. With a ``buffer``,
a tile also includes geometry within that many tile-local units of its bounds, so that markers and
wide lines are not clipped at the tile boundary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from stormgrid.functions.geometry import lerp, clamp, norm, point, line_segments
from stormgrid.functions.projection import tile_index, tiles_per_side, to_world
from stormgrid.session import task_count

ZOOMS = range(7, 17)
# Tile width and height in tile-local units.
EXTENT = 4096
TILE_KEY = ["zoom", "tile_x", "tile_y"]

# Width of a spatial partitioning strip in max-zoom tiles, about 0.1 degrees.
_TILES_PER_STRIP = 16


def _explode_zooms(rows: DataFrame, zooms: Sequence[int]) -> DataFrame:
    """Replicate each row per ``zoom`` and add ``_side``, the number of tiles per axis."""
    exploded = rows.withColumn("zoom", explode(lit(list(zooms))))
    return exploded.withColumn("_side", tiles_per_side(col("zoom")))


def max_zoom_tile(geom: Column, zooms: Sequence[int] = ZOOMS) -> Column:
    """Return the ``x`` and ``y`` of a point's tile at maximum zoom, or null for a null point."""
    world = to_world(geom)
    num_tiles = lit(2.0 ** max(zooms))
    tile = point(
        tile_index(world["x"] * num_tiles, num_tiles),
        tile_index(world["y"] * num_tiles, num_tiles),
    )
    return when(geom.isNotNull(), tile)


def ancestor_tile(tile: Column, zoom: Column, zooms: Sequence[int] = ZOOMS) -> Column:
    """Return the tile at ``zoom`` that contains the given max-zoom tile."""
    x, y = (call_function("shiftright", tile[axis], max(zooms) - zoom) for axis in "xy")
    return when(tile.isNotNull(), point(x, y))


def tile_points(
    points: DataFrame, zooms: Sequence[int] = ZOOMS, buffer: int = 0
) -> DataFrame:
    """Assign points to tiles at every zoom level, with tile-local coordinates ``px``, ``py``."""
    tiled = _explode_zooms(points.withColumn("geom", to_world(col("geom"))), zooms)
    num_tiles = col("_side")
    margin = buffer / EXTENT
    for axis in "xy":
        position = col(f"geom.{axis}") * num_tiles
        if buffer:
            tile_range = tile_index(position - margin, num_tiles), tile_index(
                position + margin, num_tiles
            )
            tile = explode(sequence(*tile_range))
        else:
            tile = tile_index(position, num_tiles)
        local_coord = floor((position - col(f"tile_{axis}")) * EXTENT + 0.5).try_cast(
            "int"
        )
        tiled = tiled.withColumn(f"tile_{axis}", tile).withColumn(
            f"p{axis}", local_coord
        )
    return tiled.select(*TILE_KEY, "px", "py", *points.drop("geom").columns)


def tile_lines(
    lines: DataFrame,
    key: str,
    zooms: Sequence[int] = ZOOMS,
    buffer: int = 0,
    by_place: bool = False,
) -> DataFrame:
    """Clip lines to tiles, returning ``clipped_length`` and ``pieces`` per line and tile.

    Zero-length intersections are dropped. Each segment is clipped to tile columns and then to tile
    rows, so the cost scales with the tiles it crosses rather than the tiles in its bounding box.
    With ``by_place``, the output is spatially partitioned, at the cost of an extra pass over the
    lines.
    """
    # Repartition before exploding so that the later aggregation needs no shuffle. Set the partition
    # count explicitly, or Spark would size the partitions from the small pre-explode input.
    num_partitions = task_count(lines.sparkSession)
    partitioned = (
        _repartition_by_location(lines, key, num_partitions)
        if by_place
        else lines.repartition(num_partitions, key)
    )
    attributes = partitioned.drop("geom").columns
    margin = buffer / EXTENT
    projected = partitioned.withColumn("geom", transform("geom", to_world))
    indexed_segment = posexplode(line_segments(col("geom"))).alias(
        "_number", "_segment"
    )
    nonzero_segments = projected.select(*attributes, indexed_segment).filter(
        "_segment.a != _segment.b"
    )
    segments = _explode_zooms(nonzero_segments, zooms).selectExpr(
        "* except (_segment)",
        *[
            f"_segment.{end}.{axis} * _side as _{end}{axis}"
            for end in "ab"
            for axis in "xy"
        ],
        "0d as _enter",
        "1d as _leave",
    )

    def to_local_point(fraction_col: str) -> Column:
        x, y = (
            lerp(*_segment_endpoints(axis), col(fraction_col)) - col(f"tile_{axis}")
            for axis in "xy"
        )
        return point(
            *[clamp(offset, 0 - margin, 1 + margin) * EXTENT for offset in (x, y)]
        )

    length = (
        expr("_leave - _enter") * norm(expr("_bx - _ax"), expr("_by - _ay")) * EXTENT
    )
    clipped_segment = struct(
        "_number",
        to_local_point("_enter").alias("a"),
        to_local_point("_leave").alias("b"),
    )
    return (
        _cut(_cut(segments, "x", margin), "y", margin)
        .withColumns({"_length": length, "_stretch": clipped_segment})
        .groupBy(*TILE_KEY, *attributes)
        .agg(
            F.sum("_length").alias("clipped_length"),
            sort_array(collect_list("_stretch")).alias("pieces"),
        )
        .withColumn("pieces", _merge_segments(col("pieces")))
        .drop("_strip", "_row")
    )


def _repartition_by_location(
    lines: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Range-partition lines by their first vertex's strip and row, adding ``key`` to limit skew."""
    start_tile = max_zoom_tile(get("geom", 0))
    spatial_keys = {
        "_strip": floor(start_tile["x"] / _TILES_PER_STRIP),
        "_row": start_tile["y"].cast("long"),
    }
    return lines.withColumns(spatial_keys).repartitionByRange(
        num_partitions, *spatial_keys, key
    )


def _segment_endpoints(axis: str) -> tuple[Column, Column]:
    """Return the segment's start and end coordinates on one axis, measured in tiles."""
    return col(f"_a{axis}"), col(f"_b{axis}")


def _cut(segments: DataFrame, axis: str, margin: float) -> DataFrame:
    """Clip segments at the tile boundaries of one axis using Liang-Barsky clipping (1984).

    ``_enter`` and ``_leave`` bound the clipped interval as fractions of the original segment.
    """
    enter = col("_enter")
    leave = col("_leave")
    tile = col(f"tile_{axis}")
    start, end = _segment_endpoints(axis)
    endpoints = lerp(start, end, enter), lerp(start, end, leave)
    first_tile = greatest(floor(least(*endpoints) - margin), lit(0))
    last_tile = floor(least(greatest(*endpoints) + margin, col("_side") - 1))
    num_tiles = greatest(last_tile - first_tile + 1, lit(0)).cast("int")
    # Equivalent to exploding a sequence, but generates much less code.
    tile_offsets = posexplode(array_repeat(first_tile, num_tiles)).alias(
        "_step", "_first"
    )
    candidates = segments.select("*", tile_offsets).selectExpr(
        "* except (_step, _first)", f"int(_first + _step) as tile_{axis}"
    )

    # Both fractions are null for a segment parallel to the boundaries, so it is left unclipped.
    edge_fractions = [
        try_divide(tile + edge - start, end - start) for edge in (-margin, 1 + margin)
    ]
    clipped_interval = {
        "_enter": greatest(enter, least(*edge_fractions)),
        "_leave": least(leave, greatest(*edge_fractions)),
    }
    return candidates.withColumns(clipped_interval).filter(leave > enter)


def _merge_segments(segments: Column) -> Column:
    """Merge ordered, contiguous segments into polylines, starting a new polyline at each gap."""
    count = size(segments)
    start_points = segments["a"]
    end_points = segments["b"]
    start_indices = F.filter(
        sequence(lit(0), count - 1),
        lambda index: ~segments[index]["a"].eqNullSafe(get(segments, index - 1)["b"]),
    )

    def build_polyline(start: Column, stop: Column) -> Column:
        contiguous_segments = F.slice(
            segments, start + 1, coalesce(stop, count) - start
        )
        return concat(array(segments[start]["a"]), contiguous_segments["b"])

    is_contiguous = F.slice(start_points, 2, count) == F.slice(end_points, 1, count - 1)
    single_polyline = array(concat(F.slice(start_points, 1, 1), end_points))
    return when(is_contiguous, single_polyline).otherwise(
        zip_with(start_indices, F.slice(start_indices, 2, count), build_polyline)
    )

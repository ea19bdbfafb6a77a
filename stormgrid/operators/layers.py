"""Layer-level operations. A layer is a DataFrame with a point or line column ``geom``.

Every function that rebuilds ``geom`` reapplies its geometry type and SRID metadata, because tile
servers silently skip a layer that lacks them.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit, struct, transform, when
from pyspark.sql.types import ArrayType

from stormgrid.functions import geometry, projection
from stormgrid.functions.geometry import Box, point, with_geometry_type
from stormgrid.functions.simplify import simplify_line
from stormgrid.operators.joins import fan_out, union_all
from stormgrid.schemas import WGS84, BBOX_COLUMN, WEB_MERCATOR

_PROJECTIONS = {
    (WGS84, WEB_MERCATOR): projection.to_metres,
    (WEB_MERCATOR, WGS84): projection.to_degrees,
}


def geometry_type(layer: DataFrame) -> str:
    """Infer the geometry type from the data type of ``geom``, ignoring its metadata."""
    return (
        "LineString"
        if isinstance(layer.schema["geom"].dataType, ArrayType)
        else "Point"
    )


def get_srid(layer: DataFrame) -> int:
    """Return the SRID from the ``geom`` metadata, defaulting to WGS84."""
    return layer.schema["geom"].metadata.get("srid", WGS84)


def get_vertices(layer: DataFrame) -> Column:
    """Return each feature's vertices as an ordered array; a point has a single vertex."""
    return array("geom") if geometry_type(layer) == "Point" else col("geom")


def bounding_box(layer: DataFrame) -> Box:
    bbox_fn = (
        geometry.point_box if geometry_type(layer) == "Point" else geometry.line_box
    )
    return bbox_fn(col("geom"))


def spatial_sort_order(layer: DataFrame, strip_width: float = 0.1) -> list[Column]:
    """Return sort keys that cluster nearby features, so file statistics enable data skipping."""
    first_vertex = get_vertices(layer)[0]
    return [floor(first_vertex["x"] / strip_width), first_vertex["y"]]


def with_bbox_column(layer: DataFrame) -> DataFrame:
    """Add or refresh a line layer's bounding box column, since array filters are not pushed down.

    Point layers do not need one and are returned unchanged.
    """
    if geometry_type(layer) == "Point":
        return layer
    return layer.withColumn(BBOX_COLUMN, struct(*bounding_box(layer).columns()))


def with_geometry(
    rows: DataFrame, geom: Column, geom_type: str, srid: int = WGS84
) -> DataFrame:
    """Set ``geom`` as the last column, with geometry type and SRID metadata."""
    return rows.select(
        *rows.drop("geom").columns, with_geometry_type(geom, geom_type, srid)
    )


def set_geometry_metadata(
    layer: DataFrame, geom_type: str, srid: int = WGS84
) -> DataFrame:
    """Set type and SRID metadata without reprojecting. Raises ``TypeError`` on a type mismatch."""
    if geometry_type(layer) != geom_type:
        raise TypeError(f"geom holds a {geometry_type(layer)}, not a {geom_type}")
    return with_geometry(layer, col("geom"), geom_type, srid)


def select_attributes(layer: DataFrame, *columns: str) -> DataFrame:
    """Drop the geometry and select ``columns``, or all remaining columns if none are given."""
    return layer.drop("geom").select(*columns or "*")


def with_lon_lat(points: DataFrame) -> DataFrame:
    """Replace ``geom`` with ``lon`` and ``lat`` columns at the same position."""
    coordinates = [col("geom.x").alias("lon"), col("geom.y").alias("lat")]
    geom_index = points.columns.index("geom")
    return points.select(
        *points.columns[:geom_index], *coordinates, *points.columns[geom_index + 1 :]
    )


def make_points(
    rows: DataFrame, lon_col: str = "lon", lat_col: str = "lat"
) -> DataFrame:
    """Convert two coordinate columns to a point, which is null if either coordinate is null."""
    x, y = col(lon_col), col(lat_col)
    geom = when(x.isNotNull() & y.isNotNull(), point(x, y))
    return with_geometry(rows, geom, "Point").drop(lon_col, lat_col)


def make_lines(rows: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Convert two point columns to a two-vertex line."""
    return with_geometry(rows, array(start_col, end_col), "LineString").drop(
        start_col, end_col
    )


def _transform_vertices(
    layer: DataFrame, vertex_fn: Callable[[Column], Column], srid: int
) -> DataFrame:
    geom_type = geometry_type(layer)
    geom = (
        vertex_fn(col("geom")) if geom_type == "Point" else transform("geom", vertex_fn)
    )
    return with_geometry(layer, geom, geom_type, srid)


def translate_layer(
    layer: DataFrame, dx: Column | float, dy: Column | float
) -> DataFrame:
    """Translate every feature by ``dx`` and ``dy``, which may vary per row."""
    return _transform_vertices(
        layer, lambda vertex: point(vertex["x"] + dx, vertex["y"] + dy), get_srid(layer)
    )


def snap_to_grid(layer: DataFrame, cell_size: float) -> DataFrame:
    """Snap every vertex to the nearest node of a square grid."""

    def snap_vertex(vertex: Column) -> Column:
        return point(
            geometry.snap(vertex["x"], cell_size), geometry.snap(vertex["y"], cell_size)
        )

    return _transform_vertices(layer, snap_vertex, get_srid(layer))


def reproject_layer(layer: DataFrame, target_srid: int) -> DataFrame:
    """Reproject between WGS84 degrees (SRID 4326) and Web Mercator metres (SRID 3857)."""
    if get_srid(layer) == target_srid:
        return layer
    if (get_srid(layer), target_srid) not in _PROJECTIONS:
        raise ValueError(
            f"cannot convert from SRID {get_srid(layer)} to SRID {target_srid}"
        )
    return _transform_vertices(
        layer, _PROJECTIONS[get_srid(layer), target_srid], target_srid
    )


def simplify_lines(lines: DataFrame, tolerance: float) -> DataFrame:
    """Simplify lines within ``tolerance``, keeping endpoints and adding no self-intersections."""
    return with_geometry(
        lines, simplify_line(col("geom"), tolerance), "LineString", get_srid(lines)
    )


def points_along_lines(lines: DataFrame, count: int) -> DataFrame:
    """Interpolate ``count`` points, numbered by ``k``, that divide each line into equal lengths."""
    line, lengths = col("geom"), col("_lengths")
    with_lengths = lines.withColumn("_lengths", geometry.segment_lengths(line))
    with_lengths = with_lengths.withColumn("_whole", geometry.total_length(lengths))
    location = geometry.locate_along(lengths, col("_whole") * col("k") / (count + 1))
    with_locations = fan_out(with_lengths, count).withColumn("_place", location)
    geom = geometry.point_at(line, lengths, col("_place"))
    return with_geometry(with_locations, geom, "Point", get_srid(lines)).drop(
        "_lengths", "_whole", "_place"
    )


def filter_bbox(layer: DataFrame, bbox: Box) -> DataFrame:
    """Return the features whose bounding box intersects ``bbox``.

    The filter is pushed down to the scan for points, and for lines with a stored bounding box.
    """
    bbox = Box(*bbox)
    if BBOX_COLUMN in layer.columns:
        stored_bbox = Box(*(col(BBOX_COLUMN)[field] for field in Box._fields))
        layer = layer.filter(stored_bbox.xmin.isNull() | stored_bbox.meets(bbox))
    return layer.filter(bounding_box(layer).meets(bbox))


def build_layer_catalog(layers: Mapping[str, DataFrame]) -> DataFrame:
    """Return each layer's geometry type and SRID metadata, feature count and extent.

    Layers without type or SRID metadata are still listed, with nulls in those columns.
    """

    def summarize_layer(name: str, layer: DataFrame) -> DataFrame:
        metadata = layer.schema["geom"].metadata
        bbox = bounding_box(layer)
        return layer.agg(
            lit(name).alias("layer"),
            lit(metadata.get("geometry_type")).cast("string").alias("geometry_type"),
            lit(metadata.get("srid")).cast("int").alias("srid"),
            F.count("*").alias("features"),
            *Box(
                F.min(bbox.xmin), F.min(bbox.ymin), F.max(bbox.xmax), F.max(bbox.ymax)
            ).columns(),
        )

    return union_all(summarize_layer(name, layer) for name, layer in layers.items())

"""Parse raw GeoJSON and Esri JSON geometries.

Both formats are normalized to ``geometry_type``, using GeoJSON type names, and ``parts``, with one
array of points per line or ring. Only the first two coordinates of each position are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, forall, get, transform, when

from stormgrid.functions.geometry import point
from stormgrid.functions.json_values import (
    OBJECT_TYPE,
    to_numeric_array,
    is_present,
    get_variant_field,
)
from stormgrid.functions.projection import to_degrees

GEOJSON_GEOMETRY = "struct<type: string, coordinates: variant>"


def geojson_point(geometry: Column) -> Column:
    """Return a GeoJSON Point's coordinates as a numeric array, or null for other geometry types."""
    return when(
        geometry["type"] == "Point", to_numeric_array(geometry["coordinates"], depth=1)
    )


def position_to_point(position: Column) -> Column:
    """Convert a position array to a point, or return null if x or y is missing."""
    x, y = get(position, 0), get(position, 1)
    return when(x.isNotNull() & y.isNotNull(), point(x, y))


def with_geojson_geometry(rows: DataFrame) -> DataFrame:
    """Add ``geometry_type`` and ``parts`` parsed from the GeoJSON ``geometry`` column.

    ``parts`` is empty for empty coordinates, and null for malformed coordinates or types nested
    more deeply than a Polygon.
    """
    geometry_type = col("geometry.type")
    coordinates = col("geometry.coordinates")
    is_point = geometry_type == "Point"
    is_single_part = geometry_type.isin("MultiPoint", "LineString")
    is_empty = get_variant_field(coordinates, "$[0]").isNull()
    is_nested = geometry_type.isin("MultiLineString", "Polygon") | (
        is_empty & (is_point | is_single_part)
    )
    positions = (
        when(is_nested, to_numeric_array(coordinates, depth=3))
        .when(is_single_part, array(to_numeric_array(coordinates, depth=2)))
        .when(is_point, array(array(to_numeric_array(coordinates, depth=1))))
    )
    return _with_parts(rows.withColumn("geometry_type", geometry_type), positions)


def with_esri_geometry(rows: DataFrame) -> DataFrame:
    """Add ``geometry_type`` and ``parts`` parsed from the Esri JSON ``geometry`` column.

    Coordinates are converted to degrees where ``in_metres`` is true. The type is inferred from the
    object's keys and is ``unsupported`` if none are recognized.
    """
    geometry = col("geometry")
    fields = col("_shape")
    geometry_type = col("geometry_type")
    x, y, paths, rings = (fields[name] for name in ("x", "y", "paths", "rings"))
    is_single_path = (
        get_variant_field(paths, "$[0]").isNotNull()
        & get_variant_field(paths, "$[1]").isNull()
    )
    inferred_type = (
        when(x.isNotNull(), "Point")
        .when(is_single_path, "LineString")
        .when(paths.isNotNull(), "MultiLineString")
        .when(rings.isNotNull(), "Polygon")
        .when(is_present(geometry), "unsupported")
    )
    point_position = array(to_numeric_array(x, depth=0), to_numeric_array(y, depth=0))
    positions = when(geometry_type == "Point", array(array(point_position))).otherwise(
        to_numeric_array(coalesce(paths, rings), depth=3)
    )
    with_fields = rows.withColumn(
        "_shape", get_variant_field(geometry, "$", OBJECT_TYPE)
    )
    parsed = _with_parts(
        with_fields.withColumn("geometry_type", inferred_type), positions
    ).drop("_shape")
    parts_in_degrees = transform("parts", lambda part: transform(part, to_degrees))
    return parsed.withColumn(
        "parts", when(col("in_metres"), parts_in_degrees).otherwise(col("parts"))
    )


def _with_parts(rows: DataFrame, positions: Column) -> DataFrame:
    """Add ``parts`` from nested position arrays, setting it to null if any position is invalid."""
    points = transform(positions, lambda part: transform(part, position_to_point))
    all_valid = forall(
        "parts", lambda part: forall(part, lambda vertex: vertex.isNotNull())
    )
    return rows.withColumn("parts", points).withColumn(
        "parts", when(all_valid, col("parts"))
    )

"""Spherical Web Mercator projection and map tile coordinates."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan, cos, floor, lit, ln, radians, sinh, tan

from stormgrid.functions.geometry import clamp, point

EARTH_RADIUS = 6378137.0
LATITUDE_LIMIT = 85.0511


def _mercator_y(latitude: Column) -> Column:
    angle = radians(clamp(latitude, -LATITUDE_LIMIT, LATITUDE_LIMIT))
    return ln(tan(angle) + 1 / cos(angle))


def to_metres(degrees: Column) -> Column:
    return point(
        radians(degrees["x"]) * EARTH_RADIUS, _mercator_y(degrees["y"]) * EARTH_RADIUS
    )


def to_degrees(metres: Column) -> Column:
    return point(
        F.degrees(metres["x"] / EARTH_RADIUS),
        F.degrees(atan(sinh(metres["y"] / EARTH_RADIUS))),
    )


def to_world(degrees: Column) -> Column:
    """Project a point to normalized world coordinates, from (0, 0) in the north-west to (1, 1)."""
    return point(
        (degrees["x"] + 180) / 360, (1 - _mercator_y(degrees["y"]) / math.pi) / 2
    )


def tiles_per_side(zoom: Column) -> Column:
    return F.pow(lit(2.0), zoom)


def tile_index(position: Column, grid_size: Column) -> Column:
    """Return the tile column or row for a position in tile units, clamped to the tile grid."""
    return floor(clamp(position, 0.0, grid_size - 1)).cast("int")

"""Planar geometry on plain columns: a point is ``struct<x, y>`` and a line an array of points."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    arrays_zip,
    greatest,
    hypot,
    least,
    lit,
    rint,
    sequence,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from stormgrid.schemas import WGS84

# Segments per node at each level of the segment index, outermost level first.
_SECTION_SIZES = (128, 8)


class Box(NamedTuple):
    """An axis-aligned bounding box whose bounds are numbers or columns."""

    xmin: Column | float
    ymin: Column | float
    xmax: Column | float
    ymax: Column | float

    def meets(self, other: Box) -> Column:
        """Check whether the two boxes intersect, boundaries included."""
        return (
            (self.xmin <= other.xmax)
            & (self.xmax >= other.xmin)
            & (self.ymin <= other.ymax)
            & (self.ymax >= other.ymin)
        )

    def columns(self) -> list[Column]:
        return [lit(bound).alias(name) for name, bound in self._asdict().items()]


def point(x: Column, y: Column) -> Column:
    return struct(x.alias("x"), y.alias("y"))


def with_geometry_type(geom: Column, geometry_type: str, srid: int = WGS84) -> Column:
    """Alias the column as ``geom`` and attach geometry metadata, which any computation drops."""
    return geom.alias("geom", metadata={"geometry_type": geometry_type, "srid": srid})


def point_box(at: Column) -> Box:
    return Box(at["x"], at["y"], at["x"], at["y"])


def line_box(line: Column) -> Box:
    xs, ys = line["x"], line["y"]
    return Box(array_min(xs), array_min(ys), array_max(xs), array_max(ys))


def grid_index(coordinate: Column, size: float) -> Column:
    """Return the index of the nearest grid line, rounding half to even."""
    return rint(coordinate / size).cast("long")


def snap(coordinate: Column, size: float) -> Column:
    """Snap to the nearest multiple of ``size``. Adding 0.0 normalizes negative zero."""
    return rint(coordinate / size) * size + 0.0


def norm(dx: Column, dy: Column) -> Column:
    return sqrt(dx * dx + dy * dy)


def distance(a: Column, b: Column) -> Column:
    return norm(a["x"] - b["x"], a["y"] - b["y"])


def distance_to_box(at: Column, box: Box) -> Column:
    """Return the distance from a point to the box, or 0 if the point is inside it."""
    x, y, zero = at["x"], at["y"], lit(0.0)
    return norm(
        greatest(box.xmin - x, x - box.xmax, zero),
        greatest(box.ymin - y, y - box.ymax, zero),
    )


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to ``[low, high]``. A null becomes the lower bound."""
    return least(greatest(value, lit(low)), lit(high))


def lerp(start: Column, end: Column, fraction: Column) -> Column:
    """Interpolate linearly from ``start`` to ``end``; exact when ``fraction`` is 0 or 1."""
    return when(fraction == 1, end).otherwise(start + fraction * (end - start))


def line_segments(line: Column) -> Column:
    """Return the line's segments as an array of ``struct<a, b>``."""
    count = F.size(line) - 1
    return arrays_zip(
        F.slice(line, 1, count).alias("a"), F.slice(line, 2, count).alias("b")
    )


def build_segment_index(line: Column, sizes: Sequence[int] = _SECTION_SIZES) -> Column:
    """Build a bounding box hierarchy over the line's segments for ``distance_to_line``."""

    def build_leaf(segment: Column) -> Column:
        a, b = segment["a"], segment["b"]
        deltas = [(b[axis] - a[axis]).alias(f"d{axis}") for axis in "xy"]
        return struct(a["x"].alias("x"), a["y"].alias("y"), *deltas)

    def build_node(vertices: Column) -> Column:
        children = build_segment_index(vertices, sizes[1:]).alias("parts")
        return struct(
            *line_box(vertices).columns(), vertices[0].alias("start"), children
        )

    if not sizes:
        return transform(line_segments(line), build_leaf)
    starts = sequence(lit(1), F.size(line) - 1, lit(sizes[0]))
    return transform(
        transform(starts, lambda at: F.slice(line, at, sizes[0] + 1)), build_node
    )


def distance_to_line(
    at: Column, segment_index: Column, near_enough: float = 0.0
) -> Column:
    """Return the minimum distance from a point to an indexed line.

    The search stops early once it finds a distance of at most ``near_enough``, which may not be
    the minimum. A node is pruned if its bounding box is no closer than the best distance so far.
    """

    def distance_to_segment(segment: Column) -> Column:
        dx = segment["dx"]
        dy = segment["dy"]
        px = at["x"] - segment["x"]
        py = at["y"] - segment["y"]
        fraction = clamp(try_divide(px * dx + py * dy, dx * dx + dy * dy), 0.0, 1.0)
        return hypot(px - fraction * dx, py - fraction * dy)

    def search(nodes: Column, best: Column, depth: int) -> Column:
        if depth == 0:
            return least(best, array_min(transform(nodes, distance_to_segment)))

        def visit(best: Column, node: Column) -> Column:
            box_distance = distance_to_box(
                at, Box(*[node[bound] for bound in Box._fields])
            )
            should_descend = (best > near_enough) & (box_distance < best)
            return when(
                should_descend, search(node["parts"], best, depth - 1)
            ).otherwise(best)

        start_distances = transform(nodes["start"], lambda start: distance(at, start))
        return aggregate(nodes, least(best, array_min(start_distances)), visit)

    return search(segment_index, lit(math.inf), len(_SECTION_SIZES))


def segment_lengths(line: Column) -> Column:
    return transform(
        line_segments(line), lambda segment: distance(segment["a"], segment["b"])
    )


def total_length(lengths: Column) -> Column:
    return aggregate(lengths, lit(0.0), lambda total, length: total + length)


def locate_along(lengths: Column, distance_along: Column) -> Column:
    """Convert a distance along a line to a segment index (``passed``) and offset (``left``)."""

    def make_location(index: Column, offset: Column) -> Column:
        return struct(index.alias("passed"), offset.alias("left"))

    def advance(acc: Column, _: Column) -> Column:
        index, offset = acc["passed"], acc["left"]
        next_location = make_location(index + 1, offset - lengths[index])
        return when(offset > lengths[index], next_location).otherwise(acc)

    # Iterate n - 1 times for n segments, so rounding error cannot advance past the last one.
    return aggregate(
        F.slice(lengths, 2, F.size(lengths)),
        make_location(lit(0), distance_along),
        advance,
    )


def point_at(line: Column, lengths: Column, location: Column) -> Column:
    """Interpolate the point on the line at a location returned by ``locate_along``."""
    index = location["passed"]
    fraction = clamp(try_divide(location["left"], lengths[index]), 0.0, 1.0)
    return point(
        *[lerp(line[index][axis], line[index + 1][axis], fraction) for axis in "xy"]
    )

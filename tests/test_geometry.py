"""Tests for planar geometry against recursive and brute-force reference implementations."""

from __future__ import annotations

import math
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from stormgrid.functions.geometry import distance_to_line, build_segment_index
from stormgrid.functions.simplify import simplify_line
from stormgrid.operators import layers
from stormgrid.operators.joins import fan_out
from stormgrid.operators.redaction import GRID_SIZE, LINE_TOLERANCE
from stormgrid.plans.network import assets
from stormgrid.schemas import WGS84, DEVICES, FEEDERS, WEB_MERCATOR
from stormgrid.sources.warehouse import read_table
from tests.awkward_tables import LINES
from tests.support import (
    assert_same_rows,
    column,
    make_device,
    make_feeder,
    make_df,
    collect_by_key,
    line,
    point,
    within_memory,
)


def distance_to_segment(p: complex, a: complex, b: complex) -> float:
    direction, offset = b - a, p - a
    length_sq = direction.real * direction.real + direction.imag * direction.imag
    projection = (
        (offset.real * direction.real + offset.imag * direction.imag) / length_sq
        if length_sq
        else 0
    )
    return abs(offset - min(1, max(0, projection)) * direction)


def segments_intersect(a: complex, b: complex, c: complex, d: complex) -> bool:
    def orientation(p: complex, q: complex, r: complex) -> float:
        return (q - p).real * (r - p).imag - (q - p).imag * (r - p).real

    return (
        orientation(a, b, c) * orientation(a, b, d) < 0
        and orientation(c, d, a) * orientation(c, d, b) < 0
    )


def get_retained_vertex_indices(
    vertices: list[complex], first: int, last: int
) -> list[int]:
    """Return the indices of the interior vertices retained when simplifying one span."""
    a, b = vertices[first], vertices[last]
    distances = {
        i: distance_to_segment(vertices[i], a, b) for i in range(first + 1, last)
    }
    other_segments = [*pairwise(vertices[: first + 1]), *pairwise(vertices[last:])]
    if not distances:
        return []
    if max(distances.values()) <= LINE_TOLERANCE and not any(
        segments_intersect(a, b, *segment) for segment in other_segments
    ):
        return []
    pivot = max(distances, key=distances.get)
    return [
        *get_retained_vertex_indices(vertices, first, pivot),
        pivot,
        *get_retained_vertex_indices(vertices, pivot, last),
    ]


def as_line(vertices: list[complex]) -> list[dict]:
    return line(*[(vertex.real, vertex.imag) for vertex in vertices])


def simplify_lines(spark, lines: list[list[dict]]) -> list[list[dict]]:
    rows = [make_feeder(str(i), geom=geom) for i, geom in enumerate(lines)]
    result = layers.simplify_lines(
        make_df(spark, FEEDERS, rows).coalesce(1), LINE_TOLERANCE
    )
    return list(column(result, "feeder_id", "geom").values())


# A coarse grid often produces distance ties and touching, overlapping or crossing segments.
GRID_COORDINATES = st.integers(0, 8).map(lambda steps: steps / 2**13)
GRID_POLYLINES = st.lists(
    st.builds(complex, GRID_COORDINATES, GRID_COORDINATES), min_size=2, max_size=14
)


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(GRID_POLYLINES, min_size=30, max_size=60))
def test_simplification_matches_recursive_reference(spark, lines):
    retained_indices = [
        [0, *get_retained_vertex_indices(vertices, 0, len(vertices) - 1), -1]
        for vertices in lines
    ]
    expected = [
        as_line([vertices[i] for i in indices])
        for vertices, indices in zip(lines, retained_indices)
    ]
    assert simplify_lines(spark, list(map(as_line, lines))) == expected


def test_simplification_avoids_self_intersection(spark):
    hook = LINES["hook"]
    assert simplify_lines(spark, [hook, hook[:3]]) == [hook, [hook[0], hook[2]]]


def test_simplifying_long_lines_uses_bounded_memory(monkeypatch):
    def make_l_shaped_lines(step: int) -> pa.Array:
        offsets = range(0, 1_001, step)
        polylines = [
            line(*[(n + min(k, 500), max(k - 500, 0)) for k in offsets])
            for n in range(7)
        ]
        return pa.concat_arrays([pa.array([*polylines, None, []])] * 150)

    monkeypatch.setattr(F, "arrow_udf", lambda _: lambda function: function)
    lines = make_l_shaped_lines(step=1)
    with within_memory(megabytes=20):
        result = simplify_line(lines, LINE_TOLERANCE)
    assert result.equals(make_l_shaped_lines(step=500))


def test_distance_to_long_line_matches_nearest_segment_distance(spark):
    rng = random.Random(1)
    spiral = [i * complex(math.cos(i / 20), math.sin(i / 20)) for i in range(700)]
    spiral[300:300] = [spiral[300]] * 20
    points = [
        complex(rng.uniform(-900, 900), rng.uniform(-900, 900)) for _ in range(150)
    ]
    rows = [make_device(str(p), geom=as_line([p])[0]) for p in points]
    feeder_df = make_df(spark, FEEDERS, [make_feeder("F", geom=as_line(spiral))])
    distances_df = (
        make_df(spark, DEVICES, rows)
        .withColumn(
            "sections", feeder_df.select(build_segment_index(col("geom"))).scalar()
        )
        .withColumn("apart", distance_to_line(col("geom"), col("sections")))
    )

    expected = {
        str(p): min(distance_to_segment(p, *segment) for segment in pairwise(spiral))
        for p in points
    }
    assert column(distances_df, "device_id", "apart") == pytest.approx(expected)


def test_snap_to_grid_rounds_half_to_even_and_is_idempotent(spark):
    midpoint_devices = [
        make_device(str(n), geom=point(n / 1000, -n / 1000)) for n in (1, 3, 5)
    ]
    snapped_df = layers.snap_to_grid(
        make_df(spark, DEVICES, midpoint_devices), GRID_SIZE
    )
    expected = {"1": point(0, 0), "3": point(0.004, -0.004), "5": point(0.004, -0.004)}
    assert column(snapped_df, "device_id", "geom") == expected
    assert (
        column(layers.snap_to_grid(snapped_df, GRID_SIZE), "device_id", "geom")
        == expected
    )


def test_web_mercator_reprojection_round_trips(spark, sample):
    feeders = read_table(spark, sample, FEEDERS)
    projected_df = layers.reproject_layer(feeders, WEB_MERCATOR)
    assert layers.get_srid(projected_df) == WEB_MERCATOR
    assert_same_rows(
        layers.reproject_layer(projected_df, WGS84), feeders, tolerance=1e-9
    )
    with pytest.raises(ValueError, match="SRID 2276"):
        layers.reproject_layer(feeders, 2276)


@pytest.mark.parametrize(
    "job", [assets.service_drop_lines, assets.shift_feeders_to_substations]
)
def test_computed_lines_have_geometry_metadata(spark, empty, job):
    metadata = job(spark, empty).schema["geom"].metadata
    assert metadata == {"geometry_type": "LineString", "srid": 4326}


def test_catalog_lists_untyped_layers_and_geometry_type_is_validated(spark):
    untyped_df = spark.createDataFrame(
        [(point(1, 2),)], "geom struct<x: double, y: double>"
    )
    layers_by_name = {
        "untyped": untyped_df,
        "typed": layers.set_geometry_metadata(untyped_df, "Point"),
    }
    catalog = collect_by_key(layers.build_layer_catalog(layers_by_name), "layer")
    assert [(row["geometry_type"], row["srid"]) for row in catalog.values()] == [
        (None, None),
        ("Point", 4326),
    ]
    assert column(layers.build_layer_catalog(layers_by_name), "layer", "features") == {
        "untyped": 1,
        "typed": 1,
    }
    with pytest.raises(TypeError, match="not a LineString"):
        layers.set_geometry_metadata(untyped_df, "LineString")


def test_select_attributes_excludes_geometry(spark):
    devices = make_df(spark, DEVICES, [])
    assert layers.select_attributes(devices).columns == DEVICES.attributes
    assert layers.select_attributes(devices, "device_type").columns == ["device_type"]


def test_fan_out_rejects_zero_count(spark):
    with pytest.raises(ValueError, match="at least 1"):
        fan_out(spark.range(1), 0)

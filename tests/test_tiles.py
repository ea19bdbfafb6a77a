"""Tests for clipping, buffering and vector tile encoding, using an independent decoder."""

from __future__ import annotations

import math
import tracemalloc
from collections import defaultdict
from collections.abc import Iterator
from datetime import datetime
from itertools import islice, pairwise
from unittest import mock

import pyarrow as pa
import pytest

from stormgrid.functions.vector_tile import TileEncoder, encode_geometries
from stormgrid.operators import tile_archive
from stormgrid.operators.tiling import tile_lines, tile_points
from stormgrid.plans.delivery import tiles, traffic
from stormgrid.schemas import (
    DEVICES,
    FEEDERS,
    FEEDERS_PUBLIC,
    TIMESTAMP,
    OUTAGES_PUBLIC,
)
from tests.support import (
    time_at,
    make_device,
    make_feeder,
    make_df,
    collect_by_key,
    line,
    outage,
    point,
    collect_rows,
    settings,
    within_memory,
    write_tables,
)


def decode_varints(data: Iterator[int]) -> Iterator[int]:
    value = shift = 0
    for byte in data:
        value = value | (byte & 0x7F) << shift
        shift = shift + 7
        if byte < 0x80:
            yield value
            value = shift = 0


def fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message's varint and length-delimited values, keyed by field number."""
    values_by_field = defaultdict(list)
    data = iter(message)
    varints = decode_varints(data)
    for tag, value in zip(varints, varints, strict=True):
        if tag & 7 == 2:
            size, value = value, bytes(islice(data, value))
            assert len(value) == size
        values_by_field[tag >> 3].append(value)
    return values_by_field


def drawn(geometry: bytes) -> list[list[tuple[int, int]]]:
    parts = []
    x = 0
    y = 0
    varints = decode_varints(iter(geometry))
    for command in varints:
        assert command >> 3 > 0
        for _ in range(command >> 3):
            dx, dy = (value >> 1 ^ -(value & 1) for value in islice(varints, 2))
            x, y = x + dx, y + dy
            if command & 7 == 1:
                parts.append([])
            parts[-1].append((x, y))
    return parts


def decode(tile: bytes, table) -> dict[str, tuple[dict, list]]:
    """Decode a vector tile into (properties, geometry) pairs, keyed by feature ID."""
    [layer] = map(fields, fields(tile)[3])
    assert (layer[1], layer[5], layer[15]) == ([table.name.encode()], [4096], [2])
    features = {}
    for feature in map(fields, layer[2]):
        assert feature[3] == [{"Point": 1, "LineString": 2}[table.geometry_type]]
        properties = dict.fromkeys(table.attributes)
        tags = decode_varints(iter(feature[2][0]))
        for key_index, value_index in zip(tags, tags, strict=True):
            name = layer[3][key_index].decode()
            text = fields(layer[4][value_index])[1][0].decode()
            is_timestamp = table.columns[name] == TIMESTAMP
            properties[name] = datetime.fromisoformat(text) if is_timestamp else text
        features[properties[table.key]] = properties, drawn(feature[4][0])
    assert len(features) == len(layer[2])
    return features


def read_tile_bytes(warehouse, *address: object) -> bytes:
    [archive_dir] = warehouse.public_tiles.current(tiles.VECTOR_TILE_FILES).paths
    return tile_archive.read_tile(archive_dir, *address)


def get_tile_address(row: dict) -> tuple[int, int, int]:
    return row["zoom"], row["tile_x"], row["tile_y"]


def to_coordinate_lists(pieces: list[list[dict]]) -> list[list[tuple[float, float]]]:
    return [[(vertex["x"], vertex["y"]) for vertex in piece] for piece in pieces]


def test_archive_matches_outage_and_feeder_tile_tables(spark, data_dir, warehouse):
    layers = {layer.name: layer for layer in (OUTAGES_PUBLIC, FEEDERS_PUBLIC)}
    decoded = {}
    for row in collect_rows(tiles.vector_tile_archive(spark, data_dir, warehouse.root)):
        tile_bytes = read_tile_bytes(warehouse, row["layer"], *get_tile_address(row))
        features = decode(tile_bytes, layers[row["layer"]])
        assert (row["bytes"], row["features"]) == (len(tile_bytes), len(features))
        decoded |= {
            (row["layer"], get_tile_address(row), key): feature
            for key, feature in features.items()
        }

    for row in collect_rows(tiles.outage_tiles(spark, data_dir)):
        properties, geometry = decoded.pop(
            ("outages_public", get_tile_address(row), row["outage_id"])
        )
        assert properties.items() <= row.items() and geometry == [
            [(row["px"], row["py"])]
        ]

    for row in collect_rows(tiles.feeder_tiles(spark, data_dir)):
        properties, geometry = decoded.pop(
            ("feeders_public", get_tile_address(row), row["feeder_id"])
        )
        pieces = to_coordinate_lists(row["pieces"])
        assert properties.items() <= row.items()
        assert all(
            0 <= coord <= 4096
            for piece in pieces
            for vertex in piece
            for coord in vertex
        )
        length = sum(
            math.dist(*segment) for piece in pieces for segment in pairwise(piece)
        )
        assert math.isclose(length, row["clipped_length"], abs_tol=1e-5)
        for part, piece in zip(geometry, pieces, strict=True):
            assert len(part) > 1 and all(a != b for a, b in pairwise(part))
            assert all(min(math.dist(a, b) for b in part) < 1 for a in piece)
    assert not decoded


def test_line_is_split_when_it_reenters_tile_at_different_point(spark):
    def clip_to_tiles(*vertices: tuple[int, int]) -> dict:
        lines_df = make_df(spark, FEEDERS, [make_feeder("F", geom=line(*vertices))])
        clipped_rows = collect_rows(tile_lines(lines_df, "feeder_id", zooms=[1]))
        return {
            get_tile_address(row): to_coordinate_lists(row["pieces"])
            for row in clipped_rows
        }

    assert clip_to_tiles((-90, 0), (90, 0), (-45, 0), (-135, 0)) == {
        (1, 0, 1): [[(2048, 0), (4096, 0), (3072, 0), (1024, 0)]],
        (1, 1, 1): [[(0, 0), (2048, 0), (0, 0)]],
    }
    exit_piece, reentry_piece = clip_to_tiles(
        (-90, 0), (90, 0), (90, -30), (-45, -30), (-135, -30)
    )[1, 0, 1]
    assert exit_piece == [(2048, 0), (4096, 0)] and [x for x, _ in reentry_piece] == [
        4096,
        3072,
        1024,
    ]


def test_buffer_extends_into_adjacent_tiles(spark):
    crossing_line_df = make_df(
        spark, FEEDERS, [make_feeder("F", geom=line((-90, 0), (90, 0)))]
    )
    clipped_rows = collect_rows(
        tile_lines(crossing_line_df, "feeder_id", zooms=[1], buffer=64)
    )
    assert {
        get_tile_address(row): to_coordinate_lists(row["pieces"])
        for row in clipped_rows
    } == {
        (1, 0, 0): [[(2048, 4096), (4160, 4096)]],
        (1, 1, 0): [[(-64, 4096), (2048, 4096)]],
        (1, 0, 1): [[(2048, 0), (4160, 0)]],
        (1, 1, 1): [[(-64, 0), (2048, 0)]],
    }
    boundary_point_df = make_df(spark, DEVICES, [make_device("D", geom=point(90, 0))])
    point_rows = collect_rows(tile_points(boundary_point_df, zooms=[1], buffer=64))
    coords_by_tile = {
        get_tile_address(row): (row["px"], row["py"]) for row in point_rows
    }
    assert coords_by_tile == {(1, 1, 0): (2048, 4096), (1, 1, 1): (2048, 0)}


def test_dense_tile_produces_one_row_and_one_file_with_all_features(
    spark, tmp_path, warehouse, monkeypatch
):
    colocated_outages = [
        outage(str(n), cause_category=[None, "é", "1"][n % 3]) for n in range(200)
    ]
    input_dir = write_tables(
        tmp_path, outages=[*colocated_outages, outage("far", geom=point(100, 0))]
    )

    def build_and_decode_tiles() -> dict:
        archive_df = tiles.vector_tile_archive(spark, input_dir, warehouse.root)
        rows_by_x = collect_by_key(archive_df.filter("zoom = 7"), "tile_x")
        encoded_tiles = {
            x: read_tile_bytes(warehouse, "outages_public", 7, x, 64) for x in rows_by_x
        }
        sizes = {x: (row["features"], row["bytes"]) for x, row in rows_by_x.items()}
        assert sizes == {
            64: (200, len(encoded_tiles[64])),
            99: (1, len(encoded_tiles[99])),
        }
        return {
            x: decode(tile_bytes, OUTAGES_PUBLIC)
            for x, tile_bytes in encoded_tiles.items()
        }

    single_task_tiles = build_and_decode_tiles()
    monkeypatch.setattr(tile_archive, "FEATURES_PER_TASK", 30)
    assert (
        max(
            row["features"]
            for row in collect_rows(tiles.vector_tile_parts(spark, input_dir))
        )
        < 60
    )
    assert (
        build_and_decode_tiles() == single_task_tiles
        and len(single_task_tiles[64]) == 200
    )
    assert read_tile_bytes(warehouse, "outages_public", 7, 0, 0) == b""


def test_transfer_volume_counts_tile_per_request_and_once_per_refresh(
    spark, tmp_path, warehouse
):
    request_specs = [(1, 0, 64), (1, 0, 64), (2, 4, 64), (3, 5, 64), (4, 5, 0)]
    requests = [
        {"request_id": request_id, "requested_at": time_at(minutes=minute), "tile_x": x}
        | {"layer": "outages_public", "zoom": 7, "tile_y": 64}
        for request_id, minute, x in request_specs
    ]
    input_dir = write_tables(tmp_path, outages=[outage("a")], map_requests=requests)
    assert tiles.vector_tile_archive(spark, input_dir, warehouse.root).count() == 10
    size = len(read_tile_bytes(warehouse, "outages_public", 7, 64, 64))
    with mock.patch.object(
        traffic, "vector_tile_parts", wraps=tiles.vector_tile_parts
    ) as encode_spy:
        [row] = collect_rows(traffic.tile_transfer_volume(spark, input_dir))
    assert (
        tiles.vector_tile_parts(
            *encode_spy.call_args.args, **encode_spy.call_args.kwargs
        ).count()
        == 1
    )
    assert list(row.values()) == ["outages_public", time_at(), 4, 3, 3 * size, 2 * size]


def test_feeder_tile_files_cover_disjoint_tile_x_ranges(spark, tmp_path):
    feeders = [make_feeder(str(n), geom=line((n, 1), (n + 0.01, 1))) for n in range(60)]
    tiles_df = tiles.feeder_tiles(
        spark, write_tables(tmp_path, feeders=feeders)
    ).filter("zoom = 16")
    x_values_by_file = defaultdict(list)
    for file, tile_x in tiles_df.selectExpr("input_file_name()", "tile_x").collect():
        x_values_by_file[file].append(tile_x)
    x_ranges = sorted(
        (min(x_values), max(x_values)) for x_values in x_values_by_file.values()
    )
    assert len(x_ranges) > 1
    assert all(west[1] < east[0] for west, east in pairwise(x_ranges))


@pytest.fixture
def few_features_at_once(spark, monkeypatch) -> Iterator[None]:
    """Limit Arrow batches to 25 rows and make the encoder fail above roughly 100 features."""

    class MemoryLimitedEncoder(TileEncoder):
        def _headers(self, body_bytes):
            if body_bytes.to_numpy().sum() > 4_000:
                raise MemoryError("too many features at once")
            return super()._headers(body_bytes)

    monkeypatch.setattr(tile_archive, "TileEncoder", MemoryLimitedEncoder)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        yield


def make_clustered_outages() -> list[dict]:
    """Create 40 outages per tile for tile_x 64 to 83 and tile_y 64 at zoom 7."""
    return [
        outage(f"{n:03}", geom=point((n % 20 + 0.5) * 360 / 128, 0)) for n in range(800)
    ]


def test_tiles_are_encoded_in_bounded_batches(
    spark, tmp_path, warehouse, few_features_at_once
):
    input_dir = write_tables(tmp_path, outages=make_clustered_outages())
    archive_rows = collect_rows(
        tiles.vector_tile_archive(spark, input_dir, warehouse.root)
    )
    assert [row["features"] for row in archive_rows] == [40] * 200
    for row in archive_rows:
        cluster_index = (row["tile_x"] >> row["zoom"] - 7) - 64
        features = decode(
            read_tile_bytes(warehouse, row["layer"], *get_tile_address(row)),
            OUTAGES_PUBLIC,
        )
        assert list(features) == [f"{n:03}" for n in range(cluster_index, 800, 20)]


def test_write_task_streams_tiles_and_metadata_in_bounded_batches(
    spark, tmp_path, warehouse, monkeypatch
):
    # Synthetic whitespace payloads simulate 30 MB of encoded tiles.
    parts_df = spark.range(3_000).selectExpr(
        *("'blank' layer", "16 zoom", "0 tile_x", "int(id) tile_y"),
        *("0 part", "1L features", "binary(space(10000)) data"),
    )
    original_map_in_arrow = type(parts_df).mapInArrow

    def check_batch_sizes(batches):
        for batch in batches:
            if batch.nbytes > 8 << 20 or len(batch) > 1_000:
                raise MemoryError("too many tiles at once")
            yield batch

    def checked_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df,
            lambda batches: check_batch_sizes(func(check_batch_sizes(batches))),
            schema,
        )

    monkeypatch.setattr(type(parts_df), "mapInArrow", checked_map_in_arrow)
    monkeypatch.setattr(tile_archive, "task_count", lambda _: 1)
    monkeypatch.setattr(tiles, "vector_tile_parts", lambda *_: parts_df)
    archive_rows = collect_rows(
        tiles.vector_tile_archive(spark, str(tmp_path), warehouse.root)
    )
    sizes = sorted((row["tile_y"], row["bytes"]) for row in archive_rows)
    assert sizes == [(y, 10_000) for y in range(3_000)]


def test_transfer_volume_computes_tile_sizes_in_bounded_batches(
    spark, tmp_path, warehouse, request
):
    requests = [
        {"request_id": x, "requested_at": time_at(), "tile_x": x}
        | {"layer": "outages_public", "zoom": 7, "tile_y": 64}
        for x in range(64, 84)
    ]
    input_dir = write_tables(
        tmp_path, outages=make_clustered_outages(), map_requests=requests
    )
    tiles.vector_tile_archive(spark, input_dir, warehouse.root)
    total_bytes = sum(
        len(read_tile_bytes(warehouse, "outages_public", 7, x, 64))
        for x in range(64, 84)
    )
    request.getfixturevalue("few_features_at_once")
    [row] = collect_rows(traffic.tile_transfer_volume(spark, input_dir))
    assert total_bytes and list(row.values()) == [
        "outages_public",
        time_at(),
        20,
        20,
        total_bytes,
        total_bytes,
    ]


def test_long_lines_are_encoded_within_memory_limit():
    zigzags = [
        [[(x, n + x % 2) for x in range(1_000)], [(n, 9), (0, 0)]] for n in range(7)
    ]
    geometries = [
        [[{"x": x, "y": y} for x, y in piece] for piece in pieces] for pieces in zigzags
    ]
    batch = pa.concat_arrays([pa.array(geometries)] * 150)
    with within_memory(megabytes=20):
        commands = encode_geometries(batch).to_pylist()
    assert list(map(drawn, commands[:7])) == zigzags and commands == commands[:7] * 150


def test_incomplete_tile_releases_input_geometries_once_encoded(spark, monkeypatch):
    # A single tile of zigzag lines: 16 MB as raw geometries, 4 MB once encoded.
    features_df = spark.range(2_000).selectExpr(
        *("7 zoom", "0 tile_x", "0 tile_y", "0 part", "1 parts", "0 values_before"),
        "array(string(id)) values",
        "array(transform(sequence(1, 1000), x -> named_struct('x', x, 'y', x % 2))) shape",
    )
    original_map_in_arrow = type(features_df).mapInArrow

    def check_retained_memory(batches):
        # Start measuring after the first batch, which triggers library imports on a new worker.
        yield from islice(batches, 1)
        baseline_bytes = pa.total_allocated_bytes()
        tracemalloc.start()
        try:
            yield from batches
            retained_bytes = (
                tracemalloc.get_traced_memory()[0]
                + pa.total_allocated_bytes()
                - baseline_bytes
            )
        finally:
            tracemalloc.stop()
        if retained_bytes > 10 << 20:
            raise MemoryError(f"{retained_bytes >> 20} MB are held")

    def checked_map_in_arrow(df, func, schema):
        return original_map_in_arrow(
            df, lambda batches: func(check_retained_memory(batches)), schema
        )

    monkeypatch.setattr(type(features_df), "mapInArrow", checked_map_in_arrow)
    encoder = TileEncoder("zigzags", ["id"], "LineString", 4096)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        [part] = collect_rows(tile_archive._encode_tile_parts(features_df, encoder))
    assert part["features"] == 2_000 and len(part["data"]) > 4_000_000

"""Edge-case test tables for a small electric utility.

All names, accounts, notes and malformed documents are synthetic.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timezone

from tests.support import (
    time_at,
    make_device,
    make_feeder,
    feeder_feature,
    line,
    make_message,
    outage,
    outage_feature,
    page,
    point,
    poll,
    make_substation,
)

TEXTS = [
    None,
    "",
    " ",
    "NA",
    'say "hi", twice\\',
    "two\nlines\r\n\ttab",
    "<b>é</b>   😀",
    "null",
]
CAUSES = [None, "", "weather", "Weather", "weather ", "equipment", "a, b", "￮", "😀"]
STATUSES = ["active"] * 5 + ["restored"] * 4 + ["ACTIVE", "active ", "", "cancelled"]
COUNTS = [None, None, -3, 0, 1, 2, 3, 49, 50, 249, 250, 499, 500, 1499, 1500, 2**31 - 1]
VOLTAGES = [None, "", "138kV/25kV", "138KV/25KV", "69kV/12.5kV", "69kV/12.5kV "]
PRE_EPOCH_TIME = datetime(1969, 12, 31, 23, 59, 59, 250000, tzinfo=timezone.utc)
# Times around the hour that DST skips and the hour it repeats in the test time zone.
DST_TRANSITIONS = [
    datetime(2023, 3, 12, 2, 30, tzinfo=timezone.utc),
    datetime(2023, 11, 5, 4, 45, tzinfo=timezone.utc),
]

LINES = {
    "no-length": line((-159.9, 24.1), (-159.9, 24.1), (-159.9, 24.1)),
    "loop": line((-159.9, 24.1), (-159.89, 24.1), (-159.89, 24.11), (-159.9, 24.1)),
    "tiny-loop": line(
        (-159.95, 24.0), (-159.9499, 24.0), (-159.9499, 24.0001), (-159.95, 24.0)
    ),
    "there-and-back": line(
        (-160.0, 24.0), (-159.97, 24.01), (-160.0, 24.0), (-159.97, 24.01)
    ),
    "hook": line((0, 0), (0.005, 0.00015), (0.01, 0), (0.005, -0.005), (0.005, 0.0001)),
    "on-borders": line((0, 0.01), (0, 0), (-0.02, 0), (-0.02, 0), (0.02, -0.02)),
    "around-window": line((-160.01, 24.19), (-160.01, 24.21), (-159.99, 24.21)),
    "date-line": line((179.99, 10), (180, 10), (180, 10.01), (180.01, 10.02)),
    "pole": line((20, 85.05), (20.001, 86), (20.01, 89)),
    "negative-zero": line((-0.0, 0.01), (0.03, 0.04)),
}
FEEDER_IDS = [*LINES, *[f"F{i}" for i in range(20)], "F1 ", "", "😀"]
FEEDER_REFERENCES = [*FEEDER_IDS, *["F0"] * 15, None, None, "f1", "nowhere"]
OUTAGE_IDS = [f"{prefix}{i}" for prefix in ("OMS", "oms", "W-", "") for i in range(45)]
OUTAGE_IDS += ["", " ", "é1", "￮", "😀", "OMS1 "]


def tables() -> dict[str, list[dict]]:
    rng = random.Random(7)
    devices = _generate_devices(rng)
    return {
        "substations": _generate_substations(rng),
        "feeders": _generate_feeders(rng),
        "devices": devices,
        "service_points": _generate_service_points(rng, devices),
        "outages": _generate_outages(rng),
        "sync_log": _generate_sync_log(rng),
        "outage_pages": _with_duplicates(rng, _generate_outage_pages(rng)),
        "feeder_pages": _with_duplicates(rng, _generate_feeder_pages(rng)),
        "outage_updates": _with_duplicates(rng, _generate_messages(rng)),
        "served_features": _with_duplicates(rng, _generate_served_features(rng)),
        "map_requests": _with_duplicates(rng, _generate_map_requests(rng)),
    }


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 4) + [rows[0]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _random_point(rng: random.Random) -> dict:
    """Return a point, usually near the default viewport corner, often midway between grid nodes."""
    if rng.random() < 0.08:
        return point(
            *rng.choice([(0, 0), (-0.0004, 0.0004), (180, 90), (-180, -90), (1e-7, 0)])
        )
    return point(-160 + rng.randint(-6, 12) / 1000, 24 + rng.randint(-6, 12) / 1000)


def _random_timestamp(rng: random.Random, hours: int) -> datetime:
    """Return a timestamp in the last ``hours`` hours, often on or near a five-minute boundary."""
    jitter_us = rng.choice([0, 0, 1, -1, 500_000, rng.randrange(10**8)])
    return time_at(minutes=-5 * rng.randrange(12 * hours), microseconds=jitter_us)


def _generate_substations(rng: random.Random) -> list[dict]:
    return [
        make_substation(
            substation_id,
            name=name,
            voltage_class=rng.choice(VOLTAGES),
            geom=_random_point(rng),
        )
        for substation_id, name in zip(["S0", "S1", "S2", "S3", "", "S1 "], TEXTS[::-1])
    ]


def _generate_feeders(rng: random.Random) -> list[dict]:
    def generate_random_walk() -> list[dict]:
        vertices = [_random_point(rng) | {"y": 24.0}]
        for _ in range(rng.choice([1, 2, 8, 9, 40])):
            step = rng.choice([0, 0.0002, 0.0005, 0.003])
            last = vertices[-1]
            vertices.append(
                point(*[last[axis] + rng.uniform(-step, step) for axis in "xy"])
            )
        return vertices

    return [
        make_feeder(
            feeder_id,
            substation_id=rng.choice(
                ["S0", "S0", "S0", "S1", "S2", "", None, "s1", "gone"]
            ),
            voltage_class=rng.choice(VOLTAGES),
            phase=rng.choice(["ABC", "A", None, ""]),
            customers_served=rng.choice(COUNTS),
            last_edited=rng.choice(
                [PRE_EPOCH_TIME, *DST_TRANSITIONS, _random_timestamp(rng, 900)]
            ),
            geom=LINES.get(feeder_id) or generate_random_walk(),
        )
        for feeder_id in FEEDER_IDS
    ]


def _generate_devices(rng: random.Random) -> list[dict]:
    device_types = ["transformer", "transformer", "Transformer", "fuse", None]
    return [
        make_device(
            f"D{i}",
            feeder_id=rng.choice(FEEDER_REFERENCES),
            device_type=rng.choice(device_types),
            geom=_random_point(rng),
        )
        for i in range(130)
    ]


def _generate_service_points(rng: random.Random, devices: list[dict]) -> list[dict]:
    device_ids = (
        [device["device_id"] for device in devices[:60]]
        + ["D0"] * 30
        + [None, "d1", "D1 "]
    )
    return [
        {
            "service_point_id": service_point_id,
            "device_id": rng.choice(device_ids),
            "account_number": rng.choice(
                [None, "", "12", *[f"AC-{n}" for n in range(9)]]
            ),
            "customer_name": rng.choice(TEXTS),
            "geom": _random_point(rng),
        }
        for service_point_id in [*[f"P-S{i}" for i in range(150)], "￮", "😀", ""]
    ]


def _generate_outages(rng: random.Random) -> list[dict]:
    estimates = [None, *DST_TRANSITIONS, PRE_EPOCH_TIME]
    estimates += [
        time_at(seconds=seconds)
        for seconds in (-90, -30, -29.999999, -20, 0, 30, 110.75)
    ]
    return [
        outage(
            outage_id,
            feeder_id=rng.choice(FEEDER_REFERENCES),
            status=rng.choice(STATUSES),
            cause_category=rng.choice(CAUSES),
            crew_notes=rng.choice(TEXTS),
            started_at=rng.choice(
                [*[_random_timestamp(rng, 30)] * 9, *DST_TRANSITIONS, time_at(hours=2)]
            ),
            est_restoration=rng.choice(estimates),
            restored_at=rng.choice(
                [None, time_at(hours=3), *[_random_timestamp(rng, 12)] * 4]
            ),
            customers_affected=rng.choice(COUNTS),
            geom=_random_point(rng),
        )
        for outage_id in OUTAGE_IDS
    ]


def _generate_sync_log(rng: random.Random) -> list[dict]:
    mixed_statuses = ["ok"] * 4 + [
        "error: one\ntwo",
        "error",
        "error: 503",
        "running",
        "OK",
        "ok ",
        "Error",
    ]
    sources = {
        "https://a.example/outages/0": (mixed_statuses, 20),
        "https://A.example/outages/0": (mixed_statuses, 3),
        "https://a.example/feeders/0": (mixed_statuses, 1500),
        "https://never.example/outages/0": (["error: refused", "running"], 5),
        "": (["running"], 5),
    }
    rows = []
    for i in range(260):
        source = rng.choice([*sources, *list(sources)[:1] * 3])
        statuses, hours = sources[source]
        finished_at = rng.choice([None, *[_random_timestamp(rng, hours)] * 9])
        rows.append(
            {
                "run_id": i * 1000 - 50_000,
                "started_at": _random_timestamp(rng, hours),
                "finished_at": finished_at,
                "source": source,
                "status": rng.choice(statuses),
            }
        )
    return rows


def _generate_messages(rng: random.Random) -> list[dict]:
    outage_ids = [
        *OUTAGE_IDS[:25],
        *[f"NEW{i}" for i in range(40)],
        *["NEW0"] * 30,
        None,
        "",
    ]
    rows = []
    for i in range(420):
        location = _random_point(rng)
        edited_at = time_at(hours=24, minutes=10 * rng.randint(-9, 9))
        rows.append(
            make_message(
                i * 7 - 100,
                rng.choice(outage_ids),
                received_at=edited_at
                + (time_at() - _random_timestamp(rng, 1)) / rng.choice([1, 6]),
                edited_at=rng.choice([None, *[edited_at] * 8]),
                feeder_id=rng.choice([*FEEDER_REFERENCES, *["nowhere"] * 30]),
                status=rng.choice([*STATUSES, None, "Restored"]),
                cause_category=rng.choice([None, "", "weather", "weather"]),
                crew_notes=rng.choice(TEXTS),
                started_at=rng.choice([None, _random_timestamp(rng, 5)]),
                est_restoration=rng.choice([None, None, time_at(hours=30)]),
                customers_affected=rng.choice([None, None, 0, 60]),
                lon=rng.choice([None, *[location["x"]] * 15]),
                lat=rng.choice([None, *[location["y"]] * 15]),
            )
        )
    return rows


def _generate_broken_polls(feature: dict) -> list[dict]:
    """Generate one poll per pagination failure mode, plus some unusual but valid polls."""
    valid_body = json.dumps({"features": [feature]})
    bodies = [
        None,
        "",
        "null",
        "[]",
        "12",
        valid_body[:-1],
        valid_body + " <html>",
        valid_body + valid_body,
        f" \n{valid_body}\n",
        {"error": {"code": 500}},
        {"error": None, "features": [feature]},
        {"Error": 1, "features": [feature]},
        {"features": {"0": feature}},
        [None],
        [7],
    ]
    pages = []
    for poll_id, body in enumerate(bodies, start=100):
        pages += [
            page(poll_id, 0, body, source="odd"),
            page(poll_id, 1, [], source="other"),
        ]
    return [
        *pages,
        page(120, 0, [feature], http_status=500),
        page(121, 0, None, http_status=None),
        page(122, 0, [feature]),
        page(123, 1, []),
        *[page(124, 0, [feature]), page(124, 2, "cut off", http_status=503)],
        *[*poll(125, [feature]), page(125, 70_000, [])],
        *[*poll(126, [feature]), page(126, -1, [])],
        page(127, 0, {}, source="quiet"),
        page(128, 0, {"features": None}, source="quiet"),
    ]


def _generate_outage_pages(rng: random.Random) -> list[dict]:
    def make_valid_feature() -> dict:
        outage_id = rng.choice([*OUTAGE_IDS[:12], "POLLED1", "POLLED2", "POLLED3"])
        feeder_ids = [None, "", "F0", "F1"] + ["nowhere"] * (outage_id in OUTAGE_IDS)
        times = [
            None,
            1706654996123,
            "2024-01-30T22:00:00",
            "2024-01-30T12:00:00.5-10:00",
        ]
        location = _random_point(rng)
        return outage_feature(
            {"type": "Point", "coordinates": [location["x"], location["y"]]},
            **{rng.choice(["outage_id", "OUTAGE_ID"]): outage_id},
            feeder_id=rng.choice(feeder_ids),
            status=rng.choice([*STATUSES, None]),
            crew_notes=rng.choice(TEXTS),
            started_at=rng.choice(times),
            **{
                rng.choice(["customers_affected", "customer_affected"]): rng.choice(
                    COUNTS
                )
            },
        )

    values = [
        None,
        "",
        " ",
        0,
        0.0,
        7,
        -2.5,
        2.5,
        0.4,
        True,
        False,
        [],
        {},
        [1, "a"],
        {"a": 1},
    ]
    counts = [
        "0",
        " 12 ",
        "+7",
        "-0",
        "1.0",
        "1e3",
        "1,200",
        "١٢",
        2**31,
        "2147483648",
        1e30,
    ]
    counts += [2147483647.4, -(2**31), "000000000000000000012"]
    times = [
        "2024-01-30",
        "2024-01-30T22:05",
        "2024-01-30 22:05+05:30",
        "2023-03-12T02:30:00",
    ]
    times += [
        "2024-01-30T22:05:01.123456789Z",
        "2024-02-30T00:00:00Z",
        "2024",
        "now",
        "1706654996",
    ]
    times += ["2024-01-30T22:05:01+0100", "22:05", -1500, 1e18, 1706654996123.5]
    geometries = [
        None,
        {},
        5,
        {"type": "Point"},
        {"type": "point", "coordinates": [1, 2]},
    ]
    geometries += [
        {"type": geometry_type, "coordinates": coordinates}
        for geometry_type in (
            "Point",
            "MultiPoint",
            "LineString",
            "Polygon",
            "MultiPolygon",
        )
        for coordinates in (
            [],
            [1],
            [1, 2, "z"],
            ["1", 2],
            [True, 2],
            [[1, 2]],
            [[[1, 2, 3]], []],
        )
    ]
    edge_cases = [
        *[
            outage_feature(outage_id=a, OUTAGE_ID=b)
            for a in values
            for b in (None, 0, "B")
        ],
        *[
            outage_feature(OBJECTID=v, status=v, CAUSE=v, crew_notes=v, Status="x")
            for v in values
        ],
        *[outage_feature(outage_id="C", customers_affected=v) for v in values + counts],
        *[
            outage_feature(outage_id="C", CUST_AFFECTED=0, customer_affected=v)
            for v in values
        ],
        *[outage_feature(outage_id="T", est_restoration=v) for v in values + times],
        *[outage_feature(geometry, outage_id="G") for geometry in geometries],
        outage_feature(None, outage_id="all", customers_affected="x", started_at="x"),
        {"type": "Feature", "properties": None, "geometry": None},
        {"type": "Feature", "properties": ["outage_id"]},
    ]
    unchanged_feature = outage_feature(outage_id="OMS20")
    pages = poll(0, [outage_feature(outage_id="FIRST")], source="first")
    for poll_id in range(1, 19):
        batches = [
            [make_valid_feature() for _ in range(rng.randint(1, 6))]
            for _ in range(poll_id % 4)
        ]
        pages += poll(
            poll_id,
            *batches,
            [unchanged_feature],
            source=f"district {poll_id % 5 // 3}",
        )
    return [
        *pages,
        *poll(30, edge_cases[:50], edge_cases[50:], source="district 1"),
        *poll(31, [outage_feature(outage_id="POLLED1", feeder_id="nowhere")]),
        *poll(32, [outage_feature(outage_id="ON-NEW-FEEDER", feeder_id="POLLED")]),
        *_generate_broken_polls(
            outage_feature(outage_id="OMS3", status="from a doubtful poll")
        ),
    ]


def _generate_feeder_pages(rng: random.Random) -> list[dict]:
    def make_valid_feature() -> dict:
        attributes = {
            "feeder_id": rng.choice(["F0", "F1", "F2", "POLLED", "POLLED2"]),
            "substation_id": rng.choice([None, "", "S0", "S1"]),
            "voltage_class": rng.choice(VOLTAGES),
            "customers_served": rng.choice([*COUNTS, " 900 "]),
        }
        geometry = {
            "paths": [[[rng.random() / 100, 0.01, 5], [0.02, rng.random() / 100]]]
        }
        convert_case = rng.choice([str.lower, str.upper])
        return feeder_feature(
            geometry,
            **{convert_case(name): value for name, value in attributes.items()},
        )

    geometries = [
        None,
        {},
        5,
        {"x": 1, "y": 2},
        {"x": None},
        {"x": "1", "y": 2},
        {"curvePaths": []},
    ]
    geometries += [
        {"x": 1, "y": 2, "paths": [[[1, 2], [3, 4]]]},
        {"paths": None, "rings": [[[1, 2]]]},
    ]
    geometries += [
        {key: parts}
        for key in ("paths", "rings")
        for parts in (
            [],
            [[]],
            [[[1, 2]]],
            [[[1, 2], [3]]],
            [[[1, "2"], [3, 4]]],
            [None],
            [[1, 2]],
        )
    ]
    geometries += [{"paths": [[[1, 2], [3, 4, None]], [[5, 6], [7, 8]]]}]
    values = [None, "", 0, 7.5, "x"]
    edge_cases = [
        *[feeder_feature(geometry, feeder_id="G") for geometry in geometries],
        *[feeder_feature(FEEDER_ID=v, CUSTOMERS_SERVED=v, Phase="A") for v in values],
    ]
    path = [[-17811118.5, 2753408.1], [-17811000, 2753500]]
    web_mercator_feature = feeder_feature({"paths": [path]}, feeder_id="F3")
    pages = poll(0, [feeder_feature(feeder_id="POLLED")])
    for poll_id in range(1, 9):
        pages += poll(
            poll_id,
            *[[make_valid_feature() for _ in range(3)] for _ in range(poll_id % 3)],
        )
    return [
        *pages,
        *poll(30, edge_cases),
        page(31, 0, {"spatialReference": {"wkid": 3857}, "features": edge_cases}),
        page(
            32,
            0,
            {"spatialReference": {"wkid": 102100}, "features": [web_mercator_feature]},
        ),
        page(32, 1, []),
        *poll(33, [feeder_feature(feeder_id="F4", substation_id="gone")]),
        *_generate_broken_polls(
            feeder_feature(feeder_id="F5", phase="from a doubtful poll")
        ),
    ]


def _generate_served_features(rng: random.Random) -> list[dict]:
    outage_props = dict.fromkeys(
        ["outage_id", "cause_category", "started_at", "est_restoration"]
    )
    outage_props |= {"status": "active", "customers_band": "50_250"}
    feeder_props = {"feeder_id": "F", "voltage_class": None, "last_edited": 1}
    feeder_props |= {"customers_band": "over_1500"}
    grid_point = {"type": "Point", "coordinates": [-159.998, 24.002, 0.123]}
    linestring = {"type": "LineString", "coordinates": [[0, 0], [1, 1]]}
    valid_by_layer = {
        "outages_public": json.dumps(outage_feature(grid_point, **outage_props)),
        "feeders_public": json.dumps(outage_feature(linestring, **feeder_props)),
    }
    edge_cases = [
        outage_feature(
            grid_point,
            **outage_props,
            crew_notes="call AC-1,AC-1;xAC-2 éAC-3 AC-4-5 ac-6\nAC-7",
        ),
        outage_feature(
            grid_point,
            **outage_props,
            Status=12,
            nested={"account": "AC-8"},
            listed=["AC-8"],
        ),
        outage_feature(
            grid_point, **outage_props | {"status": "Active", "customers_band": 50}
        ),
        outage_feature(
            grid_point, **outage_props | {"status": None, "customers_band": None}
        ),
        outage_feature(
            {"type": "Point", "coordinates": [-159.998, 24.00200001]}, **outage_props
        ),
        outage_feature({"type": "Point", "coordinates": ["0", "0"]}, **outage_props),
        outage_feature(None, **outage_props),
        outage_feature(linestring),
        {"properties": None, "geometry": grid_point},
        ["AC-0"],
    ]
    payloads = [
        *map(json.dumps, edge_cases),
        *valid_by_layer.values(),
        "",
        '{"properties": {"a": "AC-0"}',
        "{} AC-0",
    ]
    geometry_specs = [("Point", 4326)] * 4 + [
        ("Point", 3857),
        ("Geometry", 4326),
        (None, None),
    ]
    geometry_specs += [("LineString", 4326), ("Point", 0), ("point", 4326)]
    rows = [
        ("clean", "outages_public", "Point", 4326, valid_by_layer["outages_public"])
    ]
    rows += [
        (
            "clean",
            "feeders_public",
            "LineString",
            4326,
            valid_by_layer["feeders_public"],
        )
    ]
    rows += [("private only", "devices", "Point", 4326, payloads[0])]
    for payload in payloads * 8:
        layer = rng.choice([*valid_by_layer, *valid_by_layer, "Outages_Public"])
        rows.append((rng.choice("ab"), layer, *rng.choice(geometry_specs), payload))
    columns = ("endpoint", "layer", "geometry_type", "srid", "feature")
    return [
        dict(zip(columns, row), captured_at=_random_timestamp(rng, 1)) for row in rows
    ]


def _generate_map_requests(rng: random.Random) -> list[dict]:
    layers = (
        ["outages_public"] * 4
        + ["feeders_public"] * 4
        + ["devices", "Outages_Public", None]
    )
    tiles = [(7, 0, 0)] * 6 + [
        (7, 127, 127),
        (7, 128, 0),
        (7, -1, 0),
        (16, 65535, 9),
        (17, 1, 1),
    ]
    tiles += [(6, 1, 1), (None, 1, 1), (8, None, 1), (2**31 - 1, 0, 0)]
    rows = []
    for i in range(400):
        row = {
            "request_id": i - 5,
            "requested_at": rng.choice(
                [PRE_EPOCH_TIME, time_at(), *[_random_timestamp(rng, 2)] * 20]
            ),
            "viewer_id": rng.choice([None, -1, *range(30)]),
            "layer": rng.choice(layers),
        }
        if i % 2:
            row |= zip(("zoom", "tile_x", "tile_y"), rng.choice(tiles))
        else:
            corners = _random_point(rng), _random_point(rng)
            xs, ys = (sorted(corner[axis] for corner in corners) for axis in "xy")
            row["bbox"] = {"xmin": xs[0], "ymin": ys[0], "xmax": xs[1], "ymax": ys[1]}
            if rng.random() < 0.3:
                edge_case_bound = rng.choice(
                    [None, float("nan"), float("inf"), float("-inf"), -0.0]
                )
                row["bbox"][rng.choice(list(row["bbox"]))] = edge_case_bound
        rows.append(row)
    return rows

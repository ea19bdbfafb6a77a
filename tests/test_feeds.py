"""Reading pages and mapping their features. The broken documents here are made up for the tests."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from stormgrid.operators.pages import (
    filter_feature_entries,
    parse_pages,
    get_poll_outcomes,
)
from stormgrid.plans.ingest import feeds
from stormgrid.plans.ingest.feeds import FEEDER_FEED, OUTAGE_FEED
from stormgrid.schemas import OUTAGE_PAGES
from tests.support import (
    column,
    feeder_feature,
    make_df,
    line,
    outage_feature,
    page,
    point,
    poll,
    collect_rows,
    read_stored_rows,
)


def map_features(spark, feed, features, **options) -> list[dict]:
    entries = feed.mapped_entries(
        make_df(spark, feed.pages, [page(1, 0, features)]), **options
    )
    return collect_rows(filter_feature_entries(entries).orderBy("pos"))


def test_outage_property_mapping_applies_fallback_rules(spark, like_a_cluster):
    ten_pm = datetime(2024, 1, 30, 22, tzinfo=timezone.utc)
    cases = [
        ({"outage_id": "a", "OUTAGE_ID": "b"}, {"outage_id": "a"}),
        ({"outage_id": "", "OUTAGE_ID": 0}, {"outage_id": "7"}),
        ({"outage_id": "0"}, {"outage_id": "0"}),
        ({"OBJECTID": 0}, {"outage_id": "0", "fault": None}),
        ({"OBJECTID": None, "Outage_Id": "a"}, {"outage_id": None, "fault": "no_id"}),
        ({"status": "Restored "}, {"status": "restored "}),
        ({"status": "", "STATUS": "restored"}, {"status": "active"}),
        ({"crew_notes": "", "feeder_id": ""}, {"crew_notes": "", "feeder_id": None}),
        ({"CAUSE": ["wind", 7.5]}, {"cause_category": '["wind",7.5]'}),
        ({"customers_affected": 0}, {"customers_affected": None, "fault": None}),
        ({"customers_affected": "0"}, {"customers_affected": 0}),
        ({"customer_affected": 0}, {"customers_affected": 0}),
        ({"CUST_AFFECTED": " 12 "}, {"customers_affected": 12}),
        ({"customers_affected": -12.5}, {"customers_affected": -13}),
        (
            {"customers_affected": "12.5"},
            {"customers_affected": None, "fault": "bad_count"},
        ),
        ({"customers_affected": True, "started_at": "soon"}, {"fault": "bad_count"}),
        ({"started_at": "2024-01-30T22:00:00"}, {"started_at": ten_pm}),
        ({"started_at": "2024-01-30T12:00-10:00"}, {"started_at": ten_pm}),
        ({"started_at": 1706652000000}, {"started_at": ten_pm}),
        ({"started_at": "1706652000000"}, {"started_at": None, "fault": "bad_time"}),
    ]
    features = [
        outage_feature(**{"OBJECTID": 7} | properties) for properties, _ in cases
    ]
    for (properties, expected), row in zip(
        cases, map_features(spark, OUTAGE_FEED, features), strict=True
    ):
        assert {name: row[name] for name in expected} == expected, properties


def test_keep_zero_preserves_zero_customer_count(spark):
    features = [outage_feature(outage_id="a", customers_affected=0, CUST_AFFECTED=9)]
    [row] = map_features(spark, OUTAGE_FEED, features, keep_zero=True)
    assert row["customers_affected"] == 0


def test_feeder_geometry_requires_single_path_with_at_least_two_vertices(spark):
    geometries = [
        {"paths": [[[1, 2, 99], [3, 4, 99]]]},
        {"paths": [[[1, 2]]]},
        {"paths": [[[1, 2], [3, 4]], [[5, 6], [7, 8]]]},
        {"rings": [[[1, 2], [3, 4], [1, 2]]]},
        {"x": 1, "y": 2},
        None,
    ]
    rows = map_features(
        spark,
        FEEDER_FEED,
        [feeder_feature(geometry, feeder_id="f") for geometry in geometries],
    )
    assert [row["geom"] for row in rows] == [line((1, 2), (3, 4))] + [None] * 5
    assert [row["fault"] for row in rows] == [None] + ["bad_geometry"] * 5


def test_mapped_feeder_lines_have_geometry_metadata(spark, empty):
    metadata = feeds.feeder_feed_mapping(spark, empty).schema["geom"].metadata
    assert metadata == {"geometry_type": "LineString", "srid": 4326}


def test_poll_outcome_reports_first_failure(spark):
    one_feature = [outage_feature()]
    polls = [
        ("complete", poll(1, one_feature * 3, one_feature, one_feature * 2) * 2),
        ("complete", poll(2)),
        ("unfinished", [page(3, 0, one_feature)]),
        ("gap", [page(4, 0, one_feature), page(4, 2, [])]),
        (
            "gap",
            [page(5, 0, one_feature * 3), page(5, 1, one_feature * 2), page(5, 3, [])],
        ),
        ("gap", [page(6, 1, None, http_status=503)]),
        (
            "service_error",
            [page(7, 0, one_feature), page(7, 1, {"error": {"code": 498}})],
        ),
        ("http_error", [page(8, 0, one_feature, http_status=None), page(8, 1, [])]),
        ("malformed", [page(9, 0, '{"features": [')]),
    ]
    pages = make_df(
        spark, OUTAGE_PAGES, [page_row for _, pages in polls for page_row in pages]
    )
    outcomes = column(get_poll_outcomes(parse_pages(pages)), "poll_id", "outcome")
    assert outcomes == {pages[0]["poll_id"]: outcome for outcome, pages in polls}


def get_typed_field(obj: object, name: str, expected_type: type) -> object:
    value = obj.get(name) if isinstance(obj, dict) else None
    return value if isinstance(value, expected_type) else None


def parse_geometry_parts(
    geometry_type: str | None, coordinates: list | None
) -> list | None:
    def parse_vertex(position: list) -> dict:
        x, y, *_ = position
        if {type(x), type(y)} - {int, float}:
            raise TypeError(position)
        return point(x, y)

    parts_by_type = {
        "Point": [[coordinates]],
        **dict.fromkeys(["MultiPoint", "LineString"], [coordinates]),
        **dict.fromkeys(["MultiLineString", "Polygon"], coordinates),
    }
    if geometry_type in parts_by_type and coordinates == []:
        return []
    try:
        return [
            [parse_vertex(position) for position in part]
            for part in parts_by_type[geometry_type]
        ]
    except (KeyError, TypeError, ValueError):
        return None


def test_parsed_features_match_python_reference(spark, data_dir):
    expected = {}
    for page_row in read_stored_rows(data_dir, "outage_pages"):
        try:
            document = (
                json.loads(page_row["body"] or "")
                if page_row["http_status"] == 200
                else None
            )
        except ValueError:
            continue
        for pos, feature in enumerate(
            get_typed_field(document, "features", list) or []
        ):
            properties = get_typed_field(feature, "properties", dict) or {}
            geometry = get_typed_field(feature, "geometry", dict)
            geometry_type = get_typed_field(geometry, "type", str)
            parts = parse_geometry_parts(
                geometry_type, get_typed_field(geometry, "coordinates", list)
            )
            key = page_row["poll_id"], page_row["result_offset"], pos
            expected[key] = [
                properties,
                ",".join(sorted(properties)),
                geometry_type,
                parts,
            ]

    rows = [
        list(row.values())
        for row in collect_rows(feeds.outage_feed_features(spark, data_dir))
    ]
    assert len(rows) == len(expected)
    assert {tuple(row[:3]): [json.loads(row[3]), *row[4:]] for row in rows} == expected

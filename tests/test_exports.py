"""Tests for exported files, as read by consumers without Spark."""

from __future__ import annotations

import csv
import json
from datetime import datetime

from stormgrid.plans.delivery import exports
from stormgrid.plans.ingest.feeds import OUTAGE_FEED
from stormgrid.plans.ingest.sync import FeedSync
from stormgrid.schemas import FEEDERS, OUTAGE_PAGES, OUTAGES, PUBLIC_LAYERS
from tests.support import (
    column,
    list_data_files,
    make_device,
    make_df,
    outage,
    page,
    point,
    run_statement,
    write_tables,
)


def read_exported_features(store, name: str) -> list[dict]:
    collections = [
        json.loads(file.read_bytes()) for file in list_data_files(store, name)
    ]
    assert {collection["type"] for collection in collections} == {"FeatureCollection"}
    return [feature for collection in collections for feature in collection["features"]]


def test_network_export_overwrites_previous_export(spark, awkward, tmp_path, warehouse):
    exports.network_export(spark, awkward, warehouse.root)
    single_device_dir = write_tables(
        tmp_path, devices=[make_device("D", geom=point(1 / 3, -2 / 3))]
    )
    exports.network_export(spark, single_device_dir, warehouse.root)

    assert read_exported_features(warehouse.exports, "devices") == [
        {
            "type": "Feature",
            "properties": {"device_id": "D", "feeder_id": None, "device_type": None},
            "geometry": {"type": "Point", "coordinates": [0.333333333, -0.666666667]},
        }
    ]
    assert read_exported_features(warehouse.exports, "feeders") == []
    counts = {
        name: version.notes["features"]
        for name, version in warehouse.exports.versions().items()
    }
    assert counts == {"substations": 0, "feeders": 0, "devices": 1, "service_points": 0}
    assert warehouse.public_exports.versions() == {}


def test_public_exports_contain_only_public_properties_and_exact_timestamps(
    spark, awkward, like_a_cluster, warehouse
):
    exports.public_features_export(spark, awkward, warehouse.root)
    assert warehouse.public_exports.versions().keys() == {
        layer.name for layer in PUBLIC_LAYERS
    }
    for layer, time_col in zip(PUBLIC_LAYERS, ("started_at", "last_edited")):
        exported = [
            feature["properties"]
            for feature in read_exported_features(warehouse.public_exports, layer.name)
        ]
        assert all(
            list(props) == layer.attributes and props[time_col].endswith("Z")
            for props in exported
        )
        timestamps = {
            props[layer.key]: datetime.fromisoformat(props[time_col])
            for props in exported
        }
        assert timestamps == {
            row[layer.key]: row[time_col] for row in run_statement(awkward, layer.name)
        }


def test_redacted_feed_propagates_restoration_to_partner(spark, tmp_path, warehouse):
    statuses = {"a": "restored", "b": "active", "c": "active"}
    source_outages = [
        outage(key, status=value, crew_notes="made up")
        for key, value in statuses.items()
    ]
    source_dir = write_tables(tmp_path / "ours", outages=source_outages)
    exports.redacted_outage_feed(spark, source_dir, warehouse.root, page_size=2)
    bodies = column(warehouse.exports.read("outage_feed"), "result_offset", "body")
    page_sizes = {
        offset: len(json.loads(body)["features"]) for offset, body in bodies.items()
    }
    assert page_sizes == {0: 2, 2: 1, 3: 0}
    assert not any("crew_notes" in body for body in bodies.values())

    partner_dir = write_tables(tmp_path / "theirs", outages=[outage("a")])
    pages = make_df(spark, OUTAGE_PAGES, [page(1, *item) for item in bodies.items()])
    FeedSync(warehouse.start_from(partner_dir, FEEDERS, OUTAGES), OUTAGE_FEED).run(
        pages
    )
    assert column(warehouse.read(OUTAGES), "outage_id", "status") == statuses

"""Tests that jobs run sequentially on a shared warehouse preserve each other's output."""

from __future__ import annotations

import pytest

from stormgrid.functions.geometry import Box
from stormgrid.plans.audits import integrity
from stormgrid.plans.delivery import exports
from stormgrid.plans.ingest import feeds, load, sync, updates
from stormgrid.plans.ingest.run_logs import MESSAGE_KIND, RunLog, read_sync_log
from stormgrid.schemas import OUTAGES, REJECTED_UPDATES
from stormgrid.streaming import pushes
from tests.support import (
    time_at,
    column,
    list_data_files,
    make_feeder,
    collect_by_key,
    make_message,
    outage,
    outage_feature,
    page,
    point,
    poll,
    collect_rows,
    write_tables,
)


def test_jobs_share_one_warehouse_without_conflicts(spark, tmp_path, warehouse):
    def write_messages(*messages: dict) -> str:
        return write_tables(
            tmp_path / str(messages[0]["update_id"]), outage_updates=messages
        )

    root = warehouse.root
    failed_page = page(1, 0, None, http_status=500)
    input_dir = write_tables(
        tmp_path,
        feeders=[make_feeder("F")],
        outages=[outage("near"), outage("far", geom=point(50, 50))],
        outage_pages=[failed_page, *poll(2, [outage_feature(outage_id="polled")])],
        feeder_pages=[{**failed_page, "source": "https://north.example/feeders/"}],
        outage_updates=[
            make_message(1, "near", cause_category="wind"),
            make_message(2, None),
        ],
        sync_log=[
            dict(
                run_id=1,
                started_at=time_at(days=-1),
                source="earlier",
                status="error: old",
            )
        ],
    )
    load.network_load(spark, input_dir, root)
    sync.feeder_sync(spark, input_dir, root)
    sync.outage_sync(spark, input_dir, root)
    pushes.stream_pushed_public_outages(spark, input_dir, root)
    updates.upsert_outages_keep_known(
        spark, write_messages(make_message(3, "near"), make_message(4, None)), root
    )
    assert (
        column(warehouse.read(OUTAGES), "outage_id", "cause_category")["near"] == "wind"
    )
    updates.upsert_outage_updates(
        spark, write_messages(make_message(5, "near"), make_message(6, None)), root
    )
    assert (
        column(warehouse.read(OUTAGES), "outage_id", "cause_category")["near"] is None
    )
    assert collect_by_key(warehouse.read(REJECTED_UPDATES), "update_id").keys() == {
        2,
        4,
        6,
    }

    assert exports.public_features_export(spark, root, root).count() == 4
    full_export_files = list_data_files(warehouse.public_exports, "outages_public")
    assert (
        exports.public_window_export(spark, root, root, Box(49, 49, 51, 51)).count()
        == 1
    )
    assert (
        list_data_files(warehouse.public_exports, "outages_public") == full_export_files
    )
    assert {file.suffix for file in full_export_files} == {".geojson"}

    assert len(collect_by_key(read_sync_log(spark, root), "run_id")) == 1 + 3 + 3
    assert (
        len(collect_by_key(integrity.sync_failure_streaks(spark, root), "first_run_id"))
        == 3
    )
    stale_by_source = column(integrity.sync_health(spark, root), "source", "stale")
    assert (
        len(stale_by_source) == 5
        and stale_by_source["earlier"]
        and stale_by_source[failed_page["source"]]
    )


def test_restores_and_inserts_are_logged_and_published(spark, tmp_path, warehouse):
    messages = [make_message(1, "over", status="restored"), make_message(2, "new")]
    input_dir = write_tables(
        tmp_path, outages=[outage("over"), outage("on")], outage_updates=messages
    )
    expected = {
        updates.restore_outages: {"on"},
        updates.insert_new_outages: {"on", "new"},
    }
    for job, public_ids in expected.items():
        job(spark, input_dir, warehouse.root)
        published_df = warehouse.public_layers.read("outages_public")
        assert collect_by_key(published_df, "outage_id").keys() == public_ids
    runs = collect_rows(RunLog(warehouse, MESSAGE_KIND).rows())
    assert [(run["status"], run["rows_upserted"]) for run in runs] == [("ok", 1)] * 2


def test_run_log_records_running_status_then_error(warehouse):
    log = RunLog(warehouse, MESSAGE_KIND)

    def fail_with_current_status() -> int:
        raise ValueError(column(log.rows(), "source", "status")["job"])

    with pytest.raises(ValueError):
        log.record("job", fail_with_current_status)
    assert column(log.rows(), "source", "status") == {"job": "error: running"}


def test_entire_json_body_is_validated_with_default_session_config(spark, tmp_path):
    expected_by_body = {
        '{"features":[]},"x":1': "malformed",
        '{"features":[]},"error":{"code":500}': "malformed",
        '{"features":[]}},{"a":{}': "malformed",
        '{"features":[]},1': "malformed",
        '{"features":[]}] trailing': "malformed",
        '{"features":[],"a":1,"a":2} ': "complete",
    }
    input_dir = write_tables(
        tmp_path,
        outage_pages=[
            page(poll_id, 0, body) for poll_id, body in enumerate(expected_by_body)
        ],
    )
    default_session = spark.newSession()
    assert default_session.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    outcomes = column(
        feeds.feed_poll_outcomes(default_session, input_dir), "poll_id", "outcome"
    )
    assert outcomes == dict(enumerate(expected_by_body.values()))

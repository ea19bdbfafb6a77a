"""Tests for polled feed syncs: table updates, run logging and failure recovery."""

from __future__ import annotations

from pathlib import Path
from unittest import mock

import pytest

from stormgrid.plans.audits.integrity import sync_health
from stormgrid.plans.ingest import sync, updates
from stormgrid.plans.ingest.feeds import FEEDER_FEED, OUTAGE_FEED
from stormgrid.plans.ingest.sync import FeedSync, SyncError, SyncReport
from stormgrid.schemas import FEEDERS, OUTAGE_PAGES, OUTAGES, SUBSTATIONS
from stormgrid.sources.feature_service import FeatureService
from tests.fake_service import FakeTransport
from tests.support import (
    time_at,
    column,
    make_feeder,
    feeder_feature,
    make_df,
    collect_by_key,
    make_message,
    outage,
    outage_feature,
    page,
    poll,
    stopped_at_commit,
    make_substation,
    write_tables,
)

VALID_POLL = poll(
    1,
    [outage_feature(outage_id="stored", status="RESTORED", feeder_id="elsewhere")],
    [
        outage_feature(outage_id="new", feeder_id="F"),
        outage_feature(outage_id="new", CAUSE="wind"),
    ],
)
INVALID_POLL = poll(
    2, [outage_feature(outage_id="stored"), outage_feature(outage_id="")]
)
EXPECTED_SYNC_LOG = {1: "ok", 2: "error: no_id in feature 1 at offset 0"}


@pytest.fixture
def data(tmp_path) -> str:
    return write_tables(
        tmp_path,
        substations=[make_substation("S")],
        feeders=[
            make_feeder("F", substation_id="S", phase="ABC", customers_served=700)
        ],
        outages=[outage("stored", feeder_id="F", crew_notes="made up for the test")],
        outage_pages=VALID_POLL + INVALID_POLL,
        feeder_pages=poll(
            1, [feeder_feature(FEEDER_ID="F", PHASE="A", customers_served=0)]
        ),
    )


@pytest.fixture
def outages(warehouse, data) -> FeedSync:
    return FeedSync(
        warehouse.start_from(data, SUBSTATIONS, FEEDERS, OUTAGES), OUTAGE_FEED
    )


def read_public_outage_ids(warehouse) -> set[str]:
    return set(
        collect_by_key(warehouse.public_layers.read("outages_public"), "outage_id")
    )


def test_valid_poll_is_merged_logged_and_published(spark, warehouse, outages):
    assert outages.run(make_df(spark, OUTAGE_PAGES, VALID_POLL * 2)) == SyncReport(
        1, 0, 3
    )

    rows_by_id = collect_by_key(warehouse.read(OUTAGES), "outage_id")
    updated = rows_by_id["stored"]
    inserted = rows_by_id["new"]
    assert (updated["status"], updated["feeder_id"], updated["crew_notes"]) == (
        "restored",
        "F",
        None,
    )
    assert (inserted["feeder_id"], inserted["cause_category"]) == ("F", "wind")
    assert inserted["started_at"] == VALID_POLL[1]["fetched_at"]
    assert read_public_outage_ids(warehouse) == {"new"}
    assert column(outages.log(), "poll_id", "rows_upserted") == {1: 3}

    versions_before = warehouse.tables.versions(), warehouse.public_layers.versions()
    assert outages.run(make_df(spark, OUTAGE_PAGES, VALID_POLL)) == SyncReport()
    assert (
        warehouse.tables.versions(),
        warehouse.public_layers.versions(),
    ) == versions_before


def test_invalid_poll_is_logged_as_running_then_fails_without_changing_table(
    spark, outages
):
    version_before = outages.warehouse.tables.version("outages")
    outages.receive(make_df(spark, OUTAGE_PAGES, INVALID_POLL))
    assert column(outages.log(), "poll_id", "status") == {2: "running"}
    assert outages.settle() == SyncReport(failed=1)
    assert column(outages.log(), "poll_id", "status") == {2: EXPECTED_SYNC_LOG[2]}
    assert outages.warehouse.tables.version("outages") == version_before


@pytest.mark.parametrize(
    "commit", [1, 2, 3], ids=["receiving", "settling", "publishing"]
)
def test_interrupted_sync_resumes_on_next_run(spark, data, warehouse, outages, commit):
    with stopped_at_commit(commit):
        sync.outage_sync(spark, data, warehouse.root)
    synced_df = sync.outage_sync(spark, data, warehouse.root)
    assert column(synced_df, "outage_id", "status") == {
        "stored": "restored",
        "new": "active",
    }
    assert column(outages.log(), "poll_id", "status") == EXPECTED_SYNC_LOG
    assert read_public_outage_ids(warehouse) == {"new"}


def test_end_to_end_sync_resumes_and_publishes_exactly_two_layers(
    spark, data, warehouse, outages
):
    with stopped_at_commit(4):
        sync.sync_to_public_map(spark, data, warehouse.root)
    tiles_df = sync.sync_to_public_map(spark, data, warehouse.root)

    assert column(tiles_df, "zoom", "outage_id") == dict.fromkeys(range(7, 17), "new")
    assert warehouse.public_layers.versions().keys() == {
        "outages_public",
        "feeders_public",
    }
    assert column(FeedSync(warehouse, FEEDER_FEED).log(), "poll_id", "status") == {
        1: "ok"
    }
    feeder = collect_by_key(warehouse.read(FEEDERS), "feeder_id")["F"]
    assert (feeder["substation_id"], feeder["phase"], feeder["customers_served"]) == (
        "S",
        "A",
        700,
    )


def test_strict_sync_raises_for_rejected_polls_after_applying_valid_polls(
    spark, data, warehouse
):
    with pytest.raises(SyncError, match="1 failed"):
        sync.outage_sync(spark, data, warehouse.root, strict=True)
    assert read_public_outage_ids(warehouse) == {"new"}

    [health] = collect_by_key(
        sync_health(spark, warehouse.root, time_at(minutes=5)), "source"
    ).values()
    assert (health["latest_status"], health["stale"], health["alert"]) == (
        EXPECTED_SYNC_LOG[2],
        False,
        True,
    )


def test_poll_invalidated_by_late_page_is_rolled_back(spark, warehouse, outages):
    earlier_poll = poll(0, [outage_feature(outage_id="stored", CAUSE="vehicle")])
    outages.run(make_df(spark, OUTAGE_PAGES, earlier_poll + VALID_POLL))
    outages.run(make_df(spark, OUTAGE_PAGES, [page(1, 50, [])]))

    assert column(outages.log(), "poll_id", "status") == {
        0: "ok",
        1: "error: gap at offset 50",
    }
    assert column(warehouse.read(OUTAGES), "outage_id", "cause_category") == {
        "stored": "vehicle"
    }
    assert read_public_outage_ids(warehouse) == {"stored"}


def test_poll_rollback_preserves_writes_from_other_jobs(
    spark, tmp_path, warehouse, outages
):
    def push_message(job, message: dict) -> None:
        input_dir = write_tables(
            tmp_path / message["outage_id"], outage_updates=[message]
        )
        job(spark, input_dir, warehouse.root)

    def run_sync(pages: list[dict]) -> None:
        outages.run(make_df(spark, OUTAGE_PAGES, pages))

    run_sync(poll(0, [outage_feature(outage_id="stored", CAUSE="vehicle")]))
    push_message(
        updates.insert_new_outages, make_message(1, "pushed", cause_category="planned")
    )
    run_sync(
        poll(
            1,
            [
                outage_feature(outage_id=k, CAUSE="wind")
                for k in ("stored", "pushed", "x")
            ],
        )
    )
    push_message(updates.restore_outages, make_message(2, "stored", status="restored"))
    run_sync([page(1, 50, [])])

    rows_by_id = collect_by_key(warehouse.read(OUTAGES), "outage_id")
    states = {
        key: (r["cause_category"], r["status"], r["restored_at"])
        for key, r in rows_by_id.items()
    }
    assert states == {
        "stored": ("vehicle", "restored", time_at(minutes=2)),
        "pushed": ("planned", "active", None),
    }
    assert read_public_outage_ids(warehouse) == {"pushed"}


def test_successive_rollbacks_fall_back_to_latest_valid_poll(spark, warehouse, outages):
    def sync_and_read_causes(pages: list[dict]) -> dict:
        outages.run(make_df(spark, OUTAGE_PAGES, pages))
        return column(warehouse.read(OUTAGES), "outage_id", "cause_category")

    def make_two_outage_poll(poll_id: int) -> list[dict]:
        features = [
            outage_feature(outage_id=k, CAUSE=str(poll_id)) for k in ("stored", "new")
        ]
        return poll(poll_id, features)

    sync_and_read_causes(make_two_outage_poll(2))
    sync_and_read_causes(make_two_outage_poll(3))
    out_of_order_poll = poll(1, [outage_feature(outage_id="stored", CAUSE="1")])
    assert sync_and_read_causes([page(2, 50, []), *out_of_order_poll]) == {
        "stored": "3",
        "new": "3",
    }
    assert sync_and_read_causes([page(3, 50, [])]) == {"stored": "1"}


def test_batch_does_not_read_unrelated_processed_polls(spark, warehouse, outages):
    outages.run(make_df(spark, OUTAGE_PAGES, VALID_POLL))
    # Corrupt the processed poll's files so that any attempt to read them fails.
    for file in Path(warehouse.root, "private/inbox").rglob("*.parquet"):
        file.write_text("unreadable")
    later_poll = poll(5, [outage_feature(outage_id="new", CAUSE="hail")])
    assert outages.run(
        make_df(spark, OUTAGE_PAGES, VALID_POLL + later_poll)
    ) == SyncReport(1, 0, 1)
    assert outages.run(make_df(spark, OUTAGE_PAGES, [page(5, 50, [])])) == SyncReport(
        failed=1
    )
    assert (
        column(warehouse.read(OUTAGES), "outage_id", "cause_category")["new"] == "wind"
    )


def test_poll_killed_during_fetch_remains_logged_as_running(outages):
    service = FeatureService("https://north.example/0", transport=FakeTransport([]))
    with mock.patch.object(sync, "scan_service", side_effect=SystemExit), pytest.raises(
        SystemExit
    ):
        outages.poll(service)
    outages.poll(service)
    assert column(outages.log(), "poll_id", "status") == {1: "running", 2: "ok"}


def test_live_polls_get_sequential_ids_and_log_fetch_failures(warehouse, outages):
    features = [outage_feature(outage_id=f"live {index}") for index in range(5)]

    def make_service(**transport_options: object) -> FeatureService:
        transport = FakeTransport(features, cap=2, **transport_options)
        return FeatureService("https://north.example/0", transport=transport)

    assert outages.poll(make_service(failures={2: (403, "")})) == SyncReport(failed=1)
    assert outages.poll(make_service()) == SyncReport(1, 0, 5)
    statuses = column(outages.log(), "poll_id", "status")
    assert statuses == {1: "error: http_error at offset 2", 2: "ok"}
    assert len(read_public_outage_ids(warehouse)) == 6

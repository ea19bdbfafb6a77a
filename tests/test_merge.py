"""Tests for set-based table updates against a row-by-row reference implementation."""

from __future__ import annotations

import pytest

from stormgrid.operators.constraints import ConstraintError, apply_defaults
from stormgrid.operators.merge import OUTAGE_MERGE_RULE, PARTIAL_OUTAGE_MERGE_RULE
from stormgrid.operators.messages import merge_messages, find_rejected_messages
from stormgrid.plans.ingest import load, updates
from stormgrid.plans.network import assets
from stormgrid.schemas import (
    DEVICES,
    FEEDERS,
    OUTAGE_UPDATES,
    OUTAGES,
    REJECTED_UPDATES,
    STORED_LAYERS,
)
from stormgrid.sources.warehouse import read_tables
from tests.support import (
    assert_same_rows,
    time_at,
    column,
    make_device,
    make_feeder,
    collect_by_key,
    append_file,
    make_message,
    outage,
    point,
    collect_rows,
    run_statement,
    stopped_at_commit,
    read_stored_rows,
    make_substation,
    write_tables,
)

DETAIL_COLUMNS = (
    "cause_category",
    "crew_notes",
    "est_restoration",
    "customers_affected",
)


def apply_updates_sequentially(data_dir: str, keep_known: bool) -> tuple[dict, set]:
    """Apply messages in order and return the resulting outages and the rejected update IDs."""
    outages_by_id = {
        row["outage_id"]: row for row in read_stored_rows(data_dir, "outages")
    }
    valid_feeder_ids = {
        None,
        *[row["feeder_id"] for row in read_stored_rows(data_dir, "feeders")],
    }
    rejected_ids = set()
    for message in sorted(
        read_stored_rows(data_dir, "outage_updates"), key=lambda row: row["update_id"]
    ):
        key = message["outage_id"]
        is_orphan = (
            key not in outages_by_id and message["feeder_id"] not in valid_feeder_ids
        )
        if is_orphan or None in (key, message["lon"], message["lat"]):
            rejected_ids.add(message["update_id"])
            continue
        started_at = message["started_at"] or message["received_at"]
        insert_values = {
            "outage_id": key,
            "feeder_id": message["feeder_id"],
            "started_at": started_at,
        }
        row = outages_by_id.setdefault(
            key, dict.fromkeys(OUTAGES.columns) | insert_values
        )
        row["status"] = (message["status"] or "active").lower()
        row["geom"] = point(message["lon"], message["lat"])
        row |= {
            name: message[name]
            for name in DETAIL_COLUMNS
            if not keep_known or message[name] is not None
        }
    return outages_by_id, rejected_ids


@pytest.mark.parametrize("keep_known", [False, True])
def test_merge_matches_sequential_updates(spark, awkward, like_a_cluster, keep_known):
    tables = read_tables(spark, awkward, OUTAGES, OUTAGE_UPDATES, FEEDERS)
    merged_df = merge_messages(
        *tables, PARTIAL_OUTAGE_MERGE_RULE if keep_known else OUTAGE_MERGE_RULE
    )
    expected_outages, rejected_ids = apply_updates_sequentially(awkward, keep_known)
    assert (
        collect_by_key(merged_df.select(*OUTAGES.columns), "outage_id")
        == expected_outages
    )
    assert (
        collect_by_key(find_rejected_messages(*tables), "update_id").keys()
        == rejected_ids
    )


def test_upsert_is_atomic_and_idempotent(spark, awkward, warehouse):
    warehouse.start_from(awkward, FEEDERS, OUTAGES)
    with stopped_at_commit(1):
        updates.upsert_outage_updates(spark, awkward, warehouse.root)
    assert_same_rows(warehouse.read(OUTAGES), read_stored_rows(awkward, "outages"))

    updates.upsert_outage_updates(spark, awkward, warehouse.root)
    reasons = column(warehouse.read(REJECTED_UPDATES), "update_id", "reason")
    assert set(reasons.values()) == {"no_id", "no_position", "unknown_feeder"}
    assert warehouse.tables.read("outages").schema == OUTAGES.schema
    rerun_df = updates.upsert_outage_updates(spark, awkward, warehouse.root)
    assert_same_rows(rerun_df, run_statement(awkward, "upsert_outage_updates"))


@pytest.mark.parametrize(
    ("job", "flag"),
    [(updates.insert_new_outages, "inserted"), (updates.restore_outages, "changed")],
)
def test_job_writes_result_and_rerun_flags_no_rows(
    spark, awkward, warehouse, job, flag
):
    first_run_rows = collect_rows(job(spark, awkward, warehouse.root))
    assert any(row[flag] for row in first_run_rows)
    assert warehouse.tables.read("outages").schema == OUTAGES.schema
    assert_same_rows(
        job(spark, awkward, warehouse.root),
        [row | {flag: False} for row in first_run_rows],
    )


def test_watermark_advances_only_after_successful_nonempty_pull(
    spark, tmp_path, warehouse
):
    edits = [
        make_message(1, "old", edited_at=time_at(hours=25)),
        make_message(2, "new", edited_at=time_at(hours=26)),
    ]
    input_dir = write_tables(tmp_path / "a", outage_updates=edits)
    empty_dir = write_tables(tmp_path / "b")

    def run_pull(data_dir: str) -> dict:
        pulled_df = updates.incremental_outage_pull(spark, data_dir, warehouse.root)
        return column(pulled_df, "outage_id", "next_mark")

    with stopped_at_commit(1):
        run_pull(input_dir)
    assert run_pull(input_dir) == {"old": time_at(hours=26), "new": time_at(hours=26)}
    assert run_pull(empty_dir) == {}
    append_file(
        input_dir,
        "outage_updates",
        [make_message(3, "newer", edited_at=time_at(hours=27))],
    )
    assert run_pull(input_dir) == {"new": time_at(hours=27), "newer": time_at(hours=27)}


def test_missing_columns_get_default_values(spark):
    df = spark.createDataFrame([("a",)], "outage_id string")
    [row] = collect_rows(apply_defaults(df, OUTAGES, as_of=time_at(hours=1)))
    expected_values = {
        "outage_id": "a",
        "status": "active",
        "started_at": time_at(hours=1),
    }
    assert row == dict.fromkeys(OUTAGES.columns) | expected_values


def test_appending_duplicate_key_fails_and_leaves_table_unchanged(
    spark, tmp_path, warehouse
):
    input_dir = write_tables(
        tmp_path,
        feeders=[make_feeder("F")],
        devices=[make_device("D", device_type="fuse")],
    )
    assets.points_along_feeders(spark, input_dir, warehouse.root, count=2)
    with pytest.raises(ConstraintError, match="repeated_key"):
        assets.points_along_feeders(spark, input_dir, warehouse.root, count=3)
    device_types = column(warehouse.read(DEVICES), "device_id", "device_type")
    assert device_types == {"D": "fuse", "F-P1": None, "F-P2": None}


def test_load_writes_typed_tables_and_publishes_only_loaded_rows(
    spark, tmp_path, warehouse
):
    input_dir = write_tables(
        tmp_path,
        substations=[make_substation("S")],
        feeders=[
            make_feeder("good", substation_id="S"),
            make_feeder("bad", substation_id="gone"),
        ],
        outages=[outage("shown", feeder_id="good"), outage("hidden", feeder_id="bad")],
    )
    load.network_load(spark, input_dir, warehouse.root)

    for table in STORED_LAYERS:
        assert warehouse.tables.read(table.name).schema == table.schema
    rejected_df = warehouse.tables.read("outages_rejected")
    assert column(rejected_df, "outage_id", "reason") == {"hidden": "rejected_parent"}
    assert list(
        collect_by_key(warehouse.public_layers.read("outages_public"), "outage_id")
    ) == ["shown"]
    assert list(
        collect_by_key(warehouse.public_layers.read("feeders_public"), "feeder_id")
    ) == ["good"]


@pytest.mark.parametrize(
    ("outages", "rule"),
    [
        ([outage("a"), outage("a")], "repeated_key"),
        ([outage("a", geom=None)], "null_geom"),
    ],
)
def test_load_commits_nothing_on_constraint_violation(
    spark, tmp_path, warehouse, outages, rule
):
    input_dir = write_tables(
        tmp_path, substations=[make_substation("S")], outages=outages
    )
    with pytest.raises(ConstraintError, match=rule):
        load.network_load(spark, input_dir, warehouse.root)
    assert warehouse.tables.versions() == warehouse.public_layers.versions() == {}

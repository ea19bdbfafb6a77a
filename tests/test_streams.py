"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

from __future__ import annotations

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from unittest import mock

import pytest

from stormgrid.plans.ingest.sync import read_run_log
from stormgrid.schemas import REJECTED_UPDATES, STORED_LAYERS
from stormgrid.streaming import landing, monitors, polls, pushes
from tests.support import (
    assert_same_rows,
    time_at,
    column,
    make_feeder,
    append_file,
    make_message,
    run_statement,
    stopped_at_commit,
    read_stored_rows,
    write_tables,
)


def run_stream_with_interruption(
    spark, job, source_dir: str, table: str, landing_dir: Path, warehouse, stop_at: int
):
    """Stream the table's rows in random order from three files and return the final result.

    The first run processes one file. The other two then land, the second run is interrupted at
    commit `stop_at`, and a third run resumes the stream.
    """
    for layer in STORED_LAYERS:
        append_file(landing_dir, layer.name, read_stored_rows(source_dir, layer.name))
    rows = read_stored_rows(source_dir, table)
    random.Random(3).shuffle(rows)
    run_stream = partial(
        job, spark, str(landing_dir), warehouse.root, files_per_batch=1
    )

    append_file(landing_dir, table, rows[0::3])
    run_stream()
    append_file(landing_dir, table, rows[1::3])
    append_file(landing_dir, table, rows[2::3])
    with stopped_at_commit(stop_at):
        run_stream()
    return run_stream()


@pytest.mark.parametrize(
    ("job", "kind"),
    [(polls.stream_outage_sync, "outage"), (polls.stream_feeder_sync, "feeder")],
)
def test_polls_split_across_micro_batches_match_batch_table_and_log(
    spark, awkward, tmp_path, warehouse, job, kind
):
    synced_df = run_stream_with_interruption(
        spark, job, awkward, f"{kind}_pages", tmp_path, warehouse, stop_at=2
    )
    assert_same_rows(synced_df, run_statement(awkward, f"{kind}_sync"))
    expected_runs = [
        run
        for run in run_statement(awkward, "sync_run_outcomes")
        if run["kind"] == kind
    ]
    assert_same_rows(read_run_log(warehouse).drop("status"), expected_runs)

    versions_before = warehouse.tables.versions()
    job(spark, str(tmp_path), warehouse.root)
    assert warehouse.tables.versions() == versions_before


def test_out_of_order_messages_match_batch_layer_and_rejected_updates(
    spark, awkward, tmp_path, warehouse
):
    job = pushes.stream_pushed_public_outages
    layer_df = run_stream_with_interruption(
        spark, job, awkward, "outage_updates", tmp_path, warehouse, stop_at=3
    )
    assert_same_rows(layer_df, run_statement(awkward, "updated_outages_public"))
    rejected_rows = run_statement(awkward, "rejected_outage_updates")
    expected_reasons = {row["update_id"]: row["reason"] for row in rejected_rows}
    assert (
        column(warehouse.read(REJECTED_UPDATES), "update_id", "reason")
        == expected_reasons
    )


@pytest.mark.parametrize(
    ("job", "table", "statement"),
    [
        (pushes.stream_live_cause_totals, "outage_updates", "live_cause_totals"),
        (monitors.stream_update_quality, "outage_updates", "update_quality"),
        (monitors.stream_sync_staleness, "sync_log", "stale_periods"),
    ],
)
def test_stateful_streams_do_not_double_count_after_restart(
    spark, awkward, tmp_path, warehouse, job, table, statement
):
    result_df = run_stream_with_interruption(
        spark, job, awkward, table, tmp_path, warehouse, stop_at=2
    )
    assert_same_rows(result_df, run_statement(awkward, statement))


EXTRA_ROW_BY_TABLE = {
    "outage_updates": make_message(10**6, "one more"),
    "sync_log": dict(
        run_id=10**6,
        started_at=time_at(),
        finished_at=time_at(),
        source="new",
        status="ok",
    ),
}


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (pushes.stream_live_cause_totals, "outage_updates"),
        (monitors.stream_update_quality, "outage_updates"),
        (monitors.stream_sync_staleness, "sync_log"),
    ],
)
def test_micro_batch_emits_only_updated_state_and_checkpoints_to_disk(
    spark, awkward, tmp_path, warehouse, job, table
):
    append_file(tmp_path, table, read_stored_rows(awkward, table))
    job(spark, str(tmp_path), warehouse.root)
    append_file(tmp_path, table, [EXTRA_ROW_BY_TABLE[table]])
    emitted_batches = []
    original_scratch_table = landing.scratch_table
    with mock.patch.object(
        landing,
        "scratch_table",
        lambda df: record_value(emitted_batches, original_scratch_table(df)),
    ):
        job(spark, str(tmp_path), warehouse.root)
    assert [batch_df.count() for batch_df in emitted_batches] == [1]
    assert any(Path(warehouse.root, "private/progress").rglob("*.changelog"))


def record_value(recorded_values: list, value: object) -> object:
    recorded_values.append(value)
    return value


def test_rejected_update_is_accepted_when_first_message_arrives_late(
    spark, tmp_path, warehouse
):
    second_message = make_message(2, "new", feeder_id="unknown", cause_category="wind")
    input_dir = write_tables(
        tmp_path, feeders=[make_feeder("F")], outage_updates=[second_message]
    )
    assert pushes.stream_pushed_public_outages(
        spark, input_dir, warehouse.root
    ).isEmpty()

    delayed_file = append_file(
        input_dir, "outage_updates", [make_message(1, "new", feeder_id="F")]
    )
    one_month_ago = time.time() - 30 * 86400
    os.utime(delayed_file, (one_month_ago, one_month_ago))
    layer_df = pushes.stream_pushed_public_outages(spark, input_dir, warehouse.root)
    assert column(layer_df, "outage_id", "cause_category") == {"new": "wind"}
    assert warehouse.read(REJECTED_UPDATES).isEmpty()


def test_running_stream_updates_table_as_files_arrive(spark, tmp_path, warehouse):
    def wait_for_totals(expected: dict) -> None:
        tables = warehouse.tables
        deadline = time.monotonic() + 60
        while not (
            tables.version("cause_totals")
            and column(tables.read("cause_totals"), "cause_category", "customers")
            == expected
        ):
            assert time.monotonic() < deadline and not stream_future.done()
            time.sleep(0.2)

    append_file(
        tmp_path,
        "outage_updates",
        [make_message(1, "a", cause_category="wind", customers_affected=9)],
    )
    job = partial(pushes.stream_live_cause_totals, spark, str(tmp_path), warehouse.root)
    with ThreadPoolExecutor(1) as pool:
        stream_future = pool.submit(job, every="200 milliseconds")
        try:
            wait_for_totals({"wind": 9})
            append_file(
                tmp_path,
                "outage_updates",
                [make_message(2, "a", status="Restored"), make_message(3, "b")],
            )
            wait_for_totals({None: 0})
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()

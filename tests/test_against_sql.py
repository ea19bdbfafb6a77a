"""Compare jobs with their reference SQL queries on sample, edge-case and empty tables."""

from __future__ import annotations

import math
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from stormgrid.plans.delivery import exports, public_layers, tiles, traffic
from stormgrid.plans.ingest import load, sync
from stormgrid.plans.reports import reliability
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_same_rows,
    point,
    collect_rows,
    settings,
    run_statement,
    read_stored_rows,
    write_tables,
)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, spark):
    with settings(spark, CLUSTER_LIKE_CONF if request.param == "awkward" else {}):
        yield request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(request, spark, data_dir):
    """Run the selected jobs concurrently, since a single small job leaves most cores idle."""
    dependent_tests = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    jobs = dict.fromkeys(item.callspec.params["job"] for item in dependent_tests)
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda job: collect_rows(job(spark, data_dir)), job)
            for job in jobs
        }


def test_run_log_outcomes_match_sql(spark, data_dir):
    runs = collect_rows(sync.sync_run_log(spark, data_dir))
    for run in runs:
        status = run.pop("status")
        assert status == "ok" if run["succeeded"] else status.startswith("error: ")
    assert_same_rows(runs, run_statement(data_dir, "sync_run_outcomes"))


def test_public_map_matches_sql_after_feeder_and_outage_sync(spark, data_dir, tmp_path):
    inputs = {
        name: read_stored_rows(data_dir, name) for name in ("outages", "outage_pages")
    }
    intermediate_dir = write_tables(
        tmp_path / "halfway", feeders=run_statement(data_dir, "feeder_sync"), **inputs
    )
    merged = run_statement(intermediate_dir, "outage_sync")
    outages = [row | {"geom": point(row["lon"], row["lat"])} for row in merged]
    synced_dir = write_tables(tmp_path / "synced", outages=outages)
    assert_same_rows(
        sync.sync_to_public_map(spark, data_dir),
        run_statement(synced_dir, "outage_tiles"),
    )


def test_feeder_tile_lengths_match_sql(spark, data_dir):
    lengths = tiles.feeder_tiles(spark, data_dir).drop("pieces")
    assert_same_rows(
        lengths, run_statement(data_dir, "feeder_tile_lengths"), tolerance=1e-6
    )


def test_viewers_are_estimated_within_five_percent(spark, data_dir):
    def sort_by_period(rows: list[dict]) -> list[dict]:
        return sorted(rows, key=lambda row: (row["period"], row["period_start"]))

    estimated = sort_by_period(
        collect_rows(traffic.distinct_map_viewers(spark, data_dir))
    )
    exact = sort_by_period(run_statement(data_dir, "exact_map_viewers"))
    for row in exact:
        row["viewers"] = pytest.approx(row["viewers"], rel=0.05, abs=2)
    assert estimated == exact


def test_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    durations = defaultdict(list)
    for row in run_statement(data_dir, "finished_outages"):
        durations[row["cause_category"]].append(row["micros"] / 60e6)

    for row in collect_rows(reliability.restoration_time_percentiles(spark, data_dir)):
        ranked = sorted(durations.pop(row["cause_category"]))
        assert row["outages"] == len(ranked)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            min_rank = max(1, math.floor((quantile - 0.005) * len(ranked)))
            max_rank = min(len(ranked), math.ceil((quantile + 0.005) * len(ranked)) + 1)
            assert ranked[min_rank - 1] <= row[name] <= ranked[max_rank - 1]
    assert not durations

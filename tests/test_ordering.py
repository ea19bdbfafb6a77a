"""Tests that row numbering, window and join results are independent of partitioning."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, desc

from stormgrid.operators import hot_keys
from stormgrid.operators.ordering import with_global_row_number, format_serial_id
from stormgrid.plans.audits.integrity import sync_failure_streaks
from stormgrid.plans.ingest.feeds import poll_snapshot_changes
from stormgrid.plans.ingest.updates import outage_state_history, rejected_outage_updates
from stormgrid.plans.network.assets import service_drop_lines
from stormgrid.plans.network.clusters import outage_areas
from stormgrid.plans.network.proximity import assets_off_feeder
from stormgrid.plans.reports.operations import affected_service_points
from tests.support import assert_same_rows, column, run_statement


@pytest.mark.parametrize("count", [0, 2, 1000])
def test_row_numbers_are_contiguous_across_partitions(spark, like_a_cluster, count):
    numbered_df = with_global_row_number(
        spark.range(count).repartition(7), [desc("id")], "number"
    )
    assert column(numbered_df, "id", "number") == {i: count - i for i in range(count)}


def test_serial_id_is_zero_padded_without_truncation(spark):
    labels = spark.range(99, 1001, 901).withColumn(
        "label", format_serial_id(col("id"), "SUB", 3)
    )
    assert column(labels, "id", "label") == {99: "SUB099", 1000: "SUB1000"}


@pytest.mark.parametrize(
    "job",
    [
        affected_service_points,
        assets_off_feeder,
        outage_areas,
        outage_state_history,
        poll_snapshot_changes,
        rejected_outage_updates,
        service_drop_lines,
        sync_failure_streaks,
    ],
)
def test_splitting_hot_keys_preserves_results(
    spark, awkward, like_a_cluster, monkeypatch, job
):
    monkeypatch.setattr(hot_keys, "ROWS_PER_KEY", 3)
    assert_same_rows(job(spark, awkward), run_statement(awkward, job.__name__))

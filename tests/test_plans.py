"""Tests for physical plan properties that matter at scale but are not visible in small results."""

from __future__ import annotations

import re
from unittest import mock

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from stormgrid.functions.geometry import line_box
from stormgrid.operators.joins import salted_join, skew_join
from stormgrid.operators.layers import with_bbox_column
from stormgrid.operators.redaction import feeders_public, outages_public
from stormgrid.operators.tiling import tile_lines, tile_points
from stormgrid.plans.delivery.map_windows import DEFAULT_VIEWPORT, features_in_window
from stormgrid.plans.delivery.tiles import outage_tiles
from stormgrid.plans.ingest import feeds, load, sync, updates
from stormgrid.plans.reports import reliability
from stormgrid.schemas import FEEDERS, OUTAGE_UPDATES, OUTAGES, BBOX_COLUMN
from stormgrid.session import ensure_parallelism
from stormgrid.sources.warehouse import read_tables, read_with_boxes
from tests.support import column, get_executed_plan, settings

# The JVM interprets methods above this size instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield


def test_redaction_avoids_shuffle_and_tiling_shuffles_only_before_explode(
    spark, sample
):
    outages, feeders = read_tables(spark, sample, OUTAGES, FEEDERS)
    assert "Exchange" not in get_executed_plan(tile_points(outages_public(outages)))
    assert "Exchange" not in get_executed_plan(feeders_public(feeders))
    for by_place in (False, True):
        plan = get_executed_plan(
            tile_lines(feeders_public(feeders), "feeder_id", by_place=by_place)
        )
        assert (
            plan.count("Exchange") == 1 and "Generate" not in plan.split("Exchange")[1]
        )


def test_ranking_applies_window_group_limit_before_shuffle(spark, sample):
    plan = get_executed_plan(reliability.worst_feeders(spark, sample))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_codegen_methods_stay_below_jit_size_limit(spark, awkward, capsys):
    [feeders] = read_tables(spark, awkward, FEEDERS)
    jobs = (
        feeds.outage_feed_mapping,
        feeds.feeder_feed_mapping,
        feeds.outage_feed_features,
    )
    for result in (
        tile_lines(feeders, "feeder_id"),
        *[job(spark, awkward) for job in jobs],
    ):
        result.collect()
        result.explain("codegen")
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
        assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, like_a_cluster
):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) key", "id"
    )
    low_threshold_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    }
    with settings(spark, low_threshold_conf):
        joined_df = skew_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key").agg(expr("sum(id / count)"))
        )


@pytest.mark.parametrize("hot_key", ["7", "null"])
def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, like_a_cluster, hot_key
):
    duplicates_df = spark.range(400_000, numPartitions=40).selectExpr(
        f"if(id > 0, {hot_key}, id) as id"
    )
    joined_df = salted_join(duplicates_df, spark.range(10), "id", "left")
    task_counts_df = (
        joined_df.withColumn("task", spark_partition_id()).groupBy("task").count()
    )
    rows_per_task = column(task_counts_df, "task", "count").values()
    assert sum(rows_per_task) == 400_000 and max(rows_per_task) <= 200_000


def test_ensure_parallelism_repartitions_only_tables_with_few_files(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    spark.range(1000, numPartitions=cores).write.parquet(str(tmp_path / "numbers"))
    multi_file_df = spark.read.parquet(str(tmp_path / "numbers"))
    assert ensure_parallelism(multi_file_df) is multi_file_df
    assert (
        ensure_parallelism(
            spark.read.parquet(multi_file_df.inputFiles()[0])
        ).rdd.getNumPartitions()
        == cores
    )


def test_ensure_parallelism_skips_single_file_with_enough_splits(spark, tmp_path):
    spark.range(100_000, numPartitions=1).write.parquet(str(tmp_path / "numbers"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1k"}):
        split_df = spark.read.parquet(str(tmp_path / "numbers")).filter("id > 5")
        assert ensure_parallelism(split_df) is split_df


def test_page_bodies_are_shuffled_once(spark, sample):
    assert (
        get_executed_plan(feeds.outage_feed_mapping(spark, sample)).count("Exchange")
        == 1
    )


def test_upsert_scans_messages_twice(spark, sample):
    [messages] = read_tables(spark, sample, OUTAGE_UPDATES)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    instrumented_df = messages.mapInArrow(count_rows, messages.schema)
    with mock.patch.object(updates, "read_table", return_value=instrumented_df):
        updates.upsert_outages_keep_known(spark, sample).collect()
    assert rows_scanned.value == 2 * messages.count()


def test_tile_lookup_prunes_partitions_by_zoom(spark, sample):
    plan = get_executed_plan(
        outage_tiles(spark, sample).filter("zoom = 12 and tile_x = 228")
    )
    assert re.search(r"PartitionFilters: .*zoom#\d+ = 12", plan)
    assert "EqualTo(tile_x,228)" in plan


def test_stored_bboxes_stay_current_and_support_predicate_pushdown(
    spark, sample, warehouse
):
    for job in (load.network_load, sync.feeder_sync):
        job(spark, sample, warehouse.root)
        lines = read_with_boxes(spark, warehouse.root, FEEDERS)
        stored_bboxes = column(lines, "feeder_id", BBOX_COLUMN)
        assert stored_bboxes and stored_bboxes == column(
            with_bbox_column(lines), "feeder_id", BBOX_COLUMN
        )
    lookup_df = features_in_window(spark, warehouse.root).filter("layer = 'feeders'")
    assert f"LessThanOrEqual({BBOX_COLUMN}.xmin,-159.8)" in get_executed_plan(lookup_df)
    intersecting_df = lines.filter(line_box(col("geom")).meets(DEFAULT_VIEWPORT))
    assert 0 < lookup_df.count() == intersecting_df.count() < len(stored_bboxes)

"""Streaming outage and feeder syncs over polled pages in the landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormgrid.operators.layers import with_lon_lat
from stormgrid.plans.ingest.feeds import FEEDER_FEED, OUTAGE_FEED, Feed
from stormgrid.plans.ingest.sync import FeedSync
from stormgrid.sources.warehouse import Warehouse
from stormgrid.streaming.landing import run_foreach_batch, read_stream


def _stream_feed(
    warehouse: Warehouse,
    data_dir: str,
    feed: Feed,
    every: str | None,
    files_per_batch: int | None,
) -> DataFrame:
    """Run the sync on each micro-batch. The inbox buffers pages until their poll is complete."""
    warehouse.start_from(data_dir, feed.table.parent, feed.table)
    pages = read_stream(warehouse.spark, data_dir, feed.pages, files_per_batch)
    run_foreach_batch(
        pages, warehouse, f"{feed.kind}_sync", FeedSync(warehouse, feed).run, every
    )
    return warehouse.read(feed.table)


def stream_outage_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the outages table and the public layers as polled pages arrive."""
    warehouse = Warehouse(spark, out_dir)
    return with_lon_lat(
        _stream_feed(warehouse, data_dir, OUTAGE_FEED, every, files_per_batch)
    )


def stream_feeder_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Merge the feeder pages received since the last run and republish the public layers."""
    return _stream_feed(
        Warehouse(spark, out_dir), data_dir, FEEDER_FEED, every, files_per_batch
    )

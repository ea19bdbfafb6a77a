"""Sync outages and feeders from polled pages.

A sync has two steps, each ending in one commit. ``receive`` parses new pages into an inbox and
logs their polls as running. ``settle`` validates the running polls, merges the valid ones and
closes their log rows. An interrupted job is therefore completed by the next run, and pages may be
late, duplicated or out of order. Batch and streaming jobs share this code.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by

from stormgrid.operators.constraints import find_orphan_rows
from stormgrid.operators.joins import skew_join, union_all
from stormgrid.operators.layers import (
    spatial_sort_order,
    with_lon_lat,
    with_bbox_column,
)
from stormgrid.operators.merge import (
    first_row_per_key,
    insert_position,
    upsert,
    revert_upsert,
)
from stormgrid.operators.pages import (
    filter_feature_entries,
    feed_position,
    validate_polls,
)
from stormgrid.plans.delivery.public_layers import publish_views
from stormgrid.plans.delivery.tiles import write_outage_tiles
from stormgrid.plans.ingest.feeds import FEEDER_FEED, FEEDS, OUTAGE_FEED, Feed
from stormgrid.plans.ingest.inbox import Inbox
from stormgrid.plans.ingest.run_logs import RunLog
from stormgrid.schemas import FEEDERS, OUTAGES, OUTAGES_PUBLIC, SUBSTATIONS, SYNC_RUNS
from stormgrid.session import run_concurrently, materialize, scratch_table
from stormgrid.sources.feature_service import FeatureService, scan_service
from stormgrid.sources.warehouse import Warehouse, read_table

logger = logging.getLogger(__name__)

# Lineage column that records which features a synced row's values came from.
POLL_LEDGER = "_polls"


class SyncError(RuntimeError):
    """Raised when some polls were rejected. The rest were applied; see the run log for details."""


class SyncReport(NamedTuple):
    """Counts of accepted polls, rejected polls and features in accepted polls for one run."""

    accepted: int = 0
    failed: int = 0
    features: int = 0

    def __str__(self) -> str:
        return f"{self.accepted} polls applied with {self.features} features; {self.failed} failed"

    def require_success(self, kind: str) -> None:
        if self.failed:
            raise SyncError(f"{kind} sync: {self}")


class FeedSync:
    """Syncs one feed into a warehouse that contains its target table and that table's parent."""

    def __init__(self, warehouse: Warehouse, feed: Feed, keep_zero: bool = False):
        self.warehouse = warehouse
        self.feed = feed
        self.keep_zero = keep_zero
        self._store = warehouse.tables
        self._inbox = Inbox(warehouse, feed.kind)
        self._log = RunLog(warehouse, feed.kind)
        self._withdrawn = f"{feed.kind}_runs_withdrawn"

    def log(self) -> DataFrame:
        """Return one log row per started or received poll."""
        return self._log.rows()

    def run(self, pages: DataFrame) -> SyncReport:
        """Ingest saved pages, apply the valid and complete polls, and republish the views."""
        self.receive(pages)
        report = self.settle()
        publish_views(self.warehouse)
        return report

    def poll(self, service: FeatureService, connections: int = 8) -> SyncReport:
        """Poll a live service and sync the result. The poll is logged before the first request."""
        poll_id = self._log.begin(service.url)["poll_id"]
        pages = scan_service(
            self._store.spark, service, poll_id, connections, keep_failures=True
        )
        return self.run(materialize(pages))

    def receive(self, pages: DataFrame) -> None:
        """Add previously unseen pages to the inbox and log their polls as running."""
        seen = self._inbox.seen_around(pages)
        entries = self.feed.mapped_entries(pages, self.keep_zero, seen)
        new_pages = self._inbox.add(entries)
        if seen is not None and new_pages.isEmpty():
            return

        runs_to_open = new_pages.groupBy("poll_id").agg(
            min_by("source", "result_offset").alias("source"),
            F.min("fetched_at").alias("started_at"),
        )
        index_version, log_versions = run_concurrently(
            self._store.spark,
            partial(self._inbox.stage_index, new_pages, entries.schema),
            partial(self._log.stage_opening, runs_to_open),
        )
        self._store.commit({self._inbox.index_name: index_version, **log_versions})

    def settle(self, parents: DataFrame | None = None) -> SyncReport:
        """Validate the running polls, merge the valid ones and close their log rows.

        Foreign keys are checked against ``parents``, which defaults to the current parent table.
        Each log row records its ``batch`` and, in ``before``, that batch's before-image folder.
        """
        store, table = self._store, self.feed.table
        if self._inbox.is_empty() or not self._log.has_open_runs():
            return SyncReport()

        closed_runs, open_runs = self._log.closed_and_open()
        reopened_runs = closed_runs.filter("succeeded").join(
            open_runs, "poll_id", "left_semi"
        )
        if not reopened_runs.isEmpty():
            self._withdraw(reopened_runs, closed_runs.filter("succeeded"))

        entries = self._inbox.entries_of(open_runs)
        parents = store.read(table.parent.name) if parents is None else parents
        outcomes = scratch_table(
            validate_polls(entries, self._orphans(entries, parents))
        )
        count_exprs = (
            "count_if(succeeded)",
            "count_if(not succeeded)",
            "zeroifnull(sum(rows_upserted))",
        )
        report = SyncReport(*outcomes.selectExpr(*count_exprs).first())

        features = filter_feature_entries(entries).join(
            outcomes.filter("succeeded"), "poll_id", "left_semi"
        )
        keys = features.select(table.key)
        before_folder = self._inbox.new_folder("before")
        batch_metadata = {
            "batch": lit(store.commit_number()).cast("long"),
            "before": lit(before_folder),
        }
        staging_fns = self._log.closing(outcomes.withColumns(batch_metadata))
        if report.features:
            merge_fn = partial(self._merge, features=features)
            staging_fns[table.name] = partial(
                store.stage_change, keys=keys, change=merge_fn, period=table.period
            )
        before_images = store.read(table.name).join(keys, table.key, "left_semi")
        store.commit_all(
            staging_fns, partial(self._inbox.keep, before_folder, before_images)
        )
        logger.info("%s sync: %s", self.feed.kind, report)
        return report

    def _withdraw(self, polls: DataFrame, applied_polls: DataFrame) -> None:
        """Roll back polls that were applied as complete and then received a late page."""
        store = self._store
        table = self.feed.table
        log_name = self._log.closed_name
        affected_keys = filter_feature_entries(self._inbox.entries_of(polls)).select(
            "poll_id", table.key
        )
        affected_keys = (
            affected_keys.join(polls, "poll_id")
            .select(table.key, "batch", "before")
            .distinct()
        )

        def remove_rolled_back_runs(runs: DataFrame) -> DataFrame:
            return runs.join(polls, "poll_id", "left_anti")

        changes = {
            self._withdrawn: store.stage_append(self._withdrawn, affected_keys),
            log_name: store.stage_change(
                log_name,
                polls.select("poll_id"),
                remove_rolled_back_runs,
                SYNC_RUNS.period,
            ),
        }
        # A before-image may contain values from a previously rolled-back poll, so rebuild each row
        # starting from the earliest rolled-back poll that affected it.
        rollback_history = store.load(changes[self._withdrawn]).join(
            affected_keys, table.key, "left_semi"
        )
        replay_starts = scratch_table(
            first_row_per_key(rollback_history, [table.key], col("batch"))
        )
        if not replay_starts.isEmpty():
            keys = replay_starts.select(table.key)
            revert_fn = self._reverting(polls, applied_polls, replay_starts)
            changes[table.name] = store.stage_change(
                table.name, keys, revert_fn, table.period
            )
        store.commit(changes)

    def _reverting(
        self, polls: DataFrame, applied_polls: DataFrame, starts: DataFrame
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a transform that rolls back ``polls``, preserving later writes by other jobs.

        Affected rows are rebuilt from their before-images by replaying the polls applied since,
        once with and once without ``polls``. Older polls are not read.
        """
        key = self.feed.table.key
        schema = self._store.current(self.feed.table.name).schema
        batches = starts.select("batch", "before").distinct().collect()
        before_images = union_all(
            self._inbox.load([folder], schema).join(
                starts[starts.batch == batch], key, "semi"
            )
            for batch, folder in batches
        )
        polls_to_replay = applied_polls.filter(col("batch") >= min(batches).batch)
        features = skew_join(
            filter_feature_entries(self._inbox.entries_of(polls_to_replay)),
            starts,
            [key],
            "semi",
        )
        remaining_features = features.join(polls, "poll_id", "left_anti")
        replayed_states = self._merge(before_images, features), self._merge(
            before_images, remaining_features
        )
        return lambda stored: self._laid_out(
            revert_upsert(stored, *replayed_states, key, POLL_LEDGER)
        )

    def _orphans(self, entries: DataFrame, parents: DataFrame) -> DataFrame:
        """Return otherwise valid features that would violate the foreign key, setting ``fault``."""
        table = self.feed.table
        foreign_key = self.feed.table.parent.key
        orphans = find_orphan_rows(
            filter_feature_entries(entries).filter("fault is null"),
            parents,
            foreign_key,
        )
        if foreign_key in self.feed.rule.set_once:
            # Rows not inserted by the feed keep their foreign key, so updates cannot orphan them.
            stored = self._store.read(table.name)
            non_feed_rows = stored.filter(insert_position(stored, POLL_LEDGER).isNull())
            orphans = orphans.join(non_feed_rows, table.key, "left_anti")
        return orphans.withColumn("fault", lit(f"unknown_{foreign_key}"))

    def _merge(self, stored: DataFrame, features: DataFrame) -> DataFrame:
        """Upsert features, defaulting missing timestamps to the page's ``fetched_at``."""
        fetched_at = col("fetched_at")
        timestamps = {
            name: coalesce(name, fetched_at) if name in features.columns else fetched_at
            for name in self.feed.table.stamped
        }
        rows = features.withColumns(timestamps)
        return self._laid_out(
            upsert(stored, rows, self.feed.rule, feed_position(), POLL_LEDGER)
        )

    def _laid_out(self, rows: DataFrame) -> DataFrame:
        """Recompute line bounding boxes and sort spatially for data skipping in bbox queries."""
        if self.feed.table.geometry_type == "Point":
            return rows
        return with_bbox_column(rows).sortWithinPartitions(*spatial_sort_order(rows))


def _sync_saved_pages(sync: FeedSync, data_dir: str, strict: bool) -> DataFrame:
    report = sync.run(read_table(sync.warehouse.spark, data_dir, sync.feed.pages))
    if strict:
        report.require_success(sync.feed.kind)
    return sync.warehouse.read(sync.feed.table)


def outage_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    keep_zero: bool = False,
) -> DataFrame:
    """Apply the saved outage polls, republish, and return the stored outages.

    An outage's latest feature overwrites its state, even with nulls, but not its feeder or start
    time. With ``strict``, rejected polls raise ``SyncError`` after all valid polls are applied.
    """
    warehouse = Warehouse(spark, out_dir).start_from(data_dir, FEEDERS, OUTAGES)
    sync = FeedSync(warehouse, OUTAGE_FEED, keep_zero)
    return with_lon_lat(_sync_saved_pages(sync, data_dir, strict))


def feeder_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    strict: bool = False,
    keep_zero: bool = False,
) -> DataFrame:
    """Apply the saved feeder polls, republish, and return the stored feeders.

    Sources may redact fields, so nulls never overwrite existing values. With ``strict``, rejected
    polls raise ``SyncError`` after all valid polls are applied.
    """
    warehouse = Warehouse(spark, out_dir).start_from(
        data_dir, SUBSTATIONS, FEEDERS, OUTAGES
    )
    return _sync_saved_pages(
        FeedSync(warehouse, FEEDER_FEED, keep_zero), data_dir, strict
    )


def read_run_log(warehouse: Warehouse) -> DataFrame:
    """Union the run logs of both syncs, with a ``kind`` column identifying the feed."""
    return union_all(
        FeedSync(warehouse, feed).log().select(lit(feed.kind).alias("kind"), "*")
        for feed in FEEDS
    )


def sync_run_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run both syncs concurrently against the parent tables in ``data_dir``; return the run log."""
    warehouse = Warehouse(spark, out_dir).start_from(
        data_dir, SUBSTATIONS, FEEDERS, OUTAGES
    )

    def sync_feed(feed: Feed) -> None:
        sync = FeedSync(warehouse, feed)
        sync.receive(read_table(spark, data_dir, feed.pages))
        sync.settle(read_table(spark, data_dir, feed.table.parent))

    run_concurrently(spark, *[partial(sync_feed, feed) for feed in FEEDS])
    publish_views(warehouse)
    return read_run_log(warehouse)


def sync_to_public_map(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Sync the saved pages of both feeds and write the outage tiles.

    Feeders are merged first so that outages can reference new feeders. With ``strict``, rejected
    polls raise ``SyncError`` after the tiles reflect all valid polls.
    """
    warehouse = Warehouse(spark, out_dir).start_from(
        data_dir, SUBSTATIONS, FEEDERS, OUTAGES
    )
    outages = FeedSync(warehouse, OUTAGE_FEED)
    feeders = FeedSync(warehouse, FEEDER_FEED)

    def sync_feeders() -> SyncReport:
        feeders.receive(read_table(spark, data_dir, FEEDER_FEED.pages))
        return feeders.settle()

    outage_pages = read_table(spark, data_dir, OUTAGE_FEED.pages)
    feeder_report, _ = run_concurrently(
        spark, sync_feeders, partial(outages.receive, outage_pages)
    )
    outage_report = outages.settle()
    publish_views(warehouse)
    tiles = write_outage_tiles(
        warehouse, warehouse.public_layers.read(OUTAGES_PUBLIC.name)
    )
    if strict:
        feeder_report.require_success(FEEDER_FEED.kind)
        outage_report.require_success(OUTAGE_FEED.kind)
    return tiles

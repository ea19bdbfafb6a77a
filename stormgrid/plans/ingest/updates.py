"""Apply pushed update messages to the stored outages and report on those messages."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime, timezone
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, timestamp_micros, unix_micros

from stormgrid.functions.categories import normalize_status
from stormgrid.operators import merge, messages
from stormgrid.operators.joins import flag_key_exists
from stormgrid.operators.layers import with_lon_lat
from stormgrid.plans.delivery.public_layers import publish_views
from stormgrid.plans.ingest.run_logs import MESSAGE_KIND, RunLog
from stormgrid.schemas import FEEDERS, OUTAGE_UPDATES, OUTAGES, REJECTED_UPDATES
from stormgrid.session import materialize, scratch_table
from stormgrid.sources.store import TableVersion
from stormgrid.sources.warehouse import Warehouse, read_table, read_tables

logger = logging.getLogger(__name__)

PULLED_OUTAGES = "outages_pulled"
# Starting watermark for a warehouse's first incremental pull.
INITIAL_WATERMARK = datetime(2024, 2, 1, tzinfo=timezone.utc)


def run_and_publish(warehouse: Warehouse, job: str, change: Callable[[], int]) -> None:
    """Apply ``change`` to the stored outages and republish the views, as one logged run.

    ``change`` must return the row count to record in the run log.
    """

    def run() -> int:
        row_count = change()
        publish_views(warehouse)
        return row_count

    RunLog(warehouse, MESSAGE_KIND).record(f"{OUTAGE_UPDATES.name}/{job}", run)


def count_messages(compacted: DataFrame) -> int:
    """Return the number of valid messages represented by the compacted messages."""
    return round(compacted.agg(F.sum("stands_for")).first()[0] or 0)


def _upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None, rule: merge.MergeRule
) -> DataFrame:
    warehouse = Warehouse(spark, out_dir).start_from(data_dir, FEEDERS, OUTAGES)
    updates = read_table(spark, data_dir, OUTAGE_UPDATES)
    run_and_publish(
        warehouse, "upsert", partial(_merge_batch, warehouse, updates, rule)
    )
    return with_lon_lat(warehouse.read(OUTAGES))


def _merge_batch(warehouse: Warehouse, pushed: DataFrame, rule: merge.MergeRule) -> int:
    """Merge a batch of messages in two scans: one to compact them and one to find rejects."""
    store = warehouse.tables
    feeders = warehouse.read(FEEDERS)
    compacted = messages.compact_messages(pushed, rule)

    def apply_updates(stored: DataFrame) -> DataFrame:
        return messages.merge_messages(stored, compacted, feeders, rule).select(
            stored.columns
        )

    def stage_rejected(table_name: str) -> TableVersion:
        rejected = messages.find_rejected_messages(
            store.read(OUTAGES.name), pushed, feeders, compacted
        )
        # Upserting into an existing table rereads the new rejects for their keys, so materialize.
        rejected = scratch_table(rejected) if store.version(table_name) else rejected
        return store.stage_upsert(
            table_name, rejected, ["update_id"], REJECTED_UPDATES.period
        )

    outage_ids = compacted.select("outage_id")
    stage_merge = partial(
        store.stage_change, keys=outage_ids, change=apply_updates, period=OUTAGES.period
    )
    store.commit_all({OUTAGES.name: stage_merge, REJECTED_UPDATES.name: stage_rejected})
    return count_messages(compacted)


def upsert_outage_updates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert messages into the outages using last-write-wins by arrival order, including nulls."""
    return _upsert(spark, data_dir, out_dir, merge.OUTAGE_MERGE_RULE)


def upsert_outages_keep_known(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert messages from a partial or redacted feed without overwriting values with nulls."""
    return _upsert(spark, data_dir, out_dir, merge.PARTIAL_OUTAGE_MERGE_RULE)


def rejected_outage_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the messages a merge would reject, with reasons, so that senders can fix them."""
    tables = read_tables(spark, data_dir, OUTAGES, OUTAGE_UPDATES, FEEDERS)
    rejected = messages.find_rejected_messages(*tables)
    return rejected.select(
        "update_id", "received_at", "outage_id", "feeder_id", "reason"
    )


def insert_new_outages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert each new outage from its first valid message, leaving existing outages unchanged."""
    warehouse = Warehouse(spark, out_dir).start_from(data_dir, FEEDERS, OUTAGES)
    updates = read_table(spark, data_dir, OUTAGE_UPDATES)
    insertable_rows = messages.get_insertable_rows(updates, warehouse.read(FEEDERS))
    stored = warehouse.read(OUTAGES)
    merged = merge.insert_if_absent(
        stored, insertable_rows, "outage_id", col("update_id")
    )
    get_new_rows = cache(lambda: materialize(merged.filter("inserted")))

    def insert() -> int:
        warehouse.tables.append(
            OUTAGES.name, get_new_rows().drop("inserted"), OUTAGES.period
        )
        return get_new_rows().count()

    run_and_publish(warehouse, "insert", insert)
    return with_lon_lat(merged.filter("not inserted").unionByName(get_new_rows()))


def restore_outages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Close active outages reported as restored, using the message's arrival time."""
    warehouse = Warehouse(spark, out_dir).start_from(data_dir, OUTAGES)
    restore_messages = (
        read_table(spark, data_dir, OUTAGE_UPDATES)
        .filter(normalize_status(col("status")) == "restored")
        .select("outage_id", col("received_at").alias("restored_at"))
    )
    changed = merge.restore_outages(warehouse.read(OUTAGES), restore_messages).filter(
        "changed"
    )
    get_restorations = cache(
        lambda: scratch_table(changed.select(restore_messages.columns))
    )

    def restore() -> int:
        version = warehouse.tables.stage_change(
            OUTAGES.name,
            get_restorations().select("outage_id"),
            lambda stored: merge.restore_outages(stored, get_restorations()).drop(
                "changed"
            ),
            OUTAGES.period,
        ).noting(changed=get_restorations().count())
        warehouse.tables.commit({OUTAGES.name: version})
        logger.info("%d outages restored", version.notes["changed"])
        return version.notes["changed"]

    run_and_publish(warehouse, "restore", restore)
    return with_lon_lat(
        flag_key_exists(
            warehouse.read(OUTAGES), get_restorations(), "outage_id", "changed"
        )
    )


def incremental_outage_pull(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: datetime = INITIAL_WATERMARK,
) -> DataFrame:
    """Pull the latest edit per outage since the stored watermark, or ``since`` if there is none.

    The next watermark is committed atomically with the rows, so a failed pull cannot advance it.
    """
    store = Warehouse(spark, out_dir).tables
    previous_version = store.version(PULLED_OUTAGES)
    watermark = previous_version.notes["mark"] if previous_version else None
    start_time = lit(since) if watermark is None else timestamp_micros(lit(watermark))

    updates = read_table(spark, data_dir, OUTAGE_UPDATES)
    version = store.stage(
        PULLED_OUTAGES, messages.build_incremental_feed(updates, start_time)
    )
    pulled_rows = store.load(version)
    next_watermark = pulled_rows.agg(
        coalesce(F.max(unix_micros("edited_at")), lit(watermark))
    ).first()[0]
    store.commit({PULLED_OUTAGES: version.noting(mark=next_watermark)})
    return pulled_rows.withColumn(
        "next_mark", timestamp_micros(lit(next_watermark).cast("long"))
    )


def outage_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each outage's state history in upstream edit order rather than arrival order."""
    return messages.build_state_history(read_table(spark, data_dir, OUTAGE_UPDATES))


def stale_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages left in a stale state because a late-arriving message overwrote a newer edit."""
    return messages.find_stale_overwrites(read_table(spark, data_dir, OUTAGE_UPDATES))

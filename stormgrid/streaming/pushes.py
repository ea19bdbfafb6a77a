"""Storm mode: stream pushed outage messages instead of waiting for polls."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from stormgrid.functions.aggregates import total
from stormgrid.functions.categories import normalize_status
from stormgrid.operators.layers import with_lon_lat
from stormgrid.operators.messages import (
    UNKNOWN_FEEDER,
    compact_messages,
    merge_messages,
    find_rejected_messages,
)
from stormgrid.plans.delivery.public_layers import publish_views
from stormgrid.plans.ingest.updates import count_messages, run_and_publish
from stormgrid.schemas import (
    DAY_SECONDS,
    FEEDERS,
    OUTAGE_UPDATES,
    OUTAGES,
    OUTAGES_PUBLIC,
    REJECTED_UPDATES,
    Period,
)
from stormgrid.session import run_concurrently
from stormgrid.sources.store import TableStore
from stormgrid.sources.warehouse import Warehouse
from stormgrid.streaming.landing import (
    run_foreach_batch,
    materialize_aggregate,
    read_stream,
)

CAUSE_TOTALS = "cause_totals"
_STATES = "outage_states"
_TALLIES = "cause_tallies"

# Partition by day received, so outages with no new messages stay in partitions that batches skip.
_RECEIVED_DAY_PERIOD = Period("received_at", DAY_SECONDS)


def apply_messages(warehouse: Warehouse, batch: DataFrame) -> None:
    """Merge a micro-batch into the outages table as one logged run, then republish."""
    run_and_publish(warehouse, "stream", partial(_merge_batch, warehouse, batch))


def _merge_batch(warehouse: Warehouse, batch: DataFrame) -> int:
    """Merge valid messages and quarantine the rejected ones.

    Messages rejected for an unknown feeder are retried whenever their outage receives another
    message, since a late-arriving earlier message may have made them valid.
    """
    store = warehouse.tables
    feeders = warehouse.read(FEEDERS)
    quarantined = store.read(REJECTED_UPDATES.name)
    retryable = quarantined.filter(col("reason") == UNKNOWN_FEEDER).drop("reason")
    outage_ids = batch.select("outage_id").distinct()
    candidates = batch.unionByName(retryable.join(outage_ids, "outage_id", "left_semi"))
    compacted = compact_messages(candidates)
    update_ids = candidates.select("update_id").distinct()

    def refresh_rejections(existing: DataFrame) -> DataFrame:
        rejected = find_rejected_messages(
            store.read(OUTAGES.name), candidates, feeders, compacted
        )
        return rejected.unionByName(existing.join(update_ids, "update_id", "left_anti"))

    merge = partial(merge_messages, messages=compacted, feeders=feeders)
    changes = {
        OUTAGES: (outage_ids, merge),
        REJECTED_UPDATES: (update_ids, refresh_rejections),
    }
    store.commit_all(
        {
            table.name: partial(
                store.stage_change, keys=keys, change=change, period=table.period
            )
            for table, (keys, change) in changes.items()
        }
    )
    return count_messages(compacted)


def stream_pushed_public_outages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the public outage layer from pushed messages and return it.

    Each stored outage records which messages its values came from, so late or duplicate
    messages never overwrite newer values.
    """
    warehouse = Warehouse(spark, out_dir).start_from(data_dir, FEEDERS, OUTAGES)
    warehouse.tables.create(REJECTED_UPDATES.name, REJECTED_UPDATES.schema)
    messages = read_stream(spark, data_dir, OUTAGE_UPDATES, files_per_batch)
    run_foreach_batch(
        messages, warehouse, "pushed_outages", partial(apply_messages, warehouse), every
    )
    publish_views(warehouse)
    return with_lon_lat(warehouse.public_layers.read(OUTAGES_PUBLIC.name))


def stream_live_cause_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally maintain active outage totals per cause from pushed messages.

    The streaming state holds each outage's latest message. Each micro-batch retracts the previous
    contribution of every changed outage and adds the new one, unless the outage is restored.
    """
    is_active = (normalize_status(col("status")) == "active").alias("active")
    state = struct(is_active, "cause_category", "customers_affected")
    latest_states = (
        read_stream(spark, data_dir, OUTAGE_UPDATES, files_per_batch)
        .filter(col("outage_id").isNotNull())
        .groupBy("outage_id")
        .agg(
            max_by(state, "update_id").alias("state"),
            F.max("received_at").alias("received_at"),
        )
    )
    warehouse = Warehouse(spark, out_dir)
    upsert = partial(_upsert_outage_states, warehouse.tables)
    return materialize_aggregate(latest_states, warehouse, CAUSE_TOTALS, upsert, every)


def _upsert_outage_states(store: TableStore, changed: DataFrame) -> None:
    """Upsert the changed outage states and update the totals per cause.

    Outages are counted by cause and size, so the maximum can be recomputed once the largest outage
    is restored. States and counts are committed atomically, which makes batch replays idempotent.
    """

    def to_deltas(states: DataFrame, sign: int) -> DataFrame:
        active = states.select("state.*").filter("active").drop("active")
        return active.withColumn("outages", lit(sign).cast("long"))

    previous = store.read_or_empty(_STATES, changed.schema).join(
        changed, "outage_id", "left_semi"
    )
    deltas = to_deltas(changed, 1).unionByName(to_deltas(previous, -1))
    updated_counts = (
        deltas.unionByName(store.read_or_empty(_TALLIES, deltas.schema))
        .groupBy("cause_category", "customers_affected")
        .agg(F.sum("outages").alias("outages"))
    )
    staged_states, staged_counts = run_concurrently(
        store.spark,
        partial(
            store.stage_upsert, _STATES, changed, ["outage_id"], _RECEIVED_DAY_PERIOD
        ),
        partial(store.stage, _TALLIES, updated_counts.filter("outages > 0")),
    )
    staged_totals = store.stage(
        CAUSE_TOTALS, _aggregate_cause_totals(store.load(staged_counts))
    )
    store.commit(
        {_STATES: staged_states, _TALLIES: staged_counts, CAUSE_TOTALS: staged_totals}
    )


def _aggregate_cause_totals(counts: DataFrame) -> DataFrame:
    outage_count = col("outages")
    customers_affected = col("customers_affected")
    return counts.groupBy("cause_category").agg(
        F.sum(outage_count).alias("active_outages"),
        total(outage_count * customers_affected).alias("customers"),
        F.max(customers_affected).alias("largest_outage"),
        total(when(customers_affected.isNull(), outage_count)).alias("n_missing"),
    )

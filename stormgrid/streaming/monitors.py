"""Data quality and freshness monitors that detect silent feed failures."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
)

from stormgrid.functions.times import (
    HOUR,
    MINUTE,
    micros_between,
    period_index,
    period_start,
)
from stormgrid.operators.health import max_source_age, is_successful
from stormgrid.operators.joins import skew_join
from stormgrid.operators.sequences import lead_value, apply_over_sequences
from stormgrid.plans import DEFAULT_AS_OF
from stormgrid.schemas import DAY_SECONDS, OUTAGE_UPDATES, SYNC_LOG, Period
from stormgrid.sources.store import TableStore
from stormgrid.sources.warehouse import Warehouse
from stormgrid.streaming.landing import (
    deduplicate_stream,
    materialize_aggregate,
    read_stream,
)

LATENESS_THRESHOLD = 10 * MINUTE

UPDATE_QUALITY = "update_quality"
STALE_PERIODS = "stale_periods"
_SLOTS, _GAPS = "success_slots", "success_gaps"


def stream_update_quality(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count nulls and late messages per hour, flagging hours where most customer counts are null."""
    hour = period_start(coalesce("edited_at", "received_at"), HOUR)
    checks = {
        "missing_id": isnull("outage_id"),
        "missing_customers": isnull("customers_affected"),
        "missing_position": isnull("lon") | isnull("lat"),
        "late": micros_between("edited_at", "received_at") > LATENESS_THRESHOLD,
    }
    messages = read_stream(spark, data_dir, OUTAGE_UPDATES, files_per_batch).select(
        "update_id",
        hour.alias("hour_start"),
        *[check.alias(name) for name, check in checks.items()],
    )
    hourly_counts = (
        deduplicate_stream(messages, "update_id")
        .groupBy("hour_start")
        .agg(
            count("*").alias("messages"),
            *[count_if(name).alias(name) for name in checks],
        )
    )
    warehouse = Warehouse(spark, out_dir)
    upsert = partial(_upsert_hourly_quality, warehouse.tables)
    return materialize_aggregate(
        hourly_counts, warehouse, UPDATE_QUALITY, upsert, every
    )


def _upsert_hourly_quality(store: TableStore, hours: DataFrame) -> None:
    with_alarm = hours.withColumn(
        "alarm", col("missing_customers") * 2 > col("messages")
    )
    store.commit(
        {UPDATE_QUALITY: store.stage_upsert(UPDATE_QUALITY, with_alarm, ["hour_start"])}
    )


def stream_sync_staleness(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    files_per_batch: int | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Stream the sync log and maintain a table of the periods in which each source was stale.

    Syncs are bucketed into time slots as long as the source's maximum age. No stale period fits
    inside a slot, so the state only needs each slot's first and last success, regardless of sync
    frequency or late data. If ``every`` is set, the current time is used instead of ``as_of``.
    """
    slots = (
        read_stream(spark, data_dir, SYNC_LOG, files_per_batch)
        .filter(is_successful() & col("finished_at").isNotNull())
        .groupBy("source", period_index("finished_at", max_source_age()).alias("slot"))
        .agg(
            F.min("finished_at").alias("first_success"),
            F.max("finished_at").alias("last_success"),
        )
    )
    warehouse = Warehouse(spark, out_dir)
    now = current_timestamp() if every else lit(as_of)
    upsert = partial(_upsert_slots, warehouse.tables, now)
    return materialize_aggregate(slots, warehouse, STALE_PERIODS, upsert, every)


def _upsert_slots(store: TableStore, now: Column, changed: DataFrame) -> None:
    """Upsert the changed slots, recompute their sources' gaps and refresh the stale periods.

    Other sources keep their existing gaps, with the open gap re-evaluated against ``now``.
    """
    monthly_period = Period("first_success", 30 * DAY_SECONDS)
    slots = store.stage_upsert(_SLOTS, changed, ["source", "slot"], monthly_period)
    sources = changed.select("source").distinct()
    recomputed = _find_gaps(
        skew_join(store.load(slots), sources, ["source"], "left_semi")
    )
    unchanged = skew_join(
        store.read_or_empty(_GAPS, recomputed.schema), sources, ["source"], "left_anti"
    )
    gaps = store.stage(_GAPS, recomputed.unionByName(unchanged))
    stale = store.load(gaps).filter(coalesce("stale_until", now) > col("stale_from"))
    store.commit(
        {_SLOTS: slots, _GAPS: gaps, STALE_PERIODS: store.stage(STALE_PERIODS, stale)}
    )


def _find_gaps(slots: DataFrame) -> DataFrame:
    """Return each source's closed stale periods and the open one after its last success."""
    next_success = lead_value("first_success")
    with_next = apply_over_sequences(
        slots,
        ["source"],
        ["slot"],
        lambda sequence: sequence.measure(stale_until=next_success),
    )
    stale_from = timestamp_micros(unix_micros("last_success") + max_source_age())
    gaps = with_next.select(
        "source", "last_success", stale_from.alias("stale_from"), "stale_until"
    )
    return gaps.filter("stale_until is null or stale_until > stale_from")

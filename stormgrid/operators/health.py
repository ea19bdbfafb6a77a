"""Data quality checks for silent failures: missing values, stale syncs and stuck rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    when,
)

from stormgrid.functions.aggregates import count_nulls
from stormgrid.functions.times import HOUR, MINUTE, SECOND, whole_seconds_between
from stormgrid.operators.redaction import filter_active
from stormgrid.operators.sequences import (
    SequenceWindow,
    apply_over_sequences,
    running_total,
)

# Maximum age of a source's last successful sync. Feeders sync daily, outages every few minutes.
FEEDER_SOURCE_MAX_AGE = 48 * HOUR
OUTAGE_SOURCE_MAX_AGE = 30 * MINUTE


def max_source_age() -> Column:
    """Return the freshness threshold for a log row's source, in microseconds."""
    is_feeder_source = col("source").contains("/feeders/")
    return when(is_feeder_source, FEEDER_SOURCE_MAX_AGE).otherwise(
        OUTAGE_SOURCE_MAX_AGE
    )


def is_successful() -> Column:
    return col("status") == "ok"


def _is_failed(status_col: str = "status") -> Column:
    return col(status_col).startswith("error")


def null_profile(rows: DataFrame, group_col: str, columns: Sequence[str]) -> DataFrame:
    """Return the null count and null rate per group and column, including zero counts."""
    counts = rows.groupBy(group_col).agg(
        count("*").alias("n_rows"), *[count_nulls(name).alias(name) for name in columns]
    )
    null_rate = col("n_missing") / col("n_rows")
    return counts.unpivot(
        [group_col, "n_rows"], list(columns), "column_name", "n_missing"
    ).select(
        group_col,
        "column_name",
        "n_rows",
        "n_missing",
        null_rate.alias("missing_share"),
    )


def sync_health(sync_log: DataFrame, as_of: datetime) -> DataFrame:
    """Return each source's latest status, time since its last success, and an alert flag."""
    last_success = F.max(when(is_successful(), col("finished_at")))
    is_stale = col("age_seconds") * SECOND > max_source_age()
    return (
        sync_log.groupBy("source")
        .agg(
            count("*").alias("runs"),
            count_if(_is_failed()).alias("failed_runs"),
            max_by("status", "run_id").alias("latest_status"),
            last_success.alias("last_success"),
            whole_seconds_between(last_success, lit(as_of)).alias("age_seconds"),
        )
        .withColumn("stale", coalesce(is_stale, lit(True)))
        .withColumn("alert", col("stale") | _is_failed("latest_status"))
    )


def failure_streaks(sync_log: DataFrame) -> DataFrame:
    """Return each streak of consecutive failed runs per source, with its recovery run, if any."""
    finished_runs = sync_log.filter(is_successful() | _is_failed()).drop(
        "rows_upserted"
    )
    success_flag = is_successful().cast("int")

    def count_successes(window: SequenceWindow) -> SequenceWindow:
        return window.measure(successes=running_total(success_flag))

    runs = apply_over_sequences(finished_runs, ["source"], ["run_id"], count_successes)
    failed_run_id = when(_is_failed(), col("run_id"))
    # A streak and its recovery run share the same count of preceding successes.
    streaks = runs.groupBy("source", col("successes") - success_flag).agg(
        F.min(failed_run_id).alias("first_run_id"),
        min_by("started_at", failed_run_id).alias("began_at"),
        min_by("status", failed_run_id).alias("first_error"),
        count(failed_run_id).alias("failed_runs"),
        F.max(when(is_successful(), col("run_id"))).alias("recovery_run_id"),
        F.max(when(is_successful(), col("finished_at"))).alias("recovered_at"),
    )
    return streaks.filter(col("failed_runs") > 0).select(
        "first_run_id",
        "source",
        "began_at",
        "first_error",
        "failed_runs",
        "recovery_run_id",
        "recovered_at",
    )


def find_stuck_active_outages(
    outages: DataFrame, feed: DataFrame, as_of: datetime
) -> DataFrame:
    """Return active outages that are missing from a full feed. No sync will ever close them."""
    age_seconds = whole_seconds_between("started_at", lit(as_of))
    return (
        filter_active(outages)
        .join(feed.select("outage_id").distinct(), "outage_id", "left_anti")
        .select("outage_id", "feeder_id", "started_at", "customers_affected")
        .withColumn("active_seconds", age_seconds)
    )

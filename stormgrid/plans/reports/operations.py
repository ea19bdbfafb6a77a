"""Operational reports on active outages, for internal use only."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, lit, stack, when

from stormgrid.functions.aggregates import count_nulls, total, sum_columns
from stormgrid.functions.categories import is_overdue
from stormgrid.operators import dashboard
from stormgrid.operators.analysis import per_feeder
from stormgrid.operators.joins import salted_join, skew_join, union_all
from stormgrid.operators.redaction import filter_active
from stormgrid.plans import get_default_as_of
from stormgrid.schemas import DEVICES, FEEDERS, OUTAGES, SERVICE_POINTS
from stormgrid.sources.warehouse import Warehouse, read_table, read_tables


def ops_outages(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return active outages with their severity, minutes to restoration and an overdue flag."""
    as_of = as_of or get_default_as_of(spark, data_dir)
    return dashboard.ops_outages(read_table(spark, data_dir, OUTAGES), as_of)


def dashboard_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs: active outages, customers affected and the largest outage."""
    return dashboard.indicators(read_table(spark, data_dir, OUTAGES))


def outages_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate active outages by cause for the dashboard chart, largest first."""
    return dashboard.outages_by_cause(read_table(spark, data_dir, OUTAGES))


def crew_list(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return all active outages ordered by size, with crew notes and severity accent."""
    as_of = as_of or get_default_as_of(spark, data_dir)
    return dashboard.crew_list(read_table(spark, data_dir, OUTAGES), as_of)


def substation_outage_rollup(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Roll up active outages by feeder and by substation, with a grand total."""
    as_of = as_of or get_default_as_of(spark, data_dir)
    outages, feeders = read_tables(spark, data_dir, OUTAGES, FEEDERS)
    metrics = per_feeder(filter_active(outages), overdue=count_if(is_overdue(as_of)))
    null_col = lit(None)
    tiers = stack(
        lit(3),
        *(lit("feeder"), "substation_id", "feeder_id"),
        *(lit("substation"), "substation_id", null_col),
        *(lit("total"), null_col, null_col),
    )
    stacked = metrics.join(feeders, "feeder_id").select(
        tiers.alias("tier", "substation_id", "feeder_id"),
        *metrics.drop("feeder_id").columns,
    )
    default_total_row = spark.range(1).select(lit("total").alias("tier"))
    return (
        union_all([stacked, default_total_row])
        .groupBy("tier", "substation_id", "feeder_id")
        .agg(
            total("outages").alias("active_outages"),
            total("customers").alias("customers_out"),
            *sum_columns("n_missing", "overdue"),
        )
    )


def affected_service_points(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the notification list: every service point on a feeder with an active outage.

    ``est_restoration`` is the latest estimate among the feeder's active outages, or null if any
    of them has no estimate yet.
    """
    points, devices, outages = read_tables(
        spark, data_dir, SERVICE_POINTS, DEVICES, OUTAGES
    )
    latest_eta = when(count_nulls("est_restoration") == 0, F.max("est_restoration"))
    affected_feeders = (
        filter_active(outages)
        .groupBy("feeder_id")
        .agg(
            count("*").alias("active_outages"),
            F.min("started_at").alias("out_since"),
            latest_eta.alias("est_restoration"),
        )
    )
    affected_devices = skew_join(
        devices.select("device_id", "feeder_id"), affected_feeders, ["feeder_id"]
    )
    notifications = salted_join(
        points.drop("geom"), affected_devices, "device_id"
    ).select(
        "service_point_id", "account_number", "customer_name", *affected_feeders.columns
    )
    return Warehouse(spark, out_dir).exports.write("notification_list", notifications)

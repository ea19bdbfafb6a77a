"""Audits that detect private data exposed through the public layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from stormgrid.operators import boundary
from stormgrid.operators.redaction import filter_active, grid_node
from stormgrid.schemas import (
    MAP_REQUESTS,
    OUTAGES,
    PUBLIC_LAYERS,
    SERVED_FEATURES,
    SERVICE_POINTS,
)
from stormgrid.sources.warehouse import read_table, read_tables


def public_boundary_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each endpoint serves exactly the two public layers, and only redacted values."""
    return boundary.audit_public_layers(read_table(spark, data_dir, SERVED_FEATURES))


def served_layer_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find served layers whose geometry type or SRID is missing or mismatches their features."""
    return boundary.check_layer_types(read_table(spark, data_dir, SERVED_FEATURES))


def exposed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which customer account numbers were exposed in a breach, and where and when."""
    return boundary.find_exposed_accounts(
        *read_tables(spark, data_dir, SERVED_FEATURES, SERVICE_POINTS)
    )


def private_layer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report request count, distinct viewers and first/last request time per non-public layer."""
    return (
        read_table(spark, data_dir, MAP_REQUESTS)
        .filter(~col("layer").isin([layer.name for layer in PUBLIC_LAYERS]))
        .select("request_id", "requested_at", "viewer_id", "layer")
        .distinct()
        .groupBy("layer")
        .agg(
            count("*").alias("requests"),
            count_distinct("viewer_id").alias("viewers"),
            F.min("requested_at").alias("first_asked"),
            F.max("requested_at").alias("last_asked"),
        )
    )


def grid_privacy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count premises per grid node on the public map; flag nodes with only one as identifiable."""
    outages, service_points = read_tables(spark, data_dir, OUTAGES, SERVICE_POINTS)
    outage_counts = (
        filter_active(outages)
        .groupBy(*grid_node())
        .agg(count("*").alias("active_outages"))
    )
    premises_counts = service_points.groupBy(*grid_node()).agg(
        count("*").alias("service_points"),
        count_distinct("geom.x", "geom.y").alias("premises"),
    )
    return (
        outage_counts.join(premises_counts, ["grid_x", "grid_y"], "left")
        .fillna(0, ["service_points", "premises"])
        .withColumn("identifiable", col("premises") == 1)
    )

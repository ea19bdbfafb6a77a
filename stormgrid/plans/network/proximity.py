"""Proximity analysis: asset-to-feeder distances, nearest devices and crew staging sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit

from stormgrid.functions import geometry
from stormgrid.operators.geometric_median import geometric_medians
from stormgrid.operators.joins import salted_join, union_all
from stormgrid.operators.nearest import nearest_neighbor_join
from stormgrid.operators.redaction import filter_active
from stormgrid.schemas import DEVICES, FEEDERS, OUTAGES
from stormgrid.session import ensure_parallelism
from stormgrid.sources.warehouse import read_table, read_tables


def assets_off_feeder(
    spark: SparkSession, data_dir: str, limit: float = 0.001
) -> DataFrame:
    """Find devices and outages more than ``limit`` degrees from the feeder they reference."""
    assets = union_all(
        read_table(spark, data_dir, table).select(
            lit(table.name).alias("layer"),
            col(table.key).alias("feature_id"),
            "feeder_id",
            "geom",
        )
        for table in (DEVICES, OUTAGES)
    )
    lines = read_table(spark, data_dir, FEEDERS).select(
        "feeder_id", geometry.build_segment_index(col("geom")).alias("sections")
    )
    line_distance = geometry.distance_to_line(
        col("geom"), col("sections"), near_enough=limit
    )
    # A plain filter would be pushed into the join, computing the distance twice for outliers.
    outlier_distance = explode(
        F.filter(array(line_distance), lambda distance: distance > limit)
    )
    return salted_join(ensure_parallelism(assets), lines, "feeder_id").select(
        "layer", "feature_id", "feeder_id", outlier_distance.alias("distance")
    )


def outage_nearest_device(
    spark: SparkSession, data_dir: str, radius: float = 0.005
) -> DataFrame:
    """Match each outage to the nearest device within ``radius`` degrees, regardless of feeder."""
    outages, devices = read_tables(spark, data_dir, OUTAGES, DEVICES)
    nearest = nearest_neighbor_join(
        ensure_parallelism(outages.select("outage_id", "feeder_id", "geom")),
        devices.select("device_id", "feeder_id", "geom"),
        radius,
    )
    return nearest.select(
        "outage_id",
        "site.device_id",
        col("site.feeder_id").alias("device_feeder_id"),
        "distance",
        (col("feeder_id") == col("site.feeder_id"))
        .eqNullSafe(True)
        .alias("same_feeder"),
    )


def crew_staging_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the customer-weighted geometric median of each substation's active outages."""
    outages, feeders = read_tables(spark, data_dir, OUTAGES, FEEDERS)
    weighted_outages = (
        filter_active(outages)
        .filter(col("customers_affected") > 0)
        .select("feeder_id", "geom", col("customers_affected").alias("weight"))
    )
    substation_lookup = feeders.select("feeder_id", "substation_id").dropna()
    by_substation = salted_join(weighted_outages, substation_lookup, "feeder_id")
    return geometric_medians(by_substation, "substation_id").select(
        "substation_id",
        col("points").alias("outages"),
        col("weight").alias("customers"),
        col("site.x").alias("lon"),
        col("site.y").alias("lat"),
        "cost",
    )

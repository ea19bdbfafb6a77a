"""Jobs that derive, transform, number and count network assets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count_distinct, count_if, lit

from stormgrid.functions.geometry import distance, segment_lengths, total_length
from stormgrid.operators import layers
from stormgrid.operators.joins import salted_join, skew_join, union_all
from stormgrid.operators.merge import prepare_append
from stormgrid.operators.ordering import (
    with_global_row_number,
    sample_rows,
    format_serial_id,
)
from stormgrid.schemas import (
    DEVICES,
    FEEDERS,
    NETWORK_LAYERS,
    SERVICE_POINTS,
    SUBSTATIONS,
    WEB_MERCATOR,
    Table,
)
from stormgrid.session import materialize, ensure_parallelism
from stormgrid.sources.warehouse import Warehouse, read_table, read_tables


def layers_to_web_mercator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproject the four network layers to Web Mercator (metres) for hosted layers and tiles."""

    def reproject_table(table: Table) -> DataFrame:
        reprojected = layers.reproject_layer(
            read_table(spark, data_dir, table), WEB_MERCATOR
        )
        return reprojected.select(
            lit(table.name).alias("layer"),
            col(table.key).alias("feature_id"),
            lit(layers.geometry_type(reprojected)).alias("geometry_type"),
            lit(layers.get_srid(reprojected)).alias("srid"),
            layers.get_vertices(reprojected).alias("vertices"),
        )

    return union_all(reproject_table(table) for table in NETWORK_LAYERS)


def service_drop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a line from each device to each of its service points."""
    points, devices = read_tables(spark, data_dir, SERVICE_POINTS, DEVICES)
    end_points = points.select(
        "service_point_id", "device_id", col("geom").alias("end")
    )
    start_points = devices.select("device_id", "feeder_id", col("geom").alias("start"))
    pairs = salted_join(end_points, start_points, "device_id")
    length = distance(col("geom")[0], col("geom")[1])
    return layers.make_lines(pairs, "start", "end").select(
        "service_point_id", "device_id", "feeder_id", "geom", length.alias("length")
    )


def shift_feeders_to_substations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each feeder line to start at its substation. Unmatched feeders are unchanged."""
    feeders, substations = read_tables(spark, data_dir, FEEDERS, SUBSTATIONS)
    origins = substations.select("substation_id", col("geom").alias("home"))
    offsets = [
        coalesce(col("home")[axis] - col("geom")[0][axis], lit(0.0)).alias(f"d{axis}")
        for axis in "xy"
    ]
    with_offsets = feeders.join(origins, "substation_id", "left").select(
        "feeder_id", *offsets, "geom"
    )
    return layers.translate_layer(with_offsets, col("dx"), col("dy"))


def points_along_feeders(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, count: int = 5
) -> DataFrame:
    """Add ``count`` evenly spaced devices to every feeder, and return the new devices.

    If any of their ids already exists, the job fails and the device table is left unchanged.
    """
    warehouse = Warehouse(spark, out_dir).start_from(data_dir, FEEDERS, DEVICES)
    lines = ensure_parallelism(warehouse.read(FEEDERS).select("feeder_id", "geom"))
    points = layers.points_along_lines(lines, count)
    device_id = concat("feeder_id", lit("-P"), "k").alias("device_id")
    new_devices = materialize(points.select("feeder_id", "k", device_id, "geom"))
    warehouse.tables.append(
        DEVICES.name, prepare_append(warehouse.read(DEVICES), new_devices, DEVICES)
    )
    return layers.with_lon_lat(new_devices)


def number_service_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each service point a consecutive serial number in id order, and an account label."""
    points = read_table(spark, data_dir, SERVICE_POINTS)
    accounts = points.select("service_point_id", "account_number")
    label = format_serial_id(col("serial_number"), "ACCT-", 7).alias("new_account")
    return with_global_row_number(
        accounts, ["service_point_id"], "serial_number"
    ).select("service_point_id", "serial_number", label, "account_number")


def sample_devices(
    spark: SparkSession, data_dir: str, size: int = 120, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of devices, e.g. for an inspection."""
    sampled = sample_rows(read_table(spark, data_dir, DEVICES), size, "device_id", seed)
    devices = sampled.select("device_id", "draw", "feeder_id", "device_type", "geom")
    return layers.with_lon_lat(devices)


def feeder_asset_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices, transformers, service points and accounts per feeder."""
    feeders, devices, points = read_tables(
        spark, data_dir, FEEDERS, DEVICES, SERVICE_POINTS
    )
    point_counts = points.groupBy("device_id", "account_number").count()
    device_loads = point_counts.groupBy("device_id").agg(F.sum("count").alias("load"))
    is_transformer = col("device_type") == "transformer"
    device_counts = (
        devices.join(device_loads, "device_id", "left")
        .groupBy("feeder_id")
        .agg(
            F.count("*").alias("devices"),
            count_if(is_transformer).alias("transformers"),
            count_if(is_transformer & col("load").isNull()).alias("idle_transformers"),
        )
    )
    account_counts = (
        skew_join(point_counts, devices, ["device_id"])
        .groupBy("feeder_id")
        .agg(
            F.sum("count").alias("service_points"),
            count_distinct("account_number").alias("accounts"),
        )
    )
    counts = device_counts.join(account_counts, "feeder_id", "left")
    length = total_length(segment_lengths(col("geom"))).alias("line_length")
    return (
        feeders.select("feeder_id", "substation_id", "customers_served", length)
        .join(counts, "feeder_id", "left")
        .fillna(0, counts.drop("feeder_id").columns)
    )

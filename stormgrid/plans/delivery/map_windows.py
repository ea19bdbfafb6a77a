"""Layer catalog and bounding-box queries for map windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from stormgrid.functions.categories import translate
from stormgrid.functions.geometry import Box
from stormgrid.operators import layers
from stormgrid.operators.joins import union_all
from stormgrid.operators.window_counts import count_in_windows
from stormgrid.plans.delivery.public_layers import read_public_view
from stormgrid.schemas import MAP_REQUESTS, PUBLIC_LAYERS, STORED_LAYERS, Table
from stormgrid.sources.warehouse import read_table, read_with_boxes

# The map's initial viewport, in the south-west corner of the territory.
DEFAULT_VIEWPORT = Box(xmin=-160.0, ymin=24.0, xmax=-159.8, ymax=24.2)


def layer_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored and public layers with their geometry type, SRID, size and bounds."""
    stored_layers = {
        table.name: read_table(spark, data_dir, table) for table in STORED_LAYERS
    }
    public_layers = {
        layer.name: read_public_view(spark, data_dir, layer) for layer in PUBLIC_LAYERS
    }
    catalog = layers.build_layer_catalog(stored_layers | public_layers)
    is_public = col("layer").isin(*public_layers).alias("is_public")
    return catalog.select("layer", is_public, *catalog.drop("layer").columns)


def features_in_window(
    spark: SparkSession, data_dir: str, window: Box = DEFAULT_VIEWPORT
) -> DataFrame:
    """Find features in all stored layers whose bounding box intersects a map window."""

    def find_intersecting_features(table: Table) -> DataFrame:
        features = layers.filter_bbox(read_with_boxes(spark, data_dir, table), window)
        return features.select(
            lit(table.name).alias("layer"),
            col(table.key).alias("feature_id"),
            *layers.bounding_box(features).columns(),
        )

    return union_all(find_intersecting_features(table) for table in STORED_LAYERS)


def window_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the public features returned by each logged feature request; 0 for an invalid bbox."""
    group_ids = {layer.name: index for index, layer in enumerate(PUBLIC_LAYERS)}

    def read_bounding_boxes(layer: Table) -> DataFrame:
        features = read_public_view(spark, data_dir, layer)
        group = lit(group_ids[layer.name]).alias("group")
        return features.select(group, *layers.bounding_box(features).columns())

    requests = (
        read_table(spark, data_dir, MAP_REQUESTS)
        .filter(col("bbox").isNotNull() & col("layer").isin(*group_ids))
        .select(col("request_id").alias("window_id"), "layer", "bbox.*")
        .distinct()
    )
    # Spark orders NaN above all numbers, so only the upper bounds need an explicit NaN check.
    valid_requests = requests.filter(
        "xmin <= xmax and ymin <= ymax and not (isnan(xmax) or isnan(ymax))"
    )
    counts = count_in_windows(
        union_all(read_bounding_boxes(layer) for layer in PUBLIC_LAYERS),
        valid_requests.withColumn("group", translate(col("layer"), group_ids, None)),
    )
    return requests.join(counts, "window_id", "left").select(
        col("window_id").alias("request_id"),
        "layer",
        coalesce("boxes", lit(0)).alias("features"),
    )

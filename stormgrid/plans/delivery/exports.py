"""GeoJSON exports for the system of record, external agencies and partners.

Each job reads back the files it wrote, so the returned DataFrame can be used to verify the export.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stormgrid.functions.geometry import Box
from stormgrid.operators.joins import union_all
from stormgrid.operators.layers import filter_bbox, get_vertices, with_lon_lat
from stormgrid.operators.redaction import build_redacted_feed
from stormgrid.plans.delivery.map_windows import DEFAULT_VIEWPORT
from stormgrid.plans.delivery.public_layers import read_public_view
from stormgrid.schemas import NETWORK_LAYERS, OUTAGES, PUBLIC_LAYERS, Table
from stormgrid.sources import geojson
from stormgrid.sources.feature_service import PAGE_SIZE
from stormgrid.sources.store import TableStore
from stormgrid.sources.warehouse import Warehouse, read_table

logger = logging.getLogger(__name__)


def export_geojson(
    store: TableStore, layers: Mapping[Table, DataFrame]
) -> dict[Table, DataFrame]:
    """Write each layer to its own directory, replacing any previous export, and read it back."""
    stage = partial(geojson.stage_layer, store)
    store.commit_all(
        {table.name: partial(stage, layer=df) for table, df in layers.items()}
    )
    versions = {table: store.current(table.name) for table in layers}
    for table, version in versions.items():
        logger.info(
            "%s: %d features in %s",
            table.name,
            version.notes["features"],
            *version.paths,
        )
    return {
        table: geojson.read_layer(store.spark, version.paths, version.schema)
        for table, version in versions.items()
    }


def _union_features(layers: Mapping[Table, DataFrame], *columns: str) -> DataFrame:
    """Union the exported layers into a single DataFrame of features."""
    feature_dfs = [
        df.withColumns(
            {
                "layer": lit(table.name),
                "feature_id": col(table.key),
                "parent_id": col(table.parent.key) if table.parent else lit(None),
                "vertices": get_vertices(df),
            }
        ).drop("geom")
        for table, df in layers.items()
    ]
    return union_all(feature_dfs).select(
        "layer", "feature_id", *columns, "geometry_type", "vertices"
    )


def network_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the four network layers for upload. They contain customer PII and stay private."""
    layers = {
        table: read_table(spark, data_dir, table).drop("last_edited")
        for table in NETWORK_LAYERS
    }
    return _union_features(
        export_geojson(Warehouse(spark, out_dir).exports, layers),
        "parent_id",
        "property_names",
        "name",
        "voltage_class",
        "phase",
        "customers_served",
        "device_type",
        "account_number",
        "customer_name",
    )


def public_features_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window: Box | None = None,
) -> DataFrame:
    """Export both public layers, optionally filtered to features intersecting a map ``window``."""
    layers = {
        layer: read_public_view(spark, data_dir, layer) for layer in PUBLIC_LAYERS
    }
    warehouse = Warehouse(spark, out_dir)
    store = warehouse.window_exports(window) if window else warehouse.public_exports
    if window:
        layers = {layer: filter_bbox(df, window) for layer, df in layers.items()}
    return _union_features(
        export_geojson(store, layers),
        "property_names",
        "status",
        "cause_category",
        "started_at",
        "est_restoration",
        "voltage_class",
        "last_edited",
        "customers_band",
    )


def public_window_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    window: Box = DEFAULT_VIEWPORT,
) -> DataFrame:
    """Export the public features in one map window, such as an agency's district."""
    return public_features_export(spark, data_dir, out_dir, window)


def redacted_outage_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Write all outages, without crew notes, as a paginated feed terminated by an empty page.

    Restored outages are included so that consumers can tell when an outage has ended. Counts and
    coordinates are exact, so the feed is partner-only and is written outside the public directory.
    """
    redacted = build_redacted_feed(read_table(spark, data_dir, OUTAGES))
    pages = geojson.paginate(redacted, "outage_id", page_size)
    written_pages = Warehouse(spark, out_dir).exports.write("outage_feed", pages)
    features = geojson.ingest_collections(written_pages, "body", redacted.schema)
    return with_lon_lat(
        features.select("outage_id", "result_offset", "pos", *redacted.columns[1:])
    )

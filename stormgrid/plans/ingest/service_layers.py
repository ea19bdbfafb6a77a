"""Read raw features from a live feature service without applying the sync's field mappings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stormgrid.operators.pages import GEOJSON, filter_feature_entries, explode_pages
from stormgrid.operators.wire_geometry import with_esri_geometry, with_geojson_geometry
from stormgrid.sources.feature_service import FeatureService, scan_service


def read_service_layer(
    spark: SparkSession, service: FeatureService, connections: int = 8
) -> DataFrame:
    """Read all features from a GeoJSON or Esri JSON service. An invalid response fails the read.

    Each row contains the page's ``result_offset``, the feature's ``pos`` within the page,
    ``properties`` as a map of variants, ``geometry_type``, and ``parts`` in degrees.
    """
    pages = scan_service(spark, service, connections=connections)
    with_geometry = (
        with_geojson_geometry if service.wire_format == GEOJSON else with_esri_geometry
    )
    features = with_geometry(
        filter_feature_entries(explode_pages(pages, service.wire_format))
    )
    return features.select(
        "result_offset", "pos", "properties", "geometry_type", "parts"
    )

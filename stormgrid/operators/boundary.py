"""Audit the data that public endpoints actually serve.

The input has one row per observation: ``endpoint``, ``layer``, the declared ``geometry_type`` and
``srid``, ``captured_at`` and the ``feature`` as GeoJSON text. Duplicate rows are counted once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    lit,
    map_keys,
    map_values,
    split,
    struct,
    transform,
    when,
)

from stormgrid.functions import json_values
from stormgrid.functions.categories import FEEDER_BANDS, OUTAGE_BANDS, translate
from stormgrid.functions.geometry import snap
from stormgrid.functions.json_values import (
    OBJECT_TYPE,
    allow_duplicate_keys,
    get_document_field,
    parse_document,
)
from stormgrid.operators.redaction import GRID_SIZE
from stormgrid.operators.wire_geometry import GEOJSON_GEOMETRY, geojson_point
from stormgrid.schemas import WGS84, FEEDERS_PUBLIC, OUTAGES_PUBLIC, PUBLIC_LAYERS
from stormgrid.session import ensure_parallelism

GRID_TOLERANCE = 1e-9

_PROPERTIES_BY_LAYER = {table.name: table.attributes for table in PUBLIC_LAYERS}
_BANDS_BY_LAYER = {
    OUTAGES_PUBLIC.name: list(OUTAGE_BANDS.labels),
    FEEDERS_PUBLIC.name: list(FEEDER_BANDS.labels),
}


def _with_parsed_document(served_df: DataFrame) -> DataFrame:
    allow_duplicate_keys(served_df.sparkSession)
    return ensure_parallelism(served_df).withColumn(
        "document", parse_document(col("feature"))
    )


def audit_public_layers(served_df: DataFrame) -> DataFrame:
    """Report where each endpoint deviates from the definitions of the two public layers.

    Checks everything an endpoint serves, not just that the public layers are present. Returns one
    row per endpoint, layer, ``finding`` and ``detail``, with the count of violating ``features``.
    """
    document = col("document")
    parsed_df = _with_parsed_document(served_df).withColumns(
        {
            "properties": get_document_field(
                document, "$.properties", "map<string, string>"
            ),
            "position": geojson_point(
                get_document_field(document, "$.geometry", GEOJSON_GEOMETRY)
            ),
        }
    )
    # Only rows with violations reach the deduplication shuffle.
    violations_df = (
        parsed_df.select(*served_df.columns, inline(_build_findings()))
        .distinct()
        .groupBy("endpoint", "layer", "finding", "detail")
        .agg(count("*").alias("features"))
    )
    public_layers = lit(list(_PROPERTIES_BY_LAYER))
    served_layers = collect_set(
        when(array_contains(public_layers, col("layer")), col("layer"))
    )
    missing_layers_df = (
        served_df.groupBy("endpoint")
        .agg(array_except(public_layers, served_layers).alias("layers"))
        .select("endpoint", explode("layers").alias("layer"))
        .withColumns(
            {"finding": lit("missing_layer"), "detail": lit(""), "features": lit(0)}
        )
    )
    return violations_df.unionByName(missing_layers_df)


def _make_finding(name: str, detail: Column | str = "") -> Column:
    return struct(lit(name).alias("finding"), lit(detail).alias("detail"))


def _build_findings() -> Column:
    layer = col("layer")
    properties = col("properties")
    actual = map_keys(properties)
    expected = translate(layer, _PROPERTIES_BY_LAYER, None)
    extra = transform(
        array_except(actual, expected), lambda n: _make_finding("extra_column", n)
    )
    missing = transform(
        array_except(expected, actual), lambda n: _make_finding("missing_column", n)
    )

    x, y = get("position", 0), get("position", 1)
    on_grid = [
        F.abs(coord - snap(coord, GRID_SIZE)) <= GRID_TOLERANCE for coord in (x, y)
    ]
    is_feeder = layer == FEEDERS_PUBLIC.name
    band = properties["customers_band"]
    checks = {
        "bad_band": array_contains(translate(layer, _BANDS_BY_LAYER, None), band),
        "not_active": is_feeder | (properties["status"] == "active"),
        "off_grid": is_feeder | (on_grid[0] & on_grid[1]),
    }
    failures = [
        when(~passed.eqNullSafe(True), _make_finding(name))
        for name, passed in checks.items()
    ]
    return (
        when(expected.isNull(), array(_make_finding("extra_layer")))
        .when(properties.isNull(), array(_make_finding("unreadable")))
        .otherwise(concat(extra, missing, array_compact(array(*failures))))
    )


def check_layer_types(served_df: DataFrame) -> DataFrame:
    """Validate each served layer's declared geometry type and SRID, and its features' types."""
    allow_duplicate_keys(served_df.sparkSession)
    declared_type = col("geometry_type")
    srid = col("srid")
    has_type = coalesce(declared_type != "Geometry", lit(False))
    actual_type = get_document_field(
        parse_document(col("feature")), "$.geometry.type", "string"
    )
    verdict = (
        when(~has_type | srid.isNull() | (srid == 0), "untyped")
        .when(srid != WGS84, "wrong_srid")
        .when(col("mismatched") > 0, "wrong_type")
        .otherwise("ok")
    )
    return (
        served_df.distinct()
        .groupBy("endpoint", "layer", "geometry_type", "srid")
        .agg(
            count("*").alias("features"),
            count_if(has_type & ~actual_type.eqNullSafe(declared_type)).alias(
                "mismatched"
            ),
        )
        .withColumn("verdict", verdict)
    )


def find_exposed_accounts(served_df: DataFrame, service_points: DataFrame) -> DataFrame:
    """Find account numbers that appear as whole words in any string property of a served feature."""
    properties = get_document_field(col("document"), "$.properties", OBJECT_TYPE)
    words = split(col("value").cast("string"), "[^A-Za-z0-9-]")
    candidates_df = (
        _with_parsed_document(served_df)
        .select(
            "endpoint", "captured_at", explode(map_values(properties)).alias("value")
        )
        .filter(json_values.is_string(col("value")))
        .withColumn("account_number", explode(array_remove(words, "")))
        .groupBy("account_number")
        .agg(
            count_distinct("endpoint").alias("endpoints"),
            F.min("captured_at").alias("first_seen"),
            F.max("captured_at").alias("last_seen"),
        )
    )
    accounts_df = service_points.groupBy("account_number").agg(
        count("*").alias("service_points")
    )
    return accounts_df.join(candidates_df, "account_number")

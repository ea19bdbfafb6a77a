"""Map inconsistently named feed properties to the typed columns of the target tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    concat,
    count,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    map_keys,
    map_values,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
)

from stormgrid.functions import json_values
from stormgrid.functions.categories import normalize_status, translate
from stormgrid.functions.geometry import with_geometry_type
from stormgrid.functions.json_values import as_count, as_instant, as_text
from stormgrid.operators.wire_geometry import (
    geojson_point,
    position_to_point,
    with_esri_geometry,
)


@dataclass(frozen=True)
class Field:
    """A target column with its fallback property names and parser.

    The first name with a truthy value is used. Null, empty, zero and false fall through to the
    next name. The last name's value is used even if falsy, unless ``filled_only`` is set.
    """

    name: str
    fallbacks: tuple[str, ...] = ()
    read: Callable[[Column], Column] = as_text
    filled_only: bool = False

    @property
    def names(self) -> list[str]:
        return [self.name, *self.fallbacks]


def _parse_status(unpacked: Column) -> Column:
    return normalize_status(as_text(unpacked))


# Case-sensitive property names for each column, in lookup order. The ID field must come first.
OUTAGE_FIELDS = (
    Field("outage_id", ("OUTAGE_ID", "OBJECTID")),
    Field("feeder_id", ("FEEDER_ID",)),
    Field("status", read=_parse_status, filled_only=True),
    Field("cause_category", ("CAUSE",)),
    Field("crew_notes"),
    Field("started_at", read=as_instant),
    Field("est_restoration", read=as_instant),
    Field("customers_affected", ("CUST_AFFECTED", "customer_affected"), as_count),
)
FEEDER_FIELDS = (
    Field("feeder_id", ("FEEDER_ID",)),
    Field("substation_id", ("SUBSTATION_ID",)),
    Field("voltage_class", ("VOLTAGE_CLASS",)),
    Field("phase", ("PHASE",)),
    Field("customers_served", ("CUSTOMERS_SERVED",), as_count),
)

# The row ID that a feature service assigns to every feature.
SERVICE_ROW_ID = "OBJECTID"

_PARSERS_BY_ERROR = {"bad_count": as_count, "bad_time": as_instant}


def map_outage_fields(features: DataFrame, keep_zero: bool = False) -> DataFrame:
    """Map GeoJSON ``properties`` and ``geometry`` to outage columns and a nullable ``fault``.

    Sources send 0 for an unknown count, so it falls through to the next name unless ``keep_zero``.
    """
    geo_features = features.withColumn("geometry", geojson_point(col("geometry")))
    geom = with_geometry_type(position_to_point(col("geometry")), "Point")
    return _map_fields(geo_features.select("*", geom), OUTAGE_FIELDS, keep_zero)


def map_feeder_fields(features: DataFrame, keep_zero: bool = False) -> DataFrame:
    """Map Esri JSON ``properties`` and ``geometry`` to feeder columns and a nullable ``fault``."""
    line = get("parts", 0)
    is_line = (col("geometry_type") == "LineString") & (size(line) >= 2)
    geo_features = with_esri_geometry(features).select(
        *features.columns, with_geometry_type(when(is_line, line), "LineString")
    )
    return _map_fields(geo_features, FEEDER_FIELDS, keep_zero)


def _map_fields(
    geo_features: DataFrame, fields: Sequence[Field], keep_zero: bool
) -> DataFrame:
    """Parse the fields. An unparseable value sets ``fault`` instead of silently becoming null."""
    # Column names are case-insensitive, so alias the unpacked properties by index.
    property_names = [name for field in fields for name in field.names]
    aliases = {name: f"_{index}" for index, name in enumerate(property_names)}
    properties = col("properties")
    unpacked = {
        alias: json_values.unpack_variant(properties[name])
        for name, alias in aliases.items()
    }

    def get_raw_value(field: Field) -> Column:
        candidates = [col(aliases[name]) for name in field.names]
        to_check = candidates if field.filled_only else candidates[:-1]
        truthy_values = [
            when(json_values.is_truthy(value, keep_zero), value) for value in to_check
        ]
        return coalesce(*truthy_values, *candidates[len(to_check) :])

    fault = when(coalesce(fields[0].name, lit("")) == "", "no_id")
    for error_code, parser in _PARSERS_BY_ERROR.items():
        for field in (field for field in fields if field.read is parser):
            fault = fault.when(
                isnull(field.name) & isnotnull(f"_{field.name}.text"), error_code
            )

    df = _with_columns_unfused(geo_features, unpacked)
    df = df.withColumns({f"_{field.name}": get_raw_value(field) for field in fields})
    parsed_cols = {field.name: field.read(col(f"_{field.name}")) for field in fields}
    return _with_columns_unfused(df, parsed_cols).select(
        *[
            name
            for name in geo_features.columns
            if name not in ("properties", "geometry", "geom")
        ],
        *parsed_cols,
        "geom",
        fault.when(isnull("geom"), "bad_geometry").alias("fault"),
    )


def _with_columns_unfused(features: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns, using a no-op lambda to exclude the projection from whole-stage codegen.

    When fused with adjacent operators, the mapping generates a method too large for the JVM's JIT
    compiler and runs at less than half the speed.
    """
    codegen_barrier = transform(array("pos"), lambda pos: pos)[0]
    return features.withColumns({**columns, "pos": codegen_barrier})


def detect_schema_drift(features: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Compare the property names and JSON types of each ``source`` with the expected ``fields``.

    ``verdict`` is ``ok``, ``wrong_type`` or ``unmapped``. Features that have none of a field's
    names are counted under that field as ``absent``.
    """
    names = map_keys("properties")
    actual_type = col("json_type")
    types = transform(map_values("properties"), schema_of_variant)
    # A source has few distinct schemas, so aggregate before exploding the property names.
    schema_counts = (
        features.groupBy("source", names.alias("field_name"), types.alias("json_type"))
        .agg(count("*").alias("features"))
        .withColumn("json_type", transform(actual_type, json_values.json_type))
    )
    expected_fields = lit([field.names for field in fields])
    missing_fields = F.filter(
        expected_fields, lambda aliases: ~arrays_overlap("field_name", aliases)
    )
    absent_entries = transform(
        missing_fields,
        lambda aliases: struct(
            aliases[0].alias("field_name"), lit("absent").alias("json_type")
        ),
    )
    field_entries = concat(arrays_zip("field_name", "json_type"), absent_entries)

    expected_types = {
        name: "number" if field.read is as_count or name == SERVICE_ROW_ID else "string"
        for field in fields
        for name in field.names
    }
    expected_type = translate(col("field_name"), expected_types, None)
    verdict = (
        when(actual_type == "absent", "absent")
        .when(expected_type.isNull(), "unmapped")
        .when((actual_type == "null") | (actual_type == expected_type), "ok")
        .otherwise("wrong_type")
    )
    return (
        schema_counts.select("source", "features", inline(field_entries))
        .groupBy("source", "field_name", "json_type")
        .agg(F.sum("features").alias("features"))
        .withColumn("verdict", verdict)
    )

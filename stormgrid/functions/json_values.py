"""Parsing and type coercion for loosely typed JSON.

Feed values stay ``VARIANT`` until they are mapped, because keys can differ only by case and because
``0`` and ``"0"`` mean different things. All conversions return null instead of raising.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    get,
    is_variant_null,
    length,
    lit,
    map_keys,
    regexp_replace,
    schema_of_variant,
    sort_array,
    struct,
    substring_index,
    timestamp_micros,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from stormgrid.functions.categories import translate

# A JSON object as a map. Unlike struct fields, map keys are case-sensitive.
OBJECT_TYPE = "map<string, variant>"

# Maps Spark variant types to JSON types. All unlisted types are numbers.
_JSON_TYPES = {
    "STRING": "string",
    "VOID": "null",
    "BOOLEAN": "boolean",
    "ARRAY": "array",
    "OBJECT": "object",
}

# Non-string values that make a lookup fall back to the field's next alias.
_ZERO_LITERALS = ("0", "0.0", "-0.0")
_FALSY_LITERALS = ("false", "[]", "{}")

_INTEGER_PATTERN = r"^\s*[+-]?\d+\s*\z"
_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?\z"
)
# Fill in a missing time of day, seconds and time zone.
_ISO_NORMALIZATION_RULES = (
    (r"^.{10}\z", "$0T00:00"),
    (r"^.{16}(?!:)", "$0:00"),
    (r"^.{19}(\.\d+)?\z", "$0Z"),
)
# Years 1 to 9999 in epoch milliseconds.
_EPOCH_MILLIS_RANGE = (-62135596800000, 253402300799999)


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark rejects them by default.

    The setting is read at execution time, possibly long after planning, so it is never reset.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Column) -> Column:
    """Parse JSON for ``get_document_field``; return null unless the text is exactly one value.

    Spark's parser stops after the first value and ignores the rest. To detect trailing content,
    the text is wrapped in an array with its own hash as a sentinel that the content cannot forge.
    """
    sentinel = xxhash64(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    return get(
        F.filter(
            array(wrapped),
            lambda parsed: get_variant_field(parsed, "$[1]", "long") == sentinel,
        ),
        0,
    )


def get_document_field(
    document: Column, path: str, data_type: str = "variant"
) -> Column:
    return get_variant_field(document, path.replace("$", "$[0]", 1), data_type)


def get_variant_field(value: Column, path: str, data_type: str = "variant") -> Column:
    """Extract ``path`` from a variant, with null wherever the cast to ``data_type`` fails."""
    return try_variant_get(value, path, data_type)


def join_sorted_keys(properties: Column) -> Column:
    """Return the map's keys as a sorted, comma-separated string."""
    return concat_ws(",", sort_array(map_keys(properties)))


def json_type(variant_type: Column) -> Column:
    """Map a type returned by ``schema_of_variant`` to its JSON type name."""
    return translate(substring_index(variant_type, "<", 1), _JSON_TYPES, "number")


def is_string(value: Column) -> Column:
    return schema_of_variant(value) == "STRING"


def is_present(value: Column) -> Column:
    """Check that the value is neither SQL null nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def to_numeric_array(value: Column, depth: int) -> Column:
    """Cast to arrays of doubles nested ``depth`` deep, with null for non-numeric elements.

    A plain cast would coerce ``"1"`` and ``true`` to numbers, so in the rare values that contain
    strings or booleans, those elements are replaced with null first.
    """
    sanitized_json = regexp_replace(
        to_json(value), r'"(?:[^"\\]++|\\.)*+"|true|false', "null"
    )
    needs_sanitizing = schema_of_variant(value).rlike("STRING|BOOLEAN|VARIANT")
    sanitized = when(needs_sanitizing, try_parse_json(sanitized_json)).otherwise(value)
    return get_variant_field(sanitized, "$", "array<" * depth + "double" + ">" * depth)


def unpack_variant(value: Column) -> Column:
    """Unpack a variant into ``struct<text, type>``, where ``text`` is null for JSON null.

    Variant access is slow, so it is done once and the functions below take the result.
    """
    text = get_variant_field(value, "$", "string")
    variant_type = schema_of_variant(value)
    return struct(text.alias("text"), variant_type.alias("type"))


def is_truthy(unpacked: Column, keep_zero: bool = False) -> Column:
    """Check that the value is not empty, false or (unless ``keep_zero``) zero; null if missing."""
    text = unpacked["text"]
    falsy_literals = _FALSY_LITERALS if keep_zero else _FALSY_LITERALS + _ZERO_LITERALS
    return when(unpacked["type"] == "STRING", text != "").otherwise(
        ~text.isin(*falsy_literals)
    )


def as_text(unpacked: Column) -> Column:
    """Return strings unchanged and other values as JSON, keeping ``7.0`` distinct from ``7``."""
    text = unpacked["text"]
    variant_type = unpacked["type"]
    needs_decimal_point = (variant_type != "STRING") & variant_type.rlike(
        r"^DECIMAL\((\d|1[0-8]),0\)"
    )
    return when(needs_decimal_point, concat(text, lit(".0"))).otherwise(text)


def as_count(unpacked: Column) -> Column:
    """Cast an integer string or a number (rounded half away from zero) to int; null on overflow."""
    text = unpacked["text"]
    rounded = F.round(text.try_cast("double")).try_cast("int")
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("int")).when(
        unpacked["type"] != "STRING", rounded
    )


def as_instant(unpacked: Column) -> Column:
    """Parse epoch milliseconds or an ISO 8601 string as a timestamp, defaulting to UTC."""
    text = normalized = unpacked["text"]
    millis = text.try_cast("decimal(18, 3)")
    from_millis = when(
        millis.between(*_EPOCH_MILLIS_RANGE),
        timestamp_micros((millis * 1000).cast("long")),
    )
    for pattern, replacement in _ISO_NORMALIZATION_RULES:
        normalized = regexp_replace(normalized, pattern, replacement)
    normalized = when(text.endswith("Z") & (length(text) >= 20), text).otherwise(
        normalized
    )
    return when(unpacked["type"] != "STRING", from_millis).when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), normalized.try_cast("timestamp")
    )

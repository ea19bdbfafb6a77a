"""Parse saved responses from a paginated feature service and check that polls are complete."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    create_map,
    expr,
    format_string,
    isnotnull,
    lit,
    max_by,
    min_by,
    posexplode_outer,
    struct,
    when,
    zeroifnull,
)

from stormgrid.functions.json_values import (
    OBJECT_TYPE,
    allow_duplicate_keys,
    get_document_field,
    parse_document,
)
from stormgrid.operators.wire_geometry import GEOJSON_GEOMETRY
from stormgrid.schemas import SYNC_RUNS
from stormgrid.session import task_count

PAGE_KEY = ["poll_id", "result_offset"]
FEATURE_KEY = [*PAGE_KEY, "pos"]
# The page columns needed to validate a poll.
PAGE_METADATA_COLUMNS = [*PAGE_KEY, "source", "fetched_at", "defect", "size"]

# The two spatial reference ids (WKIDs) that services use for Web Mercator.
WEB_MERCATOR_IDS = (102100, 3857)


class WireFormat(NamedTuple):
    """A response format: its request parameter value and the schema of its features."""

    parameter: str
    properties_member: str
    geometry_schema: str

    @property
    def feature_schema(self) -> str:
        return f"struct<{self.properties_member}: {OBJECT_TYPE}, geometry: {self.geometry_schema}>"


GEOJSON = WireFormat("geojson", "properties", GEOJSON_GEOMETRY)
ESRI_JSON = WireFormat("json", "attributes", "variant")


def feed_position() -> Column:
    """Return the sort key for applying features: poll, page offset and position in the page."""
    return struct(*FEATURE_KEY)


def deduplicate_pages(
    pages: DataFrame, seen_pages: DataFrame | None = None
) -> DataFrame:
    """Deduplicate pages by poll and offset, and exclude any in ``seen_pages``.

    One shuffle both deduplicates and distributes the parsing, whose cost byte size does not reflect.
    """
    deduplicated = pages.repartition(
        task_count(pages.sparkSession), *PAGE_KEY
    ).dropDuplicates(PAGE_KEY)
    return (
        deduplicated
        if seen_pages is None
        else deduplicated.join(seen_pages, PAGE_KEY, "left_anti")
    )


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each body once into a ``document``, and add its feature count and any ``defect``."""
    allow_duplicate_keys(pages.sparkSession)
    body, document = col("body"), col("document")
    is_http_ok = col("http_status").eqNullSafe(200)
    parsed = parse_document(when(is_http_ok & body.rlike(r"^\s*\{"), body))
    defect = (
        when(~is_http_ok, "http_error")
        .when(document.isNull(), "malformed")
        .when(get_document_field(document, "$.error").isNotNull(), "service_error")
    )
    feature_count = zeroifnull(
        array_size(get_document_field(document, "$.features", "array<struct<>>"))
    )
    return pages.withColumn("document", parsed).withColumns(
        {"defect": defect, "size": feature_count}
    )


def explode_pages(pages: DataFrame, wire_format: WireFormat) -> DataFrame:
    """Return one row per feature, with page metadata, ``pos``, ``properties`` and ``geometry``.

    A page without features produces one row with a null ``pos``. ``in_metres`` is true if the page
    declares Web Mercator coordinates.
    """
    document = col("document")
    wkid = get_document_field(document, "$.spatialReference.wkid", "double")
    parsed = parse_pages(pages).select(
        *PAGE_METADATA_COLUMNS,
        wkid.isin(*WEB_MERCATOR_IDS).eqNullSafe(True).alias("in_metres"),
        get_document_field(
            document, "$.features", f"array<{wire_format.feature_schema}>"
        ).alias("all"),
    )
    properties = coalesce(
        f"feature.{wire_format.properties_member}", create_map().cast(OBJECT_TYPE)
    )
    return parsed.select("*", posexplode_outer("all").alias("pos", "feature")).select(
        *PAGE_METADATA_COLUMNS,
        "in_metres",
        "pos",
        properties.alias("properties"),
        "feature.geometry",
    )


def filter_feature_entries(entries: DataFrame) -> DataFrame:
    return entries.filter("pos is not null")


def filter_page_entries(entries: DataFrame) -> DataFrame:
    return entries.filter("pos is null or pos = 0")


def get_poll_outcomes(parsed_pages: DataFrame) -> DataFrame:
    """Aggregate parsed pages, which may contain duplicates, into one row per poll.

    ``outcome`` is the first error in offset order: a ``gap`` before a page, or that page's defect.
    A poll without errors is ``complete`` if its last page is empty and ``unfinished`` otherwise.
    A short page does not mark the end of a poll, since services set their own page size limits.

    To avoid sorting a poll's pages in a single task, each page emits the expected next offset.
    The first gap precedes the first page whose offset was not expected.
    """
    page, offset = col("page"), col("offset")
    offset_rows = expr("""stack(2,
            bigint(result_offset), struct(source, fetched_at, defect, size), result_offset = 0,
            bigint(result_offset) + size, null, size > 0)""")
    pages = (
        parsed_pages.select("poll_id", offset_rows.alias("offset", "page", "announced"))
        .groupBy("poll_id", "offset")
        .agg(F.max(page).alias("page"), bool_or("announced").alias("announced"))
        .filter(page.isNotNull())
    )
    error = when(col("announced"), page["defect"]).otherwise("gap")
    first_error = F.min(when(error.isNotNull(), struct(offset, error.alias("name"))))
    completion_status = when(max_by(page["size"], offset) == 0, "complete").otherwise(
        "unfinished"
    )
    return pages.groupBy("poll_id").agg(
        min_by(page["source"], offset).alias("source"),
        F.min(page["fetched_at"]).alias("started_at"),
        F.max(page["fetched_at"]).alias("finished_at"),
        count("*").alias("pages"),
        F.sum(page["size"]).alias("features"),
        coalesce(first_error["name"], completion_status).alias("outcome"),
        coalesce(first_error["offset"], F.sum(page["size"])).alias("outcome_offset"),
    )


def validate_polls(entries: DataFrame, extra_faults: DataFrame) -> DataFrame:
    """Return each poll's final log row. Any missing page or invalid feature fails the whole poll.

    A feature is invalid if its mapped entry has a ``fault`` or it appears in ``extra_faults``.
    """
    faults = (
        filter_feature_entries(entries)
        .filter("fault is not null")
        .unionByName(extra_faults)
        .groupBy("poll_id")
        .agg(F.min(struct("result_offset", "pos", "fault")).alias("first"))
    )
    page_error = format_string("error: %s at offset %d", "outcome", "outcome_offset")
    feature_error = format_string(
        "error: %s in feature %d at offset %d",
        "first.fault",
        "first.pos",
        "first.result_offset",
    )
    error = when(col("outcome") != "complete", page_error).when(
        isnotnull("first"), feature_error
    )
    result_columns = {
        "succeeded": error.isNull(),
        "rows_upserted": when(error.isNull(), col("features"))
        .otherwise(0)
        .try_cast("int"),
        "status": coalesce(error, lit("ok")),
    }
    polls = get_poll_outcomes(filter_page_entries(entries)).join(
        faults, "poll_id", "left"
    )
    return polls.withColumns(result_columns).select(*SYNC_RUNS.columns)

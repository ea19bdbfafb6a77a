"""Definitions and read-only diagnostics for the polled outage and feeder feeds."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_json

from stormgrid.functions.json_values import join_sorted_keys
from stormgrid.operators import health, mapping, snapshots
from stormgrid.operators.joins import union_all
from stormgrid.operators.layers import with_lon_lat
from stormgrid.operators.merge import FEEDER_MERGE_RULE, OUTAGE_MERGE_RULE, MergeRule
from stormgrid.operators.pages import (
    ESRI_JSON,
    FEATURE_KEY,
    GEOJSON,
    PAGE_METADATA_COLUMNS,
    WireFormat,
    deduplicate_pages,
    filter_feature_entries,
    parse_pages,
    explode_pages,
    get_poll_outcomes,
)
from stormgrid.operators.wire_geometry import with_esri_geometry, with_geojson_geometry
from stormgrid.plans import get_default_as_of
from stormgrid.schemas import FEEDER_PAGES, FEEDERS, OUTAGE_PAGES, OUTAGES, Table
from stormgrid.session import ensure_parallelism, scratch_table
from stormgrid.sources.warehouse import read_table


@dataclass(frozen=True)
class Feed:
    """Configuration for parsing a polled feed's pages and merging its features into a table."""

    kind: str
    pages: Table
    wire_format: WireFormat
    fields: Sequence[mapping.Field]
    map_fields: Callable[[DataFrame, bool], DataFrame]
    table: Table
    rule: MergeRule

    def entries(self, pages: DataFrame, seen: DataFrame | None = None) -> DataFrame:
        """Explode pages not in ``seen`` into raw features; a page with none yields one row."""
        return explode_pages(deduplicate_pages(pages, seen), self.wire_format)

    def mapped_entries(
        self, pages: DataFrame, keep_zero: bool = False, seen: DataFrame | None = None
    ) -> DataFrame:
        return self.map_fields(self.entries(pages, seen), keep_zero)


OUTAGE_FEED = Feed(
    kind="outage",
    pages=OUTAGE_PAGES,
    wire_format=GEOJSON,
    fields=mapping.OUTAGE_FIELDS,
    map_fields=mapping.map_outage_fields,
    table=OUTAGES,
    rule=OUTAGE_MERGE_RULE,
)
FEEDER_FEED = Feed(
    kind="feeder",
    pages=FEEDER_PAGES,
    wire_format=ESRI_JSON,
    fields=mapping.FEEDER_FIELDS,
    map_fields=mapping.map_feeder_fields,
    table=FEEDERS,
    rule=FEEDER_MERGE_RULE,
)
FEEDS = (OUTAGE_FEED, FEEDER_FEED)


def _features(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read the features of all parseable pages, including those from incomplete polls."""
    return filter_feature_entries(feed.entries(read_table(spark, data_dir, feed.pages)))


def _read_mapped_features(
    spark: SparkSession, data_dir: str, feed: Feed, keep_zero: bool
) -> DataFrame:
    mapped = feed.map_fields(_features(spark, data_dir, feed), keep_zero)
    return mapped.select(
        *FEATURE_KEY, *[field.name for field in feed.fields], "geom", "fault"
    )


def _read_outage_entries(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read selected mapped columns of the outage pages, materialized to avoid reparsing."""
    entries = OUTAGE_FEED.mapped_entries(read_table(spark, data_dir, OUTAGE_PAGES))
    return scratch_table(entries.select(*PAGE_METADATA_COLUMNS, "pos", *columns))


def feed_poll_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each poll of both feeds as complete, failed, truncated or missing pages."""

    def get_feed_outcomes(feed: Feed) -> DataFrame:
        parsed_pages = parse_pages(
            ensure_parallelism(read_table(spark, data_dir, feed.pages))
        )
        return get_poll_outcomes(parsed_pages).select(
            lit(feed.kind).alias("kind"),
            "poll_id",
            "source",
            "pages",
            "features",
            "outcome",
        )

    return union_all(map(get_feed_outcomes, FEEDS))


def outage_feed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode GeoJSON pages into one row per feature, with all properties and any geometry."""
    return with_geojson_geometry(_features(spark, data_dir, OUTAGE_FEED)).select(
        *FEATURE_KEY,
        to_json("properties").alias("properties"),
        join_sorted_keys(col("properties")).alias("property_names"),
        "geometry_type",
        "parts",
    )


def outage_feed_mapping(
    spark: SparkSession, data_dir: str, keep_zero: bool = False
) -> DataFrame:
    """Map outage features to typed columns, reporting any validation error in ``fault``."""
    return with_lon_lat(_read_mapped_features(spark, data_dir, OUTAGE_FEED, keep_zero))


def feeder_feed_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the geometry of every Esri JSON feature to its GeoJSON type, in degrees."""
    return with_esri_geometry(_features(spark, data_dir, FEEDER_FEED)).select(
        *FEATURE_KEY, "geometry_type", col("in_metres").alias("reprojected"), "parts"
    )


def feeder_feed_mapping(
    spark: SparkSession, data_dir: str, keep_zero: bool = False
) -> DataFrame:
    """Map feeder features to typed columns, reporting any validation error in ``fault``."""
    return _read_mapped_features(spark, data_dir, FEEDER_FEED, keep_zero)


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between each source's field names and types and the expected ones."""
    return union_all(
        mapping.detect_schema_drift(
            _features(spark, data_dir, feed), feed.fields
        ).select(lit(feed.kind).alias("kind"), "*")
        for feed in FEEDS
    )


def stuck_active_outages(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Find stored active outages that are missing from every source's latest complete poll."""
    as_of = as_of or get_default_as_of(spark, data_dir)
    latest_features = snapshots.get_latest_features(
        _read_outage_entries(spark, data_dir, "outage_id")
    )
    return health.find_stuck_active_outages(
        read_table(spark, data_dir, OUTAGES), latest_features, as_of
    )


def poll_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List outages added, changed or removed between consecutive complete polls of a source."""
    state_columns = OUTAGE_MERGE_RULE.last_wins
    entries = _read_outage_entries(
        spark, data_dir, "outage_id", "fault", *state_columns
    )
    return (
        snapshots.diff_snapshots(entries, "outage_id", state_columns)
        .withColumns({"old_status": col("old.status"), "new_status": col("new.status")})
        .drop("old", "new")
    )

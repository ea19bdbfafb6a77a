"""Styling for the public map's feeder and outage layers, using only public columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, format_string, lit

from stormgrid.functions.categories import translate
from stormgrid.functions.times import format_timestamp

# Line colours by voltage class, and marker radii and colours by customer band.
FEEDER_COLORS = {"138kV/25kV": "#2166ac", "69kV/12.5kV": "#67a9cf"}
DEFAULT_FEEDER_COLOR = "#999999"
MARKER_RADII = {"over_250": 11, "50_250": 8, "under_50": 5}
DEFAULT_MARKER_RADIUS = 5
MARKER_COLORS = {"over_250": "#d7301f", "50_250": "#fc8d59", "under_50": "#fdcc8a"}
DEFAULT_MARKER_COLOR = "#ccc"


def style_feeders(public_feeders: DataFrame) -> DataFrame:
    """Add each line's ``color``."""
    color = translate(col("voltage_class"), FEEDER_COLORS, DEFAULT_FEEDER_COLOR)
    return public_feeders.withColumn("color", color)


def style_outages(public_outages: DataFrame) -> DataFrame:
    """Add each marker's ``radius`` and ``color``."""
    band = col("customers_band")
    return public_outages.withColumns(
        {
            "radius": translate(band, MARKER_RADII, DEFAULT_MARKER_RADIUS),
            "color": translate(band, MARKER_COLORS, DEFAULT_MARKER_COLOR),
        }
    )


def with_outage_labels(public_outages: DataFrame) -> DataFrame:
    """Add the pop-up ``label``. It is plain text and must be escaped before rendering as HTML."""
    label = format_string(
        "%s\ncause: %s\ncustomers: %s\nest. restoration: %s",
        "outage_id",
        coalesce("cause_category", lit("")),
        "customers_band",
        coalesce(format_timestamp("est_restoration"), lit("assessing")),
    )
    return public_outages.withColumn("label", label)

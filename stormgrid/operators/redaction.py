"""Redacted views of private tables for the public and for partners.

Each view selects from a column allowlist, so new columns are private by default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stormgrid.functions.categories import FEEDER_BANDS, OUTAGE_BANDS, is_active
from stormgrid.functions.geometry import grid_index
from stormgrid.operators.layers import simplify_lines, snap_to_grid
from stormgrid.schemas import FEEDERS_PUBLIC, OUTAGES_PUBLIC

# In degrees: a grid spacing of about 200 m and a line simplification tolerance of about 20 m.
GRID_SIZE = 0.002
LINE_TOLERANCE = 0.0002

SHARED_FEED_COLUMNS = (
    "outage_id",
    "feeder_id",
    "status",
    "cause_category",
    "started_at",
    "est_restoration",
    "restored_at",
    "customers_affected",
    "geom",
)


def filter_active(outages: DataFrame) -> DataFrame:
    return outages.filter(is_active())


def grid_node() -> list[Column]:
    """Return ``grid_x`` and ``grid_y``, the indices of the public grid node a point snaps to."""
    return [
        grid_index(col("geom")[axis], GRID_SIZE).alias(f"grid_{axis}") for axis in "xy"
    ]


def outages_public(outages: DataFrame, grid_size: float = GRID_SIZE) -> DataFrame:
    """Return active outages with banded customer counts and positions snapped to the grid."""
    band = OUTAGE_BANDS.of(col("customers_affected"))
    banded = filter_active(outages).withColumn("customers_band", band)
    return snap_to_grid(banded.select(*OUTAGES_PUBLIC.columns), grid_size)


def feeders_public(feeders: DataFrame, tolerance: float = LINE_TOLERANCE) -> DataFrame:
    """Return all feeders with banded customer counts and simplified lines.

    Simplification preserves line endpoints, so it does not hide substation locations.
    """
    banded = feeders.withColumn(
        "customers_band", FEEDER_BANDS.of(col("customers_served"))
    )
    return simplify_lines(banded.select(*FEEDERS_PUBLIC.columns), tolerance)


def build_redacted_feed(outages: DataFrame) -> DataFrame:
    """Build the partner feed without crew notes. All statuses are kept so partners see restorations."""
    return outages.select(*SHARED_FEED_COLUMNS)

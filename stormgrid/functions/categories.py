"""Classification of outage statuses, customer counts and estimated restoration times."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    create_map,
    lit,
    lower,
    try_element_at,
    when,
)

from stormgrid.functions.times import minutes_between


class Bands(NamedTuple):
    """Three labeled count buckets: below ``low``, below ``high``, and ``high`` or above."""

    low: int
    high: int
    labels: tuple[str, str, str]

    def of(self, count: Column) -> Column:
        """Return the count's band label. Nulls map to the top band to avoid understating them."""
        small, medium, large = self.labels
        return (
            when(count < self.low, small)
            .when(count < self.high, medium)
            .otherwise(large)
        )

    def counts(self) -> dict[str, Column]:
        """Return a row-count aggregate for each ``customers_band``, keyed by ``n_<label>``."""
        return {
            f"n_{label}": count_if(col("customers_band") == label)
            for label in self.labels
        }


# Bands published in place of exact customer counts.
OUTAGE_BANDS = Bands(50, 250, ("under_50", "50_250", "over_250"))
FEEDER_BANDS = Bands(500, 1500, ("under_500", "500_1500", "over_1500"))

# Causes that source systems are expected to report. Stored rows may contain others.
CAUSES = ("equipment", "weather", "vegetation", "vehicle", "planned")


def is_active() -> Column:
    """Check whether a stored outage is active. The match is case- and whitespace-sensitive."""
    return col("status") == "active"


def is_finished() -> Column:
    """Check whether a stored outage is restored and has a positive duration."""
    return (col("status") == "restored") & (col("restored_at") > col("started_at"))


def normalize_status(status: Column) -> Column:
    """Lowercase a reported status, defaulting to ``active`` if it is null or empty."""
    return when(status != "", lower(status)).otherwise("active")


def severity(customers: Column) -> Column:
    """Return the dashboard severity. Unlike the public band, a null count ranks lowest."""
    return (
        when(customers >= OUTAGE_BANDS.high, "High")
        .when(customers >= OUTAGE_BANDS.low, "Medium")
        .otherwise("Low")
    )


def eta_minutes(as_of: datetime) -> Column:
    """Return the minutes until estimated restoration, rounded half away from zero."""
    return F.round(minutes_between(lit(as_of), "est_restoration")).cast("long")


def is_overdue(as_of: datetime) -> Column:
    """Check whether the rounded ETA is negative, i.e. at least 30 seconds overdue."""
    return coalesce(eta_minutes(as_of) < 0, lit(False))


def translate(value: Column, mapping: Mapping, default: object) -> Column:
    """Look up the value in a small constant mapping, falling back to ``default``."""
    lookup = create_map(*[lit(item) for entry in mapping.items() for item in entry])
    return coalesce(try_element_at(lookup, value), lit(default))

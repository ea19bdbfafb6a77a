"""Datasets for the internal operations dashboard, which may show crew notes and exact counts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    desc_nulls_last,
    format_number,
    lit,
    when,
)

from stormgrid.functions.aggregates import total
from stormgrid.functions.categories import eta_minutes, is_overdue, severity, translate
from stormgrid.operators.layers import select_attributes
from stormgrid.operators.ordering import with_global_row_number, sort_summary
from stormgrid.operators.redaction import filter_active

# Accent colors for the crew list.
OVERDUE_COLOR = "#A32D2D"
SEVERITY_COLORS = {"High": "#D85A30", "Medium": "#BA7517"}
DEFAULT_COLOR = "#5F5E5A"


def with_severity(outages: DataFrame) -> DataFrame:
    return outages.withColumn("severity", severity(col("customers_affected")))


def with_eta(outages: DataFrame, as_of: datetime) -> DataFrame:
    """Add ``eta_minutes`` remaining at ``as_of`` and an ``overdue`` flag (1 or 0)."""
    minutes = eta_minutes(as_of).try_cast("int")
    overdue = is_overdue(as_of).cast("int")
    return outages.withColumns({"eta_minutes": minutes, "overdue": overdue})


def ops_outages(outages: DataFrame, as_of: datetime) -> DataFrame:
    """Return active outages with severity and restoration ETA for the dashboard widgets."""
    return select_attributes(
        with_eta(with_severity(filter_active(outages)), as_of),
        "outage_id",
        "cause_category",
        "customers_affected",
        "crew_notes",
        "severity",
        "eta_minutes",
        "overdue",
    )


def with_severity_format(ops_df: DataFrame) -> DataFrame:
    """Add ``sev_label`` and ``sev_color``. The overdue color overrides the severity color."""
    overdue = col("overdue") == 1
    severity_color = translate(col("severity"), SEVERITY_COLORS, DEFAULT_COLOR)
    return ops_df.withColumns(
        {
            "sev_label": concat_ws(" ", "severity", when(overdue, "(overdue)")),
            "sev_color": when(overdue, OVERDUE_COLOR).otherwise(severity_color),
        }
    )


def indicators(outages: DataFrame) -> DataFrame:
    """Summarize active outages in one row: count, total customers, largest size and display text."""
    count = F.count("*")
    total_customers = total("customers_affected")
    count_text = when(count > 0, count.cast("string")).otherwise("No active outages")
    return filter_active(outages).agg(
        count.alias("active_outages"),
        total_customers.alias("customers_affected"),
        F.max("customers_affected").alias("largest_outage"),
        count_text.alias("active_text"),
        format_number(total_customers, 0).alias("customers_text"),
    )


def outages_by_cause(outages: DataFrame) -> DataFrame:
    """Count active outages by cause, in descending order. Includes outages with no feeder."""
    grouped = filter_active(outages).groupBy("cause_category")
    counts_df = grouped.agg(F.count("*").alias("active_outages"))
    return sort_summary(counts_df, "active_outages", "cause_category")


def crew_list(outages: DataFrame, as_of: datetime) -> DataFrame:
    """Rank active outages as ``place``, largest first, with their display text and accent color."""
    sort_keys = [desc_nulls_last("customers_affected"), "outage_id"]
    ranked_df = with_severity_format(
        with_global_row_number(ops_outages(outages, as_of), sort_keys, "place")
    )
    title = concat_ws("", "outage_id", lit(" \N{EM DASH} "), "cause_category")
    body = concat_ws(
        "",
        "crew_notes",
        lit("\nCustomers affected: "),
        "customers_affected",
        lit("   ETA: "),
        "eta_minutes",
        lit(" min"),
    )
    return ranked_df.select(
        "outage_id",
        "place",
        title.alias("title"),
        body.alias("body"),
        "sev_label",
        "sev_color",
    )

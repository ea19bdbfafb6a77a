"""Example-based tests for report boundary conditions and edge cases."""

from __future__ import annotations

from stormgrid.operators import dashboard, redaction, styling
from stormgrid.plans.reports import reliability
from stormgrid.schemas import FEEDERS, OUTAGES
from tests.support import (
    time_at,
    column,
    make_feeder,
    make_df,
    outage,
    collect_rows,
    write_tables,
)


def test_customer_bands_match_severity_except_for_null_count(spark):
    counts = (49, 50, 249, 250, None)
    outages = make_df(
        spark, OUTAGES, [outage(str(n), customers_affected=n) for n in counts]
    )
    bands = column(redaction.outages_public(outages), "outage_id", "customers_band")
    severities = column(
        dashboard.ops_outages(outages, time_at()), "outage_id", "severity"
    )
    assert list(bands.values()) == [
        "under_50",
        "50_250",
        "50_250",
        "over_250",
        "over_250",
    ]
    assert list(severities.values()) == ["Low", "Medium", "Medium", "High", "Low"]


def test_feeder_at_band_boundary_falls_in_higher_band(spark):
    counts = (499, 500, 1500, None)
    feeders = make_df(
        spark, FEEDERS, [make_feeder(str(n), customers_served=n) for n in counts]
    )
    bands = column(redaction.feeders_public(feeders), "feeder_id", "customers_band")
    assert list(bands.values()) == ["under_500", "500_1500", "over_1500", "over_1500"]


def test_outage_becomes_overdue_thirty_seconds_after_eta(spark):
    outages_with_eta = [
        outage(str(n), est_restoration=time_at(seconds=n)) for n in (-30, -29, 30)
    ]
    ops_df = dashboard.ops_outages(
        make_df(spark, OUTAGES, [*outages_with_eta, outage("none")]), time_at()
    )
    actual = [(row["eta_minutes"], row["overdue"]) for row in collect_rows(ops_df)]
    assert actual == [(-1, 1), (0, 0), (1, 0), (None, 0)]


def test_crew_list_includes_details_redacted_from_public_labels(spark):
    # The crew note is synthetic test data.
    details = dict(
        cause_category="vehicle", crew_notes="pole down", customers_affected=312
    )
    outages = make_df(
        spark, OUTAGES, [outage("A", est_restoration=time_at(minutes=-5), **details)]
    )
    assert collect_rows(dashboard.crew_list(outages, time_at())) == [
        {
            "outage_id": "A",
            "place": 1,
            "title": "A \N{EM DASH} vehicle",
            "body": "pole down\nCustomers affected: 312   ETA: -5 min",
            "sev_label": "High (overdue)",
            "sev_color": "#A32D2D",
        }
    ]
    [public_row] = collect_rows(
        styling.with_outage_labels(redaction.outages_public(outages))
    )
    assert public_row["label"].splitlines() == [
        "A",
        "cause: vehicle",
        "customers: over_250",
        "est. restoration: 2024-01-30 23:55:00",
    ]


def test_timeline_includes_outage_start_and_excludes_end(spark, tmp_path):
    def make_restored_outage(outage_id: str, start: int, end: int) -> dict:
        timestamps = dict(
            started_at=time_at(minutes=start), restored_at=time_at(minutes=end)
        )
        return outage(outage_id, status="restored", customers_affected=5, **timestamps)

    stale_outage = outage("stuck", started_at=time_at(days=-1000), customers_affected=1)
    outages = [
        make_restored_outage("an hour", -120, -60),
        make_restored_outage("between hours", -50, -10),
        stale_outage,
    ]
    timeline = reliability.customers_out_timeline(
        spark, write_tables(tmp_path, outages=outages)
    )
    expected = {time_at(hours=-hours_ago): 1 for hours_ago in range(24_001)} | {
        time_at(hours=-2): 6
    }
    assert column(timeline, "at_hour", "customers_out") == expected

"""Treat complete polls as snapshots of their source. Inputs are the mapped entries of saved pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, isnull, max_by, struct, when

from stormgrid.operators.pages import (
    filter_feature_entries,
    filter_page_entries,
    get_poll_outcomes,
)
from stormgrid.operators.sequences import apply_over_sequences, lag_value
from stormgrid.session import scratch_table


def _complete_polls(entries: DataFrame) -> DataFrame:
    outcomes = get_poll_outcomes(filter_page_entries(entries))
    return outcomes.filter("outcome = 'complete'").select("source", "poll_id")


def get_latest_features(entries: DataFrame) -> DataFrame:
    """Return the features of each source's latest complete poll."""
    latest_polls = (
        _complete_polls(entries)
        .groupBy("source")
        .agg(F.max("poll_id").alias("poll_id"))
    )
    return filter_feature_entries(entries).join(latest_polls, "poll_id", "left_semi")


def diff_snapshots(
    entries: DataFrame, key: str, state_columns: Sequence[str]
) -> DataFrame:
    """Return the keys ``added``, ``changed`` or ``dropped`` between consecutive complete polls.

    ``old`` and ``new`` hold the ``state_columns`` of the key's last valid feature in each poll.
    """
    poll_pairs = apply_over_sequences(
        scratch_table(_complete_polls(entries)),
        ["source"],
        ["poll_id"],
        lambda polls: polls.measure(previous_poll_id=lag_value("poll_id")),
    )
    # Explode each pair into its two polls, so one aggregation computes both sides of the diff.
    exploded_pairs = poll_pairs.dropna().withColumn(
        "seen_in", explode(array("poll_id", "previous_poll_id"))
    )
    features = (
        filter_feature_entries(entries)
        .filter("fault is null")
        .select(
            col("poll_id").alias("seen_in"),
            key,
            struct("result_offset", "pos").alias("place"),
            struct(*state_columns).alias("state"),
        )
    )

    def get_last_state(poll_id_col: str) -> Column:
        return max_by("state", when(col("seen_in") == col(poll_id_col), col("place")))

    change_type = (
        when(isnull("old"), "added").when(isnull("new"), "dropped").otherwise("changed")
    )
    return (
        features.join(exploded_pairs, "seen_in")
        .groupBy("poll_id", key, "source", "previous_poll_id")
        .agg(
            get_last_state("previous_poll_id").alias("old"),
            get_last_state("poll_id").alias("new"),
        )
        .filter("old is distinct from new")
        .withColumn("change", change_type)
    )

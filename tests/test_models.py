"""Tests that evaluate the models on held-out outages."""

from __future__ import annotations

import math
from collections import Counter
from statistics import fmean, median

import pytest

from stormgrid.functions.categories import CAUSES
from stormgrid.plans.models import estimates
from stormgrid.plans.models.estimates import TRAINING_CUTOFF
from tests.support import (
    time_at,
    column,
    outage,
    collect_rows,
    run_statement,
    read_stored_rows,
    write_tables,
)

PREDICTION_CHECKS = {
    estimates.restoration_time_model: (
        "predicted_minutes",
        lambda value: 0 < value < math.inf,
    ),
    estimates.missing_customers_model: (
        "predicted_customers",
        lambda value: 0 <= value < math.inf,
    ),
    estimates.outage_cause_model: ("predicted_cause", lambda value: value in CAUSES),
}


def test_restoration_time_model_beats_median_baseline(spark, sample):
    finished_outages = run_statement(sample, "finished_outages")
    median_minutes = median(
        row["micros"] / 60e6
        for row in finished_outages
        if row["restored_at"] < TRAINING_CUTOFF
    )
    scored = collect_rows(estimates.restoration_time_model(spark, sample).dropna())
    model_error = fmean(
        abs(math.log(row["predicted_minutes"] / row["actual_minutes"]))
        for row in scored
    )
    assert len(scored) >= 300
    assert model_error <= 0.75 * fmean(
        abs(math.log(median_minutes / row["actual_minutes"])) for row in scored
    )


def test_missing_customers_model_beats_median_baseline(spark, sample):
    training_rows = [
        row
        for row in read_stored_rows(sample, "outages")
        if row["started_at"] < TRAINING_CUTOFF
    ]
    counts = [row["customers_affected"] for row in training_rows]
    median_count = median(count for count in counts if count is not None and count >= 0)
    scored = collect_rows(estimates.missing_customers_model(spark, sample).dropna())

    def abs_log_error(predicted: float, row: dict) -> float:
        return abs(math.log1p(predicted) - math.log1p(row["reported_customers"]))

    assert len(scored) >= 300
    baseline_error = fmean(abs_log_error(median_count, row) for row in scored)
    assert (
        fmean(abs_log_error(row["predicted_customers"], row) for row in scored)
        <= 0.8 * baseline_error
    )


def test_outage_cause_model_beats_majority_class_baseline(spark, sample):
    ids_with_notes = {
        row["outage_id"]
        for row in read_stored_rows(sample, "outages")
        if row["crew_notes"]
    }
    predictions = collect_rows(estimates.outage_cause_model(spark, sample).dropna())
    scored = [row for row in predictions if row["outage_id"] in ids_with_notes]
    baseline_accuracy = max(
        Counter(row["actual_cause"] for row in scored).values()
    ) / len(scored)
    assert len(scored) >= 300
    assert (
        fmean(row["predicted_cause"] == row["actual_cause"] for row in scored)
        >= baseline_accuracy + 0.2
    )


@pytest.mark.parametrize(
    ("model", "answers"),
    [
        (
            estimates.restoration_time_model,
            dict(
                status="restored",
                restored_at=time_at(days=9),
                est_restoration=None,
                crew_notes="x",
            ),
        ),
        (estimates.missing_customers_model, dict(customers_affected=12345)),
        (estimates.outage_cause_model, dict(cause_category="vehicle")),
    ],
)
def test_predictions_are_independent_of_holdout_labels_and_row_order(
    spark, awkward, tmp_path, model, answers
):
    prediction_col, is_valid = PREDICTION_CHECKS[model]
    outages = read_stored_rows(awkward, "outages")
    holdout_ids = {
        row["outage_id"] for row in outages if row["started_at"] >= TRAINING_CUTOFF
    }
    altered_rows = [
        row | answers if row["outage_id"] in holdout_ids else row
        for row in reversed(outages)
    ]
    altered_dir = write_tables(
        tmp_path, outages=altered_rows, feeders=read_stored_rows(awkward, "feeders")
    )

    predictions = column(model(spark, awkward), "outage_id", prediction_col)
    assert holdout_ids <= predictions.keys() and all(
        map(is_valid, predictions.values())
    )
    assert column(model(spark, altered_dir), "outage_id", prediction_col) == predictions


@pytest.mark.parametrize("examples", [0, 1])
@pytest.mark.parametrize("model", PREDICTION_CHECKS)
def test_model_predicts_with_zero_or_one_training_example(
    spark, tmp_path, model, examples
):
    historical_fields = dict(
        status="restored", started_at=time_at(days=-91), restored_at=time_at(days=-90)
    )
    training_row = outage(
        "known", cause_category="vehicle", customers_affected=0, **historical_fields
    )
    input_dir = write_tables(
        tmp_path, outages=[outage("asked"), *[training_row] * examples]
    )
    prediction_col, is_valid = PREDICTION_CHECKS[model]
    [(outage_id, prediction)] = column(
        model(spark, input_dir), "outage_id", prediction_col
    ).items()
    assert outage_id == "asked" and is_valid(prediction)

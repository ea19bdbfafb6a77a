"""Models trained on outages before a cutoff to predict unknown values for later outages.

Predictions are returned alongside the reported values and never overwrite them.
"""

from __future__ import annotations

import math
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    expm1,
    floor,
    greatest,
    lit,
    ln,
    log1p,
    lower,
    regexp_extract_all,
    when,
)

from stormgrid.functions.categories import CAUSES, is_finished
from stormgrid.functions.times import hour_of_day, minutes_between
from stormgrid.operators.joins import salted_join
from stormgrid.operators.learning import (
    fit_predict_classification,
    fit_predict_regression,
)
from stormgrid.schemas import FEEDERS, OUTAGES
from stormgrid.session import ensure_parallelism, scratch_table
from stormgrid.sources.warehouse import read_table, read_tables

TRAINING_CUTOFF = datetime(2024, 1, 1, tzinfo=timezone.utc)
# Fallback estimate when there are no finished outages to train on.
DEFAULT_ESTIMATE_MINUTES = 120


def _outages_with_feeder_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the outage-feeder join, since fitting and predicting take several passes."""
    outages, feeders = read_tables(spark, data_dir, OUTAGES, FEEDERS)
    feeder_attributes = feeders.select(
        "feeder_id", "voltage_class", "phase", "customers_served"
    )
    pruned_outages = ensure_parallelism(
        outages.drop("crew_notes", "est_restoration", "geom")
    )
    return scratch_table(
        salted_join(pruned_outages, feeder_attributes, "feeder_id", "left")
    )


def _null_if_negative(col_name: str) -> Column:
    return when(col(col_name) >= 0, col(col_name))


def _log_feeder_size() -> Column:
    """Return the log of customers served, or null if not positive. Sources use 0 for unknown."""
    return when(col("customers_served") > 0, ln("customers_served"))


def _categorical_features() -> dict[str, Column]:
    return {
        "cause": col("cause_category"),
        "voltage": col("voltage_class"),
        "phase": col("phase"),
        "shift": floor(hour_of_day("started_at") / 4),
    }


def restoration_time_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict outage duration from the features available when the outage starts."""
    duration = when(is_finished(), minutes_between("started_at", "restored_at"))
    outages = _outages_with_feeder_attributes(spark, data_dir).withColumn(
        "actual_minutes", duration
    )
    predictions = fit_predict_regression(
        training=outages.filter(is_finished() & (col("restored_at") < cutoff)),
        wanted=outages.filter(col("started_at") >= cutoff),
        target=ln("actual_minutes"),
        numbers={
            "size": log1p(_null_if_negative("customers_affected")),
            "feeder_size": _log_feeder_size(),
        },
        categories=_categorical_features(),
        group="feeder_id",
        untrained=math.log(DEFAULT_ESTIMATE_MINUTES),
    )
    minutes = exp("prediction").alias("predicted_minutes")
    return predictions.select("outage_id", minutes, "actual_minutes")


def missing_customers_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Estimate the customers affected from an outage's cause, start time and feeder."""
    reported = _null_if_negative("customers_affected")
    outages = _outages_with_feeder_attributes(spark, data_dir)
    is_training_row = reported.isNotNull() & (col("started_at") < cutoff)
    predictions = fit_predict_regression(
        training=outages.filter(is_training_row),
        wanted=outages.filter(~is_training_row),
        target=log1p(reported),
        numbers={"feeder_size": _log_feeder_size()},
        categories=_categorical_features(),
        group="feeder_id",
        untrained=0.0,
    )
    customers = greatest(expm1("prediction"), lit(0.0)).alias("predicted_customers")
    return predictions.select(
        "outage_id", customers, reported.alias("reported_customers")
    )


def outage_cause_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict an outage's cause from its tokenized crew notes, size and start hour."""
    outages = ensure_parallelism(read_table(spark, data_dir, OUTAGES))
    cause = col("cause_category")
    notes = lower(coalesce("crew_notes", lit("")))
    feature_tokens = array(
        concat_ws(
            "=", lit("size"), floor(log1p(_null_if_negative("customers_affected")))
        ),
        concat_ws("=", lit("hour"), hour_of_day("started_at")),
    )
    predictions = fit_predict_classification(
        training=outages.filter(col("started_at") < cutoff),
        wanted=outages.filter((col("started_at") >= cutoff) | cause.isNull()),
        label="cause_category",
        words=concat(regexp_extract_all(notes, lit(r"\p{L}+"), 0), feature_tokens),
        labels=CAUSES,
    )
    actual = when(cause.isin(*CAUSES), cause).alias("actual_cause")
    return predictions.select(
        "outage_id", col("prediction").alias("predicted_cause"), actual
    )

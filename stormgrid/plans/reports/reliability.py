"""Historical reliability reports: outage frequency, duration and restoration estimate accuracy."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    percentile_approx,
    row_number,
    sequence,
    stack,
    timestamp_micros,
    try_divide,
    unix_micros,
    when,
)

from stormgrid.functions.aggregates import count_nulls, total, sum_columns
from stormgrid.functions.categories import is_active, is_finished, severity
from stormgrid.functions.times import (
    HOUR,
    MINUTE,
    floor_div,
    micros_between,
    minutes_between,
    month_start,
    period_index,
    whole_seconds_between,
)
from stormgrid.operators.analysis import per_feeder
from stormgrid.operators.sequences import SequenceWindow, lead_value, running_total
from stormgrid.plans import get_default_as_of
from stormgrid.schemas import FEEDERS, OUTAGES
from stormgrid.sources.warehouse import read_table

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000
_HOURS_PER_BLOCK = 10_000


def _read_finished_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OUTAGES).filter(is_finished())


def reliability_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the three standard reliability indices per voltage class and month.

    SAIFI is interruptions and SAIDI minutes per customer served; CAIDI is minutes per interruption.
    """
    feeders = read_table(spark, data_dir, FEEDERS)
    # Sum whole microseconds so the total does not depend on row order.
    duration = micros_between("started_at", "restored_at").cast("decimal(18, 0)")
    feeder_metrics = per_feeder(
        _read_finished_outages(spark, data_dir),
        month_start("started_at").alias("month_start"),
        customer_micros=F.sum(duration * col("customers_affected")),
    )
    monthly_metrics = (
        feeder_metrics.join(feeders, "feeder_id")
        .groupBy("voltage_class", "month_start")
        .agg(
            *sum_columns("outages", "n_missing"),
            total("customers").alias("interruptions"),
            (total("customer_micros").cast("double") / MINUTE).alias(
                "customer_minutes"
            ),
        )
    )
    by_class = feeders.groupBy(col("voltage_class").alias("class"))
    class_totals = by_class.agg(*sum_columns("customers_served"))
    indices = {
        "saifi": try_divide("interruptions", "customers_served"),
        "saidi": try_divide("customer_minutes", "customers_served"),
        "caidi": try_divide("customer_minutes", "interruptions"),
    }
    join_condition = col("voltage_class").eqNullSafe(col("class"))
    return (
        monthly_metrics.join(class_totals, join_condition)
        .drop("class")
        .withColumns(indices)
    )


def worst_feeders(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Rank each substation's ``top`` feeders by customer-seconds lost in finished outages."""
    customer_seconds = total(
        col("customers_affected") * whole_seconds_between("started_at", "restored_at")
    )
    feeders = read_table(spark, data_dir, FEEDERS).dropna(subset="substation_id")
    # Spark applies the per-substation top-N limit within each task before the shuffle.
    rank_window = Window.partitionBy("substation_id").orderBy(
        desc("customer_seconds"), "feeder_id"
    )
    return (
        per_feeder(
            _read_finished_outages(spark, data_dir), customer_seconds=customer_seconds
        )
        .join(feeders, "feeder_id")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top)
        .select(
            "substation_id",
            "place",
            "feeder_id",
            "outages",
            "n_missing",
            "customer_seconds",
        )
    )


def eta_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize restoration estimate error, in minutes, per cause and severity."""
    error = minutes_between("est_restoration", "restored_at")
    return (
        _read_finished_outages(spark, data_dir)
        .groupBy(
            "cause_category", severity(col("customers_affected")).alias("severity")
        )
        .agg(
            count("*").alias("outages"),
            count_nulls("est_restoration").alias("n_missing"),
            count_if(error > 0).alias("n_late"),
            avg(error).alias("mean_error"),
            avg(F.abs(error)).alias("mean_abs_error"),
        )
    )


def restoration_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the p50, p90 and p99 minutes to restoration per cause with quantile sketches."""
    minutes = minutes_between("started_at", "restored_at")
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        minutes, list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    percentiles = [estimates[index].alias(name) for index, name in enumerate(quantiles)]
    by_cause = _read_finished_outages(spark, data_dir).groupBy("cause_category")
    return by_cause.agg(count("*").alias("outages"), *percentiles)


def customers_out_timeline(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Count open outages and affected customers at each hour boundary up to ``as_of``.

    Each outage emits a positive delta at its first hour and a negative delta after its last, so
    it produces two rows regardless of duration.
    """
    as_of = as_of or get_default_as_of(spark, data_dir)
    horizon = period_index(lit(as_of), HOUR) + 1
    start_hour, restored_hour = (
        -floor_div(-unix_micros(ts), HOUR) for ts in ("started_at", "restored_at")
    )
    end_hour = when(is_active(), horizon).when(
        is_finished(), least(restored_hour, horizon)
    )
    sign = col("sign")
    customers = col("customers_affected")
    metrics = {
        "open_outages": sign,
        "customers_out": sign * customers,
        "n_missing": when(customers.isNull(), sign),
    }
    events = stack(
        lit(2), start_hour, lit(1).cast("long"), end_hour, lit(-1).cast("long")
    )
    deltas = (
        read_table(spark, data_dir, OUTAGES)
        .filter(start_hour < end_hour)
        .select(customers, events.alias("hour", "sign"))
        .groupBy("hour")
        .agg(*[total(delta).alias(name) for name, delta in metrics.items()])
    )
    window = SequenceWindow(deltas, [], ["hour"]).in_blocks(
        floor_div(col("hour"), _HOURS_PER_BLOCK)
    )
    running_totals = window.measure(
        until=lead_value("hour"), **{name: running_total(name) for name in metrics}
    )
    return (
        running_totals.rows.filter(col("open_outages") > 0)
        .withColumn("hour", explode(sequence("hour", col("until") - 1)))
        .select(timestamp_micros(col("hour") * HOUR).alias("at_hour"), *metrics)
    )

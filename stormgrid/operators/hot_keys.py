"""Data skew detection: find keys with too many rows for a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, desc, lit

from stormgrid.session import task_count

# Row count above which a key is considered hot.
ROWS_PER_KEY = 20_000

# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLES_PER_KEY = 100


def find_hot_keys(keys: DataFrame, weight_col: str | None = None) -> DataFrame | None:
    """Return a broadcast DataFrame of hot keys and split counts (``_ways``), or None if empty.

    The result is capped at the task count, since any further key has less than one task's share of
    the rows. Row counts are summed from ``weight_col`` if given, or estimated from a sample.
    An inaccurate count affects how a key is processed, but never the result.
    """
    spark = keys.sparkSession
    fraction = min(1.0, _SAMPLES_PER_KEY / ROWS_PER_KEY)
    if weight_col is None:
        keys = keys.sample(fraction, seed=0).withColumn("_rows", lit(1 / fraction))
        weight_col = "_rows"
    num_splits = ceil(F.sum(weight_col) / ROWS_PER_KEY).alias("_ways")
    key_splits = keys.groupBy(keys.drop(weight_col).columns).agg(num_splits)
    hot_keys = (
        key_splits.filter("_ways > 1")
        .orderBy(desc("_ways"))
        .limit(task_count(spark))
        .toArrow()
    )
    return broadcast(spark.createDataFrame(hot_keys)) if len(hot_keys) else None

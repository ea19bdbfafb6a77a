"""Null-safe aggregates and null counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Sum each column under its original name, to roll up pre-aggregated metrics."""
    return [total(name).alias(name) for name in names]


def count_nulls(name: str) -> Column:
    return count_if(col(name).isNull())

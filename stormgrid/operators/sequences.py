"""Skew-aware window functions that distribute hot keys across tasks.

A standard window sorts each key in a single task, and is used for keys that are not skewed. The
rows of a hot key are range-partitioned into sorted blocks instead. Windows run within each block,
and one small row per block supplies the carry-over values from the other blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from stormgrid.operators.hot_keys import find_hot_keys
from stormgrid.session import materialize

_BLOCK = "_block"


class BlockWindowFunction(NamedTuple):
    """A window function decomposed into the four steps needed for block-wise evaluation."""

    within_block: Callable[[WindowSpec], Column]
    block_summary: Callable[[Column], Column]
    from_other_blocks: Callable[[str, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def lag_value(value: Column | str) -> BlockWindowFunction:
    """Build a window function for the previous row's ``value``, which must not be null."""
    return BlockWindowFunction(
        lambda row_window: lag(value).over(row_window),
        lambda sort_key: max_by(value, sort_key),
        lambda last_value, block_window: lag(last_value).over(block_window),
        coalesce,
    )


def lead_value(value: Column | str) -> BlockWindowFunction:
    """Build a window function for the next row's ``value``, which must not be null."""
    return BlockWindowFunction(
        lambda row_window: lead(value).over(row_window),
        lambda sort_key: min_by(value, sort_key),
        lambda first_value, block_window: lead(first_value).over(block_window),
        coalesce,
    )


def running_total(value: Column | str) -> BlockWindowFunction:
    """Build a window function for the cumulative sum of ``value``, which must not be null."""
    start = Window.unboundedPreceding
    return BlockWindowFunction(
        lambda row_window: F.sum(value).over(row_window.rowsBetween(start, 0)),
        lambda sort_key: F.sum(value),
        lambda subtotal, block_window: F.sum(subtotal).over(
            block_window.rowsBetween(start, -1)
        ),
        lambda local_sum, preceding_sum: local_sum + zeroifnull(preceding_sum),
    )


class SequenceWindow(NamedTuple):
    """Rows windowed by non-null ``keys`` and sorted by ``order``, optionally split into blocks."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    def in_blocks(self, block_id: Column) -> SequenceWindow:
        """Split rows by ``block_id``, which must be low-cardinality and non-decreasing in sort order."""
        return self._replace(rows=materialize(self.rows.withColumn(_BLOCK, block_id)))

    def filter(self, condition: Column) -> SequenceWindow:
        return self._replace(rows=self.rows.filter(condition))

    def measure(self, **measures: BlockWindowFunction) -> SequenceWindow:
        """Add one column per named window function."""
        if _BLOCK not in self.rows.columns:
            key_window = Window.partitionBy(*self.keys).orderBy(*self.order)
            columns = {
                name: measure.within_block(key_window)
                for name, measure in measures.items()
            }
            return self._replace(rows=self.rows.withColumns(columns))

        row_window = Window.partitionBy(_BLOCK, *self.keys).orderBy(*self.order)
        columns = {
            name: measure.combine(
                measure.within_block(row_window), col("_carried")[name]
            )
            for name, measure in measures.items()
        }
        joined = self.rows.join(
            broadcast(self._carried(measures)), [_BLOCK, *self.keys], "left"
        )
        return self._replace(rows=joined.withColumns(columns).drop("_carried"))

    def _carried(self, measures: dict[str, BlockWindowFunction]) -> DataFrame:
        """Compute the carry-over values for keys that span multiple blocks.

        Each block boundary splits at most one key, so the result has at most two rows per block.
        """
        sort_key = struct(*self.order)
        summaries = self.rows.groupBy(_BLOCK, *self.keys).agg(
            *[
                measure.block_summary(sort_key).alias(name)
                for name, measure in measures.items()
            ]
        )
        block_window = Window.partitionBy(*self.keys).orderBy(_BLOCK)
        carry_over = struct(
            *[
                measure.from_other_blocks(name, block_window).alias(name)
                for name, measure in measures.items()
            ]
        )
        spans_blocks = count(_BLOCK).over(block_window.rowsBetween(-1, 1)) > 1
        return (
            summaries.withColumns({"_carried": carry_over, "_cut": spans_blocks})
            .filter("_cut")
            .select(_BLOCK, *self.keys, "_carried")
        )


def apply_over_sequences(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    transform: Callable[[SequenceWindow], SequenceWindow],
) -> DataFrame:
    """Apply ``transform`` to the distinct rows of each key, splitting hot keys across tasks."""

    def apply_unsplit(df: DataFrame) -> DataFrame:
        return transform(
            SequenceWindow(df.repartition(*keys).distinct(), keys, order)
        ).rows

    hot_keys = find_hot_keys(rows.select(keys))
    if hot_keys is None:
        return apply_unsplit(rows)

    hot_rows = (
        rows.join(hot_keys, keys, "left_semi")
        .distinct()
        .repartitionByRange(*keys, *order)
    )
    hot_result = transform(
        SequenceWindow(hot_rows, keys, order).in_blocks(spark_partition_id())
    )
    return apply_unsplit(rows.join(hot_keys, keys, "left_anti")).unionByName(
        hot_result.rows.drop(_BLOCK)
    )

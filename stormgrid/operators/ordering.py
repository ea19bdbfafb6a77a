"""Global row numbering and sampling without moving a whole table to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat,
    desc,
    from_json,
    greatest,
    length,
    lit,
    lpad,
    md5,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from stormgrid.session import materialize

# monotonically_increasing_id() stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def with_global_row_number(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort rows by ``order_by``, which must have no ties, and number them consecutively from 1.

    Each partition is numbered independently. Only partition sizes are collected, to compute offsets.
    """
    indexed = materialize(
        rows.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _ROW_INDEX_BITS).cast("int")
    is_multi_partition = indexed.rdd.getNumPartitions() > 1
    sizes = (
        dict(indexed.groupBy(partition_id).count().collect())
        if is_multi_partition
        else {}
    )
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    offset = from_json(lit(str(list(offsets))), "array<long>")[partition_id]
    return indexed.withColumn(
        output_col, offset + col(output_col) % (1 << _ROW_INDEX_BITS)
    )


def format_serial_id(number: Column, prefix: str, width: int) -> Column:
    """Zero-pad a number to at least ``width`` digits, without truncating, and prepend ``prefix``."""
    digits = number.cast("string")
    return concat(lit(prefix), lpad(digits, greatest(length(digits), lit(width)), "0"))


def sort_summary(summary: DataFrame, metric: str, key: str) -> DataFrame:
    """Sort a per-category summary by ``metric`` descending and add the row number as ``place``.

    Categories are free text, so their cardinality may be high.
    """
    ranked = with_global_row_number(
        summary, [desc(metric), asc_nulls_last(key)], "place"
    )
    return ranked.withColumn("place", col("place").cast("int"))


def sample_rows(rows: DataFrame, size: int, key: str, seed: int) -> DataFrame:
    """Sample ``size`` rows without replacement and number them in ``draw``.

    Rows are ordered by a hash of the seed and their key, so the sample does not depend on how the
    input is partitioned.
    """
    sort_hash = md5(concat(lit(f"{seed}:"), col(key)))
    sampled = rows.withColumn("_lot", sort_hash).orderBy("_lot", key).limit(size)
    return sampled.withColumn(
        "draw", row_number().over(Window.orderBy("_lot", key))
    ).drop("_lot")

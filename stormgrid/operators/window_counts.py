"""Count the bounding boxes that intersect each query window, without a spatial join.

On one axis, a box intersects a window if it starts before the window ends, unless it also ends
before the window starts. Applying inclusion-exclusion over both axes gives four signed dominance
queries of the form "how many corners lie south-west of this point?". These are answered by sorting,
so the cost is independent of both window size and feature density.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lead,
    lit,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from stormgrid.functions.geometry import Box
from stormgrid.operators.joins import skew_join
from stormgrid.session import materialize, task_count

# (min, max) corners per task. Fewer do not justify the task overhead; more cause memory pressure.
CORNERS_PER_TASK = (100_000, 4_000_000)

# Query IDs (``question``) sort ascending on one axis and descending on the other, so corners from
# different queries never dominate each other and all queries can be evaluated together.
_X_SORT_COLUMNS = ("question", "x", "x_tie")
_Y_SORT_COLUMNS = ("question_down", "y", "y_tie")


def count_in_windows(boxes: DataFrame, windows: DataFrame) -> DataFrame:
    """Count intersecting ``boxes`` in the same ``group`` per ``window_id``, boundaries included.

    Both inputs must have an integer ``group`` and the four bounds of a valid bounding box.

    Corners are range-partitioned into grid columns and rows of bounded size. Any point south-west
    of a window corner is in the same grid column, the same grid row, or a fully dominated cell.
    """
    box_counts = boxes.groupBy("group", *Box._fields).count()
    corners = materialize(
        _explode_corners(
            box_counts, xxhash64(*Box._fields), col("count"), of_window=False
        ).unionByName(
            _explode_corners(windows, col("window_id"), lit(0), of_window=True)
        )
    )
    num_corners = corners.count()
    max_partitions, min_partitions = (
        math.ceil(num_corners / size) for size in CORNERS_PER_TASK
    )
    num_partitions = max(
        1, min_partitions, min(max_partitions, task_count(boxes.sparkSession))
    )
    corner_counts = _sweep(
        corners, num_partitions, _X_SORT_COLUMNS, _Y_SORT_COLUMNS, "column"
    )
    if num_partitions > 1:
        corner_counts = _sweep(
            materialize(corner_counts),
            num_partitions,
            _Y_SORT_COLUMNS,
            ["column"],
            "row",
        )
        corner_counts = _add_cell_prefix_sums(
            materialize(corner_counts), num_partitions
        )

    signed_count = col("south_west") * col("x_tie") * col("y_tie")
    window_corners = corner_counts.filter(col("x_tie") != 0)
    return window_corners.groupBy(col("id").alias("window_id")).agg(
        F.sum(signed_count).alias("boxes")
    )


def _explode_corners(
    rows: DataFrame, row_id: Column, weight: Column, of_window: bool
) -> DataFrame:
    """Explode each bounding box into four corner rows.

    At equal coordinates, a window corner sorts after the box corners to include them (tie-breaker
    1) or before them to exclude them (tie-breaker -1). The tie-breaker also gives the sign of the
    inclusion-exclusion term.
    """
    sides = [("max", 1), ("min", -1)] if of_window else [("min", 0), ("max", 0)]
    corners = [
        struct(
            (col("group").cast("long") * 4 + index).alias("question"),
            col(f"x{x_side}").alias("x"),
            lit(x_tie).alias("x_tie"),
            col(f"y{y_side}").alias("y"),
            lit(y_tie).alias("y_tie"),
        )
        for index, ((x_side, x_tie), (y_side, y_tie)) in enumerate(
            product(sides, sides)
        )
    ]
    return rows.select(
        row_id.alias("id"), weight.cast("long").alias("weight"), inline(array(*corners))
    ).withColumns(
        {"question_down": -col("question"), "south_west": lit(0).cast("long")}
    )


def _sweep(
    corners: DataFrame,
    num_partitions: int,
    sort_cols: Sequence[str],
    across: Sequence[str],
    partition_id_col: str,
) -> DataFrame:
    """Range-partition corners by ``sort_cols`` and add per-partition dominance counts and IDs."""
    partitioned = corners.repartitionByRange(
        num_partitions, *sort_cols, "id"
    ).sortWithinPartitions(*sort_cols)
    corner_counts = partitioned.mapInArrow(
        partial(_count_in_strip, across), partitioned.schema
    )
    return corner_counts.withColumn(partition_id_col, spark_partition_id())


def _add_cell_prefix_sums(corners: DataFrame, num_partitions: int) -> DataFrame:
    """Add to each window corner the total weight of the grid cells south-west of its cell."""
    cells = corners.groupBy("column", "row").agg(F.sum("weight").alias("weight"))
    column_window = Window.partitionBy("column").orderBy("row")
    # Forward-fill each grid column's running total into the rows above, up to its next cell.
    column_prefix_sums = cells.select(
        "column",
        F.sum("weight").over(column_window).alias("south"),
        sequence(
            col("row") + 1, lead("row", 1, num_partitions).over(column_window)
        ).alias("rows"),
    ).select("column", explode("rows").alias("row"), "south")
    query_cells = cells.select("column", "row", lit(None).alias("south"))
    row_window = (
        Window.partitionBy("row")
        .orderBy("column")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    totals = (
        column_prefix_sums.unionByName(query_cells)
        .withColumn("cells", coalesce(F.sum("south").over(row_window), lit(0)))
        .filter(col("south").isNull())
    )
    joined = skew_join(corners.filter(col("x_tie") != 0), totals, ["column", "row"])
    return joined.withColumn("south_west", col("south_west") + col("cells"))


def _count_in_strip(
    across: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add to each corner the weight of preceding corners with a strictly lower ``across`` key."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    keys = [table[name].to_numpy() for name in across]
    order = np.lexsort(keys[::-1])
    key_changed = np.any([key[order][1:] != key[order][:-1] for key in keys], axis=0)
    ranks = np.empty(len(table), dtype=np.int64)
    ranks[order] = np.append(0, key_changed.cumsum())

    counts = table["south_west"].to_numpy() + _dominance_sums(
        ranks, table["weight"].to_numpy()
    )
    field_index = table.schema.get_field_index("south_west")
    yield from table.set_column(
        field_index, table.field(field_index), [counts]
    ).to_batches()


def _dominance_sums(ranks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return, for each item, the total weight of preceding items with a lower rank.

    The lower of two ranks has a 0 at their most significant differing bit, so each bit needs one
    prefix sum within each group of items that share all higher bits.
    """
    totals = np.zeros(len(ranks), dtype=np.int64)
    order = np.arange(len(ranks))
    for bit in reversed(range(int(ranks.max()).bit_length())):
        higher_bits, bit_values = np.divmod(ranks[order] >> bit, 2)
        zero_bit_weights = weights[order] * (1 - bit_values)
        prefix_sums = zero_bit_weights.cumsum() - zero_bit_weights
        is_group_start = np.diff(higher_bits, prepend=-1) != 0
        totals[order] += bit_values * (
            prefix_sums - np.maximum.accumulate(prefix_sums * is_group_start)
        )
        order = np.concatenate([order[bit_values == 0], order[bit_values == 1]])
    return totals

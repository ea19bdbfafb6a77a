"""Uniform shuffle into exact-size shards using a sampled communication matrix (Gustedt, 2003).

In a uniform permutation, the row counts sent from each input partition (block) to each output
partition (part) follow a multivariate hypergeometric distribution. These counts are sampled first.
Each block is then permuted and split accordingly, the splits are exchanged, and each part is
permuted again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from stormgrid.llm.batches import iter_runs
from stormgrid.llm.tables import materialize
from stormgrid.session import task_count

# A shard may be far too large for one task, so it is split into parts of at most this many rows.
ROWS_PER_PART = 50_000

# Number of low bits that monotonically_increasing_id() uses for a row's offset in its partition.
_POSITION_BITS = 33


class ShardLayout(NamedTuple):
    """Even distribution of rows across shards and their parts, with the larger ones first."""

    rows: int
    shards: int
    parts_per_shard: int

    def part_sizes(self) -> np.ndarray:
        shard_sizes = _even_sizes(self.rows, self.shards)
        return _even_sizes(shard_sizes[:, None], self.parts_per_shard).ravel()

    def shard(self, part: Column) -> Column:
        return floor(part / self.parts_per_shard).cast("int")

    def first_slot(self, part: Column) -> Column:
        """Return the part's starting row offset within its shard."""
        part_index = (part % self.parts_per_shard).cast("long")

        def get_offset(shard_size: int) -> Column:
            part_size, n_larger_parts = divmod(shard_size, self.parts_per_shard)
            return part_index * part_size + least(part_index, lit(n_larger_parts))

        shard_size, n_larger_shards = divmod(self.rows, self.shards)
        is_larger = self.shard(part) < n_larger_shards
        return when(is_larger, get_offset(shard_size + 1)).otherwise(
            get_offset(shard_size)
        )


def shuffle_into_shards(
    rows: DataFrame, shards: int, seed: int = 0, rows_per_part: int = ROWS_PER_PART
) -> DataFrame:
    """Return each row as a ``row`` struct with a random ``shard`` and a consecutive ``slot`` in it.

    Shard sizes differ by at most one, with larger shards first. The result is deterministic for a
    given seed and input partitioning. Assignment is independent of row values, so nulls, long texts
    and duplicates are treated like any other row. With fewer rows than shards, the last shards are
    empty.
    """
    if shards < 1:
        raise ValueError(f"shards must be at least 1, not {shards}")
    input_df = rows.select(
        struct("*").alias("row"), monotonically_increasing_id().alias("at")
    )
    permuted_df = input_df.sortWithinPartitions(xxhash64(lit(seed), lit("block"), "at"))
    indexed_df = materialize(
        permuted_df.select("row", monotonically_increasing_id().alias("place"))
    )

    counts = dict(
        indexed_df.groupBy(shiftright("place", _POSITION_BITS)).count().collect()
    )
    block_sizes = np.array(
        [counts.get(block, 0) for block in range(max(counts, default=0) + 1)]
    )
    n_rows = int(block_sizes.sum())
    n_parts = max(4 * task_count(rows.sparkSession), -(-n_rows // rows_per_part))
    layout = ShardLayout(n_rows, shards, -(-n_parts // shards))
    part = col("part")

    part_window = Window.partitionBy(part).orderBy(
        xxhash64(lit(seed), lit("part"), "place")
    )
    return indexed_df.withColumn(
        "part", _assign_part("place", block_sizes, layout, seed)
    ).select(
        layout.shard(part).alias("shard"),
        (layout.first_slot(part) + row_number().over(part_window) - 1).alias("slot"),
        "row",
    )


def write_shards(sharded_df: DataFrame, out_dir: str) -> None:
    """Write ``shuffle_into_shards`` output as Parquet, partitioned by shard and sorted by slot."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        out_dir
    )


def sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw an exact multivariate hypergeometric sample, without NumPy's billion-item limit.

    Items are added or removed by Bernoulli trials with equal probability, so the subset is uniform
    once it reaches the requested size. Each pass reduces the size error to about its square root.
    """
    sample = np.zeros_like(population)
    while deficit := sample_size - int(sample.sum()):
        pool = population - sample if deficit > 0 else sample
        sample += np.sign(deficit) * rng.binomial(pool, abs(deficit) / pool.sum())
    return sample


def sample_allocation_row(
    block: int, block_sizes: np.ndarray, part_sizes: np.ndarray, seed: int
) -> np.ndarray:
    """Sample the number of rows that ``block`` sends to each part.

    The range of blocks is bisected repeatedly, with a separate seed for each split. All tasks
    therefore agree on the communication matrix while holding only one row of it.
    """
    low = 0
    high = len(block_sizes)
    capacity = part_sizes
    while high - low > 1:
        mid = (low + high) // 2
        rng = np.random.default_rng([seed % 2**64, low, high])
        left_counts = sample_hypergeometric(
            rng, capacity, int(block_sizes[low:mid].sum())
        )
        if block < mid:
            high, capacity = mid, left_counts
        else:
            low, capacity = mid, capacity - left_counts
    return capacity


def _assign_part(
    row_id_col: str, block_sizes: np.ndarray, layout: ShardLayout, seed: int
) -> Column:
    @arrow_udf("int")
    def assign_part_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        part_sizes = layout.part_sizes()
        get_bounds = lru_cache(1)(
            lambda block: sample_allocation_row(
                block, block_sizes, part_sizes, seed
            ).cumsum()
        )
        for row_ids in batches:
            block, offsets = np.divmod(row_ids.to_numpy(), 1 << _POSITION_BITS)
            part_ids = np.empty(len(row_ids), dtype=np.int32)
            for run in iter_runs(block):
                part_ids[run] = np.searchsorted(
                    get_bounds(int(block[run.start])), offsets[run], side="right"
                )
            yield pa.array(part_ids)

    return assign_part_ids(row_id_col)


def _even_sizes(total: int | np.ndarray, count: int) -> np.ndarray:
    return total // count + (np.arange(count) < total % count)

"""Test exact shard sizes and the distribution of the block-to-part allocation matrix."""

from __future__ import annotations

from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql.functions import col

from stormgrid.llm.sharding import (
    ShardLayout,
    sample_hypergeometric,
    sample_allocation_row,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import to_multiset, edge_case_rows, documents


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population = np.array([3, 2, 4])
    observed = Counter(
        tuple(sample_hypergeometric(rng, population, 4)) for _ in range(5000)
    )
    for (a, b, c), count in observed.items():
        probability = comb(3, a) * comb(2, b) * comb(4, c) / comb(9, 4)
        assert a + b + c == 4 and count / 5000 == pytest.approx(probability, abs=0.02)


@pytest.mark.parametrize("scale", [1, 10**10])
def test_separately_sampled_allocation_rows_have_exact_marginals(scale):
    block_sizes = np.array([5, 0, 40, 1, 14]) * scale
    part_sizes = np.array([20, 20, 0, 20]) * scale
    matrix = np.array(
        [
            sample_allocation_row(block, block_sizes, part_sizes, seed=3)
            for block in range(5)
        ]
    )
    assert (matrix >= 0).all()
    assert (matrix.sum(axis=1) == block_sizes).all() and (
        matrix.sum(axis=0) == part_sizes
    ).all()


def test_shuffle_is_balanced_uncorrelated_and_deterministic(spark, like_a_cluster):
    def get_assignments(seed: int) -> list[tuple[int, int]]:
        sharded_df = shuffle_into_shards(
            spark.range(0, 4003, 1, 4), 8, seed, rows_per_part=100
        )
        return [
            tuple(row)
            for row in sharded_df.sort("row.id").select("shard", "slot").collect()
        ]

    assignments = get_assignments(seed=1)
    assert sorted(assignments) == [
        (s, k) for s in range(8) for k in range(500 + (s < 3))
    ]
    for values in zip(*assignments):
        assert abs(np.corrcoef(values, range(4003))[0, 1]) < 0.06
        assert abs(np.corrcoef(values[1:], values[:-1])[0, 1]) < 0.06
    assert assignments == get_assignments(seed=1) != get_assignments(seed=2)


def test_edge_case_rows_round_trip_unchanged(spark, tmp_path):
    docs = documents(spark, edge_case_rows())
    write_shards(shuffle_into_shards(docs, 20), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(written_df, "row.*") == to_multiset(docs)
    assert to_multiset(written_df, "shard", "slot") == Counter(
        (k, 0) for k in range(docs.count())
    )


def test_handles_empty_input_and_rejects_invalid_shard_count(spark):
    assert shuffle_into_shards(documents(spark, []), 3).isEmpty()
    with pytest.raises(ValueError, match="at least 1"):
        shuffle_into_shards(documents(spark, []), 0)


@pytest.mark.parametrize(
    "layout",
    [ShardLayout(2, 3, 4), ShardLayout(103, 4, 7), ShardLayout(10**12 + 7, 3, 11)],
)
def test_part_slot_ranges_are_contiguous(spark, layout):
    sizes = layout.part_sizes().reshape(layout.shards, -1)
    slots = spark.range(sizes.size).select(layout.first_slot(col("id").cast("int")))
    assert [slot for (slot,) in slots.collect()] == (
        sizes.cumsum(axis=1) - sizes
    ).ravel().tolist()
    assert sizes.sum() == layout.rows and np.ptp(sizes.sum(axis=1)) <= 1

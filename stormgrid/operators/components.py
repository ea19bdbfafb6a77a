"""Distributed connected components for graphs of any size and topology."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from stormgrid.operators.joins import salted_join
from stormgrid.session import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with a representative node as ``component``.

    Uses iterative graph contraction. Each task finds the components of a bounded partition of the
    edges, each node is assigned its lowest-ranked leader across all tasks, and the edges between
    different leaders form the next, smaller graph. Leaders are ranked by a hash that is reseeded
    every iteration, so even a long chain takes O(log n) iterations (Boegeholz, Brand and Todor,
    2020). Joins are salted to handle skew from high-degree nodes and large components.
    """
    leader_mappings = []
    edges = materialize(edges.select("a", "b"))
    while True:
        num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
        leader_mappings.append(
            materialize(
                _elect_leaders(edges, num_partitions, seed=len(leader_mappings))
            )
        )
        if num_partitions == 1:
            break
        edges = materialize(_contract_edges(edges, leader_mappings[-1]))

    components = leader_mappings.pop()
    for leaders in reversed(leader_mappings):
        final_leaders = components.select(
            col("node").alias("leader"), col("leader").alias("final")
        )
        leader = coalesce("final", "leader").alias("leader")
        joined_df = salted_join(leaders, final_leaders, "leader", "left")
        components = materialize(joined_df.select("node", leader))
    return components.withColumnRenamed("leader", "component")


def _elect_leaders(edges: DataFrame, num_partitions: int, seed: int) -> DataFrame:
    # Range partitioning colocates nearby ids while still splitting a high-degree node's edges.
    partitioned_df = edges.repartitionByRange(num_partitions, "a", "b").select(
        "a",
        "b",
        *[xxhash64(endpoint, lit(seed)).alias(f"{endpoint}_rank") for endpoint in "ab"],
    )
    node_type = edges.schema["a"].dataType.simpleString()
    candidates_df = partitioned_df.mapInArrow(
        _find_local_components, f"node {node_type}, leader {node_type}, rank long"
    )
    min_rank_leader = min_by("leader", struct("rank", "leader"))
    return candidates_df.groupBy("node").agg(min_rank_leader.alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    joined_df = edges
    for endpoint in "ab":
        degrees = edges.select(endpoint, lit(1))
        joined_df = salted_join(
            joined_df,
            leaders.toDF(endpoint, f"{endpoint}_leader"),
            endpoint,
            sizes=degrees,
        )
    leader_cols = "a_leader", "b_leader"
    contracted_df = joined_df.select(
        least(*leader_cols).alias("a"), greatest(*leader_cols).alias("b")
    )
    return contracted_df.filter(col("a") != col("b")).distinct()


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node reachable through this partition's edges."""
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[endpoint] for endpoint in "ab" for batch in batches]
    ).dictionary_encode()
    node_indices = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
    ranks[node_indices] = np.concatenate(
        [batch[f"{endpoint}_rank"] for endpoint in "ab" for batch in batches]
    )
    rank_order = np.argsort(ranks)
    a, b = np.argsort(rank_order)[node_indices].reshape(2, -1)

    parent = np.arange(len(ranks))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        is_unmerged = parent[a] != parent[b]
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]

    nodes = endpoints.dictionary.take(rank_order)
    yield pa.record_batch(
        {"node": nodes, "leader": nodes.take(parent), "rank": ranks[rank_order][parent]}
    )

"""Near-duplicate detection with single-hash bottom-k MinHash sketches (Broder, 1997).

A document's sketch holds its k smallest shingle hashes. Identical shingle sets are deduplicated
first. The remaining sketches form an inverted index, and sets that share a posting list become
candidates. Pairs with a low estimated Jaccard similarity are pruned using the sketch of their
union; the rest are verified on the full sets.

Candidate pairs are never materialized. Sets are partitioned into bounded blocks, keyed by the first
set they overlap, and each task emits only edges that merge components. This resolves most posting
lists, however long. The rest are resolved by comparing the blocks they span, so no edge is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    isnull,
    least,
    lit,
    mode,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stormgrid.llm.batches import (
    hash_words,
    is_run_start,
    split_batches,
    rolling_hashes,
)
from stormgrid.llm.tables import (
    StagingFn,
    with_row_key,
    materialize,
    with_group_aggregates,
    working_tables,
)
from stormgrid.operators.components import connected_components
from stormgrid.operators.joins import salted_join

# Target number of shingles per block. Each set also counts a fixed overhead, which limits a block
# to a few hundred sets.
SHINGLES_PER_BLOCK = 1_000_000
_SHINGLES_PER_SET = 2_000

# A component with at least this many sets gets dedicated blocks, which need no mutual comparison.
_LARGE_COMPONENT_SIZE = 64

_NULL_SENTINEL = np.iinfo(np.int64).max


class SimilarityConfig(NamedTuple):
    """Settings for matching documents by the Jaccard similarity of their shingle sets.

    Shingles are ``shingle_words`` words long, and a pair matches at ``percent``% similarity or
    more. The sketch prefilter drops a matching pair with probability below ``miss_chance``.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_chance: float = 1e-7

    def fewest_shared(self) -> int:
        """Return the minimum overlap within a full union sketch for a pair to be verified."""
        n, p = self.sketch_size, self.percent / 100
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(
            1, sum(tail <= self.miss_chance for tail in accumulate(binomial_pmf))
        )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the sorted, distinct 64-bit shingle hashes of each text."""
        padding = self.shingle_words - 1
        words = hash_words(texts)
        padded = words.followed_by(0, padding)
        lengths = np.diff(words.offsets)
        hashes = rolling_hashes(padded.hashes, self.shingle_words).view(np.int64)
        counts = np.maximum(lengths - padding, np.minimum(lengths, 1))
        for start, count in zip(padded.offsets.tolist(), counts.tolist()):
            sorted_hashes = np.sort(hashes[start : start + count])
            yield sorted_hashes[is_run_start(sorted_hashes)]

    def estimates(self, sketch: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity between ``sketch`` and each sketch in ``others``."""
        merged = np.sort(
            np.hstack([np.broadcast_to(sketch, others.shape), others]), axis=1
        )
        is_duplicate = np.zeros(merged.shape, dtype=bool)
        is_duplicate[:, 1:] = merged[:, 1:] == merged[:, :-1]
        in_bottom_k = (np.cumsum(~is_duplicate, axis=1) <= self.sketch_size) & (
            merged != _NULL_SENTINEL
        )
        return (in_bottom_k & is_duplicate).sum(axis=1) / (
            in_bottom_k & ~is_duplicate
        ).sum(axis=1)


def cluster_near_duplicates(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Cluster documents, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Every input row gets a result. Full texts are split on ASCII whitespace, with ASCII letters
    lowercased. A text shorter than a shingle forms a single shingle; null and blank texts match
    nothing. The ``component_id`` is the component's minimum ``doc_id``, and all rows with that ID
    are ``kept``, including duplicates. It is null only if every ID in the component is null.
    """
    rows = with_row_key(docs.select("doc_id", "text"))
    with working_tables() as stage:
        assignments = _assign_components(rows, config, shingles_per_block, stage)
        assignments = materialize(
            assignments.select("doc_id", "n_shingles", "component_id")
        )
    return assignments.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per component, with its minimum ``doc_id``, preserving all columns."""
    rows = with_row_key(docs)
    with working_tables() as stage:
        assignments = _assign_components(rows, config, SHINGLES_PER_BLOCK, stage)
        duplicates = materialize(assignments.filter("row != first_row").select("row"))
    return rows.join(duplicates, "row", "left_anti").select("doc.*")


def _assign_components(
    rows: DataFrame, config: SimilarityConfig, block_size: int, stage: StagingFn
) -> DataFrame:
    """Assign rows to components. Each ``node`` is a distinct set, keyed by its minimum ``row``."""
    with working_tables() as stage_temp:
        sketches = stage_temp(_compute_sketches(rows, config))
        aggregates = dict(node=F.min("row"), least_id=F.min("doc_id"))
        members = with_group_aggregates(
            sketches.drop("sketch"), "fingerprint", "row", **aggregates
        )
        members = stage(members.drop("fingerprint"))
        duplicates = members.filter("row != node").select("row")
        postings = stage(
            _build_inverted_index(sketches.join(duplicates, "row", "left_anti"), config)
        )
    components = _find_components(rows, postings, config, block_size, stage)

    connected = components.join(
        members.filter("row = node").select("node", "least_id"), "node"
    )
    labelled = with_group_aggregates(
        connected,
        "component",
        "node",
        first_node=F.min("node"),
        first_id=F.min("least_id"),
    )
    return salted_join(members, labelled.drop("least_id"), "node", "left").select(
        "row",
        "doc_id",
        "n_shingles",
        coalesce("first_id", "least_id").alias("component_id"),
        coalesce("first_node", "node").alias("first_row"),
    )


def _compute_sketches(rows: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = list(config.shingle_sets(batch["text"]))
            # Empty sets must not match each other, so use the row key as their fingerprint.
            fingerprints = [
                xxhash.xxh3_128_digest(shingles) if len(shingles) else row_key.tobytes()
                for row_key, shingles in zip(batch["row"].to_numpy(), shingle_sets)
            ]
            sketches = [shingles[: config.sketch_size] for shingles in shingle_sets]
            yield pa.record_batch(
                {
                    "row": batch["row"],
                    "doc_id": batch["doc_id"].cast(pa.int64()),
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "fingerprint": fingerprints,
                    "sketch": pa.array(sketches, pa.list_(pa.int64())),
                }
            )

    schema = (
        "row long, doc_id long, n_shingles long, fingerprint binary, sketch array<long>"
    )
    return rows.select("row", "doc.doc_id", "doc.text").mapInArrow(
        sketch_batches, schema
    )


def _build_inverted_index(sketches: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build (``value``, ``node``, ``n_shingles``) postings so each candidate pair shares a value.

    Uses prefix filtering: a pair with the minimum overlap still shares a value after each sketch
    drops ``min_overlap - 1`` values. Dropping the most frequent keeps boilerplate from creating
    long posting lists.
    """
    postings = sketches.select(
        col("row").alias("node"), "n_shingles", explode("sketch").alias("value")
    )
    shared = with_group_aggregates(
        postings, "value", "node", "holders > 1", holders=F.count("*")
    )
    rarest_first = sort_array(collect_list(struct("holders", "value")))["value"]
    values_by_node = shared.groupBy("node", "n_shingles").agg(
        rarest_first.alias("values")
    )
    small_set_overlap = ceil(col("n_shingles") * config.percent / 100)
    min_overlap = least(lit(config.fewest_shared()), small_set_overlap).cast("int")
    prefix = F.slice("values", 1, greatest(size("values") - min_overlap + 1, lit(0)))
    return values_by_node.select("node", "n_shingles", explode(prefix).alias("value"))


def _find_components(
    rows: DataFrame,
    postings: DataFrame,
    config: SimilarityConfig,
    block_size: int,
    stage: StagingFn,
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that has at least one edge."""
    overlapping = with_group_aggregates(
        postings,
        "value",
        "node",
        "first != last",
        first=F.min("node"),
        last=F.max("node"),
    )
    anchored = overlapping.groupBy("node", "n_shingles").agg(
        F.min("first").alias("anchor")
    )
    nodes = stage(_assign_blocks(stage(anchored), "anchor", block_size))
    shingle_sets = stage(_compute_shingle_sets(rows, nodes, config))

    with_anchors = nodes.select("block", explode(array("node", "anchor")).alias("node"))
    tasks = with_anchors.distinct().selectExpr(
        "*", "block as task", "node as component"
    )
    edges = stage(_verify_candidates(tasks, shingle_sets, config))
    components = connected_components(edges)

    component_or_self = coalesce("component", "node")
    labelled = nodes.join(components, "node", "left").withColumn(
        "component", component_or_self
    )
    unresolved = stage(_filter_unresolved_entries(postings, labelled))
    if unresolved.isEmpty():
        return components
    extra_edges = _verify_candidates(
        _build_block_pair_tasks(unresolved, block_size, stage), shingle_sets, config
    )
    return connected_components(edges.unionByName(extra_edges))


def _assign_blocks(nodes: DataFrame, group_col: str, block_size: int) -> DataFrame:
    """Hash-partition each group of nodes into blocks of about ``block_size`` shingles."""
    num_blocks = ceil(F.sum(col("n_shingles") + _SHINGLES_PER_SET) / block_size)
    block = xxhash64(group_col, pmod(xxhash64("node"), col("ways")))
    return (
        with_group_aggregates(nodes, group_col, "node", ways=num_blocks)
        .withColumn("block", block)
        .drop("ways")
    )


def _compute_shingle_sets(
    rows: DataFrame, nodes: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = [
                shingles.tobytes() for shingles in config.shingle_sets(batch["text"])
            ]
            yield pa.record_batch({"node": batch["node"], "shingles": shingle_sets})

    texts = rows.select(col("row").alias("node"), "doc.text")
    candidate_texts = texts.join(nodes.select("node"), "node", "left_semi")
    return candidate_texts.mapInArrow(shingle_batches, "node long, shingles binary")


def _filter_unresolved_entries(postings: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the entries of posting lists that span multiple components and multiple blocks."""
    entries = postings.select("value", "node").join(nodes, "node")
    is_unresolved = (F.min("component") < F.max("component")) & (
        F.min("block") < F.max("block")
    )
    return with_group_aggregates(
        entries, "value", "node", "open", open=is_unresolved
    ).drop("open", "block")


def _build_block_pair_tasks(
    postings: DataFrame, block_size: int, stage: StagingFn
) -> DataFrame:
    """Build one task per block pair that shares posting lists, limited to nodes in those lists."""
    nodes = with_group_aggregates(
        postings.drop("value").distinct(), "component", "node", n=F.count("*")
    )
    nodes = nodes.withColumn(
        "large", when(col("n") >= _LARGE_COMPONENT_SIZE, col("component"))
    )
    group_key = xxhash64(isnull("large"), coalesce("large", "anchor"))
    nodes = _assign_blocks(
        stage(nodes.withColumn("group", group_key)), "group", block_size
    )
    with_blocks = postings.select("value", "node").join(nodes, "node")
    parts = with_blocks.groupBy("value", "block", "large").agg(
        collect_list("node").alias("nodes")
    )
    parts = stage(parts.withColumn("part", struct("block", "nodes")).drop("nodes"))

    # A large component can span many blocks of a posting list. Skip comparisons among those blocks.
    with_dominant = with_group_aggregates(
        parts, "value", "block", main=mode("large", deterministic=True)
    )
    non_dominant = with_dominant.filter("large is null or large != main")
    block_pairs = non_dominant.select("value", col("part").alias("other")).join(
        parts, "value"
    )
    block_cols = "part.block", "other.block"
    task_id = xxhash64(least(*block_cols), greatest(*block_cols)).alias("task")
    grouped = block_pairs.select(task_id, inline(array("part", "other"))).groupBy(
        "task", "block"
    )
    task_nodes = grouped.agg(
        array_distinct(flatten(collect_list("nodes"))).alias("nodes")
    )
    tasks = task_nodes.select("task", "block", explode("nodes").alias("node"))
    return tasks.join(nodes.select("node", "component"), "node")


def _verify_candidates(
    tasks: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def verify(members: pa.Table) -> pa.Table:
        members = members.sort_by("node")
        edges = np.array(
            list(_find_spanning_edges(members, config)), dtype=np.int64
        ).reshape(-1, 2)
        return pa.table(list(members["node"].to_numpy()[edges.T]), names=["a", "b"])

    return (
        tasks.join(shingle_sets, "node")
        .groupBy("task")
        .applyInArrow(verify, "a long, b long")
    )


def _find_spanning_edges(
    members: pa.Table, config: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield near-duplicate edges within one block or across two, skipping connected pairs."""
    shingle_sets = [
        np.frombuffer(shingles, np.int64)
        for shingles in members["shingles"].to_pylist()
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    sketches = np.full((len(shingle_sets), config.sketch_size), _NULL_SENTINEL)
    for sketch, shingles in zip(sketches, shingle_sets):
        sketch[: len(shingles)] = shingles[: len(sketch)]
    encoded = pa.array(np.concatenate(shingle_sets)).dictionary_encode()
    codes = np.split(encoded.indices.to_numpy(), np.cumsum(sizes)[:-1])
    last_seen_in = np.full(len(encoded.dictionary), -1, dtype=np.int32)

    component = members["component"].to_numpy().copy()
    block = members["block"].to_numpy()
    is_single_block = (block == block[0]).all()
    min_estimate = config.fewest_shared() / config.sketch_size
    for i in range(len(shingle_sets) - 1):
        is_candidate = (component != component[i]) & (
            is_single_block | (block != block[i])
        )
        candidates = i + 1 + np.flatnonzero(is_candidate[i + 1 :])
        if len(candidates):
            candidates = candidates[
                config.estimates(sketches[i], sketches[candidates]) >= min_estimate
            ]
        if not len(candidates):
            continue
        last_seen_in[codes[i]] = i
        is_shared = (
            last_seen_in.take(np.concatenate([codes[j] for j in candidates])) == i
        )
        intersection = np.add.reduceat(
            is_shared, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        union = sizes[i] + sizes[candidates] - intersection
        for j in candidates[100 * intersection >= config.percent * union]:
            if component[j] != component[i]:
                component[component == component[j]] = component[i]
                yield i, j

"""Detect documents that contain a large part of a benchmark item, even if it is reordered.

A *seed* is a word n-gram of the minimum tile length. Documents and items that share a seed are
compared with greedy string tiling. Only words in shared seeds can be part of a tile, so documents
are prefiltered with a Bloom filter of the benchmark's seeds and their text is never shuffled. Each
candidate pair carries only its shared seeds, so a document is not duplicated per matching item.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_type

from stormgrid.llm.batches import (
    HashedWords,
    hash_words,
    is_run_start,
    split_batches,
    rolling_hashes,
)
from stormgrid.llm.string_tiling import Tile, greedy_string_tiling
from stormgrid.llm.tables import with_row_key, materialize, with_group_aggregates
from stormgrid.operators.joins import salted_join

# The Bloom filter has one 64-bit slot per seed, up to this limit. Beyond it, more false positives
# reach the join, but there are never false negatives.
MAX_FILTER_SLOTS = 1 << 22

# A seed's low bits select its slot; the six bits at each of these offsets select a bit in the slot.
_BLOOM_BIT_SHIFTS = 34, 40, 46, 52

_LONG_LIST_TYPE = pa.list_(pa.int64())
_TILES_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in Tile._fields]))
_LEAK_TYPE = pa.struct(dict(coverage=pa.float64(), tiles=_TILES_TYPE))


class OverlapConfig(NamedTuple):
    """Leak thresholds: tiles of at least ``shortest_tile`` words cover ``percent``% of an item."""

    shortest_tile: int = 4
    percent: int = 50

    def is_enough(self, covered_length: int, item_length: int) -> bool:
        return 100 * covered_length >= self.percent * item_length


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and ``leaks`` (highest coverage first).

    Each leak holds the ``item_id``, the item's ``coverage`` and the ``tiles``, with zero-based word
    offsets. Words are case-insensitive alphanumeric tokens, and texts are searched in full. Null or
    empty texts, items shorter than the minimum tile, and an empty benchmark produce no matches.
    Duplicate documents each get a result; items are deduplicated. Ties are broken by ``item_id``.
    """
    rows = with_row_key(docs.select("doc_id", "text"))
    leak = struct("item_id", "coverage", "tiles").alias("leak")
    sorted_leaks = sort_array(collect_list(struct(-col("coverage"), leak)))["leak"]
    row_leaks = (
        _find_leaks(rows, benchmark, config)
        .groupBy("row")
        .agg(sorted_leaks.alias("leaks"))
    )
    return (
        rows.select("row", "doc.doc_id")
        .join(row_leaks, "row", "left")
        .select(
            "doc_id",
            col("leaks").isNotNull().alias("contaminated"),
            coalesce("leaks", array()).alias("leaks"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, preserving all columns."""
    rows = with_row_key(docs)
    contaminated_keys = materialize(_find_leaks(rows, benchmark, config).select("row"))
    return rows.join(contaminated_keys, "row", "left_anti").select("doc.*")


def _find_leaks(
    rows: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Return ``row``, ``item_id``, ``coverage`` and ``tiles`` for pairs that meet the threshold."""

    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = (
                batch.slice(index, 1).to_pylist()[0] for index in range(len(batch))
            )
            leaks = pa.array([_tile_pair(pair, config) for pair in pairs], _LEAK_TYPE)
            result = batch.select(["row", "item_id"]).append_column("leak", leaks)
            yield result.filter(leaks.is_valid())

    items = materialize(_prepare_benchmark_items(benchmark, config.shortest_tile))
    hits = materialize(
        _find_seed_hits(rows, _build_bloom_filter(items), config.shortest_tile)
    )
    seed_matches = salted_join(
        hits.drop("starts"), _select_candidate_seeds(items, config), "seed"
    )
    pairs = materialize(seed_matches.select("row", "item").distinct())
    with_items = salted_join(
        materialize(_join_shared_seeds(pairs, items, hits)), items, "item"
    )
    schema = with_items.select("row", "item_id").schema.add(
        "leak", from_arrow_type(_LEAK_TYPE)
    )
    return with_items.mapInArrow(tile_batches, schema).select(
        "row", "item_id", "leak.*"
    )


def _join_shared_seeds(
    pairs: DataFrame, items: DataFrame, hits: DataFrame
) -> DataFrame:
    """Collect each candidate pair's shared seeds and their document offsets (``starts``)."""
    with_seeds = salted_join(pairs, items.select("item", "seeds"), "item")
    exploded = with_seeds.select(
        "row", "item", explode(array_distinct("seeds")).alias("seed")
    )
    shared_seeds = sort_array(collect_list(struct("seed", "starts"))).alias("shared")
    return exploded.join(hits, ["row", "seed"]).groupBy("row", "item").agg(shared_seeds)


def _words(texts: pa.Array) -> HashedWords:
    lowercased = pc.utf8_lower(texts)
    return hash_words(pc.replace_substring_regex(lowercased, r"[^\pL\pM\pN ]+", " "))


def _prepare_benchmark_items(benchmark: DataFrame, seed_length: int) -> DataFrame:
    @arrow_udf("struct<item_words: array<long>, seeds: array<long>>")
    def tokenize(texts: pa.Array) -> pa.Array:
        words = list(_words(texts).by_text())
        columns = words, [rolling_hashes(hashes, seed_length) for hashes in words]
        arrays = [
            pa.array([hashes.view(np.int64) for hashes in column], _LONG_LIST_TYPE)
            for column in columns
        ]
        return pa.StructArray.from_arrays(arrays, names=["item_words", "seeds"])

    items = (
        benchmark.select("item_id", "text")
        .distinct()
        .withColumn("split", tokenize("text"))
    )
    return items.select(
        monotonically_increasing_id().alias("item"), "item_id", "split.*"
    )


def _select_candidate_seeds(items: DataFrame, config: OverlapConfig) -> DataFrame:
    """Select the (``item``, ``seed``) pairs for candidate generation, using prefix filtering.

    Text common to many items, such as a question template, would pair every document containing it
    with all of those items. An item's most frequent seeds are pruned while their combined coverage
    stays below the threshold, so every leak still contains at least one remaining seed.
    """

    def filter_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            selected = [
                _prefix_filter_seeds(seeds.as_py(), config) for seeds in batch["seeds"]
            ]
            yield pa.record_batch(
                {"item": batch["item"], "seeds": pa.array(selected, _LONG_LIST_TYPE)}
            )

    seeds = items.select("item", posexplode("seeds").alias("start", "seed"))
    with_counts = with_group_aggregates(seeds, "seed", "item", uses=count("*"))
    sorted_seeds = sort_array(collect_list(struct("uses", "start", "seed")), asc=False)
    seeds_by_item = with_counts.groupBy("item").agg(sorted_seeds.alias("seeds"))
    selected = seeds_by_item.mapInArrow(filter_seeds, "item long, seeds array<long>")
    return selected.select("item", explode(array_distinct("seeds")).alias("seed"))


def _prefix_filter_seeds(seeds: list[dict], config: OverlapConfig) -> list[int]:
    covered_positions = set()
    item_length = len(seeds) + config.shortest_tile - 1
    for rank, seed in enumerate(seeds):
        covered_positions.update(
            range(seed["start"], seed["start"] + config.shortest_tile)
        )
        if config.is_enough(len(covered_positions), item_length):
            return [entry["seed"] for entry in seeds[rank:]]
    return []


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    seeds = items.select(explode("seeds").alias("seed"))
    slots = np.zeros(
        min(1 << seeds.count().bit_length(), MAX_FILTER_SLOTS), dtype=np.int64
    )
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))"
        for shift in _BLOOM_BIT_SHIFTS
    )
    by_slot = seeds.groupBy(col("seed").bitwiseAND(len(slots) - 1).alias("slot"))
    slot_masks = by_slot.agg(bit_or(expr(mask_expr)).alias("bits")).toArrow()
    slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return slots


def _find_seed_hits(
    rows: DataFrame, bloom_filter: np.ndarray, seed_length: int
) -> DataFrame:
    """Return ``row``, ``seed`` and word offsets (``starts``) for each Bloom filter hit."""
    broadcast_filter = rows.sparkSession.sparkContext.broadcast(bloom_filter)

    def probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words, offsets = _words(batch["text"])
            seeds = rolling_hashes(words, seed_length).view(np.int64)
            starts = _probe_bloom_filter(seeds, broadcast_filter.value)
            doc_idx = np.searchsorted(offsets, starts, "right") - 1
            order = np.lexsort((seeds[starts], doc_idx))
            within_doc = order[(starts + seed_length <= offsets[doc_idx + 1])[order]]
            starts = starts[within_doc]
            doc_idx = doc_idx[within_doc]
            group_starts = np.flatnonzero(
                is_run_start(doc_idx) | is_run_start(seeds[starts])
            )
            list_offsets = np.append(group_starts, len(starts))
            yield pa.record_batch(
                {
                    "row": batch["row"].take(doc_idx[group_starts]),
                    "seed": seeds[starts[group_starts]],
                    "starts": pa.ListArray.from_arrays(
                        list_offsets, starts - offsets[doc_idx]
                    ),
                }
            )

    schema = "row long, seed long, starts array<long>"
    return rows.select("row", "doc.text").mapInArrow(probe_batches, schema)


def _probe_bloom_filter(seeds: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    bits = bloom_filter[seeds & (len(bloom_filter) - 1)]
    is_hit = 1
    for shift in _BLOOM_BIT_SHIFTS:
        is_hit = is_hit & bits >> (seeds >> shift & 63)
    return np.flatnonzero(is_hit)


def _tile_pair(pair: dict, config: OverlapConfig) -> dict | None:
    """Rebuild the document's matching spans from the item's words and run greedy string tiling."""
    item_words = pair["item_words"]
    seed_length = config.shortest_tile
    seed_offsets = {seed: start for start, seed in enumerate(pair["seeds"])}
    word_by_position = {}
    for hit in pair["shared"]:
        offset = seed_offsets[hit["seed"]]
        for start in hit["starts"]:
            word_by_position.update(
                enumerate(item_words[offset : offset + seed_length], start)
            )
    if not config.is_enough(len(word_by_position), len(item_words)):
        return None
    doc_words, positions = [], []
    for position, word in sorted(word_by_position.items()):
        if positions and position > positions[-1] + 1:
            doc_words.append(None)
            positions.append(position - 1)
        doc_words.append(word)
        positions.append(position)
    tiles = greedy_string_tiling(item_words, doc_words, seed_length)
    covered_length = sum(tile.length for tile in tiles)
    if not tiles or not config.is_enough(covered_length, len(item_words)):
        return None
    remapped_tiles = [
        tile._replace(doc_start=positions[tile.doc_start]) for tile in sorted(tiles)
    ]
    return {"coverage": covered_length / len(item_words), "tiles": remapped_tiles}

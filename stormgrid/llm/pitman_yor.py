"""Score documents with a hierarchical Pitman-Yor language model (Teh, 2006).

In Chinese restaurant process terms, each context is a restaurant whose dishes are the words that
follow it. Each table contributes a customer to the parent restaurant, which is shared by all
contexts with the same suffix. The root's base distribution is uniform over the vocabulary plus one
unknown word.

The model stays distributed across the cluster. N-grams are hash-partitioned into *cells* by their
last two words, which co-locates each dish with its non-root ancestors and splits even the largest
restaurant evenly. A Gibbs sweep resamples all dishes in parallel, given the previous sweep's totals
(Newman et al., 2009). Cells then send partial counts to *reducers*, which aggregate them per
restaurant, resample the root's dishes and return the totals. Random draws are derived from hashes,
so results do not depend on the partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    inline,
    lit,
    log10,
    octet_length,
    zeroifnull,
)

from stormgrid.llm.batches import (
    distinct,
    hash_words,
    is_run_start,
    combine_hashes,
    split_batches,
    stable_argsort,
)
from stormgrid.llm.packets import (
    PACKET_DDL,
    Columns,
    Routes,
    serialize_columns,
    concat_columns,
    take,
    deserialize_columns,
    deserialize_packets,
)
from stormgrid.llm.seating import PitmanYorPrior
from stormgrid.llm.tables import StagedTable, with_row_key, materialize
from stormgrid.operators.joins import salted_join, union_all

# Number of tokens a task buffers before routing them, and roughly the number each cell receives.
TOKENS_PER_CELL = 2_000_000

# N-grams with more occurrences than this in a buffer reach their cell as a pre-aggregated count.
FREQUENT = 256

_BYTES_PER_TOKEN = 6
_START, _END = 0, 1

_SCORE_SUMS_SCHEMA = "n_tokens long, n_known long, base_score double, score double"
_SCORE_SUM_COLUMNS = "n_tokens", "n_known", "base_score", "score"


class SamplerConfig(NamedTuple):
    """Gibbs sampler settings: one prior per context length (root first), chain length and seed."""

    priors: tuple[PitmanYorPrior, ...] = (
        PitmanYorPrior(0.7, 10.0),
        PitmanYorPrior(0.9, 10.0),
    )
    burn_in: int = 2
    samples: int = 3
    seed: int = 0

    def lots(self, keys: np.ndarray, sweep: int) -> np.ndarray:
        salt = np.array([[self.seed], [sweep]]).astype(np.uint64)
        return ((combine_hashes([*salt, keys]) >> 12) + 0.5) / 2.0**52


class RootStats(NamedTuple):
    """Root restaurant totals after a sweep, plus the training token count and vocabulary size."""

    customers: int = 0
    tables: int = 0
    tokens: int = 0
    vocabulary: int = 0


def score_documents(
    docs: DataFrame,
    held_out: Column,
    sampler: SamplerConfig = SamplerConfig(),
    tokens_per_cell: int = TOKENS_PER_CELL,
) -> DataFrame:
    """Train on the rows that are not ``held_out``, then score the full ``text`` of every row.

    Text is split on ASCII whitespace, with A-Z lowercased and one end token appended.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under an add-one smoothed unigram model),
    ``score`` (log10 probability under the Pitman-Yor model, with each token's probability averaged
    over the Gibbs samples) and ``perplexity``.

    Every row is scored, and duplicate rows count once per occurrence. Null or empty text is just
    the end token, and long texts are not truncated. A null ``held_out`` is treated as false.
    With no training data, every token is the unknown word and both scores are 0.
    """
    if len(sampler.priors) < 2 or sampler.samples < 1:
        raise ValueError(
            "the model needs a root, a level of contexts and at least one sample"
        )
    is_held_out = coalesce(held_out, lit(False)).alias("held_out")
    rows = with_row_key(docs.select("doc_id", "text", is_held_out)).select(
        "row", "doc.*"
    )
    estimated_tokens = rows.agg(
        F.sum(zeroifnull(octet_length("text")) / _BYTES_PER_TOKEN + 1)
    ).first()[0]
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    routes = Routes(
        max(parallelism, math.ceil((estimated_tokens or 0) / tokens_per_cell))
    )

    cells = materialize(
        _build_cells(rows, len(sampler.priors), routes, tokens_per_cell)
    )
    samples, roots = _run_chain(cells, sampler, routes)
    predictions = materialize(_average_predictions(cells, samples, roots, sampler))
    for sample in samples:
        sample.discard()

    score_sums = _sum_by_row(cells, predictions, roots[-1], routes)
    return (
        rows.select("row", "doc_id", "held_out")
        .join(score_sums, "row")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            lit(roots[-1].tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
            F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
        )
    )


class _Cell:
    """One partition of the model. Level ``k`` has contexts of ``k`` words, and level 0 is the root.

    ``accounts[k]`` holds the index of each dish's context (its word at the root) in the cell's
    sorted aggregation keys. ``parents[k]`` holds the index of its parent dish in level ``k - 1``.
    """

    def __init__(self, stored: pa.Table, sampler: SamplerConfig) -> None:
        dishes = deserialize_columns(stored["dishes"][0].as_py())
        self.sampler = sampler
        self.top = len(sampler.priors) - 1
        self.counts = dishes["count"]
        self.frequent = dishes["frequent"]
        self.accounts = [dishes[f"account{level}"] for level in range(self.top + 1)]
        self.parents = {
            level: dishes[f"parent{level}"] for level in range(1, self.top + 1)
        }

    def customers(self, level: int, seating: Columns) -> np.ndarray:
        if level == self.top:
            return self.counts
        return self.sum_down(level + 1, seating[f"{level + 1}"])

    def sum_down(self, level: int, values: np.ndarray) -> np.ndarray:
        return _sum_by_group(self.parents[level], values, len(self.accounts[level - 1]))

    def predictives(
        self, seating: Columns, totals: Columns, root: RootStats
    ) -> Iterator[np.ndarray]:
        """Yield each dish's predictive probability given its context, level by level from the root."""
        priors = self.sampler.priors
        customers = totals["customers"]
        tables = totals["tables"]
        word_idx = self.accounts[0]
        base_prob = 1 / (root.vocabulary + 1)
        probs = priors[0].predictive(
            customers[word_idx], tables[word_idx], *root[:2], base_prob
        )
        yield probs
        for level, parents in self.parents.items():
            dish_counts = (self.customers(level, seating), seating[f"{level}"])
            key_idx = self.accounts[level]
            probs = priors[level].predictive(
                *dish_counts, customers[key_idx], tables[key_idx], probs[parents]
            )
            yield probs

    def names(self, keys: np.ndarray) -> list[np.ndarray]:
        """Return a hash for each dish at each level that is consistent across cells."""
        dish_hashes = [keys[self.accounts[0]]]
        for level, parents in self.parents.items():
            dish_hashes.append(
                combine_hashes([dish_hashes[-1][parents], keys[self.accounts[level]]])
            )
        return dish_hashes

    def first_seating(self) -> Columns:
        """Initialize the seating with one table for every dish that has a customer."""
        seating = {}
        for level in reversed(self.parents):
            seating[f"{level}"] = np.minimum(self.customers(level, seating), 1)
        return seating

    def reseat(
        self,
        seating: Columns,
        totals: Columns,
        root: RootStats,
        keys: np.ndarray,
        sweep: int,
    ) -> Columns:
        parent_probs = dict(zip(self.parents, self.predictives(seating, totals, root)))
        dish_hashes = self.names(keys)
        seating = dict(seating)
        for level, parents in reversed(self.parents.items()):
            seating[f"{level}"] = self.sampler.priors[level].draw_tables(
                self.customers(level, seating),
                totals["tables"][self.accounts[level]] - seating[f"{level}"],
                parent_probs[level][parents],
                self.sampler.lots(dish_hashes[level], sweep),
            )
        return seating

    def report(self, seating: Columns, size: int) -> Columns:
        """Return this cell's partial counts for each context and each word."""
        partials = {
            name: np.zeros(size, np.int64) for name in ("customers", "tables", "tokens")
        }
        token_counts = self.counts
        for level in reversed(self.parents):
            key_idx = self.accounts[level]
            partials["customers"] += _sum_by_group(
                key_idx, self.customers(level, seating), size
            )
            partials["tables"] += _sum_by_group(key_idx, seating[f"{level}"], size)
            token_counts = self.sum_down(level, token_counts)
        partials["customers"][self.accounts[0]] = self.customers(0, seating)
        partials["tokens"][self.accounts[0]] = token_counts
        return partials


def _build_cells(
    rows: DataFrame, order: int, routes: Routes, tokens_per_cell: int
) -> DataFrame:
    """Build one row per cell: ``dishes``, aggregation ``keys``, ``uses`` and ``guests``.

    ``uses`` lists occurrences of the cell's own n-grams. ``guests`` lists occurrences of frequent
    n-grams, which are partitioned by row key to avoid skew and scored through a join.
    """

    def partition_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_tokens = [], 0
        for batch in split_batches(batches):
            buffer.append(_extract_occurrences(batch, order))
            buffered_tokens += len(buffer[-1]["row"])
            if buffered_tokens >= tokens_per_cell:
                yield from _route_occurrences(
                    concat_columns(buffer), order, routes
                ).to_batches()
                buffer, buffered_tokens = [], 0
        if buffer:
            yield from _route_occurrences(
                concat_columns(buffer), order, routes
            ).to_batches()

    def build_cell(received: pa.Table) -> pa.Table:
        cell_id, uses = received["to"][0].as_py(), deserialize_packets(
            received["packet"]
        )
        is_local = _ngram_address(uses, routes) == cell_id
        remote = take(uses, ~is_local)
        remote_list = _to_single_list_array(
            {"row": remote["row"], "name": _ngram_key(remote, order).view(np.int64)}
        )
        uses = take(uses, is_local)
        serialized = {
            name: [serialize_columns(columns)]
            for name, columns in _build_dish_tables(uses, order).items()
        }
        return pa.table({"to": [cell_id], **serialized, "guests": remote_list})

    texts = rows.select("row", "text", "held_out").sortWithinPartitions("row")
    cell_schema = "dishes binary, keys binary, uses binary, guests array<struct<row: long, name: long>>"
    packets = routes.deliver(texts.mapInArrow(partition_ngrams, PACKET_DDL))
    return packets.groupBy("to").applyInArrow(build_cell, f"to long, {cell_schema}")


def _extract_occurrences(batch: pa.RecordBatch, order: int) -> Columns:
    """Return one row per token with the aggregation keys of its word (odd) and contexts (even)."""
    tokens, offsets = hash_words(batch["text"]).followed_by(_END, 1)
    lengths, context = np.diff(offsets), [tokens]
    is_train = ~batch["held_out"].to_numpy(zero_copy_only=False)
    uses = {
        "key0": combine_hashes([tokens]) | 1,
        "row": np.repeat(batch["row"].to_numpy(), lengths),
        "count": np.repeat(is_train.astype(np.int32), lengths),
        "is_use": np.ones(len(tokens), dtype=bool),
    }
    for level in range(1, order):
        context.append(np.roll(context[-1], 1))
        context[-1][offsets[:-1]] = _START
        uses[f"key{level}"] = combine_hashes(context[1:]) >> 1 << 1
    return uses


def _ngram_key(uses: Columns, order: int) -> np.ndarray:
    ngram_keys = uses["key0"]
    for level in range(1, order):
        ngram_keys = combine_hashes([ngram_keys, uses[f"key{level}"]])
    return ngram_keys


def _ngram_address(uses: Columns, routes: Routes) -> np.ndarray:
    return routes.address_of(_ngram_key(uses, 2))


def _row_address(rows: np.ndarray, routes: Routes) -> np.ndarray:
    return routes.address_of(combine_hashes([rows.view(np.uint64)]))


def _route_occurrences(uses: Columns, order: int, routes: Routes) -> pa.Table:
    ngram_keys = _ngram_key(uses, order)
    sorted_keys = np.sort(ngram_keys)
    hot_keys = sorted_keys[FREQUENT:][sorted_keys[FREQUENT:] == sorted_keys[:-FREQUENT]]
    is_hot = pc.is_in(pa.array(ngram_keys), pa.array(hot_keys[is_run_start(hot_keys)]))
    hot_idx = np.flatnonzero(is_hot.to_numpy(zero_copy_only=False))
    _, first_idx, group_idx = np.unique(
        ngram_keys[hot_idx], return_index=True, return_inverse=True
    )
    hot_counts = take(uses, hot_idx[first_idx])
    hot_counts["count"][:] = _sum_by_group(
        group_idx, uses["count"][hot_idx], len(first_idx)
    )
    hot_counts["is_use"][:] = False

    destinations = _ngram_address(uses, routes)
    destinations[hot_idx] = _row_address(uses["row"][hot_idx], routes)
    uses["count"][hot_idx] = 0
    destinations = np.concatenate([destinations, _ngram_address(hot_counts, routes)])
    uses = concat_columns([uses, hot_counts])
    sort_idx = stable_argsort(destinations.astype(np.uint64) << 32 | uses["key0"] >> 32)
    return routes.send(
        destinations[sort_idx], {name: uses.pop(name)[sort_idx] for name in list(uses)}
    )


def _build_dish_tables(uses: Columns, order: int) -> dict[str, Columns]:
    """Index the dishes of each level in parent order, and list their occurrences."""
    level_keys, dish_idx = distinct(uses.pop("key0"))
    keys_by_level = [level_keys]
    selectors = [slice(None)]
    dishes = {}
    for level in range(1, order):
        level_keys, context_idx = distinct(uses.pop(f"key{level}"))
        pairs = dish_idx.astype(np.int64) << 32 | context_idx
        sort_idx = stable_argsort(pairs)
        pairs = pairs[sort_idx]
        is_new = is_run_start(pairs)
        dish_idx[sort_idx] = np.cumsum(is_new, dtype=np.int32) - 1
        pairs = pairs.compress(is_new)
        dishes[f"parent{level}"] = (pairs >> 32).astype(np.int32)
        keys_by_level.append(level_keys)
        selectors.append(pairs.astype(np.int32))
    keys = np.sort(np.concatenate(keys_by_level))
    for level, (level_keys, selector) in enumerate(zip(keys_by_level, selectors)):
        dishes[f"account{level}"] = np.searchsorted(keys, level_keys).astype(np.int32)[
            selector
        ]

    n_dishes = len(selectors[-1])
    is_occurrence = uses["is_use"]
    dishes["count"] = _sum_by_group(dish_idx, uses["count"], n_dishes)
    dishes["frequent"] = np.unique(dish_idx[~is_occurrence])
    occurrence_idx = sort_idx[is_occurrence[sort_idx]]
    occurrences = {"dish": dish_idx[occurrence_idx], "row": uses["row"][occurrence_idx]}
    return {"dishes": dishes, "keys": {"key": keys}, "uses": occurrences}


def _run_chain(
    cells: DataFrame, sampler: SamplerConfig, routes: Routes
) -> tuple[list[StagedTable], list[RootStats]]:
    """Return the Gibbs states sampled after burn-in. Sweep 0 only aggregates the initial seating."""
    states, roots = [], []
    for sweep in range(1 + sampler.burn_in + sampler.samples):
        state, root = (
            (states[-1].rows, roots[-1]) if sweep else (cells.select("to"), RootStats())
        )
        reports = StagedTable.write(
            _resample_cells(cells, state, root, sampler, routes, sweep)
        )
        states.append(_aggregate_reports(reports.rows, root, sampler, routes, sweep))
        reports.discard()
        totals = states[-1].rows.agg(
            *[zeroifnull(F.sum(name)) for name in RootStats._fields]
        )
        roots.append(RootStats(*totals.first()))
        if 0 < sweep <= sampler.burn_in + 1:
            states.pop(0).discard()
    return states, roots[-sampler.samples :]


def _resample_cells(
    cells: DataFrame,
    state: DataFrame,
    root: RootStats,
    sampler: SamplerConfig,
    routes: Routes,
    sweep: int,
) -> DataFrame:
    """Return each cell's new ``seating``, plus packets of its partial counts for the reducers."""

    def resample_cell(stored: pa.Table, received: pa.Table) -> pa.Table:
        cell_id = stored["to"][0].as_py()
        cell = _Cell(stored, sampler)
        keys = deserialize_columns(stored["keys"][0].as_py())["key"]
        if sweep:
            seating, totals = _read_state(received)
            seating = cell.reseat(seating, totals, root, keys, sweep)
            partials = cell.report(seating, len(keys))
            # Reducers are stateless between sweeps, so cells resend the root's table counts.
            partials["tables"][cell.accounts[0]] = totals["tables"][cell.accounts[0]]
        else:
            seating = cell.first_seating()
            partials = cell.report(seating, len(keys))
        partials |= {"key": keys, "origin": (cell_id << 32) + np.arange(len(keys))}
        seating_row = pa.table(
            {"to": [cell_id], "seating": [serialize_columns(seating)]}
        )
        return _append_row(routes.send(routes.address_of(keys), partials), seating_row)

    cogrouped = _cogroup_by_cell(cells.select("to", "dishes", "keys"), state)
    return cogrouped.applyInArrow(resample_cell, f"{PACKET_DDL}, seating binary")


def _aggregate_reports(
    reports: DataFrame,
    root: RootStats,
    sampler: SamplerConfig,
    routes: Routes,
    sweep: int,
) -> StagedTable:
    """Return the state after a sweep: seatings, aggregated totals and partial ``RootStats``."""

    def reduce_counts(received: pa.Table) -> pa.Table:
        partials = deserialize_packets(received["packet"])
        keys, key_idx = distinct(partials.pop("key"))
        origin = partials.pop("origin")
        totals = {
            name: _sum_by_group(key_idx, values, len(keys))
            for name, values in partials.items()
        }
        word_idx = np.flatnonzero(keys & 1)
        customers = totals["customers"][word_idx]
        tables = np.minimum(customers, 1)
        if sweep:
            prev_tables = totals["tables"][word_idx] // np.bincount(key_idx)[word_idx]
            base_probs = np.full(len(word_idx), 1 / (root.vocabulary + 1))
            uniform_draws = sampler.lots(keys[word_idx], sweep)
            tables = sampler.priors[0].draw_tables(
                customers, root.tables - prev_tables, base_probs, uniform_draws
            )
        totals["tables"][word_idx] = tables

        partial_root = RootStats(
            customers.sum(), tables.sum(), totals["tokens"].sum(), (customers > 0).sum()
        )
        reply = {**take(totals, key_idx), "place": origin.astype(np.int32)}
        replies = routes.send((origin >> 32).astype(np.int32), reply)
        return _append_row(replies, pa.Table.from_pylist([partial_root._asdict()]))

    is_packet = col("packet").isNotNull()
    schema = ", ".join([PACKET_DDL, *[f"{name} long" for name in RootStats._fields]])
    replies = (
        routes.deliver(reports.filter(is_packet))
        .groupBy("to")
        .applyInArrow(reduce_counts, schema)
    )
    state = StagedTable.write(union_all([replies, reports.filter(~is_packet)]))
    parts = routes.deliver(state.rows.filter(is_packet)), state.rows.filter(~is_packet)
    return state if routes.is_direct() else state._replace(rows=union_all(parts))


def _read_state(received: pa.Table) -> tuple[Columns, Columns]:
    """Return a cell's seating and the aggregated totals, aligned with the cell's keys."""
    seating = deserialize_packets(received["seating"])
    if received["packet"].null_count == len(received):
        return seating, dict.fromkeys(
            ("customers", "tables", "tokens"), np.zeros(0, np.int64)
        )
    totals = deserialize_packets(received["packet"])
    return seating, take(totals, np.argsort(totals.pop("place"), kind="stable"))


def _average_predictions(
    cells: DataFrame,
    samples: list[StagedTable],
    roots: list[RootStats],
    sampler: SamplerConfig,
) -> DataFrame:
    """Serialize each n-gram's mean probability and unigram count; also list frequent ones in an array."""

    def average_samples(stored: pa.Table, received: pa.Table) -> pa.Table:
        cell, mean_probs = _Cell(stored, sampler), 0.0
        for sample_idx, root in enumerate(roots):
            seating, totals = _read_state(
                received.filter(pc.equal(received["sample"], sample_idx))
            )
            *_, ngram_probs = cell.predictives(seating, totals, root)
            mean_probs += ngram_probs / len(roots)
        word_counts = totals["tokens"][cell.accounts[0]]
        for parents in cell.parents.values():
            word_counts = word_counts[parents]
        predicted = {"chance": mean_probs.astype(np.float32), "seen": word_counts}
        ngram_keys = cell.names(deserialize_columns(stored["keys"][0].as_py())["key"])[
            -1
        ].view(np.int64)
        frequent = _to_single_list_array(
            take({"name": ngram_keys, **predicted}, cell.frequent)
        )
        return pa.table(
            {
                "to": stored["to"],
                "predicted": [serialize_columns(predicted)],
                "frequent": frequent,
            }
        )

    states = union_all(
        state.rows.withColumn("sample", lit(k)) for k, state in enumerate(samples)
    )
    frequent_schema = "frequent array<struct<name: long, chance: float, seen: long>>"
    cogrouped = _cogroup_by_cell(cells.select("to", "dishes", "keys"), states)
    return cogrouped.applyInArrow(
        average_samples, f"to long, predicted binary, {frequent_schema}"
    )


def _sum_by_row(
    cells: DataFrame, predictions: DataFrame, root: RootStats, routes: Routes
) -> DataFrame:
    """Sum scores per row. Partial sums are shuffled as packets, as there can be one per token."""
    unigram_denominator = root.tokens + root.vocabulary + 1

    def aggregate_by_row(partials: Columns) -> Columns:
        rows, row_idx = distinct(partials.pop("row"))
        sums = {
            name: np.bincount(row_idx, values).astype(values.dtype)
            for name, values in partials.items()
        }
        return {"row": rows, **sums}

    def send_partial_sums(stored: pa.Table, received: pa.Table) -> pa.Table:
        uses = deserialize_packets(stored["uses"])
        predicted = deserialize_packets(received["predicted"])
        counts = predicted["seen"]
        probs = predicted["chance"].astype(np.float64)
        terms = (
            np.ones_like(counts),
            np.sign(counts),
            np.log10((counts + 1) / unigram_denominator),
            np.log10(probs),
        )
        partials = aggregate_by_row(
            {
                "row": uses["row"],
                **take(dict(zip(_SCORE_SUM_COLUMNS, terms)), uses["dish"]),
            }
        )
        return routes.send(_row_address(partials["row"], routes), partials)

    def merge_partial_sums(received: pa.Table) -> pa.Table:
        return pa.table(aggregate_by_row(deserialize_packets(received["packet"])))

    cogrouped = _cogroup_by_cell(
        cells.select("to", "uses"), predictions.select("to", "predicted")
    )
    packets = routes.deliver(cogrouped.applyInArrow(send_partial_sums, PACKET_DDL))
    hot_occurrences = cells.select(inline("guests"))
    hot_predictions = predictions.select(inline("frequent"))
    hot_scores = salted_join(hot_occurrences, hot_predictions, "name").select(
        "row",
        lit(1).alias("n_tokens"),
        (col("seen") > 0).cast("long").alias("n_known"),
        log10((col("seen") + 1) / unigram_denominator).alias("base_score"),
        log10("chance").alias("score"),
    )
    local_scores = packets.groupBy("to").applyInArrow(
        merge_partial_sums, f"row long, {_SCORE_SUMS_SCHEMA}"
    )
    partial_scores = local_scores.unionByName(hot_scores)
    return partial_scores.groupBy("row").agg(
        *[F.sum(name).alias(name) for name in _SCORE_SUM_COLUMNS]
    )


def _cogroup_by_cell(cells: DataFrame, received: DataFrame):
    addressed = received.filter(col("to").isNotNull())
    return cells.groupBy("to").cogroup(addressed.groupBy("to"))


def _sum_by_group(groups: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(groups, counts, size).astype(np.int64)


def _to_single_list_array(columns: Columns) -> pa.Array:
    entries = pa.StructArray.from_arrays(list(columns.values()), names=list(columns))
    return pa.ListArray.from_arrays([0, len(entries)], entries)


def _append_row(packets: pa.Table, row: pa.Table) -> pa.Table:
    return pa.concat_tables([packets, row], promote_options="default")

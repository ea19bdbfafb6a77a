"""Test the seating sampler against enumeration and the model against a reference Gibbs sampler."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from stormgrid.llm import pitman_yor, seating
from stormgrid.llm.packets import Routes
from stormgrid.llm.pitman_yor import SamplerConfig, score_documents
from stormgrid.llm.seating import PitmanYorPrior
from tests.llm.corpus import edge_case_rows, documents, split_words

END = None
SHORT_CHAIN = SamplerConfig(burn_in=0, samples=1)


def sample_table_counts(
    prior: PitmanYorPrior, customers: int, other_tables: int, parent_prob: float
) -> np.ndarray:
    quantiles = (np.arange(2000) + 0.5) / 2000
    return prior.draw_tables(
        *(np.full(2000, value) for value in (customers, other_tables, parent_prob)),
        quantiles,
    )


def test_table_count_distribution_matches_enumeration():
    prior = PitmanYorPrior(0.6, 1.5)
    other_tables = 3
    parent_prob = 0.4
    weights = np.zeros(7)

    def enumerate_seatings(sizes: list[int], weight: float) -> None:
        if sum(sizes) == 6:
            weights[len(sizes)] += weight
            return
        enumerate_seatings(
            [*sizes, 1],
            weight * (1.5 + 0.6 * (other_tables + len(sizes))) * parent_prob,
        )
        for k, size in enumerate(sizes):
            enumerate_seatings(
                [*sizes[:k], size + 1, *sizes[k + 1 :]], weight * (size - 0.6)
            )

    enumerate_seatings([], 1.0)
    frequencies = (
        np.bincount(
            sample_table_counts(prior, 6, other_tables, parent_prob), minlength=7
        )
        / 2000
    )
    assert frequencies == pytest.approx(weights / weights.sum(), abs=1e-3)


@pytest.mark.parametrize(
    "others, parent", [(0, 0.001), (50, 0.1), (5000, 0.05), (10**6, 0.02)]
)
def test_saddle_point_approximation_matches_stirling_numbers(
    monkeypatch, others, parent
):
    prior = PitmanYorPrior(0.8, 10.0)
    approximate = sample_table_counts(prior, 400, others, parent)
    monkeypatch.setattr(seating, "TABULATED_CUSTOMERS", 400)
    exact = sample_table_counts(prior, 400, others, parent)
    assert approximate.mean() == pytest.approx(exact.mean(), abs=1.5, rel=0.02)
    assert approximate.std() == pytest.approx(exact.std(), abs=0.5, rel=0.1)


class ReferenceModel:
    """Standard Chinese restaurant process Gibbs sampler that reseats one customer at a time."""

    def __init__(self, priors: tuple[PitmanYorPrior, ...], texts: list[str]) -> None:
        self.priors, self.draw = priors, random.Random(0)
        self.tables = defaultdict(lambda: defaultdict(list))
        self.customers = [ngram for text in texts for ngram in self.ngrams(text)]
        self.uniform = 1 / (len({word for _, word in self.customers}) + 1)
        for customer in self.customers:
            self.add(*customer)

    def ngrams(self, text: str) -> list[tuple]:
        width = len(self.priors) - 1
        tokens = [""] * width + [*split_words(text), END]
        return [
            (tuple(tokens[k - width : k]), tokens[k]) for k in range(width, len(tokens))
        ]

    def new_table(self, context: tuple, word: str) -> float:
        discount, strength = self.priors[len(context)]
        parent_prob = self.chance(context[1:], word) if context else self.uniform
        return (
            strength + discount * sum(map(len, self.tables[context].values()))
        ) * parent_prob

    def chance(self, context: tuple, word: str) -> float:
        (discount, strength), word_tables = (
            self.priors[len(context)],
            self.tables[context],
        )
        discounted_count = sum(word_tables[word]) - discount * len(word_tables[word])
        return (discounted_count + self.new_table(context, word)) / (
            strength + sum(map(sum, word_tables.values()))
        )

    def add(self, context: tuple, word: str) -> None:
        sizes = self.tables[context][word]
        discount = self.priors[len(context)].discount
        weights = [*(size - discount for size in sizes), self.new_table(context, word)]
        [table] = self.draw.choices(range(len(weights)), weights)
        if table == len(sizes):
            sizes.append(0)
            if context:
                self.add(context[1:], word)
        sizes[table] += 1

    def remove(self, context: tuple, word: str) -> None:
        sizes = self.tables[context][word]
        [table] = self.draw.choices(range(len(sizes)), sizes)
        sizes[table] -= 1
        if not sizes[table]:
            del sizes[table]
            if context:
                self.remove(context[1:], word)

    def score(self, text: str, sweeps: int = 30) -> float:
        probabilities = []
        for _ in range(sweeps):
            for customer in self.customers:
                self.remove(*customer)
                self.add(*customer)
            probabilities.append([self.chance(*ngram) for ngram in self.ngrams(text)])
        return np.log10(np.mean(probabilities[sweeps // 3 :], axis=0)).sum()


def generate_markov_text(seed: int, length: int = 60) -> str:
    """Generate text from a second-order Markov chain over a 20-word vocabulary."""
    rng, words = random.Random(seed), [0, 1]
    while len(words) < length:
        words.append((words[-1] + 3 * words[-2] + rng.choice([0, 0, 0, 0, 1, 7])) % 20)
    return " ".join(f"w{word}" for word in words)


@pytest.mark.parametrize("order", [2, 3])
def test_held_out_score_matches_reference_model(spark, order):
    priors = (PitmanYorPrior(0.6, 2.0),) * order
    texts = [generate_markov_text(seed) for seed in range(25)]
    held_out_text = generate_markov_text(99, 400)
    docs = documents(spark, [*enumerate(texts), (99, held_out_text)])
    scored = score_documents(docs, col("doc_id") == 99, SamplerConfig(priors))
    [row] = scored.filter("held_out").collect()
    assert row.score == pytest.approx(
        ReferenceModel(priors, texts).score(held_out_text), rel=0.02
    )


def test_counts_and_base_scores_for_edge_cases(spark, like_a_cluster):
    rows = edge_case_rows()
    is_held_out = {doc_id: doc_id is not None and doc_id > 8 for doc_id, _ in rows}
    train_counts = Counter(
        w for i, text in rows if not is_held_out[i] for w in [*split_words(text), END]
    )
    expected = Counter()
    for doc_id, text in rows:
        tokens, denominator = [*split_words(text), END], train_counts.total() + len(
            train_counts
        ) + 1
        base_score = math.fsum(
            math.log10((train_counts[token] + 1) / denominator) for token in tokens
        )
        num_known = sum(token in train_counts for token in tokens)
        expected[
            doc_id,
            is_held_out[doc_id],
            len(tokens),
            num_known,
            train_counts.total(),
            round(base_score, 3),
        ] += 1

    scored = score_documents(
        documents(spark, rows), col("doc_id") > 8, SHORT_CHAIN
    ).collect()
    assert Counter((*row[:5], round(row.base_score, 3)) for row in scored) == expected
    assert all(-math.inf < row.score < 0 and row.perplexity > 1 for row in scored)


def test_scores_are_independent_of_partitioning_routing_and_frequency_threshold(
    spark, monkeypatch
):
    rows = [(k, generate_markov_text(k) + " a b" * 40) for k in range(20)]

    def compute_scores(num_partitions: int, **options: int) -> list[float]:
        docs = documents(spark, rows, num_partitions)
        scored = score_documents(docs, col("doc_id") < 3, SHORT_CHAIN, **options)
        return [row.score for row in scored.sort("doc_id").collect()]

    baseline = compute_scores(1)
    monkeypatch.setattr(pitman_yor, "FREQUENT", 3)
    monkeypatch.setattr(pitman_yor, "Routes", lambda cells: Routes(cells, fan_out=4))
    assert compute_scores(3, tokens_per_cell=100) == pytest.approx(baseline, rel=1e-9)


def test_handles_empty_input_and_empty_training_set(spark):
    assert score_documents(documents(spark, []), lit(False), SHORT_CHAIN).count() == 0
    [row] = score_documents(
        documents(spark, [(1, "a b")]), lit(True), SHORT_CHAIN
    ).collect()
    assert tuple(row) == (1, True, 3, 0, 0, 0.0, 0.0, 1.0)

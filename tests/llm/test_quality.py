"""Test the quality rules against a Python reference, and both quality filters on held-out text."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from stormgrid.llm.quality_classifier import (
    drop_low_quality,
    non_negative_risk_gradient,
    score_quality,
    train_quality_model,
)
from stormgrid.llm.quality_rules import apply_quality_rules, fit_likelihood_ratio
from tests.llm.corpus import (
    to_multiset,
    edge_case_rows,
    documents,
    generate_text,
    split_words,
)


def generate_junk_text(seed: int) -> str:
    """Junk made up for the test: symbols after each word, shouting, or a menu bar."""
    words = generate_text(seed, 80 + seed % 90).split()
    return ["$$$ ".join(words), "!! ".join(words).upper(), " | ".join(words)][seed % 3]


def web_texts(start_id: int, count: int) -> list[tuple[int, str]]:
    """Generate (doc_id, text) rows in which every fourth document is junk."""
    ids = range(start_id, start_id + count)
    return [
        (k, generate_text(k, 80 + k % 90) if k % 4 else generate_junk_text(k))
        for k in ids
    ]


def trusted_texts() -> list[tuple[int, str]]:
    return [row for row in web_texts(5000, 400) if row[0] % 4]


def reference_counts(text: str | None) -> tuple:
    words = split_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated = {
        k + j
        for k, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 20 or 100 * len(repeated) > 30 * len(words),
    )


def test_rule_counts_match_reference_without_python_udf_or_shuffle(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "A\t", "<b>\n", "\n"]
    rows = [(100 + k, "".join(rng.choices(fragments, k=k))) for k in range(200)]
    text_at_threshold = (
        f"{generate_text(1, 15)} {generate_text(2, 70)} {generate_text(1, 15)}"
    )
    rows += [
        *edge_case_rows(),
        (50, text_at_threshold),
        (51, generate_text(3, 20)),
        (52, generate_text(3, 19)),
    ]
    docs = documents(spark, rows)
    empty_df = documents(spark, [])

    result_df = apply_quality_rules(docs, fit_likelihood_ratio(empty_df, docs))
    counts = [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    assert to_multiset(result_df.drop("log_ratio")) == Counter(
        (*row, not row[-1]) for row in counts
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
    assert apply_quality_rules(empty_df, fit_likelihood_ratio(docs, empty_df)).isEmpty()


def test_likelihood_ratio_rejects_held_out_junk(spark):
    raw_df = documents(spark, web_texts(0, 400))
    held_out_df = documents(spark, web_texts(1000, 100))
    ratio = fit_likelihood_ratio(documents(spark, trusted_texts()), raw_df)
    kept_by_id = dict(
        apply_quality_rules(held_out_df, ratio).select("doc_id", "kept").collect()
    )
    assert kept_by_id == {k: k % 4 > 0 for k in range(1000, 1100)}


@pytest.mark.parametrize("prior, is_negative", [(0.3, False), (0.99, True)])
def test_non_negative_risk_gradient_matches_finite_differences(prior, is_negative):
    def objective(margins: np.ndarray) -> float:
        positive, unlabeled = np.split(1 / (1 + np.exp(-margins)), [2])
        negative_risk = unlabeled.mean() - prior * positive.mean()
        assert (negative_risk < 0) == is_negative
        return (
            -negative_risk
            if is_negative
            else prior * (1 - positive).mean() + negative_risk
        )

    margins = np.array([2.0, 0.5, -1.0, 0.3, 1.5])
    expected = [
        (objective(margins + step) - objective(margins)) / 1e-6
        for step in np.eye(5) * 1e-6
    ]
    gradient = np.concatenate(
        non_negative_risk_gradient(prior)(margins[:2], margins[2:])
    )
    assert gradient == pytest.approx(expected, abs=1e-5)


def test_classifier_estimates_prior_and_drops_junk_without_negative_labels(spark):
    trusted_df = documents(spark, trusted_texts())
    raw_df = documents(spark, web_texts(0, 800))
    model = train_quality_model(trusted_df, raw_df, sample_size=500)
    assert model.prior == pytest.approx(0.75, abs=0.05)
    held_out_rows = web_texts(1000, 200)
    filtered_df = drop_low_quality(documents(spark, held_out_rows), model)
    assert to_multiset(filtered_df) == to_multiset(
        documents(spark, [row for row in held_out_rows if row[0] % 4])
    )


def test_classifier_drops_no_rows_from_clean_corpus(spark):
    clean_df = documents(spark, [row for row in web_texts(0, 400) if row[0] % 4])
    model = train_quality_model(documents(spark, trusted_texts()), clean_df)
    assert drop_low_quality(clean_df, model).count() == 300


def test_edge_case_scores_depend_only_on_text(spark):
    docs = documents(spark, edge_case_rows())
    scored = score_quality(
        docs, train_quality_model(documents(spark, trusted_texts()), docs)
    )
    rows = scored.collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in edge_case_rows()]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    scores = {row.doc_id: row.score for row in rows}
    assert scores[1] == scores[2] and scores[5] == scores[9]


def test_classifier_rejects_no_rows_without_trusted_texts(spark):
    docs = documents(spark, web_texts(0, 8))
    empty_df = documents(spark, [])
    untrained_model = train_quality_model(empty_df, docs)
    assert to_multiset(score_quality(docs, untrained_model), "score", "predicted") == {
        (0.5, 1): 8
    }
    assert score_quality(empty_df, train_quality_model(docs, empty_df)).isEmpty()

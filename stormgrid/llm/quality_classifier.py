"""Text quality classifier trained with positive-unlabelled (PU) learning.

The class prior, the fraction of positives in the unlabelled data, is estimated first (Garg et al.,
2021). The risk on negatives is then the risk on the unlabelled data minus the contribution of its
positives. This estimator is unbiased, and constraining it to be non-negative prevents overfitting
(Kiryo et al., 2017).

Throughout this module, ``good`` refers to trusted positives and ``mixed`` to unlabelled examples.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, tanh

from stormgrid.llm.batches import (
    hash_words,
    is_run_start,
    slice_by_bytes,
    split_batches,
)
from stormgrid.llm.descent import descend
from stormgrid.llm.tables import sample_by_hash, sample_hash

# Maximum number of training texts sampled from each of the trusted and unlabelled sets.
SAMPLE_SIZE = 8_000

_STEPS, _LEARNING_RATE = 300, 0.05

# Precision of the Gaussian prior on each weight. Regularisation weakens as the sample grows.
_PRIOR_PRECISION = 1.0

# Probability that the confidence bound on the class prior does not hold.
_BOUND_FAILURE_PROB = 0.01

_WORD_BUCKETS = 256
_CHARACTER_CLASSES = np.array(
    [
        np.isin(np.arange(256), list(members))
        for members in (
            string.ascii_lowercase.encode() + bytes(range(128, 256)),
            string.ascii_uppercase.encode(),
            string.digits.encode(),
            b" ",
            b"\n",
            b".,",
            set(string.punctuation.encode()) - set(b".,"),
        )
    ],
    dtype=np.float32,
)

# Feature vector layout: text statistics, byte frequencies, then hashed word frequencies.
_NUM_TEXT_STATS = len(_CHARACTER_CLASSES) + 5
_NUM_FEATURES = _NUM_TEXT_STATS + 256 + _WORD_BUCKETS


class QualityModel(NamedTuple):
    """Linear model over ``extract_text_features``, with the class ``prior`` used to train it."""

    weights: np.ndarray
    bias: float
    prior: float = 1.0

    def margins(self, features: np.ndarray) -> np.ndarray:
        return (features * self.weights).sum(axis=1) + self.bias

    def score(self, text: Column | str) -> Column:
        """Score each full text independently, from 0 to 1. Null is treated as an empty string."""
        return (1 + tanh(_predict_margins([self], text)[0] / 2)) / 2


_UNTRAINED_MODEL = QualityModel(np.zeros(_NUM_FEATURES), 0.0)


def train_quality_model(
    trusted: DataFrame, unlabelled: DataFrame, sample_size: int = SAMPLE_SIZE
) -> QualityModel:
    """Train a classifier on the deduplicated ``text`` column of each DataFrame.

    The class prior is estimated over all unlabelled texts. If either input is empty, the result is
    an untrained model that scores every text 0.5 and rejects nothing.
    """
    good = _sample_feature_folds(trusted, sample_size)
    mixed = _sample_feature_folds(unlabelled, sample_size)
    all_good = np.vstack(good)
    all_mixed = np.vstack(mixed)
    if not len(all_good) or not len(all_mixed):
        return _UNTRAINED_MODEL
    prior = _estimate_prior(good, mixed, unlabelled)
    return _fit_model(all_good, all_mixed, prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= 0.5). Duplicates are kept."""
    scored_df = docs.select("doc_id", model.score("text").alias("score"))
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def drop_low_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep the rows that ``score_quality`` classifies as good, preserving all columns."""
    return docs.filter(model.score("text") >= 0.5)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one square-root-transformed feature vector per text.

    The features cover character classes, length, repetition, and byte and hashed word frequencies.
    """
    contents = (
        texts.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    features = np.zeros((len(texts), _NUM_FEATURES), dtype=np.float32)
    offsets = len(_CHARACTER_CLASSES), _NUM_TEXT_STATS, _NUM_TEXT_STATS + 256
    class_freqs, repetition, byte_freqs, word_freqs = np.split(
        features, offsets, axis=1
    )
    for row, (content, word_hashes) in enumerate(
        zip(contents, hash_words(texts).by_text())
    ):
        if len(word_hashes):
            byte_counts = np.bincount(np.frombuffer(content, np.uint8), minlength=256)
            buckets = word_hashes.view(np.int64) & (_WORD_BUCKETS - 1)
            byte_freqs[row] = byte_counts / len(content)
            word_freqs[row] = np.bincount(buckets, minlength=_WORD_BUCKETS) / len(
                word_hashes
            )
            repetition[row] = _repetition_features(word_hashes)
    class_freqs[:] = np.einsum("rb,cb->rc", byte_freqs, _CHARACTER_CLASSES)
    return np.sqrt(features)


def _predict_margins(models: list[QualityModel], text: Column | str) -> Column:
    @arrow_udf("array<double>")
    def compute_margins(texts: pa.Array) -> pa.Array:
        rows = []
        for chunk in slice_by_bytes(texts):
            features = extract_text_features(texts[chunk])
            rows += np.column_stack(
                [model.margins(features) for model in models]
            ).tolist()
        return pa.array(rows, pa.list_(pa.float64()))

    return compute_margins(text)


def _repetition_features(word_hashes: np.ndarray) -> list[float]:
    starts = np.flatnonzero(is_run_start(np.sort(word_hashes)))
    max_word_count = max(
        (starts[1:] - starts[:-1]).max(initial=1), len(word_hashes) - starts[-1]
    )
    bigrams = np.sort(word_hashes[:-1] * np.uint64(3) + word_hashes[1:])
    repeat_counts = (
        len(word_hashes) - len(starts),
        max_word_count - 1,
        np.count_nonzero(bigrams[1:] == bigrams[:-1]),
        np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
    )
    return [
        math.log(len(word_hashes)) / 10,
        *(count / len(word_hashes) for count in repeat_counts),
    ]


# Maps positive and unlabelled margins to the gradient of a loss with respect to each margin.
GradientFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def non_negative_risk_gradient(prior: float) -> GradientFn:
    """Return the gradient function of the non-negative PU risk.

    The risk is ``prior * R(good, +1) + max(0, R(mixed, -1) - prior * R(good, -1))``, where ``R`` is
    the mean sigmoid loss against the given label. While the estimate inside ``max`` is negative,
    the update performs gradient ascent on that estimate instead.
    """

    def gradient(good: np.ndarray, mixed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        good, mixed = _sigmoid(good), _sigmoid(mixed)
        good_grad = prior * good * (1 - good) / len(good)
        mixed_grad = mixed * (1 - mixed) / len(mixed)
        if mixed.mean() < prior * good.mean():
            return good_grad, -mixed_grad
        return -2 * good_grad, mixed_grad

    return gradient


def _logistic_loss_gradient(
    good: np.ndarray, mixed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient of the trusted-vs-unlabelled logistic loss.

    This loss ranks texts correctly without needing the class prior.
    """
    return -_sigmoid(-good) / len(good), _sigmoid(mixed) / len(mixed)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _fit_model(
    good: np.ndarray, mixed: np.ndarray, prior: float | None = None
) -> QualityModel:
    """Fit a logistic regression, then minimise the non-negative PU risk if ``prior`` is given.

    Only the text statistics are standardised, so byte and word features are in effect regularised
    more strongly.
    """
    if not len(good) or not len(mixed):
        return _UNTRAINED_MODEL
    mean = mixed.mean(axis=0)
    scale = np.ones(_NUM_FEATURES, dtype=np.float32)
    scale[:_NUM_TEXT_STATS] = mixed[:, :_NUM_TEXT_STATS].std(axis=0) + 0.05
    examples = np.insert(
        (np.vstack([good, mixed]) - mean) / scale, _NUM_FEATURES, 1, axis=1
    )
    decay = np.append(np.full(_NUM_FEATURES, _PRIOR_PRECISION / len(good)), 0)

    def minimise(loss_grad: GradientFn, initial_weights: np.ndarray) -> np.ndarray:
        def gradient(params: np.ndarray) -> np.ndarray:
            margins = np.split(examples @ params.astype(np.float32), [len(good)])
            return (
                np.concatenate(loss_grad(*margins), dtype=np.float32) @ examples
                + decay * params
            )

        return descend(gradient, initial_weights, _STEPS, _LEARNING_RATE)

    weights = minimise(_logistic_loss_gradient, np.zeros(_NUM_FEATURES + 1))
    if prior is not None:
        # P(good) = odds * prior, so shift the bias to put P(good) = 0.5 at margin 0.
        weights[-1] += math.log(2 * prior)
        weights = minimise(non_negative_risk_gradient(prior), weights)
    unscaled = weights[:-1] / scale
    return QualityModel(unscaled, float(weights[-1] - unscaled @ mean), prior or 1.0)


def _estimate_prior(
    good: list[np.ndarray], mixed: list[np.ndarray], unlabelled: DataFrame
) -> float:
    """Estimate the class prior by best bin estimation.

    The estimate is the fraction of unlabelled texts above a threshold divided by the fraction of
    trusted texts above it, at the threshold with the lowest upper confidence bound.

    Texts are scored out of fold to avoid leakage. Every threshold retains at least half of the
    trusted texts, so that artefacts of their source are not mistaken for quality.
    """
    fold_models = [
        _fit_model(good[train_fold], mixed[train_fold]) for train_fold in (1, 0)
    ]
    good_margins = np.sort(
        np.concatenate([*map(QualityModel.margins, fold_models, good)])
    )
    thresholds = np.unique(
        np.quantile(good_margins, np.linspace(0, 0.5, 26), method="lower")
    )
    margin = _predict_margins(fold_models, "text")[
        (sample_hash("text") % 2).cast("int")
    ]
    scored_df = unlabelled.select(
        sample_hash("text"), margin.alias("margin")
    ).distinct()
    rate_exprs = [
        avg((col("margin") >= threshold).cast("int"))
        for threshold in thresholds.tolist()
    ]
    good_rates = 1 - np.searchsorted(good_margins, thresholds) / len(good_margins)
    n_texts, *mixed_rates = scored_df.agg(F.count("*"), *rate_exprs).first()
    ratios = np.array(mixed_rates) / good_rates
    error_bound = sum(
        math.sqrt(math.log(4 / _BOUND_FAILURE_PROB) / (2 * n))
        for n in (len(good_margins), n_texts)
    )
    return float(np.clip(ratios[np.argmin(ratios + error_bound / good_rates)], 0.01, 1))


def _sample_feature_folds(docs: DataFrame, sample_size: int) -> list[np.ndarray]:
    """Return features for up to ``sample_size`` distinct texts, in two folds by hash parity."""

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            features = [row.tobytes() for row in extract_text_features(batch["text"])]
            yield pa.record_batch({"lot": batch["lot"], "features": features})

    sampled_df = sample_by_hash(docs.select("text"), "text", sample_size)
    features_df = sampled_df.mapInArrow(
        featurise, "lot long, features binary"
    ).distinct()
    sample = features_df.orderBy("lot").limit(sample_size).toArrow()
    features = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32)
    fold_ids = sample["lot"].to_numpy() % 2
    return [features.reshape(-1, _NUM_FEATURES)[fold_ids == fold] for fold in (0, 1)]

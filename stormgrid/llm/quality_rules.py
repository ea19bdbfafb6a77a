"""Text quality rules implemented using only built-in Spark functions.

Count-based heuristics reject short or repetitive texts. The rest are filtered by the likelihood
ratio of their hashed n-grams in trusted text versus the raw corpus (Xie et al., 2023).
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    col,
    explode,
    from_json,
    get,
    least,
    length,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    when,
    xxhash64,
)

from stormgrid.llm.tables import text_or_empty

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

NUM_BUCKETS = 1 << 15

# Additive smoothing for each bucket's trusted count and its expected count under the raw corpus.
SMOOTHING = 2.0

# In nats per n-gram. Text similar to the target scores about 0 or more, even in a clean corpus.
THRESHOLD = -0.25

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_NGRAMS_PER_WORD = 3

# Weights are fixed-point integers, so their sum is the same in any order and on any machine.
_FIXED_POINT_SCALE = 1_000_000


class LikelihoodRatio(NamedTuple):
    """Per-bucket log ratio of n-gram frequency in the target to that in the raw corpus."""

    weights: list[int]

    def per_ngram(self, words: Column) -> Column:
        """Return the mean weight of a text's n-grams, or null if it has no words."""
        weight_lookup = from_json(lit(json.dumps(self.weights)), "array<long>")

        def get_weights(word: Column, pos: Column) -> list[Column]:
            buckets = _ngram_buckets(word, get(words, pos - 1), len(self.weights))
            return [weight_lookup[bucket] for bucket in buckets]

        word_weights = transform(
            words, lambda word, pos: reduce(add, get_weights(word, pos))
        )
        total = aggregate(word_weights, lit(0).cast("long"), lambda acc, x: acc + x)
        return try_divide(total / (_NGRAMS_PER_WORD * _FIXED_POINT_SCALE), size(words))


def fit_likelihood_ratio(
    target: DataFrame,
    raw: DataFrame,
    n_buckets: int = NUM_BUCKETS,
    smoothing: float = SMOOTHING,
) -> LikelihoodRatio:
    """Fit bucket weights from the n-gram counts of the ``text`` column in both DataFrames.

    Only bucket totals are collected to the driver. If either input has no words, all weights are 0
    and the ratio rejects nothing.
    """
    target_counts = _bucket_counts(target, n_buckets)
    raw_counts = _bucket_counts(raw, n_buckets)
    if not target_counts or not raw_counts:
        return LikelihoodRatio([0] * n_buckets)
    scale = sum(target_counts.values()) / sum(raw_counts.values())
    ratios = (
        (target_counts.get(bucket, 0) + smoothing)
        / (scale * raw_counts.get(bucket, 0) + smoothing)
        for bucket in range(n_buckets)
    )
    return LikelihoodRatio(
        [round(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]
    )


def apply_quality_rules(
    docs: DataFrame, ratio: LikelihoodRatio, threshold: float = THRESHOLD
) -> DataFrame:
    """Compute quality metrics and pass/fail flags for each full ``text``, without a shuffle.

    Returns one row per input row, including duplicates and null ids, with ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line),
    ``n_repeat_words`` (words in a repeated window), ``base_failed``, ``kept`` and ``log_ratio``.
    The threshold is inclusive. A null or empty text has zero counts and a null ratio, and fails.
    """
    text, words = col("text"), col("words")
    words_df = docs.select(
        "doc_id", text_or_empty().alias("text"), _words().alias("words")
    )
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    counts = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
        "n_dup_lines": _evaluate_once(lines, _count_duplicates),
        "n_repeat_words": _evaluate_once(
            _window_hashes(words), _count_repeated_window_words
        ),
    }
    metrics_df = words_df.select(
        "doc_id",
        *[count.cast("long").alias(name) for name, count in counts.items()],
        _evaluate_once(words, ratio.per_ngram).alias("log_ratio"),
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    base_failed = (n_words < MIN_WORDS) | is_repetitive
    passed = ~base_failed & (col("log_ratio") >= threshold)
    return metrics_df.select(
        "doc_id",
        *counts,
        base_failed.alias("base_failed"),
        passed.alias("kept"),
        "log_ratio",
    )


def _words() -> Column:
    return regexp_extract_all(text_or_empty(), lit(_WORD_PATTERN), 0)


def _ngram_buckets(word: Column, prev_word: Column, n_buckets: int) -> list[Column]:
    """Hash a word's unigram, bigram and two-character suffix (which captures stray symbols)."""
    ngrams = [word], [prev_word, word], [substring(word, -2, 2)]
    return [
        pmod(F.hash(*parts, lit(kind)), n_buckets) for kind, parts in enumerate(ngrams)
    ]


def _bucket_counts(docs: DataFrame, n_buckets: int) -> dict[int, int]:
    # An inner explode would make Spark split every text a second time to filter out empty arrays.
    words_df = docs.select(_words().alias("words")).select(
        "words", posexplode_outer("words")
    )
    buckets = _ngram_buckets(col("col"), get("words", col("pos") - 1), n_buckets)
    ngrams_df = words_df.filter(col("pos").isNotNull()).select(explode(array(*buckets)))
    return dict(ngrams_df.groupBy("col").count().collect())


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func``, evaluating ``value`` once even if it is used repeatedly or in a loop."""
    return transform(array(value), lambda x: func(x))[0]


def _count_duplicates(values: Column) -> Column:
    return size(values) - size(array_distinct(values))


def _window_hashes(words: Column) -> Column:
    """Hash each sliding ``REPEAT_WINDOW``-word window to 64 bits by combining smaller windows."""

    def make_combiner(step: int) -> Callable[[Column], Column]:
        def combine_hashes(hashes: Column) -> Column:
            shifted = F.slice(hashes, step + 1, size(hashes))
            return transform(shifted, lambda right, pos: xxhash64(hashes[pos], right))

        return combine_hashes

    hashes, width = transform(words, lambda word: xxhash64(word)), 1
    while step := min(width, REPEAT_WINDOW - width):
        hashes, width = _evaluate_once(hashes, make_combiner(step)), width + step
    return hashes


def _count_repeated_window_words(hashes: Column) -> Column:
    def find_repeat_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, pos: Column) -> Column:
            prev_window = get(windows, pos - 1)
            next_window = get(windows, pos + 1)
            return (window["hash"] == prev_window["hash"]) | (
                window["hash"] == next_window["hash"]
            )

        return sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, k: least(start - get(starts, k - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    indexed = transform(hashes, lambda x, k: struct(x.alias("hash"), k.alias("start")))
    count = _evaluate_once(
        _evaluate_once(sort_array(indexed), find_repeat_starts), count_covered
    )
    return when(_count_duplicates(hashes) > 0, count).otherwise(0)

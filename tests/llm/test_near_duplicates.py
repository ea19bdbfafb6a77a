"""Test sketch-based near-duplicate clustering against an all-pairs comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from stormgrid.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from stormgrid.session import get_shared_dir
from stormgrid.sources.store import TableStore
from tests.llm.corpus import (
    to_multiset,
    edge_case_rows,
    documents,
    generate_text,
    split_words,
)


def brute_force_clusters(rows: list[tuple], width: int) -> Counter:
    shingle_sets = []
    for words in (split_words(text) for _, text in rows):
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets.append({tuple(words[k : k + width]) for k in starts})
    components = [{k} for k in range(len(rows))]
    for i, j in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    labels = [
        min({rows[k][0] for k in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        (i, len(shingles), label, i == label)
        for (i, _), shingles, label in zip(rows, shingle_sets, labels)
    )


def apply_random_edits(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def near_duplicate_texts() -> list[str]:
    """Return a dense cluster with outliers, a long chain, boilerplate and very short texts."""
    base = generate_text("base", 120)
    boilerplate = generate_text("passage", 90)
    chain = generate_text("chain", 700).split()
    variants = [apply_random_edits(base, seed, seed % 5) for seed in range(200)]
    return [
        *variants,
        *(
            apply_random_edits(text, 1000 + seed, 2)
            for seed, text in enumerate(variants[:60])
        ),
        *(" ".join(chain[start : start + 100]) for start in range(0, 600, 9)),
        *(f"{boilerplate} {generate_text(seed, 5 + seed)}" for seed in range(40)),
        *(" ".join(chain[:length]).upper() for length in range(1, 14)),
        *[base] * 30,
    ]


@pytest.mark.parametrize("width, block_size", [(4, 1_000_000), (5, 30_000)])
def test_clusters_match_brute_force_across_block_sizes(
    spark, like_a_cluster, width, block_size
):
    texts = near_duplicate_texts()
    rows = list(zip(random.Random(0).sample(range(10_000), len(texts)), texts))
    clusters_df = cluster_near_duplicates(
        documents(spark, rows), SimilarityConfig(width), block_size
    )
    assert to_multiset(clusters_df) == brute_force_clusters(rows, width)


def test_handles_edge_case_rows_and_pair_at_similarity_threshold(spark):
    words = generate_text("tie", 104).split()
    rows = [
        *edge_case_rows(),
        (20, " ".join(words)),
        (21, " ".join(words[:84])),
        (None, "one"),
    ]
    rows += [(22, " ".join(words[21:]))]
    docs_df = documents(spark, rows)
    assert to_multiset(cluster_near_duplicates(docs_df)) == brute_force_clusters(
        rows, 5
    )

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and not to_multiset(
        deduped_df
    ) - to_multiset(docs_df)
    dropped_ids = to_multiset(docs_df, "doc_id") - to_multiset(deduped_df, "doc_id")
    assert dropped_ids == {(5,): 1, (9,): 1, (21,): 1, (None,): 1}


def test_empty_table_has_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_removes_intermediate_tables_from_shared_dir(spark):
    store = TableStore(spark, get_shared_dir(spark))
    folders_before = set(store.subfolders())
    clusters_df = cluster_near_duplicates(
        documents(spark, [(1, generate_text(0, 90)), (2, generate_text(0, 91))])
    )
    assert (
        sum("/corpus-" in folder for folder in set(store.subfolders()) - folders_before)
        == 1
    )
    assert to_multiset(clusters_df, "doc_id", "component_id") == {(1, 1): 1, (2, 1): 1}


def test_jaccard_estimate_uses_only_bottom_k_of_union():
    candidate_sketches = np.array([[1, 2, 3, 4], [2, 4, 5, 6], [-4, -3, -2, 4]])
    estimates = SimilarityConfig(sketch_size=4).estimates(
        np.array([1, 2, 3, 4]), candidate_sketches
    )
    assert estimates.tolist() == [1.0, 0.5, 0.0]

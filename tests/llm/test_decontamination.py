"""Test greedy string tiling and contamination search against brute-force references."""

from __future__ import annotations

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from stormgrid.llm.decontamination import drop_contaminated, find_contamination
from stormgrid.llm.string_tiling import greedy_string_tiling
from stormgrid.operators import hot_keys
from tests.llm.corpus import to_multiset, edge_case_rows, documents, generate_text


def reference_greedy_tiling(
    item: list, doc: list, min_length: int
) -> list[tuple[int, int, int]]:
    item, doc, tiles = list(item), list(doc), []

    def get_match_length(i: int, j: int) -> int:
        pairs = [*zip(item[i:], doc[j:]), (None, None)]
        return next(k for k, (a, b) in enumerate(pairs) if a is None or a != b)

    while True:
        starts = [
            (i, j) for i, a in enumerate(item) for j, b in enumerate(doc) if a == b
        ]
        i, j = max(
            starts, key=lambda start: get_match_length(*start), default=(len(item), 0)
        )
        if (length := get_match_length(i, j)) < min_length:
            return tiles
        tiles.append((i, j, length))
        item[i : i + length] = doc[j : j + length] = [None] * length


def make_benchmark(spark, rows: list[tuple]):
    return documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from([1, -2]), max_size=25),
    st.lists(st.sampled_from([1, 1, -2, -2, None]), max_size=40),
    st.integers(1, 4),
)
def test_rolling_hash_tiling_matches_reference(item, doc, min_length):
    assert greedy_string_tiling(item, doc, min_length) == reference_greedy_tiling(
        item, doc, min_length
    )


def test_seeded_search_matches_all_pairs_tiling(spark, like_a_cluster):
    rng = random.Random(0)
    template = generate_text("template", 12)
    items = [(k, f"{template} {generate_text(k, 4 + 4 * k)}") for k in range(8)]
    rows = []
    for doc_id in range(60):
        words, step = rng.choice(items)[1].split(), rng.randint(3, 9)
        parts = [" ".join(words[k : k + step]) for k in range(0, len(words), step)]
        parts = rng.sample(parts, rng.randint(1, len(parts)))
        text = "".join(
            f"{generate_text(part, rng.randint(0, 3))} “{part}”,\n" for part in parts
        )
        rows.append((doc_id, text.upper() if doc_id % 2 else text))

    expected = {}
    for doc_id, text in rows:
        for item_id, item in items:
            tiles = reference_greedy_tiling(
                item.split(), re.findall(r"\w+", text.lower()), 4
            )
            if (coverage := sum(tile[2] for tile in tiles) / len(item.split())) >= 0.5:
                expected[doc_id, item_id] = coverage, sorted(tiles)
    results = find_contamination(
        documents(spark, rows), make_benchmark(spark, items)
    ).collect()
    leaks = {
        (row.doc_id, leak.item_id): leak[1:] for row in results for leak in row.leaks
    }
    assert leaks == expected and 10 < sum(row.contaminated for row in results) < 50
    assert all(
        row.leaks == sorted(row.leaks, key=lambda x: (-x[1], x[0])) for row in results
    )


def test_handles_edge_case_documents_and_benchmark_items(spark):
    item = generate_text("item", 20)
    other_item = generate_text("other item", 20)
    benchmark_df = make_benchmark(
        spark,
        [(1, item), (1, item), (None, other_item), (2, None), (3, ""), (4, "one")],
    )
    contaminated_rows = [
        (30, f"{generate_text('long', 200_000)} {item}"),
        (None, other_item),
        (6, item),
        (6, item),
    ]
    # Matches must not span adjacent documents in a batch.
    fragment_rows = [(31 + k, " ".join(item.split()[k : k + 7])) for k in (0, 7, 14)]
    docs_df = documents(spark, [*edge_case_rows(), *contaminated_rows, *fragment_rows])

    leak_counts_df = find_contamination(docs_df, benchmark_df).selectExpr(
        "doc_id", "size(leaks) as n"
    )
    assert leak_counts_df.count() == docs_df.count()
    assert to_multiset(leak_counts_df.filter("n > 0")) == {
        (30, 1): 1,
        (None, 1): 1,
        (6, 1): 2,
    }
    clean_df = documents(spark, [*edge_case_rows(), *fragment_rows])
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        clean_df
    )


def test_empty_tables(spark):
    rows = [(1, generate_text(1, 10))]
    assert find_contamination(
        documents(spark, []), make_benchmark(spark, rows)
    ).isEmpty()
    result_df = find_contamination(documents(spark, rows), make_benchmark(spark, []))
    assert result_df.collect() == [(1, False, [])]


def test_handles_skewed_documents_and_benchmark_items(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(hot_keys, "ROWS_PER_KEY", 20)
    items = [(k, generate_text(k, 30)) for k in range(50)]
    rows = [(k, f"{generate_text(-k, 10)} {items[0][1]}") for k in range(1, 90)]
    rows += [(0, " ".join(text for _, text in items)), (99, generate_text("clean", 50))]
    results = find_contamination(
        documents(spark, rows), make_benchmark(spark, items)
    ).collect()
    tiles = {
        (row.doc_id, leak.item_id): leak.tiles for row in results for leak in row.leaks
    }
    expected = {(0, k): [(0, 30 * k, 30)] for k in range(50)}
    assert tiles == expected | {(k, 0): [(0, 10, 30)] for k in range(1, 90)}

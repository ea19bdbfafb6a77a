"""Test the queries on the sample tables and the pipeline on a corpus with injected test cases."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stormgrid.llm import queries
from stormgrid.llm.tables import materialize
from stormgrid.llm.tokens import ID_TYPE
from tests.llm.corpus import (
    to_multiset,
    edge_case_rows,
    documents,
    generate_text,
    token_ids,
)
from tests.llm.test_near_duplicates import brute_force_clusters
from tests.llm.test_quality import reference_counts, web_texts
from tests.llm.test_secret_scan import reference_scan


def table(data_dir: str, name: str, key_col: str, value_col: str) -> dict:
    rows = pq.read_table(f"{data_dir}/{name}.parquet").sort_by(key_col)
    return dict(zip(rows[key_col].to_pylist(), rows[value_col].to_pylist()))


def single_spaced(text: str) -> str:
    return " ".join(text.split())


def digest(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, ID_TYPE))


@pytest.fixture(scope="module")
def texts(sample) -> dict[int, str]:
    return table(sample, "documents", "doc_id", "text")


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, sample, texts
):
    held_out = queries.language_model_scores(spark, sample).filter("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        i for i in texts if zlib.crc32(b"%d" % i) % 7 == 2
    }
    assert sum(row.score for row in held_out) > 0.95 * sum(
        row.base_score for row in held_out
    )


def test_token_shard_digests(spark, sample, texts):
    encoded = [token_ids(queries.SHARD_TOKENIZER, text) for text in texts.values()]
    lengths = [len(ids) for ids in encoded]
    expected = zip(texts, accumulate(lengths, initial=0), lengths, map(digest, encoded))
    assert to_multiset(queries.token_shard_digests(spark, sample)) == Counter(expected)


def test_page_main_texts(spark, sample):
    expected = Counter()
    for page_id, page in table(sample, "pages", "page_id", "html").items():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(None, (single_spaced(html.unescape(block)) for block in blocks))
        )
        expected[page_id, text, len(text)] += 1
    assert to_multiset(queries.page_main_texts(spark, sample).drop("url")) == expected


def test_benchmark_contamination(spark, sample, texts):
    items = [
        *map(single_spaced, table(sample, "benchmark", "item_id", "text").values())
    ]
    normalized = {doc_id: single_spaced(text) for doc_id, text in texts.items()}
    exact_matches = {
        doc_id
        for doc_id, text in normalized.items()
        if any(item in text for item in items)
    }
    rows = queries.benchmark_contamination(spark, sample).collect()
    flagged = {row.doc_id for row in rows if row.contaminated}
    assert (
        len(rows) == len(texts)
        and exact_matches <= flagged
        and len(flagged) < 1.2 * len(exact_matches)
    )


def test_quality_scores_on_held_out_labels(spark, sample):
    labels = table(sample, "labels", "doc_id", "quality")
    scored = queries.quality_scores(spark, sample).filter("held_out").collect()
    is_correct = [
        row.predicted == labels[row.doc_id] for row in scored if row.doc_id in labels
    ]
    assert len(is_correct) > 100 and np.mean(is_correct) > 0.97


def test_shard_assignments(spark, sample, texts):
    assignments_df = materialize(queries.shard_assignments(spark, sample))
    expected = [
        (i, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for i, text in texts.items()
    ]
    assert to_multiset(assignments_df, "doc_id", "size", "text_crc32") == Counter(
        expected
    )
    assert to_multiset(assignments_df, "slot", "shard") == Counter(
        divmod(k, 40) for k in range(len(texts))
    )


def test_quality_rule_verdicts(spark, sample, texts):
    labels = table(sample, "labels", "doc_id", "quality")
    rows = queries.quality_rule_verdicts(spark, sample).collect()
    assert {row.doc_id: row[1:7] for row in rows} == {
        i: reference_counts(t) for i, t in texts.items()
    }
    eval_rows = [row for row in rows if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.98


def test_packed_pieces(spark, sample, texts):
    encoded = {
        i: token_ids(queries.PACKING_TOKENIZER, text) for i, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, sample).collect()
    for piece in pieces:
        assert piece.ids_crc32 == digest(
            encoded[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.offset + piece.length <= 4096
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, encoded.values()))
    assert 4096 * len({piece.sequence_id for piece in pieces}) < 1.01 * total_tokens


def test_near_duplicate_components(spark, sample, texts):
    components_df = queries.near_duplicate_components(spark, sample)
    assert to_multiset(components_df) == brute_force_clusters(list(texts.items()), 4)


def test_secret_findings(spark, sample, texts):
    expected = Counter()
    for doc_id, text in texts.items():
        spans = reference_scan(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        expected[
            doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest(), serialized
        ] += 1
    assert to_multiset(queries.secret_findings(spark, sample)) == expected


def write_corpus(
    spark, data_dir, rows: list[tuple], benchmark_items: list[tuple]
) -> str:
    labels = [
        (doc_id, 1) for doc_id, _ in rows if doc_id and doc_id > 1000 and doc_id % 4
    ]
    tables = {
        "documents": documents(spark, rows).selectExpr(
            "*", "bigint(length(text)) as n_chars"
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            benchmark_items, "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_pipeline_stage_produces_expected_output(spark, tmp_path):
    web_rows = web_texts(1000, 400)
    benchmark_text = generate_text("item", 30)
    # This is a fake password.
    with_secret = (
        f"{generate_text('a', 60)} password=kalomiren {generate_text('b', 60)}"
    )
    injected = [
        (101, web_rows[1][1] + " sa"),
        (102, f"{generate_text('c', 90)} {benchmark_text}"),
        (103, with_secret),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*web_rows, *injected, *edge_case_rows()],
        [(1, benchmark_text)],
    )

    docs = queries.read_corpus_table(spark, data_dir, "documents")
    dropped = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, data_dir))
        assert output_df.dtypes == docs.dtypes
        removed_ids = to_multiset(docs, "doc_id") - to_multiset(output_df, "doc_id")
        dropped[name], docs = {
            i for (i,) in removed_ids if i and 100 < i < 2000
        }, output_df
    assert dropped == {
        "quality_classifier": set(range(1000, 1400, 4)),
        "near_dedup": {1001},
        "decontamination": {102},
        "secret_scan": set(),
    }
    redacted = with_secret.replace("password=kalomiren", "[REDACTED]")
    assert to_multiset(docs.filter("doc_id = 103"), "text", "n_chars") == {
        (redacted, len(redacted)): 1
    }
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert to_multiset(pieces.filter("start = 0"), "doc_id") == to_multiset(
        docs, "doc_id"
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()

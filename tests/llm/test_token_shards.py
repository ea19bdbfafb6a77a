"""Test tokenization, wavelet matrix queries against linear scans, and lossless shard round trips."""

from __future__ import annotations

from collections import Counter
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from stormgrid.llm.queries import PACKING_TOKENIZER, SHARD_TOKENIZER
from stormgrid.llm.token_shards import Shard, write_token_shards
from stormgrid.llm.tokens import (
    END_ID,
    ID_TYPE,
    Encoder,
    WordCache,
    resolve_tokenizer_path,
)
from stormgrid.llm.wavelet_matrix import WaveletMatrix
from tests.llm.corpus import edge_case_rows, documents, token_ids, tokenizer

FRAGMENTS = [
    *"aB1.,?'séİΣ字\N{COMBINING ACUTE ACCENT}\U0001f600 \t\n\r\x0b\x1c\x1f\x85\xa0",
    *map(chr, (0x1680, 0x180E, 0x2000, 0x200B, 0x2028, 0x205F, 0x3000, 0xFDD0, 0xFEFF)),
    "<|endoftext|>",
]


@cache
def word_memory(name: str) -> WordCache:
    return WordCache(tokenizer(name).to_str())


@pytest.mark.parametrize("name", [SHARD_TOKENIZER, PACKING_TOKENIZER])
@settings(max_examples=400, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)))
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert word_memory(name).by_word
    encoded = word_memory(name).encode(pa.array(texts, pa.string()))
    for text, ids in zip(texts, encoded, strict=True):
        assert np.frombuffer(ids, ID_TYPE).tolist() == token_ids(name, text)[:-1]


def test_falls_back_to_full_text_encoding_when_tokens_span_words():
    word_cache = WordCache(
        Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")])).to_str()
    )
    assert np.frombuffer(word_cache.encode(pa.array(["e e"]))[0], ID_TYPE).tolist() == [
        2,
        0,
    ]


@pytest.mark.parametrize(
    "length, vocabulary", [(1, 1), (512, 2), (3000, 37), (1537, 200_000)]
)
def test_access_rank_and_select_match_linear_scan(length, vocabulary):
    ids = np.random.default_rng(length).integers(0, vocabulary, length)
    matrix = WaveletMatrix.build(ids)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    query_ids = np.array([*ids[:20], vocabulary, 1 << 30, -1])
    for stop in (0, length // 3, length):
        assert matrix.rank(query_ids, stop).tolist() == [
            (ids[:stop] == token).sum() for token in query_ids
        ]
    for token in ids[:20].tolist():
        positions = np.flatnonzero(ids == token)
        assert (
            matrix.select(token, np.arange(len(positions))).tolist()
            == positions.tolist()
        )


def test_shards_round_trip_and_support_token_queries(spark, tmp_path, like_a_cluster):
    rows = edge_case_rows()
    encoder = Encoder(spark, resolve_tokenizer_path(SHARD_TOKENIZER))
    shards = write_token_shards(
        documents(spark, rows), encoder, str(tmp_path / "a corpus"), 100
    )
    decoded_rows = [
        (row.doc_id, row.start, tuple(np.frombuffer(row.ids, ID_TYPE).tolist()))
        for row in shards.documents().sort("start").collect()
    ]
    doc_ids, starts, doc_tokens = zip(*decoded_rows)
    expected = Counter(
        (doc_id, tuple(token_ids(SHARD_TOKENIZER, text))) for doc_id, text in rows
    )
    assert Counter(zip(doc_ids, doc_tokens)) == expected
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert list(starts) == list(accumulate(map(len, doc_tokens), initial=0))[:-1]

    corpus = [token for ids in doc_tokens for token in ids]
    window_start = len(corpus) - 1500
    window = shards.tokens_between(window_start, len(corpus) + 9).collect()
    assert sorted(window) == list(enumerate(corpus))[window_start:]
    query_ids = [END_ID, corpus[50], 50_000]
    assert dict(shards.counts(query_ids).collect()) == {
        token: corpus.count(token) for token in query_ids
    }
    expected_ends = [
        (start + len(ids) - 1, doc_id, len(ids) - 1)
        for doc_id, start, ids in decoded_rows
    ]
    assert sorted(shards.occurrences(END_ID).collect()) == expected_ends

    files = sorted(
        (tmp_path / "a corpus").glob("*.wvm"), key=lambda path: path.stat().st_size
    )
    assert len(files) == shards.manifest().count() > 3
    assert sum(path.stat().st_size for path in files) < 2 * len(corpus)
    corrupted = bytearray(files[-1].read_bytes())
    corrupted[-9] ^= 1
    with pytest.raises(zstandard.ZstdError):
        Shard.from_bytes(corrupted)


def test_handles_empty_input(spark, tmp_path):
    encoder = Encoder(spark, resolve_tokenizer_path(SHARD_TOKENIZER))
    assert (
        write_token_shards(documents(spark, []), encoder, str(tmp_path))
        .documents()
        .isEmpty()
    )

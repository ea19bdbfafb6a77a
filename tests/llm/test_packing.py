"""Test sum-of-squares placement against brute force, and packing with an exact round trip."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np

from stormgrid.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    pack_documents,
    build_padded_sequences,
)
from stormgrid.llm.queries import PACKING_TOKENIZER
from stormgrid.llm.tokens import ID_TYPE, Encoder, resolve_tokenizer_path
from tests.llm.corpus import edge_case_rows, documents, generate_text, token_ids


def make_piece(length: int) -> Piece:
    return Piece(0, 0, length, length, bytes(4 * length))


def test_best_level_minimizes_sum_of_squares():
    rng = random.Random(0)
    packer = SumOfSquaresPacker(window=20)

    def compute_placement_cost(level: int, length: int) -> int:
        counts = packer.counts.copy()
        counts[level] -= 1
        counts[level + length] += 1
        return (counts[1:-1] ** 2).sum()

    for _ in range(2000):
        length = rng.choice([2, 3, 7, 11, 11, 12, 20])
        levels = [
            level for level in range(21 - length) if level == 0 or packer.counts[level]
        ]
        expected = min(
            levels, key=lambda level: (compute_placement_cost(level, length), -level)
        )
        assert packer.best_level(length) == expected
        for window in packer.add(make_piece(length)):
            assert sum(piece.length for piece in window) == 20


def test_splits_documents_only_to_reduce_padding():
    def pack(padding: float) -> list[list[Piece]]:
        packer = SumOfSquaresPacker(100, padding)
        return [
            *(window for _ in range(50) for window in packer.add(make_piece(60))),
            *packer.close(),
        ]

    assert [len(window) for window in pack(padding=1.0)] == [1] * 50
    assert len(pack(padding=0.0)) == 30


def test_packs_every_token_exactly_once(spark):
    rows = [*edge_case_rows(), *((100 + k, generate_text(k, 7 * k)) for k in range(40))]
    encoder = Encoder(spark, resolve_tokenizer_path(PACKING_TOKENIZER))
    packed_df = pack_documents(documents(spark, rows), encoder, window=256)

    actual, sequences = Counter(), defaultdict(list)
    for row in packed_df.sort("sequence_id", "offset").collect():
        ids = np.frombuffer(row.ids, ID_TYPE).tolist()
        assert row.length == len(ids) > 0 and row.offset == len(
            sequences[row.sequence_id]
        )
        sequences[row.sequence_id] += ids
        actual.update(
            (row.doc_id, row.doc_tokens, *pair) for pair in enumerate(ids, row.start)
        )
    encoded = [(doc_id, token_ids(PACKING_TOKENIZER, text)) for doc_id, text in rows]
    assert actual == Counter(
        (i, len(ids), *pair) for i, ids in encoded for pair in enumerate(ids)
    )
    assert len(sequences) * 256 < 1.01 * actual.total()

    for row in build_padded_sequences(packed_df, 256, pad_id=7).collect():
        unpadded_ids = sequences.pop(row.sequence_id)
        assert np.frombuffer(row.ids, ID_TYPE).tolist() == unpadded_ids + [7] * (
            256 - row.n_tokens
        )
    assert not sequences


def test_empty_input_produces_no_pieces(spark):
    encoder = Encoder(spark, resolve_tokenizer_path(PACKING_TOKENIZER))
    assert pack_documents(documents(spark, []), encoder).isEmpty()

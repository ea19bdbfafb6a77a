"""Running Karp-Rabin greedy string tiling (Wise, 1993) for a pair of texts."""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

_MODULUS, _BASE = (1 << 61) - 1, 1_000_003


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


def greedy_string_tiling(
    item: Sequence[int], doc: Sequence[int | None], min_length: int
) -> list[Tile]:
    """Repeatedly mark the longest common run of unmarked tokens, down to ``min_length``.

    Ties are broken by earliest position in the item, then in the document. ``None`` in the document
    never matches. The search starts with long runs and halves the search length after each pass.
    """
    item, doc, tiles = list(item), list(doc), []
    search_length = max(len(item), min_length)
    while True:
        queue = [
            (-run.length, run)
            for run in _find_maximal_matches(item, doc, search_length)
        ]
        heapq.heapify(queue)
        while queue:
            run = heapq.heappop(queue)[1]
            unmarked_runs = list(_split_unmarked_runs(run, item, doc))
            if unmarked_runs == [run]:
                tiles.append(run)
                item[run.item_start : run.item_start + run.length] = [None] * run.length
                doc[run.doc_start : run.doc_start + run.length] = [None] * run.length
                continue
            for fragment in unmarked_runs:
                if fragment.length >= search_length:
                    heapq.heappush(queue, (-fragment.length, fragment))
        if search_length == min_length:
            return tiles
        search_length = max(search_length // 2, min_length)


def _karp_rabin_hashes(
    tokens: list[int | None], width: int
) -> Iterator[tuple[int, int]]:
    """Yield the start offset and Karp-Rabin hash of every window with no marked tokens."""
    base_power = pow(_BASE, width, _MODULUS)
    rolling_hash = 0
    length = 0
    for pos, token in enumerate(tokens):
        if token is None:
            rolling_hash = length = 0
            continue
        length += 1
        outgoing_term = tokens[pos - width] * base_power if length > width else 0
        rolling_hash = (rolling_hash * _BASE + token - outgoing_term) % _MODULUS
        if length >= width:
            yield pos - width + 1, rolling_hash


def _find_maximal_matches(item: list, doc: list, search_length: int) -> Iterator[Tile]:
    """Yield maximal common runs of at least ``search_length`` unmarked tokens."""
    starts_by_hash = defaultdict(list)
    for start, window_hash in _karp_rabin_hashes(item, search_length):
        starts_by_hash[window_hash].append(start)
    if not starts_by_hash:
        return

    def is_match(i: int, j: int) -> bool:
        return (
            0 <= i < len(item)
            and 0 <= j < len(doc)
            and item[i] == doc[j]
            and doc[j] is not None
        )

    for j, window_hash in _karp_rabin_hashes(doc, search_length):
        for i in starts_by_hash.get(window_hash, ()):
            if is_match(i - 1, j - 1):
                continue
            length = 0
            while is_match(i + length, j + length):
                length += 1
            if length >= search_length:
                yield Tile(i, j, length)


def _split_unmarked_runs(run: Tile, item: list, doc: list) -> Iterator[Tile]:
    def is_unmarked(offset: int) -> bool:
        return (
            item[run.item_start + offset] is not None
            and doc[run.doc_start + offset] is not None
        )

    for unmarked, group in groupby(range(run.length), is_unmarked):
        if unmarked:
            offsets = list(group)
            yield Tile(
                run.item_start + offsets[0], run.doc_start + offsets[0], len(offsets)
            )

"""The keyword scan against searching whole texts. Every credential here is made up for the test."""

from __future__ import annotations

import hashlib
import re
import string
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stormgrid.llm.secret_scan import (
    BASE_RULES,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.corpus import to_multiset, edge_case_rows, documents

FRAGMENTS = [
    *(
        "password",
        "PassWd",
        "secret",
        "TOKEN",
        "toKen",
        "api_key",
        "apiKey",
        "p1ssword",
    ),
    *("AKIA", "akia", "ABCDEFGH12", "0123456789ab", "abcdefabcdef", "short"),
    *"=:\"' \né\U0001f600-",
]
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"


def encode_base_n(number: int, alphabet: str, width: int) -> str:
    base = len(alphabet)
    return "".join(
        alphabet[number // base**place % base] for place in reversed(range(width))
    )


def make_fake_tokens() -> dict[str, str]:
    body = "MadeUp" * 5
    base62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
    body_with_checksum = body + encode_base_n(zlib.crc32(body.encode()), base62, 6)
    grafana_body = f"glsa_{body}xx"
    wallet = bytes.fromhex("0488ade4") + bytes(74)
    wallet += hashlib.sha256(hashlib.sha256(wallet).digest()).digest()[:4]
    return {
        "github": f"ghp_{body_with_checksum}",
        "npm": f"npm_{body_with_checksum}",
        "grafana": f"{grafana_body}_{zlib.crc32(grafana_body.encode()).to_bytes(4, 'little').hex()}",
        "wallet": encode_base_n(int.from_bytes(wallet), BASE58, 111),
        # Dummy key whose 32 bytes are all ASCII "B".
        "age": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
    }


def reference_scan(text: str) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), rule_index, rule.kind, match.end())
        for rule_index, rule in enumerate(BASE_RULES)
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if rule.is_valid(match)
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_keyword_prefilter_matches_full_scan(text):
    assert SecretScanner().spans(text) == reference_scan(text)


def test_rejected_short_match_still_consumes_input():
    assert SecretScanner().spans("token=token: abcdefgh") == []
    assert SecretScanner().spans("\U0001f600 Token' : 'abcdef'") == [("assign", 2, 18)]


@pytest.mark.parametrize("kind, token", make_fake_tokens().items())
def test_token_detection_requires_valid_checksum(kind, token):
    assert SecretScanner().spans(f"é {token}.") == [(kind, 2, 2 + len(token))]
    assert SecretScanner().spans(f"é {token[:20]}7{token[21:]}.") == []


def test_finds_and_redacts_secrets_without_changing_other_text(spark):
    suffix = f" \U0001f600 password={'a1' * 20}x, AKIA{'Z' * 16}{'f' * 24} end"
    clean_rows = edge_case_rows()
    prefix = "word " * 300_000
    docs = documents(spark, [*clean_rows, (77, prefix + suffix)])
    findings = [
        (row.doc_id, span.kind)
        for row in find_secrets(docs).collect()
        for span in row.spans
    ]
    assert findings == [(77, "assign"), (77, "hex"), (77, "access"), (77, "hex")]
    expected_df = documents(
        spark, [*clean_rows, (77, prefix + " \U0001f600 #, ## end")]
    )
    assert to_multiset(redact_secrets(docs, "#")) == to_multiset(expected_df)


def test_handles_empty_input(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
    assert redact_secrets(documents(spark, [])).isEmpty()


def test_redacts_all_secrets_in_large_document(spark):
    # Fake digests. Copying the whole text for each match would take minutes.
    lines = range(100_000)
    text = "".join(f"é{line} {line:032x}\n" for line in lines)
    [row] = redact_secrets(documents(spark, [(1, text)]), mask="*").collect()
    assert row["text"].splitlines() == [f"é{line} *" for line in lines]

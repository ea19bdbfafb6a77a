"""Secret detection using a keyword prefilter, regex matching at each hit and checksum checks."""

from __future__ import annotations

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, inline, isnotnull, struct, when

from stormgrid.llm.batches import slice_by_bytes, to_python_strings

MASK = "[REDACTED]"

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

# Standard encoding alphabets, and the generator of the Bech32 checksum (BIP 173).
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = 0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3

# Keywords are matched against a lowercased copy of the text with every hex digit mapped to "0".
# Long hex strings have no keyword of their own, so this lets them match as a run of zeros.
_FOLD_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"123456789abcdef", b"0" * 15))
)


def _decode_base_n(digits: str, alphabet: str) -> int:
    value = 0
    for digit in digits:
        value = value * len(alphabet) + alphabet.index(digit)
    return value


def _has_base62_crc(match: re.Match) -> bool:
    return zlib.crc32(match[1].encode()) == _decode_base_n(match[2], _BASE62)


def _has_hex_crc(match: re.Match) -> bool:
    return zlib.crc32(match[1].encode()).to_bytes(4, "little").hex() == match[2]


def _has_base58_checksum(match: re.Match) -> bool:
    decoded = _decode_base_n(match[0], _BASE58).to_bytes(82)
    return (
        hashlib.sha256(hashlib.sha256(decoded[:-4]).digest()).digest()[:4]
        == decoded[-4:]
    )


def _has_bech32_checksum(match: re.Match) -> bool:
    prefix = match[1].lower().encode()
    data = match[2].lower()
    values = [
        *(c >> 5 for c in prefix),
        0,
        *(c & 31 for c in prefix),
        *map(_BECH32.index, data),
    ]
    remainder = 1
    for value in values:
        top_bits = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (top_bits >> bit & 1)
    return remainder == 1


class SecretRule(NamedTuple):
    """Rule for one kind of secret. Every valid match of ``pattern`` must start with a keyword."""

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool]


BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    SecretRule("access", ("AKIA",), "AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20),
    SecretRule("hex", ("0" * 24,), "[0-9a-f]+", lambda match: len(match[0]) >= 24),
)

# Published token formats with a checksum that distinguishes real tokens from placeholders.
CHECKSUM_RULES = (
    SecretRule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"\bgh[pousr]_([0-9A-Za-z]{30})([0-9A-Za-z]{6})\b",
        _has_base62_crc,
    ),
    SecretRule(
        "npm", ("npm_",), r"\bnpm_([0-9A-Za-z]{30})([0-9A-Za-z]{6})\b", _has_base62_crc
    ),
    SecretRule(
        "grafana", ("glsa_",), r"\b(glsa_[0-9A-Za-z]{32})_([0-9a-f]{8})\b", _has_hex_crc
    ),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        rf"\b[xyz]prv[{_BASE58}]{{107}}\b",
        _has_base58_checksum,
    ),
    SecretRule(
        "age",
        ("AGE-SECRET-KEY-1",),
        rf"(AGE-SECRET-KEY-)1([{_BECH32.upper()}]{{58}})\b",
        _has_bech32_checksum,
    ),
)

RULES = BASE_RULES + CHECKSUM_RULES


class SecretScanner:
    """Scanner that matches the keywords of all rules with a single Aho-Corasick automaton."""

    def __init__(self, rules: tuple[SecretRule, ...] = RULES) -> None:
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._keywords = ahocorasick.Automaton()
        for rule_id, rule in enumerate(rules):
            for keyword in map(_fold_to_ascii, rule.keywords):
                existing_entries = self._keywords.get(keyword, ())
                self._keywords.add_word(
                    keyword, (*existing_entries, (rule_id, len(keyword)))
                )
        self._keywords.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        """Return ``(kind, start, end)`` for each secret, sorted by start and then rule order."""
        findings, scanned_to = [], [0] * len(self._rules)
        for last_pos, hits in self._keywords.iter(_fold_to_ascii(text)):
            for rule_id, length in hits:
                start = last_pos + 1 - length
                match = start >= scanned_to[rule_id] and self._patterns[rule_id].match(
                    text, start
                )
                if match:
                    scanned_to[rule_id] = match.end()
                    if self._rules[rule_id].is_valid(match):
                        findings.append((start, rule_id, match.end()))
        return [
            (self._rules[rule_id].kind, start, end)
            for start, rule_id, end in sorted(findings)
        ]

    def masked(self, text: str, mask: str = MASK) -> str | None:
        """Return the redacted text, or None if it has no secrets. Overlaps share one mask."""
        segments, redacted_end = [], 0
        for _, start, end in self.spans(text):
            if start >= redacted_end:
                segments.append(text[redacted_end:start])
            redacted_end = max(redacted_end, end)
        return mask.join([*segments, text[redacted_end:]]) if segments else None


def secret_spans(text: Column | str, rules: tuple[SecretRule, ...] = RULES) -> Column:
    """Return an array column with the ``kind``, ``start`` and ``end`` of each secret.

    Offsets are zero-based code point positions, and ``end`` is exclusive. Matches of one kind are
    leftmost and non-overlapping. A match that fails validation is dropped, and scanning resumes
    after it. Matches of different kinds may overlap. A null or empty text has no spans.
    """

    @arrow_udf("array<struct<kind: string, start: long, end: long>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(rules)
        for texts in batches:
            yield pa.array([scanner.spans(text) for text in _each(texts)], _SPANS_TYPE)

    return scan(text)


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each full ``text``, keeping duplicates and null ids."""
    return docs.select("doc_id", secret_spans("text", rules).alias("spans"))


def redact_secrets(
    docs: DataFrame,
    mask: str = MASK,
    rules: tuple[SecretRule, ...] = RULES,
    length_column: str | None = None,
) -> DataFrame:
    """Replace secrets in ``text`` with ``mask``, preserving all rows and columns.

    Overlapping secrets share one mask. If given, ``length_column`` is updated to the length of the
    redacted text. Rows with no secrets or a null text are unchanged. Each text is copied once,
    regardless of how many secrets it contains.
    """

    @arrow_udf("string")
    def redact(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(rules)
        for texts in batches:
            yield pa.array(
                [scanner.masked(text, mask) for text in _each(texts)], pa.string()
            )

    scanned_df = docs.select(struct("*").alias("doc"), redact("text").alias("masked"))
    redacted_doc = col("doc").withField("text", col("masked"))
    if length_column:
        length = F.length("masked").cast(docs.schema[length_column].dataType)
        redacted_doc = redacted_doc.withField(length_column, length)
    output_doc = when(isnotnull("masked"), redacted_doc).otherwise(col("doc"))
    return scanned_df.select(inline(array(output_doc)))


def _each(texts: pa.Array) -> Iterator[str]:
    return (
        text
        for chunk in slice_by_bytes(texts)
        for text in to_python_strings(texts[chunk])
    )


def _fold_to_ascii(text: str) -> str:
    """Normalise text to one ASCII character per code point, so that offsets are preserved."""
    return text.encode("ascii", "replace").translate(_FOLD_TABLE).decode("ascii")

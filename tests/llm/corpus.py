"""Small synthetic corpora and plain Python reference implementations for operator tests."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from stormgrid.llm.tokens import END_ID, resolve_tokenizer_path

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row doc lot score spans shard slot place part node words held_out _salt origin".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ren tu sa vel or in the ub és".split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate synthetic text in which word 4-grams are unlikely to repeat."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, and duplicate rows, IDs and texts."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, generate_text("long", 200_000)),
        (5, generate_text("twice", 40)),
        (5, generate_text("twice", 40)),
        (6, generate_text("one of two", 30)),
        (6, generate_text("other of two", 35)),
        (None, generate_text("no id", 25)),
        (None, None),
        (-7, "One"),
        (2**62, "ÉCOLE école \U0001f600 a\xa0b \x00 \x1c İ\nline\n\nline"),
        (9, generate_text("twice", 40)),
        (10, "again " * 700),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    num_partitions: int = 2,
    add_conflicting: bool = True,
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, optionally with ``CONFLICTING_COLUMNS``."""
    docs_df = spark.createDataFrame(list(rows), "doc_id long, text string").coalesce(
        num_partitions
    )
    return docs_df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS if add_conflicting}
    )


def split_words(text: str | None, lower: bool = True) -> list[str]:
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_LOWER if lower else {}))


def to_multiset(rows: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, rows.select(*columns or rows.columns).collect()))


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def token_ids(name: str, text: str | None) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, END_ID]

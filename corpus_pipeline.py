"""Five-stage ``stormgrid.llm`` pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last preserve their input columns. Null, empty, long and duplicate rows are handled as
documented by each stage's operator, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormgrid.llm.decontamination import drop_contaminated
from stormgrid.llm.near_duplicates import drop_near_duplicates
from stormgrid.llm.quality_classifier import drop_low_quality
from stormgrid.llm.queries import (
    train_corpus_quality_model,
    read_corpus_table,
    build_training_pieces,
)
from stormgrid.llm.secret_scan import redact_secrets
from stormgrid.llm.tables import StagedTable, limit_arrow_batch_size

# Executor heaps are fully grown by the last stage, so packing uses a small cache to save memory
# at the cost of speed.
_WORD_CACHE_BYTES = 2 << 20


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the trusted documents."""
    return drop_low_quality(
        limit_arrow_batch_size(docs), train_corpus_quality_model(spark, docs, sf_dir)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% overlap of five-word shingles)."""
    return drop_near_duplicates(limit_arrow_batch_size(docs))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return drop_contaminated(limit_arrow_batch_size(docs), benchmark)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` if present. No documents are dropped."""
    length_column = "n_chars" if "n_chars" in docs.columns else None
    return redact_secrets(limit_arrow_batch_size(docs), length_column=length_column)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each piece with its position and token IDs."""
    return build_training_pieces(
        limit_arrow_batch_size(docs), remembered_bytes=_WORD_CACHE_BYTES
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet for the next to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_table = None
    for _, stage in STAGES:
        staged_table = StagedTable.write(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.discard()
        docs = staged_table.rows
        previous_table = staged_table
    return docs

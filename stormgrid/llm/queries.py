"""Queries that run each operator on the full tables in a data directory, with production settings.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages``, each stored as
``<name>.parquet``. For operators that return token ids or texts in bulk, the query reports their
sizes and checksums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    transform,
)

from stormgrid.llm import quality_classifier
from stormgrid.llm.decontamination import find_contamination
from stormgrid.llm.main_text import (
    extract_main_text,
    label_by_markup,
    train_content_model,
)
from stormgrid.llm.near_duplicates import SimilarityConfig, cluster_near_duplicates
from stormgrid.llm.packing import pack_documents
from stormgrid.llm.pitman_yor import score_documents
from stormgrid.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from stormgrid.llm.quality_rules import apply_quality_rules, fit_likelihood_ratio
from stormgrid.llm.secret_scan import BASE_RULES, find_secrets
from stormgrid.llm.sharding import shuffle_into_shards
from stormgrid.llm.tables import text_or_empty, sample_trusted_documents
from stormgrid.llm.token_shards import write_token_shards
from stormgrid.llm.tokens import (
    ID_TYPE,
    WORD_CACHE_BYTES,
    Encoder,
    resolve_tokenizer_path,
)
from stormgrid.session import new_folder, ensure_parallelism

SHARD_TOKENIZER = "byte_bpe_50k.json"
PACKING_TOKENIZER = "word_bpe_49k.json"

NUM_SHARDS = 40

# Storage overhead per document, excluding its text.
RECORD_OVERHEAD_BYTES = 16

# Maximum number of labelled documents in the target sample for the quality rules.
TARGET_DOCUMENTS = 20_000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Pitman-Yor model trained on six of seven folds."""
    return score_documents(_read_documents(spark, data_dir), _in_fold(2, of=7))


def token_shard_digests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as wavelet-matrix shards, then read back and checksum every document."""
    encoder = Encoder(spark, resolve_tokenizer_path(SHARD_TOKENIZER, tokenizer_dir))
    docs = read_corpus_table(spark, data_dir, "documents")
    shards = write_token_shards(docs, encoder, out_dir or new_folder(spark, "tokens"))
    n_tokens = (length("ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens")
    return shards.documents().select(
        "doc_id", "start", n_tokens, crc32("ids").alias("ids_crc32")
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a model trained on pages that have article markup."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted_df = extract_main_text(
        ensure_parallelism(pages), train_content_model(label_by_markup(pages))
    )
    return extracted_df.drop("html").withColumn("n_chars", length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the item with highest coverage."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    best_match = get("leaks", 0)
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        coalesce(best_match["coverage"], lit(0.0)).alias("coverage"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out a third of the labels from training."""
    model = train_corpus_quality_model(
        spark, read_corpus_table(spark, data_dir, "documents"), data_dir
    )
    scored_df = score_quality(_read_documents(spark, data_dir), model)
    return scored_df.select(
        "doc_id", _is_test_label().alias("held_out"), "score", "predicted"
    )


def train_corpus_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train with the training split's good documents as positives and all docs as unlabelled."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_test_label())
    trusted = sample_trusted_documents(docs, labels, quality_classifier.SAMPLE_SIZE)
    return train_quality_model(trusted, docs)


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into shards whose row counts differ by at most one."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    text_bytes = text_or_empty("row.text").cast("binary")
    return shuffle_into_shards(docs, NUM_SHARDS).select(
        "row.doc_id",
        (length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document on count-based rules and its similarity to those labelled good."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    target = sample_trusted_documents(docs, labels, TARGET_DOCUMENTS)
    return apply_quality_rules(docs, fit_likelihood_ratio(target, docs))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the position of each piece."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return build_training_pieces(docs, tokenizer_dir).drop("ids")


def build_training_pieces(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    remembered_bytes: int = WORD_CACHE_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, returning each piece with its ``ids`` and their checksum."""
    path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    encoder = Encoder(docs.sparkSession, path, remembered_bytes=remembered_bytes)
    checksum = crc32("ids").alias("ids_crc32")
    return pack_documents(docs, encoder).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents that share at least 80% of their four-word shingles."""
    return cluster_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in every document, with counts and a digest of ``BASE_RULES`` matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds],
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether ``crc32(doc_id) % of`` equals ``fold``. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _is_test_label() -> Column:
    return _in_fold(1, of=3)

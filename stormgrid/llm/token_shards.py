"""Store a tokenized corpus as compressed wavelet matrices, searchable without a separate index.

Each shard is one file: ``HEADER`` followed by a checksummed Zstandard frame. The frame holds the
bit planes and, for each document, its id, its token count (both little-endian 64-bit) and a flag
byte that is 1 if the id is null. The Parquet table ``manifest`` lists the files and their corpus
offsets. It is written last, so orphaned files from lost executors are never read.
"""

from __future__ import annotations

import json
import re
import struct
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import accumulate
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, spark_partition_id

from stormgrid.llm.batches import split_batches
from stormgrid.llm.tables import range_partition_by_id, materialize
from stormgrid.llm.tokens import ENCODING_BYTES, ID_TYPE, Encoder
from stormgrid.llm.wavelet_matrix import WaveletMatrix, plane_bytes
from stormgrid.session import task_count
from stormgrid.sources.files import resolve_filesystem

TOKENS_PER_SHARD = 1 << 21

# Header fields: magic bytes, plane count, token count and document count.
HEADER, MAGIC = "<4sIQQ", b"WVM1"


class Shard(NamedTuple):
    """A contiguous range of complete tokenized documents."""

    matrix: WaveletMatrix
    doc_ids: pa.Array
    lengths: np.ndarray

    def to_bytes(self) -> bytes:
        sizes = self.matrix.depth, self.matrix.length, len(self.lengths)
        header = struct.pack(HEADER, MAGIC, *sizes)
        sections = (
            self.matrix.packed,
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.lengths.astype("<i8"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
        )
        compressor = zstandard.ZstdCompressor(level=1, write_checksum=True)
        return header + compressor.compress(
            b"".join(section.tobytes() for section in sections)
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Shard:
        magic, depth, num_tokens, num_docs = struct.unpack_from(HEADER, data)
        if magic != MAGIC:
            raise ValueError("not a token shard")
        body = np.frombuffer(
            zstandard.decompress(data[struct.calcsize(HEADER) :]), np.uint8
        )
        section_ends = accumulate(
            [depth * plane_bytes(num_tokens), 8 * num_docs, 8 * num_docs]
        )
        planes, doc_ids, lengths, is_null = np.split(body, list(section_ends))
        return cls(
            WaveletMatrix(planes.reshape(depth, -1), num_tokens),
            pa.array(doc_ids.view("<i8"), mask=is_null.view(bool)),
            lengths.view("<i8"),
        )

    def offsets(self) -> np.ndarray:
        """Return each document's start offset, followed by the end offset of the last one."""
        return np.concatenate([[0], np.cumsum(self.lengths)])


class TokenShards(NamedTuple):
    """Reader for a directory of shards. Positions are zero-based token offsets in the corpus."""

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return one row per shard: ``file``, ``start``, ``n_tokens``, ``n_docs``, ``n_bytes``."""
        return self.spark.read.parquet(f"{self.folder}/manifest")

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` and ``ids`` (little-endian uint32)."""

        def decode_documents(shard: Shard, shard_start: int) -> dict:
            ids = shard.matrix.decode().astype(ID_TYPE)
            offsets = shard.offsets()
            documents = [
                document.tobytes() for document in np.split(ids, offsets[1:-1])
            ]
            return {
                "doc_id": shard.doc_ids,
                "start": shard_start + offsets[:-1],
                "ids": documents,
            }

        return self._visit(
            self.manifest(), decode_documents, "doc_id long, start long, ids binary"
        )

    def tokens_between(self, start: int, stop: int) -> DataFrame:
        """Return ``position`` and ``token_id`` for [start, stop), reading only shards in range."""

        def read_range(shard: Shard, shard_start: int) -> dict:
            positions = np.arange(
                max(start - shard_start, 0),
                min(stop - shard_start, shard.matrix.length),
            )
            return {
                "position": shard_start + positions,
                "token_id": shard.matrix.access(positions),
            }

        overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
        return self._visit(
            self.manifest().filter(overlaps), read_range, "position long, token_id long"
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the count ``n`` of each ``token_id``, using two rank queries per plane and shard."""
        unique_ids = np.unique(np.array(token_ids, dtype=np.int64))

        def count_tokens(shard: Shard, shard_start: int) -> dict:
            return {
                "token_id": unique_ids,
                "n": shard.matrix.rank(unique_ids, shard.matrix.length),
            }

        shard_counts = self._visit(
            self.manifest(), count_tokens, "token_id long, n long"
        )
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("n"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return each ``position`` of a token, with its ``doc_id`` and in-document ``offset``."""

        def find_occurrences(shard: Shard, shard_start: int) -> dict:
            (count,) = shard.matrix.rank(np.array([token_id]), shard.matrix.length)
            positions = shard.matrix.select(token_id, np.arange(count))
            doc_offsets = shard.offsets()
            doc_indices = np.searchsorted(doc_offsets, positions, side="right") - 1
            doc_ids = shard.doc_ids.take(doc_indices)
            token_offsets = positions - doc_offsets[doc_indices]
            return {
                "position": shard_start + positions,
                "doc_id": doc_ids,
                "offset": token_offsets,
            }

        return self._visit(
            self.manifest(), find_occurrences, "position long, doc_id long, offset long"
        )

    def _visit(
        self,
        manifest_df: DataFrame,
        shard_fn: Callable[[Shard, int], dict],
        schema: str,
    ) -> DataFrame:
        folder = self.folder

        def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, root = resolve_filesystem(folder)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with fs.open_input_stream(f"{root}/{entry['file']}") as source:
                    shard = Shard.from_bytes(source.read())
                yield pa.record_batch(shard_fn(shard, entry["start"]))

        files_df = manifest_df.select("file", "start").repartition(
            task_count(self.spark)
        )
        return files_df.mapInArrow(map_shards, schema)


def write_token_shards(
    docs: DataFrame,
    encoder: Encoder,
    folder: str,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> TokenShards:
    """Tokenize ``text`` and write the token ids to a new ``folder`` in ascending ``doc_id`` order.

    Executors write the files directly, so the folder must be on shared storage that pyarrow can
    open. Documents are never split across shards, regardless of length. Null or empty text encodes
    to just the EOS token. Rows with duplicate ids are all written, ordered by text hash, and null
    ids sort last. Empty input produces an empty manifest.
    """
    folder = folder if re.match(r"\w+:/", folder) else str(Path(folder).absolute())

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_filesystem(folder)
        fs.create_dir(root)
        for shard_index, shard in enumerate(
            _build_shards(batches, encoder, tokens_per_shard)
        ):
            filename = f"{uuid.uuid4().hex}.wvm"
            data = shard.to_bytes()
            with fs.open_output_stream(f"{root}/{filename}") as sink:
                sink.write(data)
            counts = {"n_tokens": shard.matrix.length, "n_docs": len(shard.lengths)}
            entry = {
                "number": shard_index,
                "file": filename,
                **counts,
                "n_bytes": len(data),
            }
            yield pa.RecordBatch.from_pylist([entry])

    shards_df = range_partition_by_id(docs.select("doc_id", "text")).mapInArrow(
        write_partition,
        "number long, file string, n_tokens long, n_docs long, n_bytes long",
    )
    entries_df = materialize(shards_df.withColumn("task", spark_partition_id()))
    _with_start_offsets(entries_df).write.parquet(f"{folder}/manifest")
    return TokenShards(docs.sparkSession, folder)


def _build_shards(
    batches: Iterable[pa.RecordBatch], encoder: Encoder, tokens_per_shard: int
) -> Iterator[Shard]:
    def build_shard() -> Shard:
        matrix = WaveletMatrix.build(np.frombuffer(token_buffer, ID_TYPE))
        return Shard(matrix, pa.array(doc_ids, pa.int64()), np.array(lengths))

    doc_ids, lengths, token_buffer = [], [], bytearray()
    for batch in split_batches(batches, ENCODING_BYTES):
        encoded_docs = encoder.encode(batch["text"])
        for doc_id, encoded in zip(batch["doc_id"].to_pylist(), encoded_docs):
            doc_ids.append(doc_id)
            lengths.append(len(encoded) // ID_TYPE.itemsize)
            token_buffer += encoded
            if len(token_buffer) >= tokens_per_shard * ID_TYPE.itemsize:
                yield build_shard()
                doc_ids, lengths, token_buffer = [], [], bytearray()
    if doc_ids:
        yield build_shard()


def _with_start_offsets(entries_df: DataFrame) -> DataFrame:
    """Add each shard's ``start`` token offset, collecting only one total per write task."""
    task_totals = dict(entries_df.groupBy("task").sum("n_tokens").collect())
    task_offsets = accumulate(
        (task_totals.get(task, 0) for task in range(max(task_totals, default=0))),
        initial=0,
    )
    task_offset = from_json(lit(json.dumps(list(task_offsets))), "array<long>")[
        col("task")
    ]
    running_total = F.sum("n_tokens").over(Window.partitionBy("task").orderBy("number"))
    return entries_df.withColumn(
        "start", task_offset + running_total - col("n_tokens")
    ).drop("task", "number")

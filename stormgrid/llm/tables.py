"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_get,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)

from stormgrid.session import new_folder, temporary_settings

# Once a table is written, its upstream shuffle files are safe to delete.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 6 << 20

# Number of salts per group. Each salt takes one bit of a 64-bit mask.
_NUM_SALTS = 64

_SAMPLE_HASH_RANGE = 1 << 53

# Materializes a DataFrame to shared storage and returns a DataFrame that reads it back.
StagingFn = Callable[[DataFrame], DataFrame]


class StagedTable(NamedTuple):
    """A table in a new directory under ``spark.checkpoint.dir``, so it survives executor loss."""

    rows: DataFrame
    folder: str

    @classmethod
    def write(cls, rows: DataFrame) -> StagedTable:
        spark = rows.sparkSession
        folder = new_folder(spark, "corpus")
        with temporary_settings(spark, _SHUFFLE_CLEANUP_CONF):
            # Rows may be megabytes wide, so check page and row group sizes after every row.
            options = {
                "parquet.page.size.row.check.min": 1,
                "parquet.block.size": 32 << 20,
            }
            rows.write.options(**options).parquet(folder)
        return cls(spark.read.schema(rows.schema).parquet(folder), folder)

    def discard(self) -> None:
        """Delete the staging directory. Call only after all derived tables have been written."""
        sc = self.rows.sparkSession.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up the upstream shuffle files."""
    return StagedTable.write(rows).rows


@contextmanager
def working_tables() -> Iterator[StagingFn]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits.

    Any derived DataFrame that is needed afterwards must be materialized before exiting.
    """
    with ExitStack() as cleanup_stack:

        def stage(rows: DataFrame) -> DataFrame:
            table = StagedTable.write(rows)
            cleanup_stack.callback(table.discard)
            return table.rows

        yield stage


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to a few megabytes and return ``docs`` unchanged.

    A default-sized batch is held twice in off-heap memory. The config is read at execution time, so
    it is not restored. A value already set on the session is left as is.
    """
    if docs.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return docs


def text_or_empty(column: Column | str = "text") -> Column:
    return coalesce(column, lit(""))


def range_partition_by_id(docs: DataFrame) -> DataFrame:
    """Range-partition and sort by ``doc_id``, nulls last. Even heavily duplicated rows are split."""
    sort_keys = asc_nulls_last("doc.doc_id"), xxhash64("doc.text")
    nested_df = docs.select(
        struct("*").alias("doc"), spark_partition_id().alias("origin")
    )
    return (
        nested_df.repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc.*")
    )


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return each document as a ``doc`` struct with a unique ``row`` key in ``doc_id`` order.

    If the ids are unique and non-null they are used as the key, which avoids shuffling the text.
    """
    row_count, distinct_id_count = docs.agg(
        count("*"), count_distinct("doc_id")
    ).first()
    doc_struct = struct("*").alias("doc")
    if row_count == distinct_id_count:
        return docs.select(col("doc_id").cast("long").alias("row"), doc_struct)
    return materialize(
        range_partition_by_id(docs).select(
            monotonically_increasing_id().alias("row"), doc_struct
        )
    )


def with_group_aggregates(
    rows: DataFrame, key: str, salt_by: str, where: str = "true", **aggregates: Column
) -> DataFrame:
    """Join each row to the ``aggregates`` of its non-null ``key``, for groups matching ``where``.

    Unlike a window, this avoids shuffling a whole group to one partition. Rows are salted by
    ``salt_by``, and a group's aggregates are replicated only to the salts it uses, so small groups
    add no overhead.
    """
    salted_df = rows.withColumn("_salt", pmod(F.hash(salt_by), lit(_NUM_SALTS)))
    aggregated_df = salted_df.groupBy(key).agg(
        F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts"),
        *[expr.alias(name) for name, expr in aggregates.items()],
    )
    all_salts = sequence(lit(0), lit(_NUM_SALTS - 1))
    used_salts = F.filter(all_salts, lambda salt: bit_get("_salts", salt) == 1)
    replicated_df = aggregated_df.filter(where).withColumn("_salt", explode(used_salts))
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt", "_salts")


def sample_hash(column: str) -> Column:
    return pmod(xxhash64(column), lit(_SAMPLE_HASH_RANGE))


def sample_by_hash(rows: DataFrame, column: str, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` rows by a hash of ``column``, adding the hash as ``lot``.

    Duplicates share a hash. For a strict size limit, take the distinct rows with the lowest hashes.
    """
    threshold = _SAMPLE_HASH_RANGE * sample_size // max(rows.count(), sample_size)
    return rows.withColumn("lot", sample_hash(column)).filter(col("lot") < threshold)


def sample_trusted_documents(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return the documents for up to ``sample_size`` ids with ``quality`` 1, sampled by id hash."""
    trusted_ids = labels.filter(col("quality") == 1).select("doc_id").distinct()
    sampled_ids = trusted_ids.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_size)
    return docs.select("doc_id", "text").join(
        broadcast(sampled_ids), "doc_id", "left_semi"
    )

"""Helpers for reading a landing directory as a stream and running streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stormgrid.schemas import Table
from stormgrid.session import scratch_table, temporary_settings
from stormgrid.sources.store import TableVersion
from stormgrid.sources.warehouse import Warehouse

# By default Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"

# Late rows are never dropped, so state is unbounded. RocksDB keeps it on disk instead of the heap,
# and changelog checkpointing saves only each micro-batch's changes.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream ``<name>.parquet`` from ``data_dir`` using the table's declared schema."""
    reader = spark.readStream.schema(table.schema).option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A glob pattern lets the path match either a single file or a directory.
    return reader.parquet(f"{data_dir}/{{{table.name}.parquet}}")


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on an integer ``key`` across all micro-batches.

    Spark shuffles streaming rows before dropping duplicates, so a heavily duplicated key would
    skew one task. Deduplicating locally before the shuffle avoids this.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def run_foreach_batch(
    rows: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame], object],
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Run a streaming query that calls ``process_batch`` on each micro-batch.

    The callback must be idempotent, because the last batch can be replayed after a restart.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        rows.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.progress_folder(name))
        .foreachBatch(lambda batch, _: process_batch(batch))
        .trigger(**trigger)
    )
    with temporary_settings(rows.sparkSession, _ROCKSDB_STATE_CONF):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def materialize_aggregate(
    aggregate: DataFrame,
    warehouse: Warehouse,
    name: str,
    upsert: Callable[[DataFrame], None],
    every: str | None = None,
) -> DataFrame:
    """Materialize a streaming aggregate into the table ``name`` and return that table.

    ``upsert`` receives only the groups updated by each micro-batch and must commit the table.
    """
    store = warehouse.tables
    run_foreach_batch(
        aggregate,
        warehouse,
        name,
        lambda batch: upsert(scratch_table(batch)),
        every,
        "update",
    )
    if store.version(name) is None:
        upsert(store.load(TableVersion([], aggregate.schema)))
    return store.read(name)

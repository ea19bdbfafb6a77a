"""Warehouse layout and table readers. Public outputs are stored separately from private data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from stormgrid.schemas import BOX, BBOX_COLUMN, SYNC_LOG, Table
from stormgrid.session import new_folder
from stormgrid.sources.store import TableStore, TableVersion


class Warehouse:
    """All job outputs under one root, which defaults to a new shared directory.

    Only ``<root>/public`` is meant for the public tier, so a single grant on that directory
    controls access. Its ``layers`` store contains only the two public layers.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or new_folder(spark, "warehouse")).rstrip("/")
        self.tables = TableStore(spark, f"{self.root}/private/tables")
        self.inbox = TableStore(spark, f"{self.root}/private/inbox")
        self.exports = TableStore(spark, f"{self.root}/private/exports")
        self.public_layers = TableStore(spark, f"{self.root}/public/layers")
        self.public_exports = TableStore(spark, f"{self.root}/public/exports")
        self.public_tiles = TableStore(spark, f"{self.root}/public/tiles")

    def window_exports(self, bbox: Iterable[float]) -> TableStore:
        """Return the export store for a bounding box, separate from the full-layer exports."""
        bbox_key = "_".join(repr(float(coord)) for coord in bbox)
        return TableStore(self.spark, f"{self.root}/public/windows/box_{bbox_key}")

    def read(self, table: Table) -> DataFrame:
        """Read a private table's declared columns, excluding internal metadata columns."""
        return self.tables.read(table.name).select(*table.columns)

    def stores(self) -> list[TableStore]:
        """Return all stores that use commits, including the bounding box export stores."""
        bbox_dirs = TableStore(self.spark, f"{self.root}/public/windows").subfolders()
        public = self.public_layers, self.public_exports, self.public_tiles
        return [
            self.tables,
            self.exports,
            *public,
            *(TableStore(self.spark, path) for path in bbox_dirs),
        ]

    def unused_folders(self) -> list[str]:
        """List directories of superseded or uncommitted versions for a retention policy to expire."""
        return [folder for store in self.stores() for folder in store.unused_folders()]

    def progress_folder(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/private/progress/{stream_name}"

    def start_from(self, data_dir: str, *tables: Table) -> Warehouse:
        """Register missing tables from ``data_dir`` without copying their data.

        An existing sync log is also registered, to preserve the run history.
        """
        existing = self.tables.versions()
        missing = [table for table in (*tables, SYNC_LOG) if table.name not in existing]
        source_versions = {
            table.name: locate_table(self.spark, data_dir, table) for table in missing
        }
        if SYNC_LOG in missing and not self.tables.is_readable(
            source_versions[SYNC_LOG.name]
        ):
            del source_versions[SYNC_LOG.name]
        if source_versions:
            self.tables.commit(source_versions)
        return self


def locate_table(spark: SparkSession, data_dir: str, table: Table) -> TableVersion:
    """Find a table in ``data_dir``: a warehouse, or a directory containing ``<name>.parquet``."""
    version = Warehouse(spark, data_dir).tables.version(table.name)
    if version:
        return TableVersion(version.paths, table.schema)
    return TableVersion(
        [f"{TableStore(spark, str(data_dir)).root}/{table.name}.parquet"], table.schema
    )


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(table.schema).parquet(
        *locate_table(spark, data_dir, table).paths
    )


def read_with_boxes(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a layer, including stored LineString bounding boxes (null for files that lack them)."""
    is_linestring = table.geometry_type == "LineString"
    schema = table.schema.add(BBOX_COLUMN, BOX) if is_linestring else table.schema
    return spark.read.schema(schema).parquet(
        *locate_table(spark, data_dir, table).paths
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]

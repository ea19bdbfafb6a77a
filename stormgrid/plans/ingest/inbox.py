"""Staging area for the parsed pages received by a sync."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from stormgrid.operators.pages import (
    PAGE_METADATA_COLUMNS,
    PAGE_KEY,
    filter_page_entries,
)
from stormgrid.schemas import DAY_SECONDS, Period
from stormgrid.sources.store import TableVersion
from stormgrid.sources.warehouse import Warehouse

_FETCH_DAY_PERIOD = Period("fetched_at", DAY_SECONDS)


class Inbox:
    """Stores entries in one folder per batch, with a small index table mapping pages to folders.

    Commits reference only the index. A batch therefore reads only the folders for its own polls,
    regardless of how many polls were processed before it.
    """

    def __init__(self, warehouse: Warehouse, kind: str):
        self._tables = warehouse.tables
        self._folders = warehouse.inbox
        self._kind = kind
        self.index_name = f"{kind}_pages_seen"

    def is_empty(self) -> bool:
        return self._tables.version(self.index_name) is None

    def seen_around(self, pages: DataFrame) -> DataFrame | None:
        """Return indexed page keys in the poll ID range of ``pages``, using data skipping."""
        if self.is_empty():
            return None
        min_poll_id, max_poll_id = pages.agg(F.min("poll_id"), F.max("poll_id")).first()
        seen = self._tables.read(self.index_name).select(PAGE_KEY)
        return seen.filter(col("poll_id").between(min_poll_id, max_poll_id))

    def new_folder(self, label: str) -> str:
        """Return an unused folder path. It is relative so that the warehouse can be relocated."""
        folder = self._folders.new_folder(f"{self._kind}_{label}")
        return folder.removeprefix(f"{self._folders.root}/")

    def keep(self, folder: str, rows: DataFrame) -> None:
        rows.write.parquet(f"{self._folders.root}/{folder}")

    def load(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        paths = [f"{self._folders.root}/{folder}" for folder in sorted(folders)]
        return self._folders.load(TableVersion(paths, schema))

    def add(self, entries: DataFrame) -> DataFrame:
        """Write a batch's entries and return its page metadata. Pages are visible once indexed."""
        folder = self.new_folder("entries")
        self.keep(folder, entries)
        pages = filter_page_entries(self.load([folder], entries.schema))
        return pages.select(*PAGE_METADATA_COLUMNS, lit(folder).alias("folder"))

    def stage_index(self, pages: DataFrame, entry_schema: StructType) -> TableVersion:
        index = self._tables.stage_upsert(
            self.index_name, pages, PAGE_KEY, _FETCH_DAY_PERIOD
        )
        return index.noting(entries=entry_schema.jsonValue())

    def entries_of(self, polls: DataFrame) -> DataFrame:
        """Read all entries of ``polls``. The driver collects one folder name per matching batch."""
        index = self._tables.current(self.index_name)
        poll_ids = polls.select("poll_id")
        pages = self._tables.load(index).join(poll_ids, "poll_id", "left_semi")
        folders = [row.folder for row in pages.select("folder").distinct().collect()]
        entries = self.load(folders, StructType.fromJson(index.notes["entries"]))
        return entries.join(poll_ids, "poll_id", "left_semi")

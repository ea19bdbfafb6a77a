"""Versioned Parquet tables with atomic commits and snapshot isolation for readers.

Each write is staged in a new directory and becomes visible once a numbered commit file listing the
current directories is added. Readers always see a complete version, and a failed job leaves only
an unreferenced directory behind. Existing files are never overwritten or deleted.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, zeroifnull
from pyspark.sql.types import StructType

from stormgrid.functions.times import floor_div
from stormgrid.operators.joins import union_all
from stormgrid.schemas import Period
from stormgrid.session import run_concurrently

_PERIOD_COLUMN = "period"

# The commit file marks success, so Hadoop's _SUCCESS marker is unnecessary.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class MissingTableError(LookupError):
    """Raised when a table does not exist in the store."""


class ConflictError(RuntimeError):
    """Raised on a concurrent write conflict. Nothing was committed, so the job can be retried."""


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: its data paths, schema and commit metadata (``notes``).

    A staged version with a ``parent`` can only be committed while that parent is still current.
    """

    paths: list[str]
    schema: StructType
    notes: dict = field(default_factory=dict)
    parent: TableVersion | None = None

    def noting(self, **notes: object) -> TableVersion:
        return replace(self, notes={**self.notes, **notes})


def period_of(path: str) -> int | None:
    """Parse the period number from a partition path, or return None if it has none."""
    match = re.search(rf"/{_PERIOD_COLUMN}=(-?\d+)$", path)
    return match and int(match[1])


def _period_number(period: Period) -> Column:
    return zeroifnull(floor_div(col(period.column).cast("long"), period.length))


class TableStore:
    """Versioned tables under a root directory on any Hadoop-compatible file system."""

    _committing = threading.Lock()

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder
        self._newest: tuple[int, dict[str, TableVersion]] = 0, {}

    @cached_property
    def root(self) -> str:
        return self._files.makeQualified(self._path(self._folder)).toString()

    def versions(self) -> dict[str, TableVersion]:
        """Return the current version of every table."""
        return self._last_commit()[1]

    def commit_number(self) -> int:
        """Return the latest commit number, which increases with every commit."""
        return self._last_commit()[0]

    def version(self, name: str) -> TableVersion | None:
        return self.versions().get(name)

    def current(self, name: str) -> TableVersion:
        """Return the current version of a table, or raise ``MissingTableError``."""
        version = self.version(name)
        if version is None:
            raise MissingTableError(f"no table {name!r} in {self.root}")
        return version

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table. Later commits do not affect the result."""
        return self.load(self.current(name))

    def read_or_empty(self, name: str, schema: StructType) -> DataFrame:
        return self.load(self.version(name) or TableVersion([], schema))

    def load(self, version: TableVersion) -> DataFrame:
        """Load a committed or staged Parquet version."""
        df = self.spark.read.schema(version.schema).parquet(*version.paths)
        # Spark puts partition columns last, so restore the schema's column order.
        df = (
            df
            if df.columns == version.schema.names
            else df.select(version.schema.names)
        )
        return df if version.paths else df.limit(0)

    def is_readable(self, version: TableVersion) -> bool:
        return all(self._files.exists(self._path(path)) for path in version.paths)

    def create(self, name: str, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if self.version(name) is None:
            self.commit({name: TableVersion([], schema)})

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Replace a table and return a DataFrame over the written data."""
        version = self.stage(name, rows)
        self.commit({name: version})
        return self.load(version)

    def append(self, name: str, rows: DataFrame, period: Period | None = None) -> None:
        self.commit({name: self.stage_append(name, rows, period)})

    def new_folder(self, name: str) -> str:
        return f"{self.root}/{name}/{uuid.uuid4().hex}"

    def stage(
        self,
        name: str,
        rows: DataFrame,
        file_format: str = "parquet",
        **options: object,
    ) -> TableVersion:
        """Write rows to a new directory that is invisible to readers until committed."""
        staging_dir = self.new_folder(name)
        rows.write.save(staging_dir, file_format, **_WRITE_OPTIONS, **options)
        return TableVersion([staging_dir], rows.schema)

    def stage_documents(
        self, name: str, documents: DataFrame, extension: str
    ) -> TableVersion:
        """Stage each row of a single text column as a separate file ending in ``extension``."""
        staged = self.stage(name, documents, "text", maxRecordsPerFile=1)
        statuses = self._files.listStatusIterator(self._path(*staged.paths))
        paths = [statuses.next().getPath() for _ in iter(statuses.hasNext, False)]
        for path in paths:
            self._files.rename(
                path, self._path(path.toString().removesuffix(".txt") + extension)
            )
        return staged

    def stage_periods(
        self,
        name: str,
        rows: DataFrame,
        period: Period | None,
        sort_cols: Sequence[Column] = (),
    ) -> TableVersion:
        """Stage rows partitioned by ``period``, if given, with each file sorted by ``sort_cols``."""
        if period is None:
            return self.stage(
                name, rows.sortWithinPartitions(*sort_cols) if sort_cols else rows
            )
        with_period = rows.withColumn(_PERIOD_COLUMN, _period_number(period))
        sorted_rows = with_period.sortWithinPartitions(_PERIOD_COLUMN, *sort_cols)
        staged = self.stage(name, sorted_rows, partitionBy=_PERIOD_COLUMN)
        return TableVersion(self.subfolders(*staged.paths), rows.schema)

    def stage_split(
        self, name: str, rows: DataFrame, partition_col: str, values: Iterable[str]
    ) -> dict[str, TableVersion]:
        """Stage rows in one write and return a version for each given ``partition_col`` value."""
        [staging_dir] = self.stage(name, rows, partitionBy=partition_col).paths
        schema = rows.drop(partition_col).schema
        partition_paths = {
            value: f"{staging_dir}/{partition_col}={value}" for value in values
        }
        return {
            value: TableVersion(
                [path] if self._files.exists(self._path(path)) else [], schema
            )
            for value, path in partition_paths.items()
        }

    def stage_append(
        self, name: str, rows: DataFrame, period: Period | None = None
    ) -> TableVersion:
        """Stage an append without rewriting the files that the store already owns."""
        current = self.version(name)
        if current is None:
            return self.stage_periods(name, rows, period)
        reused_paths = [path for path in current.paths if self._owns(path)]
        return self._stage_beside(
            name, current, reused_paths, lambda df: union_all([df, rows]), period
        )

    def stage_change(
        self,
        name: str,
        keys: DataFrame,
        change: Callable[[DataFrame], DataFrame],
        period: Period | None = None,
    ) -> TableVersion:
        """Stage the result of applying ``change``, which must only affect rows matching ``keys``.

        Partitions with no matching rows are reused, except the latest, which receives new rows.
        """
        current = self.current(name)
        reused_paths = [
            path
            for path in current.paths
            if self._owns(path) and period_of(path) is not None
        ]
        latest_period = max(map(period_of, reused_paths), default=None)
        reused_paths = [
            path for path in reused_paths if period and period_of(path) != latest_period
        ]
        if reused_paths:
            matched = self.load(replace(current, paths=reused_paths)).join(
                keys, keys.columns, "left_semi"
            )
            affected_periods = {
                row[0]
                for row in matched.select(_period_number(period)).distinct().collect()
            }
            reused_paths = [
                path for path in reused_paths if period_of(path) not in affected_periods
            ]
        return self._stage_beside(name, current, reused_paths, change, period)

    def stage_upsert(
        self, name: str, rows: DataFrame, on: list[str], period: Period | None = None
    ) -> TableVersion:
        """Stage an upsert of ``rows``, using ``on`` as the key columns."""
        if self.version(name) is None:
            return self.stage_periods(name, rows, period)

        def upsert(existing: DataFrame) -> DataFrame:
            return rows.unionByName(existing.join(rows.select(on), on, "left_anti"))

        return self.stage_change(name, rows.select(on), upsert, period)

    def commit(self, versions: Mapping[str, TableVersion]) -> None:
        """Commit the given versions atomically, leaving other tables unchanged."""
        with self._committing:
            commit_number, current = self._last_commit()
            for name, version in versions.items():
                if version.parent and version.parent.paths != current[name].paths:
                    raise ConflictError(
                        f"{name} in {self.root} was changed by another job"
                    )
            entries = {
                name: self._entry(v) for name, v in {**current, **versions}.items()
            }
            temp_path = self._path(f"{self.root}/_commits/draft-{uuid.uuid4().hex}")
            stream = self._files.create(temp_path, False)
            try:
                stream.write(json.dumps(entries).encode())
            finally:
                stream.close()
            commit_path = self._commit_file(commit_number + 1)
            if self._files.exists(commit_path) or not self._files.rename(
                temp_path, commit_path
            ):
                raise ConflictError(f"another job is committing to {self.root}")

    def commit_all(
        self,
        stage_fns: Mapping[str, Callable[[str], TableVersion]],
        *other_writes: Callable[[], object],
    ) -> None:
        """Stage the named tables concurrently with ``other_writes``, then commit them atomically."""
        actions = [lambda name=name: stage_fns[name](name) for name in stage_fns]
        self.commit(
            dict(zip(stage_fns, run_concurrently(self.spark, *actions, *other_writes)))
        )

    def unused_folders(self) -> list[str]:
        """List directories that no current version references. Running jobs may still use some."""
        referenced = {
            path for version in self.versions().values() for path in version.paths
        }
        referenced_parents = {path.rpartition("/")[0] for path in referenced}
        all_paths = {
            folder
            for table_dir in self.subfolders()
            for folder in self.subfolders(table_dir)
        }
        for folder in all_paths & referenced_parents:
            all_paths.update(self.subfolders(folder))
        return sorted(all_paths - referenced - referenced_parents)

    def subfolders(self, folder: str | None = None) -> list[str]:
        """List the non-hidden entries directly under ``folder``, which defaults to the store root."""
        path = self._path(folder or self.root)
        statuses = self._files.listStatus(path) if self._files.exists(path) else []
        paths = (status.getPath().toString() for status in statuses)
        return sorted(
            path for path in paths if not path.rpartition("/")[2].startswith(("_", "."))
        )

    def _owns(self, path: str) -> bool:
        """Return whether a path is inside the store.

        External paths may be modified or deleted, so new versions never reuse them.
        """
        return path.startswith(f"{self.root}/")

    def _stage_beside(
        self,
        name: str,
        current: TableVersion,
        reused_paths: list[str],
        transform: Callable[[DataFrame], DataFrame],
        period: Period | None,
    ) -> TableVersion:
        to_rewrite = replace(
            current, paths=sorted(set(current.paths) - set(reused_paths))
        )
        staged = self.stage_periods(name, transform(self.load(to_rewrite)), period)
        return TableVersion(reused_paths + staged.paths, staged.schema, parent=current)

    def _last_commit(self) -> tuple[int, dict[str, TableVersion]]:
        """Return the latest commit number and its table versions.

        Commit numbers are contiguous, so an exponential search avoids a directory listing.
        """
        latest = self._newest
        number, step = latest[0], 1
        while step:
            exists = self._files.exists(self._commit_file(number + step))
            number, step = (number + step, step * 2) if exists else (number, step // 2)
        if number > latest[0]:
            latest = self._newest = number, self._read_commit(number)
        return latest

    def _read_commit(self, commit_number: int) -> dict[str, TableVersion]:
        stream = self._files.open(self._commit_file(commit_number))
        try:
            entries = json.loads(stream.readAllBytes())
        finally:
            stream.close()
        return {name: self._version(entry) for name, entry in entries.items()}

    def _entry(self, version: TableVersion) -> dict:
        """Serialize a version as a commit entry, with relative paths so the store can be moved."""
        paths = [path.replace(f"{self.root}/", "./", 1) for path in version.paths]
        return {
            "paths": paths,
            "schema": version.schema.jsonValue(),
            "notes": version.notes,
        }

    def _version(self, entry: dict) -> TableVersion:
        paths = [
            self.root + path[1:] if path.startswith("./") else path
            for path in entry["paths"]
        ]
        return TableVersion(paths, StructType.fromJson(entry["schema"]), entry["notes"])

    def _commit_file(self, commit_number: int):
        return self._path(f"{self._folder}/_commits/{commit_number:012d}.json")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _files(self):
        return self._path(self._folder).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )

"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import json
import math
import os
import tracemalloc
import uuid
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stormgrid import schemas
from stormgrid.plans import DEFAULT_AS_OF
from stormgrid.schemas import Table
from stormgrid.sources.store import TableStore
from stormgrid.statements import build_statement

INPUT_TABLES = {
    table.name: table
    for table in (
        *schemas.STORED_LAYERS,
        schemas.SYNC_LOG,
        schemas.OUTAGE_PAGES,
        schemas.FEEDER_PAGES,
        schemas.OUTAGE_UPDATES,
        schemas.SERVED_FEATURES,
        schemas.MAP_REQUESTS,
    )
}

# Make small inputs use the same execution paths as large tables: multiple partitions and no
# broadcast joins. The time zone observes DST and has a fractional-hour UTC offset.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "5",
    "spark.sql.session.timeZone": "America/St_Johns",
}


def sample_data_dir(scale: str = "sf0.01") -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def within_memory(megabytes: int) -> Iterator[None]:
    """Assert that peak Python and NumPy memory allocated in the block stays below the limit."""
    tracemalloc.start()
    try:
        yield
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < megabytes << 20, f"took {peak >> 20} MB"


@contextmanager
def stopped_at_commit(number: int) -> Iterator[None]:
    """Inject a failure just before commit `number` (1-based) and expect the block to raise."""
    original_commit = TableStore.commit
    commit_counter = count(1)

    def commit_or_fail(store: TableStore, versions: Mapping) -> None:
        if next(commit_counter) >= number:
            raise OSError("stopped by the test")
        original_commit(store, versions)

    with mock.patch.object(TableStore, "commit", commit_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def time_at(**offset: float) -> datetime:
    """Return a timestamp offset from the default as-of time used by reports."""
    return DEFAULT_AS_OF + timedelta(**offset)


def point(x: float, y: float) -> dict:
    return {"x": float(x), "y": float(y)}


def line(*vertices: tuple[float, float]) -> list[dict]:
    return [point(*vertex) for vertex in vertices]


def make_substation(substation_id: str, **values: object) -> dict:
    return {"substation_id": substation_id, "geom": point(0, 0), **values}


def make_feeder(feeder_id: str, **values: object) -> dict:
    defaults = {"last_edited": time_at(days=-30), "geom": line((0, 0), (0.01, 0))}
    return {"feeder_id": feeder_id, **defaults, **values}


def make_device(device_id: str, **values: object) -> dict:
    return {"device_id": device_id, "geom": point(0, 0), **values}


def outage(outage_id: str, **values: object) -> dict:
    defaults = {
        "status": "active",
        "started_at": time_at(hours=-1),
        "geom": point(0, 0),
    }
    return {"outage_id": outage_id, **defaults, **values}


def make_message(update_id: int, outage_id: str | None, **values: object) -> dict:
    defaults = {"received_at": time_at(minutes=update_id), "lon": 0.0, "lat": 0.0}
    return {"update_id": update_id, "outage_id": outage_id, **defaults, **values}


def outage_feature(geometry: object = "usual", **properties: object) -> dict:
    if geometry == "usual":
        geometry = {"type": "Point", "coordinates": [1.5, 2.5]}
    return {"type": "Feature", "properties": properties, "geometry": geometry}


def feeder_feature(geometry: object = "usual", **attributes: object) -> dict:
    if geometry == "usual":
        geometry = {"paths": [[[1, 2], [1.01, 2.01]]]}
    return {"attributes": attributes, "geometry": geometry}


def page(
    poll_id: int, offset: int, content: list | dict | str | None, **values: object
) -> dict:
    """Build a raw response page row from a feature list, a full JSON document or plain text."""
    document = {"features": content} if isinstance(content, list) else content
    return {
        "poll_id": poll_id,
        "source": "https://north.example/service",
        "fetched_at": time_at(minutes=poll_id, milliseconds=offset),
        "result_offset": offset,
        "http_status": 200,
        "body": json.dumps(document) if isinstance(document, dict) else document,
        **values,
    }


def poll(poll_id: int, *pages: list, **values: object) -> list[dict]:
    """Build the rows of a complete poll: the given pages followed by an empty final page."""
    offsets = [sum(map(len, pages[:index])) for index in range(len(pages) + 1)]
    return [
        page(poll_id, *page_args, **values) for page_args in zip(offsets, [*pages, []])
    ]


def _to_arrow_table(table: Table, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def make_df(spark: SparkSession, table: Table, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), table.schema)


def append_file(data_dir: Path | str, name: str, rows: Iterable[dict]) -> Path:
    """Append a Parquet file to a table, with a later modification time than its existing files."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = Path(data_dir) / f"{uuid.uuid4().hex}.parquet"
    mtime = max(
        (path.stat().st_mtime + 1 for path in table_dir.iterdir()), default=None
    )
    pq.write_table(_to_arrow_table(INPUT_TABLES[name], rows), staging_path)
    if mtime:
        os.utime(staging_path, (mtime, mtime))
    return staging_path.rename(table_dir / staging_path.name)


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to a directory and return its path. Omitted tables are empty."""
    for name in INPUT_TABLES:
        append_file(data_dir, name, tables.pop(name, []))
    assert not tables, f"unknown tables {list(tables)}"
    return str(data_dir)


def read_stored_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str) -> dict:
    rows = collect_rows(df)
    by_key = {row[key]: row for row in rows}
    assert len(by_key) == len(rows), f"{key} is repeated"
    return by_key


def column(df: DataFrame, key: str, name: str) -> dict:
    return {key_value: row[name] for key_value, row in collect_by_key(df, key).items()}


def list_data_files(store: TableStore, name: str) -> list[Path]:
    """List the local data files of a table's current version."""
    paths = [Path(path.removeprefix("file:")) for path in store.version(name).paths]
    part_files = [file for path in paths for file in path.glob("part-*")]
    return sorted([*part_files, *filter(Path.is_file, paths)])


def run_sql(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"create view {name} as from read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table().to_pylist()


def run_statement(data_dir: str, name: str) -> list[dict]:
    """Run the named SQL statement against the input tables in DuckDB and return its rows."""
    return run_sql(data_dir, build_statement(name))


def _sort_key(value: object) -> str:
    if isinstance(value, float):
        return f"{value + 0.0:.4f}"
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc).isoformat()
    if isinstance(value, dict):
        return _sort_key(list(value.values()))
    return (
        str([_sort_key(item) for item in value])
        if isinstance(value, list)
        else repr(value)
    )


def _values_match(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=tolerance)
    if isinstance(a, dict) and isinstance(b, dict):
        return list(a) == list(b) and _values_match(
            list(a.values()), list(b.values()), tolerance
        )
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(
            _values_match(*pair, tolerance) for pair in zip(a, b)
        )
    return type(a) is type(b) and a == b


def assert_same_rows(
    actual: DataFrame | list[dict],
    expected: DataFrame | list[dict],
    tolerance: float = 1e-12,
) -> None:
    """Assert that the rows match, ignoring row order and comparing floats within a tolerance."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"\n     got {actual_row}\nexpected {expected_row}"
    assert len(actual) == len(expected)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )

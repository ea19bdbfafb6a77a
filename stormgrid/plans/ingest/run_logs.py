"""Run logs that record the start and outcome of jobs that modify the stored tables."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, zeroifnull

from stormgrid.operators.constraints import apply_defaults
from stormgrid.operators.joins import union_all
from stormgrid.schemas import SYNC_LOG, SYNC_RUNS
from stormgrid.sources.store import TableVersion
from stormgrid.sources.warehouse import Warehouse, read_table

# Each run kind has its own ID sequence so that the feeds can be synced concurrently.
MESSAGE_KIND = "message"
RUN_KINDS = ("outage", "feeder", MESSAGE_KIND)

_EMPTY_RUNS_VERSION = TableVersion([], SYNC_RUNS.schema)


class RunLog:
    """Log for one run kind. Open runs are stored separately to avoid scanning the history."""

    def __init__(self, warehouse: Warehouse, kind: str):
        self._store = warehouse.tables
        self.open_name = f"{kind}_runs_open"
        self.closed_name = f"{kind}_runs"

    def exists(self) -> bool:
        return self._store.version(self.open_name) is not None

    def has_open_runs(self) -> bool:
        return bool((self._store.version(self.open_name) or _EMPTY_RUNS_VERSION).paths)

    def closed_and_open(self) -> list[DataFrame]:
        """Return the closed and open runs, both read from the same commit."""
        versions = self._store.versions()
        names = (self.closed_name, self.open_name)
        return [
            self._store.load(versions.get(name, _EMPTY_RUNS_VERSION)) for name in names
        ]

    def rows(self) -> DataFrame:
        """Return one row per run."""
        closed_runs, open_runs = (
            rows.select(*SYNC_RUNS.columns) for rows in self.closed_and_open()
        )
        still_closed = closed_runs.join(open_runs, "poll_id", "left_anti")
        return still_closed.unionByName(open_runs.dropDuplicates(["poll_id"]))

    def stage_opening(self, runs: DataFrame) -> dict[str, TableVersion]:
        rows = apply_defaults(runs, SYNC_RUNS)
        return {self.open_name: self._store.stage_append(self.open_name, rows)}

    def begin(self, source: str) -> dict:
        """Log the next run as running; return its ``poll_id``, ``source`` and ``started_at``."""
        max_poll_id = (
            self.rows().agg(F.max("poll_id")).first()[0] if self.exists() else 0
        )
        run = {
            "poll_id": (max_poll_id or 0) + 1,
            "source": source,
            "started_at": _now(),
        }
        self._store.commit(self.stage_opening(self._one_row(run)))
        return run

    def closing(self, outcomes: DataFrame) -> dict[str, Callable[[str], TableVersion]]:
        """Return staging functions to close all open runs. Crashed runs stay ``running``."""
        store = self._store
        open_version = self._store.current(self.open_name)
        crashed_runs = (
            store.load(open_version)
            .join(outcomes, "poll_id", "left_anti")
            .dropDuplicates(["poll_id"])
        )
        runs_to_close = union_all([outcomes, crashed_runs])
        return {
            self.open_name: lambda _: TableVersion(
                [], SYNC_RUNS.schema, parent=open_version
            ),
            self.closed_name: partial(
                store.stage_upsert,
                rows=runs_to_close,
                on=["poll_id"],
                period=SYNC_RUNS.period,
            ),
        }

    def record(self, source: str, job_fn: Callable[[], int]) -> None:
        """Call ``job_fn`` and log the run. It must return the number of rows processed."""
        run = self.begin(source)

        def close_run(status: str, row_count: int) -> None:
            outcome = {
                "finished_at": _now(),
                "succeeded": status == "ok",
                "status": status,
            }
            log_row = self._one_row({**run, **outcome, "rows_upserted": row_count})
            self._store.commit_all(self.closing(log_row))

        try:
            row_count = job_fn()
        except Exception as error:
            close_run(f"error: {error}", 0)
            raise
        close_run("ok", row_count)

    def _one_row(self, values: dict) -> DataFrame:
        literals = [
            lit(value).try_cast(SYNC_RUNS.columns[name])
            for name, value in values.items()
        ]
        row = self._store.spark.range(1, numPartitions=1).select(literals).toDF(*values)
        return apply_defaults(row, SYNC_RUNS)


def read_sync_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the historical runs in ``sync_log`` with any runs since logged in the warehouse.

    New runs get IDs above the historical ones, interleaved by run kind to avoid collisions.
    """
    warehouse = Warehouse(spark, data_dir)
    logs = [RunLog(warehouse, kind) for kind in RUN_KINDS]
    if not any(log.exists() for log in logs):
        return read_table(spark, data_dir, SYNC_LOG)

    historical_runs = warehouse.tables.read_or_empty(SYNC_LOG.name, SYNC_LOG.schema)
    new_runs = union_all(
        log.rows().withColumn("turn", lit(kind_index))
        for kind_index, log in enumerate(logs)
    )
    next_run_id = historical_runs.agg(zeroifnull(F.max("run_id")) + 1).scalar()
    base_poll_id = new_runs.agg(least(F.min("poll_id"), lit(0))).scalar()
    run_id = (
        next_run_id + (col("poll_id") - base_poll_id) * len(RUN_KINDS) + col("turn")
    )
    return historical_runs.unionByName(
        new_runs.withColumn("run_id", run_id).select(*SYNC_LOG.columns)
    )


def _now() -> datetime:
    return datetime.now(timezone.utc)

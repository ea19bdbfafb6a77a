"""Command-line interface. See ``python -m stormgrid --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stormgrid.functions.geometry import Box
from stormgrid.jobs import JOBS
from stormgrid.operators.constraints import ConstraintError
from stormgrid.plans.ingest.feeds import FEEDS
from stormgrid.plans.ingest.sync import FeedSync, SyncError
from stormgrid.plans.reports.analyst import register_views
from stormgrid.session import build_session
from stormgrid.sources.feature_service import FeatureService
from stormgrid.sources.store import ConflictError, MissingTableError
from stormgrid.sources.warehouse import Warehouse

_DATA_DIR_HELP = "a warehouse, or a folder of <table>.parquet"
_SAVE_HELP = "a new folder for the returned rows; without it, the first few are shown"
_OPTION_HELP = {
    "out_dir": "the warehouse to write to; without it, a new one in the shared folder",
    "as_of": "the moment to measure from; without it, now",
    "every": "keep running, with batches this far apart, such as '1 minute'",
    "files_per_batch": "the most landed files to take in one batch",
    "strict": "end with status 1 if a poll is refused, which is the default",
    "keep_zero": "take a count of 0 as it is, not as unknown",
}
_USER_ERRORS = (
    AnalysisException,
    ConflictError,
    ConstraintError,
    MissingTableError,
    SyncError,
)


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


# Keyword arguments for add_argument, keyed by the job parameter's type annotation.
_OPTION_KWARGS_BY_TYPE = {
    "str": {"type": str},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "datetime": {"type": _parse_timestamp, "metavar": "ISO_TIME"},
    "Box": {"type": float, "nargs": 4, "metavar": tuple(map(str.upper, Box._fields))},
}


def _save_or_show(rows: DataFrame, save: str | None) -> None:
    if save:
        rows.write.parquet(save)
    else:
        rows.show(truncate=40)


def _run_job(
    spark: SparkSession, job: Callable, save: str | None, **options: object
) -> None:
    _save_or_show(job(spark, **options), save)


def _poll_service(
    spark: SparkSession, kind: str, warehouse: str, connections: int, **request: str
) -> None:
    """Read a live feature service and sync it into a warehouse."""
    [feed] = [feed for feed in FEEDS if feed.kind == kind]
    service = FeatureService(wire_format=feed.wire_format, **request)
    report = FeedSync(Warehouse(spark, warehouse), feed).poll(service, connections)
    if report.failed:
        raise SyncError(f"{kind} sync: {report}")


def _run_sql(spark: SparkSession, data_dir: str, query: str, save: str | None) -> None:
    """Run Spark SQL on the stored and the public layers."""
    register_views(spark, data_dir)
    _save_or_show(spark.sql(query), save)


def _print_locations(spark: SparkSession, warehouse: str) -> None:
    """Print the name and the current folders of every table, export and tile set."""
    for store in Warehouse(spark, warehouse).stores():
        for name, version in sorted(store.versions().items()):
            for folder in version.paths:
                print(name, folder, sep="\t")


def _list_unused_folders(spark: SparkSession, warehouse: str) -> None:
    """List folders that no current table references. Running jobs may still be using some."""
    for folder in Warehouse(spark, warehouse).unused_folders():
        print(folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "stormgrid", description="Utility network and outage jobs."
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        help_text = inspect.getdoc(handler)
        command = subparsers.add_parser(
            name, help=help_text.splitlines()[0], description=help_text
        )
        command.set_defaults(run=handler)
        return command

    poll = add_command("poll", _poll_service)
    poll.add_argument("kind", choices=[feed.kind for feed in FEEDS])
    poll.add_argument("url", help="the address of the service's layer")
    poll.add_argument("warehouse", help="a warehouse that network_load has filled")
    poll.add_argument(
        "--where", default=FeatureService.where, help="the service's row filter"
    )
    poll.add_argument(
        "--order-by", default=FeatureService.order_by, help="a unique field"
    )
    poll.add_argument("--connections", type=int, default=8)

    sql = add_command("sql", _run_sql)
    sql.add_argument("data_dir", help=_DATA_DIR_HELP)
    sql.add_argument("query")
    sql.add_argument("--save", help=_SAVE_HELP)

    add_command("where", _print_locations).add_argument("warehouse")
    add_command("unused", _list_unused_folders).add_argument("warehouse")

    # Scheduled runs need metrics as of the current time and must surface every rejected poll.
    scheduler_defaults = {"as_of": datetime.now(timezone.utc), "strict": True}
    for name, job in JOBS.items():
        command = add_command(name, job)
        command.set_defaults(run=_run_job, job=job)
        command.add_argument("data_dir", help=_DATA_DIR_HELP)
        command.add_argument("--save", help=_SAVE_HELP)
        for option, parameter in list(inspect.signature(job).parameters.items())[2:]:
            default = scheduler_defaults.get(option, parameter.default)
            kwargs = _OPTION_KWARGS_BY_TYPE[
                parameter.annotation.removesuffix(" | None")
            ]
            flag, help_text = option.replace("_", "-"), _OPTION_HELP.get(
                option, "default: %(default)s"
            )
            command.add_argument(f"--{flag}", default=default, help=help_text, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 1 if its input was rejected, otherwise 0."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("stormgrid").setLevel(logging.INFO)
    try:
        options.pop("run")(build_session(), **options)
    except _USER_ERRORS as error:
        print(error, file=sys.stderr)
        return 1
    return 0

"""Spark jobs. Each takes a session and a data directory, writes any output and returns a DataFrame.

``data_dir`` is a warehouse or a directory of ``<table>.parquet`` datasets. Jobs that write output
also take ``out_dir``, the target warehouse. If it is omitted, a new warehouse is created in the
shared directory.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from stormgrid.sources.warehouse import Warehouse

# Assumed snapshot time for a plain directory of tables, fixed so that reports are reproducible.
DEFAULT_AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)


def get_default_as_of(spark: SparkSession, data_dir: str) -> datetime:
    """Return the default report time: now for a live warehouse, otherwise ``DEFAULT_AS_OF``."""
    is_live = Warehouse(spark, data_dir).tables.commit_number() > 0
    return datetime.now(timezone.utc) if is_live else DEFAULT_AS_OF

"""Data quality checks for stored tables, incoming updates and the sync log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract

from stormgrid.operators import constraints, health
from stormgrid.operators.joins import union_all
from stormgrid.operators.layers import make_points
from stormgrid.plans import get_default_as_of
from stormgrid.plans.ingest.run_logs import read_sync_log
from stormgrid.schemas import OUTAGE_UPDATES, OUTAGES, STORED_LAYERS, Table
from stormgrid.sources.warehouse import read_table, read_tables


def update_constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate raw updates against the outage table's primary key and NOT NULL constraints."""
    updates = make_points(read_table(spark, data_dir, OUTAGE_UPDATES))
    return constraints.find_constraint_violations(updates, OUTAGES, arrival="update_id")


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows in the stored layers whose foreign key references a missing parent."""

    def find_table_orphans(table: Table) -> DataFrame:
        parent = table.parent
        orphans = constraints.find_orphan_rows(
            *read_tables(spark, data_dir, table, parent), parent.key
        )
        return orphans.select(
            lit(table.name).alias("child_table"),
            col(table.key).alias("child_id"),
            lit(parent.name).alias("parent_table"),
            col(parent.key).alias("parent_id"),
        )

    return union_all(
        find_table_orphans(table) for table in STORED_LAYERS if table.parent
    )


def outage_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column and source system, identified by the outage ID prefix."""
    prefix = regexp_extract("outage_id", "^[A-Za-z]*", 0)
    outages = read_table(spark, data_dir, OUTAGES).withColumn("id_prefix", prefix)
    nullable_cols = [name for name in OUTAGES.columns if name not in OUTAGES.required]
    return health.null_profile(outages, "id_prefix", nullable_cols)


def sync_health(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Alert on each source whose latest sync failed or whose last successful sync is stale."""
    as_of = as_of or get_default_as_of(spark, data_dir)
    return health.sync_health(read_sync_log(spark, data_dir), as_of)


def sync_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each source's consecutive failed runs into incidents, and report when it recovered."""
    return health.failure_streaks(read_sync_log(spark, data_dir))

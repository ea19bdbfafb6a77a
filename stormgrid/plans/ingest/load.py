"""Initial load of the five layers into a warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from stormgrid.operators.constraints import require_valid
from stormgrid.operators.joins import union_all
from stormgrid.operators.layers import spatial_sort_order, with_bbox_column
from stormgrid.plans.delivery.public_layers import publish_views
from stormgrid.schemas import STORED_LAYERS, Table
from stormgrid.session import run_concurrently
from stormgrid.sources.store import TableStore, TableVersion
from stormgrid.sources.warehouse import Warehouse, read_table

_REJECTION_REASONS = ("unknown_parent", "rejected_parent")


def network_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load and validate the five layers, publish the public ones, and return counts per layer.

    Rows with an unknown or rejected parent are written to ``<layer>_rejected`` with the reason.
    A duplicate key or a null in a required column fails the load without committing anything.
    """
    warehouse = Warehouse(spark, out_dir)
    source_layers = {
        table: read_table(spark, data_dir, table) for table in STORED_LAYERS
    }
    flagged_layers = _with_rejection_reasons(source_layers)
    # Rejection reasons depend only on ancestor IDs, so all layers can be written concurrently.
    writes = [
        partial(_stage_loaded_and_rejected, warehouse.tables, table, rows)
        for table, rows in flagged_layers.items()
    ]
    checks = [
        partial(require_valid, rows, table) for table, rows in source_layers.items()
    ]
    staged = run_concurrently(spark, *writes, *checks)[: len(writes)]
    warehouse.tables.commit(
        {name: version for versions in staged for name, version in versions.items()}
    )
    publish_views(warehouse.start_from(data_dir))
    return union_all(
        _summarize_load(warehouse.tables, table) for table in STORED_LAYERS
    )


def rejected_network_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows a load would reject, with reasons, so they can be fixed beforehand."""
    flagged_layers = _with_rejection_reasons(
        {table: read_table(spark, data_dir, table) for table in STORED_LAYERS}
    )
    return union_all(
        rows.filter("reason is not null").select(
            lit(table.name).alias("layer"),
            col(table.key).alias("feature_id"),
            col(table.parent.key).alias("parent_id"),
            "reason",
        )
        for table, rows in flagged_layers.items()
        if table.parent
    )


def _with_rejection_reasons(layers: dict[Table, DataFrame]) -> dict[Table, DataFrame]:
    """Add a rejection ``reason`` (null if valid) to each layer. Parent layers must come first."""
    flagged_layers = {}
    for table, rows in layers.items():
        if table.parent is None:
            flagged_layers[table] = rows.withColumn("reason", lit(None).cast("string"))
            continue
        foreign_key = table.parent.key
        parent_loaded = col("parent_loaded")
        parents = flagged_layers[table.parent].select(
            foreign_key, isnull("reason").alias("parent_loaded")
        )
        is_orphan = isnotnull(foreign_key) & parent_loaded.isNull()
        reason = when(is_orphan, "unknown_parent").when(
            ~parent_loaded, "rejected_parent"
        )
        joined = rows.join(parents, foreign_key, "left")
        flagged_layers[table] = joined.select(*rows.columns, reason.alias("reason"))
    return flagged_layers


def _stage_loaded_and_rejected(
    store: TableStore, table: Table, rows: DataFrame
) -> dict[str, TableVersion]:
    load_status = when(col("reason").isNull(), "loaded").otherwise("rejected")
    rows_with_bbox = with_bbox_column(rows).withColumn("fate", load_status)
    sorted_rows = rows_with_bbox.sortWithinPartitions("fate", *spatial_sort_order(rows))
    versions = store.stage_split(
        table.name, sorted_rows, "fate", ["loaded", "rejected"]
    )
    return {
        table.name: TableVersion(versions["loaded"].paths, table.schema),
        f"{table.name}_rejected": TableVersion(versions["rejected"].paths, rows.schema),
    }


def _summarize_load(store: TableStore, table: Table) -> DataFrame:
    written_rows = union_all(
        [store.read(table.name), store.read(f"{table.name}_rejected")]
    )
    return written_rows.agg(
        lit(table.name).alias("layer"),
        count("*").alias("rows_read"),
        count_if(col("reason").isNull()).alias("rows_loaded"),
        *[
            count_if(col("reason") == reason).alias(reason)
            for reason in _REJECTION_REASONS
        ],
    )

"""Jobs that publish the two public layers and compute their map styles."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stormgrid.operators import redaction, styling
from stormgrid.operators.constraints import require_valid
from stormgrid.operators.layers import spatial_sort_order, with_lon_lat
from stormgrid.operators.merge import apply_changes, diff_tables
from stormgrid.operators.messages import merge_messages
from stormgrid.schemas import (
    FEEDERS,
    FEEDERS_PUBLIC,
    OUTAGE_UPDATES,
    OUTAGES,
    OUTAGES_PUBLIC,
    Table,
)
from stormgrid.session import run_concurrently, materialize, scratch_table
from stormgrid.sources.store import TableVersion, period_of
from stormgrid.sources.warehouse import Warehouse, read_table, read_tables

# Maps each public layer to its private source table and the redacted view that derives it.
_VIEWS = {
    OUTAGES_PUBLIC: (OUTAGES, redaction.outages_public),
    FEEDERS_PUBLIC: (FEEDERS, redaction.feeders_public),
}


def read_public_view(spark: SparkSession, data_dir: str, layer: Table) -> DataFrame:
    """Read the published layer if it is up to date, otherwise derive it from its source table."""
    warehouse, (table, view) = Warehouse(spark, data_dir), _VIEWS[layer]
    source = warehouse.tables.version(table.name)
    if source and source.paths == _published_source_paths(warehouse, layer):
        return warehouse.public_layers.read(layer.name)
    return view(read_table(spark, data_dir, table))


def publish_layer(warehouse: Warehouse, layer: Table, rows: DataFrame) -> DataFrame:
    """Overwrite a public layer and read it back. Duplicate IDs fail, leaving it unchanged."""
    store = warehouse.public_layers
    require_valid(rows, layer)
    version = _stage_rows(warehouse, layer, rows)
    store.commit({layer.name: version})
    return store.load(version)


def publish_views(warehouse: Warehouse) -> None:
    """Incrementally refresh both public layers from the warehouse tables in a single commit.

    All IDs are validated before anything is written to a public location. Each layer records the
    source paths it was built from, so only changed period partitions are rewritten, and a layer
    left stale by an interrupted job is refreshed on the next run.
    """
    source_versions = warehouse.tables.versions()
    checks = []
    refreshes = {}
    for layer, (table, view) in _VIEWS.items():
        source = source_versions.get(table.name)
        if source and source.paths != _published_source_paths(warehouse, layer):
            checks.append(
                partial(require_valid, view(warehouse.tables.load(source)), layer)
            )
            refreshes[layer.name] = partial(_stage_refresh, warehouse, layer, source)
    if refreshes:
        run_concurrently(warehouse.spark, *checks)
        warehouse.public_layers.commit_all(refreshes)


def _published_source_paths(warehouse: Warehouse, layer: Table) -> list[str] | None:
    published = warehouse.public_layers.version(layer.name)
    return published.notes.get("shows") if published else None


def _stage_refresh(
    warehouse: Warehouse, layer: Table, source: TableVersion, name: str
) -> TableVersion:
    previous_paths = _published_source_paths(warehouse, layer)
    unchanged_paths = []
    refresh_paths = source.paths
    changed_periods = {
        period_of(path) for path in set(previous_paths or []) ^ set(source.paths)
    }
    if previous_paths and None not in map(period_of, previous_paths + source.paths):
        published = warehouse.public_layers.current(name)
        unchanged_paths = [
            path for path in published.paths if period_of(path) not in changed_periods
        ]
        refresh_paths = [
            path for path in source.paths if period_of(path) in changed_periods
        ]
    _, view = _VIEWS[layer]
    public_df = view(warehouse.tables.load(replace(source, paths=refresh_paths)))
    staged = _stage_rows(warehouse, layer, public_df)
    return TableVersion(
        unchanged_paths + staged.paths, staged.schema, {"shows": source.paths}
    )


def _stage_rows(warehouse: Warehouse, layer: Table, rows: DataFrame) -> TableVersion:
    """Stage only the public columns, in spatial sort order."""
    public_df = rows.select(*layer.columns)
    sort_order = spatial_sort_order(rows)
    return warehouse.public_layers.stage_periods(
        layer.name, public_df, layer.period, sort_order
    )


def outages_public(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the active outages, with banded counts and points snapped to the grid."""
    outages = read_public_view(spark, data_dir, OUTAGES_PUBLIC)
    return with_lon_lat(
        publish_layer(Warehouse(spark, out_dir), OUTAGES_PUBLIC, outages)
    )


def feeders_public(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the feeders, with banded counts and simplified lines."""
    feeders = read_public_view(spark, data_dir, FEEDERS_PUBLIC)
    return publish_layer(Warehouse(spark, out_dir), FEEDERS_PUBLIC, feeders)


def public_outages_before_and_after_updates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the public outage layer before and after merging the incoming update messages."""
    outages, messages, feeders = read_tables(
        spark, data_dir, OUTAGES, OUTAGE_UPDATES, FEEDERS
    )
    merged = merge_messages(outages, messages, feeders)
    return redaction.outages_public(outages), redaction.outages_public(merged)


def public_layer_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refresh the public outage layer from a diff, and return the inserts, updates and deletes.

    Messages that only update private fields, such as a crew note, produce no change records.
    """
    warehouse = Warehouse(spark, out_dir)
    before_df, after_df = public_outages_before_and_after_updates(spark, data_dir)
    target, changes = run_concurrently(
        spark,
        partial(scratch_table, before_df),
        partial(materialize, diff_tables(before_df, after_df, "outage_id")),
    )
    publish_layer(
        warehouse, OUTAGES_PUBLIC, apply_changes(target, changes, "outage_id")
    )
    return with_lon_lat(changes)


def outage_map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the marker radius, colour and pop-up text for each outage on the public map."""
    outages = read_public_view(spark, data_dir, OUTAGES_PUBLIC)
    markers = styling.with_outage_labels(styling.style_outages(outages))
    return with_lon_lat(
        markers.select(
            "outage_id", "customers_band", "radius", "color", "label", "geom"
        )
    )


def feeder_map_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the colour and simplified geometry for each feeder on the public map."""
    lines = styling.style_feeders(read_public_view(spark, data_dir, FEEDERS_PUBLIC))
    return lines.select("feeder_id", "voltage_class", "customers_band", "color", "geom")

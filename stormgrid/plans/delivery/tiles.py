"""Jobs that build the tile pyramids for the public map."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, explode, lit, nullif, when
from pyspark.sql.types import StructType

from stormgrid.functions.aggregates import sum_columns
from stormgrid.functions.categories import OUTAGE_BANDS
from stormgrid.operators.joins import union_all
from stormgrid.operators.layers import spatial_sort_order
from stormgrid.operators.merge import join_versions
from stormgrid.operators.tile_archive import (
    SMALL_ARROW_BATCH_CONF,
    encode_tiles,
    write_tiles,
)
from stormgrid.operators.tiling import (
    TILE_KEY,
    ZOOMS,
    ancestor_tile,
    max_zoom_tile,
    tile_lines,
    tile_points,
)
from stormgrid.plans.delivery.public_layers import (
    public_outages_before_and_after_updates,
    read_public_view,
)
from stormgrid.schemas import FEEDERS_PUBLIC, OUTAGES_PUBLIC, PUBLIC_LAYERS, Table
from stormgrid.session import run_concurrently, temporary_settings
from stormgrid.sources.store import TableVersion
from stormgrid.sources.warehouse import Warehouse

# The vector tile manifest table, and the directory of tile files served by the cache.
VECTOR_TILES = "vector_tiles"
VECTOR_TILE_FILES = "vector_tile_files"


def _write_tiles(warehouse: Warehouse, name: str, tiles: DataFrame) -> DataFrame:
    """Write tiles partitioned by zoom and sorted by key for partition pruning and data skipping."""
    store = warehouse.public_tiles
    version = store.stage(
        name, tiles.sortWithinPartitions(*TILE_KEY), partitionBy="zoom"
    )
    store.commit({name: version})
    return store.load(version)


def write_outage_tiles(warehouse: Warehouse, public_outages: DataFrame) -> DataFrame:
    """Overwrite the outage tiles with tiles built from the given public outage layer.

    Outages are range-partitioned by location before being exploded across zoom levels, so each
    file covers a contiguous region of the map.
    """
    tiles = tile_points(
        public_outages.repartitionByRange(
            *spatial_sort_order(public_outages), "outage_id"
        )
    )
    output_df = tiles.select(
        "zoom", "outage_id", *tiles.drop("zoom", "outage_id").columns
    )
    return _write_tiles(warehouse, "outage_tiles", output_df)


def outage_tiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign every public outage to its tile at each zoom level."""
    public_outages = read_public_view(spark, data_dir, OUTAGES_PUBLIC)
    return write_outage_tiles(Warehouse(spark, out_dir), public_outages)


def feeder_tiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clip every public feeder to the tiles that it crosses at each zoom level."""
    tiles = tile_lines(
        read_public_view(spark, data_dir, FEEDERS_PUBLIC), "feeder_id", by_place=True
    )
    return _write_tiles(Warehouse(spark, out_dir), "feeder_tiles", tiles)


def vector_tile_parts(
    spark: SparkSession, data_dir: str, buffer: int = 0, only: DataFrame | None = None
) -> DataFrame:
    """Encode tile parts for both public layers without publishing; ``only`` filters the tiles."""

    def encode_layer(layer: Table) -> DataFrame:
        tile_keys = (
            None
            if only is None
            else only.filter(only.layer == layer.name).select(TILE_KEY)
        )
        tiles = encode_tiles(
            read_public_view(spark, data_dir, layer), layer, buffer, tile_keys
        )
        return tiles.select(lit(layer.name).alias("layer"), "*")

    return union_all(
        run_concurrently(
            spark, *[partial(encode_layer, layer) for layer in PUBLIC_LAYERS]
        )
    )


def vector_tile_archive(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, buffer: int = 0
) -> DataFrame:
    """Write both public layers as binary vector tiles that a cache can serve directly.

    Each tile produces one file and one output row, regardless of its feature count. With a
    ``buffer``, a tile also includes geometry within that many tile-local units of its bounds
    (the tile extent is 4096).
    """
    store = Warehouse(spark, out_dir).public_tiles
    parts = vector_tile_parts(spark, data_dir, buffer)
    tile_dir = store.new_folder(VECTOR_TILE_FILES)
    with temporary_settings(spark, SMALL_ARROW_BATCH_CONF):
        manifest = store.stage(VECTOR_TILES, write_tiles(parts, tile_dir))
    store.commit(
        {
            VECTOR_TILES: manifest,
            VECTOR_TILE_FILES: TableVersion([tile_dir], StructType()),
        }
    )
    return store.load(manifest)


def tile_band_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count public outages per tile and band, for overview maps and hotspot detection.

    Outages are pre-aggregated by grid node, so only the nodes are exploded across zoom levels.
    """
    counts = {"outages": F.count("*"), **OUTAGE_BANDS.counts(), "grid_nodes": lit(1)}
    nodes = (
        read_public_view(spark, data_dir, OUTAGES_PUBLIC)
        .groupBy("geom")
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            F.min("started_at").alias("started_at"),
        )
    )
    earliest_start = F.min("started_at").alias("earliest_start")
    return (
        tile_points(nodes).groupBy(*TILE_KEY).agg(*sum_columns(*counts), earliest_start)
    )


def tile_invalidation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the outage tiles invalidated by incoming updates, for a selective cache purge."""
    outages = join_versions(
        *public_outages_before_and_after_updates(spark, data_dir), "outage_id"
    )
    tile_transitions = outages.groupBy(
        max_zoom_tile(col("old.geom")).alias("left"),
        max_zoom_tile(col("new.geom")).alias("entered"),
        (~col("old").eqNullSafe(col("new"))).alias("changed"),
    ).count()

    old_tile, new_tile = (
        ancestor_tile(col(name), col("zoom")) for name in ("left", "entered")
    )
    stale_tiles = (
        tile_transitions.withColumn("zoom", explode(lit(list(ZOOMS))))
        .withColumn("tile", explode(array(new_tile, nullif(old_tile, new_tile))))
        .filter(col("tile").isNotNull())
        .groupBy("zoom", col("tile.x").alias("tile_x"), col("tile.y").alias("tile_y"))
        .agg(
            F.sum(when(col("changed"), col("count"))).alias("changed_outages"),
            (~bool_or(col("tile").eqNullSafe(new_tile))).alias("now_empty"),
        )
        .filter(col("changed_outages") > 0)
    )
    return Warehouse(spark, out_dir).exports.write("purge_list", stale_tiles)

"""Public map traffic metrics for sizing and warming the tile cache ahead of storms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
)

from stormgrid.functions.aggregates import count_nulls, total, sum_columns
from stormgrid.functions.projection import tiles_per_side
from stormgrid.functions.times import DAY, HOUR, MINUTE, period_start
from stormgrid.operators.joins import union_all
from stormgrid.operators.tiling import TILE_KEY, ZOOMS
from stormgrid.plans.delivery.tiles import vector_tile_parts
from stormgrid.schemas import MAP_REQUESTS, PUBLIC_LAYERS
from stormgrid.session import scratch_table
from stormgrid.sources.warehouse import read_table

REFRESH_INTERVAL = 5 * MINUTE
# HyperLogLog sketches with 2**15 registers have a standard error of about 0.6%.
_SKETCH_BITS = 15


def _read_tile_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated requests that have a public layer and valid tile coordinates."""
    max_tile_index = tiles_per_side(col("zoom")) - 1
    return (
        read_table(spark, data_dir, MAP_REQUESTS)
        .filter(col("layer").isin(*[layer.name for layer in PUBLIC_LAYERS]))
        .filter(col("zoom").between(min(ZOOMS), max(ZOOMS)))
        .filter(
            col("tile_x").between(0, max_tile_index)
            & col("tile_y").between(0, max_tile_index)
        )
        .select("request_id", "requested_at", "layer", *TILE_KEY)
        .distinct()
    )


def tile_cache_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hit rate per layer and hour, assuming each refresh clears the tile cache."""
    requests = count("*")
    misses = count_distinct(period_start("requested_at", REFRESH_INTERVAL), *TILE_KEY)
    return (
        _read_tile_requests(spark, data_dir)
        .groupBy("layer", period_start("requested_at", HOUR).alias("hour_start"))
        .agg(
            requests.alias("requests"),
            misses.alias("misses"),
            ((requests - misses) / requests).alias("hit_rate"),
        )
    )


def tile_transfer_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bytes served to viewers and bytes fetched from the origin, per layer and day.

    Delivery is billed on these two metrics. Uses current tile sizes; empty tiles count as 0 bytes.
    """
    daily_tile_counts = scratch_table(
        _read_tile_requests(spark, data_dir)
        .groupBy(
            "layer", *TILE_KEY, period_start("requested_at", DAY).alias("day_start")
        )
        .agg(
            count("*").alias("requests"),
            count_distinct(period_start("requested_at", REFRESH_INTERVAL)).alias(
                "misses"
            ),
        )
    )
    size_bytes = F.sum(length("data")).alias("bytes")
    requested_tiles = daily_tile_counts.select("layer", *TILE_KEY).distinct()
    tile_sizes = (
        vector_tile_parts(spark, data_dir, only=requested_tiles)
        .groupBy("layer", *TILE_KEY)
        .agg(size_bytes)
    )
    return (
        daily_tile_counts.join(tile_sizes, ["layer", *TILE_KEY], "left")
        .groupBy("layer", "day_start")
        .agg(
            *sum_columns("requests", "misses"),
            total(col("requests") * col("bytes")).alias("bytes_served"),
            total(col("misses") * col("bytes")).alias("bytes_from_origin"),
        )
    )


def hot_tiles(spark: SparkSession, data_dir: str, one_in: int = 500) -> DataFrame:
    """Return tiles that receive at least ``1 / one_in`` of all tile requests, with exact counts."""
    requests_by_tile = _read_tile_requests(spark, data_dir).groupBy("layer", *TILE_KEY)
    counts = requests_by_tile.agg(count("*").alias("requests"))
    total_requests = counts.agg(F.sum("requests")).scalar()
    counts_with_total = counts.withColumn("total_requests", total_requests)
    return counts_with_total.filter(col("requests") * one_in >= col("total_requests"))


def distinct_map_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and approximate distinct viewers per hour, per day and overall.

    Builds one HyperLogLog sketch per hour and merges them for the daily and overall estimates.
    """
    hourly_stats = (
        read_table(spark, data_dir, MAP_REQUESTS)
        .select(
            "request_id", period_start("requested_at", HOUR).alias("hour"), "viewer_id"
        )
        .distinct()
        .groupBy("hour")
        .agg(
            count("*").alias("requests"),
            count_nulls("viewer_id").alias("anonymous"),
            hll_sketch_agg("viewer_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    period_starts = {
        "hour": col("hour"),
        "day": period_start("hour", DAY),
        "all": lit(None),
    }
    period_map = create_map(
        *[lit(item) for pair in period_starts.items() for item in pair]
    )
    exploded = hourly_stats.select(
        explode(period_map).alias("period", "period_start"), "*"
    )
    default_total_row = spark.range(1).select(lit("all").alias("period"))
    viewers = hll_sketch_estimate(hll_union_agg("sketch", True)).alias("viewers")
    return (
        union_all([exploded, default_total_row])
        .groupBy("period", "period_start")
        .agg(*sum_columns("requests", "anonymous"), viewers)
    )

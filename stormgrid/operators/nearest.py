"""Exact nearest-neighbour search that scales linearly even in dense regions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    floor,
    inline,
    least,
    lit,
    struct,
    transform,
)

from stormgrid.functions.geometry import Box, distance, distance_to_box
from stormgrid.operators.joins import salted_join, skew_join, union_all
from stormgrid.session import materialize

SITES_PER_CELL = 256

_CELL_KEY = ["_cell_x", "_cell_y"]
_SUBCELL_KEY = ["_subcell_x", "_subcell_y"]
# Number of subcells along each axis when a dense cell is subdivided.
_DIVISIONS = 4
# At this depth a cell is narrower than the precision of the coordinates.
_MAX_DEPTH = 20


def nearest_neighbor_join(
    query_points: DataFrame,
    sites: DataFrame,
    radius: float,
    sites_per_cell: int = SITES_PER_CELL,
) -> DataFrame:
    """Return each query point's attributes, nearest ``site`` within ``radius`` and ``distance``.

    Both inputs are point layers, and each query point's attributes must be unique. ``site`` is a
    struct of the site's attributes, or null if no site is in range. Ties go to the smallest struct.

    Query points are joined to the sites in the surrounding grid cells. Cells with more than
    ``sites_per_cell`` sites are recursively subdivided, and a subcell is pruned only if it lies
    beyond the best distance found so far, so the result is exact.
    """
    attributes = query_points.drop("geom").columns
    # Slightly larger than the search diameter, so the search circle overlaps at most four cells.
    cell_size = radius * 2.001
    queries = query_points.select(
        struct(*attributes).alias("seeker"),
        "geom",
        lit(radius).alias("_reach"),
        inline(_neighbor_cells(col("geom"), cell_size)),
    )
    # Deduplicate co-located sites so they do not inflate cell counts. Only the smallest can match.
    min_site = F.min(struct(*sites.drop("geom").columns)).alias("site")
    unique_sites = materialize(sites.groupBy(col("geom").alias("_at")).agg(min_site))
    sites = unique_sites.withColumns(_cell_columns(cell_size, _CELL_KEY))

    candidates = []
    for depth in range(_MAX_DEPTH + 1):
        dense_cells = (
            sites.groupBy(*_CELL_KEY).count().filter(col("count") > sites_per_cell)
        )
        if depth == _MAX_DEPTH or dense_cells.isEmpty():
            candidates.append(_join_nearest_in_cell(queries, sites))
            break
        dense_cells = materialize(dense_cells.select(*_CELL_KEY))
        candidates.append(
            _join_nearest_in_cell(
                queries, skew_join(sites, dense_cells, _CELL_KEY, "left_anti")
            )
        )
        cell_size /= _DIVISIONS
        queries, sites = _subdivide_cells(
            queries, skew_join(sites, dense_cells, _CELL_KEY, "left_semi"), cell_size
        )

    nearest = (
        union_all(candidates).groupBy(attributes).agg(F.min("candidate").alias("best"))
    )
    return nearest.select(*attributes, "best.site", "best.distance")


def _cell_columns(cell_size: float, names: list[str]) -> dict[str, Column]:
    return {
        name: floor(col("_at")[axis] / cell_size) for name, axis in zip(names, "xy")
    }


def _neighbor_cells(point: Column, cell_size: float) -> Column:
    """Return the four cells that share the grid corner nearest to a point."""
    x, y = (floor(point[axis] / cell_size - 0.5) for axis in "xy")
    cells = [(x + dx, y + dy) for dx in (0, 1) for dy in (0, 1)]
    return array(
        *[struct(x.alias(_CELL_KEY[0]), y.alias(_CELL_KEY[1])) for x, y in cells]
    )


def _join_nearest_in_cell(queries: DataFrame, sites: DataFrame) -> DataFrame:
    """Join each query to the nearest in-range site in its cell, or to null if there is none.

    Query rows are small but cost one distance calculation per site, so hot cells are salted.
    """

    def to_candidate(site: Column) -> Column:
        site_distance = distance(col("geom"), site["_at"])
        return struct(site_distance.alias("distance"), site["site"].alias("site"))

    cell = struct(*_CELL_KEY).alias("_cell")
    sites_by_cell = sites.groupBy(cell).agg(
        collect_list(struct("site", "_at")).alias("_sites")
    )
    joined = salted_join(
        queries.select("seeker", "geom", "_reach", cell), sites_by_cell, "_cell", "left"
    )
    in_range = F.filter(
        transform("_sites", to_candidate), lambda site: site.distance <= col("_reach")
    )
    return joined.select("seeker.*", array_min(in_range).alias("candidate"))


def _subdivide_cells(
    queries: DataFrame, sites: DataFrame, cell_size: float
) -> tuple[DataFrame, DataFrame]:
    """Reassign the sites and queries of dense cells to subcells of ``cell_size``."""
    x, y = col("_at.x"), col("_at.y")
    sites = materialize(sites.withColumns(_cell_columns(cell_size, _SUBCELL_KEY)))
    bounds = Box(F.min(x), F.min(y), F.max(x), F.max(y))
    subcells = sites.groupBy(*_CELL_KEY, *_SUBCELL_KEY).agg(
        F.min("_at").alias("_example"), *bounds.columns()
    )

    # The distance to any actual site is an upper bound on the distance to the nearest one.
    upper_bound = F.min(distance(col("geom"), col("_example"))).over(
        Window.partitionBy("seeker")
    )
    lower_bound = distance_to_box(col("geom"), Box(*map(col, Box._fields)))
    pruned = (
        skew_join(queries, subcells, _CELL_KEY)
        .withColumn("_reach", least("_reach", upper_bound))
        .filter(lower_bound <= col("_reach"))
    )
    cell_columns = [col(old).alias(new) for old, new in zip(_SUBCELL_KEY, _CELL_KEY)]
    queries = materialize(pruned.select("seeker", "geom", "_reach", *cell_columns))
    return queries, sites.select("site", "_at", *cell_columns)

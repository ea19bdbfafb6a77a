"""Weighted geometric median: the point minimizing the weighted mean distance to a group."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    atan2,
    col,
    collect_list,
    count,
    floor,
    greatest,
    ln,
    sort_array,
    struct,
)
from pyspark.sql.types import StructField, StructType

from stormgrid.functions.geometry import clamp, distance, point
from stormgrid.operators.joins import skew_join, union_all
from stormgrid.schemas import DOUBLE, POINT
from stormgrid.session import materialize

# Cell width for each pass, as a fraction of the cell's distance from the centre. The last width
# changes the cost by less than 1%, so the final pass needs no convergence check.
_CELL_WIDTHS = (0.1, 0.05, 0.02, 0.01, 0.003)
_TOLERANCE = 0.01
# Each iteration reduces the error bound by an eighth, so the final error is below 0.02%.
_SOLVER_STEPS = 80

_SOLUTION_SCHEMA = StructType(
    [StructField("site", POINT), StructField("least_cost", DOUBLE)]
)


def geometric_medians(points: DataFrame, key: str) -> DataFrame:
    """Approximate the weighted geometric median per key, to within 1% of the minimum cost.

    The input needs a non-null key, a ``geom`` and a positive integer ``weight``. The result has the
    median ``site``, its ``cost`` (weighted mean distance), and ``points`` and ``weight`` totals.

    A group's raw points are never collected. They are aggregated into a log-polar grid of at most a
    few thousand cells. Aggregation can only lower the cost, so the minimum over the cells is a
    lower bound on the true minimum and serves as the convergence check. The rare group that fails
    the check is retried on a finer grid centred on its current estimate.
    """
    points = materialize(points.select(key, "geom", "weight"))
    x, y = col("geom.x"), col("geom.y")
    groups = points.groupBy(key).agg(
        count("*").alias("points"),
        F.sum("weight").alias("total"),
        greatest(F.max(x) - F.min(x), F.max(y) - F.min(y)).alias("extent"),
        _weighted_centroid().alias("site"),
    )
    is_converged = col("cost") <= col("least_cost") * (1 + _TOLERANCE)
    converged_dfs = []
    for cell_width in _CELL_WIDTHS:
        estimates = _refine_medians(points, groups, key, cell_width)
        groups = estimates.filter(~is_converged).drop("cost", "least_cost")
        if cell_width == _CELL_WIDTHS[-1] or groups.isEmpty():
            break
        converged_dfs.append(estimates.filter(is_converged))
    results = union_all([*converged_dfs, estimates])
    return results.select(key, "points", col("total").alias("weight"), "site", "cost")


def _weighted_centroid() -> Column:
    """Return the weighted centroid, clamped so that it is exact when all points are identical."""

    def weighted_mean(value: Column) -> Column:
        return clamp(
            F.sum(value * col("weight")) / F.sum("weight"), F.min(value), F.max(value)
        )

    return point(weighted_mean(col("geom.x")), weighted_mean(col("geom.y")))


def _refine_medians(
    points: DataFrame, groups: DataFrame, key: str, cell_width: float
) -> DataFrame:
    """Re-estimate each median on a grid around its current site, and compute its exact cost."""
    geom, site = col("geom"), col("site")
    # The cost is at least extent / total weight, so smaller rings would not improve accuracy.
    min_radius = col("extent") / col("total") * cell_width / 10
    ring = floor(ln(greatest(distance(geom, site), min_radius)) / cell_width)
    sector = floor(atan2(geom["y"] - site["y"], geom["x"] - site["x"]) / cell_width)

    group_cols = [key, "points", "total", "extent"]
    cells = (
        skew_join(points, groups, [key])
        .groupBy(*group_cols, ring, sector)
        .agg(
            struct(
                _weighted_centroid().alias("at"), F.sum("weight").alias("weight")
            ).alias("summed")
        )
    )
    solve = arrow_udf(_solve_ellipsoid, _SOLUTION_SCHEMA)
    solutions = cells.groupBy(*group_cols).agg(
        solve(sort_array(collect_list("summed"))).alias("best")
    )
    sites = materialize(solutions.select(*group_cols, "best.*"))
    cost = F.sum(distance(geom, site) * col("weight")) / F.sum("weight")
    site_costs = (
        skew_join(points, sites, [key]).groupBy(*sites.columns).agg(cost.alias("cost"))
    )
    return materialize(site_costs)


def _solve_ellipsoid(groups: pa.Array) -> pa.Array:
    """Return the median and a lower bound on its cost for each group of cells in a batch.

    The ellipsoid method maintains an ellipse containing the optimum and uses the gradient to
    discard half of it per iteration. Unlike Weiszfeld's algorithm, it cannot stall on a data point.
    """
    group_ids = np.repeat(np.arange(len(groups)), groups.value_lengths().to_numpy())
    offsets = np.flatnonzero(np.diff(group_ids, prepend=-1))
    centroids, weights = groups.flatten().flatten()
    coords = np.stack([axis.to_numpy() for axis in centroids.flatten()], axis=1)
    norm_weights = (
        weights.to_numpy() / np.add.reduceat(weights.to_numpy(), offsets)[group_ids]
    )

    def compute_cost_and_gradient(sites: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        deltas = sites[group_ids] - coords
        distances = np.hypot(*deltas.T)
        gradients = (
            deltas * (norm_weights / np.where(distances > 0, distances, 1))[:, None]
        )
        return np.add.reduceat(distances * norm_weights, offsets), np.add.reduceat(
            gradients, offsets
        )

    origin = coords[offsets]
    site = origin + np.add.reduceat(
        (coords - origin[group_ids]) * norm_weights[:, None], offsets
    )
    best_site = site
    best_cost = compute_cost_and_gradient(site)[0]
    lower_bound = np.zeros(len(groups))
    # The distance from the centroid to the optimum is at most the cost at the centroid.
    ellipse = best_cost[:, None, None] * np.eye(2)
    for _ in range(_SOLVER_STEPS):
        cost, gradient = compute_cost_and_gradient(site)
        best_site = np.where((cost < best_cost)[:, None], site, best_site)
        best_cost = np.minimum(cost, best_cost)

        direction = np.einsum("gij,gi->gj", ellipse, gradient)
        max_improvement = np.hypot(*direction.T)
        lower_bound = np.maximum(lower_bound, cost - max_improvement)
        direction /= np.where(max_improvement > 0, max_improvement, 1)[:, None]
        to_boundary = np.einsum("gij,gj->gi", ellipse, direction)
        site = site - to_boundary / 3
        perp_scale, axial_scale = np.sqrt(4 / 3), 2 / 3
        ellipse = perp_scale * ellipse + (axial_scale - perp_scale) * np.einsum(
            "gi,gj->gij", to_boundary, direction
        )

    sites = pa.StructArray.from_arrays(list(best_site.T), names=["x", "y"])
    return pa.StructArray.from_arrays(
        [sites, lower_bound], names=_SOLUTION_SCHEMA.names
    )

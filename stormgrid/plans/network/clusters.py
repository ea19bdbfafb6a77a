"""Connected-component clustering of outages into areas and feeder lines into networks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
)

from stormgrid.operators.components import connected_components
from stormgrid.operators.joins import salted_join, skew_join
from stormgrid.operators.redaction import filter_active, grid_node
from stormgrid.schemas import FEEDERS, OUTAGES
from stormgrid.session import materialize
from stormgrid.sources.warehouse import read_table

# Edges are undirected, so four of a grid node's eight neighbours cover every adjacent pair.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def _with_connected_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each ``node``'s connected component. An isolated node is its own component."""
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _encode_node_id(grid_x: Column | int, grid_y: Column | int) -> Column | int:
    return grid_x * 2**32 + grid_y


def outage_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster active outages on adjacent grid nodes into areas, keyed by minimum outage id.

    The graph is built on grid nodes, so its size does not depend on the outage count per node.
    """
    active = filter_active(read_table(spark, data_dir, OUTAGES))
    outages = active.select("outage_id", _encode_node_id(*grid_node()).alias("node"))
    agg_exprs = count("*").alias("outages"), F.min("outage_id").alias("least")
    nodes = materialize(outages.groupBy("node").agg(*agg_exprs))
    neighbours = array(
        *[col("node") + _encode_node_id(*offset) for offset in _NEIGHBOUR_OFFSETS]
    )
    candidate_edges = nodes.select(
        col("node").alias("a"), explode(neighbours).alias("b")
    )
    edges = candidate_edges.join(nodes.select(col("node").alias("b")), "b", "left_semi")

    labelled = _with_connected_component(nodes, edges)
    areas = labelled.groupBy("component").agg(
        F.min("least").alias("area_id"),
        F.sum("outages").alias("area_outages"),
        count("*").alias("area_nodes"),
    )
    with_areas = skew_join(labelled, areas, ["component"])
    return salted_join(
        outages, with_areas, "node", sizes=nodes.select("node", "outages")
    ).select("outage_id", "area_id", "area_outages", "area_nodes")


def feeder_connected_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster feeders whose lines share vertices into groups, keyed by minimum feeder id.

    Feeders at a vertex are linked to the one with the minimum id rather than pairwise, so the
    edge count at a large substation is linear in its number of feeders.
    """
    feeders = read_table(spark, data_dir, FEEDERS).withColumnRenamed(
        "feeder_id", "node"
    )
    vertices = feeders.select(col("node").alias("b"), inline("geom"))
    junctions = vertices.groupBy("x", "y").agg(
        F.min("b").alias("a"), F.max("b").alias("last")
    )
    shared_vertices = skew_join(vertices, junctions.filter("a != last"), ["x", "y"])
    edges = shared_vertices.filter("a != b").select("a", "b").distinct()

    labelled = _with_connected_component(feeders.select("node", "substation_id"), edges)
    groups = labelled.groupBy("component").agg(
        F.min("node").alias("group_id"),
        count("*").alias("group_feeders"),
        count_distinct("substation_id").alias("group_substations"),
    )
    return skew_join(labelled, groups, ["component"]).select(
        col("node").alias("feeder_id"), "group_id", "group_feeders", "group_substations"
    )

"""Connected components of a graph too large for one machine.

Stars are contracted in turn: every node hands its larger neighbours to the
smallest node it knows, then does the same with its smaller ones. The distance
to a component's smallest node shrinks by a constant factor each time, so a long
chain takes a number of turns logarithmic in its length. Each turn is written to
the shared checkpoint folder, which keeps plans short and survives lost tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchtally.session import checkpoint_root


def _hand_over(edges: DataFrame, smaller: bool) -> DataFrame:
    """Edges (u, v) replaced by edges to the smallest node around each ``u``."""
    low = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = edges.join(low, "u")
    if smaller:
        moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(low.select("u", F.col("m").alias("v")))
    else:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.where("u != v").distinct()


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _unfinished(edges: DataFrame) -> bool:
    """Whether a node with a smaller neighbour still has other neighbours, so that not every component is one star."""
    around = _both_ways(edges).groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
    return around.agg(F.coalesce(F.bool_or(F.expr("m < u AND n > 1")), F.lit(False))).first()[0]


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``u, v``); a component is named by its smallest node."""
    checkpoint_root(edges.sparkSession)
    edges = edges.where("u IS NOT NULL AND v IS NOT NULL")
    alone = edges.where("u = v").select(F.col("u").alias("node"))
    edges = edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint()
    while _unfinished(edges):
        edges = _hand_over(_hand_over(_both_ways(edges), smaller=False), smaller=True).checkpoint()
    own = edges.select(F.col("v").alias("node")).unionByName(alone)
    found = edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(own.withColumn("component", F.col("node")))
    return found.groupBy("node").agg(F.min("component").alias("component"))

"""Connected components by alternating large-star and small-star steps.

The links stay a distributed table throughout. Both steps point every node at
the smallest node that it can see; they alternate until the links no longer
change, when each node is linked with the smallest of its component alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node with the smallest node around it."""
    around = links.union(links.select("low", "node")).toDF("node", "other")
    least = around.groupBy("node").agg(F.min("other").alias("low")).select(
        "node", F.least("node", "low").alias("low"))
    return around.where("other > node").join(least, "node").select(F.col("other").alias("node"), "low").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours with the smallest of them."""
    least = links.groupBy("node").agg(F.min("low").alias("least"))
    others = links.join(least, "node").where("low <> least").select(F.col("low").alias("node"), "least")
    return others.union(least).toDF("node", "low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, low): the smallest node of each linked node's component.

    ``edges`` has two id columns. Nodes that are the smallest of their
    component, and nodes without an edge to another node, have no row.
    """
    a, b = (F.col(c) for c in edges.columns)
    links = materialize(edges.where(a != b).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, low))")).first()
        if state == seen or not state[0]:
            return links
        seen = state
        links = materialize(_small_star(_large_star(links)), "links")

"""Connected components of a graph given as an edge table.

Alternating large-star and small-star steps: each node hands its larger
neighbours, then its smaller ones, to the smallest node it can see. Chains
fold up in a number of rounds that grows with the logarithm of their length,
and a popular node costs one shared minimum, never a gathered neighbour list.
The loop ends only when a whole round changes nothing. Only a yes-or-no about
remaining changes reaches the driver; ``checkpoint()`` cuts the lineage of
each round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.sources.workspace import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node in reach of that node."""
    near = edges.select("high", "low").unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    near = near.toDF("node", "other")
    least = near.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (near.join(least, "node").where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("high"), F.col("least").alias("low"),
                    (F.col("least") != F.col("node")).alias("moved"))
            .groupBy("high", "low").agg(F.max("moved").alias("moved")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    own = F.struct(F.col("high"), F.col("least").alias("low"), F.col("moved"))
    other = F.struct(F.col("low").alias("high"), F.col("least").alias("low"), F.lit(True).alias("moved"))
    links = F.when(F.col("low") == F.col("least"), F.array(own)).otherwise(F.array(own, other))
    return (edges.join(least, "high").select(F.inline(links))
            .groupBy("high", "low").agg(F.max("moved").alias("moved")))


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) where component is the smallest node id reachable.

    ``edges`` holds undirected edges between node ids of one orderable type. Edges
    with a null end are ignored; an edge from a node to itself makes it a node.
    """
    checkpoint_root(edges.sparkSession)
    given = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a IS NOT NULL AND b IS NOT NULL").checkpoint()
    stars = given.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    while True:
        stars = _small_star(_large_star(stars)).checkpoint()
        if stars.where("moved").isEmpty():
            break
    return (stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(stars.select(F.col("low").alias("node"), F.col("low").alias("component")))
            .unionByName(given.where("a = b").select(F.col("a").alias("node"), F.col("a").alias("component")))
            .groupBy("node").agg(F.min("component").alias("component")))


def with_component_size(components: DataFrame) -> DataFrame:
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return components.join(sizes, "component").select("node", "component", "size")

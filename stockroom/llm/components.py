"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """For each node of the edges (columns a, b) the smallest node that it is connected with.

    Returns node and component. In each round every node joins one neighbour
    or stays, and what has joined becomes one node of a smaller graph. Which
    neighbour is the first changes from round to round, so that long chains
    shrink by a share and not by one node. All tables are stored between rounds.
    """
    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "links")
    flips = F.lit(0)
    labels = None
    turn = 0
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.min(F.least(F.col("a").bitwiseXOR(flips), F.col("b").bitwiseXOR(flips)))
        joined = stored(both.groupBy(F.col("a").alias("node")).agg(first.bitwiseXOR(flips).alias("joined")), "labels")
        if labels is None:
            labels = joined.withColumnRenamed("joined", "label")
        else:
            moved = labels.join(joined.withColumnRenamed("node", "label"), "label", "left")
            labels = stored(moved.select("node", F.coalesce("joined", "label").alias("label")), "labels")
        for end in ("a", "b"):
            edges = edges.join(joined.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("joined", end)
        edges = stored(edges.where("a <> b").distinct(), "links")
        if edges.isEmpty():
            break
        turn += 1
        flips = F.xxhash64(F.lit(turn))
    smallest = labels.groupBy("label").agg(F.min("node").alias("component"))
    return labels.join(smallest, "label").select("node", "component")

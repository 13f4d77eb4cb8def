"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.storage import stored


def _to_smallest(edges: DataFrame, upwards: bool) -> DataFrame:
    """Tie the larger (``upwards``) or smaller neighbours of every node to its smallest neighbour.

    ``moved`` tells whether that changes an edge.  One shuffle by node serves
    the removal of repeated edges and the search for the smallest neighbour.
    """
    if upwards:
        edges = edges.select("a", "b", F.lit(False).alias("moved"))
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"), "moved"))
    edges = edges.repartition("a").groupBy("a", "b").agg(F.max("moved").alias("moved"))
    tied = edges.withColumn("least", F.least(F.min("b").over(Window.partitionBy("a")), "a"))
    if upwards:
        return tied.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"), (F.col("least") < F.col("a")).alias("moved"))
    other = F.col("b") != F.col("least")
    return tied.select(F.when(other, F.col("b")).otherwise(F.col("a")).alias("a"), F.col("least").alias("b"),
                       (F.col("moved") | other).alias("moved"))


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges ``a``, ``b``.

    Every round ties nodes to ever smaller ones, first among larger and then
    among smaller neighbours, until each component is a star.  Rounds grow
    with the logarithm of the longest path.
    """
    edges = edges.where("a is not null and b is not null and a <> b")
    while True:
        edges = stored(_to_smallest(_to_smallest(edges, True), False))
        if not edges.agg(F.max("moved")).first()[0]:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

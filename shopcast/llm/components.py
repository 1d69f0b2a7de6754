"""Connected components of a graph that is far larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.runtime import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Columns `node` and `component` (the smallest node reachable) for every linked node.

    `links` has two columns of node ids in any direction; repeats, self-links and rows with a
    NULL do no harm, and nodes without another are left out. Each round points all neighbours
    of a node at the smallest of them, first for larger and then for smaller neighbours, until
    every component is a star. Rounds grow with the logarithm of the longest path, and each
    round combines map-side, so a node with very many neighbours costs no single task more.
    """
    a, b = links.columns
    stars = _kept(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
    )
    while not _settled(stars):
        stars = _kept(_point_smaller(_point_larger(stars)))
    return stars.withColumnRenamed("to", "component")


def _kept(stars: DataFrame) -> DataFrame:
    return materialize(stars.distinct())


def _settled(stars: DataFrame) -> bool:
    """Whether every node has one link, to a node that has none itself."""
    ends = stars.select("node", F.lit(1).alias("links"), F.lit(0).alias("linked")).union(
        stars.select("to", F.lit(0), F.lit(1))
    )
    roles = ends.groupBy("node").agg(F.sum("links").alias("links"), F.max("linked").alias("linked"))
    return roles.where("links > 1 OR links + linked > 1").count() == 0


def _point_larger(stars: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to its smallest neighbour or itself."""
    both = stars.union(stars.select("to", "node"))
    least = both.groupBy("node").agg(F.min("to").alias("least"))
    return (
        both.where("to > node")
        .join(least, "node")
        .select(F.col("to").alias("node"), F.least("least", "node").alias("to"))
        .distinct()
    )


def _point_smaller(stars: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    least = stars.groupBy("node").agg(F.min("to").alias("least"))
    moved = stars.join(least, "node").where("to > least").select(F.col("to").alias("node"), "least")
    return least.union(moved).toDF("node", "to")

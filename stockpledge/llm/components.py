"""Connected components of a large undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: columns ``node``, ``root``.

    ``edges`` has two long columns, one row per link. Large-star and small-star
    steps take turns until nothing changes: each links a node's neighbours to
    the smallest of them, which keeps the components, never adds links and
    needs about log(nodes) rounds. Minima are partial aggregates and rows meet
    them in joins, so no task gathers the neighbours of a node. Links with a
    null end and links from a node to itself are ignored.
    """
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).distinct()
    links, before = stored(links), None
    while (state := _state(links)) != before:
        before = state
        links = stored(_small_star(_large_star(links)))
    return links


def _state(links: DataFrame) -> tuple:
    row = F.xxhash64("node", "root")
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(row.cast("decimal(20,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Links every neighbour larger than a node to the smallest of the node and its neighbours."""
    both = links.union(links.select("root", "node")).toDF("node", "other")
    least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
    return (links.select(F.col("root").alias("node"), F.col("node").alias("other")).join(least, "node")
            .select(F.col("other").alias("node"), F.col("least").alias("root")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = links.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.union(least.toDF("node", "root")).distinct()

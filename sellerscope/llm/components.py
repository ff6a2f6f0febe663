"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerscope.llm.workspace import Workspace


def _to_smallest(work: Workspace, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Each link (node, parent) beside the smallest parent of its node.

    The minima are staged, so that the join deals out both sides itself and can split a
    node that holds a large share of all links.
    """
    lowest = work.stage(links.groupBy("node").agg(F.min("parent").alias("lowest")))
    return lowest, links.join(lowest, "node")


def connected_components(work: Workspace, links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b) but the components' own smallest nodes.

    ``component`` is the smallest node reachable. Links never multiply: each round ties
    larger neighbours, then smaller ones, to the smallest neighbour, until only stars are left.
    """
    a, b = F.col("a"), F.col("b")
    stars = work.stage(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("parent")).distinct())
    while not _only_stars(stars):
        both = stars.unionByName(stars.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        lowest, joined = _to_smallest(work, both)
        larger = work.stage(
            joined.where(F.col("parent") > F.col("node"))
            .select(F.col("parent").alias("node"), F.least("lowest", "node").alias("parent"))
            .distinct()
        )
        down, joined = _to_smallest(work, larger)
        smaller = joined.where(F.col("parent") != F.col("lowest")).select(F.col("parent").alias("node"), F.col("lowest").alias("parent"))
        contracted = work.stage(smaller.unionByName(down.select("node", F.col("lowest").alias("parent"))).distinct())
        work.discard(stars, lowest, larger, down)
        stars = contracted
    return stars.select("node", F.col("parent").alias("component"))


def _only_stars(links: DataFrame) -> bool:
    """No node has two parents or is a parent itself."""
    roles = links.select("node", F.lit(1).alias("n")).unionByName(links.select(F.col("parent").alias("node"), F.lit(None).cast("int").alias("n")).distinct())
    return roles.groupBy("node").agg(F.sum("n").alias("n"), F.count("*").alias("rows")).where((F.col("n") >= 1) & (F.col("rows") > 1)).isEmpty()

"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.llm import work


def _closest(edges: DataFrame) -> DataFrame:
    """For each node ``u`` the smallest of itself and its neighbours ``v``."""
    return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _all_stars(edges: DataFrame) -> bool:
    """Whether every ``u`` has one ``v``, and that has no ``v`` of its own."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("v", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.sum("down").alias("down")).where(
        "up > 1 or (up > 0 and down > 0)").isEmpty()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Rows (node, component) for every node of ``edges(u, v)``.

    The component is named by its smallest node.  In turn, every node's larger
    neighbours and then its smaller ones are linked to the smallest node near
    it, until only stars remain; the number of rounds grows with the logarithm
    of the graph's size.  A node's edges are never gathered in one row: the
    minimum is combined before the shuffle and joined back.  Each round is
    written below ``folder``, so lost executors cost one round at most.
    Self-links are allowed; an empty table gives no rows.
    """
    nodes = edges.select("u").union(edges.select("v")).distinct()
    now = edges.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    now, level = work.stored(now, f"{folder}/stars-0"), 0
    while not _all_stars(now):
        both = now.union(now.select("v", "u"))
        large = both.join(_closest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        nearest = _closest(large)
        small = large.join(nearest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        level += 1
        now = work.stored(small.union(nearest.select("u", F.col("m").alias("v"))).distinct(), f"{folder}/stars-{level}")
    return nodes.join(now.select(F.col("u").alias("node"), F.col("v").alias("component")),
                      F.col("u") == F.col("node"), "left").select(
        F.col("u").alias("node"), F.coalesce("component", "u").alias("component"))

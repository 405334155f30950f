"""Connected components of a link table, wholly as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from schemadrift.llm.common import join_in_places, materialize, places


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a``, ``b``: integers).

    ``component`` is the smallest node reachable. Alternates two steps until
    nothing changes: every node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows. Minima are aggregated before the
    shuffle, and a node's links meet its minimum in many places, so no
    neighbourhood is ever gathered in one. Self-links are allowed and
    make a node known; null ends are ignored.
    """
    a, b = F.col("a").cast("long"), F.col("b").cast("long")
    links = links.where("a is not null and b is not null").select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    links = materialize(links.distinct())
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    edges, before = links.where("a > b"), None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()) != before:
        before = state
        edges = materialize(_to_smaller(_to_larger(edges)).distinct())
    return nodes.join(edges.select(F.col("a").alias("node"), "b"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )


def _to_larger(edges: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to the smallest of itself and all neighbours."""
    ends = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    larger = ends.where("b > a")
    least = ends.groupBy("a").agg(F.least("a", F.min("b")).alias("m"), places("b").alias("places"))
    return join_in_places(larger, least, ["a"], "b").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _to_smaller(edges: DataFrame) -> DataFrame:
    """Each node links itself and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"), places("b").alias("places"))
    moved = join_in_places(edges, least, ["a"], "b").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))

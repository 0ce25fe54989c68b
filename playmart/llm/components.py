"""Connected components by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node reachable over ``links`` (a, b).

    Each step joins the links with the smallest neighbour of their nodes, so a
    node with very many links is a grouped minimum and a join, never a list.
    Nodes without links to others are not returned.  Null ends are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = (links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        # Each step reads its links several times, so each is stored.
        links = _small_star(_large_star(links).checkpoint()).checkpoint()
    return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest in its neighbourhood."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.filter("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b")
    return moved.unionByName(smallest.withColumnRenamed("m", "b")).distinct()


def joined_components(found: DataFrame, links: DataFrame) -> DataFrame:
    """Components (node, component) after more ``links`` (a, b) between nodes.

    Only the links between different components are followed, each component being a
    single node there, so few of them cost little however large the components are.
    """
    ends = links
    for end in "ab":
        of = found.select(F.col("node").alias(end), F.col("component").alias(f"of_{end}"))
        ends = ends.join(of, end, "left").withColumn(f"of_{end}", F.coalesce(f"of_{end}", end))
    between = connected_components(ends.select(F.col("of_a").alias("a"), F.col("of_b").alias("b"))).toDF("component", "joined")
    # Nodes that had no links before are components of their own.
    alone = between.select(F.col("component").alias("node"), "component").join(found, "node", "left_anti")
    return (found.unionByName(alone).join(between, "component", "left")
            .select("node", F.coalesce("joined", "component").alias("component")))

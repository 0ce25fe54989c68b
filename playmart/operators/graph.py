"""Iterative graph algorithms on edge and node DataFrames.

Each iteration is a join of the edges with the current node values and a
grouped aggregate: both spread over all tasks, and nothing but a few scalars
(sums over all nodes) reaches the driver.  Nodes are numbered first, and the
edges are kept in place, divided by their source, so that an iteration moves
only numbers.  The node values are stored in the shared checkpoint folder as the
loop goes, so the lineage stays short and a lost executor recomputes at most one
iteration.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.storage import stored
from playmart.operators.ids import assign_dense_ids

# Steps of PageRank after which the scores are extrapolated.
STEPS = 8


def _numbered(nodes: DataFrame, edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct nodes as (node, id), numbered in the order of their ids, and the edges between these numbers."""
    names = stored(assign_dense_ids(nodes.select("id").distinct(), ["id"], "node"), "graph_nodes")
    for end in ("src", "dst"):
        numbers = names.select(F.col("id").alias(end), F.col("node").alias(f"{end}_node"))
        edges = edges.join(numbers, end).drop(end).withColumnRenamed(f"{end}_node", end)
    return names, edges


def _kept_by_source(edges: DataFrame) -> DataFrame:
    """Edges held by the executors, divided and sorted by ``src``, so that joins on it do not move them."""
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return edges.repartition(parts, "src").sortWithinPartitions("src").persist()


def _extrapolation(products: np.ndarray) -> np.ndarray:
    """Weights, adding up to one, that make the weighted sum of some changes smallest, from the changes' inner products."""
    last = len(products) - 1
    apart = np.eye(last, last + 1)
    apart[:, last] = -1
    shares = -np.linalg.pinv(apart @ products @ apart.T, rcond=1e-13, hermitian=True) @ (apart @ products[:, last])
    return np.append(shares, 1 - shares.sum())


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12) -> DataFrame:
    """Weighted PageRank: (id, score) with scores summing to 1.

    ``nodes`` has ``id``; ``edges`` has ``src``, ``dst`` and ``weight`` (parallel
    edges add up).  Mass of nodes without out-edges is spread evenly over all
    nodes.  Iterates until the L1 change of a step is below ``tol``.  After every few
    steps it goes on from the mean of their scores, weighted so that the change left is
    smallest (reduced rank extrapolation); the fixed point is the same, with fewer steps.
    """
    names, numbered = _numbered(nodes, edges)
    n = names.count()
    if n == 0:
        return names.select("id", F.lit(None).cast("double").alias("score"))
    merged = stored(numbered.groupBy("src", "dst").agg(F.sum("weight").alias("weight")), "graph_edges")
    out_weight = merged.groupBy("src").agg(F.sum("weight").alias("out_w"))
    transition = _kept_by_source(merged.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p")))
    # seen: a node's scores since the last extrapolation, newest last.
    ranks = stored(names.join(out_weight, names["node"] == out_weight["src"], "left")
                   .select("node", F.isnull("src").alias("dangling"), F.array(F.lit(1.0 / n)).alias("seen")), "ranks")
    score = F.element_at("seen", -1)
    while True:
        for _ in range(STEPS):
            contrib = (transition.join(ranks.select(F.col("node").alias("src"), score.alias("score")), "src")
                       .groupBy(F.col("dst").alias("node")).agg(F.sum(F.col("score") * F.col("p")).alias("c")))
            spread = ranks.filter("dangling").agg(F.coalesce(F.sum(score), F.lit(0.0))).scalar()
            new = F.lit((1 - damping) / n) + F.lit(damping) * (F.coalesce("c", F.lit(0.0)) + spread / F.lit(n))
            ranks = stored(ranks.join(contrib, "node", "left").select("node", "dangling", F.array_append("seen", new).alias("seen")), "ranks")
        changes = [F.col("seen")[i + 1] - F.col("seen")[i] for i in range(STEPS)]
        pairs = [(i, j) for i in range(STEPS) for j in range(i + 1)]
        change, *sums = ranks.agg(F.sum(F.abs(changes[-1])), *[F.sum(changes[i] * changes[j]) for i, j in pairs]).first()
        if change < tol:
            break
        products = np.zeros((STEPS, STEPS))
        for (i, j), value in zip(pairs, sums):
            products[i, j] = products[j, i] = value
        mean = sum(F.col("seen")[i + 1] * float(share) for i, share in enumerate(_extrapolation(products / products.max())))
        ranks = ranks.select("node", "dangling", F.array(mean).alias("seen"))
    transition.unpersist()
    return names.join(ranks, "node").select("id", score.alias("score"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component, component_size): component is the smallest id reachable from a node.

    Min-label propagation over undirected edges, with label pointer jumping
    (a node also takes its label's label) so chains shrink quickly.
    """
    names, numbered = _numbered(nodes, edges.select("src", "dst"))
    # Each link once before it is turned into both directions.
    links = stored(numbered.filter("src <> dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct(), "graph_edges")
    undirected = _kept_by_source(links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    labels = names.select("node", F.col("node").alias("label"))
    while True:
        from_neighbors = (undirected.join(labels.withColumnRenamed("node", "src"), "src")
                          .groupBy(F.col("dst").alias("node")).agg(F.min("label").alias("nl")))
        hop = stored(labels.join(from_neighbors, "node", "left").select(
            "node", F.col("label").alias("old"), F.least("label", "nl").alias("label")), "labels")
        jumped = stored(hop.join(hop.select(F.col("node").alias("label"), F.col("label").alias("ll")), "label")
                        .select("node", "old", F.least("label", "ll").alias("label")), "labels")
        labels = jumped.select("node", "label")
        if jumped.filter("label <> old").isEmpty():
            break
    undirected.unpersist()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    called = names.select(F.col("node").alias("label"), F.col("id").alias("component"))
    return labels.join(sizes.join(called, "label"), "label").join(names, "node").select("id", "component", "component_size")

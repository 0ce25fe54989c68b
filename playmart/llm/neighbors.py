"""Approximate nearest neighbours with a forest of random-projection trees.

Trees are fitted on a bounded sample of the vectors; every vector is then filed
in one leaf of each tree.  A query walks all trees through one priority queue:
the branch whose dividing plane is passed by the smallest margin is opened next,
whichever tree it is in.  The vectors of the opened leaves are ranked by their
exact cosine.

How many leaves a query opens is measured on the table itself: the true
neighbours of some of the queries are found among all vectors, and as many leaves
are opened as it takes to reach LEAST_RECALL of them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm.sampling import bounded_sample
from playmart.sources.tables import read_table

TREES = 10
# Vectors the trees are fitted on, at most (about).
SAMPLE_ROWS = 20_000
# Vectors in a leaf, of which at least SAMPLE_LEAF are in the sample; a larger leaf is ranked in blocks.
LEAF_ROWS = 1024
SAMPLE_LEAF = 8
# Leaves that a query opens in all trees together, at least.
OPENED_LEAVES = 48
# Share of the true neighbours to find, and queries it is measured on (about).  The sample errs by about 0.01, so 0.9 is kept.
LEAST_RECALL = 0.93
MEASURED_QUERIES = 256


@dataclass(frozen=True)
class Tree:
    """Planes of a tree; a child is the number of a node, or -1 - the number of a leaf."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector."""
        at = np.zeros(len(vectors), np.int64)
        while len(rows := np.flatnonzero(at >= 0)):
            node = at[rows]
            side = np.einsum("ij,ij->i", vectors[rows], self.normals[node]) > self.offsets[node]
            at[rows] = self.children[node, side.astype(int)]
        return -1 - at


def _fit_tree(vectors: np.ndarray, leaf_rows: int, random: np.random.Generator) -> Tree:
    normals, offsets, children = [], [], []
    leaves = 0
    todo = [(np.arange(len(vectors)), -1, 0)]
    while todo:
        rows, parent, side = todo.pop()
        plane = _plane(vectors[rows], random) if len(rows) > leaf_rows or parent < 0 else None
        if plane is None:
            leaves += 1
            number = -leaves
        else:
            number = len(normals)
            normals.append(plane[0])
            offsets.append(plane[1])
            children.append([0, 0])
            above = vectors[rows] @ plane[0] > plane[1]
            todo += [(rows[~above], number, 0), (rows[above], number, 1)]
        if parent >= 0:
            children[parent][side] = number
    return Tree(np.array(normals, np.float32), np.array(offsets, np.float32), np.array(children))


def _plane(vectors: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, float] | None:
    """A random direction between two of the vectors, cut at the median; None if nothing can be divided."""
    for _ in range(4):
        if len(vectors) >= 2:
            a, b = random.choice(len(vectors), 2, replace=False)
            normal = vectors[a] - vectors[b]
        else:
            normal = random.normal(size=vectors.shape[1]).astype(np.float32)
        sides = vectors @ normal
        middle = float(np.median(sides)) if len(sides) else 0.0
        if len(vectors) < 2 or 0 < (sides > middle).sum() < len(sides):
            return normal / max(float(np.linalg.norm(normal)), 1e-12), middle / max(float(np.linalg.norm(normal)), 1e-12)
    return None if len(vectors) > 2 else (normal, middle)


def fit_forest(vectors: np.ndarray, rows: int, trees: int = TREES, leaf_rows: int = LEAF_ROWS) -> list[Tree]:
    """Trees for ``rows`` unit vectors, fitted on a sample of them."""
    in_sample = max(SAMPLE_LEAF, int(leaf_rows * len(vectors) / max(rows, 1)))
    return [_fit_tree(vectors, in_sample, np.random.default_rng(seed)) for seed in range(trees)]


def leaves_in_order(forest: list[Tree], vector: np.ndarray) -> Iterator[tuple[int, int]]:
    """All (tree, leaf) pairs, nearest to a vector first, found through one queue for all trees."""
    margins = [tree.normals @ vector - tree.offsets for tree in forest]
    queue = [(-np.inf, number, 0) for number in range(len(forest))]
    while queue:
        passed, number, node = heapq.heappop(queue)
        if node < 0:
            yield number, -1 - node
            continue
        margin = margins[number][node]
        near, far = forest[number].children[node][[int(margin > 0), int(margin <= 0)]].tolist()
        heapq.heappush(queue, (passed, number, near))
        heapq.heappush(queue, (max(passed, abs(float(margin))), number, far))


def leaves_to_open(forest: list[Tree], queries: np.ndarray, owners: np.ndarray, neighbors: np.ndarray, recall: float = LEAST_RECALL) -> int:
    """The fewest leaves in which queries find this share of their true neighbours; ``owners`` has the query of each neighbour."""
    filed = np.stack([tree.leaves(neighbors) for tree in forest], axis=1)
    needed = []
    for number, query in enumerate(queries):
        missing = filed[owners == number]
        for opened, (tree, leaf) in enumerate(leaves_in_order(forest, query), 1):
            if not len(missing):
                break
            found = missing[:, tree] == leaf
            needed += [opened] * int(found.sum())
            missing = missing[~found]
    return max(OPENED_LEAVES, sorted(needed)[int(np.ceil(recall * len(needed))) - 1]) if needed else OPENED_LEAVES


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def usable(vector: str | Column) -> Column:
    """Whether a vector has a direction: not null or zero, all components given and finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def _true_neighbors(filed: DataFrame, ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` nearest of all vectors to each of a few queries, without itself: the query's number and the vector."""

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, near = np.zeros((len(queries), 0), np.float32), np.zeros((len(queries), 0, queries.shape[1]), np.float32)
        for batch in batches:
            if batch.num_rows:
                unit = _unit(_matrix(batch["embedding"]))
                new = queries @ unit.T
                new[ids[:, None] == batch["class_id"].to_numpy()] = -np.inf
                top = np.argpartition(-new, min(k, len(unit)) - 1, axis=1)[:, :k]
                scores = np.concatenate([scores, np.take_along_axis(new, top, 1)], axis=1)
                order = np.argsort(-scores, axis=1)[:, :k]
                near = np.take_along_axis(np.concatenate([near, unit[top]], axis=1), order[:, :, None], 1)
                scores = np.take_along_axis(scores, order, 1)
        query, at = np.nonzero(np.isfinite(scores))
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(scores[query, at]), pa.array(list(near[query, at]), pa.list_(pa.float32()))],
                                         ["query", "score", "embedding"])

    top = Window.partitionBy("query").orderBy(F.desc("score"))
    found = (filed.select("class_id", "embedding").mapInArrow(best, "query int, score float, embedding array<float>")
             .withColumn("nth", F.row_number().over(top)).filter(F.col("nth") <= k).toArrow())
    return found["query"].to_numpy(), _matrix(found["embedding"]).reshape(len(found), queries.shape[1])


def nearest(vectors: DataFrame, asks: Column, k: int = 5, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The ``k`` nearest vectors by cosine for each row (vec_id, embedding) where ``asks`` holds.

    Returns query_id, rank from 1, vec_id and score, ties in favour of the smaller
    vec_id.  A vector is not its own neighbour.  Unusable vectors (see ``usable``)
    and those of another length than most take no part; nor do rows with a null
    vec_id.  Repeated rows count once.

    Equal vectors are filed once with their k + 1 smallest ids, more than any
    query can return, so many copies of one vector do not fill a leaf.
    """
    rows = vectors.select("vec_id", "embedding", asks.alias("asks")).filter(usable("embedding") & F.col("vec_id").isNotNull())
    common = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("embedding") == (common.n if common else 0))
    first_ids = Window.partitionBy("embedding").orderBy("vec_id")
    filed = (rows.select("vec_id", "embedding").withColumn("nth", F.dense_rank().over(first_ids)).filter(F.col("nth") <= k + 1)
             .groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
             .select(F.col("ids")[0].alias("class_id"), "embedding", "ids").checkpoint())
    asking = rows.filter("asks").select("vec_id", "embedding").distinct()
    asked = asking.select("embedding").distinct().join(filed, "embedding").select("class_id", "embedding").checkpoint()
    count = filed.count()
    sample = bounded_sample(filed.select("class_id", "embedding"), "class_id", sample_rows).select("embedding").toArrow()
    width = common.n if common else 1
    points = _unit(_matrix(sample["embedding"])) if len(sample) else np.zeros((0, width), np.float32)
    trees = fit_forest(points, count)
    forest = vectors.sparkSession.sparkContext.broadcast(trees)
    # Picked by another hash than the trees' sample, which would hold all of them.
    measured = bounded_sample(asked.withColumn("pick", F.hash("class_id")), "pick", MEASURED_QUERIES).select("class_id", "embedding").toArrow()
    opened = OPENED_LEAVES
    if len(measured):
        queries = _unit(_matrix(measured["embedding"]))
        opened = leaves_to_open(trees, queries, *_true_neighbors(filed, measured["class_id"].to_numpy(), queries, k))

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = _unit(_matrix(batch["embedding"]))
                for number, tree in enumerate(forest.value):
                    yield _in_leaves(batch, np.arange(len(unit)), np.full(len(unit), number), tree.leaves(unit), False)

    # A sample leaf stands for this many vectors or fewer than LEAF_ROWS.
    blocks = max(1, -(-SAMPLE_LEAF * count // (max(len(points), 1) * LEAF_ROWS)))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = [(i, *leaf) for i, v in enumerate(_unit(_matrix(batch["embedding"])))
                         for leaf in islice(leaves_in_order(forest.value, v), opened)]
                yield _in_leaves(batch, *np.array(found).T, True)

    schema = "tree int, leaf int, class_id long, embedding array<float>, asks boolean"
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    in_leaves = (filed.select("class_id", "embedding").mapInArrow(file, schema)
                 .withColumn("block", F.pmod(F.xxhash64("class_id"), F.lit(blocks)).cast("int"))
                 .unionByName(asked.mapInArrow(ask, schema).withColumn("block", every_block)))
    ranked = in_leaves.groupBy("tree", "leaf", "block").applyInArrow(_rank_leaf(k + 1), "asked long, class_id long, score double")
    best = Window.partitionBy("asked").orderBy(F.desc("score"), "class_id")
    # k + 1 classes hold at least k vectors other than the query's own.
    classes = (ranked.groupBy("asked", "class_id").agg(F.max("score").alias("score"))
               .withColumn("nth", F.row_number().over(best)).filter(F.col("nth") <= k + 1))
    near = classes.join(filed.select("class_id", "ids"), "class_id").select("asked", "score", F.explode("ids").alias("vec_id"))
    top = Window.partitionBy("asked").orderBy(F.desc("score"), "vec_id")
    near = near.withColumn("nth", F.row_number().over(top)).filter(F.col("nth") <= k + 1)
    askers = (asking.withColumnRenamed("vec_id", "query_id")
              .join(filed.select("embedding", F.col("class_id").alias("asked")), "embedding").select("query_id", "asked"))
    listed = near.groupBy("asked").agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id", "score"))).alias("near"))
    others = F.filter("near", lambda x: x.vec_id != F.col("query_id"))
    return (askers.join(listed, "asked").select("query_id", F.posexplode(F.slice(others, 1, k)).alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.score"))


def _in_leaves(batch: pa.RecordBatch, rows: np.ndarray, trees: np.ndarray, leaves: np.ndarray, asks: bool) -> pa.RecordBatch:
    taken = batch.take(pa.array(rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(trees, pa.int32()), pa.array(leaves, pa.int32()), taken["class_id"], taken["embedding"],
         pa.array(np.full(len(rows), asks))], ["tree", "leaf", "class_id", "embedding", "asks"])


def _rank_leaf(k: int):
    def rank(leaf: pa.Table) -> pa.Table:
        asks = leaf["asks"].to_numpy()
        vectors = _matrix(leaf["embedding"]).astype(np.float64)
        ids = leaf["class_id"].to_numpy()
        order = np.flatnonzero(~asks)[np.argsort(ids[~asks])]
        held, held_ids = vectors[order], ids[order]
        lengths = np.sqrt((held * held).sum(axis=1))
        out = []
        for i in np.flatnonzero(asks) if len(held) else ():
            query = vectors[i]
            scores = (held * query).sum(axis=1) / (lengths * np.sqrt((query * query).sum()))
            best = np.argsort(-scores, kind="stable")[:k]
            out.append((np.full(len(best), ids[i]), held_ids[best], scores[best]))
        columns = [np.concatenate(c) for c in zip(*out)] if out else [ids[:0], ids[:0], np.zeros(0)]
        return pa.table(dict(zip(("asked", "class_id", "score"), columns)))
    return rank


def embedding_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth row of the embeddings table, searched among all rows."""
    return nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)

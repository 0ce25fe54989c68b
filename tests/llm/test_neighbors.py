"""Nearest neighbours of random vectors against brute force."""

import numpy as np
from pyspark.sql import functions as F

from playmart.llm import neighbors


def test_recall_stays_when_there_are_many_leaves(spark, monkeypatch):
    # Small leaves stand for a large table: the least number of leaves holds few of the vectors.
    monkeypatch.setattr(neighbors.fit_forest, "__defaults__", (neighbors.TREES, 16))
    vectors = np.random.default_rng(1).normal(size=(4000, 32)).astype(np.float32)
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = {(r.query_id, r.vec_id) for r in neighbors.nearest(rows, F.col("vec_id") % 20 == 0).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = unit[::20] @ unit.T
    scores[np.arange(200), np.arange(0, 4000, 20)] = -1
    true = {(20 * q, int(i)) for q, row in enumerate(scores) for i in np.argsort(-row)[:5]}
    assert len(found & true) >= 0.9 * len(true)

"""Graph and similarity operators against brute-force versions on small built inputs."""

import datetime
import itertools
import random

import numpy as np
import pytest

from playmart.llm.storage import stored
from playmart.operators import graph
from playmart.operators.graph import connected_components, pagerank
from playmart.operators.similarity import similar_sets
from playmart.plans import graphs


def test_pagerank_matches_power_iteration(spark):
    edges = [("a", "b", 2.0), ("b", "c", 1.0), ("c", "a", 1.0), ("a", "c", 1.0), ("d", "a", 1.0),
             ("a", "b", 1.0)]
    nodes = ["a", "b", "c", "d", "e"]  # "e" has no edges; "c" and "e" spread mass evenly
    got = {r.id: r.score for r in pagerank(
        spark.createDataFrame([(n,) for n in nodes], "id string"),
        spark.createDataFrame(edges, "src string, dst string, weight double")).collect()}
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((5, 5))
    for s, d, x in edges:
        w[idx[s], idx[d]] += x
    out = w.sum(1)
    r = np.full(5, 0.2)
    for _ in range(2000):
        contrib = (r[out > 0] / out[out > 0]) @ w[out > 0]
        r = 0.15 / 5 + 0.85 * (contrib + r[out == 0].sum() / 5)
    assert sum(got.values()) == pytest.approx(1.0)
    for n in nodes:
        assert got[n] == pytest.approx(r[idx[n]], abs=1e-9)


def test_components_are_named_by_smallest_member(spark):
    edges = [("b", "c"), ("c", "d"), ("x", "y"), ("d", "b2"), ("z", "z")]
    nodes = ["b", "c", "d", "b2", "x", "y", "z", "lonely"]
    got = {r.id: (r.component, r.component_size) for r in connected_components(
        spark.createDataFrame([(n,) for n in nodes], "id string"),
        spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == {"b": ("b", 4), "c": ("b", 4), "d": ("b", 4), "b2": ("b", 4),
                   "x": ("x", 2), "y": ("x", 2), "z": ("z", 1), "lonely": ("lonely", 1)}


def test_similar_sets_finds_every_close_pair(spark):
    rnd = random.Random(5)
    base = [set(rnd.sample(range(60), 12)) for _ in range(15)]
    sets = {}
    for i, s in enumerate(base):
        sets[f"u{i}"] = s
        near = set(s)
        near.discard(next(iter(s)))  # a near copy
        sets[f"v{i}"] = near
    sets["solo"] = {1000}
    sets["solo2"] = {1000}
    rows = [(u, str(x)) for u, s in sets.items() for x in s]
    got = {(r.a, r.b): r.jaccard for r in similar_sets(
        spark.createDataFrame(rows, "id string, item string")).collect()}
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.7:
            assert got[(a, b)] == pytest.approx(j)
        if (a, b) in got:
            assert j >= 0.5 and got[(a, b)] == pytest.approx(j)


def test_similar_sets_with_hot_items_and_equal_sets(spark):
    rnd = random.Random(8)
    # Every set holds the same three common items; many sets are equal or differ by one item.
    sets = {f"u{i:03d}": {"x", "y", "z", *(str(rnd.randrange(8)) for _ in range(i % 7))} for i in range(120)}
    rows = [(u, x) for u, s in sets.items() for x in s] + [("u000", "x"), (None, "x"), ("nobody", None)]
    got = [(r.a, r.b, r.jaccard) for r in similar_sets(spark.createDataFrame(rows, "id string, item string")).collect()]
    wanted = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in itertools.combinations(sorted(sets), 2)
              if 10 * len(sets[a] & sets[b]) >= 7 * len(sets[a] | sets[b])}
    assert len(got) == len(wanted) and {(a, b): j for a, b, j in got} == pytest.approx(wanted)


def test_pagerank_of_separate_graphs_takes_few_steps(spark, monkeypatch):
    # Separate rings with one shortcut each: plain steps lose only 15 % of the error each, so they would take about 170.
    rings = [[f"{ring}{i}" for i in range(6)] for ring in "abc"]
    edges = [(ring[i], ring[(i + 1) % 6], 1.0) for ring in rings for i in range(6)] + [("a0", "a3", 2.0), ("b0", "b2", 1.0), ("c0", "a1", 1.0)]
    steps = []
    monkeypatch.setattr(graph, "stored", lambda rows, label: steps.append(label) or stored(rows, label))
    got = {r.id: r.score for r in pagerank(spark.createDataFrame([(n,) for ring in rings for n in ring], "id string"),
                                           spark.createDataFrame(edges, "src string, dst string, weight double")).collect()}
    out = {n: sum(w for s, _, w in edges if s == n) for n in got}
    for n in got:
        assert got[n] == pytest.approx(0.15 / 18 + 0.85 * sum(got[s] * w / out[s] for s, d, w in edges if d == n), abs=1e-11)
    assert steps.count("ranks") < 80


def test_artist_transitions_cross_hours_but_not_users(spark):
    hour = datetime.timedelta(hours=1)
    start = datetime.datetime(2020, 1, 1)
    plays = [("u", start, "a"), ("u", start + hour / 2, "b"), ("u", start + 5 * hour, "a"), ("u", start + 5 * hour, "b"), ("u", start + 6 * hour, "b"),
             ("v", start + 7 * hour, "c"), (None, start, "a"), (None, start + hour, "c")]
    rows = spark.createDataFrame([(user, at, artist, "s") for user, at, artist in plays], "user_id string, start_time timestamp_ntz, artist_id string, song_id string")
    assert {tuple(r) for r in graphs.artist_transitions(rows).collect()} == {("a", "b", 2.0), ("b", "a", 1.0), ("a", "c", 1.0)}

"""Whitened components against an eigendecomposition in numpy; all vectors are made up."""

import numpy as np
import pytest

from playmart.llm.whitening import Whitening, whitened_vectors


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "clash") for i, v in enumerate(vectors)],
                                 "vec_id long, embedding array<float>, component string")


def check(rows, vectors, components=4):
    """Compare all returned rows with the components of the different vectors."""
    x = np.floor(256 * np.asarray(vectors, np.float32).astype(float)).astype(int)
    different = np.unique(x, axis=0)
    n, sums = len(different), different.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(different.T, bias=True))
    wanted = (x - sums / n) @ directions[:, ::-1][:, :components] / np.sqrt(values[::-1][:components])
    found = np.array([r.whitened for r in rows]).reshape(-1, components)
    signs = np.sign((found * wanted).sum(axis=0))
    assert np.allclose(found * signs, wanted, atol=1e-8)
    assert [r.deviation for r in rows[::components]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert {r.n for r in rows} == {n} and max(r.identity_error for r in rows) < 1e-9
    assert np.allclose([r.explained for r in rows[:components]], values[::-1][:components] / values.sum(), rtol=1e-9)


def ordered(found):
    return sorted(found.collect(), key=lambda r: (r.vec_id, r.component))


def test_components_equal_eigenvectors(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(size=(400, 12)) * np.geomspace(3, 0.02, 12)
    vectors[200:300] = vectors[7]
    check(ordered(whitened_vectors(table(spark, vectors))), vectors)


def test_components_of_nearly_dependent_dimensions(spark):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(300, 4))
    # A copied dimension, a constant one and one that differs from another by single steps.
    vectors = np.column_stack([vectors, vectors[:, 0], np.ones(300), vectors[:, 1] + random.integers(0, 2, 300) / 256])
    check(ordered(whitened_vectors(table(spark, vectors))), vectors)


def test_unusable_vectors_are_left_out(spark):
    good = np.random.default_rng(3).normal(size=(50, 3))
    odd = [None, [1, None, 2], [1, float("nan"), 2], [float("inf"), 0, 0], [1, 2], []]
    rows = ordered(whitened_vectors(table(spark, [*good, *odd]), components=2))
    assert {r.vec_id for r in rows} == set(range(50))
    check(rows, good, 2)


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1, 2]], [[1, 2]] * 5])
def test_vectors_that_do_not_vary_have_no_components(spark, vectors):
    assert whitened_vectors(table(spark, vectors)).collect() == []


def test_deviation_is_exact_or_null():
    fitted = Whitening(3, np.array([2**30, 1], object), np.eye(2), np.ones(2), 2.0)
    assert fitted.deviations(np.array([[0, 0], [2**31, 5]])) == [2**60 + 1, None]
    assert fitted.deviations(np.array([[0, 0]])) == [2**60 + 1]

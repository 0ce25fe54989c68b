"""Whitening of embeddings: uncorrelated components of unit variance.

The centred vectors A are factored as Q R by repeated Cholesky steps.  A step sums
A'A over all tasks, takes its Cholesky factor and divides the rows by it with
triangular solves; the first step is shifted so that it succeeds for nearly dependent
dimensions too, and the next ones make the rows orthogonal to double precision.  The
product of the factors is R, and its singular vectors and values are the principal
components of A.  Working on R instead of A'A keeps the small components exact.

Only matrices as large as the square of the dimension reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.storage import stored
from playmart.sources.tables import read_table

# Components returned, and steps per unit of a vector's entry.
COMPONENTS = 4
STEPS = 256
# Orthogonalising passes: a shifted one and two that correct it.
PASSES = 3
# Components with less than this share of the largest variance are rounding noise.
LEAST_VARIANCE = 1e-13
LARGEST_LONG = 2**63 - 1


@dataclass(frozen=True)
class Whitening:
    """Count and exact sums of the fitted vectors, and their components with largest variance first."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - (self.sums / self.n).astype(float)

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's value on each component; over the fitted vectors these have variance 1 and no correlation."""
        return self.centred(vectors) @ self.directions / np.sqrt(self.variances)

    def deviations(self, vectors: np.ndarray) -> list[int | None]:
        """Sum of (n x - sums)^2 over the dimensions, exact; None where it is no 64-bit number."""
        off = self.n * vectors.astype(object) - self.sums
        if not len(off) or max(abs(off.min()), abs(off.max())) ** 2 * off.shape[1] <= LARGEST_LONG:
            return (off.astype(np.int64) ** 2).sum(axis=1).tolist()
        return [total if total <= LARGEST_LONG else None for total in (off ** 2).sum(axis=1)]


def usable(vector: str | Column) -> Column:
    """Whether a vector is given and all its entries are finite numbers."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)), F.lit(False))


def in_steps(vector: str | Column, steps: int = STEPS) -> Column:
    """A vector's entries as whole numbers of steps, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed_products(vectors: DataFrame, size: int, rows_of) -> np.ndarray:
    """Sum of r'r over the rows r that ``rows_of`` makes of the vectors: a matrix of ``size`` x ``size``."""
    low, high = np.tril_indices(size)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                rows = rows_of(_matrix(batch["x"]))
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(low), pa.array(high), pa.array(total[low, high])], ["i", "j", "value"])

    cells = vectors.mapInArrow(products, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    out = np.zeros((size, size))
    i, j = cells["i"].to_numpy(), cells["j"].to_numpy()
    out[i, j] = out[j, i] = cells["value"].to_numpy()
    return out


def _cholesky(products: np.ndarray, shift: float) -> np.ndarray:
    """Upper factor of a matrix; dependent dimensions get the smallest shift that lets it exist."""
    while True:
        try:
            return np.linalg.cholesky(products + shift * np.eye(len(products))).T
        except np.linalg.LinAlgError:
            shift = max(10 * shift, np.finfo(float).eps * np.trace(products))


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on whole-number vectors (x) of one length; None if there are none or they do not vary."""
    sums = (vectors.select(F.posexplode("x").alias("i", "x")).groupBy("i").agg(F.count("*").alias("n"), F.sum("x").alias("s"))
            .orderBy("i").collect())
    if not sums:
        return None
    n, size = sums[0].n, len(sums)
    mean = np.array([row.s for row in sums]) / n
    factors: list[np.ndarray] = []

    def orthogonal(x: np.ndarray) -> np.ndarray:
        rows = (x - mean).T
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows)
        return rows.T

    for number in range(PASSES):
        products = _summed_products(vectors, size, orthogonal)
        if not products.any():
            return None
        # The rounding error of the sums, by which a computed A'A can fall short of being positive.
        shift = 0.0 if number else 11 * size * (size + 1) * np.finfo(float).eps * float(np.linalg.norm(products, 2))
        factors.append(_cholesky(products, shift))
    combined = np.eye(size)
    for factor in factors:
        combined = factor @ combined
    _, lengths, directions = np.linalg.svd(combined)
    variances = lengths ** 2 / n
    kept = np.flatnonzero(variances > LEAST_VARIANCE * variances[0])[:components]
    return Whitening(n, np.array([row.s for row in sums], object), directions[kept].T, variances[kept], float(variances.sum()))


def whitened_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whiten vectors (vec_id, embedding): a row for each vector and component, numbered from 1.

    Returns vec_id, component, n (vectors fitted on: every different vector once),
    deviation (the exact squared distance from the mean, times n^2), whitened, explained
    (the component's share of all variance) and identity_error (the largest entry by which
    the whitened covariance differs from the identity, the same in all rows).

    Vectors that are null or hold a null or non-finite entry are left out, as are those of
    another length than most (the shorter on ties).  Repeated rows and null ids stay.
    Dimensions without variance give no component, so equal vectors alone give no rows.
    A deviation beyond 64 bits is null.
    """
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    rows = vectors.select("vec_id", "embedding").filter(usable("embedding"))
    common = rows.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    spark = vectors.sparkSession
    if common is None:
        return spark.createDataFrame([], schema)
    rows = stored(rows.filter(F.size("embedding") == common.length).select("vec_id", in_steps("embedding").alias("x")), "vectors")
    different = stored(rows.select("x").distinct(), "different_vectors")
    fitted = fit_whitening(different, components)
    if fitted is None:
        return spark.createDataFrame([], schema)
    kept = len(fitted.variances)
    covariance = _summed_products(different, kept, fitted.whiten) / fitted.n
    error = float(np.abs(covariance - np.eye(kept)).max())
    explained = fitted.variances / fitted.total_variance

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch["x"])
                each = np.repeat(np.arange(len(x)), kept)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"].cast(pa.int64()).take(pa.array(each)), pa.array(np.tile(np.arange(1, kept + 1), len(x)), pa.int32()),
                     pa.array(np.full(len(each), fitted.n), pa.int64()), pa.array(fitted.deviations(x), pa.int64()).take(pa.array(each)),
                     pa.array(fitted.whiten(x).ravel()), pa.array(np.tile(explained, len(x))), pa.array(np.full(len(each), error))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(apply, schema)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four largest whitened components of every row of the embeddings table."""
    return whitened_vectors(read_table(spark, data_dir, "embeddings"))

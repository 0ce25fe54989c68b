"""Bounded samples of labelled rows for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Parts of the hash range that a sample's share is expressed in.
SHARES = 1 << 20


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` rows, or all if there are fewer, picked by a hash of ``key``.

    The same rows are picked whatever the partitioning.
    """
    count = rows.count()
    if count <= size:
        return rows
    return rows.filter(F.pmod(F.xxhash64(key), F.lit(SHARES)) < int(SHARES * size / count))

"""A stored table that is merged with small batches.

The table is divided into parts by a hash of its key, and a merge reads and rewrites only
the parts it has rows for.  Every part has two slots: the newest rows stay in one while a
merge writes the other, so a merge that is stopped at any moment loses nothing and can be
run again, and no more than one older copy is kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class PartedTable:
    """Rows at ``path`` with the columns of ``schema`` (DDL), one or more for each ``key``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, parts: int = 32):
        self.spark, self.path, self.schema, self.key, self.parts = spark, path, schema, key, parts
        self.columns = spark.createDataFrame([], schema).columns
        self.versions = self._stored_versions()

    def _all(self) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, version bigint, part int, slot int").parquet(self.path)

    def _stored_versions(self) -> dict[tuple[int, int], int]:
        """The version in each slot of each part: at most two values a part."""
        hadoop_path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path)
        if not hadoop_path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path):
            return {}
        return {(r.part, r.slot): r.v for r in self._all().groupBy("part", "slot").agg(F.max("version").alias("v")).collect()}

    def _newest(self, before: float = float("inf")) -> dict[int, int]:
        """For each part, the slot with the newest version below ``before``."""
        found: dict[int, tuple[int, int]] = {}
        for (part, slot), version in self.versions.items():
            if version < before:
                found[part] = max(found.get(part, (-1, 0)), (version, slot))
        return {part: slot for part, (_, slot) in found.items()}

    def _read(self, slots: dict[int, int]) -> DataFrame:
        if not slots:
            return self.spark.createDataFrame([], f"{self.schema}, part int")
        chosen = [F.col("part").isin([p for p, s in slots.items() if s == slot]) & (F.col("slot") == slot) for slot in (0, 1)]
        return self._all().filter(chosen[0] | chosen[1]).select(*self.columns, "part")

    def rows(self) -> DataFrame:
        """The newest rows of all parts."""
        return self._read(self._newest()).select(*self.columns)

    def merge(self, version: int, new: DataFrame, combine: Callable[[DataFrame, list[str]], DataFrame]) -> None:
        """Merge ``new`` rows as batch ``version``; running a batch again replaces what it wrote.

        ``combine`` gets the stored and new rows of the touched parts and the columns to group by.
        """
        placed = new.select(*self.columns, F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int").alias("part"))
        touched = [r.part for r in placed.select("part").distinct().collect()]
        if not touched:
            return
        base = {part: slot for part, slot in self._newest(version).items() if part in touched}
        target = {part: 1 - base.get(part, 1) for part in touched}
        both = self._read(base).unionByName(placed).repartition("part")
        slot: Column = F.col("part").isin([part for part in touched if target[part]]).cast("int")
        (combine(both, ["part", self.key]).select(*self.columns, F.lit(version).cast("bigint").alias("version"), "part", slot.alias("slot"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part", "slot").parquet(self.path))
        self.versions.update({(part, target[part]): version for part in touched})

"""Contiguous shards of nearly equal bytes, by global prefix sums.

Documents are put in doc_id order by range partitioning; each partition reports
its bytes and rows, sums over these few totals say where every partition begins,
and a document's shard follows from the number of bytes before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm.storage import stored
from playmart.sources.tables import read_table

SHARDS = 16


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Deal documents (doc_id, text) into shards 0 to ``shards`` - 1 of nearly equal size.

    Returns doc_id, size (UTF-8 bytes of the text and 1), text_crc32, shard and slot
    (the place in the shard, from 0).  Shards follow each other in doc_id order, so
    a shard's size is off its equal part by less than one document at either end.
    A null text counts as empty, a null doc_id comes first, and repeated rows have
    places of their own.
    """
    text = F.coalesce("text", F.lit(""))
    order = ["doc_id", "text_crc32", "size"]
    rows = stored(
        docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
        .repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "shards")
    # One row a partition, so the single task of this window and the broadcast stay small.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    parts = parts.select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                         F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
                         F.sum("bytes").over(Window.partitionBy()).alias("total"))
    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    start = F.col("bytes_before") + F.sum("size").over(within) - F.col("size")
    placed = rows.join(F.broadcast(parts), "part").select(
        "doc_id", "size", "text_crc32", F.expr("rows_before").alias("rows_before"),
        (F.col("rows_before") + F.row_number().over(within) - 1).alias("place"),
        F.floor(start.cast("decimal(38,0)") * shards / F.col("total")).cast("int").alias("shard"))
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shards of the whole documents table by the law of equal bytes."""
    dealt = shard_by_bytes(read_table(spark, data_dir, "documents"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))

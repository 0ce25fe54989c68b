"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), works on every document that the stage
before it kept, and returns a DataFrame that is written before the next one
starts.  All but the last return the columns of the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.decontamination import copied_texts
from playmart.llm.language import UNKNOWN, identify_language, learn_profiles
from playmart.llm.near_duplicates import near_duplicate_groups
from playmart.llm.packing import pack_documents
from playmart.llm.personal_data import without_personal_data
from playmart.llm.storage import stored
from playmart.operators.ids import assign_dense_ids
from playmart.sources.tables import read_table


def keep_written_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are in no language: null texts and texts without letters."""
    language = identify_language("text", learn_profiles(docs))["lang"]
    return docs.filter(F.coalesce(language, F.lit("")) != UNKNOWN)


def _same_text(docs: DataFrame, texts: DataFrame) -> Column:
    """Whether a document is one of ``texts`` (id, text_hash); an id can occur with several texts."""
    return (docs["doc_id"] == texts["id"]) & (F.xxhash64(docs["text"]) == texts["text_hash"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group, and repeated rows once."""
    ids = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"))
    # Texts are compared only where an id occurs again.
    again = stored(ids.groupBy("id").agg(F.count("*").alias("n"), F.min("text_hash").alias("low"), F.max("text_hash").alias("high"))
                   .filter("n > 1"), "repeated_ids")
    if again.filter("id is not null and low != high").isEmpty():
        copies = stored(near_duplicate_groups(docs).filter(~F.col("kept")).select("doc_id").distinct(), "copies")
        kept = docs.join(copies, "doc_id", "left_anti").select(docs.columns)
    else:
        # Texts that share an id are documents of their own, so all are numbered in the order of their ids.
        numbers = stored(assign_dense_ids(ids.filter("id is not null").distinct(), ["id", "text_hash"], "number"), "numbers")
        numbered = docs.join(numbers, _same_text(docs, numbers)).select(F.col("number").alias("doc_id"), docs["text"])
        copies = near_duplicate_groups(numbered).filter(~F.col("kept")).select(F.col("doc_id").alias("number")).distinct()
        copies = stored(numbers.join(copies, "number", "left_semi"), "copies")
        kept = docs.join(copies, _same_text(docs, copies), "left_anti")
    same_id = kept["doc_id"].eqNullSafe(again["id"])
    return (kept.join(again, same_id, "left_anti")
            .unionByName(kept.join(again, same_id, "left_semi").dropDuplicates(["doc_id", "text"])))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.  A document without doc_id stays."""
    copies = copied_texts(docs, read_table(spark, data_dir, "benchmark"))
    copies = stored(copies.select(F.col("doc_id").alias("id"), "text_hash").distinct(), "benchmark_copies")
    return docs.join(copies, _same_text(docs, copies), "left_anti")


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in every text by its kind; n_chars follows the new text."""
    masked = docs.withColumn("text", without_personal_data("text"))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language_identification", keep_written_language),
    ("near_duplicates", keep_one_of_each),
    ("benchmark_decontamination", drop_benchmark_copies),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs

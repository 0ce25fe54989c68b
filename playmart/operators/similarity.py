"""Exact set-similarity join by prefix filtering.

Items are ordered from rare to common.  Two sets of similarity ``percent`` or more must
share an item among the first few of each, so only sets that meet in such a prefix are
compared, and only if their sizes allow it.  The common items, which very many sets hold,
lie behind the prefixes of all but very small sets.  Equal sets are compared once: they
are a class, and its members are put back at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _least_shared(size: Column, percent: int) -> Column:
    """The items that a set shares at least with a similar one: ``percent`` of its size, rounded up."""
    return F.ceil(size * percent / 100).cast("int")


def similar_sets(sets: DataFrame, percent: int = 70) -> DataFrame:
    """(a, b, jaccard) with a < b for all pairs of sets (id, item) whose Jaccard similarity reaches ``percent``.

    Repeated rows count once; rows with a null id or item are ignored.
    """
    sets = sets.select("id", "item").filter("id is not null and item is not null").distinct()
    common = sets.groupBy("item").agg(F.count("*").alias("holders"))
    ordered = (sets.join(common, "item").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("holders", "item"))).alias("items"))
               .select("id", F.col("items.item").alias("items"), F.xxhash64("items.item").alias("hash")))
    members = ordered.groupBy("hash", "items").agg(F.min("id").alias("class"), F.collect_list("id").alias("ids")).checkpoint()
    classes = members.select("class", "items", F.size("items").alias("n"))
    # A set that shares none of these items lacks one item too many.
    prefix = F.slice("items", 1, F.col("n") - _least_shared(F.col("n"), percent) + 1)
    starts = classes.select("class", "n", F.explode(prefix).alias("item"))
    left, right = starts.toDF("a", "na", "item"), starts.toDF("b", "nb", "item")
    fits = (F.col("a") < F.col("b")) & (100 * F.least("na", "nb") >= percent * F.greatest("na", "nb"))
    pairs = left.join(right, "item").filter(fits).select("a", "b").distinct()
    shared = F.size(F.array_intersect("items_a", "items_b"))
    compared = (pairs.join(classes.select(F.col("class").alias("a"), F.col("items").alias("items_a")), "a")
                .join(classes.select(F.col("class").alias("b"), F.col("items").alias("items_b")), "b")
                .select("a", "b", shared.alias("both"), (F.size("items_a") + F.size("items_b") - shared).alias("all"))
                .filter(100 * F.col("both") >= percent * F.col("all")))
    links = compared.select("a", "b", (F.col("both") / F.col("all")).alias("jaccard"))
    # Members of one class are similar to each other as well.
    links = links.unionByName(members.filter(F.size("ids") > 1).select(F.col("class").alias("a"), F.col("class").alias("b"), F.lit(1.0).alias("jaccard")))
    member = members.select("class", F.explode("ids").alias("id"))
    found = links.join(member.toDF("a", "one"), "a").join(member.toDF("b", "other"), "b")
    same = F.col("a") == F.col("b")
    return (found.filter(~same | (F.col("one") < F.col("other")))
            .select(F.least("one", "other").alias("a"), F.greatest("one", "other").alias("b"), "jaccard"))

"""How quality filters act on each other, for every order in which they can run.

Five rules may remove a document.  What a rule removes depends on the rules before
it, so the audit replays all 120 orders: it counts what every step keeps and removes,
what it would have removed had earlier steps not done so, and which good and toxic
documents it costs.

Documents with the same failures behave alike.  They are counted once by their mask of
failures; each of these few cells then folds over the array of orders, and the results
are summed element by element.  The corpus is read once, whatever the number of orders.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.sources.tables import read_table

WORDS = r"([^\x20\x09-\x0D]+)"
# The rules by letter; rule i sets bit i of a mask.
FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")

FILTER_AUDIT_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
failing AS (
  SELECT doc_id, part,
         CASE WHEN len(words) < 100 THEN 'A' ELSE '' END
         || CASE WHEN 100 * len(list_distinct(words)) < 80 * len(words) THEN 'B' ELSE '' END
         || CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 10 * length(text) THEN 'C' ELSE '' END
         || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
         || CASE WHEN doc_id > min(doc_id) OVER (PARTITION BY text) THEN 'E' ELSE '' END AS failed
  FROM texts),
cells AS (
  SELECT part, failed, count(*) AS n, count(*) FILTER (quality = 1) AS good, count(*) FILTER (toxic = 1) AS toxic
  FROM failing LEFT JOIN labels USING (doc_id) GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS l),
orders AS (
  SELECT a.l || b.l || c.l || d.l || e.l AS filter_order
  FROM letters a JOIN letters b ON b.l != a.l JOIN letters c ON c.l NOT IN (a.l, b.l)
  JOIN letters d ON d.l NOT IN (a.l, b.l, c.l) JOIN letters e ON e.l NOT IN (a.l, b.l, c.l, d.l)),
steps AS (
  SELECT filter_order, step, substr(filter_order, step, 1) AS filter, substr(filter_order, 1, step - 1) AS earlier
  FROM orders, range(1, 6) AS s(step)),
folded AS (
  SELECT part, filter_order, step, filter, n, good, toxic, failed,
         contains(failed, filter) AS fails, translate(earlier, failed, '') != earlier AS gone
  FROM cells, steps),
summed AS (
  SELECT part, filter_order, step, filter,
         sum(CASE WHEN gone OR fails THEN 0 ELSE n END) AS kept,
         sum(CASE WHEN fails AND NOT gone THEN n ELSE 0 END) AS removed,
         sum(CASE WHEN fails AND gone THEN n ELSE 0 END) AS redundant,
         sum(CASE WHEN failed = filter THEN n ELSE 0 END) AS unique_fails,
         sum(CASE WHEN fails AND NOT gone THEN good ELSE 0 END) AS good_lost,
         sum(CASE WHEN fails AND NOT gone THEN toxic ELSE 0 END) AS toxic_lost
  FROM folded GROUP BY ALL)
SELECT part, filter_order, CAST(step AS INTEGER) AS step, CAST(kept AS BIGINT) AS kept, CAST(removed AS BIGINT) AS removed,
       CAST(redundant AS BIGINT) AS redundant, CAST(unique_fails AS BIGINT) AS unique_fails,
       CAST(good_lost AS BIGINT) AS good_lost, CAST(toxic_lost AS BIGINT) AS toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, filter) AS BIGINT) AS shapley
FROM summed"""


def _bit(letter: str) -> int:
    return 1 << FILTERS.index(letter)


def text_failures(text: Column) -> Column:
    """Mask of the rules that a text fails by itself.

    A: fewer than 100 words; B: fewer than 80 % of the words are different; C: more than
    10 % of the characters are capitals A-Z; D: it holds one of ``#$%&*|``.
    """
    words = F.regexp_extract_all(text, F.lit(WORDS), F.lit(1))
    failed = {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    return sum((F.when(fails, _bit(letter)).otherwise(0) for letter, fails in failed.items()), F.lit(0))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents (doc_id, text, lang) counted by ``part`` (their language) and ``mask`` of failed rules.

    Returns part, mask, n, good and toxic (how many of the n have that label).  Rule E
    fails where a smaller doc_id has the same text; a null doc_id is smaller than all
    others.  A null text counts as empty and a null language as ''.  Repeated rows each
    count, and copies of one id do not make each other fail.  Repeated labels of a
    document count once, as 1 if any of them is 1.
    """
    text = F.coalesce("text", F.lit(""))
    marks = labels.filter("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.bool_or(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.bool_or(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text_failures(text).alias("mask"),
                       F.unhex(F.sha2(text, 256)).alias("digest")).join(marks, "doc_id", "left")
    alike = ["digest", "part", "mask", "good", "toxic"]
    # A text with very many copies shrinks to a few rows before its smallest id is sought.
    copies = (rows.groupBy("doc_id", *alike).agg(F.count("*").alias("n"))
              .groupBy(*alike).agg(F.sum("n").alias("n"), F.min(F.struct("doc_id", "n")).alias("first"))
              .withColumn("smallest", F.min("first").over(Window.partitionBy("digest"))))
    originals = F.when(F.col("first.doc_id").eqNullSafe(F.col("smallest.doc_id")), F.col("first.n")).otherwise(0)
    split = F.explode(F.array(F.struct(F.col("mask"), originals.alias("n")),
                              F.struct(F.col("mask").bitwiseOR(_bit("E")).alias("mask"), (F.col("n") - originals).alias("n"))))
    cells = copies.select("part", "good", "toxic", split.alias("cell")).select("part", "good", "toxic", "cell.*")
    return cells.groupBy("part", "mask").agg(
        F.sum("n").alias("n"), *[F.sum(F.when(F.col(label), F.col("n")).otherwise(0)).alias(label) for label in ("good", "toxic")])


def _steps(order: Column, number: Column) -> Column:
    """What becomes of a cell at each step of an order, given as the rules' bits."""
    def step(bit: Column, place: Column) -> Column:
        earlier = F.aggregate(F.slice(order, 1, place), F.lit(0), lambda bits, b: bits.bitwiseOR(b))
        fails, gone = F.col("mask").bitwiseAND(bit) != 0, F.col("mask").bitwiseAND(earlier) != 0
        removed = fails & ~gone
        weights = [(~fails & ~gone, "n"), (removed, "n"), (fails & gone, "n"), (F.col("mask") == bit, "n"), (removed, "good"), (removed, "toxic")]
        return F.struct(number.alias("number"), (place + 1).alias("step"), bit.alias("bit"),
                        *[F.when(holds, F.col(count)).otherwise(0).alias(name) for name, (holds, count) in zip(COUNTS, weights)])
    return F.transform(order, step)


def replay_orders(cells: DataFrame) -> DataFrame:
    """Replay every order of the rules over cells (part, mask, n, good, toxic).

    Returns one row per part, filter_order and step: how many documents are kept after it
    and removed by it, how many fail its rule but were removed earlier (redundant) or fail
    no other rule (unique_fails), how many good and toxic ones it removes, and shapley, the
    documents its rule removes in all orders together.
    """
    orders = F.lit([[_bit(letter) for letter in order] for order in ORDERS])
    replayed = cells.select("part", F.explode(F.flatten(F.transform(orders, _steps))).alias("at")).select("part", "at.*")
    summed = replayed.groupBy("part", "number", "step", "bit").agg(*[F.sum(c).alias(c) for c in COUNTS])
    return summed.select(
        "part", F.element_at(F.lit(ORDERS), F.col("number") + 1).alias("filter_order"), "step", *COUNTS,
        F.sum("removed").over(Window.partitionBy("part", "bit")).alias("shapley"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit of the whole documents table."""
    return replay_orders(failure_cells(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")))

"""Toxic documents and their offending sentences by multiple-instance learning.

Only whole documents are labelled.  Each sentence has a score of its own, a
logistic function of the words in it, and a document is toxic if at least one
sentence is: its probability is the noisy-or of its sentences.  Fitting this to
document labels teaches the sentence scores, which then point to the place.

A word counts as itself and by its first four, five and six letters, so unseen
endings are recognised.  Signs are kept if they are clearly more frequent in
toxic documents of the training sample than elsewhere; a sentence without any
has the base score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import textblocks
from playmart.llm.sampling import bounded_sample
from playmart.llm.storage import stored
from playmart.sources.tables import read_table

# Labelled documents to learn from, at most (about), and the bytes of all their texts.  Long texts are as likely to be picked as short ones.
TRAINING_ROWS = 10_000
TRAINING_BYTES = 200_000_000
# Toxic documents that must share a sign, and its surplus there in standard deviations.
LEAST_DOCUMENTS = 5
LEAST_SURPLUS = 5.0
PREFIXES = (4, 5, 6)
TOXIC_FROM = 0.7
# Bits of the table that rules most words out before they are looked up.
FILTER_BITS = 22

SENTENCE_END = np.zeros(256, dtype=bool)
SENTENCE_END[[ord(c) for c in ".!?\n"]] = True


def _signs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all signs with the row and the sentence of each, and each row's number of sentences."""
    data, bounds = textblocks.text_bytes(texts)
    data = textblocks.LOWER[data]
    starts, ends, words = textblocks.word_spans(data, bounds, textblocks.NON_LETTER)
    row = np.repeat(np.arange(len(texts)), np.diff(words))
    closed = np.concatenate([[0], np.cumsum(SENTENCE_END[data])])
    # Sentences are numbered by the ends before them in the text, of which empty ones are dropped.
    key = closed[starts] + row
    fresh = np.ones(len(key), bool)
    fresh[1:] = (key[1:] != key[:-1]) | (row[1:] != row[:-1])
    sentence = np.cumsum(fresh) - 1
    length = ends - starts
    hashes, owners = [textblocks.hash_spans(data, starts, ends)], [np.arange(len(starts))]
    for size in PREFIXES:
        long = np.flatnonzero(length > size)
        hashes.append(textblocks.hash_spans(data, starts[long], starts[long] + size) + np.uint64(size))
        owners.append(long)
    owner = np.concatenate(owners)
    return np.concatenate(hashes), row[owner], sentence[owner], np.bincount(row[fresh], minlength=len(texts))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of the signs, sorted by their hashes, and the base score of a sentence."""

    signs: np.ndarray
    weights: np.ndarray
    base: float

    def places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are known signs, and where."""
        shift = np.uint64(64 - FILTER_BITS)
        possible = np.zeros(1 << FILTER_BITS, bool)
        possible[self.signs >> shift] = True
        rows = np.flatnonzero(possible[hashes >> shift])
        at = np.minimum(np.searchsorted(self.signs, hashes[rows]), max(len(self.signs) - 1, 0))
        hit = self.signs[at] == hashes[rows] if len(self.signs) else np.zeros(0, bool)
        return rows[hit], at[hit]

    def sentence_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Sentences with signs: their row, number and score; and all rows' numbers of sentences."""
        hashes, row, sentence, count = _signs(texts)
        hit, at = self.places(hashes)
        which, first, inverse = np.unique(sentence[hit], return_index=True, return_inverse=True)
        raw = np.bincount(inverse, self.weights[at], len(which)) + self.base
        return row[hit][first], which, 1 / (1 + np.exp(-raw)), count

    def score(self, texts: pa.Array) -> np.ndarray:
        """Probability of each text to be toxic."""
        return self.placed_scores(texts)[0]

    def placed_scores(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of each text to be toxic, and number and score of its worst sentence (-1 where none has a sign)."""
        row, number, scores, count = self.sentence_scores(texts)
        plain = count - np.bincount(row, minlength=len(texts))
        clean = plain * -np.log1p(np.exp(self.base))
        clean += np.bincount(row, np.log1p(-np.minimum(scores, 1 - 1e-12)), len(texts))
        places, worst = np.full(len(texts), -1), np.zeros(len(texts))
        order = np.lexsort((-number, scores, row))
        last = order[np.flatnonzero(np.diff(row[order], append=len(texts)))]
        first = np.cumsum(count) - count
        places[row[last]], worst[row[last]] = number[last] - first[row[last]], scores[last]
        return -np.expm1(clean), places, worst


def _fit(doc: np.ndarray, sentence: np.ndarray, sign: np.ndarray, sentences: np.ndarray, toxic: np.ndarray,
         signs: np.ndarray, steps: int = 400, rate: float = 0.1, shrink: float = 1e-4) -> ToxicityModel:
    """Fit weights by gradient ascent (Adam) on the likelihood of the document labels."""
    of, first, inverse = np.unique(sentence, return_index=True, return_inverse=True)
    owner = doc[first]
    plain = sentences - np.bincount(owner, minlength=len(toxic))
    values = np.concatenate([np.full(len(signs), 1.0), [-7.0]])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, steps + 1):
        raw = np.bincount(inverse, values[sign], len(of)) + values[-1]
        p, base = 1 / (1 + np.exp(-raw)), 1 / (1 + np.exp(-values[-1]))
        clean = np.exp(np.bincount(owner, -np.logaddexp(0, raw), len(toxic)) - plain * np.logaddexp(0, values[-1]))
        # Of the log likelihood by a sentence's raw score: its p times this.
        pull = np.where(toxic, clean / np.maximum(1 - clean, 1e-6), -1.0)
        each = pull[owner] * p
        slope = np.concatenate([np.bincount(sign, each[inverse], len(signs)), [each.sum() + (pull * plain).sum() * base]])
        slope = slope / len(toxic) - shrink * np.concatenate([values[:-1], [0.0]])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        values = values + rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-9)
        values[-1] = min(values[-1], -5.0)
    return ToxicityModel(signs, values[:-1], float(values[-1]))


def learn_toxicity(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from rows (doc_id, text, toxic); rows with a null text or label are ignored.

    Without toxic examples nothing is learned and every text gets the score 0.
    """
    usable = labelled.select("doc_id", "text", F.col("toxic").cast("int").alias("toxic")).filter(
        "toxic is not null and text is not null")
    sample = bounded_sample(usable, "doc_id", training_rows)
    # Measured on the sample, so that no other text has to travel.
    picked, size = sample.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    if size > TRAINING_BYTES:
        sample = bounded_sample(usable, "doc_id", max(1, picked * TRAINING_BYTES // size))
    sample = stored(sample, "toxicity")
    rows, bad_rows = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not bad_rows:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), -np.inf)
    share = bad_rows / max(rows, 1)
    surplus = (F.col("bad") - share * F.col("seen")) / F.sqrt(F.col("seen") * max(share * (1 - share), 1e-9))
    signs = (sample.mapInArrow(_sign_counts, "sign long, seen long, bad long")
             .groupBy("sign").agg(F.sum("seen").alias("seen"), F.sum("bad").alias("bad"))
             .filter((F.col("bad") >= LEAST_DOCUMENTS) & (surplus >= LEAST_SURPLUS)).select("sign").toArrow())
    known = ToxicityModel(np.sort(signs["sign"].to_numpy().view(np.uint64)), np.zeros(len(signs)), 0.0)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textblocks.slices(batch, "text"):
                hashes, row, sentence, count = _signs(part["text"])
                hit, at = known.places(hashes)
                order = np.argsort(row[hit], kind="stable")
                hit, at = hit[order], at[order]
                bounds = pa.array(np.searchsorted(row[hit], np.arange(part.num_rows + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].cast(pa.int64()), part["toxic"], pa.array(count, pa.int64()),
                     pa.ListArray.from_arrays(bounds, pa.array(sentence[hit], pa.int64())),
                     pa.ListArray.from_arrays(bounds, pa.array(at, pa.int64()))], ["doc_id", "toxic", "sentences", "of", "signs"])

    found = sample.mapInArrow(find, "doc_id long, toxic int, sentences long, of array<long>, signs array<long>").orderBy("doc_id")
    found = found.toArrow().combine_chunks()
    doc = np.repeat(np.arange(len(found)), pc.list_value_length(found["of"]).to_numpy())
    of, at = (pc.list_flatten(found[c]).to_numpy() for c in ("of", "signs"))
    # Sentences were numbered in each task on its own.
    _, sentence = np.unique(np.stack([doc, of]), axis=1, return_inverse=True)
    return _fit(doc, sentence.ravel(), at, found["sentences"].to_numpy(), found["toxic"].to_numpy() == 1, known.signs)


def _sign_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents, and in how many toxic ones, each sign is."""
    for batch in batches:
        for part in textblocks.slices(batch, "text"):
            hashes, row, _, _ = _signs(part["text"])
            order = np.lexsort((row, hashes))
            hashes, row = hashes[order], row[order]
            new = np.ones(len(row), bool)
            new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
            signs, at, seen = np.unique(hashes[new], return_inverse=True, return_counts=True)
            bad = np.bincount(at, part["toxic"].to_numpy()[row[new]] == 1, len(signs))
            yield pa.RecordBatch.from_arrays([pa.array(signs.view(np.int64)), pa.array(seen, pa.int64()),
                                              pa.array(bad.astype(np.int64))], ["sign", "seen", "bad"])


PLACED = "score double, worst_sentence long, worst_score double"


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """Toxicity of a text column as a struct: score, worst_sentence and worst_score.

    The score is from 0 to 1; a null, empty or wordless text gets 0.  The worst sentence is
    the first of those with the highest score, numbered from 0 as in ``offending_sentences``;
    it is null where no sentence holds anything suspicious.
    """
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf(PLACED)
    def score(texts: pa.Array) -> pa.Array:
        parts = textblocks.slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
        empty = (np.zeros(0), np.zeros(0, np.int64), np.zeros(0))
        scores, places, worst = (np.concatenate(c) for c in zip(empty, *(shared.value.placed_scores(part["text"]) for part in parts)))
        none = places < 0
        return pa.StructArray.from_arrays([pa.array(scores), pa.array(places, mask=none), pa.array(worst, mask=none)],
                                          ["score", "worst_sentence", "worst_score"])

    return score.asNondeterministic()(text)


def offending_sentences(docs: DataFrame, model: ToxicityModel, least: float = 0.5) -> DataFrame:
    """Sentences (doc_id, sentence from 0, score) of documents (doc_id, text) with at least this score.

    Sentences end at a full stop, exclamation or question mark or line end; those without words do not count.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in textblocks.slices(batch, "text"):
                row, number, scores, count = shared.value.sentence_scores(part["text"])
                first = np.concatenate([[0], np.cumsum(count)])
                hit = scores >= least
                yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(row[hit])), pa.array(number[hit] - first[row[hit]]),
                                                  pa.array(scores[hit])], ["doc_id", "sentence", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, "doc_id long, sentence long, score double")


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels: doc_id, held_out, score, predicted and the worst sentence."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    labels = labels.filter(~_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    model = learn_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
    scored = docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), toxicity("text", model).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC_FROM).cast("int").alias("predicted"),
                         "found.worst_sentence", "found.worst_score")

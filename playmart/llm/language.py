"""Language identification with hyperdimensional letter profiles.

Every letter class has a random vector of +1 and -1.  A run of three letters is
the product of its letters' vectors, each rotated by its place; a language
prototype is the sum over all runs of its training texts.  A document is the
sum over its own runs and gets the language whose prototype has the largest
cosine to it.

Sums make the dot product of a document and a prototype the sum of the dot
products of its runs, so the latter are tabulated once and documents are scored
by table look-ups.  A document's own length divides all its cosines alike: it
changes neither their order nor the reported share.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import textblocks
from playmart.llm.sampling import bounded_sample
from playmart.sources.tables import read_table

# Letter classes: 0 is everything between words, 1 to 26 are a to z, other letters share the rest.
CLASSES = 64
RUNS = CLASSES ** 3
DIMENSIONS = 1024
# Labelled documents that prototypes are learned from, at most (about).
TRAINING_ROWS = 20_000
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letter_classes() -> np.ndarray:
    """Class of every code point."""
    classes = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        if chr(code).isalpha():
            low = ord(unicodedata.normalize("NFC", chr(code)).lower()[0])
            classes[code] = low - 96 if 97 <= low <= 122 else 27 + low % (CLASSES - 27)
    return classes


def _letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run number at each letter or word edge, each text's bounds, and which texts hold a letter."""
    texts = pc.fill_null(texts, "").to_pylist()
    lengths = np.array([len(t) + 1 for t in texts], np.int64)
    # One separator after each text keeps runs from crossing it.
    codes = _letter_classes()[np.frombuffer("\n".join(texts + [""]).encode("utf-32-le", "surrogatepass"), np.uint32)]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    runs = codes.astype(np.int32)
    runs[1:] += CLASSES * codes[:-1].astype(np.int32)
    runs[2:] += CLASSES * CLASSES * codes[:-2].astype(np.int32)
    # Runs of nothing but separators say nothing; a run over two words needs their edge in its middle.
    used = codes > 0
    used[1:] |= codes[:-1] > 0
    letters = np.add.reduceat(codes > 0, bounds[:-1]) > 0 if len(texts) else np.zeros(0, bool)
    place = np.concatenate([[0], np.cumsum(used)])[bounds]
    return runs[used], place, letters


def _run_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each run occurs in each language of a partition."""
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in textblocks.slices(batch, "text"):
            languages = np.array(part["lang"].to_pylist(), object)
            for language in set(languages):
                runs, _, _ = _letter_runs(part["text"].filter(pa.array(languages == language)))
                counts.setdefault(language, np.zeros(RUNS, np.int64))
                counts[language] += np.bincount(runs, minlength=RUNS)
    for language, count in counts.items():
        seen = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(seen), pa.string()), pa.array(seen, pa.int32()),
                                          pa.array(count[seen])], ["lang", "run", "n"])


def _run_vectors(first: int, letters: np.ndarray) -> np.ndarray:
    """Vectors of all runs that start with one letter class."""
    pairs = np.roll(letters[first], 2) * np.roll(letters, 1, axis=1)
    return (pairs[:, None, :] * letters[None, :, :]).reshape(CLASSES * CLASSES, DIMENSIONS)


@dataclass(frozen=True)
class LanguageProfiles:
    """The learned languages and, for each letter run, its dot product with their unit prototypes."""

    languages: tuple[str, ...]
    products: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        runs, bounds, letters = _letter_runs(texts)
        if not self.languages:
            names = [None if letter else UNKNOWN for letter in letters.tolist()]
            return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(np.zeros(len(texts)))], ["lang", "score"])
        found = np.zeros((len(texts), len(self.languages)))
        sums = np.zeros(len(runs) + 1)
        for i, products in enumerate(self.products):
            np.cumsum(products[runs], dtype=np.float64, out=sums[1:])
            found[:, i] = np.maximum(np.diff(sums[bounds]), 0)
        total = found.sum(axis=1)
        known = letters & (total > 0)
        best = found.argmax(axis=1)
        share = np.where(known, found[np.arange(len(found)), best] / np.where(total > 0, total, 1), 0.0)
        names = np.array([*self.languages, UNKNOWN], object)[np.where(letters, best, len(self.languages))]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(share)], ["lang", "score"])


def learn_profiles(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> LanguageProfiles:
    """Learn from rows (doc_id, text, lang); rows with a null text or lang are ignored.

    If nothing is left, no language is known.
    """
    sample = bounded_sample(labelled.select("doc_id", "text", "lang").dropna(subset=["text", "lang"]), "doc_id",
                            training_rows)
    counts = (sample.select("text", "lang").mapInArrow(_run_counts, "lang string, run int, n long")
              .groupBy("lang", "run").agg(F.sum("n").alias("n")).toArrow().to_pandas())
    languages = tuple(sorted(counts["lang"].unique()))
    if not languages:
        return LanguageProfiles((), np.zeros((0, RUNS), np.float32))
    weights = np.zeros((len(languages), RUNS), np.float32)
    weights[[languages.index(x) for x in counts["lang"]], counts["run"]] = counts["n"]
    letters = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (CLASSES, DIMENSIONS))
    block = CLASSES * CLASSES
    prototypes = sum(weights[:, i * block:(i + 1) * block] @ _run_vectors(i, letters) for i in range(CLASSES))
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)
    products = np.concatenate([prototypes @ _run_vectors(i, letters).T for i in range(CLASSES)], axis=1)
    return LanguageProfiles(languages, products.astype(np.float32))


def identify_language(text: str | Column, profiles: LanguageProfiles) -> Column:
    """A struct column (lang, score) for a text column.

    lang is ``und`` with score 0 where the text is null or has no letter, and null
    elsewhere if no language is known; score is the best cosine's share of all
    positive cosines.  Ties go to the language that comes first by name.
    """
    shared = SparkSession.active().sparkContext.broadcast(profiles)

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([texts], ["text"])
        parts = [shared.value.predict(part["text"]) for part in textblocks.slices(batch, "text")]
        return pa.concat_arrays(parts) if parts else shared.value.predict(texts)

    return predict.asNondeterministic()(text)


def _held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 5 == 0


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them: doc_id, held_out, lang_pred, score."""
    docs = read_table(spark, data_dir, "documents")
    profiles = learn_profiles(docs.filter(~_held_out(F.col("doc_id"))))
    found = docs.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"),
                        identify_language("text", profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")

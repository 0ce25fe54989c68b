"""Scores of the language model: exact word counts, and probabilities that add up to one."""

import collections
import math
import re

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm import language_model as lm
from playmart.llm.storage import stored


def tokens(text):
    """Words with A-Z in lower case, and the end of the text."""
    return [*re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")), None]


def scored(spark, training, docs):
    counts = stored(lm.count_words(training), "counts")
    vocabulary = lm.learn_vocabulary(counts)
    weights = lm.learn_weights(training, vocabulary)
    return lm.text_scores(docs, counts, vocabulary, weights), vocabulary, weights


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")


def test_base_scores_equal_counts_by_hand(spark, corpus, monkeypatch):
    # So that most words are looked up in the table of counts.
    monkeypatch.setattr(lm, "FREQUENT_WORDS", 100)
    odd = [(9001, None), (9002, ""), (9003, " \x0b\t "), (9004, "The É the the " * 3000), (9004, "zzz THE"), (9004, "zzz THE"), (None, "zzz")]
    training, docs = corpus.filter("doc_id % 5 != 0"), corpus.unionByName(spark.createDataFrame(odd, corpus.schema))
    counts = collections.Counter(t for r in training.collect() for t in tokens(r.text))
    total, size = sum(counts.values()), len(counts)

    def expected(doc):
        words = tokens(doc.text)
        return doc.doc_id or -1, len(words), sum(w in counts for w in words), sum(
            math.log10((counts[w] + 0.1) / (total + 0.1 * (size + 1))) for w in words)

    found, vocabulary, _ = scored(spark, training, docs)
    found = sorted((-1 if r.doc_id is None else r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in found.collect())
    wanted = sorted((-1 if d.doc_id is None else d.doc_id, *expected(d)[1:]) for d in docs.collect())
    assert (vocabulary.tokens, vocabulary.words) == (total, size)
    assert [f[:3] for f in found] == [w[:3] for w in wanted]
    assert np.allclose([f[3] for f in found], [w[3] for w in wanted], rtol=1e-9)


def test_held_out_texts_are_likelier_than_by_counts(spark, corpus):
    found, vocabulary, weights = scored(spark, corpus.filter("doc_id % 5 != 0"), corpus.filter("doc_id % 5 = 0"))
    rows = found.collect()
    assert sum(r.score for r in rows) > 0.97 * sum(r.base_score for r in rows)
    # After any context, the probabilities of all units are one together; every unit of several words leaves room for a new one.
    context = np.tile([3, 0, 200, 7, 1], (lm.UNITS, 1))
    assert np.isclose((10 ** weights.log_probabilities(context, np.arange(lm.UNITS))).sum(), 1)
    assert np.isclose(vocabulary.masses.sum(), vocabulary.tokens + 0.1 * vocabulary.words + 0.1 * (lm.ENDINGS + 1))


def test_order_of_words_is_learned(spark):
    # Invented words, of which the second always follows the first.
    random = np.random.default_rng(0)
    texts = [" ".join(random.permutation(["ab cd", "ef gh", "ij kl", "mn op"] * 10)) for _ in range(200)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found, _, _ = scored(spark, docs, spark.createDataFrame([(1, "ab cd mn op ef gh"), (2, "ab gh mn cd ef op")], docs.schema))
    scores = {r.doc_id: r.score for r in found.collect()}
    assert scores[1] > scores[2] + 3


def test_scores_without_training_texts(spark, corpus):
    found, vocabulary, _ = scored(spark, corpus.limit(0), corpus.limit(5))
    assert vocabulary.tokens == 0
    assert all(r.n_known == 0 and r.base_score == 0 and r.score < 0 for r in found.collect())
    assert scored(spark, corpus, corpus.limit(0))[0].collect() == []


def test_words_and_text_ends_are_counted():
    [batch] = lm._count_words([pa.RecordBatch.from_arrays([pa.array(["a B b", None, ""])], ["text"])])
    assert sorted(batch["n"].to_pylist()) == [1, 2, 3]


def test_every_token_is_learned_from_once(spark, corpus, monkeypatch):
    vocabulary = lm.learn_vocabulary(stored(lm.count_words(corpus), "counts"))
    learned = collections.Counter()
    monkeypatch.setattr(lm.Trainer, "learn", lambda self, context, units: learned.update(units.tolist()))
    batches = corpus.select("text").toArrow().to_batches()
    for share in range(len(lm.RATES)):
        list(lm._learn_share(iter(batches), vocabulary, lm.Weights.first(vocabulary.masses), share, 1))
    assert sum(learned.values()) == vocabulary.tokens and learned[0] == corpus.count()


def test_predictions_are_weighted_sums_in_single_precision():
    random = np.random.default_rng(1)
    weights = lm.Weights(random.normal(size=(lm.UNITS, lm.DIMENSIONS)), random.normal(size=(lm.UNITS, lm.DIMENSIONS + 1)),
                         random.normal(size=(lm.CONTEXT, lm.DIMENSIONS)))
    context = random.integers(0, lm.UNITS, (50, lm.CONTEXT))
    found = weights.expected(context)
    assert found.dtype == np.float32 and (found[:, -1] == 1).all()
    assert np.allclose(found[:, :-1], (weights.before[context] * weights.places).sum(axis=1), atol=1e-4)

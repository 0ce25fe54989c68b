"""Log-probabilities of texts under a log-bilinear neural language model.

Words are predicted in two steps.  The neural model gives the probability of a unit
given the units before it: a unit is a frequent word, the end of a text, or all other
words with one ending.  Inside a unit, a word has its share of the unit's training
tokens.  So every word has a probability, whatever the size of the vocabulary, and the
probabilities of all words add up to one.

The model predicts a vector as the weighted sum of the vectors of the last units and
compares it with every unit's own.  It is trained by noise-contrastive estimation,
which tells real units from noise and needs no sum over all units.  It learns from every
token of all training texts, in rounds: in each round, every task goes on with a share of
its own tokens, and the results are averaged.  Scores are normalised over all units.

Words are counted over all training texts.  The counts of frequent words go to all
tasks; tokens of other words are joined with the table of counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import textblocks
from playmart.llm.storage import stored
from playmart.sources.tables import read_table

# Words with a count in every task: those with at least one in this many tokens, so no more than this.
FREQUENT_WORDS = 1 << 20
# Units: the end of a text, frequent words, endings, and one for what is left.
OWN_WORDS = 127
ENDINGS = 127
UNITS = OWN_WORDS + ENDINGS + 2
OTHER = UNITS - 1
DIMENSIONS = 32
# Units that a prediction looks back on.
CONTEXT = 5
# Added to every count, and to one word never seen.
SMOOTHING = 0.1
# Step size of each training round.  A round takes its share of all tokens, so together they take each.
RATES = (0.01, 0.005, 0.002)
# With fewer tokens than this, one task learns from each several times, as it needs many steps.
ENOUGH_TOKENS = 1_000_000
MOST_EPOCHS = 12
BATCH = 1024
NOISE = 64
# Text bytes whose words a task counts at once, and tokens that it scores at once.
COUNTED_BYTES = 1 << 22
SCORED_TOKENS = 1 << 10


@dataclass(frozen=True)
class Vocabulary:
    """What every task knows of the counted words; hashes are sorted."""

    tokens: int
    words: int
    frequent: np.ndarray
    counts: np.ndarray
    own_words: np.ndarray
    own_units: np.ndarray
    endings: np.ndarray
    ending_units: np.ndarray
    masses: np.ndarray

    def units(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """The unit of each word."""
        at, known = _find(self.endings, endings)
        units = np.where(known, self.ending_units[at], OTHER)
        at, known = _find(self.own_words, hashes)
        return np.where(known, self.own_units[at], units)

    def base_total(self) -> float:
        """The weight of all words together, with that of one never seen."""
        return self.tokens + SMOOTHING * (self.words + 1)


def _find(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of each value among sorted keys, and whether it is there; the last key is never found."""
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return at, (keys[at] == values) & (at < len(keys) - 1)


@dataclass(frozen=True)
class Weights:
    """Vectors of the units looked back on and predicted (whose last number is their bias), and the weight of each place."""

    before: np.ndarray
    predicted: np.ndarray
    places: np.ndarray

    @classmethod
    def first(cls, masses: np.ndarray) -> Weights:
        random = np.random.default_rng(0)
        predicted = random.normal(0, 0.1, (UNITS, DIMENSIONS + 1))
        predicted[:, -1] = np.log(masses / masses.sum())
        return cls(random.normal(0, 0.1, (UNITS, DIMENSIONS)), predicted, np.full((CONTEXT, DIMENSIONS), 1 / CONTEXT))

    def table(self) -> np.ndarray:
        """All numbers as rows of equal length."""
        wide = [np.pad(part, ((0, 0), (0, DIMENSIONS + 1 - part.shape[1]))) for part in (self.before, self.predicted, self.places)]
        return np.concatenate(wide)

    @classmethod
    def of_table(cls, table: np.ndarray) -> Weights:
        return cls(table[:UNITS, :-1], table[UNITS:2 * UNITS], table[2 * UNITS:, :-1])

    def expected(self, context: np.ndarray) -> np.ndarray:
        """The predicted vector of each context, with a one for the bias."""
        weighted = (self.before * self.places[:, None]).astype(np.float32)
        total = weighted[0].take(context[:, 0], axis=0)
        for back in range(1, CONTEXT):
            total += weighted[back].take(context[:, back], axis=0)
        return np.append(total, np.ones((len(context), 1), np.float32), axis=1)

    def log_probabilities(self, context: np.ndarray, units: np.ndarray) -> np.ndarray:
        """Decimal logarithm of each unit's probability after its context, normalised over all units."""
        out = np.empty(len(units))
        for start in range(0, len(units), SCORED_TOKENS):
            part = slice(start, start + SCORED_TOKENS)
            values = self.expected(context[part]) @ self.predicted.T
            values -= values.max(axis=1, keepdims=True)
            hit = values[np.arange(len(values)), units[part]].astype(np.float64)
            np.exp(values, out=values)
            out[part] = hit - np.log(values.sum(axis=1))
        return out / np.log(10)


# The end of a text is counted as a word without letters.
END = textblocks.hash_spans(np.zeros(0, np.uint8), np.zeros(1, np.int64), np.zeros(1, np.int64))


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and endings of the different words (A-Z in lower case), each token's word, and each text's bounds among the tokens.

    The first word is the end of a text, which is the last token of every text.
    """
    data, bounds = textblocks.text_bytes(texts)
    data = textblocks.LOWER[data]
    starts, ends, rows = textblocks.word_spans(data, bounds)
    coded = pa.array(np.concatenate([END, textblocks.hash_spans(data, starts, ends)])).dictionary_encode()
    hashes, which = coded.dictionary.to_numpy(), coded.indices.to_numpy()[1:]
    example = np.zeros(len(hashes), np.int64)
    example[which] = np.arange(len(which))
    endings = np.zeros(len(hashes), np.int64)
    if len(starts):
        starts, ends = starts[example], ends[example]
        for back in (1, 2, 3):
            endings = endings * 256 + np.where(ends - back >= starts, data[ends - back], 0)
    endings[0] = 0
    bounds = rows + np.arange(len(rows))
    tokens = np.zeros(bounds[-1], np.int32)
    inside = np.ones(len(tokens), bool)
    inside[bounds[1:] - 1] = False
    tokens[inside] = which
    return hashes, endings, tokens, bounds


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in textblocks.slices(batch, "text", COUNTED_BYTES):
            hashes, endings, tokens, _ = _tokens(part["text"])
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(endings), pa.array(np.bincount(tokens, minlength=len(hashes)))],
                                             ["word", "ending", "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """Every different word of a text column as (word, ending, n), words being 64-bit hashes; text ends are a word too."""
    counted = texts.select("text").mapInArrow(_count_words, "word long, ending long, n long")
    return counted.groupBy("word", "ending").agg(F.sum("n").alias("n"))


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    """Units and frequent words from the table of ``count_words``."""
    words, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    end = int(END.view(np.int64)[0])
    frequent = counts.filter(F.col("n") * FREQUENT_WORDS >= tokens).select("word", "n").toArrow()
    hashes, n = frequent["word"].to_numpy().view(np.uint64), frequent["n"].to_numpy()
    own = counts.filter(F.col("word") != end).orderBy(F.desc("n"), "word").limit(OWN_WORDS).toArrow()
    own_words = np.append(own["word"].to_numpy().view(np.uint64), END)
    own_counts = np.append(own["n"].to_numpy(), n[hashes == END].sum() if len(n) else 0)
    own_units = np.append(np.arange(1, len(own) + 1), 0)
    rest = counts.filter(~F.col("word").isin([*own["word"].to_pylist(), end]))
    common = rest.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).orderBy(F.desc("n"), "ending").limit(ENDINGS).toArrow()
    ending_units = OWN_WORDS + 1 + np.arange(len(common))
    # A unit without words has the weight of one never seen.
    masses = np.full(UNITS, SMOOTHING)
    masses[own_units] = own_counts + SMOOTHING
    masses[ending_units] += common["n"].to_numpy() + SMOOTHING * common["words"].to_numpy()
    left = words - np.count_nonzero(own_counts) - int(common["words"].to_numpy().sum())
    masses[OTHER] += tokens - int(own_counts.sum()) - int(common["n"].to_numpy().sum()) + SMOOTHING * left
    last = np.uint64(2**64 - 1)
    by_hash, by_word, by_ending = np.argsort(hashes), np.argsort(own_words), np.argsort(common["ending"].to_numpy())
    return Vocabulary(tokens, words, np.append(hashes[by_hash], last), np.append(n[by_hash], 0),
                      np.append(own_words[by_word], last), np.append(own_units[by_word], 0),
                      np.append(common["ending"].to_numpy()[by_ending], 2**62), np.append(ending_units[by_ending], 0), masses)


def _contexts(units: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The units before each token, nearest first; before a text there are only ends."""
    place = np.arange(len(units)) - np.repeat(bounds[:-1], np.diff(bounds))
    out = np.zeros((len(units), CONTEXT), units.dtype)
    for back in range(1, CONTEXT + 1):
        inside = np.flatnonzero(place >= back)
        out[inside, back - 1] = units[inside - back]
    return out


def _summed_rows(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sums of the values of each unit."""
    width = values.shape[1]
    cells = (rows[:, None] * width + np.arange(width)).ravel()
    return np.bincount(cells, values.ravel(), UNITS * width).reshape(UNITS, width)


class Trainer:
    """Noise-contrastive training from given weights, with a step size of its own for each number."""

    def __init__(self, weights: Weights, masses: np.ndarray, seed: int, rate: float) -> None:
        self.weights, self.rate, self.step = weights, rate, 0
        self.random = np.random.default_rng(seed)
        self.noise = masses / masses.sum()
        self.log_noise = np.log(NOISE * self.noise)
        self.means = [np.zeros_like(part) for part in (weights.before, weights.predicted, weights.places)]
        self.squares = [np.zeros_like(part) for part in self.means]

    def learn(self, context: np.ndarray, units: np.ndarray) -> None:
        before, predicted, places = self.weights.before, self.weights.predicted, self.weights.places
        expected, single = self.weights.expected(context), predicted.astype(np.float32)
        noise = self.random.choice(UNITS, NOISE, p=self.noise)
        # How much likelier a unit is real than noise; each token is told from the same NOISE samples.
        likelier = single.copy()
        likelier[:, -1] -= self.log_noise
        real = np.einsum("nd,nd->n", expected, likelier.take(units, axis=0))
        false = expected @ likelier[noise].T
        real, false = 1 / (1 + np.exp(np.clip(real, -30, 30))), -1 / (1 + np.exp(np.clip(-false, -30, 30)))
        of_expected = (real[:, None] * single.take(units, axis=0) + false @ single[noise])[:, :-1].astype(np.float64)
        of_predicted = _summed_rows(np.append(units, noise), np.concatenate([real[:, None] * expected, false.T @ expected]))
        # Summed for each place and unit first, as both slopes follow from these few sums.
        of_seen = np.stack([_summed_rows(context[:, back], of_expected) for back in range(CONTEXT)])
        of_before, of_places = (of_seen * places[:, None]).sum(axis=0), (of_seen * before).sum(axis=1)
        self.step += 1
        parts = []
        for number, (part, slope) in enumerate(zip((before, predicted, places), (of_before, of_predicted, of_places))):
            slope = slope / len(units)
            self.means[number] = 0.9 * self.means[number] + 0.1 * slope
            self.squares[number] = 0.99 * self.squares[number] + 0.01 * slope ** 2
            mean, square = self.means[number] / (1 - 0.9 ** self.step), self.squares[number] / (1 - 0.99 ** self.step)
            parts.append(part + self.rate * mean / (np.sqrt(square) + 1e-6))
        self.weights = Weights(*parts)


def _learn_share(batches: Iterator[pa.RecordBatch], known: Vocabulary, weights: Weights, share: int, epochs: int) -> Iterator[pa.RecordBatch]:
    """Weights after training on one share of the tokens, the one of the round ``share``, with the number of these tokens."""
    trainer, tokens = Trainer(weights, known.masses, share, RATES[share]), 0
    for batch in batches:
        for part in textblocks.slices(batch, "text"):
            hashes, endings, words, bounds = _tokens(part["text"])
            units = known.units(hashes, endings)[words]
            context = _contexts(units, bounds)
            mine = np.arange(share, len(units), len(RATES))
            for _ in range(epochs if len(mine) else 0):
                for at in np.array_split(trainer.random.permutation(mine), -(-len(mine) // BATCH)):
                    trainer.learn(context[at], units[at])
            tokens += len(mine)
    if tokens:
        table = trainer.weights.table()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(table)), pa.int32()), pa.array(np.full(len(table), float(tokens))),
                                          pa.array(list(table), pa.list_(pa.float64()))], ["row", "tokens", "numbers"])


def train(texts: DataFrame, vocabulary: Vocabulary, weights: Weights, share: int, epochs: int) -> Weights:
    """One round over all texts: every task from ``weights`` on its own, then the mean of the results."""
    shared = texts.sparkSession.sparkContext.broadcast((vocabulary, weights))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _learn_share(batches, *shared.value, share, epochs)

    parts = texts.select("text").mapInArrow(learn, "row int, tokens double, numbers array<double>")
    means = [(F.sum(F.col("numbers")[i] * F.col("tokens")) / F.sum("tokens")).alias(f"n{i}") for i in range(DIMENSIONS + 1)]
    mean = parts.groupBy("row").agg(*means).orderBy("row").drop("row").toArrow()
    return Weights.of_table(np.stack([c.to_numpy() for c in mean.columns], axis=1)) if len(mean) else weights


def learn_weights(texts: DataFrame, vocabulary: Vocabulary) -> Weights:
    """Train on every token of all texts, each in one of the rounds."""
    epochs = min(MOST_EPOCHS, 1 + ENOUGH_TOKENS // max(vocabulary.tokens, 1))
    if vocabulary.tokens < ENOUGH_TOKENS:
        texts = texts.coalesce(1)
    weights = Weights.first(vocabulary.masses)
    for share in range(len(RATES)):
        weights = train(texts, vocabulary, weights, share, epochs)
    return weights


def text_scores(docs: DataFrame, counts: DataFrame, vocabulary: Vocabulary, weights: Weights) -> DataFrame:
    """Documents with n_tokens, n_known (tokens of counted words), base_score and score in place of their text.

    Both scores are decimal logarithms of the whole text's probability, its end
    included: base_score by word counts alone, score by the neural model.  A null text
    counts as empty.  All other columns are kept.
    """
    single = replace(weights, **{name: getattr(weights, name).astype(np.float32) for name in ("before", "predicted", "places")})
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, single))
    kept = [c for c in docs.columns if c != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, model = shared.value
        log_mass = np.log10(known.masses)
        for batch in batches:
            for part in textblocks.slices(batch, "text"):
                hashes, endings, words, bounds = _tokens(part["text"])
                units = known.units(hashes, endings)[words]
                at, found = _find(known.frequent, hashes)
                found, logs = found[words], np.where(found, np.log10(known.counts[at] + SMOOTHING), 0.0)[words]
                row = np.repeat(np.arange(part.num_rows), np.diff(bounds))
                neural = model.log_probabilities(_contexts(units, bounds), units) - log_mass[units]
                rare = np.concatenate([[0], np.cumsum(~found)])[bounds]
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in ["row", *kept]), pa.array(np.diff(bounds)), pa.array(np.bincount(row, logs, part.num_rows)),
                     pa.array(np.bincount(row, neural, part.num_rows)),
                     pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(hashes.view(np.int64)[words[~found]]))],
                    ["row", *kept, "n_tokens", "logs", "neural", "rare"])

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), *kept, "text")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in numbered.drop("text").schema)
    scored = stored(numbered.mapInArrow(score, f"{fields}, n_tokens long, logs double, neural double, rare array<long>"), "scored_texts")
    # A word that was never counted has the logarithm of SMOOTHING; found ones are corrected for it.
    unseen = float(np.log10(SMOOTHING))
    joined = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
              .groupBy("row").agg(F.sum(F.log10(F.col("n") + SMOOTHING) - unseen).alias("more"), F.count("*").alias("seen")))
    logs = F.col("logs") + F.coalesce("more", F.lit(0.0)) + F.size("rare") * unseen
    return scored.join(joined, "row", "left").select(
        *kept, "n_tokens", (F.col("n_tokens") - F.size("rare") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        (logs - F.col("n_tokens") * float(np.log10(vocabulary.base_total()))).alias("base_score"), (logs + F.col("neural")).alias("score"))


def _held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 10 == 0, F.lit(True))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of all documents, learned from nine tenths of them; a document without doc_id is held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    training = docs.filter(~_held_out(F.col("doc_id")))
    counts = stored(count_words(training), "word_counts")
    vocabulary = learn_vocabulary(counts)
    scores = text_scores(docs, counts, vocabulary, learn_weights(training, vocabulary))
    return scores.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), "n_tokens", "n_known",
                         F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), "base_score", "score")

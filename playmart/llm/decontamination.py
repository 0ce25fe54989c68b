"""Documents that repeat benchmark passages, also with other numbers and names.

Texts are reduced to templates: numbers, names and units become typed
placeholders, everything else lower-case words.  A name is a word in capitals that
the texts hardly ever write in lower case, wherever it stands.  Windows of eight template words
are joined by their hashes with those of the benchmark.  What stood in the
placeholders must then correspond within each occurrence: where the benchmark
repeats a value, the document repeats one too.  So a question asked with other figures is found, while
texts that only share a pattern are not.

Items that are mostly numbers, names and units, such as sums, have no template to
speak of.  Their exact words are searched, with the marks between them.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import textblocks
from playmart.sources.tables import read_table

WINDOW = 8
# Windows of an item that prove a copy however long the item is: 13 words in a row.
ENOUGH_WINDOWS = 6
# Bits of the table that rules out most document windows before the join; its size never changes.
FILTER_BITS = 22

# A word is no name if at least this share of its occurrences begin in lower case.
LOWER_CASE_SHARE = 0.1

# Units of measure; they are placeholders only after a number.
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams pound pounds ounce ounces ton tons ml l liter liters "
         "litre litres gallon gallons second seconds minute minutes hour hours day days week weeks month months year years percent "
         "dollar dollars euro euros cent cents degree degrees watt watts volt volts mph kmh").split()

SEPARATOR = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])
DIGIT = np.array([48 <= i <= 57 for i in range(256)])
CAPITAL = np.array([65 <= i <= 90 for i in range(256)])
NUMBER, NAME, UNIT = (np.uint64(k) for k in (1, 2, 3))

WINDOWS = "window long, at int, slots array<long>"


def _unit_hashes() -> np.ndarray:
    data, bounds = textblocks.text_bytes(pa.array(UNITS))
    return np.sort(textblocks.hash_spans(data, bounds[:-1], bounds[1:]))


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes, where words start, each text's bounds among them, their hashes in lower case and which begin with a capital."""
    data, bounds = textblocks.text_bytes(texts)
    starts, ends, words = textblocks.word_spans(data, bounds, SEPARATOR)
    if not len(starts):
        return data, starts, words, np.zeros(0, np.uint64), np.zeros(0, bool)
    # Latin letters with accents: their second byte is 32 higher in lower case.
    accented = np.zeros(len(data), bool)
    accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F) & (data[1:] != 0x97)
    lower = np.where(accented, data + np.uint8(32) * accented, textblocks.LOWER[data])
    capital = CAPITAL[data[starts]] | accented[np.minimum(starts + 1, len(data) - 1)] & (data[starts] == 0xC3)
    return data, starts, words, textblocks.hash_spans(lower, starts, ends), capital


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(_words(batch["text"])[3]).view(np.int64))], ["word"])


def _common_words(docs: DataFrame, benchmark: DataFrame) -> np.ndarray:
    """Hashes of the benchmark's words that are no names, counted over all texts.

    Only these are needed: other words in capitals can match nothing but a name.
    """
    known = np.sort(benchmark.select("text").mapInArrow(_distinct_words, "word long").distinct().toArrow()["word"].to_numpy().view(np.uint64))
    if not len(known):
        return known
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        seen, lower = np.zeros(len(known), np.int64), np.zeros(len(known), np.int64)
        for batch in batches:
            for part in textblocks.slices(batch, "text"):
                _, _, _, values, capital = _words(part["text"])
                at = np.minimum(np.searchsorted(known, values), len(known) - 1)
                hit = known[at] == values
                seen += np.bincount(at[hit], minlength=len(known))
                lower += np.bincount(at[hit & ~capital], minlength=len(known))
        rows = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(known[rows].view(np.int64)), pa.array(seen[rows]), pa.array(lower[rows])], ["word", "seen", "lower"])

    counts = docs.select("text").unionByName(benchmark.select("text")).mapInArrow(count, "word long, seen long, lower long")
    common = counts.groupBy("word").agg(F.sum("seen").alias("seen"), F.sum("lower").alias("lower")).filter(F.col("lower") >= LOWER_CASE_SHARE * F.col("seen"))
    return np.sort(common.select("word").toArrow()["word"].to_numpy().view(np.uint64))


def _templates(texts: pa.Array, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Template words and the values behind them, with each text's bounds; runs of one placeholder are one word."""
    data, starts, words, values, capital = _words(texts)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), words
    first = np.zeros(len(starts), bool)
    first[words[:-1][np.diff(words) > 0]] = True
    number = DIGIT[data[starts]]
    name = capital.copy()
    name[capital] = ~np.isin(values[capital], common)
    unit = np.zeros(len(starts), bool)
    unit[1:] = number[:-1] & ~first[1:] & np.isin(values[1:], _unit_hashes())
    kind = np.select([number, unit, name], [NUMBER, UNIT, NAME], np.uint64(0))
    template = np.where(kind > 0, kind, values)
    head = np.ones(len(kind), bool)
    head[1:] = first[1:] | (kind[1:] == 0) | (kind[1:] != kind[:-1])
    heads = np.flatnonzero(head)
    return template[heads], np.add.reduceat(values, heads), np.searchsorted(heads, words)


def _windows(keys: pa.RecordBatch, texts: pa.Array, common: np.ndarray, widths: list[int],
             wanted: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """Template windows of the given widths that are mostly words, and if ``wanted`` is given, are marked there.

    Each has the keys of its text and its place there.
    """
    template, values, words = _templates(texts, common)
    slot = template <= UNIT
    slots = np.concatenate([[0], np.cumsum(slot)])
    slot_values = values[slot].view(np.int64)
    for width in widths:
        # Shorter texts have no window of this width.
        count = np.diff(words)
        row = np.flatnonzero(count >= width)
        hashes, bounds = textblocks.windows(template, words, width)
        number = np.diff(bounds)[row]
        within = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        place = within + np.repeat(words[row], number)
        found = hashes[within + np.repeat(bounds[row], number)] ^ np.uint64(width)
        keep = 2 * (slots[place + width] - slots[place]) <= width
        if wanted is not None:
            keep &= wanted[found >> np.uint64(64 - FILTER_BITS)]
        place, found = place[keep], found[keep]
        begin, end = slots[place], slots[place + width]
        offsets = np.concatenate([[0], np.cumsum(end - begin)])
        inner = np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], end - begin)
        yield pa.RecordBatch.from_arrays(
            [*keys.take(pa.array(np.repeat(row, number)[keep])).columns, pa.array(found.view(np.int64)),
             pa.array(within[keep], pa.int32()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(slot_values[inner]))],
            [*keys.schema.names, "window", "at", "slots"])


def _exact_windows(keys: pa.RecordBatch, texts: pa.Array, widths: list[int], wanted: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """As ``_windows``, of the words themselves and the marks between them; no values are left open."""
    data, starts, words, values, _ = _words(texts)
    marks = np.flatnonzero(SEPARATOR[data] & ~textblocks.SPACE[data])
    after = np.searchsorted(starts, marks, side="right") - 1
    marks, after = marks[after >= 0], after[after >= 0]
    nth = np.arange(len(after)) - np.searchsorted(after, after)
    # Each word is followed by what stands between it and the next.
    tokens = np.zeros(2 * len(values), np.uint64)
    tokens[::2] = values
    np.add.at(tokens, 2 * after + 1, textblocks.mix((data[marks] + 256 * nth + 1).astype(np.uint64) * textblocks.MIX_1))
    count = np.diff(words)
    for width in widths:
        row = np.flatnonzero(count >= width)
        number = count[row] - width + 1
        within = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number)
        hashes, bounds = textblocks.windows(tokens, 2 * words, 2 * width - 1)
        found = hashes[2 * within + np.repeat(bounds[row], number)] ^ np.uint64(WINDOW + width)
        keep = wanted[found >> np.uint64(64 - FILTER_BITS)] if wanted is not None else np.ones(len(found), bool)
        slots = pa.ListArray.from_arrays(pa.array(np.zeros(keep.sum() + 1), pa.int32()), pa.array([], pa.int64()))
        yield pa.RecordBatch.from_arrays([*keys.take(pa.array(np.repeat(row, number)[keep])).columns, pa.array(found[keep].view(np.int64)),
                                          pa.array(within[keep], pa.int32()), slots], [*keys.schema.names, "window", "at", "slots"])


def _benchmark_windows(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left = np.ones(batch.num_rows, bool)
        keys = pa.RecordBatch.from_arrays([batch["item_id"], pa.array(np.arange(batch.num_rows))], ["item_id", "row"])
        for exact, count in ((False, np.diff(_templates(batch["text"], common)[2])), (True, np.diff(_words(batch["text"])[2]))):
            # A single number or name is no passage.
            for width in range(1 + exact, WINDOW + 1):
                rows = pa.array(((count == width) if width < WINDOW else count >= width) & (left if exact else True))
                some, texts = keys.filter(rows), batch["text"].filter(rows)
                for part in _exact_windows(some, texts, [width]) if exact else _windows(some, texts, common, [width]):
                    if not exact:
                        left[part["row"].to_numpy()] = False
                    part = part.append_column("width", pa.array(np.full(part.num_rows, width), pa.int32()))
                    yield part.append_column("exact", pa.array(np.full(part.num_rows, exact))).drop_columns(["row"])


def _corresponding(hits: list[dict], values: dict[int, int]) -> dict[int, int] | None:
    """The document's value for each of the item's, added to ``values``; None if one has two."""
    values = dict(values)
    for hit in hits:
        for slot, given in zip(hit["slots"], hit["given"]):
            if values.setdefault(slot, given) != given:
                return None
    return values


def _repeated(hits: list[dict], length: int, needed: int) -> int:
    """How many windows of an item of ``length`` words a text repeats with corresponding values, in its best occurrence.

    Windows that would begin the item at the same word are one occurrence.  Words put
    in or left out move the rest, so windows with a start less than an item away join
    it if their values correspond.  An item in scattered parts counts if all values do.
    """
    starts: dict[int, list[dict]] = {}
    for hit in hits:
        starts.setdefault(hit["place"] - hit["at"], []).append(hit)
    order, best = sorted(starts), 0
    total = len({hit["at"] for hit in hits})
    for start in sorted(starts, key=lambda s: (-len(starts[s]), s)):
        values = _corresponding(starts[start], {})
        if values is None:
            continue
        at = {hit["at"] for hit in starts[start]}
        near = order[bisect_right(order, start - length):bisect_left(order, start + length)] if len(at) < total else []
        for other in sorted(near, key=lambda s: abs(s - start)):
            more = [hit for hit in starts[other] if hit["at"] not in at]
            joined = _corresponding(more, values)
            if joined is not None:
                values = joined
                at |= {hit["at"] for hit in more}
        best = max(best, len(at))
        if best == total:
            break
    return total if best < needed and _corresponding(hits, {}) is not None else best


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matched = [_repeated(hits.as_py(), length, needed) for hits, length, needed in
                   zip(batch["hits"], batch["length"].to_pylist(), batch["needed"].to_pylist())]
        found = batch.select(["doc_id", "text_hash", "item_id", "windows", "needed"]).append_column("matched", pa.array(matched, pa.int64()))
        yield found.filter(pc.greater_equal(found["matched"], found["needed"]))


def benchmark_copies(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of a document (doc_id, text) and a benchmark item (item_id, text) that it repeats.

    A pair is returned if half of the item's windows, or ENOUGH_WINDOWS of them, are
    in the document and the placeholders correspond: doc_id, item_id, matched and
    windows (the item's number of them).  An item of fewer than eight template words
    is one window.  Windows that are mostly placeholders do not count, but an item
    that has no others is searched by its exact words, if it has two or more.  Null and
    empty texts match nothing, and repeated rows are reported once.
    """
    return copied_texts(docs, benchmark).groupBy("doc_id", "item_id").agg(F.max("matched").alias("matched"), F.first("windows").alias("windows"))


def copied_texts(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """As ``benchmark_copies``, for each text of a doc_id: text_hash is its xxhash64."""
    common = docs.sparkSession.sparkContext.broadcast(_common_words(docs, benchmark))
    items = (benchmark.select(F.col("item_id").cast("long"), "text").dropDuplicates()
             .mapInArrow(lambda batches: _benchmark_windows(batches, common.value), f"item_id long, {WINDOWS}, width int, exact boolean").checkpoint())
    bit = F.shiftrightunsigned("window", 64 - FILTER_BITS)
    # At most 2 ** FILTER_BITS / 64 rows, whatever the size of the benchmark.
    marks = (items.select(F.shiftright(bit, 6).alias("part"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(window, {64 - FILTER_BITS}) & 63 as int))").alias("bit"))
             .groupBy("part").agg(F.bit_or("bit").alias("bits")).toArrow())
    parts = np.zeros(1 << (FILTER_BITS - 6), np.int64)
    parts[marks["part"].to_numpy()] = marks["bits"].to_numpy()
    wanted = docs.sparkSession.sparkContext.broadcast(np.unpackbits(parts.view(np.uint8), bitorder="little"))
    kinds = items.select("exact", "width").distinct().collect()
    widths, exact_widths = (sorted(row.width for row in kinds if row.exact == exact) for exact in (False, True))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = wanted.value.astype(bool)
        for batch in batches:
            for part in textblocks.slices(batch, "text"):
                keys = part.select(["doc_id", "text_hash"])
                yield from _windows(keys, part["text"], common.value, widths, marked)
                if exact_widths:
                    yield from _exact_windows(keys, part["text"], exact_widths, marked)

    found = (docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
             .mapInArrow(search, f"doc_id long, text_hash long, {WINDOWS}").distinct()
             .select("doc_id", "text_hash", "window", F.col("at").alias("place"), F.col("slots").alias("given")))
    hits = found.join(items.select("item_id", "window", "at", "slots"), "window")
    pairs = hits.groupBy("doc_id", "text_hash", "item_id").agg(F.collect_list(F.struct("at", "place", "slots", "given")).alias("hits"))
    totals = items.groupBy("item_id").agg(F.count_distinct("at").alias("windows"), F.max(F.col("at") + F.col("width")).alias("length"))
    needed = F.least(F.ceil(F.col("windows") / 2), F.lit(ENOUGH_WINDOWS)).cast("int")
    pairs = pairs.join(totals.withColumn("needed", needed), "item_id").filter(F.size(F.array_distinct("hits.at")) >= F.col("needed"))
    return pairs.mapInArrow(_confirmed, "doc_id long, text_hash long, item_id long, windows long, needed int, matched long").drop("needed")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in the whole documents table."""
    return benchmark_copies(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

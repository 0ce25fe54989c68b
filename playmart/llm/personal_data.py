"""Personal data in texts: patterns with checks, and a trained character tagger.

Addresses and numbers in standard form are found by patterns.  A bidirectional
LSTM with CRF transitions, trained on labelled spans, adds what patterns cannot
state: passwords and keys, and addresses and numbers written in other ways.  It
reads overlapping windows.  Each character takes its tag from the window in whose
middle part it lies, and spans are then put together over the whole text and
reconciled with the patterns' spans, which always stay.

Every kind of personal data here contains a digit, an @ sign or "at" in brackets, or
follows its name and a colon or equals sign, so windows are laid around those only,
wherever they are in the text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import textblocks
from playmart.llm.labelled_spans import KINDS, labelled_lines
from playmart.llm.tagger import Tagger, train
from playmart.sources.tables import read_table

Span = tuple[str, int, int]

# Characters in a window, and its middle part, which is also the distance between windows.
WINDOW, STEP = 96, 48
TRAINING_LINES = 3000
# Windows tagged at once.
WINDOW_ROWS = 512

BASE_KINDS = KINDS[:4]
EMAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# A secret reaches to the next white space, quote, comma or bracket, without a full stop, colon or question mark at its end.
SECRET_TEXT = re.compile(r"""[^\s"'`,;()<>\[\]{}]*""")
TRIGGER = np.zeros(256, dtype=bool)
TRIGGER[[*range(48, 59), 61, 64]] = True


def _triggers(codes: np.ndarray) -> np.ndarray:
    """Where personal data can be: at digits, @ signs, colons, equals signs, and the brackets that open (at) or [at]."""
    found = TRIGGER[codes]
    opening = np.flatnonzero((codes[:-3] == ord("(")) | (codes[:-3] == ord("[")))
    closing = codes[opening + 3]
    found[opening[(codes[opening + 1] == ord("a")) & (codes[opening + 2] == ord("t")) & ((closing == ord(")")) | (closing == ord("]")))]] = True
    return found


def _luhn(digits: str) -> bool:
    """The check sum of payment card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[Span]:
    """Every @ with a domain after it and a name before it that no earlier address has taken."""
    taken, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > taken and text[start - 1] in EMAIL_NAME:
            start -= 1
        domain = EMAIL_DOMAIN.match(text, at) if start < at else None
        if domain:
            taken = domain.end()
            yield "email", start, taken
        else:
            taken = at + 1
        at = text.find("@", taken)


def pattern_spans(text: str) -> list[Span]:
    """Addresses and numbers in standard form, by start and then by kind."""
    spans = list(_emails(text))
    spans += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in CARD.finditer(text) if 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return _sorted(spans)


def _sorted(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def _symbols(text: str) -> np.ndarray:
    """ASCII characters as they are, every other letter as 128 and the rest as 129."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes < 128, codes, np.where(codes < 0x2000, 128, 129)).astype(np.int16)


# Tag 0 is no personal data; kind k begins with tag 2k + 1 and goes on with 2k + 2.
def _tags(spans: list[Span], length: int) -> np.ndarray:
    tags = np.zeros(length, np.int64)
    for kind, start, end in spans:
        tags[start:end] = 2 * KINDS.index(kind) + 2
        tags[start] -= 1
    return tags


@lru_cache(maxsize=1)
def default_tagger() -> Tagger:
    """The tagger trained on the made-up lines; a Python process trains it once."""
    lines = labelled_lines(TRAINING_LINES, WINDOW)
    n = 2 * len(KINDS) + 1
    tag = np.arange(n)
    # What goes on must follow the beginning or an inner character of its own kind.
    inner = (tag > 0) & (tag % 2 == 0)
    forbidden = inner[None, :] & (tag[:, None] != tag[None, :]) & (tag[:, None] != tag[None, :] - 1)
    return train(np.stack([_symbols(t) for t, _ in lines]), np.stack([_tags(s, WINDOW) for _, s in lines]), 130, forbidden)


def _accepted(kind: str, text: str) -> bool:
    """Whether a tagged span can be what its tag says."""
    digits = _digits(text)
    if kind == "email":
        return "." in text and ("@" in text or re.search(r"[(\[]at[)\]]", text) is not None)
    if kind == "secret":
        # A single plain word, as in "password: required", or a plain number says nothing.
        return len(text) >= 6 and not text.isdigit() and not (text.isalpha() and text[1:].islower() or text.isupper() and text.isalpha())
    if kind == "phone":
        return 9 <= len(digits) <= 15
    return kind == "card" and 12 <= len(digits) <= 19 and _luhn(digits)


def _tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Spans that the tagger sees in each text."""
    windows, owners = [], []
    symbols = []
    for number, text in enumerate(texts):
        codes = _symbols(text)
        symbols.append(codes)
        near = np.unique(np.flatnonzero(_triggers(codes)) // STEP)
        near = np.unique(np.concatenate([near - 1, near, near + 1]))
        near = near[(near >= 0) & (near * STEP < len(codes))]
        side = (WINDOW - STEP) // 2
        padded = np.concatenate([np.full(side, 10, np.int16), codes, np.full(WINDOW, 10, np.int16)])
        windows += [padded[STEP * i:STEP * i + WINDOW] for i in near]
        owners += [(number, STEP * i) for i in near.tolist()]
    tags = [np.zeros(len(s) + STEP, np.int8) for s in symbols]
    side = (WINDOW - STEP) // 2
    for first in range(0, len(windows), WINDOW_ROWS):
        found = tagger.tag(np.stack(windows[first:first + WINDOW_ROWS]))[:, side:side + STEP]
        for (number, start), row in zip(owners[first:first + WINDOW_ROWS], found):
            tags[number][start:start + STEP] = row
    return [_joined(text, row[:len(text)]) for text, row in zip(texts, tags)]


def _joined(text: str, tags: np.ndarray) -> list[Span]:
    """Put neighbouring tags of one kind together and widen them to whole words."""
    kinds = (tags + 1) // 2
    edges = np.flatnonzero(np.diff(kinds, prepend=0, append=0))
    spans: list[Span] = []
    for start, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if kinds[start] and not (spans and start < spans[-1][2]):
            kind = KINDS[kinds[start] - 1]
            while start > 0 and text[start - 1].isalnum() and text[start].isalnum():
                start -= 1
            while end < len(text) and text[end].isalnum() and text[end - 1].isalnum():
                end += 1
            if kind == "secret":
                end = start + len(SECRET_TEXT.match(text, start)[0].rstrip(".:?"))
            if _accepted(kind, text[start:end]):
                spans.append((kind, start, end))
    return spans


def find_spans(texts: list[str], tagger: Tagger) -> list[tuple[list[Span], list[Span]]]:
    """For each text the patterns' spans, and these with those the tagger adds where nothing else is."""
    results = []
    for text, tagged in zip(texts, _tagged_spans(texts, tagger)):
        base = pattern_spans(text)
        taken = np.zeros(len(text) + 1, bool)
        for _, start, end in base:
            taken[start:end] = True
        spans = list(base)
        for kind, start, end in tagged:
            if not taken[start:end].any():
                taken[start:end] = True
                spans.append((kind, start, end))
        results.append((base, _sorted(spans)))
    return results


def _found(column: pa.Array, tagger: Tagger) -> tuple[list[int], list[str], list[tuple[list[Span], list[Span]]]]:
    """Rows that can hold personal data, their texts and spans."""
    data, bounds = textblocks.text_bytes(column)
    rows = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(_triggers(data))])[bounds])).tolist()
    texts = [column[i].as_py() for i in rows]
    return rows, texts, find_spans(texts, tagger)


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def personal_spans(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Personal data in documents (doc_id, text), one row per input row.

    Returns the counts n_email, n_ip, n_card and n_phone of the patterns' spans,
    base_sha256 over their list, and spans: all spans as kind:start:end in
    characters, comma-joined.  Null, empty and clean texts have no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tagger or default_tagger())
    names = ["doc_id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = hashlib.sha256(b"").hexdigest()
        for batch in batches:
            for part in textblocks.slices(batch, "text"):
                counts = np.zeros((len(BASE_KINDS), part.num_rows), np.int64)
                sums, listed = [nothing] * part.num_rows, [""] * part.num_rows
                rows, _, found = _found(part["text"], shared.value)
                for row, (base, spans) in zip(rows, found):
                    for kind, _, _ in base:
                        counts[BASE_KINDS.index(kind), row] += 1
                    sums[row] = hashlib.sha256(_listed(base).encode()).hexdigest()
                    listed[row] = _listed(spans)
                yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, counts), pa.array(sums, pa.string()),
                                                  pa.array(listed, pa.string())], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def without_personal_data(text: str | Column, tagger: Tagger | None = None) -> Column:
    """A text column with each span replaced by its kind, as in <EMAIL>; null stays null."""
    shared = SparkSession.active().sparkContext.broadcast(tagger or default_tagger())

    @F.arrow_udf("string")
    def replace(texts: pa.Array) -> pa.Array:
        parts = [_replaced(part["text"], shared.value)
                 for part in textblocks.slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")]
        return pa.concat_arrays(parts) if parts else texts

    return replace.asNondeterministic()(text)


def _replaced(column: pa.Array, tagger: Tagger) -> pa.Array:
    rows, texts, found = _found(column, tagger)
    if not rows:
        return column
    changed = column.to_pylist()
    for row, text, (_, spans) in zip(rows, texts, found):
        parts, done = [], 0
        for kind, start, end in spans:
            if end > done:
                parts += [text[done:start], f"<{kind.upper()}>"]
                done = end
        changed[row] = "".join([*parts, text[done:]])
    return pa.array(changed, column.type)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of the whole documents table."""
    return personal_spans(read_table(spark, data_dir, "documents"))

"""Token ids of whole texts, encoding each different word of a partition once.

The vocabularies used here split text at white space before they merge letters,
so a text's ids are those of its words in order.  Encoding a word costs far more
than looking it up; text is therefore cut into words, and only words that a task
has not met before go to the tokenizer.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from playmart.llm import textblocks

# Words remembered by a task; the memory is emptied when it is full, which only costs time.
REMEMBERED_WORDS = 250_000
PUNCTUATION = np.zeros(256, dtype=bool)
PUNCTUATION[[ord(c) for c in ".,;:!?"]] = True
ASCII_LETTER = np.array([i < 128 and chr(i).isalpha() for i in range(256)])
# The lower-case letters from U+00E0 to U+00FF: their second UTF-8 byte, after C3.
ACCENTED = "".join(chr(i) for i in range(0xE0, 0x100) if chr(i).isalpha())
ACCENTED_BYTE = np.zeros(256, dtype=bool)
ACCENTED_BYTE[[c.encode()[1] for c in ACCENTED]] = True


class WordEncoder:
    """Encodes text columns with a tokenizer file that splits at white space and lower-cases."""

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        # The character that the vocabulary has for each byte of a lower-case letter.
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self.byte_characters = sorted({(byte, character) for letter in ACCENTED for byte, character in zip(
            letter.encode().decode("latin-1"), byte_level.pre_tokenize_str(letter)[0][0]) if byte != character})
        self.forget()

    def forget(self) -> None:
        self.places: dict[int, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.starts = np.zeros(1 << 16, np.int64)
        self.n = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts one after the other, and each text's bounds; a null text is empty."""
        data, bounds = textblocks.text_bytes(texts)
        # A special token's text is kept as it is; everything else is lower-cased by the tokenizer anyway.
        if b"<|" not in data.tobytes():
            data = textblocks.LOWER[data]
        starts, ends, words = self._pieces(data, bounds)
        coded = pa.array(textblocks.hash_spans(data, starts, ends)).dictionary_encode()
        which = coded.indices.to_numpy()
        first = np.zeros(len(coded.dictionary), np.int64)
        first[which[::-1]] = np.arange(len(which))[::-1]
        places = self._places(coded.dictionary.to_numpy().tolist(), data, starts[first], ends[first])[which]
        begin, count = self.starts[places], self.starts[places + 1] - self.starts[places]
        out = np.concatenate([[0], np.cumsum(count)])
        ids = self.ids[np.arange(out[-1]) + np.repeat(begin - out[:-1], count)]
        return ids, out[words]

    @staticmethod
    def _pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words, with the punctuation after an ASCII letter as a piece of its own."""
        starts, ends, words = textblocks.word_spans(data, bounds)
        if not len(starts):
            return starts, ends, words
        cuts = np.flatnonzero(PUNCTUATION[data[1:]] & ASCII_LETTER[data[:-1]]) + 1
        row = np.searchsorted(starts, cuts, side="right") - 1
        inside = (cuts > starts[row]) & (cuts < ends[row])
        cuts = cuts[inside]
        # Every cut ends one piece and starts another.
        all_starts = np.concatenate([starts, cuts])
        all_ends = np.concatenate([ends, cuts])
        all_starts.sort()
        all_ends.sort()
        return all_starts, all_ends, np.searchsorted(all_starts, bounds)

    def _places(self, keys: list[int], data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where each word's ids lie, after encoding the words not met before."""
        if self.n + len(keys) > max(REMEMBERED_WORDS, len(keys)):
            self.forget()
        known = self.places
        places = np.fromiter(map(known.get, keys, repeat(-1)), np.int64, len(keys))
        new = np.flatnonzero(places < 0)
        starts, ends = starts[new], ends[new]
        # Words of lower-case letters need only be merged; the others take the tokenizer's full path.
        letter = (data >= 97) & (data <= 122)
        pair = (data[:-1] == 0xC3) & ACCENTED_BYTE[data[1:]]
        letter[:-1] |= pair
        letter[1:] |= pair
        others = np.concatenate([[0], np.cumsum(~letter)])
        plain = others[starts] == others[ends]
        raw = data.tobytes()
        spans = list(zip(starts.tolist(), ends.tolist()))
        merge = self.tokenizer.model.tokenize
        words = b"\n".join([raw[a:b] for (a, b), p in zip(spans, plain.tolist()) if p]).decode("latin-1")
        for byte, character in self.byte_characters:
            words = words.replace(byte, character)
        merged = iter(words.split("\n"))
        rest = iter(self.tokenizer.encode_batch_fast([raw[a:b].decode("utf-8", "replace") for (a, b), p
                                                      in zip(spans, plain.tolist()) if not p], add_special_tokens=False))
        found = [[t.id for t in merge(next(merged))] if p else next(rest).ids for p in plain.tolist()]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        total = int(sizes.sum())
        at = int(self.starts[self.n])
        self.ids = _grown(self.ids, at + total)
        self.starts = _grown(self.starts, self.n + len(new) + 2)
        self.ids[at:at + total] = np.fromiter(chain.from_iterable(found), np.uint32, total)
        self.starts[self.n + 1:self.n + 1 + len(new)] = at + np.cumsum(sizes)
        places[new] = np.arange(self.n, self.n + len(new))
        known.update(zip([keys[i] for i in new.tolist()], places[new].tolist()))
        self.n += len(new)
        return places


def _grown(array: np.ndarray, size: int) -> np.ndarray:
    if size <= len(array):
        return array
    return np.concatenate([array, np.zeros(max(size, 2 * len(array)) - len(array), array.dtype)])


@lru_cache(maxsize=2)
def encoder(path: str) -> WordEncoder:
    """The encoder of this Python process for a tokenizer file."""
    return WordEncoder(path)


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Put one end id after each text's ids."""
    out = np.full(len(ids) + len(bounds) - 1, end_id, ids.dtype)
    shifted = bounds + np.arange(len(bounds))
    keep = np.ones(len(out), bool)
    keep[shifted[1:] - 1] = False
    out[keep] = ids
    return out, shifted

"""Vectorized access to the words of Arrow text columns.

Operators that look at every word of a corpus work on blocks of half a MB of
UTF-8 bytes, so a task's memory does not depend on the size of its partition.
Words are found and hashed with NumPy over the block's bytes; the hash of a
word depends on its bytes only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Text bytes that are worked on at once; a longer single text makes a block of its own.
BLOCK_BYTES = 1 << 19
# Words longer than this are hashed one at a time.
LONG_WORD = 64

MIX_1 = np.uint64(0x9E3779B97F4A7C15)
MIX_2 = np.uint64(0xBF58476D1CE4E5B9)
# The low k bytes of a 64-bit value, for k from 0 to 8.
LOW_BYTES = np.array([(1 << 8 * k) - 1 for k in range(9)], dtype=np.uint64)

# ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
SPACE = np.zeros(256, dtype=bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# Every ASCII character that is no letter; the bytes of non-ASCII letters stay in words.
NON_LETTER = np.array([i < 128 and not chr(i).isalpha() for i in range(256)])
# Maps A-Z to a-z and keeps every other byte.
LOWER = np.array([i + 32 if 65 <= i <= 90 else i for i in range(256)], dtype=np.uint8)


def slices(batch: pa.RecordBatch, text: str, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds at most ``block_bytes`` of text, or one row.

    After the last part, freed memory goes back to the system: Python workers stay
    beside their executor when a stage is over, and would keep it.
    """
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start, before = 0, 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, before + block_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start, before = stop, int(ends[stop - 1])
    pa.default_memory_pool().release_unused()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, a null being empty, and each row's bounds in them."""
    return binary_bytes(pc.fill_null(column, ""))


def binary_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column without nulls, and each row's bounds in them."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def word_spans(data: np.ndarray, bounds: np.ndarray,
               separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and each row's bounds among the words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(bounds), np.int64)
    inside = ~separators[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[bounds] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that close inputs give unrelated outputs."""
    values = (values ^ (values >> np.uint64(30))) * MIX_2
    return values ^ (values >> np.uint64(29))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span."""
    length = ends - starts
    hashes = mix((length.astype(np.uint64) + np.uint64(1)) * MIX_1)
    if not len(starts):
        return hashes
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    for i in np.flatnonzero(length > LONG_WORD):
        hashes[i] = xxhash.xxh64_intdigest(data[starts[i]:ends[i]].tobytes())
    rows, done = np.flatnonzero((length > 0) & (length <= LONG_WORD)), 0
    while len(rows):
        part = eight[starts[rows] + done] & LOW_BYTES[np.minimum(length[rows] - done, 8)]
        hashes[rows] = mix((hashes[rows] ^ part) * MIX_1)
        done += 8
        rows = rows[length[rows] > done]
    return hashes


def windows(hashes: np.ndarray, bounds: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` words inside a row; returns the hashes and each row's bounds in them.

    A row with fewer words gives one hash of its whole sequence, a row without words none.
    """
    count = np.diff(bounds)
    n = np.where(count >= width, count - width + 1, (count > 0).astype(count.dtype))
    out_bounds = np.concatenate([[0], np.cumsum(n)])
    # position in the word list of each window: its row's first word plus its number in the row
    at = np.arange(out_bounds[-1]) + np.repeat(bounds[:-1] - out_bounds[:-1], n)
    runs = np.zeros(len(hashes), np.uint64)
    whole = max(0, len(hashes) - width + 1)
    for k in range(width):
        runs[:whole] = (runs[:whole] ^ hashes[k:whole + k]) * MIX_1
        runs[:whole] ^= runs[:whole] >> np.uint64(32)
    for row in np.flatnonzero((count > 0) & (count < width)):
        run = np.uint64(count[row])
        for word in hashes[bounds[row]:bounds[row + 1]]:
            run = mix((np.array([run]) ^ word) * MIX_1)[0]
        runs[bounds[row]] = run
    return runs[at], out_bounds

"""Packing documents into training sequences along a space-filling curve.

A document's hashed bag of tokens is projected to a few dimensions and placed on
a Hilbert curve, so that documents with similar words are close on it.  Range
partitions of the curve are packed side by side: neighbouring documents follow
one another and are cut wherever a sequence is full.  What is left at the end of
a partition fills sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import textblocks
from playmart.llm.storage import stored
from playmart.llm.word_tokens import encoder, with_end
from playmart.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_ID = 1
# The curve's dimensions, and bits in each.
DIMENSIONS, BITS = 4, 8
# Widens the spread of mean projections before they are cut into cells.
SPREAD = 12.0

PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place of each row of cell numbers on the Hilbert curve through all cells."""
    x = cells.astype(np.int64).T.copy()
    # Undo the turns of each finer level, from the coarsest on.
    level = 1 << (bits - 1)
    while level > 1:
        low = level - 1
        for i in range(len(x)):
            high = (x[i] & level) > 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        level >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    keys = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for row in x:
            keys = keys << 1 | row >> bit & 1
    return keys


def _curve_keys(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Curve keys of documents from their ids; every document has at least its end id."""
    hashed = textblocks.mix((ids.astype(np.uint64) + np.uint64(1)) * textblocks.MIX_1)
    cells = np.empty((len(bounds) - 1, DIMENSIONS), np.int64)
    for d in range(DIMENSIONS):
        coordinate = (hashed >> np.uint64(16 * d) & np.uint64(0xFFFF)).astype(np.float64) / 32768.0 - 1.0
        mean = np.add.reduceat(coordinate, bounds[:-1]) / np.diff(bounds)
        cells[:, d] = np.clip((np.tanh(SPREAD * mean) + 1) * (1 << BITS - 1), 0, (1 << BITS) - 1)
    return hilbert_keys(cells)


def _encoded(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """doc_id, ids as little-endian 16- or 32-bit integers, and the curve key."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(tokenizer)
        for batch in batches:
            for part in textblocks.slices(batch, "text"):
                ids, bounds = with_end(*words.encode(part["text"]), end_id)
                data = ids.astype(_id_bytes(words.tokenizer.get_vocab_size()))
                column = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, [
                    None, pa.py_buffer(bounds * data.itemsize), pa.py_buffer(data)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([part["doc_id"].cast(pa.int64()), column,
                                                  pa.array(_curve_keys(ids, bounds))], ["doc_id", "ids", "place"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, place long")


def _id_bytes(vocabulary: int) -> str:
    return "<u2" if vocabulary <= 1 << 16 else "<u4"


class _Packer:
    """Cuts documents into sequences as they come; what fills no sequence yet is held back."""

    def __init__(self, length: int, first_sequence: int) -> None:
        self.length, self.sequence = length, first_sequence
        self.docs = np.zeros((4, 0), np.int64)  # per document held: row, ids before, ids here, ids in all
        self.names: list[int | None] = []
        self.ids = np.zeros(0, "<u4")

    def add(self, names: list[int | None], ids: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        self.names += names
        new = np.stack([np.zeros_like(counts), np.zeros_like(counts), counts, counts])
        self.docs = np.concatenate([self.docs, new], axis=1)
        self.ids = np.concatenate([self.ids, ids.astype("<u4")])
        full = len(self.ids) // self.length
        return self._cut(np.full(full, self.length))

    def finish(self) -> pa.RecordBatch:
        """Sequences of 1024, 512, ... ids, as the bits of what is left say."""
        left = len(self.ids)
        return self._cut(np.array([1 << b for b in range(left.bit_length() - 1, -1, -1) if left >> b & 1], np.int64))

    def _cut(self, lengths: np.ndarray) -> pa.RecordBatch:
        """Emit the pieces of the next sequences of these lengths."""
        ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
        bounds = np.concatenate([[0], np.cumsum(self.docs[2])]).astype(np.int64)
        used = ends[-1]
        cuts = np.union1d(ends, bounds[bounds <= used])
        starts, stops = cuts[:-1], cuts[1:]
        doc = np.searchsorted(bounds, starts, side="right") - 1
        sequence = np.searchsorted(ends, starts, side="right") - 1
        data = memoryview(self.ids.tobytes())
        sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), stops.tolist())]
        columns = [pa.array([self.names[i] for i in doc.tolist()], pa.int64()),
                   pa.array(self.docs[1][doc] + starts - bounds[doc]), pa.array(stops - starts), pa.array(sums, pa.int64()),
                   pa.array(self.docs[3][doc]), pa.array(self.sequence + sequence), pa.array(starts - ends[sequence])]
        self.sequence += len(lengths)
        self.ids = self.ids[used:]
        first = int(np.searchsorted(bounds, used, side="right")) - 1
        if first < len(self.names):
            self.docs = self.docs[:, first:].copy()
            self.docs[1, 0] += used - bounds[first]
            self.docs[2, 0] -= used - bounds[first]
        else:
            self.docs = self.docs[:, :0]
        self.names = self.names[first:]
        return pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                                                    "offset"])


def pack_documents(docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Pack documents (doc_id, text) into sequences of at most ``length`` ids, a power of two.

    Returns the pieces: doc_id, start and length among the document's ids,
    ids_crc32, doc_tokens, sequence_id and offset in the sequence.  A null or empty
    text gives its end id alone.  Repeated rows are packed as often as they occur,
    rows with a null doc_id like the others.
    """
    encoded = stored(_encoded(docs, tokenizer, end_id), "packing")
    kind = _id_bytes(encoder(tokenizer).tokenizer.get_vocab_size())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(length, TaskContext.get().partitionId() << 32)
        for batch in batches:
            for part in textblocks.slices(batch, "ids"):
                values, bounds = textblocks.binary_bytes(part["ids"])
                ids = values.view(kind) if len(values) else values.astype(kind)
                yield packer.add(part["doc_id"].to_pylist(), ids, np.diff(bounds) // np.dtype(kind).itemsize)
        yield packer.finish()

    # Copies share a place on the curve; the second key lets a range end among them.
    along = ["place", F.xxhash64("doc_id", "ids")]
    return encoded.repartitionByRange(*along).sortWithinPartitions(*along).mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the whole documents table into sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer)

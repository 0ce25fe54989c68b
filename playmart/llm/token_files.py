"""Token ids of a corpus in Arrow files of equal-length sequences.

All documents' ids, each followed by an end id, form one long row in ascending
doc_id order.  Every file holds a part of it, cut into sequences of equal length:
``ids`` and ``mask`` are fixed-size lists, so any sequence is found by its number
and read without copying or decoding from a memory-mapped file.  Mask is false on
the padding at the end of a file.  Beside ``X.arrow`` lies ``X.docs.arrow`` with
the place of each document.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.llm import textblocks
from playmart.llm.word_tokens import encoder, with_end
from playmart.session import scratch_path
from playmart.sources.tables import read_table

SEQUENCE_TOKENS = 2048
# Sequences in a record batch.
BATCH_SEQUENCES = 128
END_ID = 2
DOCS = pa.schema({"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64()})


def _id_type(vocabulary: int) -> pa.DataType:
    return pa.uint16() if vocabulary <= 1 << 16 else pa.uint32()


def _fixed(values: pa.Array, length: int) -> pa.Array:
    return pa.FixedSizeListArray.from_arrays(values, length)


class _SequenceWriter:
    """Writes ids to one file as they come, in whole record batches."""

    def __init__(self, folder: str, name: str, id_type: pa.DataType, length: int) -> None:
        files, path = pa.fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        self.sinks = [files.open_output_stream(f"{path}/{name}{end}") for end in (".arrow", ".docs.arrow")]
        self.schema = pa.schema({"ids": pa.list_(id_type, length), "mask": pa.list_(pa.bool_(), length)})
        self.ids, self.docs = (pa.ipc.new_file(sink, schema) for sink, schema in zip(self.sinks, (self.schema, DOCS)))
        self.length, self.n = length, 0
        self.rest = np.zeros(0, id_type.to_pandas_dtype())

    def add(self, doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> None:
        self.docs.write_batch(pa.RecordBatch.from_arrays(
            [doc_ids, pa.array(self.n + bounds[:-1]), pa.array(np.diff(bounds))], schema=DOCS))
        self.n += len(ids)
        self.rest = np.concatenate([self.rest, ids.astype(self.rest.dtype)])
        step = BATCH_SEQUENCES * self.length
        while len(self.rest) >= step:
            self._write(self.rest[:step], step)
            self.rest = self.rest[step:]

    def _write(self, ids: np.ndarray, used: int) -> None:
        self.ids.write_batch(pa.RecordBatch.from_arrays(
            [_fixed(pa.array(ids), self.length), _fixed(pa.array(np.arange(len(ids)) < used), self.length)],
            schema=self.schema))

    def close(self) -> None:
        if len(self.rest):
            self._write(np.pad(self.rest, (0, -len(self.rest) % self.length)), len(self.rest))
        for file in (self.ids, self.docs, *self.sinks):
            file.close()


class TokenFile:
    """Random access to the sequences, and to the documents, of one file."""

    def __init__(self, folder: str, name: str) -> None:
        files, path = pa.fs.FileSystem.from_uri(folder)
        local = isinstance(files, pa.fs.LocalFileSystem)
        opened = [(pa.memory_map if local else files.open_input_file)(f"{path}/{name}{end}")
                  for end in (".arrow", ".docs.arrow")]
        self.sequences, self.docs = map(pa.ipc.open_file, opened)
        self.length = self.sequences.schema.field("ids").type.list_size
        self.last: tuple[int, np.ndarray] = (-1, np.zeros(0))

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of a sequence."""
        batch = self.sequences.get_batch(number // BATCH_SEQUENCES)
        row = number % BATCH_SEQUENCES
        return batch["ids"][row].values.to_numpy(), batch["mask"][row].values.to_numpy(zero_copy_only=False)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids from one place in the file to another."""
        step, parts = BATCH_SEQUENCES * self.length, []
        while start < stop:
            number = start // step
            if self.last[0] != number:
                self.last = number, self.sequences.get_batch(number)["ids"].flatten().to_numpy()
            parts.append(self.last[1][start - number * step:stop - number * step])
            start = (number + 1) * step
        return np.concatenate(parts) if len(parts) > 1 else parts[0] if parts else self.last[1][:0]


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, length: int = SEQUENCE_TOKENS,
                      end_id: int = END_ID) -> DataFrame:
    """Write the ids of documents (doc_id, text) and list the files: name, first_doc, n_tokens.

    ``folder`` is a path or URI that all executors can write to.  Null texts are
    empty.  Repeated rows are written as often as they occur; rows with a null
    doc_id come first.  A task that is repeated writes new files, and only the
    files of finished tasks are listed.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, writer, first = encoder(tokenizer), None, None
        name = f"part-{uuid.uuid4().hex}"
        for batch in batches:
            for part in textblocks.slices(batch, "text"):
                if writer is None:
                    writer = _SequenceWriter(folder, name, _id_type(words.tokenizer.get_vocab_size()), length)
                    first = part["doc_id"][0].as_py()
                writer.add(part["doc_id"].cast(pa.int64()), *with_end(*words.encode(part["text"]), end_id))
        if writer is not None:
            writer.close()
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([first], pa.int64()), pa.array([writer.n])],
                                             ["name", "first_doc", "n_tokens"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return ordered.mapInArrow(write, "name string, first_doc long, n_tokens long").checkpoint()


def read_documents(listed: DataFrame, folder: str) -> DataFrame:
    """Read listed files back: doc_id, start among all ids, n_tokens, ids_crc32 of the ids as 32-bit integers."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, before in zip(batch["name"].to_pylist(), batch["before"].to_pylist()):
                file = TokenFile(folder, name)
                for i in range(file.docs.num_record_batches):
                    docs = file.docs.get_batch(i)
                    starts, counts = docs["start"].to_numpy(), docs["n_tokens"].to_numpy()
                    sums = [zlib.crc32(file.tokens(a, a + n).astype("<u4")) for a, n in zip(starts.tolist(), counts.tolist())]
                    yield pa.RecordBatch.from_arrays([docs["doc_id"], pa.array(starts + before), docs["n_tokens"],
                                                      pa.array(sums, pa.int64())],
                                                     ["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row a file: the window and the single task it needs grow with the number of files only.
    order = Window.orderBy(F.col("first_doc").asc_nulls_first(), "name").rowsBetween(Window.unboundedPreceding, -1)
    placed = listed.select("name", F.coalesce(F.sum("n_tokens").over(order), F.lit(0)).alias("before"))
    return placed.repartition(max(1, listed.count())).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the whole documents table as token files in the shared folder and read it back."""
    folder = scratch_path(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_documents(write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer), folder)

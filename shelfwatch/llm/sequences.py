"""Token ids of a corpus in Arrow IPC files of equal-length sequences.

Each record batch holds two fixed-size-list columns: ``ids``, and ``mask``,
which is false only where a file's last sequence is padded. Every batch but a
file's last has the same number of sequences, so the place of any token follows
from its number, and a reader maps just that batch, without copying or parsing.

Documents lie in ascending id order, through all files in order of their names.
An index table (Parquet) says where each document's tokens begin. It is written
by the same job and lists only files of tasks that succeeded, so what a lost or
repeated task leaves behind is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwatch.llm.bpe import Vocabulary, byte_letters, read_vocabulary
from shelfwatch.llm.words import pieces

SEQUENCE = 2048
SEQUENCES_A_BATCH = 256
#: Text that is encoded at once.
BATCH_BYTES = 24 << 20


class LibraryVocabulary(Vocabulary):
    """Encodes each distinct piece with the model of the ``tokenizers`` library."""

    def __init__(self, source: str):
        super().__init__(source)
        self._model = Tokenizer.from_str(source).model
        self._letters = byte_letters()

    def encode_pieces(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids: list[int] = []
        offsets = [0]
        for text in texts:
            if text in self.special:
                ids.append(self.special[text])
            else:
                letters = text if text.isascii() and text.isalnum() else "".join([self._letters[b] for b in text.encode()])
                ids.extend([t.id for t in self._model.tokenize(letters)])
            offsets.append(len(ids))
        return np.array(ids, np.int32), np.array(offsets, np.int32)


@lru_cache(maxsize=1)
def _library(source: str) -> LibraryVocabulary:
    return LibraryVocabulary(source)


class SequenceWriter:
    """Packs ids into sequences and writes them batch by batch."""

    def __init__(self, path: str, dtype: str):
        store, name = fs.FileSystem.from_uri(path)
        kind = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema({"ids": pa.list_(kind, SEQUENCE), "mask": pa.list_(pa.bool_(), SEQUENCE)})
        self.stream = store.open_output_stream(name)
        self.file = pa.ipc.new_file(self.stream, self.schema)
        self.dtype, self.rest, self.count = dtype, np.zeros(0, dtype), 0

    def add(self, ids: np.ndarray) -> None:
        self.count += len(ids)
        size = SEQUENCE * SEQUENCES_A_BATCH
        ids = np.concatenate([self.rest, ids.astype(self.dtype)])
        for at in range(0, len(ids) - size + 1, size):
            self._write(ids[at : at + size], size)
        self.rest = ids[len(ids) // size * size :]

    def _write(self, ids: np.ndarray, real: int) -> None:
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), SEQUENCE) for x in (ids, np.arange(len(ids)) < real)]
        self.file.write_batch(pa.record_batch(columns, schema=self.schema))

    def close(self) -> None:
        if real := len(self.rest):
            self._write(np.pad(self.rest, (0, -real % SEQUENCE)), real)
        self.file.close()
        self.stream.close()


def write_sequences(docs: DataFrame, vocabulary: str, folder: str, end_id: int, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Encode whole texts, write them in ascending id order, and return the index.

    Index columns: the id, ``file``, ``first`` (the document's first token in its
    file) and ``n_tokens``, which counts the ``end_id`` after each document. Null
    texts are empty. Rows with equal ids are ordered by text; null ids come first.
    """
    source = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))
    run = uuid.uuid4().hex[:8]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library, writer = _library(source.value), None
        dtype = "uint16" if max(len(library.tokens) - 1, end_id) < 1 << 16 else "uint32"
        path = f"{folder}/part-{TaskContext.get().partitionId():06d}-{run}-{uuid.uuid4().hex[:8]}.arrow"
        for batch in batches:
            for row, piece in pieces(batch.column(1), BATCH_BYTES):
                writer = writer or SequenceWriter(path, dtype)
                ids, lengths = library.encode(piece.to_pylist())
                first = writer.count + np.cumsum(lengths + 1) - lengths - 1
                writer.add(np.insert(ids, np.cumsum(lengths), end_id))
                yield pa.record_batch({id_col: batch.column(0).slice(row, len(piece)), "file": pa.array([path] * len(piece)),
                                       "first": first, "n_tokens": lengths + 1})
        if writer:
            writer.close()

    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)
    kind = docs.schema[id_col].dataType.simpleString()
    ordered = docs.select(id_col, text_col).repartitionByRange(F.col(id_col)).sortWithinPartitions(id_col, text_col)
    index = ordered.mapInArrow(write, f"`{id_col}` {kind}, file string, first long, n_tokens long")
    index.write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def corpus_starts(index: DataFrame) -> DataFrame:
    """The index with ``start``: the number of tokens before the document in the whole corpus."""
    files = index.groupBy("file").agg(F.sum("n_tokens").alias("_own"))  # one row for each file
    before = F.coalesce(F.sum("_own").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return index.join(files.select("file", before.alias("_before")), "file").withColumn(
        "start", F.col("_before") + F.col("first")).drop("_before")


def read_documents(index: DataFrame) -> DataFrame:
    """Add ``ids_le32``: each document's ids from the files, as little-endian unsigned 32-bit integers."""
    place = [index.columns.index(c) for c in ("file", "first", "n_tokens")]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, size = (None, None), SEQUENCE * SEQUENCES_A_BATCH
        number, tokens = None, None
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                part, out = batch.slice(row, 500), []
                for file, first, count in zip(*(part.column(i).to_pylist() for i in place)):
                    if opened[0] != file:
                        store, name = fs.FileSystem.from_uri(file)
                        source = pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name)
                        opened, number = (file, pa.ipc.open_file(source)), None
                    found = []
                    for k in range(first // size, (first + count - 1) // size + 1):
                        if number != k:
                            number, tokens = k, opened[1].get_batch(k).column(0).flatten().to_numpy()
                        found.append(tokens[max(0, first - k * size) : first + count - k * size])
                    out.append(np.concatenate(found).astype("<u4").tobytes())
                yield pa.record_batch([*part.columns, pa.array(out, pa.binary())], names=[*part.schema.names, "ids_le32"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema)
    return index.mapInArrow(read, f"{schema}, ids_le32 binary")

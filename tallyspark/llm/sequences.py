"""Token ids as Arrow files of equal-length sequences, for training jobs that map them into memory.

Documents are joined in the order of ``doc_id`` and cut into sequences of one
length. Each part of the order is a file of record batches whose columns are
fixed-size lists, so sequence k stands at a known place and is read without
copying. A second small file lists the part's documents.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from tallyspark.llm.tokens import encoder, vocabulary_path

#: Sequences in a record batch; only a file's last batch may have fewer.
BATCH_ROWS = 64


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def file_schema(length: int, vocabulary_size: int) -> pa.Schema:
    """``ids``; ``real`` is false for padding; ``last`` is true for each document's last token."""
    kind = pa.uint16() if vocabulary_size <= 1 << 16 else pa.uint32()
    return pa.schema([("ids", pa.list_(kind, length)), ("real", pa.list_(pa.bool_(), length)),
                      ("last", pa.list_(pa.bool_(), length))])


class _PartWriter:
    """Collects ids and writes full batches; the last sequence is padded with zeros."""

    def __init__(self, sink, schema: pa.Schema):
        self.schema, self.length = schema, schema.field("ids").type.list_size
        self.writer = pa.ipc.new_file(sink, schema)
        self.held: list[np.ndarray] = []
        self.count = 0

    def add(self, ids: np.ndarray) -> None:
        # The document's end is kept beside its ids, in the highest bit.
        marked = ids.copy()
        marked[-1] |= 1 << 31
        self.held.append(marked)
        self.count += len(ids)
        if self.count >= BATCH_ROWS * self.length:
            self._flush(self.count // (BATCH_ROWS * self.length) * BATCH_ROWS * self.length)

    def _flush(self, size: int) -> None:
        ids = np.concatenate(self.held)
        self.held, self.count = [ids[size:]], max(0, len(ids) - size)
        for at in range(0, size, BATCH_ROWS * self.length):
            part = ids[at:min(at + BATCH_ROWS * self.length, size)]
            full = np.zeros(-(-len(part) // self.length) * self.length, dtype=np.uint32)
            full[:len(part)] = part
            columns = [full & 0x7FFFFFFF, np.arange(len(full)) < len(part), full >> 31 == 1]
            self.writer.write_batch(pa.RecordBatch.from_arrays(
                [pa.FixedSizeListArray.from_arrays(pa.array(c).cast(f.type.value_type), self.length)
                 for c, f in zip(columns, self.schema)], schema=self.schema))

    def close(self) -> None:
        if self.count:
            self._flush(self.count)
        self.writer.close()


def write_sequences(docs: DataFrame, folder: str, length: int = 2048, tokenizer: str | None = None,
                    end_id: int = 2) -> list[dict]:
    """Write all documents and return the files in order, each with its counts of documents and tokens.

    ``folder`` is a path or URI that all executors reach. Every task writes under a
    name of its own and then renames, so a repeated task leaves one whole file.

    Null and empty texts are a single end id; repeated rows are written as often as
    they occur; rows without ``doc_id`` come first; an empty table writes no file.
    """
    content = open(vocabulary_path(tokenizer), encoding="utf-8").read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        part, own = TaskContext.get().partitionId(), uuid.uuid4().hex
        store, path = _open(folder)
        store.create_dir(path, recursive=True)
        encode, end = encoder(content), end_id.to_bytes(4, "little")
        ids_of, lengths = [], []
        with store.open_output_stream(f"{path}/.{own}.arrow") as sink:
            writer = _PartWriter(sink, file_schema(length, encode.vocabulary_size))
            for batch in _chain(first, batches):
                for at in range(0, batch.num_rows, 256):
                    rows = batch.slice(at, 256)
                    for ids in encode.encode(rows.column("text").to_pylist()):
                        writer.add(np.frombuffer(ids + end, dtype="<u4"))
                        lengths.append(len(ids) // 4 + 1)
                    ids_of.append(rows.column("doc_id"))
            writer.close()
        index = pa.table({"doc_id": pa.chunked_array(ids_of), "n_tokens": pa.array(lengths, pa.int64())})
        with store.open_output_stream(f"{path}/.{own}.documents.arrow") as sink, \
                pa.ipc.new_file(sink, index.schema) as out:
            out.write_table(index)
        for kind in ("arrow", "documents.arrow"):
            store.move(f"{path}/.{own}.{kind}", f"{path}/part-{part:05d}.{kind}")
        yield pa.RecordBatch.from_pydict({
            "name": [f"part-{part:05d}"], "n_docs": [len(lengths)], "n_tokens": [sum(lengths)]})

    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    files = ordered.mapInArrow(write, "name string, n_docs long, n_tokens long").collect()
    return sorted((row.asDict() for row in files), key=lambda f: f["name"])


def _chain(first: pa.RecordBatch, rest: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield first
    yield from rest


def open_part(folder: str, name: str) -> pa.RecordBatchFileReader:
    """A part's sequences; on a local disk they are mapped into memory, not read."""
    store, path = _open(folder)
    if isinstance(store, fs.LocalFileSystem):
        return pa.ipc.open_file(pa.memory_map(f"{path}/{name}.arrow"))
    return pa.ipc.open_file(store.open_input_file(f"{path}/{name}.arrow"))


def sequence(part: pa.RecordBatchFileReader, number: int) -> np.ndarray:
    """Ids of one sequence of a part as a view of the file's bytes."""
    ids = part.get_batch(number // BATCH_ROWS).column("ids")
    return ids[number % BATCH_ROWS].values.to_numpy()


def read_documents(spark: SparkSession, folder: str, files: list[dict]) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of each document, from its ids in the files.

    ``start`` counts the ids of all documents before it; the checksum is over the
    ids as little-endian unsigned 32-bit numbers.
    """
    starts = np.concatenate([[0], np.cumsum([f["n_tokens"] for f in files])]).astype(np.int64)
    names = [f["name"] for f in files]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number in (n for batch in batches for n in batch.column("id").to_pylist()):
            part, checks, sizes, check, size = open_part(folder, names[number]), [], [], 0, 0
            for k in range(part.num_record_batches):
                ids, real, last = (c.flatten().to_numpy(zero_copy_only=False) for c in part.get_batch(k).columns)
                ids = ids[real].astype("<u4")
                edges = [0, *(np.flatnonzero(last[real]) + 1).tolist()]
                for a, b in zip(edges, edges[1:]):
                    checks.append(zlib.crc32(ids[a:b], check))
                    sizes.append(size + b - a)
                    check = size = 0
                check, size = zlib.crc32(ids[edges[-1]:], check), size + len(ids) - edges[-1]
            store, path = _open(folder)
            with store.open_input_file(f"{path}/{names[number]}.documents.arrow") as source:
                doc_ids = pa.ipc.open_file(source).read_all().column("doc_id").combine_chunks()
            sizes = np.array(sizes, dtype=np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": doc_ids, "start": starts[number] + np.cumsum(sizes) - sizes,
                "n_tokens": sizes, "ids_crc32": pa.array(checks, pa.int64())})

    return spark.range(0, len(files), 1, max(1, len(files))).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long")

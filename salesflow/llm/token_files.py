"""Token files: one compressed frame per document, found through a seek table.

A file holds the documents of one range of doc_id as independent Zstandard
frames. The frame behind them is a directory (an Arrow stream of doc_id and
n_tokens), and a skippable frame at the end is the seek table: compressed size,
size and checksum of every frame. Readers fetch the end of a file and then
only the frames they want; any Zstandard tool can decompress the whole.

A manifest lists the files that count. Every attempt of a task writes a file
under a name of its own, so a lost or repeated task leaves no half-written
file in the manifest.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.llm.storage import written
from salesflow.llm.token_cache import load_encoder, narrow, widen

# Numbers of the Zstandard seekable format.
SKIPPABLE, SEEKABLE, HAS_CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
FOOTER = struct.Struct("<IBI")


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encode `text`, append `end_id`, write files in order of doc_id and return their manifest.

    Manifest: file_no (files ascend by doc_id), path, first_id, last_id, n_docs, n_tokens. A null
    text is empty. Rows without a doc_id come first, rows that share one follow
    each other. No documents make no files.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = load_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        ids: list[int | None] = []
        lengths: list[int] = []

        def frames() -> Iterator[bytes]:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                    tokens = encoder.ids(text.as_py() or "") + end
                    ids.append(doc_id)
                    lengths.append(len(tokens) // 4)
                    yield narrow(tokens)

        first = next(data := frames(), None)
        if first is None:
            return
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        number = TaskContext.get().partitionId()
        name = f"tokens-{number:06d}-{uuid.uuid4().hex}.zst"
        # The frames are compressed already; by default the suffix would have them compressed again.
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            write_frames(out, first, data, lambda: directory(ids, lengths))
        yield pa.RecordBatch.from_pylist([{
            "file_no": number, "path": f"{folder}/{name}", "first_id": next((i for i in ids if i is not None), None),
            "last_id": ids[-1], "n_docs": len(ids), "n_tokens": sum(lengths)}])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    ranged = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    return written(ranged.mapInArrow(write, "file_no long, path string, first_id long, last_id long, n_docs long, n_tokens long"), "manifest")


def read_tokens(manifest: DataFrame, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """(doc_id, start, ids) of all documents, or of `doc_ids` alone, whose frames are the only ones decompressed.

    start counts the tokens of all documents before; ids are little-endian
    32-bit integers. A frame that fails its checksum is an error.
    """
    wanted = None if doc_ids is None else frozenset(doc_ids)
    # One row per file, whatever the number of documents.
    files = manifest.selectExpr("path", "first_id", "last_id", "sum(n_tokens) OVER (ORDER BY file_no) - n_tokens AS before")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                # Files without a wanted document aren't opened.
                if wanted is not None and (row["last_id"] is None or not any(row["first_id"] <= i <= row["last_id"] for i in wanted)):
                    continue
                yield from read_file(row["path"], row["before"], wanted)

    # Partitions of a given number stay apart, though their rows are few; the files behind them are large.
    return files.repartition(max(1, manifest.count()), "path").mapInArrow(read, "doc_id long, start long, ids binary")


def write_frames(out, first: bytes, others: Iterator[bytes], last) -> None:
    """Write data frames, the frame that `last` makes after them, and the seek table."""
    compress, table = zstandard.ZstdCompressor(level=3).compress, []

    def put(data: bytes) -> None:
        packed = compress(data)
        out.write(packed)
        table.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    put(first)
    for data in others:
        put(data)
    put(last())
    entries = np.array(table, ENTRY).tobytes()
    out.write(struct.pack("<II", SKIPPABLE, len(entries) + FOOTER.size) + entries
              + FOOTER.pack(len(table), HAS_CHECKSUMS, SEEKABLE))


def directory(ids: list[int | None], lengths: list[int]) -> bytes:
    sink = pa.BufferOutputStream()
    batch = pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lengths, pa.int64())], ["doc_id", "n_tokens"])
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def read_file(path: str, before: int, wanted: frozenset | None) -> Iterator[pa.RecordBatch]:
    store, place = fs.FileSystem.from_uri(path)
    with store.open_input_file(place) as file:
        size = file.size()
        count, _, magic = FOOTER.unpack(file.read_at(FOOTER.size, size - FOOTER.size))
        if magic != SEEKABLE:
            raise ValueError(f"{path} has no seek table")
        table_size = count * ENTRY.itemsize
        table = np.frombuffer(file.read_at(table_size, size - FOOTER.size - table_size), ENTRY)
        ends = np.cumsum(table["packed"], dtype=np.int64)
        decompress = zstandard.ZstdDecompressor().decompress

        def frame(i: int) -> bytes:
            data = decompress(file.read_at(int(table["packed"][i]), int(ends[i] - table["packed"][i])),
                              max_output_size=int(table["size"][i]))
            if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != table["checksum"][i]:
                raise ValueError(f"frame {i} of {path} is damaged")
            return data

        listed = pa.ipc.open_stream(frame(count - 1)).read_all()
        starts = before + np.cumsum(np.r_[0, listed["n_tokens"].to_numpy()])
        ids = listed["doc_id"].to_pylist()
        chosen = [i for i, doc_id in enumerate(ids) if wanted is None or doc_id in wanted]
        for at in range(0, len(chosen), 500):
            part = chosen[at:at + 500]
            yield pa.RecordBatch.from_arrays([
                pa.array([ids[i] for i in part], pa.int64()), pa.array([int(starts[i]) for i in part], pa.int64()),
                pa.array([widen(frame(i)).tobytes() for i in part], pa.binary())], ["doc_id", "start", "ids"])

"""Token-id files with shuffled bit or byte planes.

File layout, all integers little-endian:

    magic "IDPLANES"
    chunks: the planes of each block, one after the other, each compressed with zstandard
    index (zstandard): doc_ids int64[docs], nameless int64[docs], lengths int64[docs], chunk ends int64[blocks * planes]
    footer: docs, ids, blocks, ids in a block, planes, first byte of the index (6 int64), magic

A block holds a fixed number of unsigned 32-bit ids (the last may hold fewer).  It is
transposed so that a plane holds one bit, or one byte, of every id: high planes are
nearly constant and compress to almost nothing.  The chunk index gives any range of
ids at the cost of the blocks that it touches.

Documents are written in ascending doc_id order over all files.  A task writes its
range of documents as one file under a name of its own and returns it; only files
of tasks that ended well are in the returned list, so a repeated task does no harm.
Files are opened through ``pyarrow.fs`` by URI, so the folder can lie in any store
that it knows.  A missing text has only the end id.  Documents without doc_id are marked
as nameless and come first.  Rows with equal doc_id all stay, in any order.  An empty table
gives no file.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.workspace import run_dir
from .shared import table, written
from .tokens import default_tokenizer, encoder

MAGIC = b"IDPLANES"
FOOTER = struct.Struct("<6q8s")
BLOCK_IDS = 1 << 16
END_ID = 0
SHARDS = "shard int, path string, docs long, ids long"


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def to_planes(ids: np.ndarray, planes: int) -> list[bytes]:
    """Bit planes (32) or byte planes (4) of ids, lowest first."""
    if planes == 4:
        return [x.tobytes() for x in ids.astype("<u4").view(np.uint8).reshape(-1, 4).T]
    return [np.packbits((ids >> np.uint32(k)) & np.uint32(1)).tobytes() for k in range(32)]


def from_planes(planes: list[bytes], n: int) -> np.ndarray:
    """The n ids of a block."""
    if len(planes) == 4:
        return np.stack([np.frombuffer(p, np.uint8) for p in planes], axis=1).copy().view("<u4").ravel()
    out = np.zeros(n, np.uint32)
    for k, p in enumerate(planes):
        out |= np.unpackbits(np.frombuffer(p, np.uint8), count=n).astype(np.uint32) << np.uint32(k)
    return out


class Writer:
    """Writes the ids of documents to one file."""

    def __init__(self, path: str, planes: int = 4, block_ids: int = BLOCK_IDS):
        import zstandard

        files, name = _opened(path)
        self.file, self.compress = files.open_output_stream(name), zstandard.ZstdCompressor(level=3).compress
        self.planes, self.block_ids = planes, block_ids
        self.docs, self.lengths, self.ends = [], [], []
        self.waiting, self.waiting_bytes, self.at = [], 0, len(MAGIC)
        self.file.write(MAGIC)

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append(doc_id)
        self.lengths.append(len(ids) // 4)
        self.waiting.append(ids)
        self.waiting_bytes += len(ids)
        if self.waiting_bytes >= 16 * 4 * self.block_ids:
            self._blocks(last=False)

    def _blocks(self, last: bool) -> None:
        ids, size = np.frombuffer(b"".join(self.waiting), "<u4"), self.block_ids
        full = len(ids) if last else len(ids) - len(ids) % size
        for k in range(0, full, size):
            for plane in to_planes(ids[k:min(k + size, full)], self.planes):
                chunk = self.compress(plane)
                self.file.write(chunk)
                self.at += len(chunk)
                self.ends.append(self.at)
        self.waiting = [ids[full:].tobytes()]
        self.waiting_bytes = len(self.waiting[0])

    def close(self) -> tuple[int, int]:
        """Write the index; returns the number of documents and of ids."""
        self._blocks(last=True)
        index = b"".join(np.array(x, "<i8").tobytes() for x in (
            [d or 0 for d in self.docs], [d is None for d in self.docs], self.lengths, self.ends))
        self.file.write(self.compress(index))
        n = sum(self.lengths)
        self.file.write(FOOTER.pack(len(self.docs), n, len(self.ends) // self.planes, self.block_ids, self.planes, self.at, MAGIC))
        self.file.close()
        return len(self.docs), n


class Reader:
    """Reads a file's index at once and its ids by range."""

    def __init__(self, path: str):
        import zstandard

        files, name = _opened(path)
        self.file, self.decompress = files.open_input_file(name), zstandard.ZstdDecompressor().decompress
        size = self.file.size()
        self.file.seek(size - FOOTER.size)
        docs, self.n, blocks, self.block_ids, self.planes, index_at, magic = FOOTER.unpack(self.file.read(FOOTER.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is no token-id file or is cut short")
        self.file.seek(index_at)
        index = np.frombuffer(self.decompress(self.file.read(size - FOOTER.size - index_at),
                                              max_output_size=8 * (3 * docs + blocks * self.planes) or 1), "<i8")
        ids, nameless, self.lengths, ends = np.split(index, [docs, 2 * docs, 3 * docs])
        self.docs = [None if no else doc for doc, no in zip(ids.tolist(), nameless)]
        self.borders = np.concatenate([[len(MAGIC)], ends])

    def block(self, k: int) -> np.ndarray:
        first, last = k * self.planes, (k + 1) * self.planes
        self.file.seek(int(self.borders[first]))
        raw = self.file.read(int(self.borders[last] - self.borders[first]))
        cuts = (self.borders[first:last + 1] - self.borders[first]).tolist()
        n = min(self.block_ids, self.n - k * self.block_ids)
        return from_planes([self.decompress(raw[a:b]) for a, b in zip(cuts, cuts[1:])], n)

    def ids(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from place ``start`` of the file on."""
        if not count:
            return np.zeros(0, np.uint32)
        first = start // self.block_ids
        blocks = [self.block(k) for k in range(first, (start + count - 1) // self.block_ids + 1)]
        return np.concatenate(blocks)[start - first * self.block_ids:][:count]

    def documents(self) -> Iterator[tuple[int | None, int, bytes]]:
        """(doc_id, start, ids) of each document, block by block."""
        block, rest, start = 0, b"", 0
        for doc, n in zip(self.docs, self.lengths.tolist()):
            parts, have = [rest], len(rest)
            while have < 4 * n:
                parts.append(self.block(block).astype("<u4").tobytes())
                have, block = have + len(parts[-1]), block + 1
            rest = b"".join(parts)
            yield doc, start, rest[:4 * n]
            rest, start = rest[4 * n:], start + n


def _write(folder: str, tokenizer: str, end_id: int, planes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, end = None, np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for k in range(0, batch.num_rows, 1000):
                part = batch.slice(k, 1000)
                if writer is None:
                    path = f"{folder}/{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.ids"
                    writer = Writer(path, planes)
                for doc, ids in zip(part.column(0).to_pylist(), encoder(tokenizer).encode(part.column(1).to_pylist())):
                    writer.add(doc, ids + end)
        if writer is not None:
            docs, n = writer.close()
            yield pa.RecordBatch.from_pydict({"shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                                              "path": [path], "docs": [docs], "ids": [n]})

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, text: str = "text",
                      planes: int = 4, files: int | None = None) -> DataFrame:
    """Write the token ids of ``docs`` to files in ``folder``, which every executor must reach.

    Returns a row per file: shard (its place in the order), path, docs, ids.
    """
    spark = docs.sparkSession
    where, name = _opened(folder)
    where.create_dir(name, recursive=True)
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # the row's own number splits documents that share a doc_id or have none
    numbered = docs.select("doc_id", text, F.monotonically_increasing_id().alias("number"))
    ordered = numbered.repartitionByRange(files, "doc_id", "number").sortWithinPartitions("doc_id")
    return written(ordered.mapInArrow(_write(folder, tokenizer, end_id, planes), SHARDS), "token-files")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            rows = []
            for doc, start, ids in Reader(path).documents():
                rows.append((doc, before + start, len(ids) // 4, zlib.crc32(ids)))
                if len(rows) == 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=_READ)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=_READ)


_READ = ["doc_id", "start", "n_tokens", "ids_crc32"]


def read_token_files(shards: DataFrame) -> DataFrame:
    """Per document of the files: doc_id, start over all files, n_tokens and the crc32 of its ids."""
    files = [tuple(r) for r in shards.select("shard", "path", "ids").orderBy("shard").collect()]
    rows, before = [], 0
    for _, path, ids in files:
        rows.append((path, before))
        before += ids
    spark = shards.sparkSession
    paths = spark.createDataFrame(rows, "path string, before long").repartition(max(1, len(rows)))
    return paths.mapInArrow(_read, ", ".join(f"{c} long" for c in _READ))


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files and report what reading the files back gives.

    doc_id, start (ids of all documents before it), n_tokens with the end id, ids_crc32.
    """
    docs = table(spark, tables_dir, "documents")
    return read_token_files(write_token_files(docs, run_dir(spark, "ids"), default_tokenizer()))

"""Line dedup: remove lines that repeat across documents, such as menus and licence notes.

Two Bloom filters, for keys seen once and keys seen again, are built by every
task over its own lines and merged block by block.  Only lines in the second
filter are suspects; their keys are shuffled, counted exactly, and the document
that keeps each repeated line is chosen.  The filters only save shuffling: a
full filter lets more suspects through and changes no result.

A line's key is the line without white space at both ends, A-Z lower-cased.
Keys of at least ``min_chars`` characters found in at least ``min_docs`` rows of
``docs`` lose all their lines except in the largest doc_id that holds them.  Every
row counts as a document, repeated rows too.  A missing text counts as one empty
line and stays missing; a document without doc_id keeps its lines and is not
counted.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .bloom import PARTS, Bits, Repeats, bits_for, merged
from .shared import joined_by_count, table, written

MIN_CHARS = 40
MIN_DOCS = 5


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line's key, or None if the key is shorter than ``min_chars`` characters."""
    key = line.strip().lower()
    if len(key) < min_chars or (not key.isascii() and len(key.decode()) < min_chars):
        return None
    return hashlib.blake2b(key, digest_size=16).digest()


def _keys(text: str | None, min_chars: int) -> set[bytes]:
    found = {line_key(line, min_chars) for line in (text or "").encode().split(b"\n")}
    found.discard(None)
    return found


def _digests(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)


def _filters(bits: int, min_chars: int):
    """The keys of one task's lines, seen once and seen again."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Repeats(bits)
        for batch in batches:
            if keys := [k for t in batch.column(0).to_pylist() for k in _keys(t, min_chars)]:
                seen.add(_digests(keys))
        yield from seen.parts()

    return run


def repeated_keys_filter(docs: DataFrame, text: str, min_chars: int) -> Bits:
    """Filter that holds at least every key found in two rows."""
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bits = bits_for(size // 128)
    return merged(docs.select(text).mapInArrow(_filters(bits, min_chars), PARTS), bits)


def _suspects(again, min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filter_ = again.value
        for batch in batches:
            rows = [(i, k) for i, t in enumerate(batch.column(1).to_pylist()) for k in _keys(t, min_chars)]
            if rows:
                at = np.array([i for i, _ in rows])
                hit = np.flatnonzero(filter_.has(_digests([k for _, k in rows])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(at[hit])), pa.array([rows[i][1] for i in hit], pa.binary())],
                    names=["doc_id", "key"])

    return run


def _cut(text: str, min_chars: int):
    """Drop the marked lines; the two last columns hold the marks and take the line counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            texts, counts = batch.column(at).to_pylist(), []
            for i, marked in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                lines = (texts[i] or "").encode().split(b"\n")
                if marked:
                    drop = set(marked)
                    kept = [x for x in lines if line_key(x, min_chars) not in drop]
                    texts[i] = b"\n".join(kept).decode()
                    counts.append({"n_lines": len(lines), "n_dropped": len(lines) - len(kept)})
                else:
                    counts.append({"n_lines": len(lines), "n_dropped": 0})
            columns = list(batch.columns[:-1])
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            kind = pa.struct([("n_lines", pa.int64()), ("n_dropped", pa.int64())])
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, kind)],
                                             names=[*batch.schema.names[:-1], "lines"])

    return run


def drop_repeated_lines(docs: DataFrame, text: str = "text", min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                        counts: str = "_lines") -> DataFrame:
    """``docs`` without the repeated lines, and a struct column ``counts`` of n_lines and n_dropped."""
    if counts in docs.columns:
        raise ValueError(f"column {counts} exists already")
    again = docs.sparkSession.sparkContext.broadcast(repeated_keys_filter(docs, text, min_chars))
    known = docs.where(F.col("doc_id").isNotNull())
    id_type = docs.schema["doc_id"].dataType.simpleString()
    suspects = written(known.select("doc_id", text)
                       .mapInArrow(_suspects(again, min_chars), f"doc_id {id_type}, key binary"), "line-suspects")
    keepers = written(suspects.groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("keeper"))
                      .where(F.col("n") >= min_docs), "line-keepers")
    dropped = (joined_by_count(suspects, keepers, "key", "n").where(F.col("doc_id") != F.col("keeper"))
               .groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("key").alias(counts)))
    marked = docs.join(dropped, docs["doc_id"] == dropped["_id"], "left").select(*[docs[c] for c in docs.columns], counts)
    schema = docs.select("*", F.struct(F.lit(0).cast("long").alias("n_lines"),
                                       F.lit(0).cast("long").alias("n_dropped")).alias(counts)).schema
    return marked.mapInArrow(_cut(text, min_chars), schema)


def repeated_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated lines leaves of each document.

    doc_id; n_lines before; n_dropped; kept_sha256, a digest of the remaining text.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select(
        "doc_id", "_lines.n_lines", "_lines.n_dropped",
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))

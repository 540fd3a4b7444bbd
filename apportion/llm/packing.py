"""Packing tokenised documents into fixed-length sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of
squared piece lengths).  Longest pieces go first; each goes to the open sequence
that can take it under every capacity and fits best by the chosen rule.

Pieces of equal length are interchangeable, so the plan is made on the histogram
of lengths, which has at most ``capacity`` entries at any corpus size.  It lists
runs: "pieces number a to b of length L go to sequences s to s + b - a at this
offset".  Spark counts the pieces, numbers those of each length across tasks, and
looks every piece up in the plan; no group of equal lengths meets in one task.

By default what is left of all three takes part in the choice.  The limits on documents
and attention are as high as a full sequence can need, so they cost no sequences; lower
ones do where texts are short.

A missing text has only the end token.  Documents longer than a sequence are cut
into full pieces; what is left over comes first.  Nothing is dropped.  Repeated
rows are packed one by one.  An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shared import table, written
from .tokens import default_tokenizer, encoder

CAPACITY = 1024
END_ID = 2


@dataclass(frozen=True)
class Limits:
    """Capacities of a sequence; a missing one doesn't bind.  Weights order the open sequences."""

    tokens: int = CAPACITY
    documents: int | None = CAPACITY
    attention: int | None = CAPACITY ** 2
    rule: str = "norm"  # smallest weighted norm of what stays free, or "dot": largest weighted product with it
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def plan(histogram: dict[int, int], limits: Limits = Limits()) -> np.ndarray:
    """Runs of (length, first piece number, count, first sequence, offset) for the pieces of each length."""
    full = np.array([limits.tokens, limits.documents or limits.tokens, limits.attention or limits.tokens ** 2], np.int64)
    weights = np.array(limits.weights) / full.astype(float) ** (2 if limits.rule == "norm" else 1)
    free: dict[tuple[int, int, int], list[list[int]]] = {}  # free capacities -> runs of [first sequence, count]
    runs, sequences = [], 0
    for length in sorted(histogram, reverse=True):
        item, placed, left = np.array([length, 1, length * length]), 0, histogram[length]
        if (item > full).any():
            raise ValueError(f"a piece of {length} tokens doesn't fit an empty sequence")

        def put(state: tuple[int, ...], sequence: int, count: int) -> None:
            nonlocal placed, left
            runs.append((length, placed, count, sequence, limits.tokens - state[0]))
            placed, left = placed + count, left - count
            after = tuple(int(x) for x in np.array(state) - item)
            if after[0] and after[1] and after[2]:
                free.setdefault(after, []).append([sequence, count])

        while left:
            states = np.array(list(free), np.int64).reshape(-1, 3)
            fit = np.flatnonzero((states >= item).all(axis=1))
            if not len(fit):
                # as many new sequences as these pieces need at least
                room = int(min(full // item))
                count = -(-left // room)
                put(tuple(int(x) for x in full), sequences, count)
                sequences += count
                continue
            if limits.rule == "norm":
                score = -(((states[fit] - item) ** 2) * weights).sum(axis=1)
            else:
                score = (states[fit] * item * weights / full).sum(axis=1)
            state = tuple(int(x) for x in states[fit[np.argmax(score)]])
            sequence, count = free[state][-1]
            take = min(count, left)
            if take == count:
                free[state].pop()
                if not free[state]:
                    del free[state]
            else:
                free[state][-1] = [sequence + take, count - take]
            put(state, sequence, take)
    return np.array(runs, np.int64).reshape(-1, 5)


def _pieces(tokenizer: str, capacity: int, end_id: int, keep_ids: bool):
    """Token pieces of each text, numbered among those of equal length in this task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen = encoder(tokenizer).encode, np.zeros(capacity + 1, np.int64)
        task, end = TaskContext.get().partitionId(), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            docs = batch.column(0)
            for k in range(0, batch.num_rows, 1000):
                for i, ids in enumerate(encode(batch.column(1).slice(k, 1000).to_pylist()), k):
                    ids += end
                    n = len(ids) // 4
                    start, piece, length = 0, 0, (n - 1) % capacity + 1
                    while start < n:
                        part = ids[4 * start:4 * (start + length)]
                        rows.append((i, piece, start, length, zlib.crc32(part), task, int(seen[length]), part if keep_ids else None))
                        seen[length] += 1
                        start, piece, length = start + length, piece + 1, capacity
            if not rows:
                continue
            at, *columns = zip(*rows)
            kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [docs.take(pa.array(at)), *(pa.array(c, kind) for c, kind in zip(columns, kinds))],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "number", "ids"])

    return run


def _placed(runs):
    """Look the sequence and offset of each piece up in the plan."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, _, sequence, offset = runs.value.T
        # runs lie in order of length and piece number; both go into one key
        step = int(first.max(initial=0)) + 1
        order = np.lexsort((first, length))
        keys = (length * step + first)[order]
        for batch in batches:
            lengths, numbers = (batch.column(batch.schema.get_field_index(c)).to_numpy() for c in ("length", "number"))
            at = order[np.searchsorted(keys, lengths * step + np.minimum(numbers, step - 1), side="right") - 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequence[at] + numbers - first[at]), pa.array(offset[at])],
                names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    return run


def pack(docs: DataFrame, tokenizer: str, limits: Limits = Limits(), end_id: int = END_ID, text: str = "text",
         keep_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, ids, sequence_id, offset.

    ``ids`` are the piece's token ids, little-endian unsigned 32-bit, if ``keep_ids``.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = written(docs.select("doc_id", text).mapInArrow(
        _pieces(tokenizer, limits.tokens, end_id, keep_ids),
        f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task int, number long, ids binary"), "pieces")
    counts = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = spark.sparkContext.broadcast(plan(histogram, limits))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    numbered = pieces.join(starts, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "ids", (F.col("number") + F.col("earlier")).alias("number"))
    return numbered.mapInArrow(
        _placed(runs), f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, ids binary, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document piece in as few 1,024-token training sequences as best fit finds.

    doc_id, piece, start (the document's ids before it), length, ids_crc32, sequence_id, offset.
    """
    return pack(table(spark, tables_dir, "documents"), default_tokenizer()).drop("ids")

"""Suffix-array dedup: remove passages that also stand elsewhere, by prefix doubling.

Prefix doubling ranks positions by the text that follows them: positions with equal
ranks for n bytes are told apart by the pair (own rank, rank n bytes further on),
which gives ranks for 2n bytes, until a rank is unique or long enough.  Here only
equality matters, up to ``2 * HALF`` bytes, and nearly all positions are unique, so
the first ranks are made sparse:

1. Every string of 2 * HALF bytes is named by its start sample: of the HALF-byte
   strings within it, the leftmost with the smallest hash.  Neighbouring positions
   share a sample and form a run.  Samples seen once, by two Bloom filters over the
   whole corpus, end here: their positions are unique.
2. Runs with equal samples, equal extent and equal text are ranked together.  If
   there are two or more, all their positions repeat, and one run stands for them all.
3. Only where a sample has several such ranks and one of them is single, positions
   are ranked one by one: Spark sorts the rank pairs (first half, second half), and
   neighbours with equal pairs repeat.

Ranks are 64-bit hashes of the bytes.  Removed is every byte covered by a repeated
string; strings are judged on the input, never on what is left, and don't cross
documents.  A missing text counts as empty.  Repeated rows repeat each other's text.
An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .bloom import PARTS, Repeats, bits_for, merged, pairs
from .shared import joined_by_count, table, written
from .words import BASE, INVERSE, mixed, powers

#: Half the length in bytes of a string that must not repeat.
HALF = 100
#: A text is looked at in stretches of at most so many positions.
STRETCH = 1 << 21
_PLACE = np.uint64((1 << 22) - 1)


class Ranks:
    """Running sums over a text, from which the hash of any part follows."""

    def __init__(self, text: bytes):
        data = np.frombuffer(text, np.uint8)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * powers(INVERSE, len(self.sums))[starts]

    def every(self, length: int) -> np.ndarray:
        """Ranks of all strings of a length, by position."""
        n = max(0, len(self.sums) - length)
        return (self.sums[length:length + n] - self.sums[:n]) * powers(INVERSE, n)


def _sampled(ranks: Ranks) -> np.ndarray:
    """The sample of each string of 2 * HALF bytes: the place of its leftmost smallest half."""
    halves = mixed(ranks.every(HALF))
    least = (halves & ~_PLACE) | np.arange(len(halves), dtype=np.uint64)
    reach = 1
    while reach < HALF + 1:
        step = min(reach, HALF + 1 - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return (least & _PLACE).astype(np.int64)


def _stretches(batch: pa.RecordBatch) -> Iterator[tuple[int, int, Ranks, np.ndarray, np.ndarray, np.ndarray]]:
    """(row, offset, ranks, first and last position of each run, its sample) for texts joined into long stretches."""
    row_ids = batch.column(0).to_pylist()
    texts = batch.column(1).cast(pa.large_binary()).to_pylist()
    for row, text in zip(row_ids, texts):
        for offset in range(0, max(1, len(text or b"") - 2 * HALF + 1), STRETCH):
            part = (text or b"")[offset:offset + STRETCH + 2 * HALF - 1]
            if len(part) >= 2 * HALF:
                ranks = Ranks(part)
                samples = _sampled(ranks)
                first = np.flatnonzero(np.diff(samples, prepend=-1))
                last = np.append(first[1:], len(samples)) - 1
                yield row, offset, ranks, first, last, samples[first]


def _sample_filter(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, waiting, size = Repeats(bits), [], 0
        for batch in batches:
            for _, _, ranks, _, _, samples in _stretches(batch):
                at = np.unique(samples)
                waiting.append(ranks.of(at, at + HALF))
                size += len(at)
                if size > 500_000:
                    seen.add(pairs(np.concatenate(waiting)))
                    waiting, size = [], 0
        if waiting:
            seen.add(pairs(np.concatenate(waiting)))
        yield from seen.parts()

    return run


_RUNS = ["row", "sample", "rank", "first", "last"]


def _runs(repeated):
    """Runs of positions whose sample may repeat."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for row, offset, ranks, first, last, samples in _stretches(batch):
                names = ranks.of(samples, samples + HALF)
                keep = np.flatnonzero(repeated.value.has(pairs(names)))
                if len(keep):
                    first, last, samples, names = first[keep], last[keep], samples[keep], names[keep]
                    text = mixed(ranks.of(first, last + 2 * HALF))
                    extent = ((samples - first) << 20 | (last - first)).astype(np.uint64)
                    found.append((np.full(len(keep), row), names.view(np.int64), mixed(text ^ mixed(extent)).view(np.int64),
                                  first + offset, last + offset))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], names=_RUNS)

    return run


def _rank_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rank pair of each position in the listed runs, as one hash; only undecided positions carry their row."""
    for batch in batches:
        for row, text, runs in zip(*(c.to_pylist() for c in (batch.column(0), batch.column(1).cast(pa.large_binary()), batch.column(2)))):
            ranks = Ranks(text)
            at = np.concatenate([np.arange(r["first"], r["last"] + 1) for r in runs])
            decided = np.repeat([not r["single"] for r in runs], [r["last"] + 1 - r["first"] for r in runs])
            for k in range(0, len(at), 1 << 18):
                p = at[k:k + (1 << 18)]
                pair = mixed(ranks.of(p, p + HALF)) ^ ranks.of(p + HALF, p + 2 * HALF)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pair.view(np.int64)), pa.array(np.full(len(p), row), mask=decided[k:k + (1 << 18)]), pa.array(p)],
                    names=["pair", "row", "first"])


def _equal_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Undecided positions whose rank pair stands next to an equal one; rows are sorted by pair."""
    before = None  # the last row of the batch before, not yet judged
    for batch in batches:
        if before is not None:
            batch = pa.Table.from_batches([before, batch]).combine_chunks().to_batches()[0]
        pair = batch.column(0).to_numpy()
        equal = pair[1:] == pair[:-1]
        repeats = np.concatenate([[False], equal]) | np.concatenate([equal, [False]])
        # of the last row, only a repeat to its left is known; the next batch sees it again
        keep = pa.array(repeats & batch.column(1).is_valid().to_numpy(zero_copy_only=False))
        yield batch.select([1, 2]).filter(keep)
        before = batch.slice(batch.num_rows - 1)


def _cut(text: str):
    """Remove the covered bytes; the last column holds repeated positions and takes what was removed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            texts, found = batch.column(at).cast(pa.large_binary()).to_pylist(), []
            for i, runs in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                raw, edges = texts[i] or b"", None
                if runs:
                    edges = np.zeros(len(raw) + 1, np.int32)
                    np.add.at(edges, [r["first"] for r in runs], 1)
                    np.add.at(edges, [r["last"] + 2 * HALF for r in runs], -1)
                    covered = np.cumsum(edges[:-1]) > 0
                    texts[i] = np.frombuffer(raw, np.uint8)[~covered].tobytes()
                    removed, spans = int(covered.sum()), int(np.count_nonzero(np.diff(covered.astype(np.int8), prepend=0) == 1))
                else:
                    removed = spans = 0
                found.append({"n_bytes": len(raw), "n_removed": removed, "n_spans": spans,
                              "kept_sha256": hashlib.sha256(texts[i] or b"").hexdigest()})
            columns = list(batch.columns[:-1])
            columns[at] = pa.array(texts, pa.binary())
            yield pa.RecordBatch.from_arrays([*columns, pa.array(found, _FOUND)], names=[*batch.schema.names[:-1], "found"])

    return run


_FOUND = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())])


def repeated_positions(docs: DataFrame, text: str = "text") -> DataFrame:
    """(row, first, last): positions in the texts of ``docs`` where a repeated string starts.  ``row`` numbers the texts."""
    texts = docs.select("row", text)
    size = texts.agg(F.sum(F.octet_length(text))).first()[0] or 0
    bits = bits_for(size // 40)
    samples = merged(texts.mapInArrow(_sample_filter(bits), PARTS), bits)
    runs = written(texts.mapInArrow(_runs(docs.sparkSession.sparkContext.broadcast(samples)),
                                   "row long, sample long, rank long, first long, last long"), "runs")
    ranks = written(runs.groupBy("rank").agg(F.min("sample").alias("sample"), F.count("*").alias("n"),
                                             F.min(F.struct("row", "first", "last")).alias("run")), "ranks")
    decided = joined_by_count(runs.select("row", "rank", "first", "last"), ranks.where("n > 1").select("rank", "n"), "rank", "n").select("row", "first", "last")
    unclear = ranks.groupBy("sample").agg(F.count("*").alias("ranks"), F.min("n").alias("least")).where("ranks > 1 and least = 1")
    listed = (ranks.join(unclear.select("sample"), "sample").groupBy(F.col("run.row").alias("row"))
              .agg(F.collect_list(F.struct("run.first", "run.last", (F.col("n") == 1).alias("single"))).alias("runs")))
    # all columns stay, so that this shuffle of the texts also serves the removal
    texts = docs.join(listed.hint("merge"), "row").select("row", text, "runs", *[c for c in docs.columns if c not in ("row", text)])
    ranked = texts.mapInArrow(_rank_pairs, "pair long, row long, first long")
    single = ranked.repartition("pair").sortWithinPartitions("pair").mapInArrow(_equal_neighbours, "row long, first long")
    return decided.unionByName(single.select("row", "first", F.col("first").alias("last")))


def without_repeats(docs: DataFrame, text: str = "text", found: str = "_repeats") -> DataFrame:
    """``docs`` with the texts as bytes without repeated passages, and a struct column ``found``.

    The struct has n_bytes before, n_removed, n_spans and kept_sha256.  What is left may
    begin or end within a character, so it is binary.
    """
    if found in docs.columns:
        raise ValueError(f"column {found} exists already")
    # equal rows get equal numbers, which is right: they repeat each other
    numbered = docs.select(F.xxhash64("doc_id", text).alias("row"), *[F.col(c).alias(f"_{i}") for i, c in enumerate(docs.columns)])
    marked = repeated_positions(numbered, f"_{docs.columns.index(text)}").groupBy("row").agg(F.collect_list(F.struct("first", "last")).alias(found))
    joined = numbered.join(marked.hint("merge"), "row", "left").select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(docs.columns)], found)
    schema = docs.withColumn(text, F.lit(None).cast("binary")).withColumn(found, F.lit(None).cast(
        "struct<n_bytes: long, n_removed: long, n_spans: long, kept_sha256: string>")).schema
    return joined.mapInArrow(_cut(text), schema)


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated 200-byte strings leaves of each document.

    doc_id, n_bytes, n_removed, n_spans (removed passages), kept_sha256.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "_repeats.*")

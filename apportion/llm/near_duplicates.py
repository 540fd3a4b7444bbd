"""Near-duplicate documents by MinHash, with sequential Bayesian verification.

1. Every text becomes a set of word shingles, 128 minimum hashes, and 32 band keys
   of four hashes each.  Texts with equal sets are one class from here on.
2. Classes that share a band key are candidates.  Their hashes are compared in
   growing batches; a pair is dropped as soon as the posterior probability that its
   similarity reaches the threshold falls below ``miss``.
3. Survivors form loose groups.  Within them full shingle sets are compared, so every
   link is exact, and the linked classes form the final components.  A Bloom filter of
   the members saves making and shuffling the sets of all other documents.

Groups of any size are cut into blocks, and each pair of blocks is one unit of work,
so that no bucket of band keys and no group has to fit into one task.  A unit
explores links breadth first and returns only a spanning forest, not all pairs: it
connects the same documents.  Two texts at the threshold share no band with a
probability of 5e-6, and less above it.

Words are runs without white space, A-Z lower-cased.  A text of fewer words than a
shingle has its whole sequence as its one shingle; a missing or empty text has none
and links with nothing, as does a document without doc_id.  Repeated rows link with
each other.  An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .bloom import filter_of, pairs
from .components import components
from .shared import table, written
from .words import buffers, mixed, shingles_of, words_of

SHINGLE = 5
PERCENT = 75
HASHES, BANDS = 128, 32
#: Chance to drop a pair at the threshold when its hashes are compared.
MISS = 1e-6
#: Documents in a block; a unit of work holds two blocks at most.
BLOCK = 500

_FACTORS = mixed(np.arange(1, HASHES + 1, dtype=np.uint64)) | np.uint64(1)
_SETS = "node {0}, n_shingles long, digest binary, sketch binary, bands array<long>"


def _sets(texts: list[bytes | None]) -> list[np.ndarray]:
    """The distinct shingle hashes of each text, in ascending order."""
    owners, hashes = shingles_of(words_of(texts), SHINGLE)
    borders = np.searchsorted(owners, np.arange(len(texts) + 1))
    return [np.unique(hashes[a:b]) for a, b in zip(borders, borders[1:])]


def minimum_hashes(shingles: np.ndarray) -> np.ndarray:
    """The minimum of each of the hash functions over a set."""
    out = np.full(HASHES, np.iinfo(np.uint64).max)
    for k in range(0, len(shingles), 2048):
        part = shingles[k:k + 2048]
        for i, factor in enumerate(_FACTORS):
            out[i] = min(out[i], (part * factor).min())
    return out


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size, digest, one byte of each minimum hash, and band keys of every document."""
    numbers = np.arange(BANDS, dtype=np.uint64)
    for batch in batches:
        for part, texts in buffers(batch):
            rows = []
            for shingles in _sets(texts):
                if len(shingles):
                    least = mixed(minimum_hashes(shingles))
                    keys = numbers
                    for column in least.reshape(BANDS, -1).T:
                        keys = mixed(keys ^ column)
                    rows.append((len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(),
                                 least.astype(np.uint8).tobytes(), keys.view(np.int64)))
                else:
                    rows.append((0, None, None, None))
            n, digests, sketches, bands = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(n, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))], names=["node", "n_shingles", "digest", "sketch", "bands"])


@cache
def least_matches(compared: int, percent: int = PERCENT, miss: float = MISS) -> int:
    """Fewest equal hashes of ``compared`` at which similarity may still reach the threshold.

    With an even prior, the posterior probability of a similarity of x or more after m
    matches of n is that of at most m successes in n + 1 trials of chance x.  One byte
    of a hash is compared, so different minima agree in one case of 256.
    """
    x = percent / 100 + (1 - percent / 100) / 256
    total = 0.0
    for m in range(compared + 1):
        total += comb(compared + 1, m) * x ** m * (1 - x) ** (compared + 1 - m)
        if total >= miss:
            return m
    return compared


def _maybe_similar(sketches: np.ndarray, sizes: np.ndarray) -> Callable[[int, np.ndarray], np.ndarray]:
    """Test of one document against others by size and by growing batches of hashes."""

    def test(i: int, others: np.ndarray) -> np.ndarray:
        low, high = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[100 * low >= PERCENT * high]
        matches, done = np.zeros(len(others), np.int64), 0
        for upto in (16, 32, 64, HASHES):
            matches += (sketches[others, done:upto] == sketches[i, done:upto]).sum(axis=1)
            keep = matches >= least_matches(upto)
            others, matches, done = others[keep], matches[keep], upto
        return others

    return test


def _similar(sets: list[np.ndarray]) -> Callable[[int, np.ndarray], np.ndarray]:
    """Exact test of one document against others on full shingle sets."""
    sizes = np.array([len(s) for s in sets])
    borders = np.concatenate([[0], np.cumsum(sizes)])
    values, places = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(values), bool)

    def test(i: int, others: np.ndarray) -> np.ndarray:
        own = places[borders[i]:borders[i + 1]]
        marked[own] = True
        common = np.add.reduceat(marked[places], borders[:-1], dtype=np.int64)[others]
        marked[own] = False
        return others[100 * common >= PERCENT * (sizes[others] + sizes[i] - common)]

    return test


def _forest(n: int, test: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect whatever the test links, at most n - 1 of them."""
    unseen = np.arange(n)
    while len(unseen) > 1:
        queue, unseen = [int(unseen[0])], unseen[1:]
        while queue and len(unseen):
            i = queue.pop()
            linked = test(i, unseen)
            if len(linked):
                unseen = np.setdiff1d(unseen, linked, assume_unique=True)
                queue.extend(linked.tolist())
                yield from ((i, int(j)) for j in linked)


def _linked(test_of: Callable[[list], Callable[[int, np.ndarray], np.ndarray]]):
    """Links within each unit; rows are sorted by unit, their columns are unit, node and what is compared."""

    def links(nodes: list, data: list) -> pa.RecordBatch | None:
        found = [(nodes[i], nodes[j]) for i, j in _forest(len(nodes), test_of(data)) if nodes[i] != nodes[j]]
        if found:
            u, v = zip(*found)
            return pa.RecordBatch.from_arrays([pa.array(u), pa.array(v)], names=["u", "v"])
        return None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, nodes, data = None, [], []
        for batch in batches:
            for unit, node, *values in zip(*(c.to_pylist() for c in batch.columns)):
                if unit != current:
                    if len(nodes) > 1 and (out := links(nodes, data)):
                        yield out
                    current, nodes, data = unit, [], []
                nodes.append(node)
                data.append(values)
        if len(nodes) > 1 and (out := links(nodes, data)):
            yield out

    return run


def _compare_sketches(data: list) -> Callable[[int, np.ndarray], np.ndarray]:
    return _maybe_similar(np.frombuffer(b"".join(x[0] for x in data), np.uint8).reshape(-1, HASHES), np.array([x[1] for x in data]))


def _compare_sets(data: list) -> Callable[[int, np.ndarray], np.ndarray]:
    return _similar([np.frombuffer(x[0], np.uint64) for x in data])


def _in_units(rows: DataFrame, key: str) -> DataFrame:
    """Deal the (key, node) rows of groups out to units of at most two blocks; single rows go."""
    sizes = rows.groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    return (rows.join(sizes, key).withColumns({"_blocks": blocks, "_own": own})
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .select(F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")).alias("unit"), "node"))


def _links(units: DataFrame, compare, kind: str) -> DataFrame:
    return units.repartition("unit").sortWithinPartitions("unit").mapInArrow(_linked(compare), f"u {kind}, v {kind}")


def _exact_sets(members):
    """Shingle sets of the documents that may be members of a group; the others need none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(members.value.has(pairs(batch.column(2).to_numpy().view(np.uint64)))))
            for part, texts in buffers(batch) if batch.num_rows else ():
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([s.tobytes() for s in _sets(texts)], pa.binary())], names=["node", "shingles"])

    return run


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id, kept.

    component_id is the smallest doc_id that can be reached over links; only the
    document with that id is kept.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select(F.col("doc_id").alias("node"), F.col("text"))
    signed = written(texts.mapInArrow(_signed, _SETS.format(kind)), "signatures")
    known = signed.where("node is not null and digest is not null")
    classes = written(known.groupBy("digest").agg(F.min("node").alias("node"), F.first("n_shingles").alias("n_shingles"),
                                                  F.first("sketch").alias("sketch"), F.first("bands").alias("bands")), "classes")
    buckets = _in_units(classes.select("node", F.explode("bands").alias("band")), "band")
    candidates = buckets.join(classes.select("node", "sketch", "n_shingles"), "node").select("unit", "node", "sketch", "n_shingles")
    groups = components(_links(candidates, _compare_sketches, kind))
    members = docs.sparkSession.sparkContext.broadcast(filter_of(groups, "node", groups.count()))
    sets = (texts.withColumn("hash", F.xxhash64("node")).mapInArrow(_exact_sets(members), f"node {kind}, shingles binary")
            .join(groups.select("node"), "node").dropDuplicates(["node"]))
    units = _in_units(groups, "component").join(sets, "node").select("unit", "node", "shingles")
    found = components(_links(units, _compare_sets, kind))
    named = classes.select("digest", "node").join(found, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component_id"))
    return signed.select(F.col("node").alias("doc_id"), "n_shingles", F.when(F.col("node").isNotNull(), F.col("digest")).alias("digest")) \
        .join(named, "digest", "left").select(
            "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each component, with all columns.

    Rows that are equal in doc_id and text count once.  A doc_id that stands for several
    texts can't name one of them, so these texts all stay.
    """
    text = F.xxhash64("text")
    repeated = written(docs.where("doc_id is not null").groupBy("doc_id").agg(
        F.count("*").alias("n"), (F.min(text) == F.max(text)).alias("same")).where("n > 1"), "repeated-ids")
    dropped = near_duplicates(docs.join(repeated.where("not same"), "doc_id", "left_anti")).where(~F.col("kept")).select("doc_id").distinct()
    left = docs.join(dropped, "doc_id", "left_anti")
    again = left.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return left.join(repeated, "doc_id", "left_anti").unionByName(again).select(*docs.columns)


def near_duplicate_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document: doc_id, n_shingles, component_id, kept."""
    return near_duplicates(table(spark, tables_dir, "documents"))

"""How filters overlap: what each one removes in every order, and what it costs.

Every document gets a mask with a bit for each filter that it fails.  Documents are
counted per part of the corpus and mask, and only these cells are looked at further.
A walk through all sets of filters in Gray-code order toggles one filter at a time:
each cell keeps the number of active filters that it fails, and joins or leaves the
running survivors when that number leaves or reaches zero.  The survivors of every
set are stored; what a filter removes at any step of any order is the difference of
two of them.

A missing text is empty, a missing source is the empty text, and documents without
doc_id are copies of nothing.  Of several labels of one document the worst counts for
toxic and the best for quality.  Repeated rows count as often as they stand there.  An
empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import table, written

#: Parts whose rows are made at once.
PARTS = 200
COUNTS = ("docs", "good", "toxic")
REPORT = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
SPACE = " \t\n\x0b\f\r"


def text_failures() -> dict[str, Column]:
    """The filters on ``text`` alone, by letter: true where a document fails."""
    inner = F.btrim("text", F.lit(SPACE))
    words = F.when(inner == "", F.array().cast("array<string>")).otherwise(F.split(inner, r"[\x20\x09-\x0D]+"))
    seen = F.get(F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct"))), 0)
    return {"A": seen["all"] < 200,
            "B": 100 * seen["distinct"] < 50 * seen["all"],
            "C": 100 * F.regexp_count("text", F.lit("[A-Z]")) > 2 * F.length("text"),
            "D": F.col("text").rlike("[#$%&*|]")}


def survivors(cells: np.ndarray) -> np.ndarray:
    """Counts left under every set of filters.

    ``cells`` has the axes part, mask and count; so has the result, with sets as masks.
    """
    masks = np.arange(cells.shape[1])
    failures, left, out = np.zeros(len(masks), np.int64), cells.sum(axis=1), np.empty_like(cells)
    out[:, 0], active = left, 0
    for step in range(1, len(masks)):
        toggled = step & -step
        active ^= toggled
        failing = (masks & toggled) > 0
        if active & toggled:
            left = left - cells[:, failing & (failures == 0)].sum(axis=1)
            failures[failing] += 1
        else:
            failures[failing] -= 1
            left = left + cells[:, failing & (failures == 0)].sum(axis=1)
        out[:, active] = left
    return out


def order_report(cells: np.ndarray, filters: str) -> dict[str, np.ndarray]:
    """Columns of the report, with the axes part, order and step."""
    left, every = survivors(cells), cells.shape[1] - 1
    orders = np.array(list(permutations(range(len(filters)))))
    bits = 1 << orders
    after = np.cumsum(bits, axis=1)
    lost = left[:, after - bits] - left[:, after]
    removed = lost[..., 0]
    single = left[:, :1, 0] - left[:, 1 << np.arange(len(filters)), 0]
    alone = left[:, every - (1 << np.arange(len(filters))), 0] - left[:, every:, 0]
    shapley = np.stack([removed[:, orders == k].sum(axis=1) for k in range(len(filters))], axis=1)
    return dict(zip(REPORT, (left[:, after, 0], removed, single[:, orders] - removed, alone[:, orders], lost[..., 1], lost[..., 2],
                             shapley[:, orders]), strict=True))


def _reports(filters: str):
    names = ["".join(filters[k] for k in order) for order in permutations(range(len(filters)))]
    steps = len(names) * len(filters)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, PARTS):
                batch = whole.slice(first, PARTS)
                cells = np.zeros((batch.num_rows, 1 << len(filters), len(COUNTS)), np.int64)
                for part, found in enumerate(batch.column(1).to_pylist()):
                    for cell in found:
                        cells[part, cell["mask"]] = [cell[c] for c in COUNTS]
                columns = {k: v.ravel() for k, v in order_report(cells, filters).items()}
                yield pa.RecordBatch.from_pydict({
                    "part": batch.column(0).take(pa.array(np.repeat(np.arange(batch.num_rows), steps))),
                    "filter_order": pa.array(np.repeat(names, len(filters)).tolist() * batch.num_rows),
                    "step": pa.array(np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(names) * batch.num_rows)),
                    **columns})

    return run


def audit_orders(cells: DataFrame, filters: str) -> DataFrame:
    """Report on counted documents: part, mask (bit k: fails the k-th filter), docs, good, toxic.

    One row per part, order of the filters and step: how many documents are kept and removed
    there, fail but went before, and fail nothing else, and which good and toxic ones go.
    """
    parts = cells.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in COUNTS]) \
        .groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTS)).alias("cells"))
    return parts.mapInArrow(_reports(filters), "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in REPORT))


def failure_cells(docs: DataFrame, labels: DataFrame, failures: dict[str, Column], part: str = "source") -> DataFrame:
    """Documents counted by part and failed filters; the last filter after ``failures`` is being a copy.

    A copy has the text of a document with a smaller doc_id.  The originals are found by
    text digest and joined by digest and doc_id, so that a group of copies is spread.
    """
    bits = [F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(failures.values())]
    judged = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text")) \
        .select("doc_id", "part", F.unhex(F.sha2("text", 256)).alias("digest"), reduce(Column.__add__, bits).alias("mask"))
    known = written(judged.groupBy("doc_id", "part", "digest", "mask").agg(F.count("*").alias("docs")), "judged")
    worth = labels.where("doc_id is not null").groupBy("doc_id").agg(
        *[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(n) for c, n in (("quality", "good"), ("toxic", "toxic"))])
    originals = known.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("original", F.lit(True))
    copy = F.when(F.col("original").isNull() & F.col("doc_id").isNotNull(), 1 << len(bits)).otherwise(0)
    return known.join(originals, ["digest", "doc_id"], "left").join(worth, "doc_id", "left").select(
        "part", (F.col("mask") + copy).alias("mask"), "docs",
        *[(F.col("docs") * F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")])


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Short, repetitive, shouting, symbol and copy filters over all documents, in every order, by source."""
    failures = text_failures()
    cells = failure_cells(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"), failures)
    return audit_orders(cells, "".join(failures) + "E")

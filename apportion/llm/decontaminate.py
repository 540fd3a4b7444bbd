"""Benchmark decontamination: find and remove passages of test items in training texts.

The items' word windows form a hash set that is broadcast; every task slides a
window over its texts, looks the hashes up and compares the words of each hit.
Documents are never shuffled.

Only item text up to ``block_bytes`` is broadcast at once.  A larger benchmark is
cut into blocks by item and the documents are scanned once for each block, so
memory stays bounded for any number of items.

Words are runs of ASCII letters, digits and all non-ASCII characters, with A-Z
lower-cased.  A window is ``window`` consecutive words of an item; an item of
fewer words, but not none, is one window.  Missing and empty texts have no words
and are clean; so are all documents if the benchmark is empty.  Items with equal
ids count as one item, an item without id is named by the empty string.
Repeated documents are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .shared import table, written
from .words import BUFFER_BYTES, LETTERS_AND_DIGITS, buffers, chained, words_of

WINDOW = 10
BLOCK_BYTES = 32 << 20

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(T.ArrayType(T.LongType()))),
])


class Windows:
    """The windows of some items: for each length in words the sorted hashes, the items behind them, and their places in the text.

    That takes about 20 bytes for each word of the items, beside their text.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.names = sorted({name or "" for name, _ in items})
        number = {name: i for i, name in enumerate(self.names)}
        found: dict[int, list[tuple[np.ndarray, ...]]] = {}
        texts, size = [], 0
        for part in _portions(items):
            words = words_of([(text or "").encode() for _, text in part], LETTERS_AND_DIGITS)
            item = np.array([number[name or ""] for name, _ in part], np.int32)
            text, lengths = words.text_of(), np.minimum(np.diff(words.firsts), window)
            for n in np.unique(lengths[lengths > 0]).tolist():
                runs = chained(words.hashes, n)
                first = np.flatnonzero((text[:len(runs)] == text[n - 1:]) & (lengths[text[:len(runs)]] == n))
                found.setdefault(n, []).append((runs[first], item[text[first]], words.starts[first] + size, words.ends[first + n - 1] + size))
            texts.append(words.buffer)
            size += len(words.buffer)
        self.text = b"".join(texts)
        self.windows = {n: self._sorted(*(np.concatenate(x) for x in zip(*parts))) for n, parts in found.items()}

    @staticmethod
    def _sorted(hashes: np.ndarray, items: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """In order of hashes; a window that an item repeats is kept once."""
        order = np.lexsort((items, hashes))
        hashes, items = hashes[order], items[order]
        new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (items[1:] != items[:-1])])
        return hashes[new], items[new], starts[order][new].astype(np.uint32), ends[order][new].astype(np.uint32)

    def hits(self, words) -> Iterator[tuple[int, int, set[int]]]:
        """(first word, number of words, items) of every window that occurs within one text."""
        text = words.text_of()
        for n, (hashes, items, starts, ends) in self.windows.items():
            runs = chained(words.hashes, n)
            # 16 low bits rule out most windows before the search in the sorted hashes
            known = np.zeros(1 << 16, bool)
            known[(hashes & np.uint64(0xFFFF)).astype(np.int64)] = True
            maybe = np.flatnonzero(known[(runs & np.uint64(0xFFFF)).astype(np.int64)])
            maybe = maybe[text[maybe] == text[maybe + n - 1]]
            low, high = (np.searchsorted(hashes, runs[maybe], side) for side in ("left", "right"))
            met = np.flatnonzero(low < high)
            for i, a, b in zip(maybe[met].tolist(), low[met].tolist(), high[met].tolist()):
                phrase = words.buffer[words.starts[i]:words.ends[i + n - 1]].split()
                if same := {int(items[k]) for k in range(a, b) if self.text[starts[k]:ends[k]].split() == phrase}:
                    yield i, n, same


def _portions(items: list[tuple[str | None, str | None]]) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items in lists of about BUFFER_BYTES of text, as splitting into words takes many times that."""
    part, size = [], 0
    for item in items:
        part.append(item)
        size += len(item[1] or "")
        if size >= BUFFER_BYTES:
            yield part
            part, size = [], 0
    if part:
        yield part


def _scan(windows, column: str):
    """Add to each row what one block of items shows in it, beside what earlier blocks have shown."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = windows.value
        for batch in batches:
            for part, texts in buffers(batch, column):
                words = words_of(texts, LETTERS_AND_DIGITS)
                text_of = words.text_of()
                before = part.column(part.num_columns - 1).to_pylist()
                edges = np.zeros(len(words.hashes) + 1, np.int64)
                items: list[set[str]] = [set((x or {}).get("items") or ()) for x in before]
                for i, x in enumerate(before):
                    for a, b in (x or {}).get("spans") or ():
                        edges[words.firsts[i] + a] += 1
                        edges[words.firsts[i] + b] -= 1
                for i, n, found in known.hits(words):
                    edges[i] += 1
                    edges[i + n] -= 1
                    items[text_of[i]].update(known.names[k] for k in found)
                hit = np.cumsum(edges[:-1]) > 0
                # a run of hit words ends where the text ends
                first = np.zeros(len(hit) + 1, bool)
                first[words.firsts[:-1]] = True
                first = first[:-1]
                starts = np.flatnonzero(hit & (first | ~np.concatenate([[False], hit[:-1]])[:len(hit)]))
                last = np.concatenate([first[1:], [True]])[:len(hit)]
                ends = np.flatnonzero(hit & (last | ~np.concatenate([hit[1:], [False]])[:len(hit)])) + 1
                spans: list[list[list[int]]] = [[] for _ in texts]
                for a, b in zip(starts.tolist(), ends.tolist()):
                    i = text_of[a]
                    spans[i].append([a - int(words.firsts[i]), b - int(words.firsts[i])])
                rows = [{"n_words": int(n), "items": sorted(s), "spans": p}
                        for n, s, p in zip(np.diff(words.firsts), items, spans)]
                found_column = pa.array(rows, part.schema.field(part.num_columns - 1).type)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], found_column], schema=part.schema)

    return run


def contamination(docs: DataFrame, benchmark: DataFrame, found: str = "contamination", text: str = "text",
                  window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with one more column, a struct of n_words, items and spans.

    items are the ids of the items with a window in the text; spans are the hit
    runs of words, as [first word, last word + 1].  ``found`` names the new column
    and must not be a column of ``docs``.
    """
    if found in docs.columns:
        raise ValueError(f"column {found} exists already")
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    out = docs.withColumn(found, F.lit(None).cast(FOUND))
    for k in range(blocks):
        block = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        windows = spark.sparkContext.broadcast(Windows([tuple(r) for r in block.collect()], window))
        out = out.mapInArrow(_scan(windows, text), out.schema)
        if k < blocks - 1:
            out = written(out, "contamination")
    return out


def clean_documents(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents without any window of a benchmark item, with their columns unchanged."""
    found = "_contamination"
    return contamination(docs, benchmark, found, text, **options).where(F.size(f"{found}.spans") == 0).drop(found)


def cut_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """All documents; words inside a window of a benchmark item are cut out of the texts.

    A clean text stays as it is.  What stands between the words before and after a
    cut passage becomes one space.
    """
    found = "_contamination"
    marked = contamination(docs, benchmark, found, text, **options)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(text)
            texts = batch.column(at).to_pylist()
            for i, x in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                if x["spans"]:
                    raw = texts[i].encode()
                    words = words_of([raw], LETTERS_AND_DIGITS)
                    kept, done = [], 0
                    for a, b in x["spans"]:
                        kept.append(raw[done:words.starts[a]])
                        done = int(words.ends[b - 1])
                    texts[i] = b" ".join(p.strip() for p in [*kept, raw[done:]] if p.strip()).decode()
            columns = list(batch.columns[:-1])
            columns[at] = pa.array(texts, batch.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:-1])

    return marked.mapInArrow(run, docs.schema)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each document repeats benchmark items, to decide on its removal.

    doc_id; n_words; n_hit, the words inside a window of an item; n_items, the items
    with such a window; items_sha256, a digest of their sorted ids; contaminated.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    x = contamination(docs, table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("contamination.spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return x.select(
        "doc_id", "contamination.n_words", n_hit.alias("n_hit"),
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("contamination.items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))

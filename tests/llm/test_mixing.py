"""Language-model scores: the baseline by hand, held-out bits per byte, and chances that add up."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from apportion.llm import mixing


def test_scores_against_plain_counts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    texts = {r.doc_id: r.text for r in docs.collect()}
    split = lambda t: [*(t or "").encode().lower().split(), None]
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    counts = Counter(w for i, t in texts.items() if not held_out[i] for w in split(t))
    n, v = sum(counts.values()), len(counts)
    rows = mixing.scored(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = split(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out[r.doc_id], len(words), n)
        assert r.n_known == sum(counts[w] > 0 for w in words)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
        assert r.bits_per_byte == pytest.approx(-r.score / math.log10(2) / (len((texts[r.doc_id] or "").encode()) + 1))
    unseen = [r for r in rows if r.held_out]
    size = sum(len((texts[r.doc_id] or "").encode()) + 1 for r in unseen)
    assert -sum(r.score for r in unseen) / math.log10(2) / size < 2.5  # bits per byte; 8 without a model


def test_chances_add_up_to_one():
    rng = np.random.default_rng(1)
    mixer = mixing.Mixer(rng.random((mixing._GATES, mixing.ORDERS)), rng.random((2, mixing._GATES * mixing.BUCKETS)) * 100)
    grams, n = np.unique(mixing._grams([b"abcabd", b"xab", b"Abc"] * 3), return_counts=True)
    counts = mixing._counts(grams, n, mixing.Counts(mixing._shortened(grams, mixing.LENGTHS[0]), n))
    for before in (b"", b"ab", b"bcab", b"never seen"):
        context = mixing._grams([before])[-1:]  # the end of a text is a zero byte
        chances = mixing.log10_chances(context + np.arange(256, dtype=np.uint64), counts, mixer)
        assert sum(10 ** chances) == pytest.approx(1)


def test_every_context_has_its_own_counts(spark):
    # invented: random letters, so that nearly every context is a new one
    rng = np.random.default_rng(2)
    texts = [bytes(rng.integers(32, 127, 20_000, dtype=np.uint8)).decode() for _ in range(10)] + ["The same text"] * 20
    docs = spark.createDataFrame([(t, False) for t in texts] + [("only held out", True)], "text string, held_out boolean")
    want = Counter()
    for t, times in [*((t, 1) for t in texts), ("only held out", 0)]:
        b = bytes(5) + t.lower().encode() + b"\0"
        for k in range(len(b) - 5):
            want[int.from_bytes(b[k:k + 5][::-1] + b[k + 5:k + 6], "big")] += times
    assert {r.gram: r.n for r in mixing.gram_chances(docs).collect()} == want


def test_joined_chances_equal_broadcast_ones(spark, data_root, monkeypatch):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text")
    want = sorted((r.doc_id, r.score) for r in mixing.scored(docs).collect())
    for most in (0, 2000):
        monkeypatch.setattr(mixing, "FREQUENT_GRAMS", most)
        got = sorted((r.doc_id, r.score) for r in mixing.scored(docs).collect())
        assert [i for i, _ in got] == [i for i, _ in want]
        assert [s for _, s in got] == pytest.approx([s for _, s in want])


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, ""), (2, "Word word"), (3, "unseen")], "doc_id long, text string")
    rows = mixing.scored(docs).collect()
    assert len(rows) == 5 and all(r.score < 0 and r.base_score < 0 for r in rows)
    assert mixing.scored(docs.limit(0)).count() == 0
    only = [i for i in range(100) if zlib.crc32(str(i).encode()) % 7 == 2][0]
    row = mixing.scored(spark.createDataFrame([(only, "a b")], "doc_id long, text string")).first()
    assert (row.held_out, row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (True, 3, 0, 0, 0.0)

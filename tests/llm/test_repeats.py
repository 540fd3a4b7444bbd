"""Removal of repeated passages against brute force over all positions."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from apportion.llm import repeats


def _expected(texts, length):
    seen = defaultdict(int)
    raw = [(t or "").encode() for t in texts]
    for b in raw:
        for i in range(len(b) - length + 1):
            seen[b[i:i + length]] += 1
    out = []
    for b in raw:
        covered = [False] * len(b)
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                covered[i:i + length] = [True] * length
        kept = bytes(x for x, c in zip(b, covered) if not c)
        spans = sum(c and not (i and covered[i - 1]) for i, c in enumerate(covered))
        out.append((len(b), sum(covered), spans, hashlib.sha256(kept).hexdigest()))
    return out


def _texts(rng, long):
    word = lambda: rng.choice("abcdefgh") + rng.choice("éxyz") + str(rng.randrange(999))
    text = lambda n: " ".join(word() for _ in range(n))
    base = [text(120) for _ in range(4)]
    texts = [None, "", "a" * long, "b" * (long - 1), "ab" * long, "ba" * (3 * long)]
    texts += [base[0]] * 3 + base[1:]
    for b in base:
        for _ in range(8):  # passages of all lengths in new surroundings, and edited copies
            i, n = rng.randrange(len(b) - 50), rng.randrange(20, 400)
            texts.append(text(rng.randrange(30)) + b[i:i + n] + text(rng.randrange(30)))
            j = rng.randrange(len(b))
            texts.append(b[:j] + "#" + b[j + 1:])
    return texts


@pytest.mark.parametrize("half,stretch", [(100, 1 << 21), (10, 1 << 21), (10, 64)])
def test_equals_brute_force(spark, monkeypatch, half, stretch):
    monkeypatch.setattr(repeats, "HALF", half)
    monkeypatch.setattr(repeats, "STRETCH", stretch)
    texts = _texts(random.Random(half), 2 * half)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_bytes string").coalesce(1)
    # settings of this process don't reach the workers, so the functions run here
    rows = _local(docs, half, stretch)
    assert [rows[i] for i in range(len(texts))] == _expected(texts, 2 * half)


def _local(docs, half, stretch):
    """Run the operator with other lengths in the workers too."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(repeats)
    try:
        out = repeats.without_repeats(docs).collect()
    finally:
        cloudpickle.unregister_pickle_by_value(repeats)
    assert all(r.n_bytes == "x" for r in out)
    return {r.doc_id: tuple(r._repeats) for r in out}


def test_odd_rows(spark):
    long = "".join(chr(97 + i * i % 23) for i in range(150)) + "".join(chr(97 + i * i * i % 19) for i in range(150))
    docs = spark.createDataFrame([(1, long), (1, long), (None, long + "!"), (None, None), (2, "short")], "doc_id long, text string")
    got = sorted((r._repeats.n_bytes, r._repeats.n_removed, bytes(r.text or b"")) for r in repeats.without_repeats(docs).collect())
    assert got == [(0, 0, b""), (5, 0, b"short"), (300, 300, b""), (300, 300, b""), (301, 300, b"!")]
    assert repeats.without_repeats(docs.limit(0)).count() == 0

"""Near duplicates and fingerprints against brute force on small invented texts."""

from __future__ import annotations

import hashlib
import random

import xxhash
from pyspark.sql import functions as F

from apportion.llm import fingerprints, near_duplicates
from apportion.llm.components import components


def _smallest_reachable(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components(spark):
    rng = random.Random(4)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(160)] + [(1000 + i, 1001 + i) for i in range(40)]
    links += [(2000, 2001 + i) for i in range(50)]
    nodes = {n for a, b in links for n in (a, b) if a != b}
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == _smallest_reachable(nodes, links)


def _shingles(text):
    words = [w.lower() for w in (text or "").encode().split()]
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10 ** 6)}"
    return " ".join(words)


def _texts():
    rng = random.Random(11)
    texts = [None, "", " \n", "one", "ONE ", "two words", "two  words", "a b c d e", "a b c d e f"]
    for size in (30, 120, 400):
        for _ in range(12):
            base = [f"w{rng.randrange(5000)}" for _ in range(size)]
            texts += [_edited(rng, base, rng.randrange(0, max(2, size // 25))) for _ in range(rng.randrange(1, 9))]
    chain = [f"c{i}" for i in range(200)]
    texts += [" ".join(chain[i:i + 100]) for i in range(0, 100, 7)]  # each links with the next ones only
    return texts


def _expected(texts):
    sets = [_shingles(t) for t in texts]
    links = [(i, j) for i in range(len(texts)) for j in range(i) if sets[i] and sets[j]
             and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    return sets, _smallest_reachable(range(len(texts)), links)


def test_components_equal_brute_force(spark, monkeypatch):
    texts = _texts()
    sets, want = _expected(texts)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component_id string").repartition(4)
    for block in (500, 3):  # tiny blocks split every group
        monkeypatch.setattr(near_duplicates, "BLOCK", block)
        rows = near_duplicates.near_duplicates(docs).collect()
        assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in enumerate(sets)}
        assert {r.doc_id: r.component_id for r in rows} == want
        assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_one_of_each_component_stays(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.createDataFrame([(3, text, "a"), (3, text, "a"), (5, text + " end", "b"), (None, text, "c"), (None, text, "d"), (7, None, "e")],
                                 "doc_id long, text string, kept string")
    left = near_duplicates.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.kept for r in left.collect()) == ["a", "c", "d", "e"]
    assert near_duplicates.drop_near_duplicates(docs.limit(0)).count() == 0


def test_texts_under_one_id_are_not_lost(spark):
    one, two = (" ".join(f"{x}{i}" for i in range(50)) for x in "ab")
    docs = spark.createDataFrame([(3, one, "a"), (5, one + " end", "b"), (5, two, "c"), (6, two, "d"), (7, two + " end", "e"), (8, None, "f"), (8, "", "g")],
                                 "doc_id long, text string, _nameless string")
    assert sorted(r._nameless for r in near_duplicates.drop_near_duplicates(docs).collect()) == list("abcdfg")


def test_pairs_at_the_threshold_survive_comparison():
    for compared in (16, 32, 64, 128):
        assert 0 < near_duplicates.least_matches(compared) < 0.75 * compared


def _winnowed(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [(r.hashes, r.positions) for r in fingerprints.fingerprints(docs).orderBy("doc_id").collect()]


def _chosen(text):
    """(hash, place) of the runs that winnowing chooses, by the library's stated rule."""
    pieces = ["", *[w[k:k + 5] for w in text.split() for k in range(0, len(w), 5)]]
    hashed = [xxhash.xxh64_intdigest(p.encode(), 42) for p in pieces]
    runs = []
    for a, b in zip(hashed, hashed[1:]):
        first = xxhash.xxh64_intdigest(a.to_bytes(8, "little"), 42)
        runs.append(xxhash.xxh64_intdigest(b.to_bytes(8, "little"), first) >> 25)
    out = []
    for end in range(1, len(runs) + 8):
        at = min(range(max(0, end - 8), min(end, len(runs))), key=lambda k: (runs[k], -k))
        if at not in out:
            out.append(at)
    return [runs[k] for k in out], out


def test_winnowing_rule(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["a", "b", "longer", "exactly", "fives"]) for _ in range(n)) for n in (1, 2, 3, 7, 8, 9, 20, 150)] + ["x " * 59 + "x"]
    assert _winnowed(spark, texts) == [_chosen(t) for t in texts]


def test_likeness_has_no_step_at_any_length(spark):
    # an invented text of 1 to 1000 characters and a copy with a word more
    rng = random.Random(4)
    text = " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(200))
    rows = spark.createDataFrame([(n, text[:n], text[:n] + " more") for n in range(1, 1001)], "n int, text string, longer string")
    chosen = lambda c: fingerprints.hashes(fingerprints.winnowed(F.col(c)))
    like = {r.n: r.like for r in rows.select("n", fingerprints.likeness(chosen("text"), chosen("longer")).alias("like")).collect()}
    assert all(like[n] >= (0.3 if n < 60 else 0.5 if n < 250 else 0.75) for n in like)
    assert max(abs(like[n] - like[n + 1]) for n in range(250, 1000)) < 0.25


def test_shared_passages_share_a_hash(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    a, b, c = _winnowed(spark, [f"one two {passage} three", f"{passage}\nother end", "  日本語の文章。 " * 9 + "終"])
    assert set(a[0]) & set(b[0]) and len(c[0]) > 2


def test_short_texts_stay_like_their_edited_copies(spark):
    # invented texts of 1 to 30 words; the last third of each copy is replaced
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(7))
    pairs = []
    for n in range(1, 31):
        text, other = (" ".join(word() for _ in range(n)) for _ in range(2))
        pairs.append((text, text[:len(text) - len(text) // 3] + other[:len(text) // 3], other))
    chosen = lambda c: fingerprints.hashes(fingerprints.winnowed(F.col(c)))
    rows = spark.createDataFrame(pairs, "text string, edited string, other string").select(
        fingerprints.likeness(chosen("text"), chosen("edited")).alias("edited"), fingerprints.likeness(chosen("text"), chosen("other")).alias("other"))
    # a word of seven letters keeps one run of the seven that it and its copy have
    assert all(r.edited > 0.1 > r.other for r in rows.collect())


def test_next_document_and_edited_text(spark):
    texts = {i * i - 50: t for i, t in enumerate(["", None, "ab", "日本語abc", "x", *(f"text {i} " * i for i in range(60))])}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    rows = fingerprints.with_next(docs, ["doc_id", "text"]).collect()
    order = sorted(texts, reverse=True)
    assert {r.doc_id: r.next_doc_id for r in rows} == dict(zip(order, order[1:] + order[:1]))
    assert len(rows) == len(texts) and all(r.next_text == texts[r.next_doc_id] for r in rows)
    assert fingerprints.with_next(docs.limit(0), ["text"]).count() == 0
    one = spark.createDataFrame([(1, "a"), (None, "b"), (None, "c")], "doc_id long, text string")
    assert fingerprints.with_next(one, ["text"]).count() == 3


def test_stability_report(spark, data_root):
    d = f"{data_root}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{d}/documents.parquet").collect()}
    order = sorted(texts, reverse=True)
    rows = {r.doc_id: r for r in fingerprints.fingerprint_stability(spark, d).collect()}
    by_text = {}
    for i, j in zip(order, order[1:] + order[:1]):
        a, b = texts[i], texts[j]
        edited = a[:len(a) - len(a) // 3] + b[:len(a) // 3]
        assert rows[i].n_chars == len(a) and rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert by_text.setdefault(a, rows[i].fingerprint) == rows[i].fingerprint
        assert 0 <= rows[i].near_next <= 1
    assert fingerprints.fingerprint_stability(spark, d).where(F.col("near_edited") > F.col("near_next")).count() > 0.9 * len(texts)

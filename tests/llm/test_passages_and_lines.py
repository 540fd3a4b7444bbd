"""Benchmark decontamination and line dedup against plain Python on small invented texts."""

from __future__ import annotations

import hashlib
import pickle
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from apportion.llm import decontaminate, lines
from apportion.llm.decontaminate import clean_documents, contamination, cut_passages
from apportion.llm.shared import joined_by_count

ASCII_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words string").repartition(3)


def _hits(texts, items, window):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(ASCII_UPPER))
    out = {}
    for i, t in enumerate(texts):
        words, hit, found = split(t), set(), set()
        for name, item in items:
            parts = split(item)
            n = min(window, len(parts))
            for k in range(len(parts) - n + 1 if n else 0):
                for j in range(len(words) - n + 1):
                    if words[j:j + n] == parts[k:k + n]:
                        hit.update(range(j, j + n))
                        found.add(name or "")
        out[i] = (len(words), len(hit), sorted(found))
    return out


@pytest.mark.parametrize("block_bytes", [1 << 20, 300])
def test_contamination_equals_plain_search(spark, block_bytes):
    rng = random.Random(5)
    vocabulary = ["Ab", "c", "É1", "d-e", "x", "日本", "f."]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    texts = [None, "", "  \n", "AB", "ab c", *(text(rng.randint(1, 60)) for _ in range(80))]
    texts += [texts[20]] * 3
    items = [("b", text(12)), ("a", text(5)), ("a", text(5)), (None, text(9)), ("empty", ""), ("none", None), ("t", texts[30])]
    got = contamination(_documents(spark, texts), spark.createDataFrame(items, "item_id string, text string"),
                        window=4, block_bytes=block_bytes).collect()
    want = _hits(texts, items, 4)
    assert len(got) == len(texts)
    for r in got:
        x = r.contamination
        assert (x.n_words, sum(b - a for a, b in x.spans), x["items"]) == want[r.doc_id]
        assert r.n_words == "x"


def test_item_windows_stay_small():
    # invented: random words, so that every window is a new one
    rng = random.Random(6)
    items = [(f"item {i}", " ".join(f"w{rng.randrange(10**5)}" for _ in range(500))) for i in range(400)]
    size = sum(len(t) for _, t in items)
    assert len(pickle.dumps(decontaminate.Windows(items, 10))) < 6 * size


def test_clean_documents_and_cut_passages(spark):
    passage = "one two three four five six seven eight nine ten eleven"
    docs = _documents(spark, [f"Before, {passage.upper()}! After.", "clean  text", None, passage])
    bench = spark.createDataFrame([("q", passage)], "item_id string, text string")
    assert {r.doc_id for r in clean_documents(docs, bench).collect()} == {1, 2}
    cut = {r.doc_id: r.text for r in cut_passages(docs, bench).collect()}
    assert cut == {0: "Before, ! After.", 1: "clean  text", 2: None, 3: ""}
    none = clean_documents(docs, bench.limit(0))
    assert none.count() == 4 and none.columns == docs.columns
    assert clean_documents(docs.limit(0), bench).count() == 0


def _without_repeats(texts, min_chars, min_docs):
    key = lambda line: line.strip(" \t\n\r\v\f").translate(ASCII_UPPER)
    found = Counter()
    last = defaultdict(int)
    for i, t in texts:
        for k in {key(x) for x in (t or "").split("\n")}:
            found[k] += 1
            last[k] = max(last[k], i)
    out = {}
    for i, t in texts:
        rows = (t or "").split("\n")
        kept = [x for x in rows if len(key(x)) < min_chars or found[key(x)] < min_docs or last[key(x)] == i]
        out[i] = (len(rows), len(rows) - len(kept), "\n".join(kept))
    return out


def test_repeated_lines_equal_plain_count(spark):
    rng = random.Random(3)
    pool = ["menu home", " MENU HOME\t", "éé", "éééé", "é" * 3 + "a", "", "long enough line", "Long Enough Line", "once"]
    texts = [None, "", "\n\n", *("\n".join(rng.choice(pool) for _ in range(rng.randint(1, 6))) for _ in range(60)),
             *(f"only {i}\nshared by all documents" for i in range(40))]
    docs = _documents(spark, texts)
    got = lines.drop_repeated_lines(docs, min_chars=4, min_docs=5).collect()
    want = _without_repeats(list(enumerate(texts)), 4, 5)
    assert {r.doc_id: (r._lines.n_lines, r._lines.n_dropped, r.text or "") for r in got} == want
    assert {r.doc_id for r in got if r.text is None} == {0}
    assert lines.drop_repeated_lines(docs.limit(0)).count() == 0


def test_full_filter_changes_no_result(spark, monkeypatch):
    docs = _documents(spark, [f"line {i % 7} of some text\nline {i} alone" for i in range(60)])
    want = {r.doc_id: r.text for r in lines.drop_repeated_lines(docs, min_chars=5).collect()}
    monkeypatch.setattr(lines, "bits_for", lambda keys: 64)
    assert {r.doc_id: r.text for r in lines.drop_repeated_lines(docs, min_chars=5).collect()} == want


def test_common_keys_join_like_others(spark):
    rows = spark.createDataFrame([("common", i) for i in range(50)] + [(f"k{i % 5}", i) for i in range(20)] + [("alone", 1)], "key string, x int")
    keys = rows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    want = sorted(map(tuple, rows.join(keys, "key").collect()))
    for most in (0, 2, 1000):
        assert sorted(map(tuple, joined_by_count(rows, keys, "key", "n", most).collect())) == want


def test_documents_without_id_keep_their_lines(spark):
    docs = spark.createDataFrame([(None, "a repeated line")] * 6 + [(i, "a repeated line") for i in range(5)], "doc_id long, text string")
    got = lines.drop_repeated_lines(docs, min_chars=5)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in got.collect()) == \
        [(-1, "a repeated line")] * 6 + [(i, "") for i in range(4)] + [(4, "a repeated line")]


def test_reports_have_one_row_per_document(spark, data_root):
    d = f"{data_root}/sf0.001"
    n = spark.read.parquet(f"{d}/documents.parquet").count()
    for job in (decontaminate.benchmark_overlap, lines.repeated_line_report):
        assert job(spark, d).select("doc_id").distinct().count() == n
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{d}/documents.parquet").collect()}
    want = _without_repeats(list(texts.items()), 40, 5)
    for r in lines.repeated_line_report(spark, d).collect():
        n_lines, dropped, kept = want[r.doc_id]
        assert (r.n_lines, r.n_dropped, r.kept_sha256) == (n_lines, dropped, hashlib.sha256(kept.encode()).hexdigest())
    assert lines.repeated_line_report(spark, d).where(F.col("n_dropped") > 0).count() > 0

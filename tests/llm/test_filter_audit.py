"""The filter report against applying the filters one after the other; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import permutations

import pytest

from apportion.llm import filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _fails(text: str) -> set[str]:
    words = WORD.findall(text)
    out = {"A"} if len(words) < 200 else set()
    if 100 * len(set(words)) < 50 * len(words):
        out.add("B")
    if 100 * len(re.findall("[A-Z]", text)) > 2 * len(text):
        out.add("C")
    if re.search(r"[#$%&*|]", text):
        out.add("D")
    return out


def _one_by_one(rows, labels):
    """Apply every order of the filters to the documents themselves."""
    docs = []
    for doc_id, text, source in rows:
        text, failed = text or "", _fails(text or "")
        if doc_id is not None and any(d is not None and d < doc_id and (t or "") == text for d, t, _ in rows):
            failed.add("E")
        mine = [x for x in labels if x[0] == doc_id and doc_id is not None]
        docs.append((source or "", failed, any(x[1] == 1 for x in mine), any(x[2] == 1 for x in mine)))
    out, removed_by = {}, defaultdict(int)
    for part in {d[0] for d in docs}:
        for order in permutations("ABCDE"):
            left = [d for d in docs if d[0] == part]
            everything = left
            for step, f in enumerate(order, 1):
                gone, left = [d for d in left if f in d[1]], [d for d in left if f not in d[1]]
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in d[1] for d in everything) - len(gone), sum(d[1] == {f} for d in everything),
                    sum(d[2] for d in gone), sum(d[3] for d in gone)]
                removed_by[part, f] += len(gone)
    return {(part, order, step, *counts, removed_by[part, order[step - 1]]) for (part, order, step), counts in out.items()}


def _texts(n: int) -> list[str]:
    rng = random.Random(3)
    many = [f"w{k}" for k in range(400)]
    return [" ".join(rng.choices(many[:rng.choice([5, 400])], k=rng.choice([0, 150, 199, 200, 260])))
            + rng.choice(["", "", " AB" * 9, "#", "|\n", " É ", "\x0b"]) for _ in range(n)]


def test_every_order_gives_what_filtering_gives(spark):
    texts = _texts(60)
    rows = [(k, random.Random(k).choice(texts), ["web", "wiki", None, ""][k % 4]) for k in range(200)]
    rows += [(3, rows[3][1], "wiki"), (500, None, "web"), (501, "", "web"), (None, rows[0][1], "web"), (None, None, None), rows[7], rows[7]]
    labels = [(k, k % 2, int(k % 3 == 0)) for k in range(0, 200, 2)] + [(4, 1, 0), (None, 1, 1), (7, None, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, mask string").repartition(5)
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    failures = filter_audit.text_failures()
    got = filter_audit.audit_orders(filter_audit.failure_cells(docs, marks, failures), "ABCDE").collect()
    assert len(got) == len(set(got)) == 3 * 120 * 5
    assert {tuple(r) for r in got} == _one_by_one(rows, labels)


@pytest.mark.parametrize("count", [0, 1])
def test_empty_tables(spark, count):
    docs = spark.createDataFrame([(1, "a", "s")] * count, "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    cells = filter_audit.failure_cells(docs, labels, filter_audit.text_failures())
    assert filter_audit.audit_orders(cells, "ABCDE").count() == 600 * count

"""Licence notices against a search through all words; all texts are made up."""

from __future__ import annotations

import random
import re

from apportion.llm import licenses
from apportion.llm.licenses import NOTICES, PHRASES

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _places(words, phrase):
    return [k for k in range(len(words)) if words[k:k + len(phrase)] == phrase]


def _base(text):
    words = _words(text)
    found = {n.label: _places(words, n.words) for n in PHRASES}
    places = sorted(p for x in found.values() for p in x)
    return (len(words), len(places), places[0] if places else None, places[-1] if places else None,
            ",".join(sorted(k for k, v in found.items() if v)))


def _texts():
    rng = random.Random(8)
    parts = ["under", "the", "mit", "MIT", "license", "License,", "apache", "version", "2", "2.0", "cc", "by", "BY-NC", "nc", "É", "K", "x-y", "\n",
             "under the MIT license", "CC BY-NC 4.0"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(300)]
    return texts + [None, "", "...", "mit", "cc by nç", "cc by nc" * 2, "under the mit license" + " cc by nc" * 3000]


def test_phrases_are_found_at_every_place(spark):
    texts = _texts()
    docs = spark.createDataFrame([(k // 2, t, "x", 0) for k, t in enumerate(texts)], "doc_id long, text string, words string, places int")
    got = sorted(map(tuple, licenses.scan_licenses(docs).collect()), key=repr)
    assert sorted(((r[0], *r[1:6]) for r in got), key=repr) == sorted(((k // 2, *_base(t)) for k, t in enumerate(texts)), key=repr)
    for r in got:
        assert set(filter(None, r[5].split(","))) <= set(r[6].split(","))
        assert r[7] == 1 if r[2] else 0 <= r[7] <= 1


def test_notices_with_a_changed_word(spark):
    rng = random.Random(9)
    rows = []
    for k, notice in enumerate(NOTICES):
        words, free = notice.words, sorted(set(range(len(notice.words))) - notice.key_places())
        changed = list(words)
        changed[rng.choice(free)] = "other"
        broken = list(words)
        broken[sorted(notice.key_places())[-1]] = "other"
        rows += [(10 * k, "Some text. " + ", ".join(words).upper()), (10 * k + 1, " ".join(["lead", *changed])), (10 * k + 2, " ".join(broken))]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, notice in enumerate(NOTICES):
        assert notice.label in got[10 * k].labels.split(",") and got[10 * k].score == 1
        assert notice.label in got[10 * k + 1].labels.split(","), notice
        assert 0.7 < got[10 * k + 1].score <= 1
        assert notice.label not in got[10 * k + 2].labels.split(","), notice


def test_plans_hold_no_python(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    plan = licenses.scan_licenses(docs)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan
    assert licenses.scan_licenses(docs.limit(0)).count() == 0

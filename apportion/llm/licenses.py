"""Finding licence notices by their rarest words, with built-in column functions only.

``NOTICES`` are passages of well-known licences and of the notes that name them.  Over the
whole corpus it is counted in how many documents each of their words stands.  A notice is
indexed under its rarest words (those of highest inverse document frequency) with their
positions in it.  In a text, only the places of indexed words are looked up: each gives
the place where a notice would start.  A notice is found where enough of its words stand
at their positions from such a start, and all of its key phrases do word for word.

Words are runs of ASCII letters and digits and of all characters beyond ASCII, with A-Z
lower-cased.  A missing text has none.  The work on a text grows with its length and with
the indexed words in it.  Repeated rows and ids get a row each.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import table

BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Share of a notice's words that must stand at their positions.
ENOUGH = 0.75


@dataclass(frozen=True)
class Notice:
    """A passage that shows a licence; words in ``keys`` (phrases of it) may not differ."""

    label: str
    text: str
    keys: tuple[str, ...] = ()
    #: Rare words that it is indexed under: one word may differ for each beyond the first.
    anchors: int = 3

    @property
    def words(self) -> list[str]:
        return self.text.split()

    def key_places(self) -> set[int]:
        """Positions of the words of all key phrases."""
        words, out = self.words, set()
        for key in map(str.split, self.keys):
            at = next(k for k in range(len(words)) if words[k:k + len(key)] == key)
            out |= set(range(at, at + len(key)))
        return out


def phrase(label: str, text: str) -> Notice:
    """A notice that must stand word for word."""
    return Notice(label, text, (text,), anchors=1)


#: Short notes by which a licence is counted, whatever stands around them.
PHRASES = (
    phrase("mit", "under the mit license"),
    phrase("apache-2", "apache license version 2"),
    phrase("cc-by-nc", "cc by nc"),
)

#: Passages of the licences' public texts and of the notices that they ask for.
NOTICES = (
    Notice("agpl-3", "gnu affero general public license version 3", ("affero general public license", "3")),
    Notice("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance "
           "with the license", ("apache license version 2",)),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the "
           "following conditions are met", ("redistribution and use", "binary forms")),
    Notice("cc-by", "licensed under a creative commons attribution 4 0 international license", ("creative commons attribution 4",)),
    Notice("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license",
           ("creative commons attribution noncommercial",)),
    Notice("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license",
           ("creative commons attribution sharealike",)),
    Notice("gpl-2", "under the gnu general public license version 2", ("gnu general public license version 2",)),
    Notice("gpl-2", "under the terms of the gnu general public license as published by the free software foundation either version 2 "
           "of the license", ("gnu general public license", "version 2")),
    Notice("gpl-3", "under the gnu general public license version 3", ("gnu general public license version 3",)),
    Notice("gpl-3", "under the terms of the gnu general public license as published by the free software foundation either version 3 "
           "of the license", ("gnu general public license", "version 3")),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
           ("with or without fee",)),
    Notice("lgpl", "under the terms of the gnu lesser general public license as published by the free software foundation",
           ("gnu lesser general public license",)),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
           "documentation files the software to deal in the software without restriction", ("free of charge to any person",)),
    Notice("mpl-2", "subject to the terms of the mozilla public license v 2 0", ("mozilla public license v 2",)),
    Notice("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
)


def words_of(text: Column) -> Column:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), upper, upper.lower()), BETWEEN), "")


def document_counts(docs: DataFrame, words: Iterable[str], text: str = "text") -> dict[str, int]:
    """In how many of all documents each of a few words stands."""
    wanted = sorted(set(words))
    found = docs.select(F.explode(F.array_intersect(words_of(F.col(text)), F.array(*map(F.lit, wanted)))).alias("word"))
    return dict.fromkeys(wanted, 0) | {r.word: r["count"] for r in found.groupBy("word").count().collect()}


def rarest(notice: Notice, counts: dict[str, int]) -> list[int]:
    """Positions of the notice's rarest words; the first one is a key word, so it must be there."""
    order = sorted(range(len(notice.words)), key=lambda k: (counts[notice.words[k]], notice.words[k], k))
    first = next(k for k in order if k in notice.key_places())
    return [first, *[k for k in order if k != first]][:notice.anchors]


def _starts(notice: Notice, anchors: list[int], words: Column, places: Column) -> Column:
    """(start, share of words in place) wherever the notice is found."""
    there = lambda start, k: F.coalesce(F.get(words, start + k) == notice.words[k], F.lit(False))
    keys, expected = notice.key_places(), notice.words
    starts = F.transform(F.filter(places, lambda p: F.get(words, p) == expected[anchors[0]]), lambda p: p - anchors[0])
    agreeing = lambda start: reduce(Column.__add__, [there(start, k).cast("int") for k in anchors])
    near = F.filter(starts, lambda s: (agreeing(s) * 2 > len(anchors)) & reduce(Column.__and__, [there(s, k) for k in sorted(keys)]))
    share = lambda s: reduce(Column.__add__, [there(s, k).cast("int") for k in range(len(expected))]) / len(expected)
    return F.filter(F.transform(near, lambda s: F.struct(s.alias("start"), share(s).alias("share"))), lambda f: f.share >= ENOUGH)


def _labels(found: list[tuple[str, Column]]) -> Column:
    names = F.array(*[F.when(F.size(c) > 0, F.lit(label)) for label, c in found])
    return F.array_join(F.array_sort(F.array_distinct(F.array_compact(names))), ",")


def scan_licenses(docs: DataFrame, phrases: tuple[Notice, ...] = PHRASES, notices: tuple[Notice, ...] = NOTICES,
                  text: str = "text") -> DataFrame:
    """Licences of every text, by notes that are counted (``phrases``) and by longer passages.

    doc_id, n_words, n_base (places of all phrases), first_word and last_word (of the first and
    the last of them; words count from 0), base_labels, labels (with those of the passages),
    score (largest share of words in place among all that was found; 0 if nothing was).
    """
    every = [*phrases, *notices]
    counts = document_counts(docs, (w for n in every for w in n.words), text)
    anchors = [rarest(n, counts) for n in every]
    indexed = sorted({n.words[a[0]] for n, a in zip(every, anchors)})
    seen = docs.select("doc_id", words_of(F.col(text)).alias("words")).select("*", F.array_remove(
        F.transform("words", lambda w, k: F.when(w.isin(indexed), k).otherwise(-1)), -1).alias("places"))
    found = seen.select("doc_id", F.size("words").cast("long").alias("n_words"), *[
        _starts(n, a, F.col("words"), F.col("places")).alias(f"found{k}") for k, (n, a) in enumerate(zip(every, anchors))])
    hits = [(n.label, F.col(f"found{k}")) for k, n in enumerate(every)]
    base = F.flatten(F.array(*[c for _, c in hits[:len(phrases)]]))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(base["start"]).cast("long").alias("first_word"), F.array_max(base["start"]).cast("long").alias("last_word"),
        _labels(hits[:len(phrases)]).alias("base_labels"), _labels(hits).alias("labels"),
        F.coalesce(F.array_max(F.flatten(F.array(*[c["share"] for _, c in hits]))), F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of all documents."""
    return scan_licenses(table(spark, tables_dir, "documents"))

"""Document fingerprints by winnowing, with built-in column functions only.

A text is split into words, long words into pieces of ``LETTERS`` characters, and an empty
piece is put first.  Every run of ``GRAM`` pieces gets the hash of their hashes.  Of every
``WINDOW`` consecutive runs the smallest hash is chosen, the rightmost of equal ones.
Windows also reach over both ends of a text, so its first and last runs are always
chosen, and even a word or two keep several hashes.  Two texts that share
GRAM + WINDOW - 1 consecutive pieces share a chosen hash, and the place of each is kept.

A chosen run is one long: 39 bits of hash above 24 bits that fall with its place
(the number of runs before it, modulo 2**24), so that the least value is the smallest
hash furthest to the right.  Words end at white space, and after each ideograph, kana or
hangul syllable.  A missing text counts as empty.  No text is without a fingerprint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shared import table

GRAM = 2
WINDOW = 8
LETTERS = 5
PLACES = 1 << 24

PIECES = rf"\s+|(?<=\G\S{{{LETTERS}}})(?=\S)|(?<=[぀-ヿ㐀-鿿가-힯])"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _each(items: Column, combine: Callable[[Column, Callable[[int], Column], Column], Column]) -> Column:
    """Combine every item with those after it; ``after(k)`` is null beyond the end."""
    return _with(items, lambda a: F.transform(a, lambda x, i: combine(x, lambda k: F.get(a, i + k), i)))


def _first(items: Column, short: int) -> Column:
    """All but the last ``short`` items, one at least."""
    return _with(items, lambda a: F.slice(a, F.lit(1), F.greatest(F.size(a) - short, F.lit(1))))


def _packed(hash: Column, place: Column) -> Column:
    return F.shiftleft(F.shiftrightunsigned(hash, 25), 24) + (PLACES - 1 - place % PLACES)


def winnowed(text: Column) -> Column:
    """The chosen runs of a text in order of place, as array<long>."""
    pieces = F.concat(F.array(F.lit("")), F.split(F.coalesce(text, F.lit("")), PIECES))
    runs = _first(_each(F.transform(pieces, lambda w: F.xxhash64(w)), lambda x, after, i: _packed(F.xxhash64(x, *(after(k) for k in range(1, GRAM))), i)), GRAM - 1)
    runs = F.concat(F.array_repeat(F.lit(None).cast("long"), WINDOW - 1), runs)
    reach = 1
    while reach < WINDOW:
        step = min(reach, WINDOW - reach)
        runs = _each(runs, lambda x, after, i, step=step: F.least(x, after(step)))
        reach += step
    return F.array_distinct(runs)


def hashes(chosen: Column) -> Column:
    return F.transform(chosen, lambda x: F.shiftright(x, 24))


def positions(chosen: Column) -> Column:
    """How many runs lie before each chosen one."""
    return F.transform(chosen, lambda x: F.lit(PLACES - 1) - x.bitwiseAND(F.lit(PLACES - 1)))


def likeness(a: Column, b: Column) -> Column:
    """Share of chosen hashes that two fingerprints have in common, from 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def with_next(docs: DataFrame, columns: list[str], prefix: str = "next_") -> DataFrame:
    """Add the ``columns`` of the next document in descending doc_id; after the last comes the first.

    Documents are dealt out by ranges of doc_id.  The largest document of a range is
    also the one that follows the range above it, so it goes there as a guest, and no
    task sees more than its range.  Documents without doc_id come last.
    """
    parts = min(2000, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts, top = docs.agg(F.percentile_approx("doc_id", [k / parts for k in range(1, parts)] or [0.5], 20_000), F.max("doc_id")).first()
    cuts = sorted(set(cuts or []) - {top})
    cut = F.array(*[F.lit(c) for c in cuts]) if cuts else F.array().cast("array<long>")
    own = F.coalesce(F.size(F.filter(cut, lambda c: c < F.col("doc_id"))), F.lit(0))
    above = F.when(F.col("doc_id") == F.lit(top), F.lit(0)).when(F.array_contains(cut, F.col("doc_id")), own + 1)
    if top is None:
        above = F.lit(0)
    place = F.struct(own.alias("part"), F.lit(False).alias("guest"))
    guest = F.struct(above.alias("part"), F.lit(True).alias("guest"))
    dealt = docs.withColumn("_place", F.explode(F.when(above.isNull(), F.array(place)).otherwise(F.array(place, guest))))
    order = Window.partitionBy("_place.part").orderBy("_place.guest", F.col("doc_id").desc_nulls_last())
    return (dealt.withColumns({prefix + c: F.lead(c).over(order) for c in columns})
            .where("not _place.guest").drop("_place"))


def fingerprints(docs: DataFrame, text: str = "text") -> DataFrame:
    """doc_id, hashes and positions of the chosen runs of every text."""
    return docs.select("doc_id", winnowed(F.col(text)).alias("_chosen")).select(
        "doc_id", hashes(F.col("_chosen")).alias("hashes"), positions(F.col("_chosen")).alias("positions"))


def fingerprint_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far fingerprints recognise a text whose last third was replaced, and tell other texts apart.

    The edited text ends with the beginning of the next document in descending doc_id.
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint (hashes in hexadecimal),
    near_edited and near_next: likeness to the edited text and to the next document.
    """
    docs = table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    known = with_next(docs.withColumn("chosen", hashes(winnowed(F.col("text")))), ["text", "chosen"])
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = known.withColumn("edited", F.concat(F.substring("text", F.lit(1), n - third), F.substring("next_text", F.lit(1), third)))
    both = edited.withColumn("edited_chosen", hashes(winnowed(F.col("edited"))))
    as_text = lambda c: F.array_join(F.transform(F.col(c), lambda x: F.hex(x)), " ")
    return both.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text("chosen").alias("fingerprint"), as_text("edited_chosen").alias("edited_fingerprint"),
        likeness(F.col("chosen"), F.col("edited_chosen")).alias("near_edited"),
        likeness(F.col("chosen"), F.col("next_chosen")).alias("near_next"))

"""Quality classifier: evidence of each document, and posteriors of its site and path.

1. Traits of a text are its distinct words and frequent signs, and the classes that its
   share of capitals, signs, repeated words and the like falls into.  Labelled
   documents show which traits tell good from bad ones beyond chance; a penalised
   logistic regression weighs these.  Its log odds are the document's evidence.
2. Documents are grouped by site and by path within the site (here source and lang).
   The rate of good documents of a site is shrunk toward the global rate, and that of
   a path toward its site's.  How strongly follows from how much sites, or paths,
   differ beyond chance, so sparse groups take the rate of the level above.
3. Evidence and path rate together give the probability that the document is good.

At most about ``MAX_LABELS`` labelled documents are used for step 1, chosen by a hash
of their id; steps 2 and 3 cover all documents.  A missing text counts as empty, a
missing site or path as a group of its own.  Repeated rows are judged alike.  Without
labels of both kinds no trait counts and every document is as good as its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .shared import table, unused, written
from .words import LETTERS_AND_DIGITS, buffers, mixed, words_of

#: Bound of the training sample: labelled documents; their labels are broadcast.
MAX_LABELS = 20_000
#: Traits are hashed to so many numbers.
TRAITS = 1 << 18
#: Standard errors by which a trait's frequency has to differ between good and bad documents.
CERTAIN = 4.5
#: Traits that the regression weighs at most.
MAX_TRAITS = 400
#: Documents less likely to be good go.
LEAST_GOOD = 0.5

#: Which bytes are ASCII capitals, small letters, digits, other signs, and any.
_KINDS = np.array([*([kind(chr(c)) and c < 0x80 for c in range(256)] for kind in (
    str.isupper, str.islower, str.isdigit, lambda c: c.isprintable() and not c.isalnum() and c != " ")), [True] * 256], np.int64)


def _shares(kinds: np.ndarray, hashes: np.ndarray) -> list[float]:
    """Properties of a text as shares from 0 to 1, from its bytes by kind and its words."""
    upper, lower, digits, signs, n = kinds.tolist()
    words = max(1, len(hashes))
    return [
        upper / max(1, upper + lower),
        signs / max(1, n),
        np.count_nonzero(hashes[1:] == hashes[:-1]) / words,
        len(np.unique(hashes)) / words,
        digits / max(1, n),
        min(1.0, n / words / 40),
        1 / (1 + words / 20),
    ]


def traits(texts: list[bytes | None]) -> list[np.ndarray]:
    """The distinct trait numbers of each text."""
    words = words_of(texts, LETTERS_AND_DIGITS)
    out = []
    for i, text in enumerate(texts):
        hashes = words.hashes[words.firsts[i]:words.firsts[i + 1]]
        counts = np.bincount(np.frombuffer(text or b"", np.uint8), minlength=256)
        classes = [10_000 + 100 * k + int(20 * x) for k, x in enumerate(_shares(_KINDS @ counts, hashes))]
        signs = np.flatnonzero(counts[:128] * 50 > len(hashes))  # bytes on more than every fiftieth word
        marks = mixed(np.array([*classes, *signs], np.uint64))
        out.append(np.unique(np.concatenate([hashes, marks]) % np.uint64(TRAITS)).astype(np.int64))
    return out


def _counted(labels):
    """Traits among the good and the bad labelled documents of one task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = labels.value, np.zeros((2, TRAITS + 1), np.int64)
        for batch in batches:
            good = [known.get(i) for i in batch.column(0).to_pylist()]
            batch = batch.append_column("good", pa.array(good, pa.bool_())).filter(pa.array([g is not None for g in good]))
            for part, texts in buffers(batch, "text") if batch.num_rows else ():
                for is_good, found in zip(part.column(2).to_pylist(), traits(texts)):
                    counts[int(is_good), found] += 1
                    counts[int(is_good), TRAITS] += 1
        at = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(counts[0, at]), pa.array(counts[1, at])], names=["trait", "bad", "good"])

    return run


def telling_traits(docs: DataFrame, labels: dict[int, bool]) -> np.ndarray:
    """The traits whose frequency differs most surely between good and bad documents, in ascending order."""
    known = docs.sparkSession.sparkContext.broadcast(labels)
    rows = (docs.select("doc_id", "text").mapInArrow(_counted(known), "trait long, bad long, good long")
            .groupBy("trait").agg(F.sum("bad"), F.sum("good")).where("sum(bad) + sum(good) >= 5").toArrow())
    at, bad, good = (c.to_numpy() for c in rows.columns)
    total = at == TRAITS
    if not total.any() or not bad[total][0] or not good[total][0]:
        return np.zeros(0, np.int64)
    n_bad, n_good = float(bad[total][0]), float(good[total][0])
    share = (bad + good) / (n_bad + n_good)
    error = np.sqrt(share * (1 - share) * (1 / n_bad + 1 / n_good)) + 1e-12
    certainty = np.where(total, 0, np.abs(bad / n_bad - good / n_good) / error)
    order = np.argsort(-certainty, kind="stable")[:MAX_TRAITS]
    return np.sort(at[order[certainty[order] > CERTAIN]])


def _examples(labels, telling: np.ndarray):
    """Label and telling traits of every labelled document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [labels.value.get(i) for i in batch.column(0).to_pylist()]
            batch = batch.append_column("good", pa.array(good, pa.bool_())).filter(pa.array([g is not None for g in good]))
            for part, texts in buffers(batch, "text") if batch.num_rows else ():
                found = [np.flatnonzero(np.isin(telling, x, assume_unique=True)).astype(np.int32) for x in traits(texts)]
                yield pa.RecordBatch.from_arrays([part.column(2), pa.array(found, pa.list_(pa.int32()))], names=["good", "traits"])

    return run


def fitted(good: np.ndarray, found: list[np.ndarray], n: int, penalty: float = 1.0) -> np.ndarray:
    """Weights of n traits and a constant by penalised logistic regression (Newton's method with halved steps)."""
    x = np.zeros((len(good), n + 1), np.float32)
    x[:, n] = 1
    for i, at in enumerate(found):
        x[i, at] = 1
    ridge = np.full(n + 1, penalty)
    ridge[n] = 1e-3

    def loss(w: np.ndarray) -> float:
        z = x @ w
        return float(np.logaddexp(0, np.where(good, -z, z)).sum() + (ridge * w * w).sum() / 2)

    w, now = np.zeros(n + 1), np.inf
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None].astype(np.float32)).T @ x + np.diag(ridge), x.T @ (good - p) - ridge * w)
        now, size = loss(w), 1.0
        while size > 1e-3 and loss(w + size * step) > now:
            size /= 2
        w = w + size * step
        if now - loss(w) < 1e-4:
            break
    return w


def _scored(model):
    """Add the summed weights of each text as the last column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        telling, weights = model.value
        by_trait = np.zeros(TRAITS)
        by_trait[telling] = weights[:-1]
        for batch in batches:
            for part, texts in buffers(batch, "text"):
                sums = [float(by_trait[found].sum() + weights[-1]) for found in traits(texts)]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(sums, pa.float64())], schema=part.schema)

    return run


def _shrunk(groups: DataFrame, rate: Column, above: Column, within) -> Column:
    """Posterior rate of a group: its own documents and as many of the level above as its spread calls for.

    With rates p of n documents each, the variance between groups is what exceeds the
    variance that chance gives; the prior weighs above * (1 - above) / variance - 1 documents.
    """
    n = F.sum("n").over(within)
    chance = F.sum(above * (1 - above)).over(within)
    spread = F.sum(F.col("n") * (rate - above) * (rate - above)).over(within)
    variance = F.greatest((spread - chance) / n, F.lit(1e-6))
    weight = F.greatest(above * (1 - above) / variance - 1, F.lit(1.0))
    return (F.col("n") * rate + weight * above) / (F.col("n") + weight)


def group_rates(scored: DataFrame) -> DataFrame:
    """Posterior rate of good documents of every (site, path) group of rows with column p."""
    paths = scored.groupBy("site", "path").agg(F.count("*").alias("n"), F.avg("p").alias("rate"))
    sites = paths.groupBy("site").agg(F.sum(F.col("n") * F.col("rate")).alias("good"), F.sum("n").alias("n"))
    total = sites.agg(F.sum("good") / F.sum("n"), F.sum("n"), F.count("*")).first()
    overall = F.lit(float(total[0] or 0.5))
    own = F.col("good") / F.col("n")
    # one pass over the sites for the spread between them, in place of a window over all
    spread = sites.agg(F.sum(F.col("n") * (own - overall) * (own - overall)) - F.count("*") * overall * (1 - overall)).first()[0] or 0.0
    rate = min(max(total[0] or 0.5, 1e-6), 1 - 1e-6)
    weight = max(rate * (1 - rate) / max(spread / max(total[1] or 1, 1), 1e-6) - 1, 1.0)
    sites = sites.select("site", ((F.col("good") + weight * rate) / (F.col("n") + weight)).alias("site_rate"))
    joined = paths.join(sites, "site")
    return joined.select("site", "path", "site_rate",
                         _shrunk(joined, F.col("rate"), F.col("site_rate"), Window.partitionBy("site")).alias("path_rate"))


def judged(docs: DataFrame, labels: DataFrame, site: str = "source", path: str = "lang", result: str = "_quality",
           max_labels: int = MAX_LABELS) -> DataFrame:
    """``docs`` with a struct column ``result`` of evidence, site_rate, path_rate and good (a probability).

    ``labels`` has doc_id, quality (1: good) and toxic (1: bad whatever the quality).
    """
    if result in docs.columns:
        raise ValueError(f"column {result} exists already")
    spark = docs.sparkSession
    usable = labels.where("doc_id is not null and (quality is not null or toxic = 1)")
    share = min(1.0, max_labels / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)) + (share == 1.0))
    known = {r[0]: bool(r[1]) for r in chosen.select("doc_id", (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) != 1)).collect()}
    telling = telling_traits(docs, known)
    examples = docs.select("doc_id", "text").mapInArrow(
        _examples(spark.sparkContext.broadcast(known), telling), "good boolean, traits array<int>").toArrow()
    good = np.array(examples.column(0).to_pylist(), bool)
    weights = fitted(good, examples.column(1).to_pylist(), len(telling))
    model = spark.sparkContext.broadcast((telling, weights))
    odds, own, at, below = unused(docs, "_odds", "_evidence", "_site", "_path")
    scored = docs.withColumn(odds, F.lit(None).cast("double"))
    scored = written(scored.mapInArrow(_scored(model), scored.schema), "quality")  # the groups' rates and the result both read it
    rate = min(max(float(good.mean()), 1e-3), 1 - 1e-3) if len(good) else 0.5
    prior = float(np.log(rate / (1 - rate)))
    evidence = F.col(odds) - prior  # log-likelihood ratio, without the labels' own rate
    logistic = lambda x: 1 / (1 + F.exp(-x))
    named = scored.withColumns({own: evidence, at: F.coalesce(F.col(site).cast("string"), F.lit("")),
                                below: F.coalesce(F.col(path).cast("string"), F.lit(""))})
    rates = group_rates(named.select(F.col(at).alias("site"), F.col(below).alias("path"), logistic(F.col(own) + prior).alias("p")))
    group = F.struct("site_rate", "path_rate").alias(odds)
    rates = rates.select(F.col("site").alias(at), F.col("path").alias(below), group)
    log_odds = lambda p: F.log(p / (1 - p))
    bounded = F.least(F.greatest(F.col(odds)["path_rate"], F.lit(1e-6)), F.lit(1 - 1e-6))
    return named.drop(odds).join(rates, [at, below], "left").select(*docs.columns, F.struct(
        F.col(own).alias("evidence"), F.col(odds)["site_rate"].alias("site_rate"), F.col(odds)["path_rate"].alias("path_rate"),
        logistic(F.col(own) + log_odds(bounded)).alias("good")).alias(result))


def good_documents(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The documents that are more likely good than not, with their columns unchanged."""
    result, = unused(docs, "_quality")
    return judged(docs, labels, result=result, **options).where(F.col(result)["good"] >= LEAST_GOOD).drop(result)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good: doc_id, evidence, site_rate, path_rate, good, kept."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "source", "lang")
    return judged(docs, table(spark, tables_dir, "labels")).select("doc_id", "_quality.*", (F.col("_quality.good") >= LEAST_GOOD).alias("kept"))

"""Language-model scores by logistic mixing of bit predictors with exact context counts.

The model predicts the bytes of a text bit by bit.  Its predictors are counts of ones
and zeros after the last two, four and five bytes.  A gate, the number of contexts seen
before and the place of the bit in its byte, chooses the weights by which their log odds
are mixed, and a map from mixed odds to observed frequencies refines the result.

A gram is a byte with the five bytes before it.  Grams are counted over all training
texts in a Spark table that grows with the corpus; no two contexts share a count.  Grams
with the same last four bytes of context are packed together, so one row has all counts
after its four and five bytes.  Counts after two bytes are broadcast: there are never
more than three bytes can tell apart.  Weights are fitted on the whole table by Newton
steps, each occurrence predicted from the counts of all others.

The chance of a byte depends on its gram alone, so it is computed once per gram.
Chances of the most frequent grams are broadcast, all others are joined.

The baseline is a unigram model over words with one added to each count.  Counts of the
most frequent words are broadcast, all others are joined.

Texts have A-Z lower-cased.  A missing text is empty, and an empty text still has its
end.  Training documents are those whose crc32 of the doc_id, as text, leaves a
remainder other than ``HELD_OUT`` by ``FOLDS``; without doc_id a document counts as
training text.  Without training texts every bit has a chance of one half.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import table, written
from .words import words_of

FOLDS, HELD_OUT = 7, 2
#: Lengths in bytes of the contexts.
LENGTHS = (2, 4, 5)
ORDERS, LONGEST = len(LENGTHS), max(LENGTHS)
#: Bytes of text that are counted or scored at once.
BLOCK_BYTES = 1 << 20
#: Grams that a task merges before it passes them on, and grams in a packed row, about.
MERGED, PACKED = 1 << 22, 1 << 17
#: Grams whose chances are broadcast, at most.
FREQUENT_GRAMS = 1 << 22
#: Newton steps for the weights.
STEPS = 5
#: Words whose counts are broadcast.
FREQUENT = 1 << 18
DAMPING = 20.0
BUCKETS = 64
#: Stands for the end of a text in the word counts.
END = np.uint64(0)

_GATES = (ORDERS + 1) * 8


def _grams(texts: list[bytes]) -> np.ndarray:
    """Each byte of the texts, and a zero byte after each text, with the bytes before it, as one number.

    The byte itself is the lowest one, the byte just before it the highest: in sorted
    order, texts that share a context of any length stand together.
    """
    before = bytes(LONGEST)  # keeps the first bytes of a text apart from the text before
    data = np.frombuffer(b"".join(before + t.lower() + b"\0" for t in texts), np.uint8)
    out = np.zeros(len(data), np.uint64)
    for back in range(LONGEST + 1):
        out[back:] |= data[:len(data) - back].astype(np.uint64) << np.uint64(8 * (LONGEST + 1 - back) if back else 0)
    lengths = np.fromiter((len(t) + LONGEST + 1 for t in texts), np.int64, len(texts))
    real = np.ones(len(data), bool)
    starts = np.cumsum(lengths) - lengths
    for k in range(LONGEST):
        real[starts + k] = False
    return out[real]


def _shortened(grams: np.ndarray, length: int) -> np.ndarray:
    """The grams with only ``length`` bytes of context."""
    return grams >> np.uint64(8 * (LONGEST + 1 - length)) << np.uint64(8) | grams & np.uint64(0xFF)


class Counts:
    """How often each gram of one context length occurs; sums over ranges of grams."""

    def __init__(self, grams: np.ndarray, n: np.ndarray):
        self.grams, place = np.unique(grams, return_inverse=True)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(place, n, minlength=len(self.grams)))])

    def below(self, gram: np.ndarray) -> np.ndarray:
        return self.before[np.searchsorted(self.grams, gram)]


def _counts(grams: np.ndarray, n: np.ndarray, shortest: Counts) -> list[Counts]:
    """Counts by context length, from all grams that share the longer contexts."""
    return [shortest, *(Counts(_shortened(grams, length), n) for length in LENGTHS[1:])]


def _zeros_and_ones(counts: list[Counts], grams: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """By context length: how often a bit of the last byte was zero and one after its higher bits."""
    zeros, ones = np.empty((2, ORDERS, len(grams)))
    for i, (length, have) in enumerate(zip(LENGTHS, counts)):
        low = _shortened(grams, length) >> np.uint64(8 - bit) << np.uint64(8 - bit)
        middle = have.below(low + np.uint64(1 << (7 - bit)))
        zeros[i], ones[i] = middle - have.below(low), have.below(low + np.uint64(1 << (8 - bit))) - middle
    return zeros, ones


class Mixer:
    """Weights by gate, and the map from mixed odds to frequencies."""

    def __init__(self, weights: np.ndarray | None = None, refined: np.ndarray | None = None):
        self.weights = np.full((_GATES, ORDERS), 0.3) if weights is None else weights
        self.refined = np.zeros((2, _GATES * BUCKETS)) if refined is None else refined

    def mixed(self, zeros: np.ndarray, ones: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Gate of each case, its log odds by context (near 0 for few counts), and the mixed odds."""
        gates = np.count_nonzero(zeros + ones, axis=0) * 8 + bit
        odds = np.log((ones + 0.1) / (zeros + 0.1))
        # einsum stays on this task's core, where a matrix product would start threads
        return gates, odds, np.clip(np.einsum("no,on->n", self.weights[gates], odds), -12, 12)

    @staticmethod
    def bucket(gates: np.ndarray, z: np.ndarray) -> np.ndarray:
        return gates * BUCKETS + ((z + 12) * ((BUCKETS - 1) / 24)).astype(np.int64)

    def chance_of_one(self, zeros: np.ndarray, ones: np.ndarray, bit: int) -> np.ndarray:
        gates, _, z = self.mixed(zeros, ones, bit)
        p = 1 / (1 + np.exp(-z))
        zero, one = self.refined[:, self.bucket(gates, z)]
        return np.clip((p + (one + 50 * p) / (zero + one + 50)) / 2, 1e-6, 1 - 1e-6)


class Errors:
    """What a mixer gets wrong, summed by gate: slope and bend of the log chance, and the frequencies by mixed odds."""

    def __init__(self, sums: np.ndarray | None = None):
        self.sums = np.zeros(_GATES * (ORDERS + ORDERS * ORDERS + 2 * BUCKETS)) if sums is None else sums
        slope, bend, refined = np.split(self.sums, np.cumsum([_GATES * ORDERS, _GATES * ORDERS * ORDERS]))
        self.slope, self.bend = slope.reshape(_GATES, ORDERS), bend.reshape(_GATES, ORDERS, ORDERS)
        self.refined = refined.reshape(2, -1)

    def add(self, mixer: Mixer, counts: list[Counts], grams: np.ndarray) -> None:
        """Predict every counted occurrence of the grams from the counts of all others."""
        for bit in range(8):
            zeros, ones = _zeros_and_ones(counts, grams[_cases(grams, bit)], bit)
            for side, own in enumerate((zeros, ones)):
                at = np.flatnonzero(own[-1])
                times = own[-1, at]
                gates, odds, z = mixer.mixed(zeros[:, at] - (1 - side), ones[:, at] - side, bit)
                p = 1 / (1 + np.exp(-z))
                for gate in np.unique(gates):
                    case = gates == gate
                    o, n, q = odds[:, case], times[case], p[case]
                    self.slope[gate] += np.einsum("on,n->o", o, n * (side - q))
                    self.bend[gate] += np.einsum("in,jn->ij", o * (n * q * (1 - q)), o)
                self.refined[side] += np.bincount(mixer.bucket(gates, z), times, minlength=_GATES * BUCKETS)

    def corrected(self, mixer: Mixer) -> Mixer:
        """The mixer after one damped Newton step."""
        step = np.linalg.solve(self.bend + DAMPING * np.eye(ORDERS), self.slope[..., None])[..., 0]
        return Mixer(mixer.weights + np.clip(step, -0.5, 0.5))


def _bit(grams: np.ndarray, bit: int) -> np.ndarray:
    return (grams >> np.uint64(7 - bit)) & np.uint64(1) == 1


def _cases(grams: np.ndarray, bit: int) -> np.ndarray:
    """First of each run of sorted grams that agree in all that comes before a bit."""
    known = grams >> np.uint64(8 - bit)
    return np.flatnonzero(np.concatenate([[True], known[1:] != known[:-1]]))


def log10_chances(grams: np.ndarray, counts: list[Counts], mixer: Mixer) -> np.ndarray:
    """log10 probability of the last byte of each gram after the others; grams are sorted and distinct."""
    total = np.zeros(len(grams))
    for bit in range(8):
        first = _cases(grams, bit)
        p = np.repeat(mixer.chance_of_one(*_zeros_and_ones(counts, grams[first], bit), bit), np.diff(first, append=len(grams)))
        total += np.log10(np.where(_bit(grams, bit), p, 1 - p))
    return total


def _blocks_of(batch: pa.RecordBatch) -> Iterator[list[bytes]]:
    texts, size = [], 0
    for t in batch.column(0).cast(pa.large_binary()).to_pylist():
        texts.append(t or b"")
        size += len(texts[-1])
        if size >= BLOCK_BYTES:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct grams in order, with the sum of their counts."""
    grams, n = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(grams, kind="stable")
    grams = grams[order]
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return grams[first], np.add.reduceat(n[order], first)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Grams of all texts with their number in training texts; what only held-out texts have counts 0."""
    def merged() -> pa.RecordBatch:
        grams, n = _summed(waiting)
        return pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n)], names=["gram", "n"])

    waiting, size = [], 0
    for batch in batches:
        for held_out in (False, True):
            for texts in _blocks_of(batch.filter(pc.equal(batch.column(1), held_out))):
                grams, n = np.unique(_grams(texts), return_counts=True)
                waiting.append((grams, n * (not held_out)))
                size += len(grams)
                if size >= MERGED:
                    yield merged()
                    waiting, size = [], 0
    if waiting:
        yield merged()


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted grams in rows of many; those with the same last four bytes of context stay in one row."""
    def row(grams: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"grams": [grams.tobytes()], "counts": [n.tobytes()]})

    grams, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        grams, n = (np.concatenate([have, batch.column(i).to_numpy()]) for i, have in enumerate((grams, n)))
        if len(grams) >= PACKED and (cut := np.searchsorted(grams, grams[-1] >> 16 << 16)):
            yield row(grams[:cut], n[:cut])
            grams, n = grams[cut:], n[cut:]
    if len(grams):
        yield row(grams, n)


def _rows_of(batches: Iterator[pa.RecordBatch], shortest: Counts) -> Iterator[tuple[np.ndarray, np.ndarray, list[Counts]]]:
    for batch in batches:
        for grams, n in zip(*(c.to_pylist() for c in batch.columns)):
            grams, n = np.frombuffer(grams, np.uint64), np.frombuffer(n, np.int64)
            yield grams, n, _counts(grams, n, shortest)


def _errors(shortest, mixer: Mixer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        errors = Errors()
        for grams, n, counts in _rows_of(batches, shortest.value):
            if n.any():
                errors.add(mixer, counts, grams[n > 0])
        yield pa.RecordBatch.from_pydict({"sums": [errors.sums.tobytes()]})

    return run


def _chances(shortest, mixer: Mixer):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, n, counts in _rows_of(batches, shortest.value):
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(n), pa.array(log10_chances(grams, counts, mixer))],
                                             names=["gram", "n", "chance"])

    return run


def gram_chances(texts: DataFrame) -> DataFrame:
    """gram, n (its number in training texts) and chance (log10) for every gram of ``texts`` (text, held_out)."""
    spark = texts.sparkSession
    grams = texts.mapInArrow(_gram_counts, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    packed = written(grams.repartition(F.shiftright("gram", 16)).sortWithinPartitions("gram")
                     .mapInArrow(_packed, "grams binary, counts binary"), "grams")
    short = packed.mapInArrow(_short_counts, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    shortest = spark.sparkContext.broadcast(Counts(short.column(0).to_numpy().view(np.uint64), short.column(1).to_numpy()))
    mixer = Mixer()
    for step in range(STEPS + 1):
        errors = Errors(sum((np.frombuffer(r.sums) for r in packed.mapInArrow(_errors(shortest, mixer), "sums binary").collect()), Errors().sums))
        mixer = errors.corrected(mixer) if step < STEPS else Mixer(mixer.weights, errors.refined)
    return written(packed.mapInArrow(_chances(shortest, mixer), "gram long, n long, chance double"), "gram-chances")


def _short_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of the grams with the shortest context."""
    for batch in batches:
        for grams, n in zip(*(c.to_pylist() for c in batch.columns)):
            n = np.frombuffer(n, np.int64)
            grams, n = _summed([(_shortened(np.frombuffer(grams, np.uint64), LENGTHS[0]), n)])
            yield pa.RecordBatch.from_arrays([pa.array(grams[n > 0].view(np.int64)), pa.array(n[n > 0])], names=["gram", "n"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in _blocks_of(batch):
            hashes, n = np.unique(words_of(texts).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.append(hashes, END).view(np.int64)), pa.array(np.append(n, len(texts)))], names=["word", "n"])


_SCORED = ("doc_id {0}, n_bytes long, n_tokens long, n_frequent long, base double, score double, "
           "words array<long>, counts array<long>, grams array<long>, times array<long>")


def _by_text(owner: np.ndarray, values: np.ndarray, texts: int) -> list[pa.Array]:
    """Distinct values of each text, and how often it has them, as lists."""
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    first = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (values[1:] != values[:-1])])[:len(values)])
    borders = pa.array(np.searchsorted(owner[first], np.arange(texts + 1)), pa.int32())
    return [pa.ListArray.from_arrays(borders, pa.array(x)) for x in (values[first].view(np.int64), np.diff(first, append=len(values)))]


def _scores(model):
    """Scores of each text over its frequent words and grams, and its other words and grams with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, chances, frequent, log_counts = model.value
        for batch in batches:
            done = 0
            for texts in _blocks_of(batch.select([1])):
                words = words_of(texts)
                at = np.minimum(np.searchsorted(frequent, words.hashes), len(frequent) - 1)
                known = frequent[at] == words.hashes
                owner = words.text_of()
                base = np.bincount(owner[known], log_counts[at[known]], minlength=len(texts)) + log_counts[0]
                n_known = np.bincount(owner[known], minlength=len(texts)) + 1
                grams, place = np.unique(_grams(texts), return_inverse=True)
                spot = np.searchsorted(common, grams)
                met = common[spot] == grams
                text = np.repeat(np.arange(len(texts)), np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts)))
                score = np.bincount(text, np.where(met, chances[spot], 0.0)[place], minlength=len(texts))
                rare = np.flatnonzero(~met[place])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(done, len(texts)), pa.array([len(t) + 1 for t in texts], pa.int64()), pa.array(np.diff(words.firsts) + 1), pa.array(n_known), pa.array(base), pa.array(score),
                    *_by_text(owner[~known], words.hashes[~known], len(texts)), *_by_text(text[rare], grams[place[rare]], len(texts))],
                    names=["doc_id", "n_bytes", "n_tokens", "n_frequent", "base", "score", "words", "counts", "grams", "times"])
                done += len(texts)

    return run


def _frequent(chances: DataFrame, most: int) -> tuple[DataFrame, DataFrame]:
    """The grams with the highest counts, at most so many, and all others."""
    size = F.floor(F.log2(F.col("n") + 1) * 8)
    least, total = 1 << 20, 0
    for r in sorted(chances.groupBy(size.alias("size")).agg(F.count("*").alias("grams")).collect(), reverse=True):
        total += r.grams
        if total > most:
            break
        least = r.size
    return chances.where(size >= least), chances.where(size < least)


def scored(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte."""
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % FOLDS == HELD_OUT
    training = docs.where(~held_out).select("text")
    chances = gram_chances(docs.select("text", held_out.alias("held_out")))
    common, rare = _frequent(chances, FREQUENT_GRAMS)
    common = common.select("gram", "chance").toArrow()
    # the last one is no gram: it keeps every place that a search gives within the array
    grams = np.append(common.column(0).to_numpy().view(np.uint64), np.uint64((1 << 64) - 1))
    by_gram = np.argsort(grams)
    grams, logs_of_grams = grams[by_gram], np.append(common.column(1).to_numpy(), 0.0)[by_gram]
    counts = written(training.mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    n, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.where(F.col("word") != int(END)).orderBy(F.desc("n"), "word").limit(FREQUENT).toArrow()
    ends = counts.where(F.col("word") == int(END)).first()
    words = np.append(top.column(0).to_numpy().view(np.uint64), END)
    order = np.argsort(words)
    logs = np.log10(np.append(top.column(1).to_numpy(), ends.n if ends else 0) + 1.0)[order]
    model = spark.sparkContext.broadcast((grams, logs_of_grams, words[order], logs))
    rows = written(docs.select("doc_id", "text").mapInArrow(_scores(model), _SCORED.format(kind))
                   .withColumn("row", F.monotonically_increasing_id()), "scores")
    each = lambda values, times, name: rows.select("row", F.explode(F.arrays_zip(values, times)).alias("x")).select(
        "row", F.col(f"x.{values}").alias(name), F.col(f"x.{times}").alias("times"))
    known = each("words", "counts", "word").join(counts, "word").groupBy("row").agg(
        F.sum("times").alias("known"), F.sum(F.col("times") * F.log10(F.col("n") + 1.0)).alias("more"))
    joined = each("grams", "times", "gram").join(rare, "gram").groupBy("row").agg(F.sum(F.col("times") * F.col("chance")).alias("rest"))
    frequent = F.col("n_frequent") - (0 if ends else 1)  # without training texts the end is unknown too
    total = F.col("score") + F.coalesce("rest", F.lit(0.0))
    return rows.join(known, "row", "left").join(joined, "row", "left").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", (frequent + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0)) - F.col("n_tokens") * F.log10(F.lit(float(n + distinct + 1)))).alias("base_score"),
        total.alias("score"), (-total / F.log10(F.lit(2.0)) / F.col("n_bytes")).alias("bits_per_byte"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document's text is under a model of the corpus, beside a unigram baseline.

    doc_id, held_out, n_tokens (words and the end), n_known (seen in training), train_tokens,
    base_score and score (log10 probabilities), bits_per_byte (of score, over the text's bytes and its end).
    """
    return scored(table(spark, tables_dir, "documents").select("doc_id", "text"))

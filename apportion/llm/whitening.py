"""Whitened principal components of embeddings, from spectra that tasks build and combine.

Entries are made whole numbers first, so sums and copies are exact.  Of equal vectors
one counts.  Each task builds the eigenpairs of its share by rank-one updates, and
groups of tasks' spectra are combined the same way until one is left.  A last pass over
the data projects the covariance on that basis and solves the small problem that
remains (Rayleigh-Ritz), which leaves only rounding errors.  What a task or the driver
holds grows with the square of the dimensions, never with the rows.

Rows without a vector, or with missing or non-finite entries, are left out.  A vector
shorter than the longest counts as zero beyond its end.  Components without variance
have no whitened value.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import table, written
from .spectrum import Spectrum

#: Entries are multiplied by this and rounded down.
SCALE = 256
COMPONENTS = 4
#: Partial results that one task combines.
FAN_IN = 16
#: Entries beyond this are cut to it.
LARGEST = 1 << 62
#: Share of the largest eigenvalue below which a component has no variance.
NOTHING = 1e-12
SCHEMA = "component int, n long, deviation long, whitened double, explained double, identity_error double"


def whole_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, vectors as whole numbers) of the usable rows of a column, by length."""
    lengths = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    entries = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    firsts = np.cumsum(np.maximum(lengths, 0)) - np.maximum(lengths, 0)
    for width in np.unique(lengths[lengths >= 0]):
        rows = np.flatnonzero(lengths == width)
        found = entries[firsts[rows][:, None] + np.arange(width)]
        usable = np.isfinite(found).all(axis=1)
        yield rows[usable], np.clip(np.floor(SCALE * found[usable]), -LARGEST, LARGEST).astype("<i8")


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes without the zeros at their end."""
    for batch in batches:
        for _, x in whole_vectors(batch.column(0)):
            raw, size = x.tobytes(), 8 * x.shape[1]
            yield pa.RecordBatch.from_pydict({
                "x": pa.array([raw[k * size:(k + 1) * size].rstrip(b"\0") for k in range(len(x))], pa.binary()),
                "width": pa.array(np.full(len(x), x.shape[1], np.int32))})


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(v.ljust(8 * width, b"\0") for v in column.to_pylist()), "<i8").reshape(-1, width)


def _halves(x: np.ndarray) -> np.ndarray:
    """Sums of the upper and lower 32 bits, which don't overflow."""
    return np.stack([(x >> 32).sum(axis=0), (x & 0xFFFFFFFF).sum(axis=0)])


def _of_tasks(rows: DataFrame, width: int, start: Callable[[], object], add: Callable[[object, np.ndarray], object]) -> DataFrame:
    """What each task makes of its vectors, as bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, seen = start(), False
        for batch in batches:
            if batch.num_rows:
                state, seen = add(state, _matrix(batch.column(0), width)), True
        if seen:
            yield pa.RecordBatch.from_pydict({"state": [state.to_bytes() if isinstance(state, Spectrum) else state.tobytes()]})

    return rows.select("x").mapInArrow(run, "state binary")


def _combined(states: DataFrame, name: str, merge: Callable[[list[bytes]], bytes]) -> bytes:
    """Combine the results of all tasks in groups until one is left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[bytes] = []
        for batch in batches:
            for state in batch.column(0).to_pylist():
                held.append(state)
                if len(held) == FAN_IN:
                    held = [merge(held)]
        if held:
            yield pa.RecordBatch.from_pydict({"state": [merge(held)]})

    while True:
        states = written(states, name)
        count = states.count()
        if count == 1:
            return bytes(states.first().state)
        states = states.repartition(-(-count // FAN_IN)).mapInArrow(run, "state binary")


def _merged_spectra(width: int) -> Callable[[list[bytes]], bytes]:
    def merge(states: list[bytes]) -> bytes:
        first, *others = [Spectrum.from_bytes(x, width) for x in states]
        for x in others:
            first.merge(x)
        return first.to_bytes()

    return merge


def _summed(kind: str) -> Callable[[list[bytes]], bytes]:
    return lambda states: np.sum([np.frombuffer(x, kind) for x in states], axis=0).tobytes()


def _projected_covariance(fit: DataFrame, n: int, sums: list[int], basis: np.ndarray, name: str) -> np.ndarray:
    """Covariance of the vectors' projections on a basis, centred before multiplying."""
    width, k = basis.shape
    mean = np.array([s / n for s in sums])

    def add(state: np.ndarray, x: np.ndarray) -> np.ndarray:
        y = (x - mean) @ basis
        return state + np.vstack([y.sum(axis=0), y.T @ y])

    total = _combined(_of_tasks(fit, width, lambda: np.zeros((k + 1, k)), add), name, _summed("f8"))
    total = np.frombuffer(total).reshape(k + 1, k) / n
    return total[1:] - np.outer(total[0], total[0])


class Whitening:
    """Mean, components and their shares of the variance, fitted on distinct vectors."""

    def __init__(self, vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS):
        packed = vectors.select(column).mapInArrow(_packed, "x binary, width int")
        fit = written(packed.groupBy("x").agg(F.max("width").alias("width")), "distinct-vectors")
        self.n, width = fit.agg(F.count("*"), F.max("width")).first()
        self.sums, self.weights = [0] * (width or 0), np.zeros((width or 0, 0))
        if not width:
            return
        halves = _combined(_of_tasks(fit, width, lambda: np.zeros((2, width), "<i8"), lambda s, x: s + _halves(x)), "sums", _summed("<i8"))
        high, low = np.frombuffer(halves, "<i8").reshape(2, width).tolist()
        self.sums = [(h << 32) + l for h, l in zip(high, low)]

        def grown(state: Spectrum, x: np.ndarray) -> Spectrum:
            state.add(x)
            return state

        state = _combined(_of_tasks(fit, width, lambda: Spectrum(width), grown), "spectra", _merged_spectra(width))
        basis = np.linalg.qr(Spectrum.from_bytes(state, width).vectors)[0]
        values, turn = np.linalg.eigh(_projected_covariance(fit, self.n, self.sums, basis, "projections"))
        top = np.argsort(-values, kind="stable")[:components]
        self.values, total = values[top], values.sum()
        self.vectors = (basis @ turn)[:, top]
        varies = self.values > NOTHING * max(total, NOTHING)
        self.explained = self.values / total if total > 0 else np.full(len(top), np.nan)
        self.weights = np.where(varies, self.vectors / np.sqrt(np.where(varies, self.values, 1)), np.nan)
        left = _projected_covariance(fit, self.n, self.sums, self.weights[:, varies], "whitened") - np.eye(varies.sum()) if varies.any() else None
        self.identity_error = float(np.abs(left).max()) if left is not None else np.nan

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Squared distance from the mean times n squared, exact; None where a long can't hold it."""
        sums = np.array(self.sums, float)
        if self.n * np.abs(x.astype(float)).max(initial=0) + np.abs(sums).max(initial=0) < 2.0 ** 62:
            away = self.n * x - np.array(self.sums, np.int64)
            small = (away.astype(float) ** 2).sum(axis=1) < 2.0 ** 62
            if small.all():
                return (away * away).sum(axis=1).tolist()
        exact = [sum((self.n * v - s) ** 2 for v, s in zip(row, self.sums)) for row in x.tolist()]
        return [v if v < 1 << 63 else None for v in exact]

    def apply(self, vectors: DataFrame, key: str = "vec_id", column: str = "embedding") -> DataFrame:
        """A row per usable vector and component: its key, and the columns of SCHEMA."""
        model, width, count = self, len(self.sums), self.weights.shape[1]

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            mean = np.array([s / model.n for s in model.sums])
            for batch in batches:
                for rows, x in whole_vectors(batch.column(1)) if count else ():
                    x = np.pad(x, ((0, 0), (0, width - x.shape[1])))
                    often = lambda a: pa.array(np.tile(a, len(rows)), from_pandas=True)
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(np.repeat(rows, count))),
                        often(np.arange(1, count + 1, dtype=np.int32)), often(np.full(count, model.n)),
                        pa.array([d for d in model.deviations(x) for _ in range(count)], pa.int64()),
                        pa.array(((x - mean) @ model.weights).ravel(), from_pandas=True),
                        often(model.explained), often(np.full(count, model.identity_error))], names=names)

        kind = vectors.schema[key].dataType.simpleString()
        schema = f"`{key}` {kind}, {SCHEMA}"
        names = [key, *(c.split()[0] for c in SCHEMA.split(", "))]
        return vectors.select(key, column).mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four whitened components of every embedding.

    vec_id, component, n (distinct vectors), deviation (of the vector from the mean, times n,
    squared), whitened, explained (the component's share of the variance), identity_error
    (largest difference between the whitened covariance and the identity).
    """
    vectors = table(spark, tables_dir, "embeddings")
    return Whitening(vectors).apply(vectors)

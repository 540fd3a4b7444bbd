"""Bloom filters over all rows of a table, built by every task and merged block by block.

A filter has a bound on its size and is broadcast.  It only ever lets too much
through, so a full one costs time and changes no result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import mixed

#: Largest size of a filter in bits (32 MB).
MAX_BITS = 1 << 28
HASHES = 4
#: Bytes of a filter that are merged as one row.
BLOCK = 1 << 18
PARTS = "block int, once binary, again binary"


def bits_for(keys: int) -> int:
    """Bits for about so many keys: 8 to 16 each, within the bound."""
    return min(MAX_BITS, 1 << max(16, (8 * keys).bit_length()))


class Bits:
    """A Bloom filter of 2**k bits over pairs of 64-bit hashes."""

    def __init__(self, bits: int):
        self.mask, self.data = np.uint64(bits - 1), np.zeros(bits // 8, np.uint8)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        step = keys[:, 1] | np.uint64(1)
        return np.stack([(keys[:, 0] + np.uint64(k) * step) & self.mask for k in range(HASHES)])

    def add(self, keys: np.ndarray) -> None:
        at = self._places(keys).ravel()
        np.bitwise_or.at(self.data, (at >> np.uint64(3)).astype(np.int64), np.left_shift(1, at & np.uint64(7)).astype(np.uint8))

    def has(self, keys: np.ndarray) -> np.ndarray:
        at = self._places(keys)
        return ((self.data[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=0)


def pairs(hashes: np.ndarray) -> np.ndarray:
    """Pairs of hashes from single ones."""
    return np.stack([mixed(hashes), mixed(hashes ^ np.uint64(0x5BD1E995))], axis=1)


class Repeats:
    """Two filters: keys seen, and keys seen again."""

    def __init__(self, bits: int):
        self.once, self.again = Bits(bits), Bits(bits)

    def add(self, keys: np.ndarray) -> None:
        keys, counts = np.unique(keys, axis=0, return_counts=True)
        self.again.add(keys[(counts > 1) | self.once.has(keys)])
        self.once.add(keys)

    def parts(self) -> Iterator[pa.RecordBatch]:
        for k in range(0, len(self.once.data), BLOCK):
            if self.once.data[k:k + BLOCK].any():
                once, again = (zlib.compress(x.data[k:k + BLOCK].tobytes(), 1) for x in (self.once, self.again))
                yield pa.RecordBatch.from_pydict({"block": pa.array([k // BLOCK], pa.int32()), "once": [once], "again": [again]})


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What two tasks have each seen once is seen again."""
    blocks: dict[int, list[np.ndarray]] = {}
    for batch in batches:
        for block, once, again in zip(*(c.to_pylist() for c in batch.columns)):
            o, a = (np.frombuffer(zlib.decompress(x), np.uint8) for x in (once, again))
            if block in blocks:
                have = blocks[block]
                have[1] |= a | (have[0] & o)
                have[0] |= o
            else:
                blocks[block] = [o.copy(), a.copy()]
    for block, (_, again) in blocks.items():
        yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int32()), "again": [again.tobytes()]})


def merged(parts: DataFrame, bits: int) -> Bits:
    """The filter of keys seen again, over the ``parts`` of all tasks."""
    out = Bits(bits)
    for block, again in parts.repartition("block").mapInArrow(_merged, "block int, again binary").collect():
        out.data[block * BLOCK:block * BLOCK + len(again)] = np.frombuffer(again, np.uint8)
    return out


def filter_of(keys: DataFrame, column: str, expected: int) -> Bits:
    """Filter that holds every value of a column; look values up as ``pairs`` of their xxhash64."""
    bits = bits_for(expected)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Repeats(bits)
        for batch in batches:
            seen.once.add(pairs(batch.column(0).to_numpy().view(np.uint64)))
        seen.again = seen.once
        yield from seen.parts()

    return merged(keys.select(F.xxhash64(column)).mapInArrow(run, PARTS), bits)

"""Words and shingles of whole texts as numpy arrays, one Arrow batch at a time.

A batch of texts is laid out as one byte buffer.  Word hashes come from running
sums of a polynomial over that buffer, so the cost is a few array operations per
byte and no Python work per word.  All hashes are 64 bits wide and depend on the
word's bytes only, never on its place in the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Odd multiplier of the polynomial over bytes, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Odd multiplier that chains the hashes of consecutive words.
CHAIN = np.uint64(0xD6E8FEB86659FD93)

#: Batches are cut so that one buffer holds about this many bytes; a longer text is a buffer of its own.
BUFFER_BYTES = 4 << 20

#: Lower-cases A-Z and keeps every other byte; white space separates words.
PLAIN = bytes(range(256)).lower()
#: Lower-cases A-Z and turns every ASCII byte that is no letter or digit into a space.
LETTERS_AND_DIGITS = bytes(
    c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below n."""
    if len(_powers[base]) < n:
        out = np.full(max(n, BUFFER_BYTES + (1 << 16)), base, np.uint64)
        out[0] = 1
        _powers[base] = np.cumprod(out, dtype=np.uint64)
    return _powers[base][:n]


@dataclass
class Words:
    """The words of some texts: hash, first and last byte (exclusive), and the first word of each text."""

    buffer: bytes
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray  # one more entry than texts

    def text_of(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts))


def words_of(texts: list[bytes | None], table: bytes = PLAIN) -> Words:
    """Split texts into words after mapping their bytes by ``table``; a missing text has none."""
    parts = [t or b"" for t in texts]
    buffer = b"\n".join(parts).translate(table) + b"\n"
    data = np.frombuffer(buffer, np.uint8)
    word = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(word, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)), out=sums[1:])
    hashes = mixed((sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts])
    lengths = np.fromiter((len(p) + 1 for p in parts), np.int64, len(parts))
    firsts = np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)]))
    return Words(buffer, hashes, starts, ends, firsts)


def chained(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of n consecutive words, by its first word; text borders are not looked at."""
    count = max(0, len(hashes) - n + 1)
    out = np.zeros(count, np.uint64)
    for k in range(n):
        out = out * CHAIN + hashes[k:k + count]
    return mixed(out)


def shingles_of(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of n words within a text.

    A text of fewer than n words, but not none, has its whole sequence as its one shingle.
    """
    counts = np.diff(words.firsts)
    text = words.text_of()
    runs = chained(words.hashes, n)
    inside = text[:len(runs)] == text[n - 1:n - 1 + len(runs)]
    owners, hashes = text[:len(runs)][inside], runs[inside]
    short = np.flatnonzero((counts > 0) & (counts < n))
    if len(short):
        whole = np.array([chained(words.hashes[words.firsts[i]:words.firsts[i + 1]], counts[i])[0] + np.uint64(counts[i])
                          for i in short], np.uint64)
        owners, hashes = np.concatenate([owners, short]), np.concatenate([hashes, whole])
        order = np.argsort(owners, kind="stable")
        owners, hashes = owners[order], hashes[order]
    return owners, hashes


def buffers(batch: pa.RecordBatch, column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Cut a batch into slices of about BUFFER_BYTES of text, each with its texts as bytes."""
    texts = batch.column(column).cast(pa.large_binary()).to_pylist()
    first, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t or b"")
        if size >= BUFFER_BYTES or i == len(texts) - 1:
            yield batch.slice(first, i + 1 - first), texts[first:i + 1]
            first, size = i + 1, 0

"""NumPy helpers for work on Arrow batches inside Spark tasks."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Odd multiplier of the polynomial string hash, and its inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


def parts(batch: pa.RecordBatch, text: str, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most_bytes`` of text each, at least one row.

    NumPy work needs many bytes per text byte, so its memory follows this size and not the
    size of the batches that Spark sends. A longer text forms a part of its own.
    """
    sizes = np.diff(utf8(batch.column(text))[1])
    start, total = 0, 0
    for i, size in enumerate(sizes.tolist()):
        if total and total + size > most_bytes:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += size
    if len(sizes) > start:
        yield batch.slice(start)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, and where each row starts and the last one ends. Null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - counts), counts) + np.arange(total)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers, so that neighbours are unrelated."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHash:
    """64-bit hashes of any spans of one sequence of small numbers, by prefix sums.

    Equal spans have equal hashes wherever they stand.
    """

    LONG = 256  # from this length on, ``whole`` digests spans one by one
    _powers = np.ones(1, np.uint64)
    _inverse = np.ones(1, np.uint64)

    def __init__(self, values: np.ndarray):
        n = len(values) + 1
        if len(self._powers) < n:
            size = 1 << (n - 1).bit_length()
            for name, base in (("_powers", BASE), ("_inverse", INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(SpanHash, name, np.cumprod(steps, dtype=np.uint64))
        self.values = values
        self.sums = np.zeros(n, np.uint64)
        terms = mix(np.arange(1, 257, dtype=np.uint64))[values] if values.dtype == np.uint8 else mix(values.astype(np.uint64) + np.uint64(1))
        np.cumsum(terms * self._powers[:n - 1], out=self.sums[1:], dtype=np.uint64)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))

    def whole(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of spans of any length, such as words.

        Sums modulo a power of two are equal for some different spans of about 1,024 numbers, so
        long spans get a digest in their place.
        """
        keys = self(starts, ends)
        for i in np.flatnonzero(ends - starts >= self.LONG).tolist():
            keys[i] = int.from_bytes(hashlib.blake2b(self.values[starts[i]:ends[i]].tobytes(), digest_size=8).digest(), "little")
        return keys

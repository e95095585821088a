"""Short sketches of sets, which tell nearly all pairs apart that aren't similar."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST = 8  # words of a sketch that tell most pairs apart already; none is shorter


def sketches(members: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """For each set, 64-bit words whose bits are the parities of the members in as many classes.

    Two sets differ in at least as many members as bits (odd sketches, Mitzenmacher et al.). A set has
    two to four bits per member, so that hardly a pair passes for similar that isn't. The last bits
    of a member's hash are its class: folding a sketch in half gives the one of half as many classes.
    """
    size = np.diff(bounds)
    words = np.maximum(FIRST, 1 << np.ceil(np.log2(np.maximum(size, 1) / 32)).clip(0).astype(np.int64))
    starts = np.append(0, np.cumsum(words))
    owner = np.repeat(np.arange(len(size)), size)
    classes = (members & (64 * words[owner] - 1).astype(np.uint64)).astype(np.int64)
    found = np.zeros(int(starts[-1]), np.uint64)
    np.bitwise_xor.at(found, starts[owner] + (classes >> 6), np.uint64(1) << (classes & 63).astype(np.uint64))
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(found.view(np.int64)))


def differing(a: Column, b: Column) -> Column:
    """The number of bits in which two sketches differ, 0 if one is over twice as long."""
    half = lambda x: F.shiftright(F.size(x), 1)
    folded = lambda x: F.zip_with(F.slice(x, 1, half(x)), F.slice(x, half(x) + 1, half(x)), Column.bitwiseXOR)
    bits = lambda x, y: F.aggregate(F.zip_with(x, y, lambda v, w: F.bit_count(v.bitwiseXOR(w))), F.lit(0), lambda total, n: total + n)
    return (F.when(F.size(a) == F.size(b), bits(a, b)).when(F.size(a) == 2 * F.size(b), bits(folded(a), b))
            .when(F.size(b) == 2 * F.size(a), bits(a, folded(b))).otherwise(0))


def may_be_similar(a: Callable, b: Callable, percent: int) -> Column:
    """Whether two sets may have ``percent`` hundredths of their union in common.

    ``a`` and ``b`` give the columns ``size`` and ``sketch`` of each. No similar pair fails.
    """
    within = lambda number: (100 + percent) * number <= (100 - percent) * (a("size") + b("size"))
    first = sum((F.bit_count(a("sketch")[i].bitwiseXOR(b("sketch")[i])) for i in range(FIRST)), F.lit(0))
    return (within(F.abs(a("size") - b("size"))) & ((F.size(a("sketch")) != F.size(b("sketch"))) | within(first))
            & within(differing(a("sketch"), b("sketch"))))

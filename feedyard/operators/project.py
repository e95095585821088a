"""Projection by exact-case column names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class UnresolvedColumn(ValueError):
    """A requested column is not in the table under exactly that name."""


def select_exact(df: DataFrame, names: list[str]) -> DataFrame:
    """Keep ``names`` in the order given, matching names in exact case.

    ``ID`` never resolves to a column ``id`` or ``Id``; a missing or repeated name
    raises :class:`UnresolvedColumn` before any data is read.
    """
    present = df.columns
    for name in names:
        hits = present.count(name)
        if hits != 1:
            what = "missing" if hits == 0 else "repeated"
            raise UnresolvedColumn(f"column {name!r} is {what} in {present}")
    # Columns are taken by position, so the session's case setting cannot make ``DATA``
    # and ``Data`` ambiguous or let one stand in for the other.
    positional = df.toDF(*[f"_col{i}" for i in range(len(present))])
    return positional.select(*[F.col(f"_col{present.index(n)}").alias(n) for n in names])

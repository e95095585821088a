"""Previews: the first rows of a table with long texts cut short."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from feedyard.functions.text import shorten


def preview(df: DataFrame, n: int = 20, width: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows (in ``order_by`` when given) with every text column cut to
    ``width`` characters ('...' marks a cut), as a table rather than printed output."""
    rows = df.orderBy(*order_by).limit(n) if order_by else df.limit(n)
    cols = [shorten(F.col(f.name), width).alias(f.name) if isinstance(f.dataType, StringType)
            else F.col(f.name) for f in df.schema.fields]
    return rows.select(*cols)


def show(df: DataFrame, n: int = 20, label: str | None = None) -> None:
    """Print the first ``n`` rows, 20 characters per cell, for a person to read."""
    if label:
        print(label)
    df.show(n, truncate=20)

"""Row filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def greater_than(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` is strictly greater than ``value``; nulls never pass."""
    return df.where(F.col(column) > F.lit(value))

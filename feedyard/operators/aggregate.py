"""Aggregates: grouped averages and row counts (partial aggregation before any shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_average(df: DataFrame, keys: list[str], column: str, alias: str | None = None,
                  count_alias: str | None = None) -> DataFrame:
    """Mean of ``column`` per group of ``keys``, as a double.

    Nulls are left out of the mean; a group whose values are all null gets null; a
    null key is a group of its own. ``count_alias`` adds the number of non-null values.
    """
    aggs = []
    if count_alias:
        aggs.append(F.count(column).alias(count_alias))
    aggs.append(F.avg(column).cast("double").alias(alias or f"avg({column})"))
    return df.groupBy(*keys).agg(*aggs)


def row_count(df: DataFrame, alias: str = "n_rows") -> DataFrame:
    """One row holding the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(alias))

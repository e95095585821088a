"""Checks that vector operators share."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, column: str = "vector") -> DataFrame:
    """Rows whose vector has direction: not null, not zero, every component finite.

    Vectors must have one length; of several lengths, the most frequent one stays (ties: longer).
    """
    whole = vectors.where(F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(column, lambda x: x != 0))
    sizes = whole.groupBy(F.size(column).alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    return whole.where(F.size(column) == (sizes["size"] if sizes else 0))


def matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.float64)

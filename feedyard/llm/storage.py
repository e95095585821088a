"""Intermediate tables in the folder that all machines of the cluster share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.session import scratch_path

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Queries of ``spark`` that run inside remove their shuffle files as soon as they end.

    Otherwise the files of all steps stay until the driver happens to collect garbage.
    """
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as parquet under ``spark.checkpoint.dir`` and read back.

    Later steps neither compute it again nor depend on the executors that made it.
    """
    path = scratch_path(df.sparkSession, name)
    with brief_shuffles(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def light(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """A stored table of a few numbers per row, marked for broadcast if it has at most
    ``most_rows`` rows. A larger one is joined by a shuffle."""
    return F.broadcast(df) if df.count() <= most_rows else df

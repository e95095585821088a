"""Write tables as (gzip) CSV files with a header line.

``parts`` fixes the number of output files. One part is made by merging partitions
(``coalesce``) when the table is already small, for example after a row cap, and by
shuffling to one partition (``repartition``) otherwise, which keeps the upstream scan
parallel. Any other number is a round-robin repartition; ``None`` leaves the choice to
Spark. The target is replaced whole (``overwrite``); a failed write leaves it empty,
never a mix of old and new files, and the next run rewrites it completely.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedyard.sources.csv import LOSSLESS, Dialect, read_csv


def shape_parts(df: DataFrame, parts: int | None, *, shuffle: bool = True) -> DataFrame:
    """Give ``df`` exactly ``parts`` partitions (one output file each)."""
    if parts is None:
        return df
    if parts < 1:
        raise ValueError(f"parts must be at least 1, got {parts}")
    if parts == 1 and not shuffle:
        return df.coalesce(1)
    return df.repartition(parts)


def write_csv(df: DataFrame, target: str, *, parts: int | None = None, shuffle: bool = True,
              dialect: Dialect = LOSSLESS, compression: str | None = "gzip",
              header: bool = True, mode: str = "overwrite") -> int:
    """Write ``df`` as CSV under ``target`` and return the number of rows written.

    The row count is observed while writing, so it costs no second scan.
    """
    observation = Observation(f"written-{uuid.uuid4().hex}")
    shaped = shape_parts(df, parts, shuffle=shuffle).observe(
        observation, F.count(F.lit(1)).alias("rows"))
    writer = shaped.write.mode(mode).option("header", header).options(**dialect.write)
    if compression:
        writer = writer.option("compression", compression)
    writer.csv(target)
    rows = int(observation.get.get("rows", 0))
    if parts is not None and parts > 1:
        _fill_parts(df, target, parts, header=header, dialect=dialect, compression=compression)
    return rows


def _fill_parts(df: DataFrame, target: str, parts: int, **options) -> None:
    """Add files with only a header until ``target`` has ``parts`` files.

    Spark writes no file for an empty partition, except for the first one of a table.
    """
    spark = df.sparkSession
    there = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(target).select("path").count()
    empty = spark.createDataFrame([], df.schema).coalesce(1)
    for _ in range(parts - there):
        write_csv(empty, target, mode="append", **options)


def read_back(spark: SparkSession, target: str, *, schema: StructType | str | None = None,
              dialect: Dialect = LOSSLESS) -> DataFrame:
    """Read a written target again, every value as it was written."""
    return read_csv(spark, target, schema=schema, dialect=dialect)

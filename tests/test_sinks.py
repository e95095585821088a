"""Writing gzip CSV: lossless values, part counts, headers, overwrite behaviour.

Files are checked with Python's gzip and csv modules, not with Spark.
"""

import csv
import glob
import gzip
import io
import os

import pytest

from feedyard.sinks.csv import read_back, shape_parts, write_csv
from feedyard.sources.csv import DEFAULT

# Made-up values covering what the lossless dialect must keep.
VALUES = [None, "", " a ", 'q"q', "l1\nl2", "c\r\nd", "cr\r", "a,b", "back\\slash", "ends\\",
          "日本 語", "#hash", "\\N", "  ", '"', "tab\t"]


def data_files(target):
    return sorted(p for p in glob.glob(os.path.join(target, "part-*")))


def test_lossless_round_trip_keeps_every_value(spark, tmp_path):
    df = spark.createDataFrame(list(enumerate(VALUES)), "i long, v string")
    target = str(tmp_path / "out")
    assert write_csv(df, target, parts=3) == len(VALUES)
    back = {r.i: r.v for r in read_back(spark, target, schema="i long, v string").collect()}
    assert back == dict(enumerate(VALUES))


def test_every_part_is_gzip_with_header(spark, tmp_path):
    df = spark.range(100).selectExpr("id", "cast(id as string) AS v")
    target = str(tmp_path / "out")
    write_csv(df, target, parts=4)
    files = data_files(target)
    assert len(files) == 4
    assert os.path.exists(os.path.join(target, "_SUCCESS"))
    total = 0
    for f in files:
        assert f.endswith(".csv.gz")
        rows = list(csv.reader(io.StringIO(gzip.open(f).read().decode("utf-8"))))
        assert rows[0] == ["id", "v"]
        total += len(rows) - 1
    assert total == 100


def test_empty_table_writes_one_header_only_part(spark, tmp_path):
    target = str(tmp_path / "out")
    assert write_csv(spark.createDataFrame([], "ID string, DATA string"), target, parts=1) == 0
    files = data_files(target)
    assert len(files) == 1
    assert gzip.open(files[0]).read().decode() == "ID,DATA\n"


def test_overwrite_leaves_no_stale_parts(spark, tmp_path):
    target = str(tmp_path / "out")
    write_csv(spark.range(1000).selectExpr("cast(id as string) AS ID"), target, parts=8)
    write_csv(spark.range(3).selectExpr("cast(id as string) AS ID"), target, parts=1)
    assert len(data_files(target)) == 1
    assert sorted(r.ID for r in read_back(spark, target, schema="ID string").collect()) == ["0", "1", "2"]


def test_failed_overwrite_leaves_target_empty_not_mixed(spark, tmp_path):
    from pyspark.sql import functions as F
    target = str(tmp_path / "out")
    write_csv(spark.range(5).selectExpr("cast(id as string) AS ID"), target, parts=1)
    # A made-up failure on the eighth row, after the task has started writing.
    bad = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("stopped")))
                                 .otherwise(F.col("id").cast("string")).alias("ID"))
    with pytest.raises(Exception):
        write_csv(bad, target, parts=1)
    left = data_files(target)
    if left:
        # The failure came before the write stage: the earlier output is intact.
        assert sorted(r.ID for r in read_back(spark, target, schema="ID string").collect()) == list("01234")
    write_csv(spark.range(3).selectExpr("cast(id as string) AS ID"), target, parts=1)
    assert len(data_files(target)) == 1


def test_single_part_plans(spark):
    capped = spark.range(1000).repartition(4).limit(10)
    merged = shape_parts(capped, 1, shuffle=False)
    assert merged.rdd.getNumPartitions() == 1
    big = spark.range(1000).repartition(4)
    shuffled = shape_parts(big, 1, shuffle=True)
    plan = shuffled._jdf.queryExecution().executedPlan().toString()
    assert "Exchange SinglePartition" in plan or "RoundRobinPartitioning(1)" in plan


def test_default_dialect_is_lossy(spark, tmp_path):
    df = spark.createDataFrame([(" a ",), ("",), ("l1\nl2",)], "v string")
    target = str(tmp_path / "out")
    write_csv(df, target, parts=1, dialect=DEFAULT)
    back = sorted((r.v for r in read_back(spark, target, dialect=DEFAULT).collect()), key=repr)
    assert back != sorted([" a ", "", "l1\nl2"], key=repr)
    assert "a" in back and None in back

"""Employee records read from landing CSV objects: ages typed from text.

Fields arrive as text. An AGE is valid when, with leading and trailing spaces removed,
it is an optional minus sign and ASCII digits fitting 64 bits; everything else
(``41.0``, ``thirty``, ``4O``, full-width digits, ``n/a``) is invalid. A null AGE is
not invalid, it is simply unknown. Invalid records go to a quarantine, apart from the
valid ones, instead of failing the job or being silently dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.text import strict_long
from feedyard.sinks.csv import write_csv
from feedyard.sources.landing import LandingScan

EMPLOYEE_COLUMNS = ["ID", "DATA", "NAME", "AGE", "GENDER"]


def employee_records(scan: LandingScan, *, line_numbers: bool = True) -> DataFrame:
    """Records of the objects whose header names every employee column exactly once."""
    return scan.records(EMPLOYEE_COLUMNS, line_numbers=line_numbers)


def typed_ages(records: DataFrame) -> DataFrame:
    """Adds ``age`` (the typed AGE or null) and ``valid`` (AGE null or an integer)."""
    age = strict_long("AGE")
    return records.withColumn("age", age).withColumn("valid", F.col("AGE").isNull() | age.isNotNull())


def write_quarantine(typed: DataFrame, valid_target: str, quarantine_target: str) -> tuple[int, int]:
    """Write valid and invalid records to separate targets; returns both row counts.

    Valid records carry the typed ``age``; quarantined ones keep the ``AGE`` text as
    delivered. Each target has one of the two, so neither depends on the reader's case
    setting.
    """
    good = write_csv(typed.where("valid").drop("valid", "AGE"), valid_target)
    bad = write_csv(typed.where("NOT valid").drop("valid", "age"), quarantine_target)
    return good, bad


def average_valid_age(typed: DataFrame) -> DataFrame:
    """GENDER (exact text, null group for null/empty), n_valid, avg_age over valid ages."""
    return typed.groupBy("GENDER").agg(F.count("age").alias("n_valid"),
                                       F.avg("age").cast("double").alias("avg_age"))


def older_than(typed: DataFrame, age: int = 30) -> DataFrame:
    """Records whose valid age is greater than ``age``."""
    return typed.where(F.col("age") > F.lit(age))


def employee_age_quarantine(spark: SparkSession, scan: LandingScan, valid_target: str,
                            quarantine_target: str) -> DataFrame:
    """Type AGE, write valid and invalid records apart, return every record typed."""
    typed = typed_ages(employee_records(scan))
    write_quarantine(typed, valid_target, quarantine_target)
    return typed.select("path", "line_no", "ID", "AGE", "age", "valid")


def employee_average_age_by_gender(spark: SparkSession, scan: LandingScan,
                                   quarantine_target: str | None = None) -> DataFrame:
    typed = typed_ages(employee_records(scan, line_numbers=quarantine_target is not None))
    if quarantine_target:
        write_csv(typed.where("NOT valid").drop("valid", "age"), quarantine_target)
    return average_valid_age(typed)


def employees_over_30(spark: SparkSession, scan: LandingScan) -> DataFrame:
    typed = typed_ages(employee_records(scan))
    return older_than(typed).select("path", "line_no", "ID", "NAME", "age")

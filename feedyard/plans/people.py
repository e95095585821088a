"""People reports: entries over an age, average age per gender, and CSV exports.

The filter and the average are separate readings of the same table: the average is
over every entry, never only those that passed the filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedyard.operators.aggregate import group_average
from feedyard.operators.filter import greater_than
from feedyard.operators.preview import show
from feedyard.plans.tables import load
from feedyard.session import scratch_path
from feedyard.sinks.csv import read_back, write_csv

PEOPLE_SCHEMA = "person_id bigint, name string, age bigint, gender string"

# Statements of the expected results over a view named ``people``.
PEOPLE_OVER_30_SQL = "SELECT person_id, name, age, gender FROM people WHERE age > 30"
AVERAGE_AGE_BY_GENDER_SQL = "SELECT gender, CAST(AVG(age) AS DOUBLE) AS avg_age FROM people GROUP BY gender"
PEOPLE_SQL = "SELECT person_id, name, age, gender FROM people"


def over_age(people: DataFrame, age: int = 30) -> DataFrame:
    """Entries strictly older than ``age``; null ages never pass."""
    return greater_than(people, "age", age)


def average_age_by_gender(people: DataFrame) -> DataFrame:
    """Mean age per exact gender text (null is a group), over all entries."""
    return group_average(people, ["gender"], "age", alias="avg_age")


def people_over_30(spark: SparkSession, tables_dir: str) -> DataFrame:
    return over_age(load(spark, tables_dir, "people")).select("person_id", "name", "age", "gender")


def people_average_age_by_gender(spark: SparkSession, tables_dir: str) -> DataFrame:
    return average_age_by_gender(load(spark, tables_dir, "people"))


def people_age_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display the table and its entries over 30, then return the average age per
    gender over the whole table."""
    people = load(spark, tables_dir, "people")
    show(people, 20, "people")
    show(over_age(people), 20, "people over 30")
    return average_age_by_gender(people)


def gzip_csv_export(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Export people as gzip CSV and return the target read back with its types."""
    target = target or scratch_path(spark, "people-export")
    write_csv(load(spark, tables_dir, "people"), target)
    return read_back(spark, target, schema=PEOPLE_SCHEMA)


def overwrite_export(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Export all people as 8 files, then replace the target with the entries over 30
    as one file; the target ends holding only the second export."""
    target = target or scratch_path(spark, "people-overwrite")
    people = load(spark, tables_dir, "people")
    write_csv(people, target, parts=8)
    write_csv(over_age(people), target, parts=1, shuffle=True)
    return read_back(spark, target, schema=PEOPLE_SCHEMA)



"""Writing record lines as gzip CSV and reading them back, in either dialect.

The lossless dialect returns every value unchanged (empty strings stay empty, spaces,
quotes, backslashes, CR and LF stay as they were). The engine's default dialect is
what a bare CSV write and read do; it trims spaces, turns empty strings into nulls and
splits values at line breaks, so its read-back may hold more, shorter rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedyard.plans.tables import load
from feedyard.session import scratch_path
from feedyard.sinks.csv import read_back, write_csv
from feedyard.sources.csv import DEFAULT, LOSSLESS

RECORD_COLUMNS = ["file_id", "line_no", "ID", "DATA", "NOTE", "NAME", "AGE", "GENDER"]
RECORD_SCHEMA = ("file_id bigint, line_no bigint, ID string, DATA string, NOTE string, "
                 "NAME string, AGE string, GENDER string")

# Statement of the expected result: the lossless read-back equals the records themselves.
LOSSLESS_ROUNDTRIP_SQL = "SELECT file_id, line_no, ID, DATA, NOTE, NAME, AGE, GENDER FROM feed_rows"


def lossless_csv_roundtrip(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Record lines (without their surplus fields) written as gzip CSV and read back."""
    records = load(spark, tables_dir, "feed_rows").select(*RECORD_COLUMNS)
    target = target or scratch_path(spark, "records-lossless")
    write_csv(records, target, dialect=LOSSLESS)
    return read_back(spark, target, schema=RECORD_SCHEMA, dialect=LOSSLESS)


def default_dialect_roundtrip(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Record lines written and read back with the engine's default CSV dialect.

    Every column comes back as text; the result shows what that dialect changes.
    """
    records = load(spark, tables_dir, "feed_rows").select(*RECORD_COLUMNS)
    target = target or scratch_path(spark, "records-default")
    write_csv(records, target, dialect=DEFAULT)
    return read_back(spark, target, dialect=DEFAULT)

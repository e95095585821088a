"""Wall clocks around the end of summer time, typed numbers, long quoted fields and locations."""

from pyspark.sql import functions as F

from feedyard.functions.locations import location
from feedyard.functions.text import field_count, numeric_text, strict_long
from feedyard.operators.zone import local_time_text
from feedyard.session import Secret


def test_repeated_hour_of_the_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Australia/Sydney")
    try:
        instant = spark.range(1).select(F.timestamp_seconds(F.lit(1712421000)).alias("t"))  # 2024-04-06 16:30 UTC
        assert instant.select(local_time_text(spark, "t", "Asia/Tokyo")).first()[0] == "2024-04-07 01:30:00.000000"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_line_break_is_no_part_of_a_number(spark):
    row = spark.createDataFrame([("35\n", " 35 ")], "a string, b string")
    assert tuple(row.select(strict_long("a"), numeric_text("a"), strict_long("b"), numeric_text("b")).first()) == (None, None, 35, "35")


def test_fields_beside_a_very_long_quoted_one(spark):
    line = 'a,"' + 'x,""' * 250_000 + '",b'
    assert spark.createDataFrame([(line,)], "line string").select(field_count(F.col("line"))).first()[0] == 3


def test_locations():
    assert location("s3a://bucket/in/part-?.csv") == "bucket/in/part-?.csv"
    assert location("file:///data/in/") == location("/data/in") == "/data/in"


def test_secrets_never_print():
    secret = Secret("made-up")  # made up for the test
    assert "made-up" not in f"{secret} {secret!r} {secret!s} %s" % secret

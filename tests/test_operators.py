"""Table operators on small literal tables, including nulls and boundary values."""

import pytest
from pyspark.sql import functions as F

from feedyard.functions.locations import glob_folder, location, overlaps, resolve_uri
from feedyard.functions.text import shorten, strict_long
from feedyard.operators.aggregate import group_average, row_count
from feedyard.operators.filter import greater_than
from feedyard.operators.limit import cap
from feedyard.operators.preview import preview
from feedyard.operators.project import UnresolvedColumn, select_exact
from feedyard.operators.views import drop_view, extract_sql, temp_view
from feedyard.operators.zone import local_time_text

PEOPLE = [("Alice", 30, "Female"), ("Bob", 25, "Male"), ("Cathy", 35, "Female"),
          ("David", 40, "Male"), ("Eve", 22, "Female")]


def test_filter_then_average_over_unfiltered_table(spark):
    df = spark.createDataFrame(PEOPLE, ["name", "age", "gender"])
    assert sorted(r.name for r in greater_than(df, "age", 30).collect()) == ["Cathy", "David"]
    avg = {r.gender: r.avg_age for r in group_average(df, ["gender"], "age", "avg_age").collect()}
    assert avg == {"Female": 29.0, "Male": 32.5}


def test_nulls_in_filter_and_average(spark):
    rows = [("p1", 30, "x"), ("p2", 31, "x"), ("p3", None, "x"), ("p4", 45, "y"),
            ("p5", 20, None), ("p6", None, "z")]
    df = spark.createDataFrame(rows, "name string, age bigint, grp string")
    assert sorted(r.name for r in greater_than(df, "age", 30).collect()) == ["p2", "p4"]
    avg = {r.grp: r["avg(age)"] for r in group_average(df, ["grp"], "age").collect()}
    assert avg == {"x": 30.5, "y": 45.0, "z": None, None: 20.0}
    assert row_count(df).first().n_rows == 6


def test_exact_case_selection(spark):
    df = spark.createDataFrame([("1", "a", "x")], "ID string, DATA string, Data string")
    assert select_exact(df, ["DATA", "ID"]).columns == ["DATA", "ID"]
    with pytest.raises(UnresolvedColumn):
        select_exact(df, ["id"])


def test_caps(spark):
    df = spark.createDataFrame([(" 10", "a"), ("9", "b"), ("009", "c"), ("x1", "d"), (None, "e"),
                                ("12345678901234567890", "f"), ("9", None)], "ID string, DATA string")
    assert cap(df, 3).count() == 3
    assert cap(df, None).count() == 7
    ordered = [(r.ID, r.DATA) for r in cap(df, 7, order_by="ID").collect()]
    assert ordered == [("009", "c"), ("9", "b"), ("9", None), (" 10", "a"),
                       ("12345678901234567890", "f"), ("x1", "d"), (None, "e")]


def test_strict_long(spark):
    texts = [" 35", "-1", "41.0", "thirty", "4O", "３５", "n/a", "", None, "007",
             "9223372036854775807", "9223372036854775808", "+5", " -0 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(strict_long("t").alias("v")).collect()]
    assert got == [35, -1, None, None, None, None, None, None, None, 7,
                   9223372036854775807, None, None, 0]


def test_preview_and_shorten(spark):
    df = spark.createDataFrame([(1, "x" * 21), (2, "y" * 20), (3, None), (4, "日" * 25)],
                               "n int, t string")
    got = {r.n: r.t for r in preview(df, 3, order_by=["n"]).collect()}
    assert got == {1: "x" * 17 + "...", 2: "y" * 20, 3: None}
    assert df.select(shorten("t").alias("s")).where("n = 4").first().s == "日" * 17 + "..."


def test_views_bind_rebind_drop(spark):
    a = spark.createDataFrame([("1", "a")], "ID string, DATA string")
    b = spark.createDataFrame([("2", "b")], "ID string, DATA string")
    temp_view(a, "feed_view")
    temp_view(b, "feed_view")
    result = spark.sql("SELECT ID, DATA FROM feed_view")
    assert drop_view(spark, "feed_view") is True
    assert drop_view(spark, "feed_view") is False
    assert [tuple(r) for r in result.collect()] == [("2", "b")]
    assert extract_sql(spark, a, 10).count() == 1
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("_pyspark")]


def test_zone_text_independent_of_session_zone(spark):
    import datetime
    ts = datetime.datetime(2024, 3, 31, 23, 59, 59, 123456, tzinfo=datetime.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        outs = set()
        for zone in ["UTC", "America/New_York", "Asia/Kolkata"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            outs.add(df.select(local_time_text(spark, "t", "Asia/Tokyo").alias("x")).first().x)
        assert outs == {"2024-04-01 08:59:59.123456"}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_locations():
    assert location("cos://landing-zone.store/landing/a/*.csv") == "landing-zone/landing/a/*.csv"
    assert location("s3a://export-zone/out/") == "export-zone/out"
    assert glob_folder("landing-zone/landing/id_data/2024-03-1*/*.csv") == "landing-zone/landing/id_data"
    assert overlaps("b/x", "b/x/y") and overlaps("b/x/y", "b/x") and not overlaps("b/x", "b/xy")
    assert resolve_uri("s3a://landing-zone/a/b.csv", {"landing-zone": "file:///s"}) == "file:///s/a/b.csv"


def test_count_uses_partial_aggregation(spark):
    df = spark.range(100).withColumn("k", F.col("id") % 3)
    plan = group_average(df, ["k"], "id")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") >= 2


def test_top_rows_of_many_partitions(spark):
    from feedyard.operators.limit import top_rows
    df = spark.range(0, 5000, 1, 40).select((F.col("id") * 7919 % 5003).alias("k"), "id")
    found = [tuple(r) for r in top_rows(df, 50, [F.col("k"), F.col("id")]).collect()]
    assert found == sorted(tuple(r) for r in df.collect())[:50]


def test_ordered_cap_sorts_only_rows_up_to_its_cut_off(spark):
    from feedyard.operators.limit import cap, rows_to_cut_off
    values = [str(i * 7919 % 100_003) for i in range(20_000)] + [" 007 ", "0", "00", "", None, None, "x1", "é", "12a", "7" * 40] + ["55555"] * 3000
    df = spark.createDataFrame([(v, str(i)) for i, v in enumerate(values)], "ID string, DATA string").repartition(12)

    def order(row):
        digits = (row[0] or "").strip(" ")
        number = digits.isascii() and digits.isdigit()
        return (not number, int(digits) if number else 0, row[0] is None, row[0] or "", row[1])

    rows = sorted(map(tuple, df.collect()), key=order)
    for n in (0, 1, 100, 13_000, 23_005, len(rows), len(rows) + 5):
        assert [tuple(r) for r in cap(df, n, "ID").collect()] == rows[:n]
    assert 100 <= rows_to_cut_off(df, 100, "ID").count() < 200

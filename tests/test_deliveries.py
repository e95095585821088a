"""Delivery-log jobs on small made-up upload logs, including the upsert law."""

import datetime as dt

from pyspark.sql import functions as F

from feedyard.plans.deliveries import header_checks, merge_uploads, redeliveries, uploads_late

UTC = dt.timezone.utc


def uploads(spark, rows):
    return spark.createDataFrame(rows, "file_id bigint, path string, feed string, header string, "
                                       "batch_date date, arrived_at timestamp")


def lines(spark, rows):
    return spark.createDataFrame(rows, "file_id bigint, line_no bigint, ID string, DATA string")


def at(day, hour=0):
    return dt.datetime(2024, 3, day, hour, tzinfo=UTC)


def test_merge_in_any_grouping_equals_merge_at_once(spark):
    d = dt.date(2024, 3, 1)
    ff = uploads(spark, [
        (1, "p/a.csv", "id_data", "ID,DATA", d, at(2)),
        (2, "p/b.csv", "id_data", "ID,DATA", d, at(2, 5)),
        (3, "p/a.csv", "id_data", "ID,DATA", d, at(3)),
        (4, "p/a.csv", "id_data", "ID,DATA", d, at(3)),      # same instant: larger id wins
        (5, "p/b.csv", "id_data", "ID,DATA", d, at(4)),      # header only: b becomes empty
    ])
    fr = lines(spark, [(1, 1, "1", "old"), (1, 2, "2", "gone"), (2, 1, "9", "b"),
                       (3, 1, "1", "mid"), (4, 1, "1", "new")])
    at_once = merge_uploads(fr, ff)
    snap = None
    for fid in [1, 2, 3, 4, 5]:
        snap = merge_uploads(fr, ff.where(F.col("file_id") == fid), snap)
    cols = ["path", "line_no", "file_id", "ID", "DATA"]
    assert sorted(tuple(r) for r in at_once.select(*cols).collect()) == [("p/a.csv", 1, 4, "1", "new")]
    assert sorted(tuple(r) for r in snap.select(*cols).collect()) == [("p/a.csv", 1, 4, "1", "new")]


def test_redeliveries_classify_changes(spark):
    d = dt.date(2024, 3, 1)
    ff = uploads(spark, [(1, "p/a.csv", "id_data", "ID,DATA", d, at(2)),
                         (2, "p/a.csv", "id_data", "ID,DATA", d, at(3)),
                         (3, "p/b.csv", "id_data", "ID,DATA", d, at(3))])
    fr = lines(spark, [(1, 1, "1", "same"), (2, 1, "1", "same"),
                       (1, 2, "2", None), (2, 2, "2", ""),
                       (1, 3, "3", "x"),
                       (2, 4, "4", "y"),
                       (1, 5, None, "z"), (2, 5, "5", "z")])
    got = sorted(tuple(r) for r in redeliveries(ff, fr).collect())
    assert got == [("p/a.csv", 2, 1, 2, "changed", None, ""),
                   ("p/a.csv", 3, 1, 2, "removed", "x", None),
                   ("p/a.csv", 4, 1, 2, "added", None, "y"),
                   ("p/a.csv", 5, 1, 2, "changed", "z", "z")]


def test_late_arrivals_use_utc_dates(spark):
    d = dt.date(2024, 3, 1)
    ff = uploads(spark, [(1, "a", "id_data", "ID,DATA", d, at(2, 23)),
                         (2, "b", "id_data", "ID,DATA", d, at(3, 0)),
                         (3, "c", "id_data", "ID,DATA", d, at(11, 12))])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = {r.file_id: r.days_late for r in uploads_late(spark, ff).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {2: 1, 3: 9}


def test_header_checks(spark):
    d = dt.date(2024, 3, 1)
    ff = uploads(spark, [(1, "a", "id_data", "ID,DATA", d, at(2)),
                         (2, "b", "id_data", "DATA,ID", d, at(2)),
                         (3, "c", "id_data", "ID,DATA,ID", d, at(2)),
                         (4, "d", "employees", "ID,DATA,NAME,AGE,GENDER", d, at(2)),
                         (5, "e", "employees", "NAME,ID,DATA,AGE,GENDER", d, at(2)),
                         (6, "f", "employees", "ID,DATA", d, at(2)),
                         (7, "g", "id_data", "ID,Data", d, at(2))])
    got = {r.path: (r.usable, r.exact_layout) for r in header_checks(ff).collect()}
    assert got == {"a": (True, True), "b": (True, False), "c": (False, False), "d": (True, True),
                   "e": (True, False), "f": (False, False), "g": (False, False)}


def test_header_drift(spark):
    from feedyard.plans.deliveries import header_drift
    d = dt.date(2024, 3, 1)
    ff = uploads(spark, [(1, "a", "id_data", "ID,DATA", d, at(2)),
                         (2, "a", "id_data", "DATA,ID", d, at(3)),
                         (3, "a", "id_data", "DATA,ID", d, at(4)),
                         (4, "b", "id_data", "ID,DATA", d, at(2))])
    got = [(r.path, r.file_id, r.previous_file_id, r.previous_header, r.header) for r in header_drift(ff).collect()]
    assert got == [("a", 2, 1, "ID,DATA", "DATA,ID")]


def test_upserting_day_by_day_equals_the_one_shot_snapshot(spark, data_dir, tmp_path):
    import os

    from feedyard.plans.deliveries import latest_delivery_snapshot, snapshot_version, upsert_snapshot
    folder = os.path.join(data_dir, "sf0.01")
    ff = spark.read.parquet(os.path.join(folder, "feed_files.parquet"))
    fr = spark.read.parquet(os.path.join(folder, "feed_rows.parquet"))
    table = str(tmp_path / "snapshot")
    days = sorted(r.d for r in ff.select(F.to_date("arrived_at").alias("d")).distinct().collect())
    version = None
    for chunk in [days[i:i + 7] for i in range(0, len(days), 7)]:
        version = upsert_snapshot(spark, table, fr, ff.where(F.to_date("arrived_at").isin(chunk)))
    cols = ["path", "line_no", "file_id", "ID", "DATA"]
    got = sorted((tuple(r) for r in snapshot_version(spark, table, version).select(*cols).collect()), key=repr)
    want = sorted((tuple(r) for r in latest_delivery_snapshot(spark, folder).collect()), key=repr)
    assert version >= 1 and got == want

"""Refreshes, deltas, newest records and manifests on small made-up landing stores."""

import datetime as dt
import os

import pytest
from landing_files import write_object
from feedyard.functions.locations import resolve_uri
from feedyard.plans.changes import apply_delta, extract_delta, latest_records
from feedyard.plans.refresh import refresh_requests
from feedyard.sinks.csv import read_back

REQUESTS = ("request_id bigint, name string, source string, target string, columns array<string>, "
            "row_cap bigint, order_by string, parts int, time_zone string, enabled boolean")


@pytest.fixture()
def store(tmp_path):
    land = tmp_path / "landing-zone" / "landing"
    write_object(str(land / "a"), "1.csv", "ID,DATA\n1,one\n2,two\n")
    write_object(str(land / "a"), "2.csv", "id,DATA\n3,lower\n")
    write_object(str(land / "b"), "1.csv", "ID,DATA\n4,four\n")
    write_object(str(land / "c"), "1.csv", "ID,ID\n5,5\n")
    return tmp_path


def requests(spark, **changes):
    rows = [(number, name, f"s3a://landing-zone/landing/{name}/*.csv", f"s3a://export-zone/{name}", ["ID", "DATA"], None, None, changes.get(name, 1), None, True)
            for number, name in enumerate("abc", 1)]
    return spark.createDataFrame([*rows, (9, "off", "s3a://landing-zone/*/*", "s3a://export-zone/off", ["ID"], None, None, 1, None, False)], REQUESTS)


def roots(store):
    return {bucket: f"file://{store}/{bucket}" for bucket in ("landing-zone", "export-zone")}


def files(store, name):
    folder = store / "export-zone" / name
    return {path.name: path.stat().st_mtime_ns for path in folder.glob("part-*")}


def test_refresh_runs_only_what_changed(spark, store):
    state = str(store / "state")
    run = lambda table: {row.request_id: tuple(row)[1:] for row in refresh_requests(
        spark, table, state, resolve=lambda uri: resolve_uri(uri, roots(store))).collect()}
    assert run(requests(spark)) == {1: (2, "written", 2), 2: (1, "written", 1), 3: (1, "failed", None)}
    before = files(store, "a"), files(store, "b")
    assert run(requests(spark)) == {1: (0, "unchanged", None), 2: (0, "unchanged", None), 3: (0, "unchanged", None)}
    assert (files(store, "a"), files(store, "b")) == before

    land = store / "landing-zone" / "landing"
    write_object(str(land / "a"), "2.csv", "ID,DATA\n3,upper\n")  # replaced, with as many bytes
    write_object(str(land / "c"), "2.csv", "ID,DATA\n6,six\n")
    assert run(requests(spark)) == {1: (1, "written", 3), 2: (0, "unchanged", None), 3: (1, "written", 1)}
    assert files(store, "b") == before[1]

    os.remove(land / "a" / "1.csv")
    assert run(requests(spark, b=2)) == {1: (1, "written", 1), 2: (0, "written", 1), 3: (0, "unchanged", None)}
    assert len(files(store, "b")) == 2
    assert [tuple(row) for row in read_back(spark, str(store / "export-zone" / "a"), schema="ID string, DATA string").collect()] == [("3", "upper")]


def test_applying_a_delta_gives_the_second_extract(spark):
    schema = "ID string, DATA string"
    before = spark.createDataFrame([("1", "a"), ("1", "a"), ("2", None), (None, None), (None, None), ("3", "same"), ("4", "gone")], schema)
    after = spark.createDataFrame([("1", "a"), ("2", "b"), (None, None), (None, None), (None, None), ("3", "same"), ("5", "")], schema)
    delta = extract_delta(before, after)
    assert sorted(map(tuple, delta.collect()), key=repr) == sorted(
        [("1", "a", 2, 1), ("2", None, 1, 0), ("2", "b", 0, 1), (None, None, 2, 3), ("4", "gone", 1, 0), ("5", "", 0, 1)], key=repr)
    rows = lambda table: sorted(map(tuple, table.collect()), key=repr)
    assert rows(apply_delta(before, delta)) == rows(after)
    assert extract_delta(after, after).isEmpty()
    with pytest.raises(Exception, match="another extract"):
        apply_delta(after, delta).collect()


def test_newest_record_of_each_id(spark):
    at = lambda day: dt.datetime(2024, 3, day, tzinfo=dt.timezone.utc)
    uploads = spark.createDataFrame([("p", "x", at(1), 1), ("q", "x", at(2), 2), ("r", "x", at(2), 3), ("s", "y", at(9), 4)],
                                    "path string, feed string, arrived_at timestamp, file_id bigint")
    records = spark.createDataFrame([("p", 9, "1", "old"), ("q", 5, "1", "tie"), ("r", 1, "1", "first line"), ("r", 2, "1", None), ("s", 1, "1", "other feed"),
                                     ("p", 1, " 1", "spaced"), ("q", 1, None, "no id")], "path string, line_no bigint, ID string, DATA string")
    assert sorted(map(tuple, latest_records(records, uploads).collect())) == [
        ("x", " 1", "spaced", "p", 1, 1), ("x", "1", None, "r", 2, 4), ("y", "1", "other feed", "s", 1, 1)]

"""Extract jobs on small made-up landing stores: one object, globs, requests, reruns."""

import glob
import gzip
import os
import subprocess
import sys

import pytest
from landing_files import write_object
from feedyard.plans.extract import Extract, ExtractError, run_extract
from feedyard.sinks.csv import read_back


def parts_of(target):
    return sorted(glob.glob(os.path.join(target.replace("file://", ""), "part-*")))


def rows_of(spark, target, cols=("ID", "DATA")):
    schema = ", ".join(f"`{c}` string" for c in cols)
    return sorted((tuple(r) for r in read_back(spark, target, schema=schema).collect()), key=repr)


@pytest.fixture()
def store(tmp_path):
    land = tmp_path / "landing-zone" / "landing"
    write_object(str(land / "id_data" / "2024-03-01"), "a.csv", 'ID,DATA\n1,"x, y"\n2,\n2,\n', bom=True)
    write_object(str(land / "id_data" / "2024-03-01"), "b.csv", 'DATA,ID\n"multi\nline",3\n', crlf=True)
    write_object(str(land / "id_data" / "2024-03-02"), "c.csv", "id,DATA\n4,lower\n")
    write_object(str(land / "id_data" / "2024-03-02"), "d.csv", "ID,DATA,NOTE\n5, padded ,n\n")
    write_object(str(land / "employees" / "2024-03-01"), "e.csv",
                 "ID,DATA,NAME,AGE,GENDER\nE1,d,\"Doe, Jane\", 35,Female\nE2,d,Bo,thirty,Male\n")
    return tmp_path


def test_single_object_extract(spark, store):
    target = str(store / "export-zone" / "one")
    res = run_extract(spark, Extract(source=str(store / "landing-zone/landing/id_data/2024-03-01/a.csv"),
                                     target=target), count_source=True)
    assert (res.source_rows, res.rows_written) == (3, 3)
    assert rows_of(spark, target) == sorted([("1", "x, y"), ("2", None), ("2", None)], key=repr)
    files = parts_of(target)
    assert len(files) == 1
    assert gzip.open(files[0]).read().decode().splitlines()[0] == "ID,DATA"


def test_single_unusable_object_fails_and_leaves_target(spark, store):
    target = str(store / "export-zone" / "keep")
    run_extract(spark, Extract(source=str(store / "landing-zone/landing/id_data/2024-03-01/a.csv"), target=target))
    with pytest.raises(ExtractError):
        run_extract(spark, Extract(source=str(store / "landing-zone/landing/id_data/2024-03-02/c.csv"),
                                   target=target))
    assert len(rows_of(spark, target)) == 3


def test_glob_extract_matches_by_name_and_caps(spark, store):
    target = str(store / "export-zone" / "glob")
    src = str(store / "landing-zone/landing/id_data/*/*.csv")
    res = run_extract(spark, Extract(source=src, target=target))
    assert rows_of(spark, target) == sorted(
        [("1", "x, y"), ("2", None), ("2", None), ("3", "multi\r\nline"), ("5", " padded ")], key=repr)
    assert [os.path.basename(p) for p, _, _ in res.unusable] == ["c.csv"]
    capped = str(store / "export-zone" / "capped")
    res = run_extract(spark, Extract(source=src, target=capped, row_cap=2))
    got = rows_of(spark, capped)
    assert res.rows_written == 2 and len(got) == 2
    assert all(r in [("1", "x, y"), ("2", None), ("3", "multi\r\nline"), ("5", " padded ")] for r in got)


def test_target_inside_source_is_rejected(spark, store):
    src = str(store / "landing-zone/landing/id_data/*/*.csv")
    with pytest.raises(ExtractError, match="target_in_source"):
        run_extract(spark, Extract(source=src, target=str(store / "landing-zone/landing/id_data/out")))


def test_parts_and_ordered_cap(spark, store):
    src = str(store / "landing-zone/landing/id_data/*/*.csv")
    target = str(store / "export-zone" / "parts")
    run_extract(spark, Extract(source=src, target=target, row_cap=None, parts=3))
    assert len(parts_of(target)) == 3
    ordered = str(store / "export-zone" / "ordered")
    run_extract(spark, Extract(source=src, target=ordered, row_cap=2, order_by="ID"))
    assert rows_of(spark, ordered) == sorted([("1", "x, y"), ("2", None)], key=repr)


def test_order_column_need_not_be_extracted(spark, store):
    target = str(store / "export-zone" / "o")
    run_extract(spark, Extract(source=str(store / "landing-zone/landing/id_data/*/*.csv"), target=target, columns=("DATA",), order_by="ID", row_cap=1))
    assert rows_of(spark, target, ("DATA",)) == [("x, y",)]


def test_every_part_has_a_file(spark, store):
    target = str(store / "export-zone" / "eight")
    run_extract(spark, Extract(source=str(store / "landing-zone/landing/id_data/2024-03-01/a.csv"), target=target, row_cap=None, parts=8))
    assert len(parts_of(target)) == 8 and len(rows_of(spark, target)) == 3
    assert {gzip.open(path).readline() for path in parts_of(target)} == {b"ID,DATA\n"}


def test_skipped_objects_are_reported(spark, store):
    report = str(store / "export-zone" / "skipped")
    run_extract(spark, Extract(source=str(store / "landing-zone/landing/id_data/*/*.csv"),
                               target=str(store / "export-zone" / "reported"), report=report))
    got = [(os.path.basename(r.path), r.header, r.reason)
           for r in read_back(spark, report, schema="path string, header string, reason string").collect()]
    assert got == [("c.csv", "id,DATA", "unresolved column ID")]

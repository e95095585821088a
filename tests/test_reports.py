"""Landing-store reports and employee jobs on a small made-up store with odd rows."""

import glob
import os

import pytest
from landing_files import write_object

from feedyard.plans import employees, landing_reports
from feedyard.sinks.csv import read_back
from feedyard.sources.landing import LandingScan


@pytest.fixture()
def store(tmp_path):
    land = tmp_path / "landing-zone" / "landing"
    write_object(str(land / "id_data" / "2024-03-01"), "a.csv",
                 'ID,DATA\n1,x\n1,x\n1,x\n2,\n2,""\n,y\n,y\n3, \n')
    write_object(str(land / "id_data" / "2024-03-01"), "b.csv", "DATA,ID\nx,1\n", crlf=True)
    write_object(str(land / "id_data" / "2024-03-02"), "c.csv", "ID,DATA\n")
    write_object(str(land / "id_data" / "2024-03-02"), "d.csv", "id,DATA\n9,z\n9,z\n")
    write_object(str(land / "employees" / "2024-03-01"), "e.csv",
                 "ID,DATA,NAME,AGE,GENDER\n"
                 "E1,d,Ann, 35,Female\n"
                 "E2,d,Bo,41.0,Male\n"
                 "E3,d,Cy,,female\n"
                 "E4,d,Di,-1,Female\n"
                 "E5,d,Ed,30,\n"
                 "E6,d,Fay,99999999999999999999,Male\n"
                 "E7,d,Gus,31,Male,surplus\n")
    write_object(str(land / "employees" / "2024-03-02"), "f.csv",
                 "NAME,ID,DATA,AGE,GENDER\nHal,E8,d,４０,Male\nIvy,E9,d,50,Female\n")
    return tmp_path


def scan_of(spark, store, glob_):
    return LandingScan(spark, str(store / "landing-zone" / "landing" / glob_))


def base(p):
    return os.path.basename(p)


def test_duplicates_within_one_object(spark, store):
    got = {(base(r.path), r.ID, r.DATA, r.copies)
           for r in landing_reports.duplicate_pairs(scan_of(spark, store, "*/*/*.csv")).collect()}
    # "2," and '2,""' both read as null; "1,x" in b.csv is another object; d.csv is unusable.
    assert got == {("a.csv", None, "y", 2), ("a.csv", "1", "x", 3), ("a.csv", "2", None, 2)}


def test_null_profile_counts_header_only_objects(spark, store):
    scan = scan_of(spark, store, "id_data/*/*.csv")
    got = sorted((r.feed, str(r.batch_date), r.records, r.null_id, r.null_data)
                 for r in landing_reports.null_profile(spark, scan).collect())
    assert got == [("id_data", "2024-03-01", 9, 2, 2), ("id_data", "2024-03-02", 0, 0, 0)]


def test_surplus_fields_are_quarantined(spark, tmp_path):
    d = str(tmp_path / "in")
    lines = ["1,a", '2,"b, ""c"""', '3,d,"e, f",g', "4", " 5 ,h", "6,i,", '7,"j\nk"', '8,"j\nk",l']
    write_object(d, "a.csv", "\n".join(["ID,DATA", *lines]) + "\n")
    write_object(d, "b.csv", "DATA\nx\ny,z\n", crlf=True)
    target = str(tmp_path / "out")
    found = landing_reports.extra_field_quarantine(LandingScan(spark, d + "/*.csv"), target)
    assert sorted((r.path[-5:], r.line_no, r.n_extra, r.line) for r in found.collect()) == [
        ("a.csv", 3, 2, lines[2]), ("a.csv", 6, 1, lines[5]), ("a.csv", 8, 1, lines[7]), ("b.csv", 2, 1, "y,z")]
    clean = spark.read.parquet(target + "/quarantined=false").orderBy("path", "line_no").collect()
    assert [r.line for r in clean] == [lines[0], lines[1], lines[3], lines[4], lines[6], "x"]


def test_daily_extract_counts(spark, store, tmp_path):
    scan = scan_of(spark, store, "*/*/*.csv")
    out = landing_reports.daily_extract_counts(spark, scan, str(tmp_path / "daily"), cap=5)
    got = sorted((r.feed, str(r.batch_date), r.objects, r.source_rows, r.written_rows) for r in out.collect())
    assert got == [("employees", "2024-03-01", 1, 7, 5), ("employees", "2024-03-02", 1, 2, 2),
                   ("id_data", "2024-03-01", 2, 9, 5), ("id_data", "2024-03-02", 1, 0, 0)]
    parts = glob.glob(str(tmp_path / "daily" / "id_data" / "2024-03-02" / "part-*"))
    assert len(parts) == 1


def test_inventory_and_layouts(spark, store):
    scan = scan_of(spark, store, "*/*/*.csv")
    inv = {base(r.path): (r.header, r.crlf, r.records) for r in landing_reports.object_inventory(scan).collect()}
    assert inv["b.csv"] == ("DATA,ID", True, 1)
    assert inv["c.csv"] == ("ID,DATA", False, 0)
    layouts = {(r.feed, r.header): (r.objects, r.records) for r in landing_reports.header_layouts(scan).collect()}
    assert layouts[("id_data", "ID,DATA")] == (2, 8)
    assert layouts[("employees", "NAME,ID,DATA,AGE,GENDER")] == (1, 2)


def test_employee_ages(spark, store, tmp_path):
    scan = scan_of(spark, store, "employees/*/*.csv")
    typed = employees.employee_age_quarantine(spark, scan, str(tmp_path / "ok"), str(tmp_path / "bad"))
    got = {r.ID: (r.AGE, r.age, r.valid) for r in typed.collect()}
    assert got == {"E1": (" 35", 35, True), "E2": ("41.0", None, False), "E3": (None, None, True),
                   "E4": ("-1", -1, True), "E5": ("30", 30, True),
                   "E6": ("99999999999999999999", None, False), "E7": ("31", 31, True),
                   "E8": ("４０", None, False), "E9": ("50", 50, True)}
    bad = read_back(spark, str(tmp_path / "bad"), schema="path string, ID string, DATA string, NAME string, "
                                                         "AGE string, GENDER string, line_no bigint")
    assert sorted(r.AGE for r in bad.collect()) == ["41.0", "99999999999999999999", "４０"]
    good = read_back(spark, str(tmp_path / "ok"), schema="path string, ID string, DATA string, NAME string, "
                                                         "GENDER string, line_no bigint, age bigint")
    assert good.count() == 6
    avg = {r.GENDER: (r.n_valid, r.avg_age) for r in employees.employee_average_age_by_gender(spark, scan).collect()}
    assert avg == {"Female": (3, (35 - 1 + 50) / 3), "Male": (1, 31.0), "female": (0, None), None: (1, 30.0)}
    over = sorted((r.ID, r.NAME, r.age) for r in employees.employees_over_30(spark, scan).collect())
    assert over == [("E1", "Ann", 35), ("E7", "Gus", 31), ("E9", "Ivy", 50)]

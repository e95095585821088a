"""Reading landing objects: per-object headers, quoting, line ends, odd lines.

Expected values come from Python's csv module over the same bytes (a brute-force
reader), with empty fields read as null.
"""

import csv
import io
import os
from dataclasses import replace

import pytest
from landing_files import write_object

from feedyard.sources.landing import LandingScan, parse_header, resolve


def brute_force(path, columns):
    """Records of one object by header name: (ID, DATA, ...) with '' as None."""
    raw = open(path, "rb").read().decode("utf-8")
    if raw.startswith("\ufeff"):
        raw = raw[1:]
    rows = list(csv.reader(io.StringIO(raw, newline="")))
    header, body = rows[0], rows[1:]
    idx = [header.index(c) for c in columns]
    out = []
    for r in body:
        vals = [r[i] if i < len(r) else "" for i in idx]
        out.append(tuple(v if v != "" else None for v in vals))
    return out


# Made-up records with awkward text: quotes, commas, line breaks, spaces, non-ASCII.
AWKWARD = (
    'ID,DATA\n'
    '1,plain\n'
    '2,"has ""quotes"", and commas"\n'
    '3,""\n'
    '4,\n'
    '5,"two\nlines"\n'
    '6,"crlf\r\ninside"\n'
    '7," padded "\n'
    '8,back\\slash\n'
    '9,"ends with \\"\n'
    '10,日本語\n'
    '11\n'
    '12,x,surplus,"fields, here"\n'
    '12,x,surplus,"fields, here"\n'
    '007,leading zeros\n'
)


@pytest.mark.parametrize("crlf,bom", [(False, False), (True, False), (False, True), (True, True)])
def test_awkward_object_matches_brute_force(spark, tmp_path, crlf, bom):
    path = write_object(str(tmp_path), "a.csv", AWKWARD, crlf=crlf, bom=bom)
    got = [tuple(r) for r in LandingScan(spark, path).records(["ID", "DATA"]).select("ID", "DATA").collect()]
    want = brute_force(path, ["ID", "DATA"])
    assert sorted(got, key=repr) == sorted(want, key=repr)
    # In CRLF objects every line break of the text became CRLF, quoted ones included.
    assert ("6", "crlf\r\r\ninside" if crlf else "crlf\r\ninside") in got
    assert ("007", "leading zeros") in got


def test_reordered_and_unusable_headers(spark, tmp_path):
    d = str(tmp_path)
    write_object(d, "a.csv", "ID,DATA\n1,one\n")
    write_object(d, "b.csv", "DATA,ID\ntwo,2\n", crlf=True)
    write_object(d, "c.csv", "NAME,ID,DATA,AGE\nn,3,three,40\n")
    write_object(d, "d.csv", "id,DATA\n4,four\n")
    write_object(d, "e.csv", "ID,Data\n5,five\n")
    write_object(d, "f.csv", "ID,DATA,ID\n6,six,6\n")
    write_object(d, "g.csv", "ID,DATA\n")
    write_object(d, "h.csv", "")
    scan = LandingScan(spark, os.path.join(d, "*.csv"))
    rows = sorted(tuple(r) for r in scan.records(["ID", "DATA"]).select("ID", "DATA").collect())
    assert rows == [("1", "one"), ("2", "two"), ("3", "three")]
    reasons = {os.path.basename(p): why for p, _, why in scan.unusable(["ID", "DATA"])}
    assert reasons == {"d.csv": "unresolved column ID", "e.csv": "unresolved column DATA",
                       "f.csv": "repeated column ID", "h.csv": "empty object"}


def test_line_numbers_and_field_counts(spark, tmp_path):
    d = str(tmp_path)
    write_object(d, "a.csv", 'ID,DATA\n1,"x\ny"\n2,b,extra\n3\n4,"c,d",e,f\n')
    write_object(d, "b.csv", "ID,DATA\n" + "".join(f"{i},v{i}\n" for i in range(1, 2001)), crlf=True)
    scan = LandingScan(spark, os.path.join(d, "*.csv"))
    numbered = scan.records(["ID"], line_numbers=True).collect()
    for r in numbered:
        assert str(r.line_no) == r.ID
    lines = scan.all_records(field_counts=True, line_numbers=True)
    counts = {(os.path.basename(r.path), r.line_no): r.n_fields - r.n_names
              for r in lines.collect()}
    assert counts[("a.csv", 1)] == 0
    assert counts[("a.csv", 2)] == 1
    assert counts[("a.csv", 3)] == -1
    assert counts[("a.csv", 4)] == 2
    assert sum(1 for k, v in counts.items() if k[0] == "b.csv" and v == 0) == 2000


def test_glob_matching_nothing_fails(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        LandingScan(spark, os.path.join(str(tmp_path), "nothing", "*.csv"))


def test_objects_vanishing_after_listing_are_skipped(spark, tmp_path):
    d = str(tmp_path)
    for i in range(4):
        write_object(d, f"o{i}.csv", f"ID,DATA\n{i},v{i}\n")
    scan = LandingScan(spark, os.path.join(d, "*.csv"), skip_vanished=True)
    os.remove(os.path.join(d, "o1.csv"))
    os.remove(os.path.join(d, "o3.csv"))
    rows = sorted(r.ID for r in scan.records(["ID", "DATA"]).collect())
    assert rows == ["0", "2"]


def test_header_parsing():
    assert parse_header("\ufeffID,DATA\r") == ("ID,DATA", ("ID", "DATA"), "\r\n", True)
    assert parse_header('"ID","DA,TA"') == ('"ID","DA,TA"', ("ID", "DA,TA"), "\n", False)
    assert resolve(("DATA", "ID"), ["ID", "DATA"]) == ([1, 0], None)
    assert resolve(("id", "DATA"), ["ID", "DATA"])[1] == "unresolved column ID"


def test_scan_needs_no_shuffle(spark, tmp_path):
    d = str(tmp_path)
    write_object(d, "a.csv", "ID,DATA\n1,x\n")
    write_object(d, "b.csv", "DATA,ID\ny,2\n")
    df = LandingScan(spark, os.path.join(d, "*.csv")).records(["ID", "DATA"], line_numbers=True)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "ReadSchema: struct<_c0:string,_c1:string>" in plan or "FileScan csv" in plan


@pytest.mark.parametrize("value", ["v", '"a\nb"'])
def test_capped_read_opens_few_objects(spark, tmp_path, value):
    """Record counts choose the objects; those with quoted line breaks are counted in rounds."""
    d = str(tmp_path)
    all_rows = set()
    for i in range(12):
        all_rows.update((f"{i}-{j}", value.strip('"')) for j in range(10))
        write_object(d, f"o{i:02d}.csv", "ID,DATA\n\n" + "".join(f"{i}-{j},{value}\n" for j in range(10)) + " \n", crlf=value == "v" and i % 2 == 1)
    write_object(d, "none.csv", "ID,DATA\n")
    scan = LandingScan(spark, os.path.join(d, "*.csv"))
    for n, files in [(1, 1), (25, 3), (120, 12), (500, 12)]:
        df = scan.first_records(["ID", "DATA"], n)
        got = [(r.ID, r.DATA) for r in df.collect() if r.ID != " "]
        assert set(got) <= all_rows and len(set(got)) == len(got)
        if value == "v":
            assert len(got) == min(n, 120)
            assert len(df.inputFiles()) == files
        else:
            assert len(df.inputFiles()) == (8 if n < 80 else 12)


def test_capped_read_counts_objects_with_quoted_line_breaks_once(spark, tmp_path, monkeypatch):
    for i in range(200):
        rows = "".join(f'{i}-{k},"two\nlines"\n' for k in range(10))
        write_object(str(tmp_path / "store"), f"{i:03d}.csv", "ID,DATA\n" + rows)
    scan = LandingScan(spark, str(tmp_path / "store" / "*.csv"))
    assert {o.expected for o in scan.objects()} == {10}
    reads, records = [], LandingScan.records
    monkeypatch.setattr(LandingScan, "records", lambda self, *a, **k: reads.append(len(self.listed)) or records(self, *a, **k))
    got = [tuple(r) for r in scan.first_records(["ID", "DATA"], 1000).select("ID", "DATA").collect()]
    assert len(set(got)) == 1000 and {data for _, data in got} == {"two\nlines"}
    assert len(reads) == 2 and max(reads) < 120
    # With no object left over, nothing needs to be counted first.
    reads.clear()
    assert scan.first_records(["ID", "DATA"], 5000).count() == 2000
    assert reads == [200]


def test_known_inventory_skips_the_header_pass(spark, tmp_path):
    from feedyard.sources.landing import LandingObject
    d = str(tmp_path)
    a = write_object(d, "a.csv", "DATA,ID\nx,1\n", crlf=True)
    known = [LandingObject("file://" + a, "DATA,ID", ("DATA", "ID"), "\r\n", False, os.path.getsize(a))]
    got = [tuple(r) for r in LandingScan(spark, [a], known=known).records(["ID", "DATA"]).select("ID", "DATA").collect()]
    assert got == [("1", "x")]


def test_objects_without_quoted_line_breaks_are_split(spark, tmp_path):
    d = str(tmp_path)
    body = "".join(f'{i},"v{i}, ""q"""\n' for i in range(20000))
    write_object(d, "safe.csv", "ID,DATA\n" + body, crlf=True)
    write_object(d, "unsafe.csv", 'ID,DATA\n1,"a\nb"\n' + body)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 << 10))
    try:
        scan = LandingScan(spark, os.path.join(d, "*.csv"))
        safe = {os.path.basename(o.path): o.line_safe for o in scan.objects()}
        assert safe == {"safe.csv": True, "unsafe.csv": False}
        records = scan.records(["ID", "DATA"])
        assert records.rdd.getNumPartitions() > 2
        assert records.count() == 40001
        assert records.where("DATA = 'v7, \"q\"'").count() == 2
        assert records.where("DATA = 'a\nb'").count() == 1
        numbered = scan.records(["ID"], line_numbers=True)
        assert numbered.where("line_no = 20000").count() == 2
        assert numbered.where("line_no = 20001").count() == 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_very_long_header(spark, tmp_path):
    d = str(tmp_path)
    write_object(d, "long.csv", "ID,DATA," + "x" * 2_000_000 + "\n1,a,b\n")
    write_object(d, "wide.csv", "ID,DATA" + "".join(f",c{i}" for i in range(25_000)) + "\n2,b" + ",z" * 25_000 + "\n")
    scan = LandingScan(spark, os.path.join(d, "*.csv"))
    assert sorted((r.ID, r.DATA) for r in scan.records(["ID", "DATA"]).collect()) == [("1", "a"), ("2", "b")]


def test_objects_lost_after_the_inventory(spark, tmp_path):
    for folder in ("kept", "gone"):
        for i in range(3):
            write_object(str(tmp_path / folder), f"{i} {folder}.csv", f"ID,DATA\n{folder}{i},v\n")
    scan = LandingScan(spark, str(tmp_path / "*/*.csv"), skip_vanished=True)
    strict = LandingScan(spark, str(tmp_path / "*/*.csv"))
    assert len(scan.objects()) == len(strict.objects()) == 6
    for path in (*(tmp_path / "gone").iterdir(), tmp_path / "kept" / "1 kept.csv"):
        path.unlink()
    (tmp_path / "gone").rmdir()
    assert sorted(r.ID for r in scan.records(["ID"]).collect()) == ["kept0", "kept2"]
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        strict.records(["ID"])
    for path in (tmp_path / "kept").iterdir():
        path.unlink()
    assert scan.records(["ID"]).collect() == []


def test_second_extract_examines_no_known_object(spark, tmp_path, monkeypatch):
    from feedyard.plans.extract import Extract, run_extract
    d = str(tmp_path / "in")
    for i in range(5):
        write_object(d, f"{i}.csv", "ID,DATA\n" + "1,a\n" * 10)
    extract = Extract(d + "/*.csv", str(tmp_path / "out"), row_cap=15, inventory=str(tmp_path / "seen"))
    assert run_extract(spark, extract).rows_written == 15
    examined, inventory = [], LandingScan.inventory
    monkeypatch.setattr(LandingScan, "inventory", lambda self: examined.extend(self.listed) or inventory(self))
    assert run_extract(spark, extract).rows_written == 15
    assert examined == []
    write_object(d, "new.csv", "ID,DATA\n" + "2,b\n" * 20)
    assert run_extract(spark, extract).rows_written == 15
    assert [os.path.basename(p) for p in examined] == ["new.csv"]


def test_incremental_inventory_only_reads_new_objects(spark, tmp_path):
    from feedyard.sources.landing import incremental_scan
    d = str(tmp_path / "store")
    table = str(tmp_path / "inventory")
    write_object(d, "a.csv", "ID,DATA\n1,a\n")
    write_object(d, "b.csv", "DATA,ID\nb,2\n", crlf=True)
    first = incremental_scan(spark, os.path.join(d, "*.csv"), table)
    assert sorted(tuple(r) for r in first.records(["ID", "DATA"]).select("ID", "DATA").collect()) == [
        ("1", "a"), ("2", "b")]
    write_object(d, "c.csv", "ID,DATA\n3,c\n")
    second = incremental_scan(spark, os.path.join(d, "*.csv"), table)
    assert sorted(tuple(r) for r in second.records(["ID", "DATA"]).select("ID", "DATA").collect()) == [
        ("1", "a"), ("2", "b"), ("3", "c")]
    assert spark.read.parquet(table).count() == 3
    assert {o.line_sep for o in second.objects()} == {"\n", "\r\n"}


def test_incremental_inventory_sees_replaced_objects(spark, tmp_path):
    import time

    from feedyard.sources.landing import incremental_scan
    d = str(tmp_path / "store")
    table = str(tmp_path / "inventory")
    write_object(d, "a.csv", "ID,DATA\n1,a\n")
    incremental_scan(spark, os.path.join(d, "*.csv"), table).objects()
    time.sleep(1.1)
    write_object(d, "a.csv", "DATA,ID\nz,9\n")
    again = incremental_scan(spark, os.path.join(d, "*.csv"), table)
    assert [tuple(r) for r in again.records(["ID", "DATA"]).select("ID", "DATA").collect()] == [("9", "z")]


def test_objects_of_every_size_read_alike(spark, tmp_path):
    """A quote inside an unquoted field is text, however large the object is."""
    path = write_object(str(tmp_path), "a.csv", 'ID,DATA\n1,5" pipe\n2,elbow\n3,"two\nlines"\n4,valve\n')
    seen = LandingScan(spark, path)
    large = LandingScan(spark, path, known=[replace(o, size=1 << 40) for o in seen.objects()])
    expected = [("1", '5" pipe'), ("2", "elbow"), ("3", "two\nlines"), ("4", "valve")]
    for scan in (seen, large):
        assert sorted((r.ID, r.DATA) for r in scan.records(["ID", "DATA"]).collect()) == expected
        assert scan.all_records(field_counts=False).count() == 4

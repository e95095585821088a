"""The engine's default CSV dialect, as a bare headed read does it (the service's
historical behaviour), and the header check that stops silent column swaps."""

import os

import pytest
from landing_files import write_object

from feedyard.sources.csv import read_csv


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_default_read_fields(spark, tmp_path):
    path = write_object(str(tmp_path), "a.csv",
                        'k,v\n007, a \n2,\n3,""\n4\n5,x,y\n6,"a,b"\n8,"a\\"b"\n')
    got = dict(rows(read_csv(spark, path)))
    assert got == {"007": " a ", "2": None, "3": None, "4": None, "5": "x", "6": "a,b", "8": 'a"b'}


def test_default_read_splits_quoted_line_breaks(spark, tmp_path):
    path = write_object(str(tmp_path), "a.csv", 'k,v\n9,"l1\nl2"\n')
    assert len(rows(read_csv(spark, path))) == 2


def test_glob_matches_by_position_unless_checked(spark, tmp_path):
    d = str(tmp_path)
    write_object(d, "a.csv", "k,v\n1,one\n3,three\n")
    write_object(d, "b.csv", "v,k\ntwo,2\n")
    got = rows(read_csv(spark, os.path.join(d, "*.csv")))
    assert ("two", "2") in got
    with pytest.raises(Exception):
        read_csv(spark, os.path.join(d, "*.csv"), schema="k string, v string", check_header=True).collect()


def test_missing_path_fails(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_csv(spark, str(tmp_path / "none.csv"), skip_vanished=True)


def test_count_without_columns_counts_every_line(spark, tmp_path):
    path = write_object(str(tmp_path), "a.csv", "k,v\n1,a\n2\n3,b,c\n")
    assert read_csv(spark, path).count() == 3

"""Jobs over the service's tables, compared with statements of their expected results run by DuckDB."""

import math
import os
from collections import Counter

import duckdb
import pytest

from feedyard.plans import deliveries, people, roundtrip

TABLES = ["feed_files", "feed_rows", "people", "extract_requests"]


def duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def same_rows(sdf, sql, folder):
    got = Counter(tuple(norm(x) for x in r) for r in sdf.collect())
    res = duck(folder).execute(sql)
    want = Counter(tuple(norm(x) for x in r) for r in res.fetchall())
    assert [c.lower() for c in sdf.columns] == [d[0].lower() for d in res.description]
    assert got == want


def test_redelivery_changes_found_at_larger_scale(spark, data_dir):
    path = os.path.join(data_dir, "sf0.1")
    df = deliveries.redelivery_changes(spark, path)
    same_rows(df, deliveries.REDELIVERY_CHANGES_SQL, path)
    assert df.count() > 0


def test_default_roundtrip_reads_back_text(spark, sf001):
    df = roundtrip.default_dialect_roundtrip(spark, sf001)
    assert df.columns == roundtrip.RECORD_COLUMNS
    assert all(t == "string" for _, t in df.dtypes)
    assert df.count() >= 13895

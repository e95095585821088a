"""Intermediate tables, and the sketches by which sets are told apart."""

import glob
import tempfile
import time

import numpy as np
from pyspark.sql import functions as F

from feedyard.llm.batches import mix
from feedyard.llm.sketches import may_be_similar, sketches
from feedyard.llm.storage import CLEANUP, stored


def test_a_stored_table_leaves_no_shuffle_files(spark):
    folder = spark.conf.get("spark.local.dir", tempfile.gettempdir())
    files = lambda: set(glob.glob(f"{folder}/**/shuffle_*", recursive=True))
    earlier, setting = files(), spark.conf.get(CLEANUP)
    table = stored(spark.range(10_000).groupBy((F.col("id") % 100).alias("key")).count(), "counts")
    for _ in range(50):
        if not files() - earlier:
            break
        time.sleep(0.2)
    assert not files() - earlier
    assert table.count() == 100 and spark.conf.get(CLEANUP) == setting


def test_sketches_tell_sets_apart_and_keep_similar_ones(spark):
    members = lambda start, stop: np.sort(mix(np.arange(start, stop, dtype=np.uint64)))
    # Pairs of sets, the hundredths of their union in common, and if 90 of them are possible.
    pairs = [((0, 1600), (120, 1720), 86, False), ((0, 1600), (60, 1660), 93, True), ((0, 250), (0, 262), 95, True), ((0, 250), (60, 322), 59, False),
             ((0, 5000), (1000, 6000), 67, False), ((0, 3), (0, 3), 100, True)]
    rows = []
    for low, high, _, _ in pairs:
        sets = [members(*low), members(*high)]
        rows.append([[len(s) for s in sets], sketches(np.concatenate(sets), np.cumsum([0, *map(len, sets)])).to_pylist()])
    made = spark.createDataFrame(rows, "size array<long>, sketch array<array<long>>").coalesce(1)
    of = lambda side: lambda name: F.col(name)[side]
    assert [row[0] for row in made.select(may_be_similar(of(0), of(1), 90)).collect()] == [pair[3] for pair in pairs]

"""What changed between two extracts, and the newest record of every ID."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def extract_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows whose number differs between two tables, with copies_before and copies_after.

    Order doesn't matter, and nulls are equal. Both tables are counted in one aggregate, partly within
    each task, so a row that is repeated very often costs no more than others.
    """
    columns = before.columns
    counted = (before.select(*columns, F.lit(1).alias("_before"), F.lit(0).alias("_after"))
               .unionByName(after.select(*columns, F.lit(0).alias("_before"), F.lit(1).alias("_after"))))
    return (counted.groupBy(*columns).agg(F.sum("_before").alias("copies_before"), F.sum("_after").alias("copies_after"))
            .where("copies_before != copies_after"))


def apply_delta(copy: DataFrame, delta: DataFrame) -> DataFrame:
    """A consumer's copy of an extract, brought up to date with what :func:`extract_delta` returned.

    Fails if the copy doesn't hold a listed row as often as the delta says, since it is then a copy of
    another extract.
    """
    columns = copy.columns
    same = reduce(lambda a, b: a & b, [copy[name].eqNullSafe(delta[name]) for name in columns])
    untouched = copy.join(delta, same, "left_anti")
    counts = copy.groupBy(*columns).agg(F.count("*").alias("_held"))
    same = reduce(lambda a, b: a & b, [counts[name].eqNullSafe(delta[name]) for name in columns])
    held = F.coalesce("_held", F.lit(0))
    checked = delta.join(counts, same, "left").select(*[delta[name] for name in columns], F.when(
        held == F.col("copies_before"), F.col("copies_after")).otherwise(F.raise_error(F.lit("the delta belongs to another extract"))).alias("_copies"))
    added = checked.where("_copies > 0").select(*columns, F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*columns)
    return untouched.unionByName(added)


def latest_records(records: DataFrame, uploads: DataFrame) -> DataFrame:
    """The newest record of each feed and ID: feed, ID, DATA, path, line_no, records.

    ``records`` has path, line_no, ID and DATA; ``uploads`` has one row per path with feed, arrived_at
    and file_id. The newest record is the one that arrived last, of equals the one with the largest
    file_id, then line_no. ``records`` counts all records with the feed and ID. Records without an ID
    are left out. Every task keeps one record per ID before the shuffle, so a frequent ID gathers nowhere.
    """
    dated = records.where("ID is not null").join(uploads.select("path", "feed", "arrived_at", "file_id"), "path")
    newest = F.max_by(F.struct("DATA", "path", "line_no"), F.struct("arrived_at", "file_id", "line_no"))
    return dated.groupBy("feed", "ID").agg(newest.alias("newest"), F.count("*").alias("records")).select("feed", "ID", "newest.*", "records")

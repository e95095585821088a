"""Delivery-log reports over the upload log (``feed_files``) and record lines (``feed_rows``).

A path can be uploaded more than once; the upload with the largest ``arrived_at``
(then largest ``file_id``) is current and replaces every line of earlier uploads.

Scale notes: the upload log has one row per upload and is small next to the record
lines. Record lines are only ever aggregated per upload (partial aggregation, so a
hot upload collapses inside each task) or joined to a set of uploads that is either
broadcast after a size check or shuffled with adaptive skew splitting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.operators.zone import local_time_text, utc_time
from feedyard.plans.tables import join_small, load

# Header layouts each feed is expected to deliver, character for character.
EXPECTED_LAYOUT = {
    "id_data": "ID,DATA",
    "employees": "ID,DATA,NAME,AGE,GENDER",
}
# Columns a header must name exactly once (exact case) for its feed to be usable.
REQUIRED_COLUMNS = {
    "id_data": ["ID", "DATA"],
    "employees": ["ID", "DATA", "NAME", "AGE", "GENDER"],
}


# Statements of the expected results (DuckDB, over views named after the tables).
_CURRENT_SQL = """
  SELECT * FROM feed_files
  QUALIFY row_number() OVER (PARTITION BY path ORDER BY arrived_at DESC, file_id DESC) = 1"""

LATE_ARRIVALS_SQL = """
SELECT file_id, path, batch_date, arrived_at, days_late FROM (
  SELECT *, CAST(date_diff('day', batch_date, CAST(timezone('UTC', arrived_at) AS DATE)) - 1 AS INTEGER) AS days_late
  FROM feed_files) WHERE days_late >= 1"""

FILE_ROW_COUNTS_SQL = """
SELECT f.file_id, f.path, f.arrived_at, count(r.file_id) AS records
FROM feed_files f LEFT JOIN feed_rows r USING (file_id)
GROUP BY f.file_id, f.path, f.arrived_at"""

LATEST_DELIVERY_SNAPSHOT_SQL = f"""
WITH cur AS ({_CURRENT_SQL})
SELECT cur.path, r.line_no, r.file_id, r.ID, r.DATA FROM feed_rows r JOIN cur USING (file_id)"""

REDELIVERY_CHANGES_SQL = """
WITH pairs AS (
  SELECT path, lag(file_id) OVER (PARTITION BY path ORDER BY arrived_at, file_id) AS old_file_id,
         file_id AS new_file_id
  FROM feed_files),
p AS (SELECT * FROM pairs WHERE old_file_id IS NOT NULL),
o AS (SELECT p.*, r.line_no, r.ID AS old_id, r.DATA AS old_data FROM p JOIN feed_rows r ON r.file_id = p.old_file_id),
n AS (SELECT p.*, r.line_no, r.ID AS new_id, r.DATA AS new_data FROM p JOIN feed_rows r ON r.file_id = p.new_file_id)
SELECT coalesce(o.path, n.path) AS path, coalesce(o.line_no, n.line_no) AS line_no,
       coalesce(o.old_file_id, n.old_file_id) AS old_file_id, coalesce(o.new_file_id, n.new_file_id) AS new_file_id,
       CASE WHEN o.line_no IS NULL THEN 'added' WHEN n.line_no IS NULL THEN 'removed' ELSE 'changed' END AS change,
       o.old_data, n.new_data
FROM o FULL OUTER JOIN n ON o.new_file_id = n.new_file_id AND o.line_no = n.line_no
WHERE o.line_no IS NULL OR n.line_no IS NULL
   OR o.old_id IS DISTINCT FROM n.new_id OR o.old_data IS DISTINCT FROM n.new_data"""


def _once_sql(name: str) -> str:
    return f"len(list_filter(string_split(header, ','), lambda x: x = '{name}')) = 1"


HEADER_VALIDATION_SQL = f"""
WITH cur AS ({_CURRENT_SQL})
SELECT path, feed, header,
  CASE feed
    WHEN 'id_data' THEN {_once_sql('ID')} AND {_once_sql('DATA')}
    WHEN 'employees' THEN {_once_sql('ID')} AND {_once_sql('DATA')} AND {_once_sql('NAME')}
                          AND {_once_sql('AGE')} AND {_once_sql('GENDER')}
  END AS usable,
  CASE feed WHEN 'id_data' THEN header = 'ID,DATA'
            WHEN 'employees' THEN header = 'ID,DATA,NAME,AGE,GENDER' END AS exact_layout
FROM cur"""

HEADER_CHANGES_SQL = """
SELECT path, file_id, previous_file_id, previous_header, header, arrived_at FROM (
  SELECT path, file_id, header, arrived_at,
         lag(file_id) OVER (PARTITION BY path ORDER BY arrived_at, file_id) AS previous_file_id,
         lag(header) OVER (PARTITION BY path ORDER BY arrived_at, file_id) AS previous_header
  FROM feed_files)
WHERE previous_file_id IS NOT NULL AND previous_header <> header"""

ZONED_ARRIVAL_EXPORT_SQL = """
SELECT file_id, strftime(timezone('Asia/Tokyo', arrived_at), '%Y-%m-%d %H:%M:%S.%f') AS local_ts
FROM feed_files"""


def latest_uploads(feed_files: DataFrame) -> DataFrame:
    """The current upload of every path.

    An aggregate rather than a window: each task keeps only its newest upload per
    path before the shuffle, so a path uploaded very often costs no more than others.
    """
    cols = [c for c in feed_files.columns if c != "path"]
    newest = F.max_by(F.struct(*cols), F.struct("arrived_at", "file_id")).alias("_latest")
    return feed_files.groupBy("path").agg(newest).select("path", "_latest.*").select(*feed_files.columns)


def utc_date(spark: SparkSession, ts: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    return F.to_date(utc_time(ts))


# -- upload log -----------------------------------------------------------------------

def uploads_late(spark: SparkSession, feed_files: DataFrame, min_days: int = 1) -> DataFrame:
    """Uploads that arrived ``min_days`` or more days after the day following their
    business day (``days_late`` = UTC arrival date - batch_date - 1)."""
    days_late = (F.datediff(utc_date(spark, F.col("arrived_at")), F.col("batch_date")) - 1).cast("int")
    return (feed_files.select("file_id", "path", "batch_date", "arrived_at", days_late.alias("days_late"))
            .where(F.col("days_late") >= min_days))


def header_checks(uploads: DataFrame) -> DataFrame:
    """Classify each upload's header against its feed: ``usable`` when every required
    column appears exactly once in exact case, ``exact_layout`` when the header is the
    expected layout character for character."""
    names = F.split(F.col("header"), ",", -1)

    def once(name: str) -> Column:
        return F.size(F.filter(names, lambda x: x == name)) == 1

    usable = F.lit(None).cast("boolean")
    exact = F.lit(None).cast("boolean")
    for feed in sorted(REQUIRED_COLUMNS):
        cond = F.lit(True)
        for col in REQUIRED_COLUMNS[feed]:
            cond = cond & once(col)
        usable = F.when(F.col("feed") == feed, cond).otherwise(usable)
        exact = F.when(F.col("feed") == feed, F.col("header") == EXPECTED_LAYOUT[feed]).otherwise(exact)
    return uploads.select("path", "feed", "header", usable.alias("usable"), exact.alias("exact_layout"))


def header_drift(feed_files: DataFrame) -> DataFrame:
    """Uploads whose header differs from the previous upload of the same path (by
    arrival, then id): a layout change at the source."""
    w = Window.partitionBy("path").orderBy("arrived_at", "file_id")
    return (feed_files.select("path", "file_id", "header", "arrived_at",
                              F.lag("file_id").over(w).alias("previous_file_id"),
                              F.lag("header").over(w).alias("previous_header"))
            .where(F.col("previous_file_id").isNotNull() & (F.col("previous_header") != F.col("header")))
            .select("path", "file_id", "previous_file_id", "previous_header", "header", "arrived_at"))


def arrival_times(spark: SparkSession, feed_files: DataFrame, zone: str) -> DataFrame:
    """Upload instants as wall-clock text in ``zone`` (microseconds kept)."""
    return feed_files.select("file_id", local_time_text(spark, "arrived_at", zone).alias("local_ts"))


# -- record lines ---------------------------------------------------------------------

def lines_per_upload(feed_files: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Record lines per upload, 0 for an upload with a header only."""
    counts = feed_rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("records"))
    return (feed_files.select("file_id", "path", "arrived_at")
            .join(counts, "file_id", "left")
            .select("file_id", "path", "arrived_at", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))


def merge_uploads(feed_rows: DataFrame, uploads: DataFrame, snapshot: DataFrame | None = None) -> DataFrame:
    """Upsert ``uploads`` into a snapshot of the landing store, by path.

    The snapshot holds one upload per path (columns path, line_no, file_id, ID, DATA,
    arrived_at). An upload replaces a path's lines when it is newer (larger
    ``arrived_at``, then ``file_id``) than what the snapshot holds for that path.
    Applying uploads one batch at a time in any grouping gives the same snapshot as
    merging them all at once.
    """
    newest = latest_uploads(uploads.select("file_id", "path", "arrived_at"))
    if snapshot is not None:
        held = snapshot.select("path", F.col("file_id").alias("held_id"),
                               F.col("arrived_at").alias("held_at")).dropDuplicates(["path"])
        newer = (newest.join(held, "path", "left")
                 .where(F.col("held_id").isNull()
                        | (F.col("arrived_at") > F.col("held_at"))
                        | ((F.col("arrived_at") == F.col("held_at")) & (F.col("file_id") > F.col("held_id"))))
                 .select("file_id", "path", "arrived_at"))
    else:
        newer = newest
    lines = join_small(feed_rows.select("file_id", "line_no", "ID", "DATA"), newer, "file_id")
    lines = lines.select("path", "line_no", "file_id", "ID", "DATA", "arrived_at")
    if snapshot is None:
        return lines
    kept = snapshot.join(newer.select("path"), "path", "left_anti")
    return kept.unionByName(lines)


def upsert_snapshot(spark: SparkSession, table: str, feed_rows: DataFrame, uploads: DataFrame) -> int:
    """Apply a batch of uploads to the snapshot table stored at ``table`` and return the
    new version number.

    The table keeps each version as a partition (``version=N``); a new version is
    written next to the one it is built from, never over it, so the table is never
    read and overwritten at once, and each version cuts the lineage of the last.
    """
    try:
        versions = spark.read.parquet(table).select("version").distinct().collect()
        latest = max(r.version for r in versions)
    except Exception as err:  # no table yet: start from an empty snapshot
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
        latest = None
    current = None
    if latest is not None:
        current = spark.read.parquet(table).where(F.col("version") == latest).drop("version")
    merged = merge_uploads(feed_rows, uploads, current)
    version = 0 if latest is None else latest + 1
    (merged.withColumn("version", F.lit(version))
     .write.mode("append").partitionBy("version").parquet(table))
    return version


def snapshot_version(spark: SparkSession, table: str, version: int) -> DataFrame:
    """One version of a snapshot table written by :func:`upsert_snapshot`."""
    return spark.read.parquet(table).where(F.col("version") == version).drop("version")


def redeliveries(feed_files: DataFrame, feed_rows: DataFrame) -> DataFrame:
    """Lines whose ID or DATA differ between consecutive uploads of a path.

    Uploads of a path are ordered by arrival (then id); each consecutive pair is
    compared line by line (matched by ``line_no``), null-safely. The record lines are
    scanned once: each line of an upload in some pair is tagged with its role (old or
    new side of that pair) by a size-checked broadcast join, and one aggregation per
    (pair, line) brings both sides together. Keys are single lines, so no key is hot.
    """
    w = Window.partitionBy("path").orderBy("arrived_at", "file_id")
    pairs = (feed_files.select("path", "file_id", "arrived_at")
             .withColumn("old_file_id", F.lag("file_id").over(w))
             .where(F.col("old_file_id").isNotNull())
             .select("path", "old_file_id", F.col("file_id").alias("new_file_id")))
    roles = (pairs.select(F.col("old_file_id").alias("file_id"), "path", "old_file_id", "new_file_id",
                          F.lit(True).alias("is_old"))
             .unionByName(pairs.select(F.col("new_file_id").alias("file_id"), "path", "old_file_id",
                                       "new_file_id", F.lit(False).alias("is_old"))))
    tagged = join_small(feed_rows.select("file_id", "line_no", "ID", "DATA"), roles, "file_id")
    # At most two entries per key (one per side): a hash aggregate of short lists.
    sides = (tagged.groupBy("path", "old_file_id", "new_file_id", "line_no")
             .agg(F.collect_list(F.struct("is_old", "ID", "DATA")).alias("sides")))
    both = sides.select("path", "old_file_id", "new_file_id", "line_no",
                        F.try_element_at(F.filter("sides", lambda x: x["is_old"]), F.lit(1)).alias("old"),
                        F.try_element_at(F.filter("sides", lambda x: ~x["is_old"]), F.lit(1)).alias("new"))
    change = (F.when(F.col("old").isNull(), "added")
              .when(F.col("new").isNull(), "removed")
              .otherwise("changed"))
    differs = ~(F.col("old.ID").eqNullSafe(F.col("new.ID")) & F.col("old.DATA").eqNullSafe(F.col("new.DATA")))
    return (both.where(F.col("old").isNull() | F.col("new").isNull() | differs)
            .select("path", "line_no", "old_file_id", "new_file_id", change.alias("change"),
                    F.col("old.DATA").alias("old_data"), F.col("new.DATA").alias("new_data")))


# -- jobs over a folder of tables ------------------------------------------------------

def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads that arrived more than one day after their business day."""
    return uploads_late(spark, load(spark, tables_dir, "feed_files"))


def file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record lines per upload (every upload, superseded ones included)."""
    return lines_per_upload(load(spark, tables_dir, "feed_files"), load(spark, tables_dir, "feed_rows"))


def latest_delivery_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current state of the landing store: each path's lines from its latest upload."""
    snap = merge_uploads(load(spark, tables_dir, "feed_rows"), load(spark, tables_dir, "feed_files"))
    return snap.select("path", "line_no", "file_id", "ID", "DATA")


def redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that changed, appeared or disappeared between consecutive uploads of a path."""
    return redeliveries(load(spark, tables_dir, "feed_files"), load(spark, tables_dir, "feed_rows"))


def header_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current object's header classified against its feed's expected layout."""
    return header_checks(latest_uploads(load(spark, tables_dir, "feed_files")))


def header_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uploads whose header changed from the previous upload of the same path."""
    return header_drift(load(spark, tables_dir, "feed_files"))


def zoned_arrival_export(spark: SparkSession, tables_dir: str, zone: str = "Asia/Tokyo") -> DataFrame:
    """Upload times as local wall-clock text in ``zone``."""
    return arrival_times(spark, load(spark, tables_dir, "feed_files"), zone)


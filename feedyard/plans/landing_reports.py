"""Reports over the objects currently in the landing store.

All of them start from one :class:`LandingScan`: one inventory, one CSV scan per header
layout. Counts are partial aggregates per object or folder, so a huge object collapses
inside its own task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.locations import landing_parts
from feedyard.plans.batch import run_extracts
from feedyard.plans.extract import DEFAULT_CAP, Extract
from feedyard.sources.landing import LandingScan

ID_DATA = ["ID", "DATA"]


def _objects_frame(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.createDataFrame([(p,) for p in paths], "path string")


def duplicate_pairs(scan: LandingScan) -> DataFrame:
    """(ID, DATA) pairs on two or more record lines of one object; nulls compare equal."""
    return (scan.records(ID_DATA).groupBy("path", "ID", "DATA")
            .agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"))


def null_profile(spark: SparkSession, scan: LandingScan) -> DataFrame:
    """Per feed and business day: records, and those whose ID or DATA read as null."""
    counts = (scan.records(ID_DATA)
              .groupBy("path")
              .agg(F.count(F.lit(1)).alias("records"),
                   F.count(F.when(F.col("ID").isNull(), 1)).alias("null_id"),
                   F.count(F.when(F.col("DATA").isNull(), 1)).alias("null_data")))
    objects = _objects_frame(scan.spark, [o.path for o in scan.usable_objects(ID_DATA)])
    per_object = objects.join(counts, "path", "left").fillna(0, ["records", "null_id", "null_data"])
    feed, day = landing_parts(F.col("path"))
    return (per_object.groupBy(feed.alias("feed"), day.alias("batch_date"))
            .agg(F.sum("records").cast("bigint").alias("records"),
                 F.sum("null_id").cast("bigint").alias("null_id"),
                 F.sum("null_data").cast("bigint").alias("null_data")))


QUARANTINE = "path string, line_no bigint, n_extra int, line string, quarantined boolean"


def extra_field_quarantine(scan: LandingScan, target: str) -> DataFrame:
    """Set lines aside that carry more fields than their header names; returns them.

    One scan writes all lines, with their text, as a parquet table at ``target``. Its folders
    ``quarantined=true`` and ``quarantined=false`` keep those lines apart from the clean ones.
    """
    lines = scan.all_records(field_counts=True, line_numbers=True, texts=True)
    extra = (F.col("n_fields") - F.col("n_names")).cast("int")
    (lines.select("path", "line_no", extra.alias("n_extra"), "line", (extra > 0).alias("quarantined"))
     .write.mode("overwrite").partitionBy("quarantined").parquet(target))
    return scan.spark.read.schema(QUARANTINE).parquet(target).where("quarantined").drop("quarantined")


def daily_extract_counts(spark: SparkSession, scan: LandingScan, target_root: str,
                         cap: int = DEFAULT_CAP, max_workers: int = 4) -> DataFrame:
    """Extract every feed/day folder with the cap into its own target under
    ``target_root`` and report objects, source rows and written rows per folder.

    Source rows come from one aggregate over the whole scan; each folder's extract
    reuses the scan's inventory, and the extracts run concurrently.
    """
    usable = {o.path for o in scan.usable_objects(ID_DATA)}
    folders: dict[str, list] = {}
    for obj in scan.objects():
        folders.setdefault(obj.path.rsplit("/", 1)[0], []).append(obj)
    folder_of = F.regexp_replace(F.col("path"), "/[^/]*$", "")
    per_folder = {r.folder: r.n for r in scan.records(ID_DATA).groupBy(folder_of.alias("folder"))
                  .agg(F.count(F.lit(1)).alias("n")).collect()}
    names = sorted(folders)
    extracts, scans = [], []
    for folder in names:
        feed, day = folder.rsplit("/", 2)[-2:]
        extracts.append(Extract(source=f"{folder}/*.csv", target=f"{target_root.rstrip('/')}/{feed}/{day}",
                                row_cap=cap, parts=1, name=f"{feed}-{day}"))
        scans.append(scan.subset([o.path for o in folders[folder]]))
    results = run_extracts(spark, extracts, max_workers=max_workers, scans=scans, allow_empty=True)
    rows = []
    for folder, res in zip(names, results):
        if res.status != "written":
            raise RuntimeError(f"{res.name}: {res.error}")
        feed, day = folder.rsplit("/", 2)[-2:]
        kept = [o for o in folders[folder] if o.path in usable]
        rows.append((feed, day, len(kept), per_folder.get(folder, 0), res.rows_written))
    return (spark.createDataFrame(rows, "feed string, day string, objects bigint, source_rows bigint, "
                                        "written_rows bigint")
            .select("feed", F.to_date("day").alias("batch_date"), "objects", "source_rows", "written_rows"))


def _object_rows(scan: LandingScan) -> DataFrame:
    rows = [(o.path, o.header, o.line_sep == "\r\n", o.size) for o in scan.objects()]
    return scan.spark.createDataFrame(rows, "path string, header string, crlf boolean, size bigint")


def object_inventory(scan: LandingScan) -> DataFrame:
    """One row per object as read from the store: header, CRLF line ends, size in bytes
    and record lines. Reconciles the store with the upload log. (A UTF-8 byte order
    mark is removed by the reader before the header is seen, so it is not reported.)"""
    counts = scan.all_records(field_counts=False).groupBy("path").agg(F.count(F.lit(1)).alias("records"))
    objects = _object_rows(scan)
    # Both sides hold one row per object; adaptive execution picks the join.
    return (objects.join(counts, "path", "left")
            .select("path", "header", "crlf", "size",
                    F.coalesce("records", F.lit(0)).cast("bigint").alias("records")))


def header_layouts(scan: LandingScan) -> DataFrame:
    """Per feed and header layout: how many current objects use it and their record
    lines. A new layout appearing here is header drift upstream."""
    feed, _ = landing_parts(F.col("path"))
    return (object_inventory(scan).groupBy(feed.alias("feed"), "header")
            .agg(F.count(F.lit(1)).alias("objects"), F.sum("records").cast("bigint").alias("records")))

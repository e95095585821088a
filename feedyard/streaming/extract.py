"""Extracting landing objects continuously, as they arrive.

A Structured Streaming file source watches the landing folder and hands every new
object path to a micro-batch exactly once; the paths seen so far are kept in the
query's checkpoint. Only the paths are streamed (``binaryFile`` without its content
column reads no bytes). Each micro-batch then reads its new objects with
:class:`LandingScan` (header matched by name, declared positional schema, header
lines skipped) and writes its output to a folder named after the batch id, replacing
it. A batch replayed after a stop rewrites the same folder, so a restart from the
checkpoint neither loses nor repeats rows, whatever the batch boundaries.

An object re-uploaded under a path already seen is not read again: a stream extract
holds the first content of every path. To refresh a snapshot after re-uploads, run the
batch extract again.
"""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.functions.globs import glob_regex
from feedyard.functions.locations import landing_parts
from feedyard.functions.text import strict_long
from feedyard.sinks.csv import write_csv
from feedyard.sources.csv import LOSSLESS
from feedyard.session import job_session
from feedyard.sources.landing import LandingScan

log = logging.getLogger(__name__)

# Objects may arrive with any modification time, and a path once read must stay known. Spark's
# default of seven days would skip the older ones and read forgotten paths again.
MAX_FILE_AGE = "36500d"
ARRIVAL_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _watch(reader, source: str, path: str) -> DataFrame:
    """Stream the objects matching ``source``; ``path`` is the column that names a row's object.

    Every trigger lists the source anew. Spark looks at each match of a pattern by itself, so for
    plain patterns of file names (``folder/*/*.csv``) it gets the folders, which take one listing each.
    """
    pattern = re.sub(r"^[A-Za-z0-9+.-]+:(//[^/]*)?", "", source)
    folder, _, name = source.rpartition("/")
    if not re.fullmatch(r"([\w=-][\w.=-]*|\*|/(?![/.]))*/[\w-]*\*[\w*-]*\.[\w.-]+", pattern, re.ASCII):
        return reader.load(source)
    # The folder's pattern may also match a file, which isn't one of ``source``.
    return reader.option("pathGlobFilter", name).load(folder).where(F.col(path).rlike(glob_regex(pattern)[1:]))


def arrivals(spark: SparkSession, source: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the paths of new objects matching ``source`` (a folder or glob), and their length."""
    reader = spark.readStream.format("binaryFile").schema(ARRIVAL_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _watch(reader, source, "path").select("path", "length")


@dataclass
class StreamRun:
    """Where a stream keeps its progress and its per-batch outputs."""

    source: str
    checkpoint: str
    # Objects per micro-batch: bounds the paths a batch lists and the scan it plans.
    max_files_per_trigger: int | None = 10_000


def _start(spark: SparkSession, run: StreamRun, handle, available_now: bool = True,
           processing_time: str | None = None):
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        paths = {r.path for r in batch.select("path").collect()}
        if not paths:
            return
        handle(LandingScan(spark, sorted(paths)), batch_id)

    spark = job_session(spark)
    writer = (arrivals(spark, run.source, max_files_per_trigger=run.max_files_per_trigger)
              .writeStream.foreachBatch(on_batch)
              .option("checkpointLocation", f"{run.checkpoint.rstrip('/')}/progress"))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=available_now)
    return writer.start()


def _batch_dir(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:08d}"


# -- extract ------------------------------------------------------------------------

def stream_extract(spark: SparkSession, run: StreamRun, target: str, *, columns=("ID", "DATA"),
                   row_cap: int | None = None, report: str | None = None,
                   processing_time: str | None = None):
    """Start a stream that writes each batch's records (``columns``, optionally capped
    per batch) as gzip CSV parts with headers under ``target/batch=<id>``.

    Objects whose header cannot supply ``columns`` are written to ``report`` (default
    ``<checkpoint>/unusable``). Returns the running query; with the default trigger it
    stops by itself once every object present has been processed.
    """
    cols = list(columns)
    report = report or f"{run.checkpoint.rstrip('/')}/unusable"

    def handle(scan: LandingScan, batch_id: int) -> None:
        if row_cap is None:
            records = scan.records(cols).select(*cols)
        else:
            # Any row_cap records of the batch: only as many objects are read as needed.
            records = scan.first_records(cols, row_cap).select(*cols)
        write_csv(records, _batch_dir(target, batch_id), parts=1 if row_cap else None,
                  shuffle=row_cap is None)
        bad = scan.unusable(cols)
        for path, header, why in bad:
            log.warning("stream batch %s: skipped %s (%s; header %r)", batch_id, path, why, header)
        if bad:
            write_csv(scan.spark.createDataFrame(bad, "path string, header string, reason string"),
                      _batch_dir(report, batch_id), parts=1, shuffle=False)

    return _start(spark, run, handle, processing_time=processing_time)


def read_stream_output(spark: SparkSession, target: str, schema: str) -> DataFrame:
    """Everything a stream wrote under ``target``, all batches together."""
    return (spark.read.options(**LOSSLESS.read).option("header", "true")
            .option("recursiveFileLookup", "true").schema(schema).csv(target))


# -- running counts --------------------------------------------------------------------

def _write_partial(df: DataFrame, root: str, batch_id: int) -> None:
    """Per-batch partial result, replaced whole when the batch is replayed."""
    df.write.mode("overwrite").parquet(_batch_dir(root, batch_id))


def stream_record_counts(spark: SparkSession, run: StreamRun, processing_time: str | None = None,
                         state_partitions: int = 4):
    """Start a stream that keeps, per feed and business day, the number of arrived
    objects and their record lines, as a stateful streaming aggregation.

    Two file streams watch the same objects: Spark's CSV source yields every record of
    an arriving object (header line included, quoted line breaks inside records), and
    the path stream yields one row per arriving object. Their union is aggregated per
    feed and day; the running sums live in the query's state store (checkpoint), and
    each trigger rewrites the result table. Records are lines minus one header line per
    non-empty object. Line ends do not matter for counting, so no header pass is needed.

    Tasks pre-aggregate before the shuffle, so the state only ever receives a few sums
    per feed and day: ``state_partitions`` (fixed by the first run's checkpoint) can
    stay small whatever the volume of records.
    """
    spark = job_session(spark)
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    reader = (spark.readStream.format("csv").schema("_c0 string").option("maxFileAge", MAX_FILE_AGE)
              .option("header", "false").option("multiLine", "true").option("escape", '"')
              .option("maxFilesPerTrigger", str(run.max_files_per_trigger or 10_000)))
    lines = (_watch(reader, run.source, "_metadata.file_path")
             .select(F.col("_metadata.file_path").alias("path"), F.lit(1).alias("lines"),
                     F.lit(0).alias("objects"), F.lit(0).alias("nonempty")))
    objects = (arrivals(spark, run.source, max_files_per_trigger=run.max_files_per_trigger)
               .select("path", F.lit(0).alias("lines"), F.lit(1).alias("objects"),
                       (F.col("length") > 0).cast("int").alias("nonempty")))
    feed, day = landing_parts(F.col("path"))
    counts = (lines.unionByName(objects)
              .groupBy(feed.alias("feed"), day.alias("batch_date"))
              .agg(F.sum("lines").alias("lines"), F.sum("objects").alias("objects"),
                   F.sum("nonempty").alias("nonempty")))
    result = f"{run.checkpoint.rstrip('/')}/counts"

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(result)

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", f"{run.checkpoint.rstrip('/')}/progress"))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def record_counts(spark: SparkSession, run: StreamRun) -> DataFrame:
    """The running counts so far: feed, batch_date, objects, records."""
    state = spark.read.parquet(f"{run.checkpoint.rstrip('/')}/counts")
    return state.select("feed", "batch_date", F.col("objects").cast("bigint").alias("objects"),
                        (F.col("lines") - F.col("nonempty")).cast("bigint").alias("records"))


EMPLOYEE_COLUMNS = ["ID", "DATA", "NAME", "AGE", "GENDER"]


def stream_age_average(spark: SparkSession, run: StreamRun, processing_time: str | None = None):
    """Start a stream that keeps, per GENDER text, the count and sum of valid ages of
    arriving employee records; :func:`age_average` turns them into means."""
    partials = f"{run.checkpoint.rstrip('/')}/ages"

    def handle(scan: LandingScan, batch_id: int) -> None:
        age = strict_long("AGE")
        sums = (scan.records(EMPLOYEE_COLUMNS).groupBy("GENDER")
                .agg(F.count(age).alias("n_valid"), F.sum(age.cast("decimal(38,0)")).alias("age_sum")))
        _write_partial(sums, partials, batch_id)

    return _start(spark, run, handle, processing_time=processing_time)


def age_average(spark: SparkSession, run: StreamRun) -> DataFrame:
    """GENDER, n_valid, avg_age over every employee record that has arrived so far."""
    parts = spark.read.parquet(f"{run.checkpoint.rstrip('/')}/ages")
    total = parts.groupBy("GENDER").agg(F.sum("n_valid").cast("bigint").alias("n_valid"),
                                        F.sum("age_sum").alias("age_sum"))
    return total.select("GENDER", "n_valid",
                        F.when(F.col("n_valid") > 0, F.col("age_sum").cast("double") / F.col("n_valid"))
                        .alias("avg_age"))


def read_extract(spark: SparkSession, target: str, columns=("ID", "DATA")) -> DataFrame:
    return read_stream_output(spark, target, ", ".join(f"`{c}` string" for c in columns))


__all__ = ["StreamRun", "arrivals", "stream_extract", "read_extract", "stream_record_counts",
           "record_counts", "stream_age_average", "age_average"]

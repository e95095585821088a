"""Landing objects: headed CSV files whose headers differ from object to object.

Upstream systems upload CSV objects into a landing store. Each object carries its
own header, so the same feed can arrive with reordered, re-cased or widened headers,
with or without a byte order mark, with LF or CRLF line ends. Spark's CSV reader
matches every file of one read to a single schema by position, which would silently
swap columns between such objects. This module reads them correctly:

1. *Inventory.* One text scan over the matching objects finds each object's first
   line (its header), its line end, its size, its number of records and whether any line
   holds an odd number of quotes (a quoted line break). Only a tiny per-object aggregate leaves the tasks;
   the result has one row per object, like the file listing Spark keeps on the driver
   anyway. A trusted inventory (``known``) can replace this pass.
2. *Scan.* Objects that share a header layout and a line end are read together by
   Spark's CSV reader with the file's own line separator (so a quoted CRLF keeps its
   CR), ``"`` as the escape character (doubled quotes) and a positional text schema.
   Objects without quoted line breaks are read line by line, so Spark splits them
   across tasks; others are read whole (``multiLine``), one task per object. The
   requested columns are picked by header name, in exact case, per layout, and all
   layouts are unioned into one DataFrame. No shuffle is involved.

Objects whose header does not name every requested column exactly once are left
out and reported by :meth:`LandingScan.unusable`.
"""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from feedyard.functions.text import field_count
from feedyard.session import is_job_session, job_session

BOM = "\ufeff"
CORRUPT = "_corrupt_record"
COUNTED_TOGETHER = 8  # fewest objects that a job counts for a capped read
MOST_FIELDS = 20480  # surplus fields that a record may have beyond its header's names
csv.field_size_limit(2**31 - 1)  # a header's names may have any length


@dataclass(frozen=True)
class LandingObject:
    """One landing object as the inventory saw it."""

    path: str
    header: str          # header line without BOM and line end
    names: tuple         # header names, parsed as one CSV record
    line_sep: str        # "\n" or "\r\n"
    has_bom: bool        # a BOM still in the first line (the text reader drops UTF-8 ones)
    size: int = 0        # bytes
    line_safe: bool = False  # no quoted line break: may be read line by line, split
    records: int | None = None  # records that it has at least; None if they weren't counted
    expected: int = 0        # records that it probably has: exact unless a value goes over several line breaks


def parse_header(first_line: str) -> tuple[str, tuple, str, bool]:
    """Split an object's first line into (header text, names, line separator, BOM)."""
    line_sep = "\n"
    if first_line.endswith("\r"):
        first_line = first_line[:-1]
        line_sep = "\r\n"
    has_bom = first_line.startswith(BOM)
    if has_bom:
        first_line = first_line[len(BOM):]
    names = tuple(next(csv.reader(io.StringIO(first_line)), []))
    return first_line, names, line_sep, has_bom


def resolve(names: tuple, columns: list[str]) -> tuple[list[int] | None, str | None]:
    """Positions of ``columns`` in a header, compared in exact case.

    Returns (positions, None) when every column appears exactly once, else
    (None, reason) naming the first column that is missing or repeated.
    """
    positions = []
    for col in columns:
        hits = [i for i, n in enumerate(names) if n == col]
        if not hits:
            return None, f"unresolved column {col}"
        if len(hits) > 1:
            return None, f"repeated column {col}"
        positions.append(hits[0])
    return positions, None


def readable(path: str) -> str:
    """An object's path from a listing as readers take it: without URL escapes, and not as a glob."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", unquote(path))


class LandingScan:
    """The objects matching a path or glob, listed once when the scan is created.

    ``skip_vanished`` lets objects that disappear after listing drop out instead of
    failing the job. A source that matches nothing fails at creation
    (``PATH_NOT_FOUND``).
    """

    def __init__(self, spark: SparkSession, source: str | list[str], *, skip_vanished: bool = False,
                 known: list[LandingObject] | None = None):
        """``known`` gives the objects' headers and line ends from a trusted inventory
        (for example an upload log), which skips the inventory pass over the data."""
        self.spark = spark if is_job_session(spark) else job_session(spark)
        self.source = source
        self.skip_vanished = skip_vanished
        if known is not None:
            self._lines = None
            self.listed = sorted(o.path for o in known)
            self._objects = sorted(known, key=lambda o: o.path)
            return
        reader = self.spark.read.option("lineSep", "\n")
        if skip_vanished:
            reader = reader.option("ignoreMissingFiles", "true")
        # Creating the DataFrame lists the objects; the listing is kept by the plan.
        self._lines = reader.text(source)
        self.listed = sorted(self._lines.inputFiles())
        self._objects: list[LandingObject] | None = None

    def subset(self, paths: list[str]) -> "LandingScan":
        """The same scan restricted to ``paths``, reusing this scan's inventory."""
        keep = {_norm(p) for p in paths}
        sub = object.__new__(LandingScan)
        sub.spark, sub.source, sub.skip_vanished = self.spark, list(paths), self.skip_vanished
        sub._lines = None
        sub.listed = [p for p in self.listed if _norm(p) in keep]
        sub._objects = [o for o in self.objects() if _norm(o.path) in keep]
        return sub

    def in_session(self, spark: SparkSession) -> "LandingScan":
        """The same objects, to be read in another session."""
        other = self.subset(self.listed)
        other.spark = spark
        return other

    # -- inventory --------------------------------------------------------------------
    def inventory(self) -> DataFrame:
        """One row per non-empty object: path, first line (header with line end), size,
        how many text lines hold an odd number of quotes, and how many lines aren't blank."""
        lines = self._lines.select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.col("_metadata.file_size").alias("file_size"),
            "value",
        )
        # The first line is the smallest row id within the object's first block (that
        # block is read by one task, in order). A text line with an odd number of quotes
        # opens or closes a quoted line break.
        first = F.when(F.col("block_start") == 0, F.monotonically_increasing_id())
        odd = ((F.length("value") - F.length(F.translate("value", '"', ""))) % 2).cast("int")
        crlf = F.col("value").endswith("\r")
        filled = F.col("value").rlike(r"[^\x00-\x20]")
        # Spark sorts all lines to find a smallest text, unless another aggregate collects values.
        return (lines.withColumn("first", F.coalesce(first, F.lit(2 ** 63 - 1)))
                .groupBy("path")
                .agg(F.min_by("value", "first").alias("first_line"),
                     F.array_max(F.collect_set("file_size")).alias("size"),
                     F.sum(odd).alias("unbalanced"),
                     F.count_if(filled).alias("lines"),
                     F.count_if(filled & crlf).alias("crlf_lines")))

    @classmethod
    def covering(cls, scans: list["LandingScan"]) -> "LandingScan":
        """One scan of all objects of ``scans`` (which share a session), for :meth:`subset`.

        Every object is examined once, all in one job. The listings that ``scans`` have are used
        again, except for a source that shares only some of its objects with larger ones.
        """
        parts, seen = [], set()
        for scan in sorted(scans, key=lambda s: -len(s.listed)):
            new = [p for p in scan.listed if p not in seen]
            if new:
                parts.append(scan if len(new) == len(scan.listed) else cls(scan.spark, [readable(p) for p in new]))
                seen.update(new)
        out = cls(parts[0].spark, [s.source for s in scans], known=[])
        out.listed = sorted(seen)
        out._objects = out._examined(reduce(DataFrame.unionByName, [part.inventory() for part in parts]))
        return out

    def objects(self) -> list[LandingObject]:
        if self._objects is None:
            self._objects = self._examined(self.inventory())
        return self._objects

    @staticmethod
    def _examined(inventory: DataFrame) -> list[LandingObject]:
        found = []
        for row in inventory.collect():
            header, names, sep, bom = parse_header(row.first_line)
            safe = not row.unbalanced
            # Where records end with CRLF, a line with a bare LF goes on in the next one.
            records = max(0, (row.crlf_lines if sep == "\r\n" else row.lines) - 1) if safe else None
            # A quoted line break opens in one such line and closes in another.
            expected = records if safe else max(0, row.lines - 1 - row.unbalanced // 2)
            found.append(LandingObject(row.path, header, names, sep, bom, int(row.size or 0), safe, records, expected))
        return sorted(found, key=lambda o: o.path)

    def empty_objects(self) -> list[str]:
        """Listed objects with no bytes at all (not even a header)."""
        seen = {_norm(o.path) for o in self.objects()}
        return [p for p in self.listed if _norm(p) not in seen]

    def unusable(self, columns: list[str]) -> list[tuple[str, str, str]]:
        """(path, header, reason) of every object that cannot supply ``columns``."""
        out = []
        for obj in self.objects():
            _, reason = resolve(obj.names, columns)
            if reason:
                out.append((obj.path, obj.header, reason))
        out.extend((p, "", "empty object") for p in self.empty_objects())
        return out

    def unusable_frame(self, columns: list[str]) -> DataFrame:
        schema = "path string, header string, reason string"
        return self.spark.createDataFrame(self.unusable(columns), schema)

    def headers(self) -> DataFrame:
        """The header of every object that has one: path, header, names."""
        return self.spark.createDataFrame([(o.path, o.header, list(o.names)) for o in self.objects()],
                                          "path string, header string, names array<string>")

    def usable_objects(self, columns: list[str]) -> list[LandingObject]:
        return [o for o in self.objects() if resolve(o.names, columns)[1] is None]

    # -- scans ------------------------------------------------------------------------
    def _reader(self, line_sep: str, schema: StructType, whole_objects: bool = True):
        reader = (self.spark.read.schema(schema)
                  .option("header", "true")
                  .option("multiLine", "true" if whole_objects else "false")
                  .option("escape", '"')
                  .option("lineSep", line_sep)
                  .option("mode", "PERMISSIVE")
                  .option("maxColumns", str(MOST_FIELDS + len(schema)))
                  .option("columnNameOfCorruptRecord", CORRUPT))
        if self.skip_vanished:
            reader = reader.option("ignoreMissingFiles", "true")
        return reader

    def _load(self, reader, paths: list[str]) -> DataFrame | None:
        """The objects at ``paths``; with ``skip_vanished``, those that still exist, or None."""
        while paths:
            try:
                return reader.csv([readable(p) for p in paths])
            except AnalysisException as err:
                left = self._existing(paths) if self.skip_vanished and _not_found(err) else paths
                if len(left) == len(paths):
                    raise
                paths = left
        return None

    def _existing(self, paths: list[str]) -> list[str]:
        """Those of ``paths`` that a new listing of their folders still has."""
        found = set()
        for folder in sorted({p.rpartition("/")[0] for p in paths}):
            try:
                found.update(map(_norm, self.spark.read.format("binaryFile").load(readable(folder)).inputFiles()))
            except AnalysisException as err:
                if not _not_found(err):
                    raise
        return [p for p in paths if _norm(p) in found]

    def _scan(self, objects: list[LandingObject], width_of, select, *, line_numbers: bool,
              field_counts: bool) -> list[DataFrame]:
        """One read per (layout key, line end, method) group of ``objects``.

        Methods: objects with no quoted line break (every text line has an even number
        of quotes) are read line by line, so Spark may split them across tasks, unless
        they need a record order; all others are read whole (``multiLine``), which
        keeps each object's records in one task and in file order. With
        ``line_numbers`` every frame gets ``line_no`` (last column).
        """
        groups: dict[tuple, list[str]] = defaultdict(list)
        for obj in objects:
            how = "lines" if obj.line_safe and not line_numbers else "whole"
            groups[(width_of(obj), obj.line_sep, how)].append(obj.path)
        frames = []
        for (key, sep, how), paths in sorted(groups.items()):
            width = max(key[1] if isinstance(key, tuple) else key, 1)
            fields = [StructField(f"_c{i}", StringType()) for i in range(width)]
            if field_counts:
                fields.append(StructField(CORRUPT, StringType()))
            df = self._load(self._reader(sep, StructType(fields), whole_objects=how == "whole"), paths)
            if df is None:
                continue
            cols = [F.col("_metadata.file_path").alias("path")] + select(key)
            if field_counts:
                cols.append(F.coalesce(field_count(F.col(CORRUPT)), F.lit(width)).alias("n_fields"))
                cols.append(F.lit(width).alias("n_names"))
            frame = df.select(*cols)
            frames.append(number_lines(frame) if line_numbers else frame)
        return frames

    def records(self, columns: list[str], *, line_numbers: bool = False,
                field_counts: bool = False) -> DataFrame:
        """Every record of every usable object: ``path`` then ``columns`` as text.

        Values are the field texts (quotes undone, spaces and line breaks kept);
        empty and quoted-empty fields are null. ``line_numbers`` adds ``line_no``,
        the record's number in its object from 1. ``field_counts`` adds
        ``n_fields`` (parsed fields of the record) and ``n_names`` (header width).
        """
        usable = []
        for obj in self.objects():
            positions, reason = resolve(obj.names, columns)
            if reason is None:
                usable.append((obj, (tuple(positions), len(obj.names))))
        keys = {o.path: k for o, k in usable}

        def select(key):
            return [F.col(f"_c{i}").alias(c) for c, i in zip(columns, key[0])]

        frames = self._scan([o for o, _ in usable], lambda o: keys[o.path], select,
                            line_numbers=line_numbers, field_counts=field_counts)
        if not frames:
            schema = self._empty_schema(columns, field_counts)
            if line_numbers:
                schema = StructType(schema.fields + [StructField("line_no", LongType())])
            return self.spark.createDataFrame([], schema)
        return reduce(DataFrame.unionByName, frames)

    def first_records(self, columns: list[str], n: int) -> DataFrame:
        """Any ``n`` records of the usable objects (all of them when fewer).

        Only as many objects are opened as the cap needs, chosen by the inventory's record
        counts. Objects with quoted line breaks have only an expected count and come last: as
        many as should do are counted together, and more if that falls short of ``n``. So a
        capped read of a huge store opens a few objects, and no more than ``n`` rows of each
        of their partitions reach the final task.
        """
        usable = self.usable_objects(columns)
        chosen, have = [], 0
        for obj in sorted((o for o in usable if o.records), key=lambda o: (-o.records, o.path)):
            if have >= n:
                break
            chosen.append(obj.path)
            have += obj.records
        others = sorted((o for o in usable if o.records is None), key=lambda o: (o.expected, o.path))
        while have < n and others:
            batch, likely = [], 0
            while others and (len(batch) < COUNTED_TOGETHER or likely <= 1.1 * (n - have)):
                obj = others.pop()
                batch.append(obj.path)
                likely += max(1, obj.expected)
            if others:  # else all objects are read, however many records they have
                have += self.subset(batch).records(columns).limit(n - have).count()
            chosen += batch
        return self.subset(chosen).records(columns).limit(n)

    def all_records(self, *, field_counts: bool = True, line_numbers: bool = False, texts: bool = False) -> DataFrame:
        """Every record of every object whatever its header: ``path`` and, optionally,
        ``first_field``, ``n_fields``, ``n_names`` and ``line_no``. Counting rows of
        this frame counts record lines. ``texts``, for use with field counts, adds ``line``, the
        record as CSV: as it stands in the object if it has more or fewer fields than the
        header, else written anew from its fields."""
        dialect = {"escape": '"', "emptyValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}

        def select(width):
            # The first field is kept with field counts because Spark does not read the
            # corrupt-record column of a raw CSV scan on its own.
            columns = [F.col("_c0").alias("first_field")] if field_counts else []
            if texts:
                fields = F.struct(*[f"_c{i}" for i in range(max(width, 1))])
                columns.append(F.coalesce(F.col(CORRUPT), F.to_csv(fields, dialect)).alias("line"))
            return columns

        frames = self._scan(self.objects(), lambda o: len(o.names), select,
                            line_numbers=line_numbers, field_counts=field_counts)
        if not frames:
            schema = "path string" + (", first_field string" if field_counts else "") + (", line string" if texts else "")
            schema += ", n_fields int, n_names int" if field_counts else ""
            schema += ", line_no bigint" if line_numbers else ""
            return self.spark.createDataFrame([], schema)
        return reduce(DataFrame.unionByName, frames)

    @staticmethod
    def _empty_schema(columns: list[str], field_counts: bool) -> StructType:
        fields = [StructField("path", StringType())] + [StructField(c, StringType()) for c in columns]
        if field_counts:
            fields += [StructField("n_fields", LongType()), StructField("n_names", LongType())]
        return StructType(fields)


def _not_found(err: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(err)


def _norm(path: str) -> str:
    """Listing and scan paths may differ only in URI form (``file:/x`` vs ``file:///x``)."""
    scheme, _, rest = path.partition(":")
    return scheme + ":" + rest.lstrip("/") if rest else path


# ---------------------------------------------------------------------------------
# Record numbers. A multi-line CSV object is never split, so each object's records
# reach one task, contiguous and in file order. Numbering them is a running count per
# object within the partition, carried across Arrow batches: no shuffle, no sort.
# ---------------------------------------------------------------------------------

def _number_batches(batches):
    prev_path, prev_count = None, 0
    for batch in batches:
        n = batch.num_rows
        if n == 0:
            continue
        paths = batch.column("path")
        idx = np.arange(n, dtype=np.int64)
        starts = np.zeros(n, dtype=bool)
        starts[0] = True
        if n > 1:
            changed = pc.not_equal(paths.slice(1), paths.slice(0, n - 1))
            starts[1:] = changed.to_numpy(zero_copy_only=False)
        run_start = np.maximum.accumulate(np.where(starts, idx, 0))
        line = idx - run_start + 1
        if paths[0].as_py() == prev_path:
            later = np.flatnonzero(starts[1:])
            first_run_end = int(later[0]) + 1 if later.size else n
            line[:first_run_end] += prev_count
        prev_path, prev_count = paths[n - 1].as_py(), int(line[-1])
        yield batch.append_column("line_no", pa.array(line, pa.int64()))


def number_lines(df: DataFrame) -> DataFrame:
    """Add ``line_no``: each record's number within its object (``path``), from 1.

    Must be applied directly on a multi-line CSV scan (or a union of such scans,
    optionally with projections), where record order within a task is file order.
    """
    schema = StructType(df.schema.fields + [StructField("line_no", LongType(), False)])
    return df.mapInArrow(_number_batches, schema)


# ---------------------------------------------------------------------------------
# A persisted inventory: runs over a store that mostly holds objects already seen
# only look at the new ones. Objects are matched by path, size and modification time,
# so an object replaced by a later upload is looked at again.
# ---------------------------------------------------------------------------------

INVENTORY_SCHEMA = ("path string, header string, names array<string>, line_sep string, has_bom boolean, "
                    "size bigint, line_safe boolean, records bigint, expected bigint, modified timestamp")


def incremental_scan(spark: SparkSession, source: str | list[str], inventory_table: str, *,
                     skip_vanished: bool = False) -> LandingScan:
    """A :class:`LandingScan` of ``source`` whose inventory pass covers only objects not
    yet in ``inventory_table`` (a parquet table this function maintains). An object
    counts as seen when its path, size and modification time all match, so a re-upload
    under the same path is looked at again."""
    session = spark if is_job_session(spark) else job_session(spark)
    # A listing only: the binary file source reads no content unless asked for it.
    reader = session.read.format("binaryFile")
    if skip_vanished:
        reader = reader.option("ignoreMissingFiles", "true")
    listed = {_norm(r.path): r for r in reader.load(source).select(F.col("_metadata.file_path").alias("path"), "length", "modificationTime").collect()}
    known: dict[str, LandingObject] = {}
    try:
        saved = session.read.schema(INVENTORY_SCHEMA).parquet(inventory_table)
        key = F.regexp_replace("path", "^([A-Za-z0-9+.-]+):/+", "$1:")
        wanted = session.createDataFrame([(k, r.length, r.modificationTime) for k, r in listed.items()],
                                         "key string, size bigint, modified timestamp")
        # Tables of earlier versions lack expected counts; their objects are looked at again.
        for r in saved.where("expected is not null").withColumn("key", key).join(wanted, ["key", "size", "modified"]).collect():
            known[r.key] = LandingObject(r.path, r.header, tuple(r.names), r.line_sep, r.has_bom,
                                         r.size, r.line_safe, r.records, r.expected)
    except Exception as err:  # no table yet
        if "PATH_NOT_FOUND" not in str(err) and "UNABLE_TO_INFER_SCHEMA" not in str(err):
            raise
    new_paths = [readable(r.path) for k, r in listed.items() if k not in known]
    found = list(known.values())
    if new_paths:
        fresh = LandingScan(session, new_paths, skip_vanished=skip_vanished).objects()
        found += fresh
        rows = []
        for o in fresh:
            r = listed[_norm(o.path)]
            rows.append((o.path, o.header, list(o.names), o.line_sep, o.has_bom, o.size, o.line_safe,
                         o.records, o.expected, r.modificationTime))
        session.createDataFrame(rows, INVENTORY_SCHEMA).write.mode("append").parquet(inventory_table)
    scan = LandingScan(session, source, skip_vanished=skip_vanished, known=found)
    scan.listed = sorted(r.path for r in listed.values())
    return scan

"""The extract job: landing CSV objects in, capped gzip CSV out.

One run reads every object matching ``source`` (a path or glob), keeps the requested
columns by header name, caps the rows, and replaces ``target`` with gzip CSV files
that carry a header line. Checks run before anything is written, so a rejected or
failed run leaves the target as it was.

Plan shape: the inventory is a small text aggregate; the extract itself is CSV scans
(one per header layout) -> projection -> per-partition limit -> one final limit task
-> write. An unordered cap opens only as many objects as it needs, by their record counts, so
a 100,000-row extract of a huge store reads a few objects. With an ``inventory`` table a
later run also examines new and replaced objects only. An ordered cap is a top-k. With a cap the single output part costs no extra shuffle (the limit
already yields one partition); without a cap a single part is made by one shuffle so
the scan stays parallel.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from feedyard.functions.locations import glob_folder, location, overlaps
from feedyard.operators.limit import cap
from feedyard.operators.preview import show
from feedyard.operators.views import temp_view
from feedyard.session import job_session
from feedyard.sinks.csv import write_csv
from feedyard.sources.landing import LandingScan, incremental_scan

log = logging.getLogger(__name__)

DEFAULT_CAP = 100_000


class ExtractError(RuntimeError):
    """An extract that must not run or could not read any usable object."""


@dataclass(frozen=True)
class Extract:
    """What to extract, from where, to where."""

    source: str
    target: str
    columns: tuple = ("ID", "DATA")
    row_cap: int | None = DEFAULT_CAP
    order_by: str | None = None
    parts: int | None = 1
    name: str = "extract"
    time_zone: str | None = None      # zone for any rendered timestamps; None keeps the session's
    report: str | None = None         # where to write the objects skipped for their header
    statement: str | None = None      # SQL over the view ``source``, which holds ``columns`` of all objects
    preview: int = 0                  # rows to show before the write
    inventory: str | None = None      # table that keeps what earlier runs found out about the objects


@dataclass
class ExtractResult:
    name: str
    target: str
    status: str                       # written | failed | rejected | skipped
    rows_written: int | None = None
    source_rows: int | None = None
    unusable: list = field(default_factory=list)
    error: str | None = None
    no_input: bool = False            # failed because no object can supply the columns


def is_glob(source) -> bool:
    """True when ``source`` is a pattern (or list) rather than one object path."""
    return not isinstance(source, str) or any(ch in source for ch in "*?[{")


def check_extract(extract: Extract) -> str | None:
    """Why ``extract`` must not run, or None. Nothing is listed or read."""
    if not extract.columns:
        return "no_columns"
    if len(set(extract.columns)) != len(extract.columns):
        return "repeated_column"
    if extract.statement is not None and extract.order_by is not None:
        return "order_belongs_in_statement"
    if overlaps(location(extract.target), glob_folder(location(extract.source))):
        return "target_in_source"
    return None


def extract_records(scan: LandingScan, extract: Extract, allow_empty: bool = False) -> DataFrame:
    """The requested columns of every usable object, uncapped.

    With no usable object this is an error, unless ``allow_empty`` asks for an empty
    table (whose export is a header-only file).
    """
    cols = _check_usable(scan, extract, allow_empty)
    return scan.records(cols).select(*cols)


def _check_usable(scan: LandingScan, extract: Extract, allow_empty: bool) -> list[str]:
    """The columns to read; an error if no object has them, unless ``allow_empty``."""
    cols = list(extract.columns)
    if extract.order_by is not None and extract.order_by not in cols:
        cols.append(extract.order_by)  # read to order by it, and dropped with the cap
    if not scan.usable_objects(cols) and not allow_empty:
        raise ExtractError(f"{extract.name}: no object names {cols} exactly once in exact case")
    return cols


def capped(records: DataFrame, extract: Extract) -> DataFrame:
    out = cap(records, extract.row_cap, extract.order_by)
    return out if extract.statement is not None else out.select(*extract.columns)


def export(records: DataFrame, extract: Extract, *, already_capped: bool = False) -> int:
    """Cap ``records`` and replace the target with them; returns rows written."""
    out = records if already_capped else capped(records, extract)
    return write_csv(out, extract.target, parts=extract.parts,
                     shuffle=extract.row_cap is None)


def run_extract(spark: SparkSession, extract: Extract, *, count_source: bool = False,
                scan: LandingScan | None = None, allow_empty: bool | None = None) -> ExtractResult:
    """Run one extract. Raises :class:`ExtractError` before writing when it cannot run.

    A source that matches nothing fails. When no matching object can supply the
    columns, a single-object source fails (the target stays untouched) while a glob
    writes an empty extract; ``allow_empty`` overrides that choice.
    ``count_source`` also counts the source records before the cap (one more scan).
    ``scan`` lets a caller pass objects it listed earlier.

    An extract with a ``statement`` writes what that selects from the view ``source``. The view
    belongs to a session of its own, so extracts that run at the same time don't see each other's.
    """
    if allow_empty is None:
        allow_empty = is_glob(extract.source)
    if extract.time_zone and scan is None:
        spark = job_session(spark, time_zone=extract.time_zone)
    reason = check_extract(extract)
    if reason:
        raise ExtractError(f"{extract.name}: {reason}")
    if scan is None:
        scan = incremental_scan(spark, extract.source, extract.inventory) if extract.inventory else LandingScan(spark, extract.source)
    if extract.statement is not None:
        scan = scan.in_session(job_session(scan.spark))
    first = extract.row_cap is not None and extract.order_by is None and extract.statement is None
    _check_usable(scan, extract, allow_empty)
    # Reading lists the objects again, so a capped extract reads only those that it needs.
    records = None if first and not count_source else extract_records(scan, extract, allow_empty)
    unusable = scan.unusable(list(extract.columns))
    for path, header, why in unusable:
        log.warning("%s: skipped %s (%s; header %r)", extract.name, path, why, header)
    if extract.report:
        write_csv(scan.spark.createDataFrame(unusable, "path string, header string, reason string"),
                  extract.report, parts=1, shuffle=False)
    source_rows = records.count() if count_source else None
    if extract.statement is not None:
        records = temp_view(records, "source").sparkSession.sql(extract.statement)
    elif first:
        # Any rows will do: read only as many objects as the cap needs.
        records = scan.first_records(list(extract.columns), extract.row_cap).select(*extract.columns)
    if extract.preview:
        show(records, extract.preview, label=extract.name)
    rows = export(records, extract, already_capped=first)
    return ExtractResult(extract.name, extract.target, "written", rows, source_rows, unusable)

"""Rendering instants as local wall-clock text."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

LOCAL_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def utc_time(ts: Column | str) -> Column:
    """The UTC wall clock of an instant, whatever zone the session has."""
    c = F.col(ts) if isinstance(ts, str) else ts
    seconds = (F.unix_micros(c).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def local_time_text(spark: SparkSession, ts: Column | str, zone: str,
                    fmt: str = LOCAL_TS_FORMAT) -> Column:
    """An instant (``TIMESTAMP``) as wall-clock text in ``zone``.

    It goes through the UTC wall clock, which repeats no hour, so the text is the same
    whatever zone the session or machine uses.
    """
    return F.date_format(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time(ts)), fmt)

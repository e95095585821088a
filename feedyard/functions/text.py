"""Text column helpers (all JVM-side expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer as typed by a person: optional spaces, an optional minus sign, ASCII
# digits, optional spaces. Other digits (full-width and the like) are not accepted.
_INTEGER_TEXT = r"^ *(-?[0-9]+) *\z"


def blank_to_null(col: Column | str) -> Column:
    """The empty string as null, as CSV readers see empty fields."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == "", F.lit(None)).otherwise(c)


def strict_long(col: Column | str) -> Column:
    """The text as a 64-bit integer, or null when it is not one.

    ``' 35'`` is 35 and ``'-1'`` is -1; ``'41.0'``, ``'thirty'``, ``'4O'``, full-width
    digits and numbers beyond 64 bits are null.
    """
    c = F.col(col) if isinstance(col, str) else col
    digits = F.regexp_extract(c, _INTEGER_TEXT, 1)
    return F.when(c.rlike(_INTEGER_TEXT), digits.try_cast("bigint"))


def shorten(col: Column | str, width: int = 20) -> Column:
    """Cut a text longer than ``width`` characters to ``width - 3`` characters and '...'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.char_length(c) > width,
                  F.concat(F.substring(c, 1, width - 3), F.lit("..."))).otherwise(c)


def numeric_text(col: Column | str) -> Column:
    """The digits of a text that is, after trimming spaces, only ASCII digits; else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^ *[0-9]+ *\z"), F.regexp_extract(c, r"^ *([0-9]+) *\z", 1))


def field_count(raw: Column) -> Column:
    """Number of fields in a raw CSV record: commas outside quoted sections, plus one.

    A doubled quote ends one section and starts the next, so it needs no case of its own.
    """
    outside = F.regexp_replace(raw, r'"[^"]*"', "")
    return F.size(F.split(outside, ",", -1))

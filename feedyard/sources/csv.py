"""CSV dialects and the plain CSV scan.

Two dialects exist. ``DEFAULT`` is Spark's own: the header gives the names, every
column is text, empty and quoted-empty fields read as null, and a backslash is the
escape character. It is what a bare ``spark.read.csv(path, header=True)`` does and
it loses data on a round trip (trimmed spaces, empty strings turned null, quoted
line breaks split rows). ``LOSSLESS`` writes and reads back every string unchanged:
doubled quotes, kept spaces, quoted line breaks, and nulls distinct from ``""``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Reader null marker of the lossless dialect. The writer puts nulls as empty unquoted
# fields and the empty string as "", so the reader only needs a null marker that no
# real value equals; a lone NUL character is the value chosen.
LOSSLESS_NULL_MARK = "\u0000"


@dataclass(frozen=True)
class Dialect:
    name: str
    read: dict = field(default_factory=dict)
    write: dict = field(default_factory=dict)


DEFAULT = Dialect("default")

LOSSLESS = Dialect(
    "lossless",
    read={"escape": '"', "multiLine": "true", "lineSep": "\n", "nullValue": LOSSLESS_NULL_MARK},
    write={"escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false",
           "ignoreTrailingWhiteSpace": "false"},
)


def read_csv(spark: SparkSession, paths: str | list[str], *, schema: StructType | str | None = None,
             dialect: Dialect = DEFAULT, header: bool = True, skip_vanished: bool = False,
             check_header: bool = False) -> DataFrame:
    """Read headed CSV from a path, a glob or a list of them as one table.

    Without a schema every column is text (nothing is inferred, ``007`` stays ``007``).
    ``skip_vanished`` skips objects that disappear between listing and reading; a
    path or glob that matches nothing still fails. ``check_header`` makes a file whose
    header disagrees with the schema an error instead of silently matching by position.
    """
    reader = spark.read.options(**dialect.read).option("header", header)
    if skip_vanished:
        reader = reader.option("ignoreMissingFiles", "true")
    if check_header:
        reader = reader.option("enforceSchema", "false")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(paths)

"""Property tests: random text survives the lossless round trip, and the landing
reader agrees with Python's csv module on randomly generated objects."""

import csv
import io
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from feedyard.sinks.csv import read_back, write_csv
from feedyard.sources.landing import LandingScan

# Random field text: printable characters plus the ones CSV treats specially. The NUL
# character is the lossless dialect's null marker and is left out.
ALPHABET = st.characters(blacklist_categories=("Cs",), blacklist_characters="\x00")
SPECIAL = st.sampled_from(['"', ",", "\n", "\r\n", "\r", " ", "\\", "#", "'", "日"])
TEXT = st.lists(st.one_of(ALPHABET, SPECIAL), max_size=12).map("".join)
VALUE = st.one_of(st.none(), TEXT)

SETTINGS = settings(max_examples=4, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])


@SETTINGS
@given(st.lists(st.tuples(VALUE, VALUE), min_size=1, max_size=200))
def test_lossless_round_trip_of_random_text(spark, tmp_path_factory, rows):
    target = str(tmp_path_factory.mktemp("rt") / "out")
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(rows)], "i long, a string, b string")
    write_csv(df, target, parts=2)
    back = {r.i: (r.a, r.b) for r in read_back(spark, target, schema="i long, a string, b string").collect()}
    assert back == dict(enumerate(rows))


def render(value):
    """A field as the landing store writes it: quoted when needed, null as nothing."""
    if value is None:
        return ""
    if value == "" or any(c in value for c in ',"\r\n') or value[:1] == " " or value[-1:] == " ":
        return '"' + value.replace('"', '""') + '"'
    return value


@SETTINGS
@given(st.lists(st.tuples(VALUE, VALUE), max_size=150), st.booleans(), st.booleans())
def test_reader_agrees_with_python_csv(spark, tmp_path_factory, rows, crlf, reordered):
    folder = str(tmp_path_factory.mktemp("obj"))
    eol = "\r\n" if crlf else "\n"
    header = "DATA,ID" if reordered else "ID,DATA"
    lines = [header] + [",".join(render(v) for v in ((d, i) if reordered else (i, d))) for i, d in rows]
    path = os.path.join(folder, "o.csv")
    with open(path, "wb") as f:
        f.write((eol.join(lines) + eol).encode("utf-8"))
    got = sorted((tuple(r) for r in LandingScan(spark, path).records(["ID", "DATA"]).select("ID", "DATA").collect()),
                 key=repr)
    parsed = list(csv.reader(io.StringIO(open(path, encoding="utf-8", newline="").read(), newline="")))
    names = parsed[0]
    want = []
    for rec in parsed[1:]:
        if rec == [] or rec == [""]:
            continue          # a blank line is not a record
        vals = {n: (rec[k] if k < len(rec) else "") for k, n in enumerate(names)}
        want.append(tuple(vals[c] or None for c in ("ID", "DATA")))
    assert got == sorted(want, key=repr)

"""Find credentials in documents through a trigram index.

Each rule's regular expression is turned into a Boolean query over the trigrams that any match
must contain. Postings of those trigrams, intersected, give the few documents in which a rule
can match, and only there the expression runs. Rules without such trigrams scan every text.
All work is DataFrame expressions.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Noncharacters that mark matches while a text is taken apart, and one that replaces them in texts.
EDGE, VALUE, PLAIN = "\uFDD0", "\uFDD1", "\uFDD2"
SPANS = "array<struct<start:bigint,rule:int,end:bigint>>"
BLOCK = 64  # numbers that are combined in one array
TOGETHER = 512  # secrets of a text that are replaced together


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose group ``group`` is shorter than ``least`` don't count."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("hosting", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Lower-case trigrams that matches contain: all of one set or all of another.

    Empty if some match may have no trigram in common with the others, so that only a full scan
    finds every match.
    """
    gap = [("", "")]  # any text may stand here

    def runs(nodes) -> list[tuple[str, ...]]:
        """For each way to match, the literal runs that it contains in order."""
        ways = [("",)]
        for op, value in nodes:
            name = str(op)
            if name == "LITERAL":
                found = [(chr(value).lower(),)]
            elif name == "SUBPATTERN":
                found = runs(value[-1])
            elif name == "BRANCH":
                found = [way for branch in value[1] for way in runs(branch)]
            elif name == "MAX_REPEAT" and value[0] >= 1:
                found = [(*way[:-1], way[-1], "") for way in runs(value[2])] if value[1] > 1 else runs(value[2])
            elif name == "MAX_REPEAT" and value[1] == 1 and [str(x[0]) for x in value[2]] == ["LITERAL"]:
                found = [("",), *runs(value[2])]
            else:
                found = gap
            ways = [(*a[:-1], a[-1] + b[0], *b[1:]) for a, b in product(ways, found)]
        return ways

    # The standard library's own reading of the expression, so that no second grammar is needed.
    sets = [frozenset(run[i:i + 3] for run in way for i in range(len(run) - 2)) for way in runs(re._parser.parse(pattern))]
    return list(dict.fromkeys(sets)) if all(sets) else []


def postings(documents: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index: a row (trigram, id) for each of ``trigrams`` that a text contains."""
    lower = documents.select("id", F.lower("text").alias("lower"))
    found = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lower.select("id", F.explode(found).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Per id with any, the kinds whose trigram query its postings fulfil."""
    def fulfilled(query: list[frozenset[str]]) -> Column:
        return reduce(Column.__or__, [F.size(F.array_intersect("found", F.array(*map(F.lit, sorted(way))))) == len(way) for way in query])

    found = index.groupBy("id").agg(F.collect_set("trigram").alias("found"))
    kinds = F.array_compact(F.array(*[F.when(fulfilled(query), F.lit(kind)) for kind, query in queries.items()]))
    return found.select(F.col("id").alias("candidate"), kinds.alias("kinds")).where(F.size("kinds") > 0)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once however often it is used."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For every number of an array that isn't empty, the combination of all numbers up to it.

    An array can only grow by being copied, so numbers are combined in short blocks, then the
    blocks with one another.
    """
    def along(block: Column) -> Column:
        def step(state: Column, value: Column) -> Column:
            made = combine(state["last"], value)
            return F.struct(made.alias("last"), F.concat(state["all"], F.array(made)).alias("all"))

        start = F.struct(F.lit(0).cast("bigint").alias("last"), F.array().cast("array<bigint>").alias("all"))
        return F.aggregate(block, start, step, lambda state: state["all"])

    def joined(blocks: Column) -> Column:
        lasts = along(F.transform(blocks, lambda block: F.element_at(block, -1)))
        return _let(lasts, lambda lasts: F.flatten(F.transform(blocks, lambda block, i: F.when(i == 0, block).otherwise(
            F.transform(block, lambda value: combine(lasts[i - 1], value))))))

    return _let(values, lambda values: _let(F.transform(F.sequence(F.lit(1), F.size(values), F.lit(BLOCK)), lambda i: along(F.slice(values, i, BLOCK))), joined))


def _spans(text: Column, number: int, rule: Rule) -> Column:
    """Leftmost matches that don't overlap, as spans of code points.

    Every match is put between marks; the pieces between the marks then tell by their lengths
    where matches stand.
    """
    plain = F.when(text.rlike(f"[{EDGE}{VALUE}]"), F.translate(text, EDGE + VALUE, PLAIN * 2)).otherwise(text)
    pieces = F.split(F.regexp_replace(plain, rule.pattern, f"{EDGE}$0{VALUE}${rule.group}{EDGE}"), EDGE)


    def found(pieces: Column, ends: Column) -> Column:
        def span(piece: Column, i: Column) -> Column:
            start = F.when(i > 0, ends[i - 1]).otherwise(0)
            counts = (i % 2 == 1) & (F.length(F.substring_index(piece, VALUE, -1)) >= rule.least)  # matches have odd places
            return F.when(counts, F.struct(start.alias("start"), F.lit(number).alias("rule"), ends[i].alias("end")))

        return F.array_compact(F.transform(pieces, span)).cast(SPANS)

    sizes = lambda pieces: F.transform(pieces, lambda piece: F.length(F.substring_index(piece, VALUE, 1)).cast("bigint"))
    spans = _let(pieces, lambda pieces: _let(_running(sizes(pieces), Column.__add__), lambda ends: found(pieces, ends)))
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array().cast(SPANS))


def find_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document with its secrets: columns doc_id, text, spans.

    ``spans`` is an array of (start, rule, end) by start, then rule; rule is the place in
    ``rules``, and ends are exclusive. One row per input row, repeated rows included. A null text
    has no secrets. Rows that share an id, or have none, are all searched where one may match.
    """
    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    if indexed:
        index = postings(rows, sorted({t for query in indexed.values() for way in query for t in way}))
        rows = rows.join(candidates(index, indexed), F.col("id").eqNullSafe(F.col("candidate")), "left")
    text = F.coalesce("text", F.lit(""))
    found = rows.select("id", "text", *[
        (F.when(F.array_contains("kinds", rule.kind), _spans(text, i, rule)).otherwise(F.array().cast(SPANS)) if rule.kind in indexed
         else _spans(text, i, rule)).alias(f"found_{i}") for i, rule in enumerate(rules)])
    return found.select(F.col("id").alias("doc_id"), "text", F.array_sort(F.concat(*[f"found_{i}" for i in range(len(rules))])).alias("spans"))


def redact(found: DataFrame, replacement: str = "[secret]") -> DataFrame:
    """Replace what ``find_secrets`` found: columns doc_id, text. Overlapping secrets become one.

    Texts without secrets stay as they are.
    """
    spans = F.col("spans")

    def cut(text: Column, start: Column, end: Column) -> Column:
        return F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))

    def clean(reach: Column) -> Column:
        """``reach`` tells for every secret how far it and those before it extend."""
        before = lambda i: F.when(i > 0, reach[i - 1]).otherwise(F.lit(0).cast("bigint"))

        def block(first: Column) -> Column:
            """The text of some secrets, cut out first: finding a place takes time by its distance from the start."""
            last = F.least(first + TOGETHER, F.size(reach)) - 1
            piece = lambda part, i: F.when(spans[i]["start"] >= before(i), F.concat(
                cut(part, before(i) - before(first), spans[i]["start"] - before(first)), F.lit(replacement))).otherwise("")
            return _let(cut(F.col("text"), before(first), reach[last]),
                        lambda part: F.array_join(F.transform(F.sequence(first, last), lambda i: piece(part, i)), ""))

        blocks = F.transform(F.sequence(F.lit(0), F.size(reach) - 1, F.lit(TOGETHER)), block)
        return F.concat(F.array_join(blocks, ""), cut(F.col("text"), F.element_at(reach, -1), F.lit(2**31 - 1) + F.element_at(reach, -1)))

    made = _let(_running(F.transform("spans", lambda span: span["end"]), F.greatest), clean)
    return found.select("doc_id", F.when(F.size("spans") > 0, made).otherwise(F.col("text")).alias("text"))


def _listed(spans: Column, rules: tuple[Rule, ...]) -> Column:
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["rule"] + 1), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document: counts for the base kinds, a digest of their spans, and all spans."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("text")
    base = found.withColumn("base", F.filter("spans", lambda s: s["rule"] < len(BASE_RULES)))
    count = lambda i: F.size(F.filter("base", lambda s: s["rule"] == i)).cast("bigint")
    return base.select("doc_id", *[count(i).alias(f"n_{rule.kind}") for i, rule in enumerate(BASE_RULES)],
                       F.sha2(_listed(F.col("base"), RULES), 256).alias("base_sha256"), _listed(F.col("spans"), RULES).alias("spans"))

"""Phrases whose words stand together far more often than apart.

Every word starts one window: the word and the next ones of its piece of text, padded at the end.
Only these longest windows are counted. The phrases that start a window are its prefixes, so a
ROLLUP over the counted windows sums the frequencies of all shorter phrases, and no second pass
over the text lists them.

Most windows occur once and would make up nearly all of the shuffle. A window therefore ends early
where no frequent phrase can go on: before a word or pair of words whose hash, counted first, is
too rare. That changes no frequency that is asked for.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedyard.llm.batches import SpanHash, mix, parts, utf8
from feedyard.llm.storage import brief_shuffles, stored

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BREAK = np.zeros(256, np.uint8)  # 1: ends a word, 2: ends a piece of text as well
BREAK[[9, 32]] = 1
BREAK[[*b".,;:!?", *range(10, 14)]] = 2
SPREAD = 200  # groups that a language's phrases are ranked in before the final ranking
BUFFER = 1_000_000  # hashes that a task holds before it adds them up
WINDOWS = 300_000  # windows that a task holds before it adds them up
PART = 1 << 18  # bytes of text that are split at a time


def split_words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the words of lower-cased texts start and stop, their text, and if the next word is in the same piece.

    ``data`` holds the UTF-8 bytes of texts that start at ``bounds``.
    """
    kind = np.append(BREAK[data], np.uint8(2))
    edge = np.ones(len(data) + 1, bool)
    edge[1:] = (kind[1:] > 0) != (kind[:-1] > 0)
    edge[bounds] = True
    edges = np.flatnonzero(edge)
    word = kind[edges[:-1]] == 0
    starts, stops = edges[:-1][word], edges[1:][word]
    owner = np.searchsorted(bounds, starts, "right") - 1
    piece = np.cumsum(kind == 2)[starts]
    follows = np.zeros(len(starts), bool)
    follows[:-1] = (piece[1:] == piece[:-1]) & (owner[1:] == owner[:-1])
    return starts, stops, owner, follows


def run_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and one for each word with the next one."""
    words = SpanHash(data).whole(starts, stops)
    pairs = np.zeros_like(words)
    pairs[:-1] = mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])
    return words, pairs


def frequent_hashes(documents: DataFrame, least: int, filter_bits: int, text_column: str) -> np.ndarray:
    """A bit for every hash, by its first bits: set if words or pairs with it occur ``least`` times."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []

        def counted() -> pa.RecordBatch:
            hashes, times = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(times)], ["hash", "times"])

        for batch in batches:
            for part in parts(batch, "text", PART):
                data, bounds = utf8(part.column("text"))
                data = LOWER[data]
                starts, stops, _, follows = split_words(data, bounds)
                words, pairs = run_hashes(data, starts, stops)
                held += [words, pairs[follows]]
                if sum(map(len, held)) > BUFFER:
                    yield counted()
        if held:
            yield counted()

    index = F.shiftrightunsigned("hash", 64 - filter_bits)
    one = F.call_function("shiftleft", F.lit(1).cast("bigint"), index.bitwiseAND(63).cast("int"))
    often = documents.select(documents[text_column].alias("text")).mapInArrow(count, "hash long, times long").groupBy("hash").agg(F.sum("times").alias("times"))
    with brief_shuffles(documents.sparkSession):
        rows = often.where(F.col("times") >= least).groupBy(F.shiftright(index, 6).alias("at")).agg(F.bit_or(one).alias("bits")).toArrow()
    bits = np.zeros(1 << (filter_bits - 6), np.int64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy()
    return bits


def longest_windows(documents: DataFrame, longest: int, least: int, filter_bits: int, *, text_column: str, lang_column: str) -> DataFrame:
    """How often each window occurs: lang, w1, w2, ..., times.

    Words are null beyond the end of a piece, and from where no phrase can occur ``least`` times.
    """
    spark = documents.sparkSession
    frequent = spark.sparkContext.broadcast(frequent_hashes(documents, least, filter_bits, text_column))
    names = [f"w{k}" for k in range(1, longest + 1)]
    keys = ["lang", *names]

    def often(hashes: np.ndarray) -> np.ndarray:
        at = hashes >> np.uint64(64 - filter_bits)
        return (frequent.value.view(np.uint64)[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def counted() -> Iterator[pa.RecordBatch]:
            table = pa.concat_tables(held).group_by(keys).aggregate([("times", "sum")]).rename_columns([*keys, "times"])
            yield from table.to_batches(max_chunksize=100_000)

        for batch in batches:
            for part in parts(batch, "text", PART):
                data, bounds = utf8(part.column("text"))
                data = LOWER[data]
                starts, stops, owner, follows = split_words(data, bounds)
                if not len(starts):
                    continue
                words, pairs = run_hashes(data, starts, stops)
                inside, further = often(words), follows & often(pairs)
                offsets = np.append(0, np.cumsum(stops - starts)).astype(np.int64)
                text = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data[BREAK[data] == 0].tobytes()))
                text = text.cast(pa.string())
                columns = [part.column("lang").take(pa.array(owner))]
                for k in range(longest):
                    columns.append(pa.concat_arrays([text.slice(k), pa.nulls(min(k, len(text)), pa.string())]))
                    columns[-1] = pc.if_else(pa.array(inside), columns[-1], pa.scalar(None, pa.string()))
                    inside = inside & np.append(further[k:], np.zeros(min(k, len(text)), bool))
                table = pa.table([*columns, pa.array(np.ones(len(text), np.int64))], [*keys, "times"])
                held.append(table.group_by(keys).aggregate([("times", "sum")]).rename_columns([*keys, "times"]))
                rows += len(held[-1])
                if rows > WINDOWS:
                    yield from counted()
                    held, rows = [], 0
        if held:
            yield from counted()

    texts = documents.select(F.coalesce(documents[lang_column].cast("string"), F.lit("und")).alias("lang"), documents[text_column].alias("text"))
    found = texts.mapInArrow(count, "lang string, " + ", ".join(f"{name} string" for name in names) + ", times long")
    return found.groupBy(*keys).agg(F.sum("times").alias("times"))


def phrase_counts(documents: DataFrame, longest: int, least: int, filter_bits: int, *, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Phrases of up to ``longest`` words that occur ``least`` times: lang, phrase, size, times.

    A phrase of size 0 stands for all words of its language, however few.
    """
    names = [f"w{k}" for k in range(1, longest + 1)]
    counted = stored(longest_windows(documents, longest, least, filter_bits, text_column=text_column, lang_column=lang_column), "windows")
    # GROUPING_ID has a one for each name that a prefix leaves out, so it tells prefixes from padding.
    prefixes = counted.rollup("lang", *names[:-1]).agg(F.sum("times").alias("times"), F.grouping_id().alias("left_out")).where("lang is not null")
    size = (F.lit(longest - 1) - F.bit_count("left_out")).cast("int")
    phrases = counted.select("lang", F.array(*names).alias("words"), F.lit(longest).alias("size"), "times").union(
        prefixes.select("lang", F.array(*names[:-1]).alias("words"), size.alias("size"), "times"))
    whole = F.size(F.array_compact("words")) == F.col("size")
    return phrases.where(whole & ((F.col("size") == 0) | (F.col("times") >= least))).select("lang", F.array_join("words", " ").alias("phrase"), "size", "times")


def collocations(documents: DataFrame, *, longest: int = 3, least: int = 10, inside: int = 50, most: int = 2000, filter_bits: int = 27,
                 text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """The ``most`` strongest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are split into pieces at punctuation and line ends, and pieces at spaces and tabs into
    words; A-Z counts as lower case. A phrase has 2 to ``longest`` words and occurs at least
    ``least`` times (a). Cut in two parts that occur l and r times, it scores 1,000,000 a² / (l r),
    rounded down; the cut with the lowest score counts, of equal ones the first. A phrase is left out
    if a longer one that contains it occurs ``inside`` hundredths as often. Equal scores rank by a,
    then by phrase. n is the number of words of the language.

    ``filter_bits`` sets the size of the table that tells rare words and pairs, 2**filter_bits bits.
    All tasks get it. If it fills up, more windows are counted in full, with the same result.

    A null language is ``und``; a null, empty or blank text has no words, and rows that repeat an id
    count each. Other columns are left out.
    """
    if longest < 2:
        raise ValueError("phrases have at least 2 words")
    counts = stored(phrase_counts(documents, longest, least, filter_bits, text_column=text_column, lang_column=lang_column), "phrases")
    parts = counts.where("size > 0").select("lang", "phrase", "times")
    words = F.split("phrase", " ")
    text = lambda start, size: F.array_join(F.slice("words", start, size), " ")
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("times").alias("a"), words.alias("words"))

    cuts = phrases.select("lang", "phrase", "size", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", text(F.lit(1), F.col("k")).alias("first"), text(F.col("k") + 1, F.col("size")).alias("rest"))
    side = lambda name, times: parts.select("lang", F.col("phrase").alias(name), F.col("times").alias(times))
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * wide("a") * wide("a"), wide("l") * wide("r"))
    scored = (cuts.join(side("first", "l"), ["lang", "first"]).join(side("rest", "r"), ["lang", "rest"]).withColumn("score", score)
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda start: F.array_join(F.slice("words", start, size), " ")))))
    longer = phrases.where("size > 2").select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    left = (scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("longer") < inside * F.col("a"), F.lit(True)))
            .select("lang", "phrase", "a", "cut.*"))

    # A common language is ranked in parts first, so that no task sorts all of its phrases.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    ranked = lambda df, *keys: df.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= most)
    first = ranked(left.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(SPREAD))), "lang", "part").drop("part", "rank")
    sizes = counts.where("size = 0").select("lang", F.col("times").alias("n"))
    return ranked(first, "lang").join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


#: What :func:`document_collocations` returns, for DuckDB over a view ``documents``.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\n\x0B\f\r]')) AS piece
  FROM documents),
words AS (SELECT lang, regexp_extract_all(piece, '[^ \t]+') AS w FROM pieces),
places AS (SELECT lang, w, unnest(range(1, len(w) + 1)) AS i FROM words),
grams AS (
  SELECT lang, w[i] AS phrase, 1 AS s FROM places
  UNION ALL SELECT lang, w[i] || ' ' || w[i + 1], 2 FROM places WHERE i < len(w)
  UNION ALL SELECT lang, w[i] || ' ' || w[i + 1] || ' ' || w[i + 2], 3 FROM places WHERE i + 1 < len(w)),
f AS MATERIALIZED (SELECT lang, phrase, s, count(*) AS a FROM grams GROUP BY ALL),
n AS (SELECT lang, sum(a)::BIGINT AS n FROM f WHERE s = 1 GROUP BY lang),
candidates AS MATERIALIZED (SELECT *, string_split(phrase, ' ') AS w FROM f WHERE s > 1 AND a >= 10),
halves AS (
  SELECT lang, phrase, a, 1 AS k, w[1] AS first, array_to_string(w[2:], ' ') AS rest FROM candidates
  UNION ALL SELECT lang, phrase, a, 2, w[1] || ' ' || w[2], w[3] FROM candidates WHERE s = 3),
cuts AS (
  SELECT h.lang, h.phrase, h.a, k, l.a AS l, r.a AS r, (1000000::HUGEINT * h.a * h.a // (l.a::HUGEINT * r.a))::BIGINT AS score
  FROM halves h JOIN f l ON l.lang = h.lang AND l.phrase = h.first JOIN f r ON r.lang = h.lang AND r.phrase = h.rest),
lowest AS (SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1),
longer AS (
  SELECT lang, phrase, max(a) AS b FROM (
    SELECT lang, w[1] || ' ' || w[2] AS phrase, a FROM candidates WHERE s = 3
    UNION ALL SELECT lang, w[2] || ' ' || w[3], a FROM candidates WHERE s = 3) GROUP BY ALL)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank, phrase, a, l, r, n, score
FROM lowest LEFT JOIN longer USING (lang, phrase) JOIN n USING (lang)
WHERE b IS NULL OR 100 * b < 50 * a QUALIFY rank <= 2000"""


def document_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Collocations of the documents table, by language."""
    found = collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.withColumn("rank", F.col("rank").cast("bigint"))

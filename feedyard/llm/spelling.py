"""Groups of words that are spelling variants of one another.

Words one edit apart agree in a prefix and a suffix that together are at least one letter short of
the longer word. Each word therefore stands in a few tiles, one for each stretch of letters in which
the edit may lie, with all words that agree outside it. Inside a tile the words form a matrix of
padded code points, whose rows are compared block by block: the common prefix and suffix of two rows
show if they are one edit apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedyard.llm.batches import ranges
from feedyard.llm.storage import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER_CASE, LOWER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TILES = 4  # stretches in which the edit of two words may lie
BLOCK = 2048  # words of a tile that are compared with one another at a time
CELLS = 1 << 22  # code points that are compared at a time


def word_counts(documents: DataFrame, *, shortest: int, least: int, text_column: str = "text") -> DataFrame:
    """How often each word of ``shortest`` letters occurs, if ``least`` times: word, n. Only A-Z is lower-cased."""
    runs = documents.select(F.explode(F.regexp_extract_all(documents[text_column], F.lit(LETTERS), F.lit(0))).alias("word"))
    words = runs.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n"))
    return words.groupBy(F.translate("word", UPPER_CASE, LOWER_CASE).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _tiles(words: DataFrame) -> DataFrame:
    """The tiles of each word: tile, slot, word, n. A slot is the length of the longer word and the stretch."""
    length = F.length("word")
    slots = F.explode(F.flatten(F.transform(F.array(length, length + 1), lambda m: F.transform(
        F.sequence(F.lit(0), F.lit(TILES - 1)), lambda j: F.struct(m.alias("m"), j.alias("j"), F.ceil(m / TILES).cast("int").alias("t"))))))
    placed = words.select("word", "n", slots.alias("slot")).select("word", "n", "slot.*").where("j * t < m")
    before, after = F.col("j") * F.col("t"), F.greatest(F.col("m") - (F.col("j") + 1) * F.col("t"), F.lit(0))
    outside = F.concat(F.substring("word", F.lit(1), before), F.lit(" "), F.substring("word", F.length("word") - after + 1, after))
    slot = (F.col("m") * TILES + F.col("j")).cast("int")
    return placed.select(F.xxhash64(slot, outside).alias("tile"), slot.alias("slot"), "word", "n")


def _blocks(tiles: DataFrame) -> DataFrame:
    """``tiles`` with large ones cut into blocks, and a copy of each word for every two blocks that meet."""
    large = tiles.groupBy("tile").agg(F.count("*").alias("words")).where(F.col("words") > BLOCK).select("tile", F.ceil(F.col("words") / BLOCK).cast("int").alias("blocks"))
    blocks = F.coalesce("blocks", F.lit(1))
    cut = tiles.join(large, "tile", "left").select("tile", "slot", "word", "n", blocks.alias("blocks"), F.pmod(F.xxhash64("word"), blocks).cast("int").alias("block"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    met = cut.select("tile", "slot", "word", "n", "block", other.alias("other"))
    return met.select("tile", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "slot", "block", "word", "n")


def one_edit_apart(words: list[str], a: np.ndarray, b: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """If words ``a`` and ``b`` are one edit apart, and their common prefix, as ``longer`` letters are compared."""
    width = int(longer.max(initial=1))
    used, places = np.unique(np.concatenate((a, b)), return_inverse=True)
    lengths = np.array([len(words[i]) for i in used])
    text = np.frombuffer("".join(words[i] for i in used).encode("utf-32-le"), np.uint32)
    row = np.repeat(np.arange(len(used)), lengths)
    place = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    left, right = np.zeros((2, len(used), width + 1), np.uint32)
    left[row, place] = text
    right[row, np.repeat(lengths, lengths) - 1 - place] = text
    x, y = places[:len(a)], places[len(a):]
    shorter = np.minimum(lengths[x], lengths[y])
    # Padding is equal in both rows, so a row that ends first differs there, at the latest.
    common = lambda side: np.where((differ := side[x] != side[y]).any(1), differ.argmax(1), shorter)
    prefix, suffix = common(left), common(right)
    return (prefix + suffix >= longer - 1) & ((prefix < shorter) | (lengths[x] != lengths[y])), prefix


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of every pair of near words, for rows that are sorted by tile and blocks."""
    keys, rest = ["tile", "low", "high"], None

    def near(rows: pd.DataFrame) -> Iterator[pa.RecordBatch]:
        new = (rows[keys] != rows[keys].shift()).any(axis=1).to_numpy()
        starts = np.flatnonzero(new)
        ends = np.repeat(np.append(starts[1:], len(rows)), np.diff(np.append(starts, len(rows))))
        words, n, slot = rows.word.tolist(), rows.n.to_numpy(), rows.slot.to_numpy()
        across = (rows.low != rows.high).to_numpy()
        block = rows.block.to_numpy()
        partners = ends - np.arange(len(rows)) - 1
        longer, stretch = slot // TILES, slot % TILES
        cost = np.cumsum(partners * longer) // CELLS
        for chunk in np.split(np.arange(len(rows)), np.flatnonzero(np.diff(cost)) + 1):
            a = np.repeat(chunk, partners[chunk])
            b = ranges(chunk + 1, partners[chunk])
            size = np.array([len(w) for w in words[chunk[0]:ends[chunk[-1]]]]) if len(chunk) else np.zeros(0, int)
            of = lambda rows: size[rows - chunk[0]]
            # Two shorter words meet where one of them counts as the longer one.
            met = (slot[a] == slot[b]) & (np.maximum(of(a), of(b)) == longer[a]) & (~across[a] | (block[a] != block[b]))
            a, b = a[met], b[met]
            if not len(a):
                continue
            found, prefix = one_edit_apart(words, a, b, longer[a])
            # Of the tiles in which two words meet, the one with their first difference counts.
            found &= prefix // -(-longer[a] // TILES) == stretch[a]
            a, b = np.concatenate((a[found], b[found])), np.concatenate((b[found], a[found]))
            text = lambda rows: pa.array([words[i] for i in rows], pa.string())
            yield pa.RecordBatch.from_arrays([text(a), text(b), pa.array(n[b])], ["word", "near", "near_n"])

    for batch in batches:
        rows = batch.to_pandas()
        rows = rows if rest is None else pd.concat((rest, rows), ignore_index=True)
        if not len(rows):
            continue
        last = (rows[keys] == rows[keys].iloc[-1]).all(axis=1).to_numpy()
        cut = len(rows) - int(last[::-1].argmin() if not last.all() else len(rows))
        rest = rows.iloc[cut:].reset_index(drop=True)
        yield from near(rows.iloc[:cut].reset_index(drop=True))
    if rest is not None:
        yield from near(rest)


def near_words(words: DataFrame) -> DataFrame:
    """Words that differ by one inserted, deleted or replaced letter, in both directions: word, near, near_n.

    ``words`` has distinct, non-empty words and their counts n.
    """
    keys = ["tile", "low", "high"]
    return _blocks(_tiles(words)).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compare, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``forms`` (word, form) to the end: word, root. Each round doubles the steps that are taken."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        joined = stored(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return roots


def spelling_variants(documents: DataFrame, *, shortest: int = 7, least: int = 2, times: int = 10, text_column: str = "text") -> DataFrame:
    """Every word with the form that it is likely a variant of: word, form, root, n, n_near, form_n.

    Words are runs of Latin letters of at least ``shortest`` letters that occur at least ``least``
    times (n), with A-Z in lower case. n_near words differ from a word by one inserted, deleted or
    replaced letter. The most frequent of them (of equals, the first in code point order) is its form
    if it occurs ``times`` as often, and root is where forms lead in the end; a word without a form is
    its own root. Null and empty texts have no words, repeated rows count each, and other columns are
    left out.
    """
    words = stored(word_counts(documents, shortest=shortest, least=least, text_column=text_column), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= times * F.col("n")
    found = stored(words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, -F.col("best.less")).alias("form_n")), "forms")
    roots = _roots(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

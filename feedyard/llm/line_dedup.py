"""Remove lines that nearly repeat a line of another place in the corpus.

A line's sketch is the bottom of its character shingles by hash (a MinHash sketch), and each two
neighbouring values of it are a band: lines that share one are compared by the exact Jaccard
similarity of their shingles, unless sketches of all their shingles differ too much for that.
Similar lines form groups, and one line of each group stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.batches import SpanHash, parts, ranges, utf8
from feedyard.llm.matching import similar_groups
from feedyard.llm.sketches import may_be_similar, sketches
from feedyard.llm.storage import light, stored

WIDTH = 12  # characters of a shingle that starts a word in sketches
SHORT = 10  # characters of other shingles in sketches; shorter lines only match exactly
SKETCH = 9  # hashes in a sketch
FEW = 4  # hashes in a sketch that are bands by themselves too
COMPARED = 5  # characters of a shingle in the exact comparison


def _bands(shingles: Column) -> Column:
    bottom = F.slice(F.array_sort(F.array_distinct(F.transform(shingles, lambda s: F.xxhash64(s)))), 1, SKETCH)
    # One array at a time, so that the sketch isn't computed for each use of it.
    return F.flatten(F.transform(F.array(bottom), lambda low: F.concat(
        F.zip_with(F.slice(low, 1, F.greatest(F.size(low) - 1, F.lit(0))), F.slice(low, 2, SKETCH), lambda a, b: F.xxhash64(a, b)),
        F.when(F.size(low) <= FEW, low).otherwise(F.array().cast("array<bigint>")))))


def signature(line: Column) -> Column:
    """The bands of a line.

    Shingles start after spaces, which needs few of them for a long line. Lines with few spaces
    use those at every character; around the border lines have both kinds, so that similar lines
    on either side meet.
    """
    after_spaces = F.regexp_extract_all(F.concat(F.lit(" "), line), F.lit(f"(?s) (?=(.{{{WIDTH}}}))"), F.lit(1))
    everywhere = F.regexp_extract_all(line, F.lit(f"(?s)(?=(.{{{SHORT}}}))"), F.lit(1))
    spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
    none = F.array().cast("array<bigint>")
    return F.array_distinct(F.concat(F.when(spaces >= 12, _bands(after_spaces)).otherwise(none), F.when(spaces < 16, _bands(everywhere)).otherwise(none)))


def _shingles(line: Column) -> Column:
    """Hashes of the shingles that the exact comparison counts."""
    return F.array_distinct(F.transform(F.regexp_extract_all(line, F.lit(f"(?s)(?=(.{{{COMPARED}}}))"), F.lit(1)), lambda s: F.xxhash64(s)))


def line_shingles(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the same shingles, distinct in each line, and where each line's start.

    ``data`` holds the UTF-8 bytes of lines that start at ``bounds``.
    """
    letters = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))  # where characters start
    first = np.searchsorted(letters, bounds)
    count = np.maximum(np.diff(first) - COMPARED + 1, 0)
    owner, at = np.repeat(np.arange(len(count)), count), ranges(first[:-1], count)
    members = SpanHash(data)(letters[at], letters[at + COMPARED])
    order = np.lexsort((members, owner))
    owner, members = owner[order], members[order]
    new = np.ones(len(members), bool)
    new[1:] = (members[1:] != members[:-1]) | (owner[1:] != owner[:-1])
    return members[new], np.searchsorted(owner[new], np.arange(len(count) + 1))


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in parts(batch, "line"):
            members, bounds = line_shingles(*utf8(part.column("line")))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.diff(bounds)), sketches(members, bounds)], ["node", "line", "size", "sketch"])


def _lines(texts: DataFrame) -> DataFrame:
    """A row (id, number, line) for every line that isn't blank."""
    return texts.select("id", F.posexplode(F.split("text", "\n")).alias("number", "line")).where(F.trim("line") != "")


def repeated_lines(documents: DataFrame, *, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Lines to remove: columns id and numbers (from 0), one row per document that has any.

    Lines are similar if ``percent`` hundredths of their character shingles agree. Of a group of
    similar lines, the one in the document with the smallest id stays, there the first.
    """
    texts = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    places = stored(_lines(texts).select("id", "number", F.xxhash64("line").alias("node"), signature(F.col("line")).alias("signature"), F.length("line").alias("length")), "lines")
    facts = places.groupBy("node").agg(F.min(F.struct("id", "number")).alias("first"), F.count("*").alias("copies"), F.first("signature").alias("signature"), F.first("length").alias("length"))
    facts = stored(facts, "distinct_lines")

    def sketched(nodes: DataFrame) -> DataFrame:
        """The text and sketch of lines, each read where it stands first."""
        wanted = stored(nodes.select("node").join(facts, "node").select("node", F.col("first.id").alias("id"), F.col("first.number").alias("number")), "wanted")
        lines = _lines(texts.join(light(wanted.select("id").distinct()), "id", "left_semi")).join(light(wanted), ["id", "number"])
        return lines.where(F.xxhash64("line") == F.col("node")).dropDuplicates(["node"]).select("node", "line").mapInArrow(_sketched, "node long, line string, size long, sketch array<long>")

    def near(a: Callable, b: Callable) -> Column:
        return may_be_similar(a, b, percent)

    def exact(pairs: DataFrame) -> DataFrame:
        pairs = stored(pairs, "candidates")
        found = stored(sketched(pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()), "texts")
        side = lambda mark, *names: found.select(F.col("node").alias(mark), *[F.col(name).alias(f"{name}_{mark}") for name in names])
        of = lambda mark: lambda name: F.col(f"{name}_{mark}")
        pairs = pairs.join(side("a", "size", "sketch"), "a").join(side("b", "size", "sketch"), "b").where(near(of("a"), of("b"))).select("a", "b")
        # Pairs are small to read but slow to compare, so they are dealt out evenly first.
        tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sets = (stored(pairs, "possible").repartition(tasks).join(side("a", "line"), "a").join(side("b", "line"), "b")
                .select("a", "b", F.array(F.struct(_shingles(F.col("line_a")).alias("a"), _shingles(F.col("line_b")).alias("b"))).alias("sets")))
        common = lambda both: F.size(F.array_intersect(both["a"], both["b"]))
        return sets.where(F.exists("sets", lambda both: (100 + percent) * common(both) >= percent * (F.size(both["a"]) + F.size(both["b"])))).select("a", "b")

    signatures = facts.select(F.explode("signature").alias("sig"), "node", "copies", F.col("length").alias("size")).repartition("sig")
    groups = similar_groups(signatures, lambda nodes: sketched(nodes).select("node", "size", "sketch"), near, exact)
    groups = facts.join(groups, "node", "left").select("node", "first", "copies", "component")
    kept = groups.where("component is not null").groupBy("component").agg(F.min("first").alias("kept"))
    kept = (groups.where("component is not null").join(kept, "component").select("node", "kept")
            .union(groups.where("component is null and copies > 1").select("node", "first")))
    return (places.select("id", "number", "node").join(kept, "node").where(F.struct("id", "number") != F.col("kept"))
            .groupBy("id").agg(F.collect_list("number").alias("numbers")))


def without_repeated_lines(documents: DataFrame, *, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` as doc_id, text, n_lines and n_removed, without lines that repeat others.

    One row per input row. Blank lines always stay, and a null text stays null with no lines. Ids
    are taken as unique: rows that repeat an id are versions of one document, which lose the same
    line numbers. A document of which all lines stand elsewhere ends with an empty text.
    """
    removed = repeated_lines(documents, percent=percent, id_column=id_column, text_column=text_column)
    split = documents.select(documents[id_column].alias("doc_id"), F.split(documents[text_column], "\n").alias("lines"))
    joined = split.join(removed, split["doc_id"] == removed["id"], "left")
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "numbers")
    text = F.when(F.col("numbers").isNull(), F.array_join("lines", "\n")).otherwise(F.array_join(F.transform(left, lambda i: F.col("lines")[i]), "\n"))
    return joined.select("doc_id", text.alias("text"), F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"), F.coalesce(F.size("numbers"), F.lit(0)).alias("n_removed"))


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without near-repeated lines."""
    return without_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))

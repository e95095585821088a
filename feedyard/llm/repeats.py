"""Remove long passages that occur more than once, byte for byte.

A byte goes if some string of ``length`` bytes that covers it also starts elsewhere. Texts are
first cut into overlapping segments around anchors, places chosen by content: equal strings have
the same anchor at the same distance, so only segments with equal anchors can share strings.
Segments whose anchor occurs once are done, and so are those that are equal as a whole. The
others are the shards of a merged Burrows-Wheeler transform: the interleave of their suffixes is
refined again and again by the symbol in front of each suffix, and suffixes that stay together
form a repeated interval. No suffix is sorted from scratch. A symbol is a block of ``BLOCK``
bytes, so that few refinements reach the full length. An anchor with very many different segments,
such as a common footer, isn't merged in one task: its strings are counted by hash. (After Holt and McMillan, Merging of
Multi-String BWTs with Applications.)
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.batches import SpanHash, parts, ranges, utf8
from feedyard.llm.storage import light, stored

ANCHOR = 32  # bytes that choose an anchor
BLOCK = 40  # bytes of a symbol
MERGED = 4000  # different segments of one anchor, or about as many of several, that are merged in one task


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def segments(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts whose strings have one anchor: text, first start, last start and anchor.

    A string's anchor is where its ``ANCHOR`` bytes with the smallest hash stand, the leftmost of
    equals. Texts are the bytes between ``bounds``; strings don't cross them.
    """
    starts = np.maximum(np.diff(bounds) - length + 1, 0)
    if not starts.any():
        return (np.zeros(0, np.int64),) * 4
    at = np.arange(len(data) - ANCHOR + 1)
    bits = np.uint64(len(data).bit_length())  # the place in the low bits lets the leftmost win
    keyed = (SpanHash(data)(at, at + ANCHOR) >> bits << bits) | at.astype(np.uint64)
    anchor = (sliding_least(keyed, length - ANCHOR + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    inside, owner = ranges(bounds[:-1], starts), np.repeat(np.arange(len(starts)), starts)
    found = anchor[inside]
    first = np.flatnonzero(np.concatenate(([True], (found[1:] != found[:-1]) | (owner[1:] != owner[:-1]))))
    last = np.append(first[1:], len(inside)) - 1
    return owner[first], inside[first], inside[last], found[first]


def repeated_starts(data: np.ndarray, bounds: np.ndarray, copies: np.ndarray, length: int) -> np.ndarray:
    """Whether the string of ``length`` bytes at each place of the segments occurs again.

    ``copies`` says how often each segment occurs. The interleave starts with the segments one
    after the other. A refinement takes the suffixes in their order, steps back by one symbol
    from each and deals the results out by that symbol, which keeps the order within a symbol.
    """
    size = np.diff(bounds)
    owner = np.repeat(np.arange(len(size)), size)
    room = bounds[1:][owner] - np.arange(len(data))  # bytes to the end of the segment
    whole = np.flatnonzero(room >= BLOCK)
    symbols = np.zeros(len(data), np.int64)
    symbols[whole] = np.unique(SpanHash(data)(whole, whole + BLOCK), return_inverse=True)[1]
    order, block, rounds = np.arange(len(data)), np.zeros(len(data), np.int64), -(-length // BLOCK)
    last = length - BLOCK * (rounds - 1)
    assert last == BLOCK, "length must be a multiple of BLOCK"
    for done in range(rounds):
        # Suffixes from here on must still reach the full length after the remaining steps back.
        kept = (order - bounds[owner[order]] >= BLOCK) if done else room[order] >= BLOCK
        back = order[kept] - (BLOCK if done else 0)
        by = np.argsort(symbols[back], kind="stable")
        back, before = back[by], block[kept][by]
        new = np.ones(len(back), bool)
        new[1:] = (symbols[back][1:] != symbols[back][:-1]) | (before[1:] != before[:-1])
        order, block = back, np.cumsum(new) - 1
    repeated = np.zeros(len(data), bool)
    repeated[order] = np.bincount(block, copies[owner[order]])[block] > 1 if len(order) else False
    return repeated


def _runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First place and end of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0]))))
    return edges[::2], edges[1::2]


def counted_intervals(segments: DataFrame, length: int) -> DataFrame:
    """Repeated strings of the segments (key, segment, copies, bytes), as runs of starts in each.

    Columns: key, segment, from and to. Strings are counted by hash with partial aggregates, so
    an anchor's segments are spread over tasks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "bytes"):
                data, bounds = utf8(part.column("bytes"))
                starts = np.diff(bounds) - length + 1
                at, owner = ranges(bounds[:-1], starts), np.repeat(np.arange(len(starts)), starts)
                names = ["key", "segment", "copies"]
                yield pa.RecordBatch.from_arrays([*[part.column(name).take(pa.array(owner)) for name in names], pa.array(at - bounds[owner]),
                                                  pa.array(SpanHash(data)(at, at + length).view(np.int64))], [*names, "at", "string"])

    strings = segments.mapInArrow(run, "key long, segment long, copies long, at long, string long")
    again = stored(strings.groupBy("key", "string").agg(F.sum("copies").alias("copies")).where("copies > 1").select("key", "string"), "repeated")
    found = strings.join(light(again), ["key", "string"], "left_semi").groupBy("key", "segment").agg(F.sort_array(F.collect_list("at")).alias("at"))
    after = F.transform("at", lambda at: at + 1)
    runs = F.arrays_zip(F.array_except("at", after).alias("from"), F.array_except(after, "at").alias("to"))
    return found.select("key", "segment", F.explode(runs).alias("run")).select("key", "segment", "run.from", "run.to")


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """Starts of repeated strings in texts (id, text), as runs: columns id, start and end."""
    def cut(with_place: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in parts(batch, "text"):
                    data, bounds = utf8(part.column("text"))
                    owner, first, last, anchor = segments(data, bounds, length)
                    if len(owner):
                        spans = SpanHash(data)
                        key = pa.array(spans(anchor, anchor + ANCHOR).view(np.int64))
                        if with_place:
                            # The anchor's distance belongs to a segment: equal ones align.
                            content = spans(first, last + length) + (anchor - first).astype(np.uint64)
                            yield pa.RecordBatch.from_arrays([key, pa.array(content.view(np.int64)), part.column("id").take(pa.array(owner)),
                                                              pa.array(first - bounds[owner]), pa.array((last - first + 1).astype(np.int32))],
                                                             ["key", "segment", "id", "first", "starts"])
                        else:
                            yield pa.RecordBatch.from_arrays([key], ["key"])
        return run

    id_type = texts.schema["id"].dataType.simpleString()
    keys = stored(texts.mapInArrow(cut(False), "key long").groupBy("key").count().where("count > 1").select("key"), "anchors")
    places = stored(texts.mapInArrow(cut(True), f"key long, segment long, id {id_type}, first long, starts int").join(light(keys), "key", "left_semi"), "segments")
    distinct = stored(places.groupBy("key", "segment").agg(F.count("*").alias("copies"), F.min(F.struct("id", "first", "starts")).alias("one")), "distinct_segments")
    mixed = distinct.groupBy("key").agg(F.count("*").alias("kinds")).where("kinds > 1")
    mixed = stored(distinct.join(mixed, "key").select("key", "segment", "copies", "kinds", "one.*"), "mixed")
    common, few = mixed.where(F.col("kinds") > MERGED), mixed.where(F.col("kinds") <= MERGED)

    def taken(some: DataFrame) -> DataFrame:
        wanted = some.groupBy("id").agg(F.collect_list(F.struct("key", "segment", "copies", "first", "starts")).alias("wanted"))
        return texts.join(wanted, "id").select(F.col("text").cast("binary").alias("text"), F.explode("wanted").alias("w")).select(
            "w.*", F.expr(f"substring(text, cast(w.first + 1 as int), w.starts + {length - 1})").alias("bytes"))

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        data = np.frombuffer(b"".join(group.bytes), np.uint8)
        bounds = np.concatenate(([0], np.cumsum(group.bytes.map(len).to_numpy())))
        start, end = _runs(repeated_starts(data, bounds, group.copies.to_numpy(), length))
        own = np.searchsorted(bounds, start, side="right") - 1
        return pd.DataFrame({"key": group.key.to_numpy()[own], "segment": group.segment.to_numpy()[own], "from": start - bounds[own], "to": end - bounds[own]})

    groups = max(1, few.count() // MERGED)
    found = (taken(few).groupBy(F.pmod(F.xxhash64("key"), F.lit(groups)).alias("group"))
             .applyInPandas(lambda _, group: merge(group), "key long, segment long, from long, to long"))
    if not common.isEmpty():
        found = found.union(counted_intervals(stored(taken(common).select("key", "segment", "copies", "bytes"), "common"), length))
    found = stored(found, "intervals")
    alone = distinct.groupBy("key").agg(F.count("*").alias("kinds"), F.sum("copies").alias("copies")).where("kinds = 1 and copies > 1").select("key")
    spans = places.join(alone, "key", "left_semi").select("id", F.col("first").alias("start"), (F.col("first") + F.col("starts")).alias("end"))
    return spans.union(places.join(found, ["key", "segment"]).select("id", F.col("first") + F.col("from"), F.col("first") + F.col("to")))


def without_repeats(documents: DataFrame, *, length: int = 200, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Texts without the bytes of strings of ``length`` bytes that start more than once.

    Returns doc_id, n_bytes, n_removed, n_spans (removed runs) and kept, the remaining bytes. All
    occurrences go, the first too. Strings don't cross texts, and cuts may split a character. A
    null text counts as empty. Ids are taken as unique.
    """
    texts = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    spans = repeated_spans(texts, length).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    id_type = texts.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, "text"):
                rows = []
                for text, spans in zip(part.column("text").cast(pa.binary()).to_pylist(), part.column("spans").to_pylist()):
                    data = np.frombuffer(text or b"", np.uint8)
                    if not spans:
                        rows.append((len(data), 0, 0, data.tobytes()))
                        continue
                    change = np.zeros(len(data) + 1, np.int64)
                    np.add.at(change, [s["start"] for s in spans], 1)
                    np.add.at(change, [s["end"] + length - 1 for s in spans], -1)
                    gone = np.cumsum(change)[:-1] > 0
                    rows.append((len(data), int(gone.sum()), len(_runs(gone)[0]), data[~gone].tobytes()))
                sizes, removed, runs, kept = zip(*rows)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                                                 ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (texts.join(spans, "id", "left").select(F.col("id").alias("doc_id"), "text", "spans")
            .mapInArrow(run, f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary"))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What stays of every document when strings of 200 bytes may occur only once, as a digest."""
    left = without_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

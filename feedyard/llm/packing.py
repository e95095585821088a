"""Pack token sequences of documents into training sequences of a fixed length.

Pieces are packed by best fit inside each partition of the data. Sequences that are nearly
full are done. The others are packed again as if they were pieces, together with those of
neighbouring partitions, and so on up a tree until one group is left.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedyard.llm.batches import parts
from feedyard.llm.bpe import encoder, vocabulary_path
from feedyard.llm.storage import stored

END = 0  # id that closes every document
FAN_IN = 8  # groups that meet in one group of the next round
# Open sequences a group hands on; fuller ones beyond that are closed as they are. That costs next to
# nothing: best fit leaves at most one sequence of a group half full or less, as two would have gone
# into one. Only that one can still move into another, and those with most room are handed on.
MOST_CARRIED = 10_000


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put each size, largest first, where it leaves the least room.

    Returns for each size its bin and its offset there, and for each bin how much it holds.
    Equal sizes go in their given order.
    """
    bins, offsets = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64)
    filled: list[int] = []
    room: list[list[int]] = [[] for _ in range(capacity + 1)]
    some = 0  # bit r is set if a bin has room r
    order = np.argsort(-sizes, kind="stable")
    for i, size in zip(order.tolist(), sizes[order].tolist()):
        fitting = some >> size
        if fitting:
            left = size + (fitting & -fitting).bit_length() - 1
            target = room[left].pop()
            if not room[left]:
                some ^= 1 << left
        else:
            left, target = capacity, len(filled)
            filled.append(0)
        bins[i], offsets[i] = target, filled[target]
        filled[target] += size
        left -= size
        if left:
            room[left].append(target)
            some |= 1 << left
    return bins, offsets, np.array(filled, np.int64)


def pack(pieces: DataFrame, *, capacity: int = 2048, nearly_full: float = 0.98) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    ``pieces`` must be a stored table, so that a repeated task sees the same rows. Offsets in a
    sequence leave no gaps. No group meets more than a bounded number of open sequences.
    """
    names = ["sequence_id", "offset", "_filled"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema), *(f"{n} long" for n in names)])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if rows:
            table = pa.Table.from_batches(rows)
            bins, offsets, filled = best_fit(table.column("length").to_numpy(), capacity)
            own = TaskContext.get().partitionId() << 33
            for name, values in zip(names, (bins + own, offsets, filled[bins])):
                table = table.append_column(name, pa.array(values))
            yield from table.to_batches(10_000)

    placed = stored(pieces.mapInArrow(first, schema), "packed")
    limit = int(capacity * nearly_full)
    # One row for each open sequence: now is where its content stands, from + shift.
    opened = placed.where((F.col("offset") == 0) & (F.col("_filled") < limit)).select(
        F.col("sequence_id").alias("bin"), F.col("_filled").alias("filled"), F.shiftright("sequence_id", 33).alias("group"))

    def again(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["filled", "bin"]).reset_index(drop=True)
        bins, offsets, filled = best_fit(group.filled.to_numpy(), capacity)
        heads = np.empty(len(filled), np.int64)
        heads[bins[offsets == 0]] = group.bin.to_numpy()[offsets == 0]
        rank = np.empty(len(filled), np.int64)
        rank[np.argsort(filled, kind="stable")] = np.arange(len(filled))
        carried = (filled < limit) & (rank < MOST_CARRIED)
        return pd.DataFrame({"bin": group.bin, "into": heads[bins], "shift": offsets, "filled": filled[bins],
                             "carried": carried[bins] & (offsets == 0), "group": group.group})

    moves = None
    groups = opened.agg(F.max("group")).first()[0]
    while groups:
        merged = stored(opened.withColumn("group", F.floor(F.col("group") / FAN_IN)).groupBy("group")
                        .applyInPandas(again, "bin long, into long, shift long, filled long, carried boolean, group long"), "merged")
        step = merged.select("bin", "into", "shift")
        if moves is None:
            moves = step
        else:  # what went into a sequence moves on with it
            later = step.select(F.col("bin").alias("into"), F.col("into").alias("_to"), F.col("shift").alias("_by"))
            moves = moves.join(later, "into", "left").select("bin", F.coalesce("_to", "into").alias("into"), (F.col("shift") + F.coalesce("_by", F.lit(0))).alias("shift"))
        opened = merged.where("carried").select(F.col("into").alias("bin"), "filled", "group")
        groups //= FAN_IN
    placed = placed.drop("_filled")
    if moves is None:
        return placed
    moves = moves.where("bin != into").select(F.col("bin").alias("sequence_id"), "into", "shift")
    return (placed.join(moves, "sequence_id", "left")
            .withColumns({"sequence_id": F.coalesce("into", "sequence_id"), "offset": F.col("offset") + F.coalesce("shift", F.lit(0))})
            .select(*pieces.columns, "sequence_id", "offset"))


def token_pieces(documents: DataFrame, vocabulary: str, *, capacity: int = 2048, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise whole texts, close each with id 0 and cut what is longer than ``capacity``.

    Columns: doc_id, piece (from 0), start, length and ids_crc32 (of little-endian unsigned
    32-bit ids). A null or empty text is one piece that holds only the closing id.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for batch in batches:
            for part in parts(batch, "text"):
                ids, bounds = bpe.encode([t or "" for t in part.column("text").to_pylist()])
                ids = np.insert(ids, bounds[1:], END).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                rows = [(i, k, at - a, min(at + capacity, b) - at, zlib.crc32(ids[at:min(at + capacity, b)]))
                        for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())) for k, at in enumerate(range(a, b, capacity))]
                which, piece, start, length, crc = zip(*rows)
                yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(which)), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                                                  pa.array(length, pa.int64()), pa.array(crc, pa.int64())], ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = documents.schema[id_column].dataType.simpleString()
    return (documents.select(documents[id_column].alias("doc_id"), documents[text_column].alias("text"))
            .mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long"))


def pack_documents(documents: DataFrame, vocabulary: str, *, capacity: int = 2048) -> DataFrame:
    """One row per piece of a document with its place: sequence_id and offset."""
    return pack(stored(token_pieces(documents, vocabulary, capacity=capacity), "pieces"), capacity=capacity)


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary_path())
